"""Scratch space for intermediate results, kept on shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tablewash.sources.files import Folder

_APPLICATION_FOLDERS: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tablewash-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory. Its contents are deleted on application exit."""
    root = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _APPLICATION_FOLDERS:
        _APPLICATION_FOLDERS[key] = Folder(spark, root).create_temporary("tablewash")
    return f"{_APPLICATION_FOLDERS[key]}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to scratch space as Parquet and read it back.

    Besides truncating the lineage, this gives the planner accurate size statistics. A small result is then
    broadcast without first shuffling the other side of the join, and a large one is not broadcast at all.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame. Use instead of ``materialize`` to preserve partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()

"""Data skew tests: with a third of the documents duplicated in one source and no broadcasts, no task gets them all."""

import pytest
from pyspark.sql import functions as F

from tablewash.llm.exact_copies import find_exact_copies
from tablewash.llm.mixing import MixConfig, plan_mix
from tablewash.llm.passages import remove_repeated_passages
from tablewash.llm.simhash import find_near_copies
from tests.support import assert_same_table
from tests.test_scale import largest_task_share

SCALED_DOWN_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Duplicates compress about 10x, so it takes this many partitions for theirs to look skewed by byte size.
    "spark.sql.shuffle.partitions": "100",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.files.minPartitionNum": "16",
}


@pytest.fixture
def skewed_docs(spark, configure):
    configure(SCALED_DOWN_LIMITS)
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    text = F.concat_ws(
        " ", *(F.hash(skewed_key, F.lit(position)) for position in range(6))
    )
    docs = spark.range(60_000, numPartitions=16).select(
        "id", text, (skewed_key % 50).cast("string")
    )
    return docs.toDF("doc_id", "text", "source")


@pytest.mark.parametrize(
    "operator",
    [
        find_exact_copies,
        find_near_copies,
        pytest.param(lambda docs: plan_mix(docs, MixConfig([1])), id="plan_mix"),
    ],
)
def test_hot_key_is_distributed_across_tasks(skewed_docs, operator):
    assert largest_task_share(operator(skewed_docs)) < 0.2


def test_passage_dedup_is_deterministic_after_shuffle_output_loss(spark, skewed_docs):
    deduped_df = remove_repeated_passages(skewed_docs, window=5).drop("removed")
    before = deduped_df.toArrow()

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert sum(before["n_removed"].to_pylist()) == 6 * 19_999
    assert_same_table(deduped_df.toArrow(), before)

"""Helpers for building document keys and joining operator results back to the input rows.

Each operator works on its own narrow DataFrame, where ``key`` identifies a document. Results are combined with
the caller's columns only here, so operators do not depend on those column names.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from tablewash.operators.joins import lookup_join

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_REPEAT_CHUNK_SIZE = 10_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def document_key(id_column: str, *content_columns: str) -> Column:
    """Build a composite key of id and content hash that distinguishes documents even with null or duplicate ids."""
    content_hash = F.xxhash64(*(F.xxhash64(column) for column in content_columns))
    return F.struct(F.col(id_column).alias("id"), content_hash.alias("content"))


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` onto ``df``, replacing any columns of the same name.

    ``results`` must have at most one row per ``key``. Unmatched rows get nulls.
    """
    join_key = _make_unique_column_name(df, "_key")
    keyed = df.withColumn(join_key, key).drop(
        *(name for name in results.columns if name != "key")
    )
    return lookup_join(
        keyed, results.withColumnRenamed("key", join_key), join_key
    ).drop(join_key)


def replicate_documents(
    df: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Replicate each document by the ``copies`` value for its ``key`` in ``copy_counts``, leaving columns unchanged.

    Rows are first deduplicated by key, keeping the first in column sort order. The input is shuffled once.
    """
    join_key, rank_column, copies_column, index_column = (
        _make_unique_column_name(df, name)
        for name in ("_key", "_rank", "_copies", "_number")
    )
    sort_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
        if field.name.isidentifier()
    ]
    dedup_window = Window.partitionBy(join_key).orderBy(*sort_columns, join_key)
    # Match the key type of copy_counts exactly, so the join needs no cast and can reuse the window's partitioning.
    keyed = df.withColumn(join_key, key.cast(copy_counts.schema["key"].dataType))
    ranked = keyed.withColumn(rank_column, F.row_number().over(dedup_window))
    positive_counts = copy_counts.filter(F.col("copies") > 0).select(
        F.col("key").alias(join_key), F.col("copies").alias(copies_column)
    )
    selected_docs = ranked.filter(F.col(rank_column) == 1).join(
        positive_counts, join_key
    )
    return repeat_rows(selected_docs, copies_column, index_column).drop(
        join_key, rank_column, copies_column, index_column
    )


def repeat_rows(df: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Repeat each row by its positive count, adding a zero-based ``index_column``.

    Explodes in chunks so that the full sequence for a large count never has to fit in memory.
    """
    count = F.col(count_column).cast("long")
    chunk_starts = df.withColumn(
        index_column,
        F.explode(F.sequence(F.lit(0), count - 1, F.lit(_REPEAT_CHUNK_SIZE))),
    )
    return chunk_starts.withColumn(
        index_column,
        F.explode(
            F.sequence(
                index_column,
                F.least(F.col(index_column) + _REPEAT_CHUNK_SIZE, count) - 1,
            )
        ),
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any columns of the same name."""
    temp_column = _make_unique_column_name(df, "_result")
    with_struct = df.withColumn(temp_column, struct_expr)
    fields = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def _make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a name that does not collide with any existing column, even if a prefix is added."""
    while any(column.lower().endswith(name) for column in df.columns):
        name += "_"
    return name

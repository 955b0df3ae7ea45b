"""Data quality checks that fail the job. Each triggers a Spark job and collects at most a few rows."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablewash.errors import DataQualityError
from tablewash.functions.hashing import multiset_digest, row_hash

_MAX_ERROR_EXAMPLES = 3


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with a few example rows if ``violations`` is not empty."""
    # Sorting makes Spark scan all partitions at once; a plain limit would scan them incrementally.
    examples = violations.orderBy(violations.columns[0]).take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise DataQualityError(
            f"{message}, such as {[row.asDict() for row in examples]}"
        )


def require_consistent_ids(df: DataFrame, id_column: str, table_name: str) -> None:
    """Raise if an id is null or shared by conflicting rows. Exact duplicates are allowed.

    Only the id and a hash of each row are shuffled.
    """
    content_hash = row_hash(_hashable_columns(df))
    ids = df.groupBy(id_column).agg(
        (F.min(content_hash) != F.max(content_hash)).alias("rows_differ")
    )
    require_no_violations(
        ids.filter(F.isnull(id_column) | F.col("rows_differ")),
        f"{table_name} has null ids or differing rows under one id",
    )


class WriteVerifier:
    """Computes a digest of ``rows`` during the write, so the output can be verified without recomputing them."""

    def __init__(self, df: DataFrame, table_name: str):
        self._digest = F.to_json(multiset_digest(_hashable_columns(df))).alias("digest")
        self._observation = Observation()
        self._table_name = table_name
        self.rows = df.observe(self._observation, self._digest)

    def require_same_rows(self, output: DataFrame) -> None:
        """Raise unless ``output`` has the same rows, including duplicates. Blocks until ``rows`` is written."""
        actual = output.agg(self._digest).first().digest
        expected = self._observation.get["digest"]
        if actual != expected:
            raise DataQualityError(
                f"{self._table_name} differs from its source ({actual} against {expected})"
            )


def _hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns with quoted names, casting any that contain maps to string as Spark cannot hash maps."""
    return [
        F.col(f"`{name}`").cast("string") if "map<" in dtype else F.col(f"`{name}`")
        for name, dtype in df.dtypes
    ]

"""Helpers for literals that are too large to pass to Spark element by element."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal, sending all values in one JVM call where ``lit`` would make one per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")

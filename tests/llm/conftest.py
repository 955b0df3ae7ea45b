import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import CLASHING_COLUMNS, TEXTS_SCHEMA


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a DataFrame factory that adds extra columns whose names collide with those used by the operators."""

    def build_corpus(rows, schema=TEXTS_SCHEMA):
        return frame(schema, rows).withColumns(
            {name: F.lit("extra") for name in CLASHING_COLUMNS}
        )

    return build_corpus

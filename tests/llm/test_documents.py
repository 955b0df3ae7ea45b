from pyspark.sql import functions as F

from tablewash.llm.documents import (
    document_key,
    read_corpus_table,
    repeat_rows,
    replicate_documents,
)
from tablewash.sources.scratch import materialize
from tests.llm.corpora import write_corpus
from tests.support import assert_rows, physical_plan, rows


def test_replicate_documents_shuffles_each_join_side_once(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = read_corpus_table(
        spark, write_corpus(tmp_path, [(0, "a"), (1, "b"), (1, "b"), (2, "c")])
    )
    key = document_key("doc_id", "text")
    plan = materialize(
        docs.select(key.alias("key"), F.col("doc_id").alias("copies")).distinct(),
        "plan",
    )

    replicated_df = replicate_documents(docs, key, plan)

    assert physical_plan(replicated_df).count("Exchange") == 2
    assert_rows(replicated_df.select("text"), ["b", "c", "c"])


def test_repeat_rows_numbers_copies_across_multiple_batches(frame):
    repeated_df = repeat_rows(frame("n long", [1, 25_000]), "n", "number")
    counts_df = repeated_df.groupBy("n").agg(
        F.count("*"), F.count_distinct("number"), F.max("number")
    )
    assert sorted(rows(counts_df)) == [(1, 1, 1, 0), (25_000, 25_000, 25_000, 24_999)]

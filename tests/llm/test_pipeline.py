from collections import Counter

import corpus_pipeline
from tablewash.sources.scratch import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_texts,
    prose,
    write_corpus,
)
from tests.llm.test_toxicity import make_toxic_text, make_labelled_texts
from tests.support import rows


def test_each_stage_processes_previous_stage_output(spark, corpus, tmp_path):
    corpus_dir = write_corpus(tmp_path, *make_labelled_texts())
    text = prose(50, 3000)
    injected_rows = [
        (100, make_toxic_text(500, 40)),
        (101, text),
        (102, text.upper()),
        (103, f"{text} edited"),
    ]
    docs = corpus(
        [
            (*row, None, "web", None)
            for row in [*make_edge_case_texts(), *injected_rows]
        ],
        DOCUMENTS_SCHEMA,
    )
    columns = docs.columns
    id_counts = [Counter(rows(docs.select("doc_id")))]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dir), name)
        id_counts.append(Counter(rows(docs.select("doc_id"))))

    raw, non_toxic, exact_deduped, near_deduped, mixed, tokenized = id_counts
    assert raw - non_toxic == {100: 1}
    assert exact_deduped.keys() & {101, 102, 103} == {102, 103}
    assert near_deduped.keys() & {102, 103} == {102}
    assert near_deduped <= mixed <= near_deduped + near_deduped
    assert mixed.total() > near_deduped.total()
    assert tokenized == mixed


def test_empty_corpus_writes_empty_tokens_table(spark, tmp_path, output_dir):
    corpus_pipeline.main(
        ["--input", write_corpus(tmp_path, []), "--output", output_dir]
    )
    assert (
        spark.read.parquet(f"{output_dir}/tokens.parquet")
        .select("doc_id", "token_ids")
        .isEmpty()
    )

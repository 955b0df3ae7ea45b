import duckdb
import pytest

from tablewash.llm import queries
from tests.llm.corpora import write_corpus
from tests.support import assert_same_table

REPORT_SCHEMAS = {
    queries.toxicity_scores: "held_out:boolean,score:double,predicted:int",
    queries.near_copies: "fingerprint:string,component_id:bigint",
    queries.source_mix: "size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.repeated_passages: "n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.languages: "held_out:boolean,lang_pred:string,score:double",
    queries.exact_copies: "keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.token_round_trip: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.personal_data_spans: "n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string",
    queries.secret_spans: "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
}


@pytest.mark.parametrize("report", REPORT_SCHEMAS)
def test_empty_corpus_returns_empty_report_with_expected_schema(
    spark, tmp_path, report
):
    result = report(spark, write_corpus(tmp_path, []))
    assert result.schema.simpleString().startswith(
        f"struct<doc_id:bigint,{REPORT_SCHEMAS[report]}"
    )
    assert result.collect() == []


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact_copies", "repeated_passages"],
)
def test_report_matches_reference_sql(spark, small_delivery, report, statement):
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.read_parquet(f"{small_delivery}/documents.parquet").create_view(
            "documents"
        )
        assert_same_table(
            report(spark, small_delivery).toArrow(),
            connection.sql(statement).to_arrow_table(),
        )

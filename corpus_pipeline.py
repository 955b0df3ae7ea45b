"""Prepare training tokens from raw documents: filter toxic text, deduplicate, mix sources and tokenize.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage except the
last preserves the input columns. All stages accept nulls, duplicate rows and empty input; see the individual
stages for details.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewash.llm.documents import read_corpus_table
from tablewash.llm.exact_copies import drop_exact_duplicates
from tablewash.llm.mixing import mix_sources
from tablewash.llm.queries import TRAINING_MIX, tokenize, toxicity_model
from tablewash.llm.simhash import drop_near_duplicates
from tablewash.llm.toxicity import drop_toxic
from tablewash.session import build_session
from tablewash.sources.output import OutputFolder
from tablewash.sources.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Null text is treated as empty."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each row at most twice.

    Null counts as its own source. Documents with no words are emitted exactly once.
    """
    return mix_sources(docs, TRAINING_MIX)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ID, tokens and round-trip digests, keeping duplicates. Null text yields no tokens."""
    return tokenize(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("source_mixing", mixed),
    ("byte_level_bpe", tokenized),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus and publish the result as ``tokens``.

    Each stage's output is materialized to Parquet, so losing an executor only recomputes part of one stage.
    """
    docs = read_corpus_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return OutputFolder(spark, output_dir).publish(
        "tokens", final_stage(spark, docs, sf_dir)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the folder to write tokens.parquet to"
    )
    options = parser.parse_args(argv)
    run(build_session(), options.input, options.output)


if __name__ == "__main__":
    main()

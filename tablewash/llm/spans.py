"""Find the offsets of regex matches in text, using only built-in Spark functions.

Spark returns a pattern's matches and the text between them, but not their offsets. These are computed as running sums
of lengths over narrow rows, so a text with a million matches costs no more per match than one with two.
Offsets are zero-based and measured in code points, and end offsets are exclusive.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.documents import join_results


def find_spans(
    texts: DataFrame, patterns: Mapping[str, str], features: Mapping[str, Column]
) -> DataFrame:
    """Return each pattern's leftmost non-overlapping matches in ``text`` as ``key``, ``kind``, ``start``, ``end``.

    ``features`` are extra output columns, computed from ``kind``, ``match`` and the context ``before`` and ``after``
    it, which extends to the adjacent matches. No text is shuffled. Rows that share a key are deduplicated.
    """
    extracted = texts.withColumns(
        {
            kind: F.regexp_extract_all("text", F.lit(regex), 0)
            for kind, regex in patterns.items()
        }
    )

    def build_match_struct(kind: str) -> Column:
        gaps = F.split("text", patterns[kind]).alias("gaps")
        return F.when(
            F.size(kind) > 0,
            F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("matches"), gaps),
        )

    per_kind = extracted.select(
        "key", F.inline(F.array(*map(build_match_struct, patterns)))
    ).filter(F.isnotnull("kind"))
    before, after = (
        F.slice("gaps", start_index, F.size("matches")) for start_index in (1, 2)
    )
    with_context = F.arrays_zip(
        F.col("matches").alias("match"), before.alias("before"), after.alias("after")
    )
    matches = per_kind.select(
        "key", "kind", F.posexplode(with_context).alias("place", "found")
    ).select("*", "found.*")
    with_lengths = matches.select(
        "key",
        "kind",
        "place",
        F.length("before").alias("skipped"),
        F.length("match").alias("length"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    running_window = (
        Window.partitionBy("key", "kind")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.col("skipped") + F.col("length")).over(running_window)
    with_offsets = with_lengths.distinct().repartition("key").withColumn("end", end)
    return with_offsets.select(
        "key", "kind", (F.col("end") - F.col("length")).alias("start"), "end", *features
    )


def drop_overlapping_spans(spans: DataFrame, kind: str) -> DataFrame:
    """Drop spans of the given kind that overlap a span of another kind in the same document."""
    is_other_kind = F.col("kind") != kind
    doc_window = Window.partitionBy("key")
    bounds = {
        "covered_to": F.max(F.when(is_other_kind, F.col("end"))).over(
            doc_window.orderBy("start")
        ),
        "covered_from": F.min(F.when(is_other_kind, F.col("start"))).over(
            doc_window.orderBy(F.desc("start"))
        ),
    }
    overlaps = (F.col("covered_to") > F.col("start")) | (
        F.col("covered_from") < F.col("end")
    )
    return (
        spans.withColumns(bounds)
        .filter(is_other_kind | ~F.coalesce(overlaps, F.lit(False)))
        .drop(*bounds)
    )


def attach_spans(
    docs: DataFrame, key: Column, spans: DataFrame, output_column: str
) -> DataFrame:
    """Add a column with each row's spans sorted by ``start``, or an empty array if it has none."""
    fields = [name for name in spans.columns if name not in ("key", "start", "end")]
    grouped = spans.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", *fields))).alias(
            output_column
        )
    )
    return join_results(docs, key, grouped).withColumn(
        output_column, F.coalesce(output_column, F.array())
    )


def format_spans(
    spans: Column, sort_key: Callable[[Column], Sequence[Column]]
) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries, ordered by ``sort_key``."""

    def build_entry(span: Column) -> Column:
        keys = (key.alias(f"key_{index}") for index, key in enumerate(sort_key(span)))
        return F.struct(
            *keys,
            F.concat_ws(":", span["kind"], span["start"], span["end"]).alias("text"),
        )

    return F.array_join(F.sort_array(F.transform(spans, build_entry))["text"], ",")

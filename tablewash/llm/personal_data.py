"""Finding personal data by fixed patterns, and more of it by the contexts that those matches stand in.

Emails, IP addresses, card numbers and phone numbers are the seeds. Anything else that looks like an identifier
is a candidate. The words around seeds and candidates are lexical patterns, and patterns and instances form a
bipartite graph that is scored back and forth: a pattern is trusted as far as its distinct instances are known
to be of one kind, and an instance as far as its best pattern (Agichtein and Gravano, "Snowball", 2000). A candidate
that may be of that kind counts neither for nor against the pattern. So a corpus that often says "call me on" before
a phone number gives up the numbers that it writes in other ways, however many they are.

Everything is done by built-in functions, and only hashes of the identifiers are shuffled or stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.documents import document_key
from tablewash.llm.spans import attach_spans, drop_overlapping_spans, find_spans
from tablewash.operators.joins import lookup_join
from tablewash.sources.scratch import materialize

# The seeds' shapes. Possessive quantifiers and look-behinds change no match; they keep the search linear and
# off the stack in very long runs of letters or digits.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SEED_KINDS = tuple(SEED_PATTERNS)
KINDS = (*SEED_KINDS, *(f"likely_{kind}" for kind in SEED_KINDS))

MIN_CONFIDENCE = 0.6
MIN_CANDIDATE_LENGTH = 6

# A pattern is scored as if it had this many more instances that are no personal data, so that few prove little.
_CONFIDENCE_SMOOTHING = 2

# Every identifier holds a digit or an at sign, perhaps spelled out. A candidate is a number written in groups,
# or a token with such a mark, up to its last letter or digit.
_MARKER_PATTERN = r"[0-9@]|[\[(]at[\])]"
_TOKEN_CHARACTER = r"""[^\s,;:=!?"'<>]"""
_CANDIDATE_PATTERN = (
    rf"(?<!{_TOKEN_CHARACTER})(?:[+(]?[0-9](?:[\x20()./-]{{0,2}}[0-9]){{5,24}}+(?![.-]?[\p{{L}}\p{{N}}@])"
    rf"|(?={_TOKEN_CHARACTER}*?(?:{_MARKER_PATTERN})){_TOKEN_CHARACTER}*[\p{{L}}\p{{N}}])"
)

_YEAR = r"(?:19|20)[0-9]{2}"
_DAY_AND_MONTH = r"[0-3]?[0-9][./-][0-3]?[0-9]"
_DATE_PATTERN = (
    rf"\A\(?(?:{_YEAR}[./-]{_DAY_AND_MONTH}|{_DAY_AND_MONTH}[./-]{_YEAR})(?![0-9])"
)

_CONTEXT_CHARACTERS = 60


def find_personal_data(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """The rows with ``personal_data``, an array of ``start``, ``end``, ``kind`` and ``confidence``.

    Seeds have confidence 1 and may overlap seeds of other kinds. A discovered identifier overlaps no seed, has
    a kind such as ``likely_phone`` and is marked wherever it occurs. Positions count code points, with the end
    exclusive. A null or empty text has no spans. Every row is kept, whatever its id, and copies teach nothing
    that one text does not. Other columns are kept unless one has the name of the result.
    """
    key = document_key(id_column, text_column)
    texts = docs.select(key.alias("key"), F.col(text_column).alias("text")).filter(
        F.col("text").rlike(_MARKER_PATTERN)
    )
    facts = {
        "valid": _is_valid(),
        "instance": F.xxhash64(F.lower("match")),
        "patterns": _lexical_patterns(),
    }
    matches = find_spans(
        texts,
        {**SEED_PATTERNS, "candidate": _CANDIDATE_PATTERN},
        {**facts, "fits": _possible_kinds()},
    )
    mentions = materialize(
        drop_overlapping_spans(matches.filter("valid").drop("valid"), "candidate"),
        "mentions",
    )

    seeds = mentions.filter(F.col("kind") != "candidate").withColumn(
        "confidence", F.lit(1.0)
    )
    learned = _bootstrap_instances(mentions, seeds, min_confidence)
    discovered = lookup_join(
        mentions.filter(F.col("kind") == "candidate").drop("kind"),
        learned,
        "instance",
        "inner",
    )
    spans = seeds.unionByName(
        discovered.withColumn("kind", F.concat(F.lit("likely_"), "kind"))
    )
    return attach_spans(
        docs,
        key,
        spans.select("key", "start", "end", "kind", "confidence"),
        "personal_data",
    )


def _bootstrap_instances(
    mentions: DataFrame, seeds: DataFrame, min_confidence: float
) -> DataFrame:
    """The instances that trusted patterns add to the seeds, with their ``kind`` and ``confidence``.

    Nothing learned is given up again, so the passes end, with the first that adds no instance.
    """
    seeds = materialize(
        seeds.select("instance", "kind", "confidence").distinct(), "seeds"
    )
    graph = materialize(_build_pattern_graph(mentions, min_confidence), "pattern-graph")
    possible = graph.select("pattern", F.explode("fits").alias("kind")).groupBy(
        "pattern", "kind"
    )
    possible = materialize(
        possible.agg(F.count("*").alias("possible")), "possible-kinds"
    )

    learned, count = seeds.limit(0), 0
    while True:
        known = lookup_join(
            graph, seeds.unionByName(learned), "instance", "inner"
        ).groupBy("pattern", "kind", "size")
        known = known.agg(
            F.sum("confidence").alias("support"),
            F.count_if(F.array_contains("fits", F.col("kind"))).alias("decided"),
        )
        undecided = F.coalesce("possible", F.lit(0)) - F.col("decided")
        confidence = F.round(F.col("support") / (F.col("size") - undecided), 6).alias(
            "confidence"
        )
        scored = lookup_join(known, possible, ["pattern", "kind"]).select(
            "pattern", "kind", confidence
        )
        vouched = lookup_join(
            graph,
            scored.filter(F.col("confidence") >= min_confidence),
            "pattern",
            "inner",
        )
        vouched = vouched.select(*learned.columns).union(learned)
        best = vouched.groupBy("instance").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        learned = materialize(
            best.join(seeds, "instance", "left_anti").select("instance", "best.*"),
            "learned",
        )
        before, count = count, learned.count()
        if count == before:
            return learned


def _build_pattern_graph(mentions: DataFrame, min_confidence: float) -> DataFrame:
    """Each ``instance`` of the patterns whose ``size`` can earn trust, with the kinds that it ``fits`` there.

    Two words that stand before several instances and never before a seed announce something else. What follows
    them fits no kind in its other patterns, so the numbers after "invoice is" count against "is".
    """
    pattern = F.explode(F.array_compact("patterns")).alias("pattern")
    phrase = F.get("patterns", 1).alias("phrase")
    edges = mentions.select("instance", "kind", "fits", phrase, pattern)
    sizes = edges.groupBy("pattern").agg(
        (F.count_distinct("instance") + _CONFIDENCE_SMOOTHING).alias("size"),
        F.every(F.col("kind") == "candidate").alias("seedless"),
    )
    promising = materialize(
        sizes.filter(
            (F.col("size") - _CONFIDENCE_SMOOTHING) / F.col("size") >= min_confidence
        ),
        "patterns",
    )
    edges = lookup_join(edges, promising.drop("seedless"), "pattern", "inner")
    edges = lookup_join(edges, promising.drop("size"), {"phrase": "pattern"})
    fits = F.when(
        F.col("seedless") & (F.col("pattern") != F.col("phrase")), None
    ).otherwise(F.col("fits"))
    return edges.groupBy("pattern", "size", "instance").agg(F.max(fits).alias("fits"))


def _possible_kinds() -> Column:
    """A seed's own kind, or the kinds that a candidate's characters do not rule out."""
    match = F.col("match")
    digits = F.regexp_replace("match", "[^0-9]", "")
    keys = F.regexp_replace("match", "[^0-9A-Za-z]", "")
    dialable = F.length(digits).between(7, 15) | (
        match.rlike(r"\A[+(]?[0-9]") & F.length(keys).between(7, 15)
    )
    four_numbers = match.rlike(r"\A[0-9]{1,3}(?:[^0-9]++[0-9]{1,3}){3}\z")
    failed_ip = four_numbers & match.rlike(SEED_PATTERNS["ip"])
    tests = {
        "email": match.rlike(r".(?:@|[\[(]at[\])])."),
        "ip": four_numbers & ~failed_ip,
        "card": F.when(
            F.length(digits).between(13, 19), _passes_luhn(digits)
        ).otherwise(False),
        "phone": dialable & ~failed_ip & ~match.rlike(_DATE_PATTERN),
    }
    possible = F.array_compact(
        F.array(*(F.when(test, kind) for kind, test in tests.items()))
    )
    return F.when(F.col("kind") == "candidate", possible).otherwise(F.array("kind"))


def _lexical_patterns() -> Column:
    """Hashes of the word before a match, of the two words before it, and of the words on both sides, or nulls."""

    def words(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)

    reach = F.lit(_CONTEXT_CHARACTERS)
    left = F.reverse(words(F.right("before", reach)))
    right = words(F.left("after", reach))
    near = F.get(left, 0)
    far = F.get(left, 1)
    next_word = F.get(right, 0)
    slot = F.lit(" _ ")
    patterns = F.array(
        F.concat(near, slot),
        F.concat(far, F.lit(" "), near, slot),
        F.concat(near, slot, next_word),
    )
    return F.transform(
        patterns, lambda pattern: F.when(pattern.isNotNull(), F.xxhash64(pattern))
    )


def _is_valid() -> Column:
    kind = F.col("kind")
    digits = F.regexp_replace("match", "[^0-9]", "")
    is_byte = r"\A0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\z"
    return (
        F.when(
            kind == "ip",
            F.forall(F.split("match", r"\."), lambda part: part.rlike(is_byte)),
        )
        .when(
            kind == "card",
            F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(
                False
            ),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == "candidate", F.length("match") >= MIN_CANDIDATE_LENGTH)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts as the cross sum of its double, and the total ends in 0."""

    def worth(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), worth),
            F.lit(0),
            lambda a, b: a + b,
        )
        % 10
        == 0
    )

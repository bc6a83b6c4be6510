"""PII detection: match fixed formats, then bootstrap other identifiers that appear in the same contexts.

Fixed-format matches are the seeds. The words around each mention form lexical patterns, and patterns and values
form a bipartite graph. Scores are propagated iteratively: a pattern has high confidence if most of its values are
labelled with the same PII type, and the unlabelled values of such patterns then inherit that type. Everything is
implemented with DataFrame operations.
"""

from __future__ import annotations

from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from sparrowmill.operators.joins import lookup_join
from sparrowmill.sources.scratch import checkpoint, checkpoint_to_parquet

# The lookbehinds and possessive quantifiers do not affect the matches; they keep matching linear on very long runs.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_TYPES = list(PII_PATTERNS)
UNKNOWN_TYPE = "unknown"
# Alphanumeric groups joined by punctuation or by a space between digits, with at least one digit overall.
IDENTIFIER_PATTERN = r"(?<![A-Za-z0-9_./-])(?=[A-Za-z_./-]*+[0-9])[A-Za-z0-9]++(?:(?:[_./-]|(?<=[0-9]) (?=[0-9]))[A-Za-z0-9]++)*+"
MIN_IDENTIFIER_DIGITS = 5
OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CONTEXT_CHARACTERS = 48


def find_personal_data(
    docs: DataFrame,
    min_confidence: float = 0.6,
    doubt: float = 2.0,
    max_turns: int | None = None,
) -> DataFrame:
    """Detect PII in documents (doc_id, text), returning doc_id and ``spans`` for each row.

    Each span has kind, start, end (in code points, end exclusive), learned and confidence. Spans are sorted by kind
    in ``PII_TYPES`` order, then by start. Fixed-format matches are leftmost and non-overlapping within a type, and
    are dropped if they fail validation: IP octets must be at most 255, cards need 13 to 19 digits and a valid Luhn
    checksum, and phone numbers need 9 to 15 digits. Learned spans never overlap fixed-format spans and inherit the
    type of their seeds. Bootstrapping stops when an iteration finds no new values, or after ``max_turns`` if set.

    A pattern's confidence is the total score of its distinct values of one type, divided by its distinct value count
    plus the smoothing term ``doubt``. Ties go to the alphabetically last type. Duplicate rows add no evidence, but
    they and rows with a null id each get their own output row. Null and empty texts have no spans, long texts are
    not truncated, empty input returns no rows and extra columns are ignored.
    """
    mentions = checkpoint_to_parquet(
        _annotate_matches(checkpoint_to_parquet(_extract_matches(docs), "matches")),
        "mentions",
    )
    learned = _bootstrap_values(mentions, min_confidence, doubt, max_turns)
    unlabelled = mentions.where(col("kind") == UNKNOWN_TYPE).select(
        "row", "doc_id", "value", "start", "end"
    )
    learned_spans = lookup_join(unlabelled, learned, ["value"]).withColumn(
        "learned", lit(True)
    )
    regex_spans = mentions.select(
        "row", "doc_id", "kind", "start", "end", lit(1.0).alias("score")
    )
    span = struct(
        "kind",
        "start",
        "end",
        isnotnull("learned").alias("learned"),
        col("score").alias("confidence"),
    )
    type_rank = array_position(lit(PII_TYPES), col("kind"))
    sorted_spans = sort_array(
        collect_list(when(type_rank > 0, struct(type_rank, span.alias("span"))))
    )
    by_row = regex_spans.unionByName(learned_spans, allowMissingColumns=True).groupBy(
        "row", "doc_id"
    )
    return by_row.agg(sorted_spans["span"].alias("spans")).drop("row")


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return one row per regex match with its context, or a row of nulls for a document with no matches."""
    regexes = {**PII_PATTERNS, UNKNOWN_TYPE: IDENTIFIER_PATTERN}
    prefiltered = docs.select(
        "doc_id",
        when(col("text").rlike("[0-9@]"), col("text")).otherwise("").alias("text"),
    )
    matched = prefiltered.withColumns(
        {
            pii_type: regexp_extract_all("text", lit(regexes[pii_type]), 0)
            for pii_type in regexes
        }
    )
    with_gaps = matched.withColumns(
        {
            f"{pii_type}_gaps": when(
                size(pii_type) > 0, split("text", regexes[pii_type])
            )
            for pii_type in regexes
        }
    ).withColumn("row", monotonically_increasing_id())

    def build_match_structs(pii_type: str) -> Column:
        gaps = col(f"{pii_type}_gaps")
        return transform(
            pii_type,
            lambda value, index: struct(
                lit(pii_type).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                length(gaps[index]).alias("gap"),
                right(gaps[index], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    return with_gaps.select(
        "row", "doc_id", inline_outer(concat(*map(build_match_structs, regexes)))
    )


def _annotate_matches(matches: DataFrame) -> DataFrame:
    """Add offsets and context patterns. Null out ``kind`` for invalid matches and unknown ones that overlap a seed."""
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    type_window = (
        Window.partitionBy("row", "kind")
        .orderBy("number")
        .rowsBetween(*cumulative_frame)
    )
    with_offsets = (
        matches.repartition("row")
        .withColumn("end", F.sum(col("gap") + length("value")).over(type_window))
        .withColumns(
            {
                "start": col("end") - length("value"),
                "kind": when(_is_valid_match(), col("kind")),
            }
        )
    )
    is_seed = col("kind") != UNKNOWN_TYPE
    doc_window = Window.partitionBy("row")
    overlaps_seed = (
        F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
        > col("start")
    ) | (
        F.min(when(is_seed, col("start"))).over(doc_window.orderBy(desc("start")))
        < col("end")
    )
    pii_type = when(is_seed | ~coalesce(overlaps_seed, lit(False)), col("kind"))
    return with_offsets.select(
        "row",
        "doc_id",
        pii_type.alias("kind"),
        "value",
        "start",
        "end",
        _context_patterns().alias("patterns"),
    )


def _is_valid_match() -> Column:
    pii_type = col("kind")
    digits = regexp_replace("value", "[^0-9]", "")
    return (
        when(pii_type == "email", True)
        .when(
            pii_type == "ip",
            col("value").rlike(rf"^{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}$"),
        )
        .when(
            pii_type == "card",
            when(length(digits).between(13, 19), _passes_luhn(digits)),
        )
        .when(pii_type == "phone", length(digits).between(9, 15))
        .otherwise(length(digits) >= MIN_IDENTIFIER_DIGITS)
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = regexp_extract_all(reverse(digits), lit("."), 0).cast(
        "array<int>"
    )
    doubled = transform(reversed_digits, lambda digit, index: digit * (1 + index % 2))
    return (
        aggregate(doubled, lit(0), lambda acc, x: acc + x - when(x > 9, 9).otherwise(0))
        % 10
        == 0
    )


def _context_patterns() -> Column:
    """Build a mention's context patterns: one word before, two before, one on each side, and two after."""
    before, after = (
        regexp_replace(lower(side), r"\s+", " ") for side in ("before", "after")
    )
    one_before, two_before = (
        regexp_substr(before, lit(regex)) for regex in (r"\S+ ?\z", r"\S+ \S+ ?\z")
    )
    one_after, two_after = (
        regexp_substr(after, lit(regex)) for regex in (r"^ ?\S+", r"^ ?\S+ \S+")
    )
    placeholder = lit("\n")
    contexts = [
        (one_before, placeholder),
        (two_before, placeholder),
        (one_before, placeholder, one_after),
        (placeholder, two_after),
    ]
    return array_compact(array(*[concat(*context) for context in contexts]))


def _bootstrap_values(
    mentions: DataFrame, min_confidence: float, doubt: float, max_turns: int | None
) -> DataFrame:
    """Iteratively label unknown values from high-confidence patterns and return (value, kind, score).

    Each value keeps its best score across iterations, so the learned set only grows and the loop terminates. It
    stops when an iteration adds no new values, or after ``max_turns`` iterations.
    """
    exploded = mentions.where(isnotnull("kind")).select(
        explode("patterns").alias("pattern"), "value", "kind"
    )
    seed_type = F.max(nullif("kind", lit(UNKNOWN_TYPE))).alias("seed_kind")
    edges = checkpoint_to_parquet(
        exploded.groupBy("pattern", "value").agg(seed_type), "pattern-graph"
    )
    unlabelled_edges = edges.where(isnull("seed_kind")).select("pattern", "value")
    learned = edges.select(
        "value", col("seed_kind").alias("kind"), lit(0.0).alias("score")
    ).limit(0)
    learned_count = 0
    for _ in islice(count(), max_turns):
        confident_patterns = checkpoint(
            _score_patterns(edges, learned, doubt).where(col("score") >= min_confidence)
        )
        candidates = (
            lookup_join(unlabelled_edges, confident_patterns, ["pattern"])
            .select(*learned.columns)
            .union(learned)
        )
        best_labels = candidates.groupBy("value").agg(F.max(struct("score", "kind")))
        learned = checkpoint(
            best_labels.toDF("value", "best").select("value", "best.kind", "best.score")
        )
        learned_count, previous_count = learned.count(), learned_count
        if learned_count == previous_count:
            break
    return learned


def _score_patterns(edges: DataFrame, learned: DataFrame, doubt: float) -> DataFrame:
    """Return (pattern, score, kind) for each pattern's highest-scoring PII type. Seed values have a score of 1."""
    scored = lookup_join(edges, learned, ["value"], "left").select(
        "pattern",
        coalesce("seed_kind", "kind").alias("kind"),
        when(isnotnull("seed_kind"), 1.0)
        .otherwise(col("score"))
        .cast("decimal(7,6)")
        .alias("score"),
    )

    def score_type(pii_type: str) -> Column:
        total = zeroifnull(F.sum(when(col("kind") == pii_type, col("score")))).cast(
            "double"
        )
        return struct(
            (total / (F.count("*") + doubt)).alias("score"), lit(pii_type).alias("kind")
        )

    return (
        scored.groupBy("pattern")
        .agg(greatest(*map(score_type, PII_TYPES)).alias("best"))
        .select("pattern", "best.*")
    )

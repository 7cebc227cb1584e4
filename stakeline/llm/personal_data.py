"""Detect personal data (PII) by matching fixed formats, then values in the same contexts. Uses no UDFs.

E-mail addresses, IP addresses, card numbers and phone numbers in standard formats are the seeds. The words around a
seed form lexical patterns such as ``call me on <number>``. Patterns and the values they match form a graph that is
scored iteratively, as in Snowball (Agichtein and Gravano, 2000): a pattern's confidence depends on the share of its
values known to be of one kind, and values matched by high-confidence patterns are labelled regardless of format.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    trim,
    when,
)

from stakeline.llm.rows import doc_id
from stakeline.operators.joins import lookup
from stakeline.runtime import Materializer, materialize, scratch

ITERATIONS = 3
MIN_CONFIDENCE = 0.7


class PiiFormat(NamedTuple):
    """A regex to search for and a SQL predicate on ``value`` that validates each match."""

    kind: str | None
    pattern: str
    check: str


_DIGITS_SQL = "regexp_replace(value, '[^0-9]', '')"

# Possessive quantifiers and lookbehinds prevent quadratic time and stack overflow on long runs without affecting matches.
SEED_FORMATS = (
    PiiFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    PiiFormat(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(value, '[.]'), part -> try_cast(part AS double) <= 255)",
    ),
    PiiFormat(
        "card",
        r"[0-9](?:[\x20-]?+[0-9])++",
        f"length({_DIGITS_SQL}) BETWEEN 14 AND 19 AND luhn_check({_DIGITS_SQL})",
    ),
    PiiFormat(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({_DIGITS_SQL}) BETWEEN 10 AND 15",
    ),
)

# Candidate identifiers: a loosely formatted e-mail address, groups of digits, or a word containing a digit.
_EMAIL_PATTERN = r"[\w.%+-]++(?:@|\x20?[\[(]at[\])]\x20?)[\w-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)*+"
_NUMBER_PATTERN = r"[+(]?[0-9]++(?!\w)(?:[\x20()./-]{1,2}+[0-9]++(?!\w))*+"
_CODE_PATTERN = r"[A-Za-z_-]*+[0-9][\w-]*+"
_CANDIDATE_FORMAT = PiiFormat(
    None,
    rf"(?<![\w.%+-])(?:{_EMAIL_PATTERN}|{_NUMBER_PATTERN}|{_CODE_PATTERN})",
    "length(value) BETWEEN 6 AND 80",
)

_FORMATS = (*SEED_FORMATS, _CANDIDATE_FORMAT)
_PREFILTER_PATTERN = r"[0-9@\[(]"
_CONTEXT_CHARS = 48
# ``key`` distinguishes duplicate rows. It can change on task retry, so it is materialized before any shuffle.
_ROW_KEY_COLUMNS = ("key", "doc_id")
_ROW_PARTITION_SQL = "PARTITION BY key"

# Pattern confidence is smoothed with a pseudocount of misses. A value of unknown kind counts as a fractional miss.
_PRIOR_MISSES = 2
_UNKNOWN_MISS_WEIGHT = 0.5


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    iterations: int = ITERATIONS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return ``doc_id, spans`` per row, where each span is ``kind, start, end, confidence, is_learned``.

    Offsets are zero-based, end-exclusive code point positions. Spans are sorted by start, then in ``SEED_FORMATS``
    order. Each format takes its leftmost non-overlapping matches and drops those that fail validation. Learned spans
    never overlap the valid matches. ``seeds`` can supply additional known identifiers of any kind as ``kind, value``.

    Null or empty text has no spans. Duplicate rows each get their spans, but a value counts as evidence only once.
    Ties between kinds resolve to the name that sorts last. Empty input gives empty output. Texts of any length are
    searched in full, in linear time; a task holds about ten copies of the text in memory.
    """
    with scratch(docs.sparkSession) as keep:
        mentions = keep(_extract_mentions(keep(_extract_matches(docs))))
        seed_values = mentions.filter("kind IS NOT NULL").select("value", "kind")
        if seeds is not None:
            seed_values = seed_values.unionByName(
                seeds.select(lower("value").alias("value"), "kind").dropna()
            )
        graph = keep(
            mentions.select("value", explode("patterns").alias("pattern")).distinct()
        )
        known_values = _bootstrap(graph, seed_values, iterations, min_confidence, keep)
        classified = lookup(
            mentions.drop("patterns"),
            known_values.withColumnRenamed("kind", "known_kind"),
            ["value"],
            "left",
        )
        span_sql = """if(known_kind IS NULL, NULL, struct(start, format, struct(
            coalesce(kind, known_kind) AS kind, start, end, confidence, kind IS NULL AS is_learned) AS span))"""
        spans = classified.groupBy(*_ROW_KEY_COLUMNS).agg(
            expr(f"sort_array(collect_list({span_sql})).span AS spans")
        )
        return materialize(spans.select("doc_id", "spans"))


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Extract each format's unvalidated matches with their context, plus one null-value row per document."""
    text = when(col("text").rlike(_PREFILTER_PATTERN), col("text"))
    format_matches = [
        struct(
            lit(format_index).alias("format"),
            lit(kind).cast("string").alias("kind"),
            regexp_extract_all("text", lit(pattern), 0).alias("found"),
            split("text", pattern).alias("gaps"),
        )
        for format_index, (kind, pattern, _) in enumerate(_FORMATS)
    ]
    # The last gap has no match after it. It is the document's placeholder row, so keep it for only one format.
    explode_matches_sql = f"""inline_outer(transform(gaps, (gap, nth) -> struct(
        nth, get(found, nth) AS value, length(gap) AS skipped,
        right(gap, {_CONTEXT_CHARS}) AS before, left(get(gaps, nth + 1), {_CONTEXT_CHARS}) AS after)))"""
    return (
        docs.select(
            monotonically_increasing_id().alias("key"), doc_id(), text.alias("text")
        )
        .select(*_ROW_KEY_COLUMNS, inline(array(*format_matches)))
        .selectExpr(
            *_ROW_KEY_COLUMNS,
            "format",
            "kind",
            f"{explode_matches_sql} AS (nth, value, skipped, before, after)",
        )
        .filter("value IS NOT NULL OR format = 0")
    )


def _extract_mentions(matches: DataFrame) -> DataFrame:
    """Return valid seed matches and candidates (null kind) that do not overlap them, with offsets and patterns."""
    end = expr(
        f"sum(skipped + length(value)) OVER ({_ROW_PARTITION_SQL}, format ORDER BY nth)"
    )
    with_offsets = (
        matches.repartition("key")
        .withColumn("end", end)
        .withColumn("start", expr("end - length(value)"))
    )
    checks = " ".join(
        f"WHEN {format_index} THEN {check}"
        for format_index, (_, _, check) in enumerate(_FORMATS)
    )
    overlaps_seed = f"""
        max(if(kind IS NULL, NULL, end)) OVER ({_ROW_PARTITION_SQL} ORDER BY start NULLS LAST) > start
        OR min(if(kind IS NULL, NULL, start)) OVER ({_ROW_PARTITION_SQL} ORDER BY start DESC NULLS LAST) < end"""
    return (
        with_offsets.filter(f"value IS NULL OR CASE format {checks} END")
        .withColumn("is_covered", expr(f"kind IS NULL AND ({overlaps_seed})"))
        .filter("is_covered IS NOT TRUE")
        .select(
            *_ROW_KEY_COLUMNS,
            "format",
            "kind",
            "start",
            "end",
            lower("value").alias("value"),
            _build_context_patterns(),
        )
    )


def _build_context_patterns() -> Column:
    """Build patterns from a placeholder for the value's shape plus one or two preceding words, or one on each side."""
    before, after = (
        regexp_replace(lower(side), "[0-9]+", "0") for side in ("before", "after")
    )
    word_before = regexp_extract(before, r"(\S+)\s*$", 1)
    second_word_before = regexp_extract(before, r"(\S+)\s+\S+\s*$", 1)
    word_after = regexp_extract(after, r"^\s*(\S+)", 1)
    value = col("value")
    placeholder = (
        when(value.rlike(r"@|[\[(]at"), "<address>")
        .when(value.rlike("[A-Za-z]"), "<code>")
        .otherwise("<number>")
    )
    templates = [
        (word_before, placeholder),
        (second_word_before, word_before, placeholder),
        (word_before, placeholder, word_after),
    ]
    patterns = array_distinct(
        array(*(trim(concat_ws(" ", *parts)) for parts in templates))
    )
    context_word_regex = r"\p{L}.*<|>.*\p{L}"
    return when(
        value.isNotNull(),
        F.filter(patterns, lambda pattern: pattern.rlike(context_word_regex)),
    ).alias("patterns")


def _bootstrap(
    graph: DataFrame,
    seeds: DataFrame,
    iterations: int,
    min_confidence: float,
    keep: Materializer,
) -> DataFrame:
    """Expand the seeds for ``iterations`` rounds or until no values are added, returning ``value, kind, confidence``."""
    known_values = keep(_select_best_kind(seeds.withColumn("confidence", lit(1.0))))
    known_count = known_values.count()
    for _ in range(iterations):
        trusted_patterns = keep(
            _score_patterns(graph, known_values).filter(
                col("confidence") >= min_confidence
            )
        )
        known_values = keep(
            _select_best_kind(
                known_values.unionByName(
                    lookup(graph, trusted_patterns, ["pattern"]).drop("pattern")
                )
            )
        )
        previous_count = known_count
        known_count = known_values.count()
        if known_count == previous_count:
            break
    return known_values


def _score_patterns(graph: DataFrame, known_values: DataFrame) -> DataFrame:
    """Return ``pattern, kind, confidence``: each pattern's most likely kind and its smoothed share of the evidence."""
    evidence_by_kind = (
        lookup(graph, known_values, ["value"], "left")
        .groupBy("pattern", "kind")
        .agg(
            expr(
                f"sum(cast(coalesce(confidence, {_UNKNOWN_MISS_WEIGHT}) AS decimal(8, 6))) AS evidence"
            )
        )
    )
    pattern_stats = evidence_by_kind.groupBy("pattern").agg(
        expr("max(struct(evidence, kind)) FILTER (WHERE kind IS NOT NULL) AS best"),
        F.sum("evidence").alias("total"),
    )
    return pattern_stats.selectExpr(
        "pattern",
        "best.kind",
        f"double(best.evidence) / (total + {_PRIOR_MISSES}) confidence",
    )


def _select_best_kind(candidates: DataFrame) -> DataFrame:
    best = candidates.groupBy("value").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")

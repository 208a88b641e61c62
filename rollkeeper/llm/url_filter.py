"""Check web captures against the URL blocklist as of their fetch time, using only native DataFrame operations.

The blocklist is a change log with columns ``pattern``, ``action``, ``category``, ``listed_at`` and ``expires_at``.
The action is ``block``, ``allow`` (an exception) or ``remove``. A host pattern also matches its subdomains.
A path pattern matches that path and its subpaths on that exact host, with or without ``www.``. Matching
ignores scheme, user info, port, query, fragment and host case. Timestamps are cast to ``timestamp_ntz``.
URLs may be of any length, duplicate captures each get a verdict, and an empty blocklist blocks nothing.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    greatest,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_url_decode,
    when,
)

from rollkeeper.llm.documents import with_derived_columns
from rollkeeper.llm.interval_join import join_as_of
from rollkeeper.plans.joins import salted_lookup_join
from rollkeeper.plans.ordered import Scanner, next_non_null, apply_ordered_by_key
from rollkeeper.plans.scratch import materialize, observe_metrics

# Precedence, highest first, for entries with the same pattern and timestamp.
ACTIONS = ("block", "allow", "remove")

_URL_PARTS = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]]*+\]|[^/?#:]*+)[^/?#]*+([^?#]*+)"
_VERDICT_COLUMNS = ("action", "pattern", "category", "valid_from", "valid_to")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the normalized ``pattern``, ``action``, ``category``, ``valid_from`` and ``valid_to`` (exclusive).

    An entry is valid until it expires or the pattern's next entry supersedes it; ``valid_to`` is null if neither
    happens. Ties on timestamp and action resolve to the longest-lasting entry. Entries without a host, a known
    action or ``listed_at`` are ignored.
    """
    labels, segments = _parse_url(col("pattern"))
    pattern = when(size(segments) > 0, _path_pattern(labels, segments)).otherwise(
        array_join(labels, ".")
    )
    rank = array_position(lit(list(ACTIONS)), lower("action"))
    start, expiry = (
        col(name).cast("timestamp_ntz") for name in ("listed_at", "expires_at")
    )
    entry = struct(
        rank.alias("rank"),
        (start - expiry).alias("shortness"),
        "category",
        expiry.alias("expiry"),
    )
    valid_entries = entries.filter((rank > 0) & start.isNotNull() & (size(labels) > 0))
    deduplicated = valid_entries.groupBy(
        pattern.alias("pattern"), start.alias("valid_from")
    ).agg(F.min(entry).alias("entry"))

    def add_next_entry_time(df: DataFrame, scanner: Scanner) -> DataFrame:
        return scanner.scan(
            df, [col("valid_from")], next_entry=next_non_null("valid_from")
        )

    intervals = apply_ordered_by_key(
        materialize(deduplicated, "list-entries"), ["pattern"], add_next_entry_time
    ).select(
        "pattern",
        element_at(lit(list(ACTIONS)), col("entry.rank").cast("int")).alias("action"),
        "entry.category",
        "valid_from",
        least("next_entry", "entry.expiry").alias("valid_to"),
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the matching interval's columns to each row of ``captures`` (``url``, ``fetched_at``).

    The most specific matching pattern that is valid at fetch time applies. If none matches, as with a null URL or
    timestamp, ``blocked`` is false and the interval columns are null. Existing columns with the same names are
    overwritten. Pass only the columns you need, since the final join may shuffle them.
    """
    host = substring_index("pattern", "/", 1)
    depth = regexp_count("pattern", lit("/"))
    intervals, max_depths = observe_metrics(
        build_validity_intervals(entries),
        labels=F.max(size(split(host, r"\."))),
        segments=F.max(depth),
    )
    intervals = materialize(intervals, "list-intervals")
    visit_columns = [
        col("url").cast("string"),
        col("fetched_at").cast("timestamp_ntz").alias("time"),
    ]
    visits = captures.select(*visit_columns).dropna()
    candidates = _expand_candidate_patterns(
        visits, max_depths.get["labels"] or 0, max_depths.get["segments"] or 0
    )
    verdicts = materialize(_most_specific_matches(candidates, intervals), "verdicts")

    def join_verdicts(df: DataFrame) -> DataFrame:
        joined = salted_lookup_join(df, verdicts, ["url", "time"])
        return joined.withColumn("blocked", col("action").eqNullSafe("block"))

    return with_derived_columns(
        captures, visit_columns, join_verdicts, ["blocked", *_VERDICT_COLUMNS]
    )


def _most_specific_matches(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the most specific matching interval for each (``url``, ``time``) that has a match."""
    matches = join_as_of(candidates, intervals, "pattern", "time")
    best_matches = matches.groupBy("url", "time").agg(
        max_by("interval", "specificity").alias("interval")
    )
    return best_matches.select(
        "url", "time", *(f"interval.{name}" for name in _VERDICT_COLUMNS)
    )


def _expand_candidate_patterns(
    visits: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each visit into one row per ``pattern`` that could match it, up to the blocklist's maximum depth."""
    labels = col("labels")
    segments = col("segments")

    def build_domain_suffix(_: Column, depth: Column) -> Column:
        return array_join(F.slice(labels, -depth - 1, depth + 1), ".")

    def build_path_prefix(_: Column, depth: Column) -> Column:
        return _path_pattern(labels, F.slice(segments, 1, depth + 1))

    domains = transform(F.slice(labels, 1, max_labels), build_domain_suffix)
    paths = transform(F.slice(segments, 1, max_segments), build_path_prefix)
    parsed = visits.withColumns(
        dict(zip(("labels", "segments"), _parse_url(col("url"))))
    )
    return parsed.select(
        "url",
        "time",
        posexplode(concat(domains, paths)).alias("specificity", "pattern"),
    )


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments, percent-decoding the path and resolving dot segments."""
    host, path = (
        regexp_extract(btrim(url, lit(string.whitespace)), _URL_PARTS, group)
        for group in (1, 2)
    )
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    unresolved = array_remove(array_remove(split(decoded, "/"), ""), ".")
    resolved = aggregate(unresolved, array().cast("array<string>"), resolve_segment)
    segments = when(array_contains(unresolved, ".."), resolved).otherwise(unresolved)
    return array_remove(split(lower(host), r"\."), ""), segments


def _path_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws(
        "/", regexp_replace(array_join(labels, "."), r"^www\.", ""), segments
    )

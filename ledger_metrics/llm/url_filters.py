"""Point-in-time URL filtering: check each capture against the lists as of its fetch time.

Each list is a changelog of timestamped entries. The entries for a pattern are converted to validity
intervals, each ending where the next begins. Every capture is exploded into the few patterns that
could match it, and an as-of join finds the interval that contains its fetch time.

The join is an ordered scan over the union of captures and intervals, with skewed hosts split into
slices. This avoids join fan-out, no matter how often an entry has changed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    btrim,
    col,
    concat_ws,
    explode,
    flatten,
    least,
    length,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract,
    sequence,
    split,
    struct,
    transform,
    when,
)

from ledger_metrics.scaling.scratch import materialize
from ledger_metrics.scaling.sequences import (
    KeyedSequences,
    next_non_null,
    previous_non_null,
)
from ledger_metrics.scaling.skew import look_up

# In ascending precedence, to break ties between entries with the same list, pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Extracts the host and path of a URL or pattern. Scheme, user, port, query, fragment are optional.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert timestamped entries to the intervals during which each blocks or allows its pattern.

    Each entry has a `list_name`, a `pattern`, an `action` from ACTIONS and a `listed_at` timestamp.
    A pattern is a domain, which also matches subdomains, and an optional path, which also matches
    subpaths. Intervals run from `valid_from` (inclusive) to `valid_to` (exclusive), and null means
    unbounded: an entry without a timestamp applies from the beginning. Entries with no host or an
    unknown action are ignored, and duplicates count once.
    """
    host, segments = _parse_url(col("pattern"))
    action_rank = array_position(lit(list(ACTIONS)), col("action"))
    changes = materialize(
        entries.filter((host != "") & (action_rank > 0))
        .withColumn("pattern", _build_pattern(host, segments))
        .groupBy("list_name", "pattern", col("listed_at").alias("valid_from"))
        .agg(max_by("action", action_rank).alias("action"))
    )
    sequences = KeyedSequences(changes, ["list_name", "pattern"], ["valid_from"])
    return sequences.scan(
        changes,
        keep=col("action") != "remove",
        valid_to=next_non_null(col("valid_from")),
    )


def with_url_verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `blocked` flag and the matching `entry` for each capture's `url` as of `fetched_at`.

    `entry` is a row from `build_validity_intervals`, or null if none matched. The most specific
    active pattern takes precedence: longest host, then longest path. Ties prefer a block, then the
    first list by name. Host matching ignores case, port and a trailing dot; path matching is exact.

    Null URLs and URLs without a host are not blocked. Captures without a fetch time use the latest
    state of the lists. All rows are preserved, including duplicates. Existing `blocked` and `entry`
    columns are replaced. Either input may be empty.
    """
    intervals = materialize(build_validity_intervals(entries))
    capture_key = struct("url", "fetched_at")
    # Store the key for the final join in `blocked`, since that column is overwritten anyway.
    keyed = captures.withColumn("blocked", capture_key).drop("entry")
    distinct_captures = captures.select(capture_key.alias("capture")).distinct()
    active_matches = _join_as_of(_build_probes(distinct_captures, intervals), intervals)

    host, segments = _parse_url(col("entry.pattern"))
    precedence = struct(
        -length(host),
        -F.size(segments),
        col("entry.action") != "block",
        "entry.list_name",
    )
    best_matches = active_matches.groupBy(col("capture").alias("blocked")).agg(
        min_by("entry", precedence).alias("entry")
    )
    joined = look_up(keyed, materialize(best_matches), "blocked", "left").drop(
        "blocked"
    )
    return joined.withColumn("blocked", col("entry.action").eqNullSafe("block"))


def _build_probes(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each capture to every list and pattern that matches it, regardless of validity time."""
    host, segments = _parse_url(col("pattern"))
    max_sizes = intervals.agg(
        F.max(F.size(_split_host_labels(host))), F.max(F.size(segments))
    ).first()
    patterns = _covering_patterns(
        col("capture.url"), max_sizes[0] or 1, max_sizes[1] or 0
    )
    listed_patterns = materialize(intervals.select("pattern", "list_name").distinct())
    candidates = captures.withColumn("pattern", explode(patterns))
    return materialize(look_up(candidates, listed_patterns, "pattern"))


def _join_as_of(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Inner join probes, by list and pattern, to the interval (`entry`) active at fetch time."""
    keys = ["list_name", "pattern"]
    fetched_at = col("capture.fetched_at")
    interval_starts = intervals.select(
        *keys, struct("*").alias("interval")
    ).withColumns(
        {
            "is_last": lit(False),
            "at": col("interval.valid_from"),
            "is_fetch": lit(False),
        }
    )
    fetches = probes.withColumns(
        {"is_last": fetched_at.isNull(), "at": fetched_at, "is_fetch": lit(True)}
    )
    timeline = interval_starts.unionByName(fetches, allowMissingColumns=True)
    latest = KeyedSequences(timeline, keys, ["is_last", "at", "is_fetch"]).scan(
        timeline, keep=col("is_fetch"), entry=previous_non_null(col("interval"))
    )
    is_active = col("entry.valid_to").isNull() | (fetched_at < col("entry.valid_to"))
    return latest.filter(col("entry").isNotNull() & is_active).select(
        "capture", "entry"
    )


def _covering_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return all combinations of a URL's domain suffixes and path prefixes, within the limits."""
    host, segments = _parse_url(url)

    def build_combinations(parts: Column) -> Column:
        labels, path = parts["labels"], parts["segments"]
        sizes = sequence(lit(1), least(F.size(labels), lit(max_labels)))
        domains = transform(
            sizes, lambda size: array_join(F.slice(labels, -size, size), ".")
        )
        depths = sequence(lit(0), least(F.size(path), lit(max_segments)))
        return flatten(
            transform(
                domains,
                lambda domain: transform(
                    depths, lambda n: _build_pattern(domain, F.slice(path, 1, n))
                ),
            )
        )

    parts = struct(_split_host_labels(host).alias("labels"), segments.alias("segments"))
    return flatten(transform(when(host != "", array(parts)), build_combinations))


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Return the lowercase host, trimmed of wildcards and dots, and the path segments."""
    host = btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("*."))
    return host, array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _split_host_labels(host: Column) -> Column:
    return split(host, r"\.")


def _build_pattern(host: Column, segments: Column) -> Column:
    return concat_ws("/", host, segments)

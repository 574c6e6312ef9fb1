"""Point-in-time URL list matching: each capture is matched against the entries that were valid at its fetch time.

Dated entries are converted to validity intervals, and the as-of join is implemented with equi-joins only. Each
interval is bucketed into the one or two cells it overlaps, in the finest grid whose cells are longer than the
interval. A capture probes its own cell in each grid that its pattern uses. Intervals for one pattern and list never
overlap, so at most 18 share a cell no matter how often a hot host was listed, and that host's captures are never
sorted or collected into a single partition.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.llm import urls
from rooftally.llm.frames import store
from rooftally.operators.groups import lookup_join

_ENTRY_KEYS = ["list_name", "pattern"]
# Sentinel end for open intervals, in epoch microseconds (after the year 9999).
_MAX_TIMESTAMP_MICROS = 2**58


def build_validity_intervals(
    entries: DataFrame, ttl: datetime.timedelta | None = None
) -> DataFrame:
    """Return ``list_name``, ``pattern``, ``valid_from`` and an exclusive ``valid_to`` (null for open intervals).

    An entry records that a ``pattern`` was added to (``listed``) or removed from a list at ``dated_at``. It is valid
    until that list's next entry for the pattern or until ``ttl`` expires, whichever comes first. A pattern is a domain
    with an optional path; its scheme, port and query are stripped. On timestamp ties, additions take precedence.
    Entries missing a host, ``dated_at`` or ``listed`` are dropped, duplicates count once, and a null ``list_name`` is
    treated as a separate list.
    """
    host = urls.host("pattern")
    valid_entries = entries.filter(
        host.isNotNull() & F.expr("dated_at IS NOT NULL AND listed IS NOT NULL")
    )
    pattern = F.concat_ws("/", host, urls.path_segments("pattern")).alias("pattern")
    normalized = valid_entries.select("list_name", pattern, "dated_at", "listed")
    events = store(
        normalized.groupBy(*_ENTRY_KEYS, "dated_at").agg(
            F.bool_or("listed").alias("listed")
        )
    )
    events = events.withColumn("day", F.to_date("dated_at"))

    # Partition each pattern's window by day; only the first entry of each day enters the cross-day window.
    days = events.groupBy(*_ENTRY_KEYS, "day").agg(F.min("dated_at").alias("first"))
    days = days.select(
        *_ENTRY_KEYS,
        "day",
        F.lead("first")
        .over(Window.partitionBy(*_ENTRY_KEYS).orderBy("day"))
        .alias("later"),
    )
    next_in_day = F.lead("dated_at").over(
        Window.partitionBy(*_ENTRY_KEYS, "day").orderBy("dated_at")
    )
    valid_to = F.coalesce(next_in_day, "later")
    if ttl is not None:
        valid_to = F.least(valid_to, F.col("dated_at") + F.lit(ttl))
    intervals = lookup_join(events, days, ["pattern", "list_name", "day"]).withColumn(
        "valid_to", valid_to
    )
    return intervals.filter("listed").select(
        *_ENTRY_KEYS, F.col("dated_at").alias("valid_from"), "valid_to"
    )


def _to_epoch_micros(column: str, timestamp_type: str) -> Column:
    if timestamp_type == "timestamp":
        return F.unix_micros(column)
    return F.expr(
        f"timestampdiff(MICROSECOND, timestamp_ntz '1970-01-01', cast({column} AS timestamp_ntz))"
    )


def _bucket_intervals(intervals: DataFrame, timestamp_type: str) -> DataFrame:
    """Emit each interval as an ``entry`` per ``cell`` it overlaps (one or two). Cells span ``2**grid`` microseconds."""
    typed = intervals.select(
        *_ENTRY_KEYS,
        *(F.col(name).cast(timestamp_type) for name in ("valid_from", "valid_to")),
    )
    start = _to_epoch_micros("valid_from", timestamp_type)
    stop = F.coalesce(
        _to_epoch_micros("valid_to", timestamp_type), F.lit(_MAX_TIMESTAMP_MICROS)
    )
    spans = typed.select(
        "pattern",
        F.struct("*").alias("entry"),
        start.alias("start"),
        stop.alias("stop"),
    )
    with_grid = spans.filter("start < stop").selectExpr(
        "*", "4 * length(hex(stop - start)) AS grid"
    )
    return with_grid.selectExpr(
        "*",
        "explode(sequence(shiftright(start, grid), shiftright(stop - 1, grid))) AS cell",
    )


def _expand_candidate_patterns(
    captures: DataFrame, bucketed_intervals: DataFrame
) -> DataFrame:
    """Explode each capture into its parent domains and path prefixes, up to the maximum depth of the listed patterns."""
    max_depths = bucketed_intervals.agg(
        F.max(F.size(urls.host_labels("pattern"))),
        F.max(F.size(urls.path_segments("pattern"))),
    ).first()
    max_labels = max_depths[0] or 1
    max_segments = max_depths[1] or 0
    return (
        captures.withColumns(
            {"host": urls.host_labels("url"), "path": urls.path_segments("url")}
        )
        .filter("size(host) > 0 AND instant IS NOT NULL")
        .selectExpr(
            "*", f"explode(sequence(1, least(size(host), {max_labels}))) AS labels"
        )
        .selectExpr(
            "*", f"explode(sequence(0, least(size(path), {max_segments}))) AS segments"
        )
        .selectExpr(
            "capture",
            "instant",
            "concat_ws('/', array_join(slice(host, -labels, labels), '.'), slice(path, 1, segments)) AS pattern",
        )
    )


def match_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``fetched_at`` with a ``listed`` flag and the matching ``entries``.

    An interval from :func:`build_validity_intervals` matches if it contains ``fetched_at``, its domain is the URL's
    host or a parent domain, and its path, if any, equals the URL's path or is a whole-segment prefix of it. Entries are
    sorted by list and pattern. Captures without a host or timestamp match nothing, and duplicate rows are preserved.
    """
    timestamp_type = (
        "timestamp"
        if dict(captures.dtypes)["fetched_at"] == "timestamp"
        else "timestamp_ntz"
    )
    bucketed_intervals = store(_bucket_intervals(intervals, timestamp_type))
    timestamped = captures.select(
        "page_id",
        "url",
        "fetched_at",
        _to_epoch_micros("fetched_at", timestamp_type).alias("instant"),
    )
    keyed_captures = timestamped.withColumn(
        "capture", F.unhex(F.md5(F.to_json(F.struct("page_id", "url", "instant"))))
    )

    grids = bucketed_intervals.groupBy("pattern").agg(
        F.collect_set("grid").alias("grids")
    )
    probes = lookup_join(
        _expand_candidate_patterns(keyed_captures, bucketed_intervals),
        grids,
        ["pattern"],
        "inner",
    )
    probes = probes.selectExpr(
        "capture", "instant", "pattern", "explode(grids) AS grid"
    )
    probes = probes.withColumn("cell", F.expr("shiftright(instant, grid)"))
    matches = lookup_join(
        probes, bucketed_intervals, ["pattern", "grid", "cell"], "inner"
    ).filter("start <= instant AND instant < stop")
    entries_by_capture = store(
        matches.groupBy("capture").agg(
            F.sort_array(F.collect_set("entry")).alias("entries")
        )
    )
    return lookup_join(keyed_captures, entries_by_capture, ["capture"]).selectExpr(
        "page_id",
        "url",
        "fetched_at",
        "entries IS NOT NULL AS listed",
        "coalesce(entries, array()) AS entries",
    )

"""Log ingestion: collector request bodies to flat action lines, routed by day and action type.

A body is a JSON envelope of device fields plus ``data``, an array of actions. Flattening gives one
line per action: the action's fields merged over the envelope's (the action wins a clash), kept
as JSON with every value's own type (a quoted number stays quoted). Parsing goes through Spark's
``variant`` type, so no field list is needed and unknown fields pass through.

The same column functions serve a table and a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import epoch_ms_to_utc, utc_wall_clock
from marketlake.plans.behavior import calendar, has_device, on_calendar


def flatten_actions(posts: DataFrame, body: str = "body", arrival: str = "received_at",
                    dedupe: bool = True, fields: Sequence[str] = ()) -> DataFrame:
    """One row per action: ``post_id, action_index, dt, act, event_time, line``.

    Copies of a post (same ``post_id``) count once. Bodies that do not parse, or whose ``data`` is
    missing, not an array or empty, give no rows. ``event_time`` is the action's ``acttime``
    (epoch ms, quoted allowed) or, failing that, the arrival time; ``dt`` is its UTC day.
    ``fields`` adds merged fields as text columns, taken from the same parse.
    """
    if dedupe:
        posts = posts.dropDuplicates(["post_id"])
    parsed = F.from_json(F.col(body), "map<string,variant>")
    envelope = F.map_filter(parsed, lambda k, v: k != F.lit("data"))
    data = F.try_variant_get(parsed.getItem("data"), "$", "array<variant>")
    exploded = posts.select("post_id", utc_wall_clock(posts, arrival).alias("_arrived"), envelope.alias("_env"),
                            F.posexplode(data).alias("action_index", "_action"))
    action = F.coalesce(F.try_variant_get(F.col("_action"), "$", "map<string,variant>"),
                        F.create_map().cast("map<string,variant>"))
    with_action = exploded.withColumn("_a", action)
    merged = F.map_concat(
        F.map_filter("_env", lambda k, v: ~F.array_contains(F.map_keys(F.col("_a")), k)), F.col("_a"))
    acttime = F.try_variant_get(F.col("_a").getItem("acttime"), "$", "bigint")
    event_time = F.coalesce(epoch_ms_to_utc(acttime), F.col("_arrived"))
    act = F.try_variant_get(F.col("_a").getItem("act"), "$", "string")
    extra = [F.try_variant_get(merged.getItem(f), "$", "string").alias(f) for f in fields]
    return with_action.select(
        "post_id", F.col("action_index").cast("int"), F.to_date(event_time).alias("dt"), act.alias("act"),
        event_time.alias("event_time"), F.to_json(merged).alias("line"), *extra)


def line_field(name: str, sql_type: str = "string", line: str = "line") -> Column:
    """A field of a flattened line, typed leniently (quoted numbers accepted)."""
    value = F.from_json(F.col(line), "map<string,variant>").getItem(name)
    return F.try_variant_get(value, "$", sql_type)


def envelope_launches(posts: DataFrame) -> DataFrame:
    """``(dt, xaid)`` of every launch in collector bodies, by the launch's UTC day."""
    actions = flatten_actions(posts, fields=["xaid"])
    return actions.where((F.col("act") == F.lit("1")) & has_device()).select("dt", "xaid")


def daily_active_from_launches(launches: DataFrame) -> DataFrame:
    counts = launches.groupBy("dt").agg(F.count_distinct("xaid").alias("num"))
    return on_calendar(calendar(launches), counts)


def envelope_daily_active_users(posts: DataFrame) -> DataFrame:
    """Daily active devices straight from collector bodies, zero-filled over the calendar."""
    return daily_active_from_launches(envelope_launches(posts))


# ---------------------------------------------------------------- shipper-side rules

def normalize_log_types(col: str | Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply ordered regular-expression rewrites, e.g. ``("video_info", "videoInfo")``."""
    c = F.col(col) if isinstance(col, str) else col
    for pattern, replacement in rules:
        c = F.regexp_replace(c, pattern, replacement)
    return c


def extract_route_key(col: str | Column, regex: str, group: int = 1) -> Column:
    """The first capture group of ``regex`` as a routing key; no match gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, regex, group), F.lit(""))


def assign_event_time(line: str | Column, field: str = "acttime", fallback: str | Column = "arrived_at") -> Column:
    """The line's epoch-ms event time, or the fallback (arrival) time when absent or not a number."""
    c = F.col(line) if isinstance(line, str) else line
    ms = F.try_variant_get(F.from_json(c, "map<string,variant>").getItem(field), "$", "bigint")
    fb = F.col(fallback) if isinstance(fallback, str) else fallback
    return F.coalesce(epoch_ms_to_utc(ms), fb.cast("timestamp_ntz"))


def routed_lines(lines: DataFrame) -> DataFrame:
    """Raw action lines with the folder they belong in: ``dt``, ``act`` and the unchanged ``log``.

    ``act`` is cut from the text without parsing it: the digit right after the first ``"act":`` that has one,
    else NULL. ``dt`` is the UTC day of the line's own time, or of its arrival when it has none.
    """
    return lines.select(F.to_date(assign_event_time("log")).alias("dt"),
                        extract_route_key("log", '"act":([0-9])').alias("act"), "log")

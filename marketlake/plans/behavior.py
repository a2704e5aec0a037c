"""User-behaviour warehouse: raw app-action lines to detail, summary and report tables.

A user is a device (``xaid``). Every report is built from the cleaned detail of one action type,
and every report carries ``dt`` as a column, so one run covers any range of days.

Cleaning rule shared by all action types: keep one row per distinct raw line within a day (the
duplicate test runs on the raw text, before parsing), parse the line once, drop rows without a
device id, and type each field leniently (quoted numbers accepted, bad values NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.functions.columns import (day_from_key, decode_codes, epoch_ms_to_utc, lenient_json_fields,
                                          local_date_hour, safe_ratio, with_json_fields)

# Action codes carried in the ``act`` field and landing folder.
LAUNCH, CLICK, ITEM_VIEW, LIST_VIEW, CRASH = 1, 2, 3, 4, 5

# Fields every action line carries: (json key, column, type).
COMMON_FIELDS = [
    ("uid", "user_id", "bigint"),
    ("xaid", "xaid", "string"),
    ("platform", "platform", "tinyint"),
    ("ver", "ver", "string"),
    ("vercode", "vercode", "string"),
    ("net", "net", "bigint"),
    ("brand", "brand", "string"),
    ("model", "model", "string"),
    ("display", "display", "string"),
    ("osver", "osver", "string"),
    ("acttime", "acttime", "bigint"),
]

# Fields of each action type beyond the common ones.
ACTION_FIELDS = {
    LAUNCH: [("ad_status", "ad_status", "tinyint"), ("loading_time", "loading_time", "bigint")],
    CLICK: [("goods_id", "goods_id", "bigint"), ("location", "location", "tinyint")],
    ITEM_VIEW: [("goods_id", "goods_id", "bigint"), ("stay_time", "stay_time", "bigint"),
                ("loading_time", "loading_time", "bigint")],
    LIST_VIEW: [("loading_time", "loading_time", "bigint"), ("loading_type", "loading_type", "tinyint"),
                ("goods_num", "goods_num", "tinyint")],
    CRASH: [],
}

# Platform codes of the two mobile platforms.
PLATFORM_LABELS = {1: "android", 2: "ios"}
# Network codes: 0 unknown, 1 WIFI, 2-5 the mobile generations.
NET_LABELS = {0: "unknown", 1: "WIFI", 2: "2G", 3: "3G", 4: "4G", 5: "5G"}


def has_device(xaid: str | Column = "xaid") -> Column:
    c = F.col(xaid) if isinstance(xaid, str) else xaid
    return c.isNotNull() & (c != F.lit(""))


def clean_actions(action_log: DataFrame, act: int) -> DataFrame:
    """Typed detail rows of one action type, one per distinct raw line of a day."""
    fields = COMMON_FIELDS + ACTION_FIELDS[act]
    lines = (action_log
             .where(F.col("act") == F.lit(str(act)))
             .select("dt", "log")
             .distinct())
    parsed = with_json_fields(lines, "log", fields, keep=[day_from_key("dt").alias("dt")])
    return parsed.where(has_device())


def unique_actions(action_log: DataFrame, fields: list[tuple[str, str, str]], *acts: int) -> DataFrame:
    """Clean actions of the given types (default: all) with ``dt``, ``act``, ``xaid`` and ``fields`` only.

    The rows are those of ``clean_actions``. Lines are told apart by a SHA-256 of their text, so what
    is shuffled is a digest and the chosen fields instead of whole lines.
    """
    lines = action_log.where(F.col("act").isin(*map(str, acts))) if acts else action_log
    digest = F.unhex(F.sha2(F.col("log").cast("binary"), 256)).alias("line")
    parsed = with_json_fields(lines, "log", [("xaid", "xaid", "string"), *fields],
                              keep=[day_from_key("dt").alias("dt"), F.col("act").try_cast("int").alias("act"), digest])
    return parsed.where(has_device()).distinct().drop("line")


def all_action_fields() -> list[tuple[str, str, str]]:
    """The common fields plus every action type's own, each once."""
    fields = {key: (key, name, t) for key, name, t in COMMON_FIELDS}
    for act_fields in ACTION_FIELDS.values():
        fields.update({key: (key, name, t) for key, name, t in act_fields})
    return list(fields.values())


def clean_all_actions(action_log: DataFrame) -> DataFrame:
    """Clean rows of every action type in one pass: one distinct over ``(dt, act, log)`` and one
    parse, carrying the union of all fields and ``act`` as an int. ``detail_of`` cuts one type's
    detail table from it; the result equals ``clean_actions`` for that type."""
    lines = action_log.select("dt", "act", "log").distinct()
    parsed = with_json_fields(lines, "log", all_action_fields(),
                              keep=[day_from_key("dt").alias("dt"), F.col("act").try_cast("int").alias("_act")])
    return parsed.where(has_device())


def detail_of(all_actions: DataFrame, act: int) -> DataFrame:
    cols = ["dt"] + [name for _, name, _ in COMMON_FIELDS + ACTION_FIELDS[act]]
    return all_actions.where(F.col("_act") == act).select(*cols)


def clean_launches(action_log: DataFrame) -> DataFrame:
    return clean_actions(action_log, LAUNCH)


def clean_clicks(action_log: DataFrame) -> DataFrame:
    return clean_actions(action_log, CLICK)


def clean_item_views(action_log: DataFrame) -> DataFrame:
    return clean_actions(action_log, ITEM_VIEW)


def clean_list_views(action_log: DataFrame) -> DataFrame:
    return clean_actions(action_log, LIST_VIEW)


def clean_crashes(action_log: DataFrame) -> DataFrame:
    return clean_actions(action_log, CRASH)


# ---------------------------------------------------------------- daily activity and calendar

def device_activity(launches: DataFrame) -> DataFrame:
    """``(dt, xaid, times)``: launches per device per day, the shared activity summary.

    A device that holds a large share of launches is absorbed by the partial (map-side) count.
    """
    return launches.groupBy("dt", "xaid").agg(F.count(F.lit(1)).alias("times"))


def calendar(days: DataFrame, col: str = "dt") -> DataFrame:
    """Every day from the earliest to the latest ``col`` value, one row each.

    The bounds come from a global min/max (a partial aggregate); the calendar itself holds one
    row per day, so it stays small whatever the data volume.
    """
    bounds = days.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("dt"))


def on_calendar(days: DataFrame, counts: DataFrame, value: str = "num") -> DataFrame:
    """Left-join per-day counts onto the calendar, with 0 for missing days."""
    return (days.join(counts, "dt", "left")
            .select("dt", F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value)))


def with_growth(counts: DataFrame, value: str = "num") -> DataFrame:
    """Add ``day_ratio`` and ``week_ratio`` against 1 and 7 calendar days earlier.

    ``counts`` must hold one row per calendar day; earlier days outside it give NULL, and so does
    a zero base. The frame has one row per day, so a single ordered window is cheap.
    """
    w = Window.orderBy("dt")
    prev1 = F.lag(value, 1).over(w)
    prev7 = F.lag(value, 7).over(w)
    return counts.select(
        "dt", value,
        safe_ratio(F.col(value) - prev1, prev1).alias("day_ratio"),
        safe_ratio(F.col(value) - prev7, prev7).alias("week_ratio"))


def new_devices(activity: DataFrame) -> DataFrame:
    """``(dt, xaid)``: each device once, on the first day it launched."""
    return activity.groupBy("xaid").agg(F.min("dt").alias("dt")).select("dt", "xaid")


def newly_seen(activity: DataFrame, known: DataFrame) -> DataFrame:
    """``new_devices`` of some days, given the devices ``known(xaid)`` from all days before them.

    Only the loaded days are grouped; the history holds each device once.
    """
    return new_devices(activity).join(known.select("xaid"), "xaid", "left_anti").select("dt", "xaid")


def daily_new_users(activity: DataFrame, new: DataFrame | None = None) -> DataFrame:
    """New devices per calendar day; ``new`` takes stored ``new_devices`` instead of finding them again."""
    counts = (new or new_devices(activity)).groupBy("dt").agg(F.count(F.lit(1)).alias("num"))
    return on_calendar(calendar(activity), counts)


def new_user_growth(activity: DataFrame, new: DataFrame | None = None) -> DataFrame:
    return with_growth(daily_new_users(activity, new))


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Devices with a launch on each calendar day (``activity`` is unique per day and device)."""
    counts = activity.groupBy("dt").agg(F.count(F.lit(1)).alias("num"))
    return on_calendar(calendar(activity), counts)


def active_user_growth(activity: DataFrame) -> DataFrame:
    return with_growth(daily_active_users(activity))


def period_active_users(activity: DataFrame, period: str = "week") -> DataFrame:
    """Distinct active devices per Monday-based week or calendar month.

    Distinct ``(period, xaid)`` pairs are formed first (a partial aggregate), then counted.
    """
    unit = {"week": "week", "month": "month"}[period]
    name = f"{unit}_start"
    pairs = activity.select(F.date_trunc(unit, "dt").cast("date").alias(name), "xaid").distinct()
    return pairs.groupBy(name).agg(F.count(F.lit(1)).alias("num"))


def churned_devices(activity: DataFrame, days: int = 7) -> DataFrame:
    """``(dt, xaid)``: devices active on ``dt - days`` and on no day after it up to ``dt``.

    One pass: for each active day ``a`` of a device, the next active day ``b`` (``lead``) decides
    whether the device churns on ``a + days``. ``activity`` holds one row per device and day, so a
    device's window holds at most one row per calendar day. Churn days stop at the latest day.
    """
    last_day = activity.agg(F.max("dt")).scalar()
    w = Window.partitionBy("xaid").orderBy("dt")
    nxt = F.lead("dt").over(w)
    gaps = activity.select("xaid", "dt", nxt.alias("next_dt"))
    churn_day = F.date_add("dt", days)
    return (gaps
            .where((F.col("next_dt").isNull() | (F.col("next_dt") > churn_day)) & (churn_day <= last_day))
            .select(churn_day.alias("dt"), "xaid"))


def daily_churn(activity: DataFrame, days: int = 7) -> DataFrame:
    """Churned devices per day, for every day from the earliest day plus ``days`` to the latest."""
    counts = churned_devices(activity, days).groupBy("dt").agg(F.count(F.lit(1)).alias("num"))
    bounds = activity.agg(F.date_add(F.min("dt"), days).alias("lo"), F.max("dt").alias("hi"))
    span = F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi"))
    churn_days = bounds.select(F.explode(span).alias("dt"))
    return on_calendar(churn_days, counts)


def launch_totals(activity: DataFrame) -> DataFrame:
    """``pv`` launches and ``uv`` launching devices per day."""
    return activity.groupBy("dt").agg(F.sum("times").cast("bigint").alias("pv"),
                                      F.count(F.lit(1)).alias("uv"))


def launch_frequency(activity: DataFrame) -> DataFrame:
    """Devices launching once, twice, or three or more times, per day, in one pass."""
    t = F.col("times")
    return activity.groupBy("dt").agg(
        F.count_if(t == 1).alias("ts_1"),
        F.count_if(t == 2).alias("ts_2"),
        F.count_if(t >= 3).alias("ts_3_m"))


# ---------------------------------------------------------------- distributions (launch counts)

def _count_by(df: DataFrame, label: Column) -> DataFrame:
    return df.groupBy("dt", label.alias("ty")).agg(F.count(F.lit(1)).alias("num"))


def platform_distribution(launches: DataFrame) -> DataFrame:
    mobile = launches.where(F.col("platform").isin(*PLATFORM_LABELS))
    return _count_by(mobile, decode_codes("platform", PLATFORM_LABELS))


def android_version_distribution(launches: DataFrame) -> DataFrame:
    return _count_by(launches.where(F.col("platform") == 1), F.col("osver"))


def ios_version_distribution(launches: DataFrame) -> DataFrame:
    return _count_by(launches.where(F.col("platform") == 2), F.col("osver"))


def brand_distribution(launches: DataFrame) -> DataFrame:
    return _count_by(launches, F.col("brand"))


def model_distribution(launches: DataFrame) -> DataFrame:
    return _count_by(launches, F.col("model"))


def network_distribution(launches: DataFrame, labels: dict | None = None) -> DataFrame:
    """Launches per network code, labelled after grouping so unmapped codes keep their own rows."""
    labels = labels or NET_LABELS
    by_code = launches.groupBy("dt", "net").agg(F.count(F.lit(1)).alias("num"))
    return by_code.select("dt", decode_codes("net", labels).alias("ty"), "num")


def all_time_distributions(launches: DataFrame) -> DataFrame:
    """All five launch distributions summed over all days, in a single scan and shuffle.

    Each launch emits one ``(dimension, ty)`` pair per dimension it belongs to; one grouped count
    (partial, then final) totals them.
    """
    p = F.col("platform")

    def pair(dim: str, ty: Column, keep: Column | None = None) -> Column:
        s = F.struct(F.lit(dim).alias("dimension"), ty.cast("string").alias("ty"))
        return s if keep is None else F.when(keep, s)

    pairs = F.array(
        pair("platform", decode_codes(p, PLATFORM_LABELS), p.isin(*PLATFORM_LABELS)),
        pair("android_osver", F.col("osver"), p == 1),
        pair("ios_osver", F.col("osver"), p == 2),
        pair("brand", F.col("brand")),
        pair("model", F.col("model")),
        pair("net", decode_codes("net", NET_LABELS)),
    )
    exploded = launches.select(F.explode(F.filter(pairs, lambda s: s.isNotNull())).alias("d"))
    return (exploded.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.ty").alias("ty"))
            .agg(F.count(F.lit(1)).alias("num")))


def platform_daily_grid(launches: DataFrame) -> DataFrame:
    """Every calendar day with each mobile platform, launch counts including zeros."""
    days = calendar(launches)
    platforms = days.select("dt", F.explode(F.array(*[F.lit(v) for v in PLATFORM_LABELS.values()])).alias("ty"))
    counts = platform_distribution(launches)
    return (platforms.join(counts, ["dt", "ty"], "left")
            .select("dt", "ty", F.coalesce("num", F.lit(0)).cast("bigint").alias("num")))


def hourly_launches_local(launches: DataFrame, offset: str = "+08:00") -> DataFrame:
    """Launches per local date and hour at a fixed UTC offset; rows without a time are skipped."""
    day, hour = local_date_hour("acttime", offset)
    return (launches.where(F.col("acttime").isNotNull())
            .groupBy(day.alias("local_date"), hour.alias("local_hour"))
            .agg(F.count(F.lit(1)).alias("num")))


# ---------------------------------------------------------------- crashes

def crash_summary(crashes: DataFrame) -> DataFrame:
    """``(dt, platform, vercode, num)`` for the two mobile platforms: the stored crash summary."""
    return (crashes.where(F.col("platform").isin(*PLATFORM_LABELS))
            .groupBy("dt", "platform", "vercode").agg(F.count(F.lit(1)).alias("num")))


def crashes_by_platform(summary: DataFrame) -> DataFrame:
    return (summary.groupBy("dt", decode_codes("platform", PLATFORM_LABELS).alias("ty"))
            .agg(F.sum("num").cast("bigint").alias("num")))


def android_crashes_by_version(summary: DataFrame) -> DataFrame:
    return (summary.where(F.col("platform") == 1)
            .groupBy("dt", F.col("vercode").alias("ty")).agg(F.sum("num").cast("bigint").alias("num")))


def ios_crashes_by_version(summary: DataFrame) -> DataFrame:
    return (summary.where(F.col("platform") == 2)
            .groupBy("dt", F.col("vercode").alias("ty")).agg(F.sum("num").cast("bigint").alias("num")))


# ---------------------------------------------------------------- raw-line views

def lines_per_device(action_log: DataFrame) -> DataFrame:
    """Raw lines per device id, no cleaning. NULL (missing or unparseable) and '' are own groups.

    One device holds a large share of lines; the partial count before the shuffle turns its rows
    into one row per input partition, so no task sees the whole group.
    """
    xaid = lenient_json_fields("log", [("xaid", "xaid", "string")])[0]
    return action_log.groupBy(xaid).agg(F.count(F.lit(1)).alias("lines"))


def device_action_lists(action_log: DataFrame) -> DataFrame:
    """Each device's clean actions of every type, as one array ordered by time, then act.

    Each element is a 12-byte pair; a device's list is the row the caller asked for, so it is
    built per device with a partial ``collect_list`` and sorted inside the array.
    """
    lines = action_log.select("dt", "act", "log").distinct()
    parsed = with_json_fields(lines, "log", [("xaid", "xaid", "string"), ("acttime", "acttime", "bigint")],
                              keep=[F.col("act").try_cast("int").alias("act")])
    clean = parsed.where(has_device())
    actions = F.array_sort(F.collect_list(F.struct("acttime", "act")))
    return clean.groupBy("xaid").agg(actions.alias("actions"))


def new_device_retention(activity: DataFrame) -> DataFrame:
    """Of the devices new on each day, how many launched the app again on each later calendar day.

    ``activity`` has one row per device and day and is read three times, so it should be stored.
    """
    first = activity.groupBy("xaid").agg(F.min("dt").alias("first_day"))
    seen = activity.join(first, "xaid").groupBy("first_day", "dt").agg(F.count(F.lit(1)).alias("retained"))
    last = activity.agg(F.max("dt")).scalar()
    groups = first.groupBy("first_day").agg(F.count(F.lit(1)).alias("devices"))
    days = groups.select("*", F.explode(F.sequence("first_day", last)).alias("dt"))
    retained = F.coalesce("retained", F.lit(0))
    return days.join(seen, ["first_day", "dt"], "left").select(
        "first_day", F.date_diff("dt", "first_day").alias("day_number"), "devices", retained.alias("retained"),
        (retained / F.col("devices")).alias("retention"))


def device_sessions(actions: DataFrame, gap_ms: int = 30 * 60_000) -> DataFrame:
    """Visits of each device: actions with at most ``gap_ms`` between one and the next.

    ``actions`` has ``xaid``, ``act``, ``acttime`` and ``goods_id`` and is read twice. Two actions in the
    same slot of ``gap_ms`` are never further apart than the gap, so slots are summed up first, and the
    ordered window sees one row per device and slot however many actions a device has.
    """
    timed = actions.where(F.col("acttime").isNotNull())
    timed = timed.withColumn("slot", F.col("acttime") - F.pmod("acttime", F.lit(gap_ms)))
    slots = timed.groupBy("xaid", "slot").agg(
        F.min("acttime").alias("first"), F.max("acttime").alias("last"), F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("act") == LAUNCH).alias("launches"), F.max(F.col("act") == CRASH).alias("crashed"))
    order = Window.partitionBy("xaid").orderBy("slot")
    before = F.lag("last").over(order)
    starts = F.when(before.isNull() | (F.col("first") - before > gap_ms), F.col("first"))
    slots = slots.withColumn("starts", starts).withColumn("start", F.last("starts", ignorenulls=True).over(order))
    sessions = slots.groupBy("xaid", "start").agg(
        F.max("last").alias("end"), F.sum("actions").alias("actions"), F.sum("launches").alias("launches"),
        F.max("crashed").alias("crashed"))
    goods = timed.where((F.col("act") == ITEM_VIEW) & F.col("goods_id").isNotNull()).select("xaid", "slot", "goods_id")
    viewed = (goods.distinct().join(slots.select("xaid", "slot", "start"), ["xaid", "slot"])
              .groupBy("xaid", "start").agg(F.count_distinct("goods_id").alias("goods_viewed")))
    return sessions.join(viewed, ["xaid", "start"], "left").select(
        "xaid", epoch_ms_to_utc("start").alias("session_start"), epoch_ms_to_utc("end").alias("session_end"),
        "actions", "launches", F.coalesce("goods_viewed", F.lit(0)).cast("bigint").alias("goods_viewed"),
        F.coalesce("crashed", F.lit(False)).alias("crashed"))


def rolling_active_users(activity: DataFrame, days: tuple[int, ...] = (7, 28)) -> DataFrame:
    """For every calendar day, distinct devices active on it or on any of the ``n - 1`` days before.

    A device's active day makes it count for ``n`` days, or until its next active day takes over. So each
    active day adds one on a day and takes it back on a later one, and a running sum over the calendar gives
    exact distinct counts, without repeating rows per window. ``activity`` is unique per day and device and
    is read several times, so it should be stored.
    """
    later = F.lead("dt").over(Window.partitionBy("xaid").orderBy("dt"))
    spans = activity.select("dt", later.alias("next_dt"))
    starts = spans.groupBy("dt").agg(F.count(F.lit(1)).alias("starting"))
    result = on_calendar(calendar(activity), starts, "starting")
    order = Window.orderBy("dt")
    for n in days:
        ends = spans.groupBy(F.least(F.date_add("dt", n), F.coalesce("next_dt", F.date_add("dt", n))).alias("dt"))
        result = result.join(ends.agg(F.count(F.lit(1)).alias(f"ending_{n}")), "dt", "left")
    active = [F.sum(F.col("starting") - F.coalesce(f"ending_{n}", F.lit(0))).over(order).alias(f"active_{n}") for n in days]
    return result.select("dt", *active)


STABILITY_LEVELS = {"all": [], "dt": ["dt"], "platform": ["platform"], "dt+platform": ["dt", "platform"],
                    "platform+vercode": ["platform", "vercode"], "dt+platform+vercode": ["dt", "platform", "vercode"]}


def app_stability_report(actions: DataFrame) -> DataFrame:
    """Crashes and share of crash-free devices by day, platform and build, with totals at every level.

    ``actions`` has the launches and crashes of the two mobile platforms. Grouping sets that include the
    device count every level in one pass; each level then has one row per device left to count.
    """
    columns = ["dt", "platform", "vercode", "xaid"]
    counts = [F.count_if(F.col("act") == act).alias(name) for act, name in ((LAUNCH, "launches"), (CRASH, "crashes"))]
    known = actions.where(F.col("platform").isin(*PLATFORM_LABELS)).groupBy(*columns).agg(*counts)
    sets = [[F.col(c) for c in [*level, "xaid"]] for level in STABILITY_LEVELS.values()]
    devices = known.groupingSets(sets, *columns).agg(
        F.grouping_id().alias("left_out"), F.sum("launches").alias("launches"), F.sum("crashes").alias("crashes"))
    # The grouping id has a bit for each column that a set leaves out.
    names = {sum(8 >> columns.index(c) for c in columns[:3] if c not in level): name for name, level in STABILITY_LEVELS.items()}
    found = devices.groupBy(decode_codes("left_out", names).alias("level"), *columns[:3]).agg(
        F.sum("launches").alias("launches"), F.sum("crashes").alias("crashes"), F.count(F.lit(1)).alias("devices"),
        F.count_if(F.col("crashes") > 0).alias("crashed_devices"))
    return found.withColumn("crash_free", 1 - F.col("crashed_devices") / F.col("devices"))

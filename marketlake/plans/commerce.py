"""Orders, goods and sales reports over the order-source extracts.

Dimension snapshots (users, user extensions, goods, categories) and daily fact extracts (orders,
order lines, payments) are cleaned by dropping rows without their key; no de-duplication, since a
repeated order line is a real second line. Joins are plain equi-joins: Spark broadcasts a side
only when its measured size is under the broadcast threshold, and adaptive execution splits a
skewed key (one goods item or one buyer holding a large share of lines) across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.functions.columns import day_from_key, epoch_ms_to_utc, safe_ratio, with_json_fields
from marketlake.plans.behavior import ITEM_VIEW, LAUNCH
from marketlake.sources.files import read_nested_delimited

ORDER_COLUMNS = ["order_id", "order_date", "user_id", "order_money", "order_type", "order_status",
                 "pay_id", "update_time"]
MONEY = "decimal(38,2)"


# ---------------------------------------------------------------- cleaning

def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull())


def with_day(df: DataFrame, col: str = "dt") -> DataFrame:
    """Turn the ``yyyyMMdd`` extract day into a date, keeping the column order."""
    return df.select(*[day_from_key(c).alias(c) if c == col else F.col(c) for c in df.columns])


def clean_goods(goods: DataFrame) -> DataFrame:
    return drop_null_keys(goods, "goods_id")


def clean_users(users: DataFrame) -> DataFrame:
    return drop_null_keys(users, "user_id")


def clean_user_extend(extend: DataFrame) -> DataFrame:
    return drop_null_keys(extend, "user_id")


def clean_categories(categories: DataFrame) -> DataFrame:
    return drop_null_keys(categories, "first_category_id")


def clean_order_items(items: DataFrame) -> DataFrame:
    return with_day(drop_null_keys(items, "order_id"))


def clean_orders(orders: DataFrame) -> DataFrame:
    return with_day(drop_null_keys(orders, "order_id"))


def clean_payments(payments: DataFrame) -> DataFrame:
    return with_day(drop_null_keys(payments, "order_id"))


# ---------------------------------------------------------------- wide tables

def user_profile(users: DataFrame, extend: DataFrame, how: str = "inner") -> DataFrame:
    """User snapshot joined to its extension attributes (16 columns)."""
    ext = clean_user_extend(extend)
    return clean_users(users).join(ext, "user_id", how)


def order_goods_wide(items: DataFrame, goods: DataFrame, categories: DataFrame,
                     how: str = "inner") -> DataFrame:
    """Order lines with their goods and three category levels (16 columns)."""
    lines = clean_order_items(items).withColumnRenamed("curr_price", "order_curr_price")
    g = (goods.where(F.col("goods_id").isNotNull())
         .select("goods_id", "goods_no", "goods_name", F.col("curr_price").alias("goods_curr_price"),
                 "third_category_id", "goods_desc"))
    c = categories.select("third_category_id", "third_category_name", "second_category_id",
                          F.col("second_catery_name").alias("second_category_name"),
                          "first_category_id", "first_category_name")
    wide = lines.join(g, "goods_id", how).join(c, "third_category_id", how)
    return wide.select("order_id", "goods_id", "goods_amount", "order_curr_price", "create_time", "dt",
                       "goods_no", "goods_name", "goods_curr_price", "third_category_id",
                       "third_category_name", "second_category_id", "second_category_name",
                       "first_category_id", "first_category_name", "goods_desc")


# ---------------------------------------------------------------- order versions

def latest_order_versions(orders: DataFrame, keys: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """One row per key: the version with the greatest ``update_time``; ties go to the greatest
    ``order_status``, then the greatest ``pay_id`` (NULL lowest), then the remaining columns.

    A ``max`` over a struct is a partial aggregate, so no task holds all versions of a key.
    """
    rest = [c for c in ORDER_COLUMNS if c not in ("update_time", "order_status", "pay_id") and c not in keys]
    best = F.max(F.struct("update_time", "order_status", "pay_id", *rest)).alias("v")
    latest = drop_null_keys(orders, "order_id").groupBy(*keys).agg(best)
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in ORDER_COLUMNS if c not in keys])


def daily_gmv(orders: DataFrame) -> DataFrame:
    """Money of orders created each UTC day, paid or not, each order counted once (latest version)."""
    latest = latest_order_versions(orders)
    return (latest.groupBy(F.to_date("order_date").alias("dt"))
            .agg(F.sum("order_money").cast(MONEY).alias("gmv")))


# ---------------------------------------------------------------- sales reports

def goods_sold(items: DataFrame, goods: DataFrame, categories: DataFrame) -> DataFrame:
    """Order lines and revenue per day and goods item, with the item's name and top-level category.

    Lines are summed up before the joins, so a popular item meets them as one row per day.
    """
    revenue = F.col("goods_amount").cast("decimal(10,0)") * F.col("curr_price")
    sold = clean_order_items(items).groupBy("dt", "goods_id").agg(F.count(F.lit(1)).alias("lines"),
                                                                  F.sum(revenue).alias("revenue"))
    return (sold.join(goods.select("goods_id", "goods_name", "third_category_id"), "goods_id")
            .join(categories.select("third_category_id", "first_category_name"), "third_category_id"))


def goods_sales(sold: DataFrame) -> DataFrame:
    """Order lines and revenue per day, goods name and top-level category, from ``goods_sold``."""
    return (sold.groupBy("dt", "goods_name", "first_category_name")
            .agg(F.sum("lines").alias("order_total"), F.sum("revenue").cast(MONEY).alias("price_total")))


def top_categories(sold: DataFrame, k: int = 10) -> DataFrame:
    """Each day's top ``k`` first-level categories by order lines; ties by name.

    Counting first leaves one row per day and category; the ranking window is limited per day
    before its shuffle (``WindowGroupLimit``).
    """
    per_cat = sold.groupBy("dt", "first_category_name").agg(F.sum("lines").alias("order_total"))
    w = Window.partitionBy("dt").orderBy(F.desc("order_total"), F.asc("first_category_name"))
    ranked = per_cat.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k)


def conversion_funnel(launches: DataFrame, item_views: DataFrame, orders: DataFrame) -> DataFrame:
    """Daily funnel: active devices, viewed goods, orders created, orders paid by the day's end.

    The steps have different units (devices, distinct goods, orders), so ratios may exceed 1.
    """
    active = launches.groupBy("dt").agg(F.count_distinct("xaid").alias("active_num"))
    viewed = (item_views.where(F.col("goods_id").isNotNull())
              .groupBy("dt").agg(F.count_distinct("goods_id").alias("item_num")))
    orders = drop_null_keys(orders, "order_id")
    ordered_on = (orders.where(F.col("order_date").isNotNull())
                  .select("order_id", F.to_date("order_date").alias("dt")).distinct())
    versions = orders.select("order_id", "update_time", "order_status")  # also those dated another day
    before_next_day = F.col("update_time") < F.date_add("dt", 1).cast("timestamp_ntz")
    state = F.max(F.when(before_next_day, F.struct("update_time", "order_status")))
    per_order = ordered_on.join(versions, "order_id").groupBy("order_id", "dt").agg(state.alias("s"))
    paid = F.coalesce(F.col("s.order_status") != 0, F.lit(False))
    ordered = per_order.groupBy("dt").agg(F.count(F.lit(1)).alias("order_num"), F.count_if(paid).alias("pay_num"))
    days = launches.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi"))
    cal = days.select(F.explode(F.sequence("lo", "hi")).alias("dt"))
    f = (cal.join(active, "dt", "left").join(viewed, "dt", "left").join(ordered, "dt", "left"))
    active_num = F.coalesce("active_num", F.lit(0)).cast("bigint")
    item_num = F.coalesce("item_num", F.lit(0)).cast("bigint")
    order_num = F.coalesce("order_num", F.lit(0)).cast("bigint")
    pay_num = F.when(order_num > 0, F.col("pay_num")).cast("bigint")
    return f.select(
        "dt", active_num.alias("active_num"), item_num.alias("item_num"), order_num.alias("order_num"),
        pay_num.alias("pay_num"),
        safe_ratio(item_num, active_num, 2).alias("active_to_item_ratio"),
        safe_ratio(order_num, item_num, 2).alias("item_to_order_ratio"),
        safe_ratio(pay_num, order_num, 2).alias("order_to_pay_ratio"))


def goods_view_sales(item_views: DataFrame, items: DataFrame) -> DataFrame:
    """Per goods item, page views and order lines side by side (a full outer join of two counts)."""
    views = (item_views.where(F.col("goods_id").isNotNull())
             .groupBy("goods_id").agg(F.count(F.lit(1)).alias("views")))
    lines = (drop_null_keys(items, "order_id").where(F.col("goods_id").isNotNull())
             .groupBy("goods_id").agg(F.count(F.lit(1)).alias("order_lines")))
    return views.join(lines, "goods_id", "full").select("goods_id", "views", "order_lines")


def orders_with_buyer(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Every order version with its buyer's name and blacklist flag; unknown buyers give NULLs."""
    u = users.where(F.col("user_id").isNotNull()).select("user_id", "user_name", "is_blacklist")
    return (orders.join(u, "user_id", "left")
            .select("order_id", "user_id", "order_status", "update_time", "user_name", "is_blacklist"))


def order_delivery_daily(deliveries: DataFrame) -> DataFrame:
    """Deliveries and carriage money per creation day and address.

    A delivery that was extracted on two days counts once: its rows differ in the extract day only.
    """
    once = drop_null_keys(deliveries, "order_id").drop("dt").distinct()
    return once.groupBy(F.to_date("create_time").alias("dt"), "addr_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("carriage_money").cast("decimal(38,2)").alias("carriage_money"))


def last_states(orders: DataFrame, *values: str) -> DataFrame:
    """``(order_id, state)``: each order version as a struct whose greatest value is the order's last state.

    Versions are ranked by ``update_time``, ``order_status``, ``pay_id`` (NULL lowest), then ``values``.
    """
    return drop_null_keys(orders, "order_id").select(
        "order_id", F.struct("update_time", "order_status", "pay_id", *values).alias("state"))


def reconcile_orders(orders: DataFrame, items: DataFrame, payments: DataFrame, deliveries: DataFrame,
                     addresses: DataFrame) -> DataFrame:
    """Every order in any extract, with what was ordered, paid and delivered, and what doesn't add up.

    Payments and deliveries extracted on two days count once. All extracts meet in one grouped pass
    over the order id, which combines rows before its shuffle.
    """
    once = lambda df: drop_null_keys(df, "order_id").drop("dt").distinct()
    known = addresses.select("addr_id", "user_id", F.lit(True).alias("known")).distinct()
    delivered = once(deliveries).join(known, ["addr_id", "user_id"], "left")
    parts = [last_states(orders, "order_money", "user_id"),
             drop_null_keys(items, "order_id").select("order_id", F.lit(True).alias("goods")),
             once(payments).select("order_id", "pay_money", F.lit(True).alias("paid")),
             delivered.select("order_id", "carriage_money", F.lit(True).alias("delivered"),
                              F.col("known").isNull().alias("astray"))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    flags = [F.coalesce(F.max(name), F.lit(False)).alias(name) for name in ("goods", "paid", "delivered", "astray")]
    facts = rows.groupBy("order_id").agg(F.max("state").alias("state"), F.sum("pay_money").cast(MONEY).alias("paid_money"),
                                         F.sum("carriage_money").cast(MONEY).alias("carriage_money"), *flags)
    status, money = F.col("state.order_status"), F.col("state.order_money")
    checks = {"no_order": F.col("state").isNull(), "no_goods": ~F.col("goods"),
              "not_marked_paid": (status == 0) & F.col("paid"), "no_payment": (status != 0) & ~F.col("paid"),
              "wrong_amount": money != F.col("paid_money"), "unpaid_delivery": F.col("delivered") & ~F.col("paid"),
              "unknown_address": F.col("astray")}
    issues = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in checks.items()]))
    return facts.select("order_id", "state.user_id", money.alias("order_money"), status.alias("order_status"),
                        "paid_money", "carriage_money", issues.alias("issues"))


def customer_summary(users: DataFrame, actions: DataFrame, orders: DataFrame, items: DataFrame, goods: DataFrame,
                     categories: DataFrame) -> DataFrame:
    """One row per customer: days of app use, goods viewed, orders, money spent, favourite category.

    ``actions`` has ``dt``, ``act`` (launches and item views), ``user_id`` and ``goods_id``. Every table is
    reduced to one row per customer before it meets the customers, and repeated rows change nothing.
    """
    launched, viewed = F.col("act") == LAUNCH, F.col("act") == ITEM_VIEW
    days = actions.where(launched).groupBy("user_id").agg(F.count_distinct("dt").alias("active_days"),
                                                          F.max("dt").alias("last_active"))
    seen = actions.where(viewed).groupBy("user_id").agg(F.count_distinct("goods_id").alias("goods_viewed"))
    states = last_states(orders, "order_money", "user_id").groupBy("order_id").agg(F.max("state").alias("state"))
    states = states.select("order_id", "state.user_id", "state.order_money", "state.order_status")
    spent = F.sum(F.when(F.col("order_status") == 1, F.col("order_money"))).cast(MONEY)
    ordered = states.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), spent.alias("spent"))
    category_of = (goods.select("goods_id", "third_category_id")
                   .join(categories.select("third_category_id", "first_category_id"), "third_category_id")
                   .select("goods_id", "first_category_id").distinct())
    bought = drop_null_keys(items, "order_id").select("order_id", "goods_id").distinct().join(category_of, "goods_id")
    counted = (bought.join(states.select("order_id", "user_id"), "order_id")
               .groupBy("user_id", "first_category_id").agg(F.count(F.lit(1)).alias("n")))
    favourite = counted.groupBy("user_id").agg(
        F.max(F.struct("n", (-F.col("first_category_id")).alias("least"))).alias("best"))
    result = drop_null_keys(users, "user_id").select("user_id").distinct()
    for part in (days, seen, ordered, favourite):
        result = result.join(part, "user_id", "left")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return result.select("user_id", number("active_days"), "last_active", number("goods_viewed"), number("orders"),
                         F.coalesce("spent", F.lit(0)).cast(MONEY).alias("spent"),
                         (-F.col("best.least")).cast("int").alias("top_category_id"))


def _seconds(start: str, end: str) -> Column:
    """Whole seconds between two wall-clock times, rounded down; negative if they are the other way round."""
    return F.floor(F.expr(f"CAST(CAST({end} - {start} AS INTERVAL SECOND) AS DECIMAL(18, 6))")).cast("long")


def order_lead_times(orders: DataFrame, payments: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per day of creation: orders paid, dispatched and refunded, and the waits for payment and for dispatch.

    Of each wait, ``_half`` and ``_most`` are the times within which at least 50 % and 90 % of the orders were
    served. The extracts meet in one grouped pass over the order id, which combines rows before its shuffle;
    the percentiles are exact and combine counts per second of waiting, not orders.
    """
    parts = orders.select("order_id", F.col("order_date").alias("created"), (F.col("order_status") == 2).alias("refund"))
    for df, time, name in ((payments, "pay_time", "paid_at"), (deliveries, "create_time", "sent_at")):
        parts = parts.unionByName(df.select("order_id", F.col(time).alias(name)), allowMissingColumns=True)
    facts = drop_null_keys(parts, "order_id").groupBy("order_id").agg(
        *[F.min(name).alias(name) for name in ("created", "paid_at", "sent_at")], F.max("refund").alias("refund"))
    waits = facts.where(F.col("created").isNotNull()).select(
        F.to_date("created").alias("dt"), "paid_at", "sent_at", "refund",
        _seconds("created", "paid_at").alias("pay_wait"), _seconds("paid_at", "sent_at").alias("dispatch_wait"))
    within = [F.expr(f"CAST(percentile_disc({share}) WITHIN GROUP (ORDER BY {wait}) AS BIGINT)").alias(f"{wait}_{name}")
              for wait in ("pay_wait", "dispatch_wait") for name, share in (("half", 0.5), ("most", 0.9))]
    return waits.groupBy("dt").agg(F.count(F.lit(1)).alias("orders"), F.count("paid_at").alias("paid"),
                                   F.count("sent_at").alias("dispatched"), F.count_if("refund").alias("refunded"), *within)


def extract_day_counts(actions: DataFrame, extracts: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows, repeats, unusable rows and rows of another day in each table and extract day that has rows.

    ``extracts`` gives each order table with the column that holds a row's own time. Rows are told apart by a
    digest of all their columns, so repeats are counted without sending whole rows through a shuffle.
    """
    def checked(df: DataFrame, name: str, unusable: Column, own_day: Column) -> DataFrame:
        return df.where(F.col("day").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("day").alias("dt"), "digest", unusable.alias("unusable"),
            F.coalesce(own_day != F.col("day"), F.lit(False)).alias("other_day"))

    def keyed(df: DataFrame) -> DataFrame:
        whole = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in df.columns]))
        return df.withColumns({"digest": F.unhex(F.sha2(whole, 256)), "day": day_from_key("dt")})

    lines = with_json_fields(keyed(actions), "log", [("xaid", "xaid", "string"), ("acttime", "acttime", "bigint")],
                             ["day", "digest"])
    rows = checked(lines, "action_log", F.coalesce(F.col("xaid") == "", F.lit(True)),
                   F.to_date(epoch_ms_to_utc("acttime")))
    for name, (df, time) in extracts.items():
        rows = rows.unionByName(checked(keyed(df), name, F.col("order_id").isNull(), F.to_date(time)))
    same = rows.groupBy("table_name", "dt", "digest", "unusable", "other_day").agg(F.count(F.lit(1)).alias("n"))
    count = lambda flag: F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)).alias(flag)
    return same.groupBy("table_name", "dt").agg(F.sum("n").alias("row_count"), F.sum(F.col("n") - 1).alias("repeated"),
                                                count("unusable"), count("other_day"))


def audit_daily_extracts(counts: DataFrame, tables: list[str]) -> DataFrame:
    """``extract_day_counts`` for every table and calendar day between the first and last extract; a missing
    extract is a row of zeros."""
    days = counts.agg(F.explode(F.sequence(F.min("dt"), F.max("dt"))).alias("dt"))
    grid = days.select(F.explode(F.array(*map(F.lit, tables))).alias("table_name"), "dt")
    return grid.join(counts, ["table_name", "dt"], "left").fillna(0)


def order_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Orders kept as tab-separated text, one row per goods item of each.

    A line has the order's id, its goods (``7,12``), their amounts (``7:1,12:3``), and how many order lines
    and pieces it has in all (``2,4``). An amount that the line lacks, or that is no number, is NULL.
    """
    orders = read_nested_delimited(spark, path, [
        ("order_id", "bigint"), ("goods", "array<bigint>"), ("amounts", "map<string,bigint>"),
        ("totals", "struct<order_lines:bigint,order_amount:bigint>")])
    listed = orders.select("order_id", F.posexplode("goods").alias("position", "goods_id"), "amounts", "totals")
    return listed.select("order_id", "position", "goods_id",
                         F.try_element_at("amounts", F.col("goods_id").cast("string")).alias("amount"), "totals.*")

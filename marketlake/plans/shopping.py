"""What customers do on the way to an order: views before it, goods bought together, steps in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.functions.columns import epoch_ms_to_utc
from marketlake.plans.behavior import ITEM_VIEW, LAUNCH
from marketlake.plans.commerce import drop_null_keys, latest_order_versions

# Goods of an order that are paired within one task; an order with more is split into such blocks.
BLOCK_GOODS = 100


def _hour(at: str) -> Column:
    return F.unix_date(F.to_date(at)) * 24 + F.hour(at)


def order_view_attribution(items: DataFrame, orders: DataFrame, views: DataFrame) -> DataFrame:
    """Each ordered goods item with the number of its buyer's views of it before the order, and the last one.

    ``views`` has ``user_id``, ``goods_id`` and ``acttime``. Views and order lines of a buyer and goods item
    are put in one sequence. Running sums go over hours first and then inside each hour, so neither sorts
    all views of a much-viewed item at once. A view at the moment of the order doesn't count.
    """
    pair = ["user_id", "goods_id"]
    buyers = latest_order_versions(orders).select("order_id", "user_id", "order_date")
    lines = drop_null_keys(items, "order_id").select("order_id", "goods_id").distinct().join(buyers, "order_id")
    lines = lines.select(*pair, F.col("order_date").alias("at"), F.lit(0).alias("views"), "order_id")
    views = (views.select(*pair, epoch_ms_to_utc("acttime").alias("at")).groupBy(*pair, "at")
             .agg(F.count(F.lit(1)).alias("views")).withColumn("order_id", F.lit(None).cast("long")))
    rows = views.unionByName(lines).withColumn("hour", _hour("at"))
    viewed_at = F.when(F.col("views") > 0, F.col("at"))
    hours = rows.groupBy(*pair, "hour").agg(F.sum("views").alias("n"), F.max(viewed_at).alias("last"))
    earlier = Window.partitionBy(*pair).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*pair, "hour", F.sum("n").over(earlier).alias("n_before"), F.max("last").over(earlier).alias("last_before"))
    # Lines come before views of the same moment, which therefore don't count.
    order = Window.partitionBy(*pair, "hour").orderBy("at", "views").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("n", F.sum("views").over(order)).withColumn("last", F.max(viewed_at).over(order))
    found = rows.where(F.col("order_id").isNotNull()).join(hours, [*pair, "hour"], "left")
    return found.select("order_id", "goods_id", "user_id", F.col("at").alias("order_date"),
                        (F.col("n") + F.coalesce("n_before", F.lit(0))).alias("views_before"),
                        F.coalesce("last", "last_before").alias("last_view"))


def baskets(items: DataFrame, block_goods: int = BLOCK_GOODS) -> DataFrame:
    """Each order's distinct goods in blocks: ``order_id``, ``blocks`` (how many), ``block``, ``goods``."""
    goods = drop_null_keys(items, "order_id").where(F.col("goods_id").isNotNull()).select("order_id", "goods_id").distinct()
    sizes = goods.groupBy("order_id").agg(F.count(F.lit(1)).alias("size"))
    blocks = F.ceil(F.col("size") / block_goods)
    return (goods.join(sizes.where("size > 1").select("order_id", blocks.alias("blocks")), "order_id")
            .groupBy("order_id", "blocks", F.pmod(F.xxhash64("goods_id"), F.col("blocks")).alias("block"))
            .agg(F.collect_list("goods_id").alias("goods")))


def _pair_counts(pairs: DataFrame) -> DataFrame:
    """Orders per pair; partial counts are made before the shuffle."""
    return pairs.groupBy("goods_id", "related_goods_id").agg(F.count(F.lit(1)).alias("together"))


def goods_bought_together(items: DataFrame, blocks: DataFrame, k: int = 10) -> DataFrame:
    """For each goods item, the ``k`` others that most orders hold with it; ties by the lowest id.

    ``blocks`` are the ``baskets`` of ``items``, read several times, so they should be stored. Orders of one
    block are counted first. That gives each item a least count its ``k`` best reach. Pairs within large
    orders are then made block by block, without those that can't reach it: a pair is in no more orders
    than the rarer of its goods. An item that was ordered once needs only the lowest ids of that order.
    """
    totals = (drop_null_keys(items, "order_id").select("order_id", "goods_id").distinct()
              .groupBy("goods_id").agg(F.count(F.lit(1)).alias("orders")))
    small = blocks.where("blocks = 1")
    pairs = small.select(F.explode("goods").alias("goods_id"), "goods").select(
        "goods_id", F.explode("goods").alias("related_goods_id")).where("goods_id <> related_goods_id")
    counts = _pair_counts(pairs)
    best = Window.partitionBy("goods_id").orderBy(F.desc("together"), "related_goods_id")
    least = (counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
             .select("goods_id", F.col("together").alias("least")))

    large = blocks.where("blocks > 1").select("order_id", F.explode("goods").alias("goods_id"), "block")
    known = large.join(totals, "goods_id").join(least, "goods_id", "left").withColumn("least", F.coalesce("least", F.lit(0)))
    lowest = Window.partitionBy("order_id").orderBy("goods_id")
    first = large.withColumn("rank", F.row_number().over(lowest)).where(F.col("rank") <= k + 1)
    once = known.where("orders = 1").select("order_id", "goods_id").join(
        first.select("order_id", F.col("goods_id").alias("related_goods_id")), "order_id")
    often = known.where("orders > 1").groupBy("order_id", "block").agg(
        F.collect_list(F.struct("goods_id", "least")).alias("items"))
    others = known.groupBy("order_id", F.col("block").alias("other_block")).agg(
        F.collect_list(F.struct(F.col("goods_id").alias("related_goods_id"), "orders")).alias("others"))
    crossed = (often.join(others, "order_id").select(F.explode("items").alias("item"), "others")
               .select("item.*", F.inline("others")).where("orders >= least"))
    both = once.unionByName(crossed.select(F.lit(None).cast("long").alias("order_id"), "goods_id", "related_goods_id"))
    counts = (counts.unionAll(_pair_counts(both.where("goods_id <> related_goods_id")))
              .groupBy("goods_id", "related_goods_id").agg(F.sum("together").alias("together")))
    ranked = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(totals, "goods_id").select("goods_id", "related_goods_id", "rank", "together", "orders",
                                                  (F.col("together") / F.col("orders")).alias("share"))


def purchase_steps_daily(actions: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Customers per day who launched the app, then viewed goods, then ordered, then paid, in that order.

    ``actions`` has ``act``, ``user_id`` and ``acttime`` of launches and item views. Each step keeps the
    earliest moment per customer and day at which it was reached, so no customer's actions are collected.
    Payment may follow on a later day.
    """
    at = epoch_ms_to_utc("acttime")
    timed = actions.select("user_id", F.to_date(at).alias("dt"), "act", at.alias("at"))
    day = ["user_id", "dt"]
    launched = timed.where(F.col("act") == LAUNCH).groupBy(*day).agg(F.min("at").alias("launched_at"))
    views = timed.where(F.col("act") == ITEM_VIEW).select(*day, "at").distinct()
    viewed = (launched.join(views, day).where("at >= launched_at").groupBy(*day).agg(F.min("at").alias("viewed_at")))
    bought = (drop_null_keys(orders, "order_id").select("order_id", "user_id", "order_date").distinct()
              .withColumn("dt", F.to_date("order_date")))
    paid = drop_null_keys(payments, "order_id").groupBy("order_id").agg(F.max("pay_time").alias("paid_at"))
    ordered = (bought.join(paid, "order_id", "left").join(viewed, day).where("order_date >= viewed_at")
               .groupBy(*day).agg(F.max(F.coalesce(F.col("paid_at") >= F.col("order_date"), F.lit(False))).alias("paid")))
    steps = (launched.join(viewed, day, "left").join(ordered, day, "left"))
    return steps.groupBy("dt").agg(F.count(F.lit(1)).alias("launched"), F.count("viewed_at").alias("viewed"),
                                   F.count("paid").alias("ordered"), F.count_if("paid").alias("paid"))

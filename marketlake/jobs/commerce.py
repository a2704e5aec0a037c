"""Commerce jobs over the order-source extracts and the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.jobs import staged, stored
from marketlake.plans import behavior as b
from marketlake.plans import commerce as c
from marketlake.session import fresh_dir
from marketlake.sources.files import read_source, store


def _item_tables(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    """Order lines with the tables that describe their goods."""
    return [read_source(spark, source_dir, name) for name in ("order_item", "goods_info", "category_code")]


def clean_order_dimensions(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Store cleaned goods, users, user extensions and categories; return the cleaned goods."""
    out = out or fresh_dir(spark, "clean_order_dimensions")
    store(c.clean_users(read_source(spark, source_dir, "shop_user")), f"{out}/user")
    store(c.clean_user_extend(read_source(spark, source_dir, "user_extend")), f"{out}/user_extend")
    store(c.clean_categories(read_source(spark, source_dir, "category_code")), f"{out}/category_code")
    return store(c.clean_goods(read_source(spark, source_dir, "goods_info")), f"{out}/goods_info")


def clean_order_facts(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Store cleaned orders, order lines and payments by day; return the cleaned order lines."""
    out = out or fresh_dir(spark, "clean_order_facts")
    store(c.clean_orders(read_source(spark, source_dir, "user_order")), f"{out}/user_order", ["dt"])
    store(c.clean_payments(read_source(spark, source_dir, "payment_flow")), f"{out}/payment_flow", ["dt"])
    return store(c.clean_order_items(read_source(spark, source_dir, "order_item")), f"{out}/order_item", ["dt"])


def user_profile(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    wide = c.user_profile(read_source(spark, source_dir, "shop_user"), read_source(spark, source_dir, "user_extend"))
    return stored(spark, wide, "user_profile", out, partition_by=())


def order_goods_wide(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    return stored(spark, c.order_goods_wide(*_item_tables(spark, source_dir)), "order_goods_wide", out)


def daily_gmv(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    return stored(spark, c.daily_gmv(read_source(spark, source_dir, "user_order")), "daily_gmv", out)


def goods_sales(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    return stored(spark, c.goods_sales(c.goods_sold(*_item_tables(spark, source_dir))), "goods_sales", out)


def top_categories(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    return stored(spark, c.top_categories(c.goods_sold(*_item_tables(spark, source_dir))), "top_categories", out)


def conversion_funnel(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    log = read_source(spark, source_dir, "action_log")
    launches = staged(spark, b.clean_launches(log).select("dt", "xaid"), "launch_stage")
    funnel = c.conversion_funnel(launches, b.clean_item_views(log), read_source(spark, source_dir, "user_order"))
    return stored(spark, funnel, "conversion_funnel", out)


def goods_view_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    views = b.clean_item_views(read_source(spark, source_dir, "action_log"))
    return c.goods_view_sales(views, read_source(spark, source_dir, "order_item"))


def orders_with_buyer(spark: SparkSession, source_dir: str) -> DataFrame:
    return c.orders_with_buyer(read_source(spark, source_dir, "user_order"),
                               read_source(spark, source_dir, "shop_user"))


def order_delivery_daily(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    daily = c.order_delivery_daily(read_source(spark, source_dir, "order_delivery"))
    return stored(spark, daily, "order_delivery_daily", out)


def reconcile_orders(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Store all reconciled orders under ``orders``, and those that don't add up under ``issues`` as well."""
    names = ("user_order", "order_item", "payment_flow", "order_delivery", "user_addr")
    out = out or fresh_dir(spark, "reconcile_orders")
    orders = store(c.reconcile_orders(*[read_source(spark, source_dir, name) for name in names]), f"{out}/orders")
    store(orders.where(F.size("issues") > 0), f"{out}/issues")
    return orders


def customer_summary(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """App use, orders and favourite category of every customer."""
    fields = [("uid", "user_id", "bigint"), ("goods_id", "goods_id", "bigint")]
    actions = b.unique_actions(read_source(spark, source_dir, "action_log"), fields, b.LAUNCH, b.ITEM_VIEW)
    tables = [read_source(spark, source_dir, name) for name in ("user_order", "order_item", "goods_info", "category_code")]
    summary = c.customer_summary(read_source(spark, source_dir, "shop_user"),
                                 staged(spark, actions, "customer_actions", partition_by=()), *tables)
    return stored(spark, summary, "customer_summary", out, partition_by=())


def order_lead_times(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """How many of each day's orders were paid, dispatched and refunded, and how long that took."""
    tables = [read_source(spark, source_dir, name) for name in ("user_order", "payment_flow", "order_delivery")]
    return stored(spark, c.order_lead_times(*tables), "order_lead_times", out)


def audit_daily_extracts(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Missing days, repeats, unusable rows and rows of another day in each table, before reports run."""
    times = {"user_order": "update_time", "order_item": "create_time", "payment_flow": "pay_time",
             "order_delivery": "create_time"}
    extracts = {name: (read_source(spark, source_dir, name), time) for name, time in times.items()}
    counts = c.extract_day_counts(read_source(spark, source_dir, "action_log"), extracts)
    audit = c.audit_daily_extracts(staged(spark, counts, "extract_counts", partition_by=()), ["action_log", *times])
    return stored(spark, audit, "audit_daily_extracts", out, partition_by=())

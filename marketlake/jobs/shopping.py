"""Jobs over orders together with what their buyers did in the app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.jobs import staged, stored
from marketlake.plans import behavior as b
from marketlake.plans import shopping
from marketlake.sources.files import read_source


def _actions(spark: SparkSession, source_dir: str, *acts: int) -> DataFrame:
    """Customers' actions with a time, one row per distinct raw line of a day."""
    fields = [("uid", "user_id", "bigint"), ("goods_id", "goods_id", "bigint"), ("acttime", "acttime", "bigint")]
    actions = b.unique_actions(read_source(spark, source_dir, "action_log"), fields, *acts)
    return actions.where(F.col("user_id").isNotNull() & F.col("acttime").isNotNull())


def order_view_attribution(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """For every ordered goods item, the buyer's page views of it before the order."""
    views = _actions(spark, source_dir, b.ITEM_VIEW).where(F.col("goods_id").isNotNull())
    items, orders = (read_source(spark, source_dir, name) for name in ("order_item", "user_order"))
    result = shopping.order_view_attribution(items, orders, views)
    return stored(spark, result, "order_view_attribution", out, partition_by=())


def goods_bought_together(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Recommendations for each goods item: the ten others most often in the same order."""
    items = read_source(spark, source_dir, "order_item")
    blocks = staged(spark, shopping.baskets(items), "baskets", partition_by=())
    return stored(spark, shopping.goods_bought_together(items, blocks), "goods_bought_together", out, partition_by=())


def purchase_steps_daily(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Daily funnel of customers who take the steps to a purchase in their order."""
    actions = staged(spark, _actions(spark, source_dir, b.LAUNCH, b.ITEM_VIEW), "customer_actions")
    orders, payments = (read_source(spark, source_dir, name) for name in ("user_order", "payment_flow"))
    return stored(spark, shopping.purchase_steps_daily(actions, orders, payments), "purchase_steps_daily", out)

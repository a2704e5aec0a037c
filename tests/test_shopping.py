"""Reports on the way to an order against plain joins, on random rows with one hot key each."""

from __future__ import annotations

import datetime as dt
import random

import duckdb

from marketlake.plans import shopping, shopping_sql
from tests import compare

START = dt.datetime(2026, 3, 2)


def test_large_baskets_in_blocks_equal_all_pairs(spark):
    rng = random.Random(4)
    rows = [(order, goods) for order in range(60) for goods in rng.choices(range(40), k=rng.randint(1, 6))]
    rows += [(order, goods) for order in (100, 101, 102) for goods in rng.sample(range(90), 60)] + [(None, 1), (5, 3)]
    items = spark.createDataFrame(rows, "order_id long, goods_id long")
    con = duckdb.connect()
    con.register("order_item", items.toPandas().astype("Int64"))
    for size in (7, 100):
        got = shopping.goods_bought_together(items, shopping.baskets(items, size).cache())
        assert compare.diff(got, con, shopping_sql.GOODS_BOUGHT_TOGETHER_SQL) is None


def test_one_order_of_five_thousand_goods(spark):
    items = spark.range(5000).selectExpr("1L AS order_id", "id AS goods_id").unionAll(
        spark.createDataFrame([(2, 4000), (2, 4999), (3, 4000), (3, 17)], "order_id long, goods_id long"))
    got = shopping.goods_bought_together(items, shopping.baskets(items).cache()).cache()
    assert got.count() == 50_000
    best = lambda goods: [(r.related_goods_id, r.together) for r in got.where(f"goods_id = {goods}").orderBy("rank").collect()]
    assert best(3) == [(n, 1) for n in range(11) if n != 3]
    assert best(4000) == [(17, 2), (4999, 2), *((n, 1) for n in range(8))]


def test_views_before_orders_equal_a_plain_join(spark):
    rng = random.Random(8)
    # Times on a coarse grid, so that views and orders often coincide; buyer 1 and goods item 1 are hot.
    moment = lambda: rng.randrange(0, 3 * 86_400_000, 900_000)
    views = [(rng.choice([1, 1, 1, 2, 3]), rng.choice([1, 1, 2]), moment()) for _ in range(3000)]
    orders = [(n, START + dt.timedelta(milliseconds=moment()), rng.choice([1, 1, 2, 4]), 0, 0, 0, None, START) for n in range(150)]
    items = [(rng.randrange(160), rng.choice([1, 1, 2, 9])) for _ in range(300)]
    base = int(START.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    viewed = spark.createDataFrame([(u, g, base + t) for u, g, t in views], "user_id long, goods_id long, acttime long")
    got = shopping.order_view_attribution(
        spark.createDataFrame(items, "order_id long, goods_id long"),
        spark.createDataFrame(orders, "order_id long, order_date timestamp_ntz, user_id long, order_money int, order_type int, "
                                      "order_status int, pay_id long, update_time timestamp_ntz"), viewed)
    seen = [(u, g, START + dt.timedelta(milliseconds=t)) for u, g, t in views]
    expected = {}
    for order, goods in set(items):
        if order < 150:
            _, date, buyer, *_ = orders[order]
            before = [t for u, g, t in seen if (u, g) == (buyer, goods) and t < date]
            expected[order, goods] = (buyer, date, len(before), max(before, default=None))
    assert {(r.order_id, r.goods_id): tuple(r[2:]) for r in got.collect()} == expected

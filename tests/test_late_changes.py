"""A stored order history that takes its extracts in any order."""

from __future__ import annotations

import os
import random

from marketlake.jobs import history
from marketlake.plans import history_sql
from marketlake.sources.files import read_source
from tests import compare


def test_extracts_in_any_order_give_the_same_history(spark, tmp_out):
    source = compare.data_dir("sf0.001")
    orders = read_source(spark, source, "user_order").where("dt < '20260312'")
    orders.write.parquet(os.path.join(tmp_out, "user_order.parquet"))
    con = compare.duckdb.connect()
    con.execute(f"CREATE VIEW user_order AS SELECT * FROM '{tmp_out}/user_order.parquet/*.parquet'")
    days = sorted(row.dt for row in orders.select("dt").distinct().collect())
    shuffled = random.Random(6).sample(days, len(days)) + days[3:4]  # one extract comes twice
    path = os.path.join(tmp_out, "history")
    history.new_order_history(spark, path)
    for day in shuffled:
        stored = history.load_order_changes(orders.where(f"dt = '{day}'"), path, slot_orders=40)
    assert compare.diff(stored, con, history_sql.ORDER_HISTORY_LATE_CHANGES_SQL) is None


def test_other_orders_stay_as_stored(spark, tmp_out):
    orders = read_source(spark, compare.data_dir("sf0.001"), "user_order").where("dt < '20260308' AND order_id IS NOT NULL")
    path = os.path.join(tmp_out, "history")
    history.new_order_history(spark, path)
    history.load_order_changes(orders, path, slot_orders=5)
    files = lambda: {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}
    before, changed = files(), orders.orderBy("order_id").first().order_id
    history.load_order_changes(orders.where(f"order_id = {changed}"), path, slot_orders=5)
    slots = {name.split("slot=")[1].split("/")[0] for name in before ^ files()}
    assert slots == {str(changed // 5)} and len(before) > 1


def test_an_extract_is_read_once(spark, tmp_out, monkeypatch):
    rows = "(1, 5, DATE'2026-03-01'), (1, 6, NULL), (NULL, 7, DATE'2026-03-01'), (2, 8, DATE'2026-03-02'), (2, 8, DATE'2026-03-02')"
    orders = spark.sql(f"""SELECT CAST(id AS BIGINT) AS order_id, CAST(day AS TIMESTAMP_NTZ) AS order_date, 3L AS user_id,
        CAST(money AS DECIMAL(18,2)) AS order_money, 1 AS order_type, 1 AS order_status, CAST(NULL AS BIGINT) AS pay_id,
        CAST(day AS TIMESTAMP_NTZ) AS update_time FROM VALUES {rows} AS t(id, money, day)""")
    orders.write.parquet(f"{tmp_out}/extract")
    merge, read = history.h.with_late_changes, []
    monkeypatch.setattr(history.h, "with_late_changes", lambda table, changes: read.extend(changes.inputFiles()) or merge(table, changes))
    history.new_order_history(spark, f"{tmp_out}/history")
    stored = history.load_order_changes(spark.read.parquet(f"{tmp_out}/extract"), f"{tmp_out}/history")
    assert sorted((r.order_id, int(r.order_money), str(r.start_time)) for r in stored.collect()) == [
        (1, 5, "2026-03-01"), (1, 6, "None"), (2, 8, "2026-03-02")]
    assert read and not any(f"{tmp_out}/extract" in name for name in read)

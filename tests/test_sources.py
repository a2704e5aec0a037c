"""Sources and sinks: round trips through files, packing, save modes and the key-value store."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marketlake.operators.text import word_count
from marketlake.sources import files, packing
from marketlake.sources.text_lines import read_lines_as, write_lines


def test_nested_and_typed_delimited(spark, tmp_out):
    path = os.path.join(tmp_out, "stu.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("1\tzs\tswim,read\tmath:90,art:80\tbj,sh\n2\tls\t\\N\tmath:70\tgz,sz\n")
    df = files.read_nested_delimited(spark, path, [
        ("id", "int"), ("name", "string"), ("favors", "array<string>"), ("scores", "map<string,int>"),
        ("address", "struct<home:string,office:string>")])
    first = df.where("id = 1").first()
    assert first.favors == ["swim", "read"] and first.scores == {"math": 90, "art": 80}
    assert first.address.office == "sh"
    assert df.where("id = 2").first().favors is None


def test_text_lines_round_trip_keeps_nulls(spark, tmp_out):
    df = spark.createDataFrame([(None, "a:1,b:2"), ("US", "c:3")], "area string, top string")
    write_lines(df, tmp_out)
    back = read_lines_as(spark, tmp_out, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_packing_round_trip_and_word_counts(spark, tmp_out):
    src = os.path.join(tmp_out, "small")
    os.makedirs(src)
    for i in range(10):
        with open(os.path.join(src, f"file{i}.txt"), "w", encoding="utf-8") as fh:
            fh.write("hello you" if i % 2 else "hello me")
    records = packing.read_small_files(spark, src)
    packed = os.path.join(tmp_out, "packed")
    packing.pack_sorted(records, packed, 3)
    back = packing.read_packed_with_positions(spark, packed)
    assert [row.file_name for row in back.orderBy("position").collect()] == sorted(f"file{i}.txt" for i in range(10))
    text = back.select(F.decode("content", "UTF-8").alias("text"))
    assert {row.word: row["count"] for row in word_count(text).collect()} == {"hello": 10, "me": 5, "you": 5}
    assert packing.names_in_range(spark, packed, "file2.txt", "file4.txt").count() == 3
    seq = os.path.join(tmp_out, "seq")
    packing.to_sequence_file(records, seq)
    assert sorted(map(tuple, packing.read_sequence_file(spark, seq).collect())) == sorted(map(tuple, records.collect()))


def test_save_modes(spark, tmp_out):
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    out = os.path.join(tmp_out, "csv")
    for mode in ("overwrite", "append", "ignore"):
        files.write_delimited(df, out, mode=mode)
    with pytest.raises(AnalysisException):
        files.write_delimited(df, out, mode="error")
    assert spark.read.schema("id int, v string").csv(out).count() == 2


def test_rebalance_output_file_count(spark, tmp_out):
    df = spark.range(1000).withColumn("v", F.col("id") % 7)
    files.rebalance_output(df, tmp_out, 6)
    per_file = files.count_data_files(spark, tmp_out).collect()
    assert len(per_file) == 6 and sum(row["count"] for row in per_file) == 1000


def test_database_statements():
    import datetime as dt

    from marketlake.sources.extracts import day_range_predicate, merge_statement
    assert day_range_predicate("create_time", dt.date(2026, 3, 31)) == (
        "create_time >= '2026-03-31 00:00:00' AND create_time < '2026-04-01 00:00:00'")
    sql = merge_statement("orders_current", "orders_stage", ["order_id", "order_status"], ["order_id"])
    assert sql == ("MERGE INTO orders_current t USING orders_stage s ON t.order_id = s.order_id "
                   "WHEN MATCHED THEN UPDATE SET order_status = s.order_status "
                   "WHEN NOT MATCHED THEN INSERT (order_id, order_status) VALUES (s.order_id, s.order_status)")


def test_changes_load_a_row_on_each_distinct_day(spark):
    import datetime as dt

    from marketlake.sources.extracts import change_rows
    t = dt.datetime(2026, 3, 2, 23, 0)
    df = spark.createDataFrame([(1, t, t), (2, t, t + dt.timedelta(hours=2))], "id int, created timestamp_ntz, updated timestamp_ntz")
    got = sorted((r.id, r.load_dt) for r in change_rows(df, "created", "updated").collect())
    assert got == [(1, dt.date(2026, 3, 2)), (2, dt.date(2026, 3, 2)), (2, dt.date(2026, 3, 3))]


def test_typed_tab_separated_text(spark, tmp_out):
    import datetime as dt
    path = os.path.join(tmp_out, "t.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('1\tzs\t2026-03-01\ttrue\n2\t"ls\t\\N\tfalse\n3\t\\N\tnot-a-day\ttrue\n')
    df = files.read_delimited(spark, path, "id int, name string, day date, flag boolean")
    got = sorted(map(tuple, df.collect()))
    assert got[0] == (1, "zs", dt.date(2026, 3, 1), True)
    assert got[1] == (2, '"ls', None, False)      # quotes are plain text, \N is NULL
    assert got[2][0] == 3 and got[2][1] is None and got[2][2] is None

"""Extracts from the relational order source into day partitions, and upserts back to a database.

Each import is a DataFrame transform (usable on any source frame) plus a JDBC reader that pushes
the same day range into the database query and reads in parallel slices. Loads go through
partition overwrites, so loading a day twice leaves it once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import mask_phone


def _date(day) -> Column:
    return F.lit(str(day)).cast("date")


# ---------------------------------------------------------------- transforms

def snapshot_rows(source: DataFrame, day, phone_cols: Sequence[str] = ("mobile",)) -> DataFrame:
    """A full-table snapshot for ``day`` with phone numbers masked (``dt`` added last)."""
    cols = [mask_phone(c).alias(c) if c in phone_cols else F.col(c) for c in source.columns]
    return source.select(*cols, _date(day).alias("dt"))


def increment_rows(source: DataFrame, time_col: str, load_col: str = "load_dt",
                   start=None, end=None) -> DataFrame:
    """Rows by the day of ``time_col`` (``[D, D+1)``), optionally only days in ``[start, end]``."""
    day = F.to_date(F.col(time_col))
    out = source.withColumn(load_col, day)
    if start is not None:
        out = out.where(F.col(load_col) >= _date(start))
    if end is not None:
        out = out.where(F.col(load_col) <= _date(end))
    return out


def change_rows(source: DataFrame, created: str, updated: str, load_col: str = "load_dt",
                start=None, end=None) -> DataFrame:
    """Rows created or updated on each day: a row created one day and updated another is loaded
    for both days, once per day. One pass; no per-day loop."""
    days = F.array_distinct(F.array(F.to_date(F.col(created)), F.to_date(F.col(updated))))
    out = source.select("*", F.explode(F.filter(days, lambda d: d.isNotNull())).alias(load_col))
    if start is not None:
        out = out.where(F.col(load_col) >= _date(start))
    if end is not None:
        out = out.where(F.col(load_col) <= _date(end))
    return out


# ---------------------------------------------------------------- JDBC

def read_jdbc(spark: SparkSession, url: str, table: str, props: Mapping[str, str],
              partition_column: str | None = None, bounds: tuple | None = None,
              num_partitions: int = 8, predicate: str | None = None) -> DataFrame:
    """Read a database table, optionally filtered and split into ``num_partitions`` range slices."""
    query = f"(SELECT * FROM {table} WHERE {predicate}) src" if predicate else table
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query)
    for key, value in props.items():
        reader = reader.option(key, value)
    if partition_column and bounds:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(bounds[0]))
                  .option("upperBound", str(bounds[1])).option("numPartitions", str(num_partitions)))
    return reader.load()


def day_range_predicate(col: str, day: _dt.date) -> str:
    """``col`` within ``[day 00:00:00, next day 00:00:00)``, pushed into the database."""
    nxt = day + _dt.timedelta(days=1)
    return f"{col} >= '{day.isoformat()} 00:00:00' AND {col} < '{nxt.isoformat()} 00:00:00'"


def import_increment_jdbc(spark: SparkSession, url: str, table: str, time_col: str, day: _dt.date,
                          props: Mapping[str, str], **split) -> DataFrame:
    rows = read_jdbc(spark, url, table, props, predicate=day_range_predicate(time_col, day), **split)
    return rows.withColumn("load_dt", _date(day))


def import_changes_jdbc(spark: SparkSession, url: str, table: str, created: str, updated: str,
                        day: _dt.date, props: Mapping[str, str], **split) -> DataFrame:
    predicate = f"({day_range_predicate(created, day)}) OR ({day_range_predicate(updated, day)})"
    rows = read_jdbc(spark, url, table, props, predicate=predicate, **split)
    return rows.withColumn("load_dt", _date(day))


def merge_statement(target: str, staging: str, cols: Sequence[str], keys: Sequence[str]) -> str:
    """``MERGE`` of a staging table into ``target``: update rows whose keys match, insert the rest."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})")


def export_upsert_jdbc(df: DataFrame, url: str, target: str, keys: Sequence[str],
                       props: Mapping[str, str], staging: str | None = None) -> None:
    """Upsert by key into a database table: write a staging table, then one ``MERGE`` statement
    run by the database, so the target changes in one transaction and reruns are idempotent."""
    staging = staging or f"{target}_staging"
    writer = df.write.format("jdbc").option("url", url).option("dbtable", staging).mode("overwrite")
    for key, value in props.items():
        writer = writer.option(key, value)
    writer.save()
    merge = merge_statement(target, staging, df.columns, keys)
    jvm = df.sparkSession.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, props.get("user"), props.get("password"))
    try:
        conn.createStatement().executeUpdate(merge)
    finally:
        conn.close()

"""Warehouse tables in the session catalog: declare over folders, attach and detach partitions,
replace whole days, and query named frames with SQL.

Tables are declared ``USING parquet`` (or another file format) with a ``LOCATION``, so the data
stays in the shared folder and the catalog only names it. All statements are repeatable: ``IF NOT
EXISTS`` / ``IF EXISTS`` make reruns change nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _literal(value) -> str:
    if isinstance(value, _dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("'", "''") + "'"


def _spec(spec: Mapping) -> str:
    return ", ".join(f"`{k}` = {_literal(v)}" for k, v in spec.items())


def create_external_table(spark: SparkSession, name: str, columns: str, location: str,
                          partition_by: Sequence[str] = (), fmt: str = "parquet",
                          options: Mapping[str, str] | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS`` over ``location``; ``columns`` is a DDL column list."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' = '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt}{opts}{parts} LOCATION '{location}'")


def add_partitions(spark: SparkSession, table: str, specs: Iterable[tuple[Mapping, str | None]]) -> None:
    """Attach folders as partitions, if absent; one statement for all of them."""
    clauses = []
    for spec, location in specs:
        where = f" LOCATION '{location}'" if location else ""
        clauses.append(f"PARTITION ({_spec(spec)}){where}")
    if clauses:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(clauses))


def add_partition(spark: SparkSession, table: str, spec: Mapping, location: str | None = None) -> None:
    add_partitions(spark, table, [(spec, location)])


def drop_partition(spark: SparkSession, table: str, spec: Mapping) -> None:
    """Detach a partition (for example a day before it is reloaded), if present."""
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({_spec(spec)})")


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Attach every partition folder found under the table's location."""
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def overwrite_partitions(df: DataFrame, table: str, days: Iterable | None = None,
                         day_col: str = "dt") -> None:
    """Replace the days present in ``df``; also empty each day in ``days`` that ``df`` lacks.

    Days with rows go through one dynamic-overwrite insert, which leaves other days untouched.
    A day listed in ``days`` that the insert wrote no rows for (the set of written days is observed
    during the same pass) gets a static overwrite with no rows, because a dynamic overwrite never
    touches a day it has no rows for. ``days`` is a short list of day values (the days rerun).
    """
    spark = df.sparkSession
    cols = spark.table(table).columns
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    written = Observation("written_days")
    try:
        (df.select(*cols).observe(written, F.collect_set(day_col).alias("days"))
         .hint("rebalance", day_col).write.insertInto(table, overwrite=True))
    finally:
        spark.conf.set(key, before)
    if days is None:
        return
    days = set(days)
    present = set(written.get["days"])
    others = [c for c in cols if c != day_col]
    for day in sorted(days - present):
        empty = df.select(*others).limit(0)
        view = f"_empty_{abs(hash((table, str(day))))}"
        empty.createOrReplaceTempView(view)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({_spec({day_col: day})}) "
                  f"SELECT {', '.join(others)} FROM {view}")
        spark.catalog.dropTempView(view)


def store_bucketed(df: DataFrame, table: str, path: str, keys: Sequence[str], buckets: int,
                   partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a catalog table over ``path``, bucketed and sorted by ``keys``.

    Two tables bucketed the same way on their join key (same key, same bucket count) join and
    group on that key without a shuffle, for example a large fact table and a large dimension
    that are joined every day.
    """
    writer = (df.write.mode("overwrite").format("parquet").option("path", path)
              .bucketBy(buckets, *keys).sortBy(*keys))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Rebuild an unpartitioned report folder from scratch."""
    df.write.mode("overwrite").format(fmt).save(path)


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Name frames as temporary views and run ``sql`` over them (works for streams too)."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)

"""File sources and sinks: text, JSON, delimited text, Parquet tables and output layouts.

Writers replace their target folder unless told otherwise, so a rerun is idempotent. Readers
take explicit schemas where the layout would otherwise be guessed (partition values such as
``dt=20260101`` are inferred as integers without one).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAVE_MODES = ("error", "errorifexists", "append", "overwrite", "ignore")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred (one extra pass) unless given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = "\t",
                   null_value: str = "\\N", header: bool = False) -> DataFrame:
    """Typed CSV or TSV; with a tab separator quoting is off, as in warehouse text tables."""
    reader = (spark.read.schema(schema)
              .option("sep", sep).option("header", str(header).lower())
              .option("nullValue", null_value).option("mode", "PERMISSIVE"))
    if sep == "\t":
        reader = reader.option("quote", "\u0000")
    return reader.csv(path)


def _caster(sql_type: str):
    return lambda x: x.try_cast(sql_type)


def _value_caster(sql_type: str):
    return lambda k, v: v.try_cast(sql_type)


def read_nested_delimited(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]],
                          sep: str = "\t", item_sep: str = ",", kv_sep: str = ":") -> DataFrame:
    """TSV whose cells hold arrays (``a,b``), maps (``k:v,k:v``) or structs (``a,b``).

    ``columns`` is ``(name, type)`` with types in SQL form: ``array<string>``,
    ``map<string,int>``, ``struct<home:string,office:string>`` or a scalar type. Cells are read as
    text and converted with built-in ``split``, ``str_to_map`` and ``transform_values``.
    """
    text_schema = T.StructType([T.StructField(name, T.StringType()) for name, _ in columns])
    raw = read_delimited(spark, path, text_schema, sep=sep)
    out = []
    for name, sql_type in columns:
        cell = F.col(name)
        kind = T._parse_datatype_string(sql_type)
        if isinstance(kind, T.ArrayType):
            parts = F.split(cell, item_sep)
            value = parts if isinstance(kind.elementType, T.StringType) else F.transform(
                parts, _caster(kind.elementType.simpleString()))
        elif isinstance(kind, T.MapType):
            value = F.transform_values(F.str_to_map(cell, F.lit(item_sep), F.lit(kv_sep)),
                                       _value_caster(kind.valueType.simpleString()))
        elif isinstance(kind, T.StructType):
            parts = F.split(cell, item_sep)
            value = F.struct(*[F.try_element_at(parts, F.lit(i + 1)).try_cast(f.dataType.simpleString()).alias(f.name)
                               for i, f in enumerate(kind.fields)])
        else:
            value = cell.try_cast(sql_type)
        out.append(value.alias(name))
    return raw.select(*out)


def from_rows(spark: SparkSession, rows: Iterable, schema: T.StructType | str | None = None) -> DataFrame:
    """A small collection (tuples, dicts or Rows) to a table, by explicit or inferred schema."""
    return spark.createDataFrame(list(rows), schema=schema)


# ---------------------------------------------------------------- Parquet tables

def store(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
          dynamic: bool = False) -> DataFrame:
    """Write ``df`` as Parquet (optionally by partition columns) and return the stored table.

    Rows are rebalanced by the partition columns first (an adaptive shuffle that merges small
    partitions and splits large ones), so each day lands in a few right-sized files instead of one
    small file per task and day; a day larger than the advisory size is split over tasks.
    ``dynamic=True`` replaces only the partitions present in ``df`` and keeps the others.
    """
    df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = df.write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return load_stored(df.sparkSession, path, df.schema)


def replace_days(df: DataFrame, path: str, days: Iterable, day_col: str = "dt") -> DataFrame:
    """Replace exactly ``days`` (dates) of a table stored by day, and return the table.

    A dynamic overwrite leaves a day that ``df`` has no rows for as it was; such a day still has its old
    files afterwards and is emptied then.
    """
    spark, chosen = df.sparkSession, F.col(day_col).isin(*days)

    def first_files() -> dict:
        files = spark.read.schema(df.schema).parquet(path).where(chosen).select(day_col, "_metadata.file_path")
        return dict(map(tuple, files.groupBy(day_col).agg(F.min("file_path")).collect()))

    store(spark.createDataFrame([], df.schema), path, [day_col], mode="append")  # adds nothing but a missing folder
    before = first_files()
    table = store(df.where(chosen), path, [day_col], dynamic=True)
    stale = before.items() & first_files().items() if before else ()
    others = T.StructType([field for field in df.schema if field.name != day_col])
    for day, _ in stale:
        spark.createDataFrame([], others).write.mode("overwrite").parquet(f"{path}/{day_col}={day}")
    return load_stored(spark, path, df.schema) if stale else table


def load_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its schema, columns in the schema's order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


# ---------------------------------------------------------------- text outputs

def write_text(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite",
               null_mark: str = "\\N") -> None:
    """One formatted line per row (columns joined by ``sep``, NULL cells as ``null_mark``, so
    columns never shift); replaces old output by default."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_mark)) for c in df.columns])
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "error",
                    header: bool = False, date_format: str = "yyyy-MM-dd") -> None:
    """Delimited text under one of Spark's save modes: error, append, overwrite, ignore."""
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    (df.write.mode(mode).option("sep", sep).option("header", str(header).lower())
     .option("dateFormat", date_format).csv(path))


def rebalance_output(df: DataFrame, path: str, n: int, how: str = "round_robin",
                     fmt: str = "parquet") -> None:
    """Spread rows evenly over ``n`` output files.

    ``round_robin`` repartitions without a key (even sizes); ``hashed`` places each row by a hash
    of its whole content (the same place on every retry); ``coalesce`` merges partitions without a
    shuffle (sizes follow the input).
    """
    if how == "round_robin":
        out = df.repartition(n)
    elif how == "hashed":
        out = df.repartition(n, F.xxhash64(*[F.col(c) for c in df.columns]))
    elif how == "coalesce":
        out = df.coalesce(n)
    else:
        raise ValueError(f"unknown spreading {how!r}")
    out.write.mode("overwrite").option("maxRecordsPerFile", 0).format(fmt).save(path)


def partition_output_by(df: DataFrame, path: str, rule: Column, name: str = "part",
                        fmt: str = "parquet") -> None:
    """Place rows in sub-folders by a computed rule column (``<name>=<value>``)."""
    (df.withColumn(name, rule).hint("rebalance", name)
     .write.mode("overwrite").partitionBy(name).format(fmt).save(path))


def count_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows per data file of a stored folder, from the files' own metadata."""
    return (spark.read.parquet(path).select(F.col("_metadata.file_path").alias("file"))
            .groupBy("file").count())

"""Tab-separated text lines with an explicit NULL marker, for reports handed over as text.

``concat_ws`` skips NULLs, which would shift columns; here every NULL is written as ``\\N`` (the
warehouse convention) and read back as NULL. Backslashes, tabs and line ends within a value are
escaped, so each row stays one line of as many cells as there are columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = "\\N"
ESCAPES = (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def _escaped(cell: Column) -> Column:
    cell = F.replace(cell, F.lit("\\"), F.lit("\\\\"))
    for plain, mark in ESCAPES:
        cell = F.replace(cell, F.lit(plain), F.lit(mark))
    return cell


def _unescaped(cell: Column) -> Column:
    """Escaped backslashes part the text; between them every remaining backslash begins a mark."""
    def plain(part: Column) -> Column:
        for character, mark in ESCAPES:
            part = F.replace(part, F.lit(mark), F.lit(character))
        return part

    return F.array_join(F.transform(F.split(cell, r"\\\\", -1), plain), "\\")


def write_lines(df: DataFrame, path: str, sep: str = "\t") -> None:
    """One line per row, columns joined by ``sep``; the folder is replaced."""
    cells = [F.coalesce(_escaped(F.col(c).cast("string")), F.lit(NULL_MARK)) for c in df.columns]
    df.select(F.concat_ws(sep, *cells).alias("value")).write.mode("overwrite").text(path)


def read_lines_as(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Read lines written by ``write_lines`` back into typed columns."""
    n = len(schema.fields)
    parts = F.split(F.col("value"), sep, n)
    cols = []
    for i, field in enumerate(schema.fields):
        cell = F.try_element_at(parts, F.lit(i + 1))
        cell = F.when(cell != F.lit(NULL_MARK), _unescaped(cell))
        cols.append(cell.try_cast(field.dataType).alias(field.name))
    return spark.read.text(path).select(*cols)

"""Job functions: read the source tables from a folder, run a plan, store and return the result.

Every job takes ``(spark, source_dir)`` and optionally ``out``, the folder to store into; without
it the job takes a fresh folder under the session's shared checkpoint folder. Jobs whose result is
a stored table return that table as read back, so the caller sees exactly what was written.
Intermediate tables that a plan reads more than once are staged the same way (``staged``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import fresh_dir
from marketlake.sources.files import store


def stored(spark: SparkSession, df: DataFrame, name: str, out: str | None = None,
           partition_by: Sequence[str] = ("dt",)) -> DataFrame:
    """Store ``df`` under ``out`` (or a fresh folder named ``name``) and return the stored table."""
    return store(df, out or fresh_dir(spark, name), partition_by=partition_by)


def staged(spark: SparkSession, df: DataFrame, name: str, partition_by: Sequence[str] = ("dt",)) -> DataFrame:
    """Store an intermediate table that a plan reads in several branches, and return it.

    Catalyst does not share work between branches whose plans it rewrites differently (a
    min/max over daily activity, for example, is pushed below the activity aggregate), so a
    summary used twice would be computed twice from the raw lines. A stored table is computed
    once, read cheaply (small, columnar, pruned by day) and also cuts the lineage.
    """
    return store(df, fresh_dir(spark, name), partition_by=partition_by)

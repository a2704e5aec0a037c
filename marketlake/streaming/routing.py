"""Stream routing and fan-out: union, connect, split, nested side outputs, multiplexing by a field,
replication to several sinks, continuous SQL and per-batch word counts.

Routes are columns, so the same expressions route a table or a stream. Writing a route to its own
sink uses the file sink partitioned by route (one folder per route, exactly once); replication
uses ``foreachBatch`` with writes keyed by batch id, so a batch replayed after a restart replaces
its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.columns import lenient_json_fields
from marketlake.operators.text import word_count
from marketlake.streaming.landing import land

BATCH_COL = "batch_id"


def stream_union(*streams: DataFrame) -> DataFrame:
    """Merge streams of one shape (for example logs from several hosts)."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def stream_connect(a: DataFrame, b: DataFrame, map_a: Callable[[DataFrame], DataFrame],
                   map_b: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map each of two streams its own way, then merge them; no state is shared."""
    return map_a(a).unionByName(map_b(b))


def tag_routes(df: DataFrame, conds: Mapping[str, Column], name: str = "route",
               default: str | None = None) -> DataFrame:
    """Tag each row with the first route whose condition holds (``default`` otherwise)."""
    route = None
    for label, cond in conds.items():
        route = F.when(cond, F.lit(label)) if route is None else route.when(cond, F.lit(label))
    route = route.otherwise(F.lit(default)) if default is not None else route
    return df.withColumn(name, route)


def stream_split(df: DataFrame, **conds: Column) -> dict[str, DataFrame]:
    """One frame per named condition (a row may satisfy several)."""
    return {label: df.where(cond) for label, cond in conds.items()}


def side_output_routes(value: Column, tree: Sequence[tuple[Column, str | Sequence]]) -> Column:
    """Nested routing: ``tree`` is ``[(cond, label_or_subtree), ...]``; the first true condition
    wins and a subtree routes further."""
    expr = None
    for cond, target in tree:
        leaf = F.lit(target) if isinstance(target, str) else side_output_routes(value, target)
        expr = F.when(cond, leaf) if expr is None else expr.when(cond, leaf)
    return expr


def multiplex(key: Column, mapping: Mapping, default: str) -> Column:
    """Route by a field's value, with a default route for everything else (NULL included)."""
    expr = None
    for value, label in mapping.items():
        expr = F.when(key == F.lit(value), F.lit(label)) if expr is None else expr.when(key == F.lit(value), F.lit(label))
    return expr.otherwise(F.lit(default))


def platform_route(log: str = "log") -> Column:
    """``android`` for platform 1, ``ios`` for 2, ``other`` for anything else or a bad line."""
    platform = lenient_json_fields(log, [("platform", "platform", "bigint")])[0]
    return multiplex(platform, {1: "android", 2: "ios"}, "other")


def write_routes(df: DataFrame, out: str, checkpoint: str, route: str = "route",
                 fmt: str = "parquet", available_now: bool = True, files_per_route: int = 32) -> StreamingQuery:
    """Each route to its own sink folder ``<out>/<route>=<value>``, exactly once. There are few routes,
    so each one's rows of a micro-batch are spread over ``files_per_route`` tasks."""
    return land(df, out, checkpoint, [route], fmt, available_now=available_now, files_per_folder=files_per_route)


def replicate(df: DataFrame, sinks: Mapping[str, str], checkpoint: str, fmt: str = "parquet",
              available_now: bool = True) -> StreamingQuery:
    """Every row to every sink. Each batch is kept once (persisted), written to each sink under
    ``batch_id=<n>`` with overwrite, so a replayed batch replaces its own earlier output."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path in sinks.values():
                batch.write.mode("overwrite").format(fmt).save(f"{path}/{BATCH_COL}={batch_id}")
        finally:
            batch.unpersist()

    writer = df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_sql(spark: SparkSession, sql: str, **streams: DataFrame) -> DataFrame:
    """Run SQL over streams named as views; a selection or filter stays an append stream."""
    for name, frame in streams.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def batch_word_counts(lines: DataFrame, out: str, checkpoint: str, col: str = "text",
                      available_now: bool = True) -> StreamingQuery:
    """Word counts of each micro-batch on its own (not cumulative), stored per batch id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = word_count(batch.select(col), col).withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        counts.write.mode("overwrite").parquet(f"{out}/{BATCH_COL}={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def to_memory(df: DataFrame, name: str, mode: str = "append") -> StreamingQuery:
    """A queryable in-memory sink for inspecting a stream (the console sink's testable twin)."""
    return df.writeStream.format("memory").queryName(name).outputMode(mode).trigger(availableNow=True).start()


def to_console(df: DataFrame, mode: str = "append", truncate: bool = False) -> StreamingQuery:
    return df.writeStream.format("console").outputMode(mode).option("truncate", str(truncate).lower()).start()

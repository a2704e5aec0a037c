"""Publishing to a key-value store (strings and lists) from tables or micro-batches.

Each partition opens one client and sends its rows in pipelined chunks, so a partition costs a
few round trips instead of one per row. Clients come from a factory so that executors build their
own connection. ``redis_client`` talks to Redis when the ``redis`` package is installed.

Delivery: a retried task resends its rows. Setting a string is idempotent; pushing onto a list is
not, so a Redis list may hold a retried partition's elements twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1000


def redis_client(host: str, port: int = 6379, db: int = 0) -> Callable[[int], object]:
    """A factory of pipelined Redis clients (needs the ``redis`` package on executors)."""

    class _Redis:
        def __init__(self):
            import redis
            self.conn = redis.Redis(host=host, port=port, db=db)

        def _chunks(self, rows):
            chunk = []
            for row in rows:
                chunk.append(row)
                if len(chunk) >= CHUNK:
                    yield chunk
                    chunk = []
            if chunk:
                yield chunk

        def set_many(self, pairs):
            for chunk in self._chunks(pairs):
                pipe = self.conn.pipeline(transaction=False)
                for key, value in chunk:
                    pipe.set(key, value)
                pipe.execute()

        def push_many(self, items):
            for chunk in self._chunks(items):
                pipe = self.conn.pipeline(transaction=False)
                for key, value in chunk:
                    pipe.rpush(key, value)
                pipe.execute()

        def close(self):
            self.conn.close()

    return lambda partition: _Redis()


def _send(df: DataFrame, factory: Callable[[int], object], method: str) -> None:
    def run(rows: Iterator) -> None:
        from pyspark import TaskContext
        client = factory(TaskContext.get().partitionId())
        try:
            getattr(client, method)((r[0], r[1]) for r in rows)
        finally:
            client.close()

    df.foreachPartition(run)


def write_key_values(df: DataFrame, factory: Callable[[int], object], key: str = "key",
                     value: str = "value") -> None:
    """``SET key value`` for every row, pipelined per partition."""
    _send(df.select(F.col(key).cast("string"), F.col(value).cast("string")), factory, "set_many")


def push_to_lists(df: DataFrame, factory: Callable[[int], object], key: str, value: str) -> None:
    """``RPUSH key value`` for every row, pipelined per partition."""
    _send(df.select(F.col(key).cast("string"), F.col(value).cast("string")), factory, "push_many")

"""Custom keyed state on streams with ``applyInPandasWithState``.

Spark has no count windows, late-row side outputs or keyed retractions built in; these keep a
small state per key:

* ``count_tumbling``: the sum of each full block of ``n`` rows per key; the state holds the
  unfinished block (fewer than ``n`` values) and the number of blocks emitted;
* ``count_sliding``: on every row, the sum of the key's last ``n`` rows; the state holds the last
  ``n - 1`` values and the row count;
* ``tag_late_rows``: marks each row late when its event-time window already ended at the current
  watermark; with no timeout the function sees every row, late ones included, so both routes can
  be written (a second query aggregates the accepted route);
* ``keyed_changelog``: per key, an add for the first row and a retraction of the previous row
  before each later add.

Each key's rows of one micro-batch arrive as one or more pandas frames; they are combined and
sorted by the sequence column before use. State is per key and bounded, so a hot key costs its
own rows only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _combined(frames: Iterator[pd.DataFrame], seq: str | list[str], nulls: str = "last") -> pd.DataFrame:
    """One key's rows of a micro-batch in sequence order (several columns allowed)."""
    parts = [f for f in frames if len(f)]
    if not parts:
        return pd.DataFrame()
    by = [seq] if isinstance(seq, str) else list(seq)
    return pd.concat(parts, ignore_index=True).sort_values(by, kind="stable", na_position=nulls)


def count_tumbling(df: DataFrame, key: str, value: str, seq: str | list[str], n: int) -> DataFrame:
    """``(key, window_no, total)`` for each full block of ``n`` rows per key, in ``seq`` order."""

    def step(k: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pending, emitted = (list(state.get[0]), state.get[1]) if state.exists else ([], 0)
        rows = _combined(frames, seq)
        values = pending + (rows[value].astype("int64").tolist() if len(rows) else [])
        out = []
        while len(values) >= n:
            emitted += 1
            out.append((k[0], emitted, int(sum(values[:n]))))
            values = values[n:]
        state.update((values, emitted))
        yield pd.DataFrame(out, columns=[key, "window_no", "total"])

    return df.groupBy(key).applyInPandasWithState(
        step, f"{key} {df.schema[key].dataType.simpleString()}, window_no long, total long",
        "pending array<long>, emitted long",
        "append", GroupStateTimeout.NoTimeout)


def count_sliding(df: DataFrame, key: str, value: str, seq: str | list[str], n: int) -> DataFrame:
    """``(key, seq_no, total)`` on every row: the sum of the key's last ``n`` rows (fewer at first)."""

    def step(k: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        recent, count = (list(state.get[0]), state.get[1]) if state.exists else ([], 0)
        rows = _combined(frames, seq)
        out = []
        for v in (rows[value].astype("int64").tolist() if len(rows) else []):
            recent = (recent + [v])[-n:]
            count += 1
            out.append((k[0], count, int(sum(recent))))
        state.update((recent[-(n - 1):] if n > 1 else [], count))
        yield pd.DataFrame(out, columns=[key, "seq_no", "total"])

    return df.groupBy(key).applyInPandasWithState(
        step, f"{key} {df.schema[key].dataType.simpleString()}, seq_no long, total long",
        "recent array<long>, seen long",
        "append", GroupStateTimeout.NoTimeout)


def tag_late_rows(df: DataFrame, key: str, time_ms: str, size_ms: int, seq: str) -> DataFrame:
    """Every row with ``window_start_ms`` and ``late`` (its window ended at or before the
    watermark current when the row was processed). The input must carry a watermark."""

    def step(k: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _combined(frames, seq)
        if not len(rows):
            yield pd.DataFrame(columns=[key, time_ms, seq, "window_start_ms", "late"])
            return
        watermark = state.getCurrentWatermarkMs()
        t = rows[time_ms].astype("int64")
        start = t - t % size_ms
        late = (start + size_ms) <= watermark if watermark > 0 else pd.Series(False, index=rows.index)
        yield pd.DataFrame({key: rows[key], time_ms: t, seq: rows[seq], "window_start_ms": start,
                            "late": late.astype(bool)})

    return df.groupBy(key).applyInPandasWithState(
        step, f"{key} {df.schema[key].dataType.simpleString()}, {time_ms} long, {seq} long, window_start_ms long, late boolean",
        "unused int", "append", GroupStateTimeout.NoTimeout)


def _native(value, data_type: T.DataType):
    """A pandas cell as the Python value of ``data_type`` (pandas widens nullable integers to
    floats and NULLs to NaN)."""
    if value is None or (isinstance(value, float) and value != value) or value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    value = value.item() if hasattr(value, "item") else value
    if isinstance(data_type, T.IntegralType):
        return int(value)
    return value


def keyed_changelog(df: DataFrame, key: str, seq: str | list[str], cols: list[str], schema: str,
                    nulls: str = "last") -> DataFrame:
    """``(key, seq_no, is_add, *cols)``: per key, the first row is added; each later row first
    retracts the current row, then is added. ``schema`` gives ``cols`` as DDL; rows of a key are
    taken in ``seq`` order with NULLs ``nulls`` (first or last)."""
    row_type = T._parse_datatype_string(schema)
    out_type = T.StructType([T.StructField(key, df.schema[key].dataType), T.StructField("seq_no", T.LongType()),
                             T.StructField("is_add", T.BooleanType()), *row_type.fields])
    state_type = T.StructType([T.StructField("current", row_type), T.StructField("emitted", T.LongType())])
    types = [f.dataType for f in row_type.fields]

    def step(k: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        current, emitted = (state.get[0], state.get[1]) if state.exists else (None, 0)
        current = tuple(current) if current is not None else None
        rows = _combined(frames, seq, nulls)
        out = []
        for rec in (rows[cols].itertuples(index=False, name=None) if len(rows) else []):
            rec = tuple(_native(v, t) for v, t in zip(rec, types))
            if current is not None:
                emitted += 1
                out.append((k[0], emitted, False, *current))
            emitted += 1
            out.append((k[0], emitted, True, *rec))
            current = rec
        state.update((current, emitted))
        yield pd.DataFrame(out, columns=[key, "seq_no", "is_add", *cols])

    return df.groupBy(key).applyInPandasWithState(step, out_type, state_type, "append", GroupStateTimeout.NoTimeout)

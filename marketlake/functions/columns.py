"""Column expressions shared by the warehouse jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation
and runs with ANSI mode on: casts that may fail are ``try_cast``, divisions are ``try_divide``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
SECONDS_PER_DAY = 86_400
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
OPEN_END = "9999-12-31"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_json_fields(text: str | Column, fields: Iterable[tuple[str, str, str]]) -> list[Column]:
    """Extract typed fields from JSON text, as columns for any ``select``.

    Best for one or two fields: when only single fields of the parse are used, the optimizer
    parses once per field; for many fields use ``with_json_fields``. ``fields`` holds
    ``(json_key, output_name, sql_type)``. Every key is first read as text, which accepts quoted
    numbers; the text is then ``try_cast`` to its type, so a missing field, a value
    that is not a number or one outside the type's range becomes NULL. A line that does not parse
    gives NULL for every field. Text fields keep their exact characters.
    """
    fields = list(fields)
    keys = list(dict.fromkeys(key for key, _, _ in fields))
    schema = T.StructType([T.StructField(key, T.StringType()) for key in keys])
    parsed = F.from_json(_col(text), schema)
    out = []
    for key, name, sql_type in fields:
        raw = parsed.getField(key)
        out.append((raw if sql_type == "string" else raw.try_cast(sql_type)).alias(name))
    return out


def with_json_fields(df: DataFrame, text: str, fields: Iterable[tuple[str, str, str]],
                     keep: Iterable[str | Column] = ()) -> DataFrame:
    """``keep`` plus typed fields of the JSON text column ``text``, parsed once per row.

    ``fields`` holds ``(json_key, output_name, sql_type)``, with the typing rules of
    ``lenient_json_fields``. ``json_tuple`` is a generator, so the optimizer cannot split it into
    one parse per field, which it does for ``from_json`` when only single fields are used.
    """
    fields = list(fields)
    keys = list(dict.fromkeys(key for key, _, _ in fields))
    slots = {key: f"_json{i}" for i, key in enumerate(keys)}
    keep = [F.col(k) if isinstance(k, str) else k for k in keep]
    raw = df.select(*keep, F.json_tuple(F.col(text), *keys).alias(*slots.values()))
    kept = [c for c in raw.columns if c not in slots.values()]
    typed = []
    for key, name, sql_type in fields:
        c = F.col(slots[key])
        typed.append((c if sql_type == "string" else c.try_cast(sql_type)).alias(name))
    return raw.select(*kept, *typed)


def strict_int(text: str | Column) -> Column:
    """A decimal integer written as text (digits, optional leading minus, no spaces), else NULL."""
    c = _col(text)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("bigint"))


def day_from_key(text: str | Column) -> Column:
    """A ``yyyyMMdd`` day key as a date; malformed keys give NULL."""
    return F.try_to_date(_col(text), "yyyyMMdd")


def shift_day_key(text: str | Column, days: int) -> Column:
    """Move a ``yyyyMMdd`` day key by ``days`` and format it back."""
    return F.date_format(F.date_add(day_from_key(text), days), "yyyyMMdd")


def mask_phone(text: str | Column) -> Column:
    """First 3 characters, ``****``, last 4 characters; NULL stays NULL."""
    c = _col(text).cast("string")
    return F.when(c.isNotNull(), F.concat(F.left(c, F.lit(3)), F.lit("****"), F.right(c, F.lit(4))))


def decode_codes(code: str | Column, labels: Mapping, default: str | None = None) -> Column:
    """Map codes to labels with a ``CASE`` chain; unknown codes get ``default``."""
    c = _col(code)
    expr = None
    for key, label in labels.items():
        expr = F.when(c == F.lit(key), F.lit(label)) if expr is None else expr.when(c == F.lit(key), F.lit(label))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))


def format_pairs(key: str | Column, value: str | Column) -> Column:
    """``key:value`` with the value shown as a plain integer."""
    return F.concat(_col(key).cast("string"), F.lit(":"), _col(value).try_cast("bigint").cast("string"))


def split_fields(line: str | Column, sep: str, types: Iterable[tuple[str, str]]) -> list[Column]:
    """Split a delimited line and type each part by position; short lines give NULLs."""
    parts = F.split(_col(line), sep)
    out = []
    for i, (name, sql_type) in enumerate(types, start=1):
        part = F.try_element_at(parts, F.lit(i))
        out.append((part if sql_type == "string" else part.try_cast(sql_type)).alias(name))
    return out


def safe_ratio(num: str | Column, den: str | Column, scale: int | None = None) -> Column:
    """True division that gives NULL for a NULL part or a zero divisor; optional half-up rounding.

    With ``scale`` the quotient of the two integers is taken in decimal arithmetic and rounded
    half-up there, so ties such as 0.145 round up exactly as written.
    """
    if scale is None:
        return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    exact = F.try_divide(_col(num).cast("decimal(20,0)"), _col(den).cast("decimal(20,0)"))
    return F.round(exact, scale).cast("double")


def epoch_ms_to_utc(ms: str | Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``timestamp_ntz``, independent of the session zone."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(EPOCH_NTZ))


def utc_wall_clock(df: DataFrame, col: str) -> Column:
    """A timestamp column as UTC wall clock (``timestamp_ntz``) whatever the session time zone:
    an instant (``timestamp``) is converted through its epoch microseconds, a wall-clock value
    stays as it is."""
    if isinstance(df.schema[col].dataType, T.TimestampType):
        return F.timestamp_add("MICROSECOND", F.unix_micros(F.col(col)), F.expr(EPOCH_NTZ))
    return F.col(col).cast("timestamp_ntz")


def epoch_s_to_utc(seconds: str | Column) -> Column:
    """Epoch seconds as a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(EPOCH_NTZ))


def utc_date_of_seconds(seconds: str | Column) -> Column:
    """UTC calendar date of epoch seconds, by integer arithmetic."""
    s = _col(seconds).cast("bigint")
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int"))


def parse_offset_ms(offset: str) -> int:
    """``+08:00`` or ``-05:30`` as milliseconds."""
    sign = -1 if offset.startswith("-") else 1
    hours, _, minutes = offset.lstrip("+-").partition(":")
    return sign * (int(hours) * 60 + int(minutes or 0)) * 60_000


def local_date_hour(ms: str | Column, offset: str = "+08:00") -> tuple[Column, Column]:
    """Local date and hour (0-23) of epoch milliseconds at a fixed UTC offset."""
    local = _col(ms).cast("bigint") + F.lit(parse_offset_ms(offset))
    day_ms = F.pmod(local, F.lit(MS_PER_DAY))
    day = F.date_from_unix_date(((local - day_ms) / MS_PER_DAY).cast("int"))
    hour = (day_ms / MS_PER_HOUR).cast("int")
    return day, hour


def epoch_to_local(ms: str | Column, unit: str = "ms", tz: str = "+08:00") -> Column:
    """Epoch seconds or milliseconds to a local wall-clock ``timestamp_ntz`` in zone ``tz``.

    Fixed offsets use exact arithmetic; region names go through ``convert_timezone``.
    """
    utc = epoch_ms_to_utc(ms) if unit == "ms" else epoch_s_to_utc(ms)
    if tz[:1] in "+-":
        return F.timestamp_add("MILLISECOND", F.lit(parse_offset_ms(tz)), utc)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def open_end() -> Column:
    """The end date of a version that is still current."""
    return F.lit(OPEN_END).cast("date")

"""Time stamps of a run and source time zones."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def run_time(as_of: datetime | str | None = None) -> datetime:
    """The single modification time of a run, as a UTC wall-clock value.

    A caller-supplied ``as_of`` makes the run repeatable; without it the
    current UTC time is taken once, so every statement of the run stamps the
    same value.
    """
    if as_of is None:
        return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(as_of, str):
        return datetime.fromisoformat(as_of)
    if as_of.tzinfo is not None:
        return as_of.astimezone(timezone.utc).replace(tzinfo=None)
    return as_of


def ntz_literal(value: datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal of a wall-clock value, independent of any time zone
    (built from ISO text, so neither the Python process nor the session zone
    shifts it)."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def time_literal(as_of: datetime | str | None = None) -> Column:
    """A TIMESTAMP_NTZ literal for the run time."""
    return ntz_literal(run_time(as_of))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Exact wall-clock hours from ``start`` to ``end`` (TIMESTAMP_NTZ), as a double.

    Subtracting wall-clock timestamps gives a day-time interval with no time
    zone involved, so daylight-saving changes of the session zone do not
    shift the result.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    span = e.cast("timestamp_ntz") - s.cast("timestamp_ntz")
    seconds = (
        F.extract(F.lit("DAY"), span).cast("decimal(20,6)") * 86400
        + F.extract(F.lit("HOUR"), span).cast("decimal(20,6)") * 3600
        + F.extract(F.lit("MINUTE"), span).cast("decimal(20,6)") * 60
        + F.extract(F.lit("SECOND"), span).cast("decimal(20,6)")
    )
    return seconds.cast("double") / F.lit(3600.0)


def stamp(df: DataFrame, column: str, as_of: datetime | str | None = None) -> DataFrame:
    """Set ``column`` to the run's modification time, keeping column order."""
    ts = time_literal(as_of)
    return df.select(*[(ts.alias(c) if c.lower() == column.lower() else F.col(c)) for c in df.columns])


def to_utc(df: DataFrame, columns: Iterable[str], source_tz: str) -> DataFrame:
    """Read wall-clock timestamps as local times of ``source_tz`` and store them
    as UTC wall-clock times (TIMESTAMP_NTZ); NULL stays NULL."""
    wanted = {c.lower() for c in columns}
    return df.select(
        *[
            (
                F.convert_timezone(F.lit(source_tz), F.lit("UTC"), F.col(c).cast("timestamp_ntz")).alias(c)
                if c.lower() in wanted
                else F.col(c)
            )
            for c in df.columns
        ]
    )

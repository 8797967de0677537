"""Arithmetic on timezone-naive timestamps.

``date_trunc``, ``unix_timestamp`` and similar functions convert a ``timestamp_ntz`` using the
session time zone, which shifts timestamps that fall in a daylight-saving gap. These helpers use
only interval arithmetic, so their results are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(col_name: str) -> Column:
    """Convert a timestamp column to microseconds since the epoch."""
    return F.expr(f"({col_name} - {_EPOCH}) div {_ONE_MICROSECOND}")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to a ``timestamp_ntz``."""
    return F.expr(_EPOCH) + F.expr(_ONE_MICROSECOND) * micros


def floor_time(col_name: str, step_seconds: int) -> Column:
    """Round a timestamp column down to a multiple of ``step_seconds`` since the epoch."""
    micros = to_micros(col_name)
    return from_micros(micros - F.pmod(micros, F.lit(step_seconds * MICROS_PER_SECOND)))


def seconds(count: int) -> Column:
    """Return an interval literal of ``count`` seconds."""
    return F.expr(f"INTERVAL {count:d} SECONDS")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds elapsed from ``start_col`` to ``end_col``."""
    return F.expr(f"({end_col} - {start_col}) div INTERVAL 1 SECOND")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")

"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.functions.numbers import double_array_literal

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Epoch for tx_time_seconds and tx_time_days.
CLOCK_ORIGIN = datetime(2024, 1, 1)


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal. `lit(value)` would interpret it in this process's local time zone."""
    return F.lit(value and value.isoformat(sep=" ")).cast("timestamp_ntz")


def days_interval(n_days: int) -> Column:
    return F.make_dt_interval(F.lit(n_days))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from `start` to `end`."""
    return _interval_to_micros(end - start) / SECOND


def micros_since_origin(timestamp: Column) -> Column:
    return _interval_to_micros(timestamp - timestamp_ntz_literal(CLOCK_ORIGIN))


def floor_to(micros: Column, period_micros: int) -> Column:
    """Round `micros` down to a multiple of `period_micros`, including for times before the origin."""
    return micros - F.pmod(micros, F.lit(period_micros))


def floor_to_period(timestamp: Column) -> dict[str, Column]:
    """Return the model inputs derived solely from the transaction timestamp."""
    return {
        "tx_time_seconds": seconds_between(
            timestamp_ntz_literal(CLOCK_ORIGIN), timestamp
        ),
        "tx_time_days": F.datediff(
            timestamp.cast("date"), timestamp_ntz_literal(CLOCK_ORIGIN).cast("date")
        ).cast("bigint"),
        "hour_sin": _encode_cyclical_hour(math.sin, timestamp),
        "hour_cos": _encode_cyclical_hour(math.cos, timestamp),
    }


def time_features(time_column: str) -> Column:
    return F.col(time_column).cast("date")


def truncate_to_hour(time_column: str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which depends on the session time zone."""
    return time_features(time_column).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(time_column)
    )


def _interval_to_micros(interval: Column) -> Column:
    return F.call_function("div", interval, F.expr("INTERVAL 1 MICROSECOND"))


def _encode_cyclical_hour(
    trig_fn: Callable[[float], float], timestamp: Column
) -> Column:
    """Return the sine or cosine encoding of the hour of day, to 6 decimals. Adding 0.0 normalises negative zero."""
    hour_lookup = double_array_literal(
        round(trig_fn(2 * math.pi * hour / 24), 6) + 0.0 for hour in range(24)
    )
    return F.get(hour_lookup, F.hour(timestamp))

"""Seasonal forecast of hourly wait counts."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockweave.functions.clock import (
    SECONDS_PER_HOUR,
    floor_time,
    timestamp_literal,
    seconds,
)
from lockweave.operators.events import get_timestamped_events


def forecast_waits(
    events: DataFrame,
    start: datetime,
    history_hours: int = 504,
    horizon_hours: int = 168,
) -> DataFrame:
    """Forecast ``(hour_start, predicted_waits)`` from ``start``, which must be on the hour.

    Load is modelled as an hour-of-day profile times a weekday factor. Both are medians, fitted
    alternately, so that occasional spikes in the history do not skew the forecast. After the
    hourly aggregation, the remaining steps process only one row per hour.
    """
    start_ts = timestamp_literal(start)
    one_hour = seconds(SECONDS_PER_HOUR)
    in_history = (F.col("ts") >= start_ts - one_hour * history_hours) & (
        F.col("ts") < start_ts
    )
    hourly_counts = (
        get_timestamped_events(events)
        .filter(F.col("is_wait") & in_history)
        .groupBy(floor_time("ts", SECONDS_PER_HOUR).alias("hour_start"))
        .agg(F.count_distinct("event_id").alias("waits"))
    )
    time_spine = events.sparkSession.range(
        -history_hours, horizon_hours, numPartitions=1
    )
    hourly_load = (
        time_spine.withColumn("hour_start", start_ts + one_hour * F.col("id"))
        .join(hourly_counts, "hour_start", "left")
        .withColumn("load", F.expr("if(id < 0, coalesce(waits, 0), NULL)"))
    )
    hour_window = Window.partitionBy(F.hour("hour_start"))
    weekday_window = Window.partitionBy(F.dayofweek(F.col("hour_start").cast("date")))
    fitted = (
        hourly_load.withColumn("profile", F.median("load").over(hour_window))
        .withColumn(
            "factor", F.expr("median((load + 1) / (profile + 1))").over(weekday_window)
        )
        .withColumn("profile", F.expr("median(load / factor)").over(hour_window))
    )
    return fitted.filter("id >= 0").selectExpr(
        "hour_start", "coalesce(profile, 0) * coalesce(factor, 1) AS predicted_waits"
    )

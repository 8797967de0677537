"""Predict wait duration from the resource's history as of the start of the wait."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockweave.functions.clock import timestamp_literal, seconds_between
from lockweave.models import linear
from lockweave.operators.contention import wait_grants
from lockweave.operators.events import PAIR_KEYS, get_timestamped_events
from lockweave.plans.checkpoints import checkpoint, checkpoint_with_metrics, union_all
from lockweave.plans.ordering import (
    RunningAggregator,
    scan_in_order,
    scale_shuffle_partitions,
)

# Tie-break order for a resource's events within the same second.
_HOLD, _START, _GRANT = range(3)
_MAX_LOG_DELAY = 25


def build_wait_features(events: DataFrame) -> DataFrame:
    """Return each process-resource pair's first wait, its outcome and point-in-time features."""
    first_waits = checkpoint(wait_grants(events))
    timeline = union_all(
        [
            get_timestamped_events(events)
            .filter("NOT is_wait")
            .selectExpr(*PAIR_KEYS, "ts", f"{_HOLD} AS kind"),
            first_waits.selectExpr(
                *PAIR_KEYS,
                "first_wait AS ts",
                f"{_START} AS kind",
                "granted_at",
                "wait_seconds",
            ),
            first_waits.dropna().selectExpr(
                *PAIR_KEYS, "granted_at ts", f"{_GRANT} kind", "wait_seconds"
            ),
        ]
    )

    def compute_features_at_start(
        df: DataFrame, aggregator: RunningAggregator
    ) -> DataFrame:
        is_hold, is_start, is_grant = (
            F.col("kind") == kind for kind in (_HOLD, _START, _GRANT)
        )
        running_stats = aggregator.look_back(
            df,
            holds=(F.sum, is_hold.cast("long")),
            starts=(F.sum, is_start.cast("long")),
            grants=(F.sum, is_grant.cast("long")),
            log_delays=(F.sum, F.when(is_grant, F.log1p("wait_seconds"))),
            last_hold=(F.max, F.when(is_hold, F.col("ts"))),
            last_start=(F.max, F.when(is_start, F.col("ts"))),
            first_used=(F.min, "ts"),
        )
        return running_stats.filter(is_start).select(
            *PAIR_KEYS,
            "ts",
            "granted_at",
            "wait_seconds",
            "holds",
            "grants",
            F.expr("starts - grants AS queued"),
            F.expr("expm1(try_divide(log_delays, grants)) AS usual_delay"),
            seconds_between("last_hold", "ts").alias("since_hold"),
            seconds_between("last_start", "ts").alias("since_start"),
            seconds_between("first_used", "ts").alias("age"),
        )

    return scan_in_order(
        timeline,
        ["resource_id"],
        ["ts", "kind", "process_id"],
        compute_features_at_start,
    )


def predict_wait_times(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on waits granted before ``cutoff`` and predict those starting at or after it.

    To avoid leakage, a prediction uses no event later than the start of its wait.
    """
    is_training = F.col("granted_at") < timestamp_literal(cutoff)
    is_scoring = F.col("ts") >= timestamp_literal(cutoff)
    dataset = checkpoint_with_metrics(
        build_wait_features(events).filter(is_training | is_scoring),
        examples=F.count_if(is_training),
    )
    features = linear.log_features(
        ["queued", "holds", "grants"],
        optional=["usual_delay", "since_hold", "since_start", "age"],
    )
    with scale_shuffle_partitions(events.sparkSession, dataset.metrics["examples"]):
        model = linear.fit(
            dataset.frame.filter(is_training),
            features,
            F.log1p("wait_seconds"),
            "gaussian",
        )
    predictions = linear.predict(model, dataset.frame.filter(is_scoring), features)
    seconds_sql = f"expm1(least(greatest(prediction, 0), {_MAX_LOG_DELAY}))"
    return predictions.selectExpr(
        *PAIR_KEYS, f"round({seconds_sql}, 3) AS predicted_seconds"
    )

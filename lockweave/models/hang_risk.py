"""Hang probability model, trained on the scheduler's labels for earlier processes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockweave.models import linear
from lockweave.operators.events import count_events_per_pair
from lockweave.plans.checkpoints import checkpoint
from lockweave.plans.joins import salted_join

# Aggregates over a process's resources. Retries on a never-granted resource are the main signal.
_BEHAVIOUR_AGGREGATES = {
    "waits": "sum(waits)",
    "holds": "sum(holds)",
    "awaited": "count_if(waits > 0)",
    "held": "count_if(holds > 0)",
    "ungranted": "count_if(holds = 0)",
    "ungranted_waits": "sum(if(holds = 0, waits, 0))",
    "most_attempts": "max(waits)",
    "most_ungranted_attempts": "max(if(holds = 0, waits, 0))",
    "stuck_behind_holder": "count_if(holds = 0 AND holders > 0)",
    "most_rivals": "max(if(waits > 0, waiters, 0))",
}


def lock_behaviour(events: DataFrame) -> DataFrame:
    """Aggregate lock events into one row of model features per process."""
    pair_counts = checkpoint(count_events_per_pair(events))
    resource_stats = pair_counts.groupBy("resource_id").agg(
        F.expr("count_if(waits > 0) AS waiters"),
        F.expr("count_if(holds > 0) AS holders"),
    )
    return (
        salted_join(pair_counts, resource_stats, ["resource_id"])
        .groupBy("process_id")
        .agg(
            *(
                F.expr(agg_expr).alias(name)
                for name, agg_expr in _BEHAVIOUR_AGGREGATES.items()
            )
        )
    )


def train(features: DataFrame, labels: DataFrame, path: str) -> None:
    """Fit a logistic regression on ``(process_id, hung)`` labels and save it to a new path."""
    examples = labels.filter("hung IS NOT NULL").join(features, "process_id", "left")
    linear.fit(examples, _feature_columns(), F.col("hung"), "binomial").save(path)


def score(features: DataFrame, processes: DataFrame, path: str) -> DataFrame:
    """Return ``(process_id, risk)`` from the saved model, including processes with no events."""
    inputs = processes.select("process_id").join(features, "process_id", "left")
    scored = linear.predict(linear.LinearModel.load(path), inputs, _feature_columns())
    return scored.select("process_id", F.round("prediction", 6).alias("risk"))


def _feature_columns() -> list[Column]:
    return linear.log_features([*_BEHAVIOUR_AGGREGATES, "ungranted > 0", "held > 0"])

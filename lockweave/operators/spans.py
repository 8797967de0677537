"""Overlap joins and concurrency tracking for time spans.

A span is the half-open interval ``[begins, ends)``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockweave.plans.checkpoints import checkpoint, union_all
from lockweave.plans.joins import tiled_join
from lockweave.plans.ordering import RunningAggregator, scan_in_order
from lockweave.plans.sieves import KeyFilter, can_broadcast_digests

# Grid cells are 2**scale microseconds wide: from 8 seconds to 6 days, plus a 70-year fallback.
_GRID_SCALE_BITS = (23, 27, 31, 35, 39, 51)


def compute_state_periods(
    spans: DataFrame,
    keys: Sequence[str],
    state_fn: Callable[[Column], Column] = lambda num_active: F.when(
        num_active > 0, True
    ),
) -> DataFrame:
    """Return ``(*keys, begins, ends, state)`` for each maximal period of constant state per key.

    ``state_fn`` maps the number of active spans to a state. Periods with a null state are dropped.
    The default merges overlapping or adjacent spans. A null ``ends`` means the span is unbounded.
    """

    def build_periods(df: DataFrame, aggregator: RunningAggregator) -> DataFrame:
        num_active = F.expr("coalesce(live, 0)")
        df = aggregator.look_back(df, live=(F.sum, "change")).withColumn(
            "state", state_fn(num_active)
        )
        transitions = df.filter(
            ~F.col("state").eqNullSafe(state_fn(num_active + F.col("change")))
        )
        periods = aggregator.look_back(transitions, begins=(F.max, "instant")).filter(
            "state IS NOT NULL"
        )
        return periods.selectExpr(*keys, "begins", "instant AS ends", "state")

    def compute_net_changes(df: DataFrame) -> DataFrame:
        changes = df.selectExpr(
            *keys, "stack(2, begins, 1, ends, -1) AS (instant, change)"
        )
        return changes.groupBy(*keys, "instant").agg(F.sum("change").alias("change"))

    checkpointed = checkpoint(spans.select(*keys, "begins", "ends"))
    return scan_in_order(
        checkpointed,
        keys,
        [F.asc_nulls_last("instant")],
        build_periods,
        compute_net_changes,
    )


def join_overlapping_spans(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join overlapping spans by key, returning their intersection as ``begins`` and ``ends``.

    Each pair is matched in the finest grid whose cell width fits the longer span, which then covers
    at most two cells. Only spans close in time are compared, regardless of how many share a key.
    For large inputs, cells without a potential match are filtered out before the shuffle. Times
    are in microseconds, and both sides are read multiple times.
    """

    def assign_grid_cells(spans: DataFrame, side: str, other_side: str) -> DataFrame:
        scale_cases = (
            f"WHEN ends - begins <= {2**scale} THEN {scale}"
            for scale in _GRID_SCALE_BITS
        )
        grids = [f"(own AS scale, '{side}' AS host)"]
        grids += [
            f"({scale} AS scale, '{other_side}' AS host)" for scale in _GRID_SCALE_BITS
        ]
        cells_sql = (
            "explode(sequence(shiftright(begins, scale), shiftright(ends - 1, scale)))"
        )
        return (
            spans.filter("begins < ends")
            .withColumn(
                "own",
                F.expr(f"CASE {' '.join(scale_cases)} ELSE {_GRID_SCALE_BITS[-1]} END"),
            )
            .selectExpr("*", f"inline(array({', '.join(grids)}))")
            .filter(f"scale > own OR scale = own AND host IN ('{side}', 'left')")
            .withColumn("cell", F.expr(cells_sql))
            .selectExpr(
                "* EXCEPT (own, begins, ends)", f"struct(begins, ends) AS {side}_span"
            )
        )

    cell_keys = ["scale", "host", "cell"]
    join_keys = [*on, *cell_keys]
    num_rows = left.count() + right.count()
    sides = {
        "left": assign_grid_cells(left, "left", "right"),
        "right": assign_grid_cells(right, "right", "left"),
    }

    def select_cells(condition: str) -> DataFrame:
        return union_all(
            df.filter(condition.format(side)).select(*join_keys)
            for side, df in sides.items()
        )

    if not can_broadcast_digests(left.sparkSession, num_rows):
        host_filter = KeyFilter(select_cells("host = '{}'"), join_keys, num_rows)
        match_filter = KeyFilter(
            host_filter.keep(select_cells("host <> '{}'")), join_keys, num_rows
        )
        sides = {side: match_filter.keep(df) for side, df in sides.items()}
    return (
        tiled_join(sides["left"], sides["right"], join_keys, rows=2 * num_rows)
        .withColumn("begins", F.greatest("left_span.begins", "right_span.begins"))
        .withColumn("ends", F.least("left_span.ends", "right_span.ends"))
        .filter("begins < ends AND shiftright(begins, scale) = cell")
        .drop(*cell_keys, "left_span", "right_span")
    )

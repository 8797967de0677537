"""Evaluate the models on held-out data and check for data leakage."""

from datetime import datetime

import numpy as np
import pytest

from lockweave.models import behaviour, forecast, needs
from lockweave.queries.contention_sql import WAIT_GRANT_TIMES
from lockweave.queries.inputs_sql import LOCKS_CTE
from tests.support import frame, collect_rows, run_sql, write_datasets

CUTOFF = "TIMESTAMP '2026-02-23'"

PROCESS_COUNTS_SQL = f"""
WITH {LOCKS_CTE}
SELECT process_id, count(*) FILTER (is_wait) AS waits, count(*) FILTER (NOT is_wait) AS holds,
       count(DISTINCT resource_id) FILTER (is_wait) AS awaited,
       count(DISTINCT resource_id) FILTER (NOT is_wait) AS held
FROM locks GROUP BY process_id
"""


def query_single_row(data_dir, statement, **results):
    (row,) = collect_rows(run_sql(data_dir, statement, **results))
    return row


def write_modified_datasets(data_dir, output_dir, **statements):
    rows_by_dataset = {
        name: collect_rows(run_sql(data_dir, statement))
        for name, statement in statements.items()
    }
    return write_datasets(output_dir, **rows_by_dataset)


def test_forecast_captures_seasonality_and_ignores_spikes_and_future_data(spark):
    def baseline_load(hour):
        return (10 + hour % 24) * (1 if hour // 24 % 7 > 4 else 2)

    loads = [
        (hour, baseline_load(hour) * (9 if hour in (30, 31, 520) else 1))
        for hour in range(530)
    ]
    events = frame(spark, loads, "hour bigint, load bigint").selectExpr(
        "TIMESTAMP_NTZ '2026-02-02 00:10:00' + INTERVAL 1 HOUR * hour AS ts",
        "explode(sequence(hour * 1000 + 1, hour * 1000 + load)) AS event_id",
        *("'WAIT' AS level", "'P' AS process_id", "'R' AS resource_id"),
    )
    hours, predictions = zip(
        *sorted(collect_rows(forecast.forecast_waits(events, datetime(2026, 2, 23))))
    )
    assert (hours[0], hours[-1]) == (datetime(2026, 2, 23), datetime(2026, 3, 1, 23))
    assert predictions == pytest.approx(
        [baseline_load(hour) for hour in range(168)], rel=0.05
    )


def test_predictions_are_complete_when_process_has_waited_on_nearly_all_resources(
    spark,
):
    resource_counts = {"Pall": 1102, "Pmost": 1100}
    pairs = [
        (process, f"R{n:04}")
        for process, count in resource_counts.items()
        for n in range(count)
    ]
    waits = frame(
        spark, [*pairs, ("Pone", "R0000")], "process_id string, resource_id string"
    )
    assert sorted(collect_rows(needs.predict_needs(waits))) == [
        ("Pmost", 1, "R1100"),
        ("Pmost", 2, "R1101"),
        *(("Pone", pos, f"R{pos:04}") for pos in range(1, 6)),
    ]


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_low_cardinality_input_gets_one_cluster_per_distinct_point(spark, distinct):
    columns = (f"id % {distinct} AS {name}" for name in behaviour.COUNT_COLUMNS)
    counts = spark.range(20).selectExpr(*columns)
    assignments = (
        behaviour.behaviour_clusters(counts).select("waits", "cluster").distinct()
    )
    assert sorted(collect_rows(assignments)) == [
        (value, value) for value in range(distinct)
    ]


def test_rare_outlier_processes_get_separate_cluster(spark):
    waits_expr = "if(id < 9000, 5000 + id % 3000, 1000000000 + id) AS waits"
    counts = spark.range(9005).selectExpr(
        waits_expr, "1 AS holds", "1 AS awaited", "1 AS held"
    )
    cluster_sizes = dict(
        collect_rows(behaviour.behaviour_clusters(counts, 2).groupBy("cluster").count())
    )
    assert cluster_sizes == {0: 9000, 1: 5}

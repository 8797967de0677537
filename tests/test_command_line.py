import re
from datetime import datetime, timedelta

import pytest

from lockweave.cli import main
from lockweave.jobs.resumable import ResumableSearch
from lockweave.session import overridden
from lockweave.streaming.ingest import LogIngest
from tests.support import LARGE_INPUT_SETTINGS, edges_to_events, ring, collect_rows

RECURRING_REPORT = """9
9
18
SECONDS
3
P101 R002 P106 R006
P105 R003 P107 R007
P102 R005 P103 R009 P108 R004
7
P101 P102 P103 P105 P106 P107 P108
2025-10-31 1
2025-11-02 2
R001 2
R008 2
R002 1
R003 1
R004 1
P104 2
P109 2
P101 1
P102 1
P103 1
"""


@pytest.fixture
def recurring_log(spark, tmp_path):
    """Write a log with unresolved waits and three deadlocks that recur every two hours, one across midnight."""
    patterns = {
        "2025-10-31 21:07:53": ring("P106", "R006", "P101", "R002"),
        "2025-11-02 00:07:53": ring("P102", "R005", "P103", "R009", "P108", "R004"),
        "2025-11-02 12:07:53": ring("P105", "R003", "P107", "R007"),
        "2025-10-31 12:00:00": [
            (p, r) for p in ("P104", "P109") for r in ("R001", "R008")
        ],
    }
    lines = [
        "\t".join(
            [str(datetime.fromisoformat(start) + timedelta(seconds=second)), *fields]
        )
        for start, edges in patterns.items()
        for repeat in range(4)
        for second, *fields in edges_to_events(edges, second=7200 * repeat, step=1)
    ]
    path = tmp_path / "logs" / "host.log"
    path.parent.mkdir()
    path.write_text("\n".join(lines))
    return path


def run(*args):
    return main([str(arg) for arg in args])


def read_normalized_report(path):
    return re.sub(r"(?m)^\d+\.\d\d$", "SECONDS", path.read_text(), count=1)


def test_report_overwrites_existing_file(recurring_log, tmp_path):
    report_path = tmp_path / "report.txt"
    report_path.write_text("earlier report")
    assert run("report", recurring_log, report_path) == 0
    assert read_normalized_report(report_path) == RECURRING_REPORT


def test_log_without_edges_reports_zero_counts(spark, tmp_path):
    (tmp_path / "quiet.log").write_text("nothing happened\n")
    assert (
        run("report", tmp_path / "quiet.log", tmp_path / "report.txt", "--pruned") == 0
    )
    assert (
        read_normalized_report(tmp_path / "report.txt") == "0\n0\n0\nSECONDS\n0\n0\n\n"
    )


def test_generated_log_produces_expected_report(spark, tmp_path):
    assert run("generate", tmp_path / "log", "--steps", 9999) == 0
    with overridden(spark, LARGE_INPUT_SETTINGS):
        assert run("report", tmp_path / "log", tmp_path / "report.txt") == 0
    lines = read_normalized_report(tmp_path / "report.txt").splitlines()
    assert lines[:5] == ["9999", "10999", "20997", "SECONDS", "999"]

    cycles, (process_count, processes, timeline) = lines[5:1004], lines[1004:1007]
    assert cycles[0].startswith("P1 R0 P10 R9 P9 ") and cycles[1].startswith(
        "P100 R99 P99 "
    )
    assert cycles == sorted(cycles, key=str.split)
    assert processes.split(" ") == sorted(
        node for cycle in cycles for node in cycle.split()[::2]
    )
    assert (process_count, timeline, len(lines)) == ("9990", "2025-10-31 999", 1017)


def test_missing_arguments_print_usage(capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("report", "only-one-path")
    assert exc_info.value.code == 2
    assert "usage:" in capsys.readouterr().err


def test_failure_prints_error_and_preserves_existing_report(spark, tmp_path, capsys):
    report_path = tmp_path / "report.txt"
    report_path.write_text("earlier report")
    assert run("report", tmp_path / "missing.log", report_path) == 1
    assert "missing.log" in capsys.readouterr().err
    assert report_path.read_text() == "earlier report"


def test_search_resumes_without_source_logs(spark, recurring_log, tmp_path):
    assert run("search", recurring_log, tmp_path / "search", "--stop-at", 4) == 0
    assert run("search", tmp_path / "gone", tmp_path / "search") == 0
    saved_cycles = collect_rows(
        ResumableSearch(spark, str(tmp_path / "search")).cycles()
    )
    assert sorted((len(nodes), run_no) for nodes, run_no in saved_cycles) == [
        (4, 1),
        (4, 1),
        (6, 2),
    ]


def test_stream_ingests_each_log_once_across_two_runs(spark, recurring_log, tmp_path):
    for _ in range(2):
        assert run("stream", "log-ingest", recurring_log.parent, tmp_path / "job") == 0
    assert LogIngest(spark, str(tmp_path / "job")).result().count() == 4 * 18


def test_query_writes_result_to_parquet(spark, odd_dir, tmp_path):
    assert run("query", "top_resources", odd_dir, tmp_path / "top") == 0
    assert (
        spark.read.parquet(str(tmp_path / "top")).orderBy("pos").first().resource_id
        == "Rhub"
    )

import gzip
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from lockweave.operators.events import parse_events
from lockweave.plans.checkpoints import checkpoint_with_metrics
from lockweave.plans.joins import prefilter_by_keys
from lockweave.sources.tables import CommitTable
from lockweave.sources.textlogs import read_logs, write_logs
from tests.support import collect_multiset, frame, make_log_line_df, collect_rows

SCHEMA = "key string, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    return CommitTable(spark, str(tmp_path / "table"), SCHEMA, key=["key"])


def test_read_returns_latest_row_per_key_and_supports_time_travel(spark, table):
    assert collect_rows(table.read()) == []
    table.append(frame(spark, [("a", 1), ("b", 1)], SCHEMA))
    second_commit = table.append(frame(spark, [("b", 2), ("c", 2)], SCHEMA))
    assert dict(collect_rows(table.read())) == {"a": 1, "b": 2, "c": 2}

    table.compact()
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 1
    assert dict(collect_rows(table.read())) == {"a": 1, "b": 2, "c": 2}

    table.replace(frame(spark, [("z", 9)], SCHEMA))
    assert collect_rows(table.read()) == [("z", 9)]
    assert dict(collect_rows(table.read(before=second_commit))) == {"a": 1, "b": 1}


def test_upserts_auto_compact_and_preserve_commit_numbers(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path), SCHEMA, key=["key"], compact_every=3)
    for value, key in enumerate("abac"):
        table.append(frame(spark, [(key, value)], SCHEMA))
    assert sorted(collect_rows(table.written())) == [
        ("a", 2, 2),
        ("b", 1, 1),
        ("c", 3, 3),
    ]
    assert sorted(collect_rows(table.written(after=1))) == [("a", 2, 2), ("c", 3, 3)]


def test_log_round_trip_preserves_byte_order_mark_on_any_line(spark, tmp_path):
    lines_df = make_log_line_df(
        spark, ["\ufeffa", "b", "\ufeff", "\ufeff\ufeffc"]
    ).repartition(4)
    write_logs(lines_df, str(tmp_path / "logs"))
    assert collect_multiset(
        read_logs(spark, str(tmp_path / "logs"))
    ) == collect_multiset(lines_df.drop("line_id"))


def test_small_key_prefilter_is_pushed_below_aggregation(spark, table):
    for value in range(2):
        table.append(frame(spark, [("a", value), ("b", value)], SCHEMA))
    filtered_df = prefilter_by_keys(
        table.read(),
        checkpoint_with_metrics(frame(spark, [("a",)], "key string")),
        ["key"],
    )
    assert collect_rows(filtered_df) == [("a", 1)]
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join LeftSemi")


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(frame(spark, [("a", 1)], SCHEMA))
    failing_df = spark.range(2).selectExpr(
        "'a' AS key", "if(id = 1, raise_error('cut'), id) AS value"
    )
    with pytest.raises(Exception, match="cut"):
        table.replace(failing_df)
    assert collect_rows(table.read()) == [("a", 1)]
    table.replace(frame(spark, [("a", 2)], SCHEMA))
    assert collect_rows(table.read()) == [("a", 2)]


def test_append_with_same_commit_number_is_idempotent(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path), SCHEMA)
    for _ in range(2):
        table.append(frame(spark, [("a", 1)], SCHEMA), number=7)
    assert collect_rows(table.read()) == [("a", 1)]


def test_read_logs_accepts_file_directory_or_glob(spark, tmp_path):
    (tmp_path / "a b.log").write_bytes(b"one\r\n\ntwo")
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "c.log.gz").write_bytes(gzip.compress(b"three\n"))
    uncompressed_rows = Counter(
        [("a b.log", "one"), ("a b.log", ""), ("a b.log", "two")]
    )
    assert (
        collect_multiset(read_logs(spark, str(tmp_path / "a b.log")))
        == uncompressed_rows
    )
    assert collect_multiset(read_logs(spark, f"{tmp_path}/*.log")) == uncompressed_rows
    assert collect_multiset(
        read_logs(spark, str(tmp_path))
    ) == uncompressed_rows + Counter([("c.log.gz", "three")])


def test_write_logs_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious.log").write_text("keep")
    with pytest.raises(AnalysisException):
        write_logs(make_log_line_df(spark, ["new"]), str(tmp_path))
    assert (tmp_path / "precious.log").read_text() == "keep"


def test_field_delimiters_are_exactly_the_whitespace_characters(spark):
    characters = [chr(code_point) for code_point in (*range(1, 0x3001), 0xFEFF)]
    lines = [
        character + character.join(["d", "t", "WAIT", "P", "R"])
        for character in characters
    ]
    parsed_df = parse_events(make_log_line_df(spark, lines)).select(
        "line_id", "ts", "resource_id"
    )
    expected = [
        (index, "d t", "R")
        for index, character in enumerate(characters)
        if character.isspace()
    ]
    assert sorted(collect_rows(parsed_df)) == expected

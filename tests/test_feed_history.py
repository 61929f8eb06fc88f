"""Tests for jobs that ingest the raw feed incrementally."""

import json
from datetime import date

import pyarrow.parquet as pq

from tagtide.jobs import ingest, refresh
from tagtide.queries import storage
from tagtide.schemas import POST_LINE
from tagtide.sources.raw_archive import as_json
from tagtide.sources.versioned import VersionedTable
from tests.building import data_files, frame, raw_line
from tests.comparing import assert_rows, rows_of


def _write_feed_files(spark, feed_dir, lines: dict[int, str]) -> str:
    lines_df = frame(
        spark,
        POST_LINE,
        [{"line_id": line_id, "line": line} for line_id, line in lines.items()],
    )
    lines_df.coalesce(1).write.parquet(str(feed_dir), mode="append")
    return str(feed_dir)


def test_raw_archive_preserves_existing_rows_under_schema_evolution(spark, tmp_path):
    batches = [
        {
            1: '{"id": 9223372036854775807, "n": 1, "x": 1, "a": {"b": 2}, "l": [{}]}',
            2: '{"a": {"b": "2"}}',
            3: "[]",
        },
        {
            4: '{"n": "many", "N": true, "x": 0.5, "a": 3, "l": [{"p.q": [[1], null]}]}',
            5: '{"cut',
        },
    ]
    for lines in batches:
        ingest.archive_raw_lines(
            spark,
            _write_feed_files(spark, tmp_path / "in", lines),
            str(tmp_path / "out"),
        )
        for file in data_files(tmp_path / "in"):
            file.write_text("already archived")
    archived = ingest.archive_raw_lines(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    records = {
        line_id: json.loads(text)
        for line_id, text in rows_of(archived.select("line_id", as_json("record")))
    }
    assert [json.loads(record.pop("a")) for record in records.values()] == [
        {"b": 2},
        {"b": "2"},
        3,
    ]
    assert records == {
        1: {"id": 2**63 - 1, "n": "1", "x": 1.0, "l": [{}]},
        2: {},
        4: {"n": "many", "N": True, "x": 0.5, "l": [{"p.q": [[1], None]}]},
    }


def _without_nulls(pairs: list[tuple]) -> dict:
    return {key: value for key, value in pairs if value is not None}


def test_raw_archive_round_trips_every_json_object(spark, data_dir):
    expected = {}
    for row in pq.read_table(f"{data_dir}/post_lines.parquet").to_pylist():
        try:
            record = json.loads(row["line"], object_pairs_hook=_without_nulls)
        except ValueError:
            continue
        if isinstance(record, dict):
            expected[row["line_id"]] = {
                k: str(v) if k == "retweet_count" else v for k, v in record.items()
            }
    actual = rows_of(storage.archive_raw_lines(spark, data_dir))
    assert len(actual) == len(expected) and all(
        json.loads(text) == expected[line_id] for line_id, _, text in actual
    )


def test_refresh_logs_topic_updates_and_removals_when_ranking_changes(spark, tmp_path):
    week1 = date(2024, 1, 1)
    week2 = date(2024, 1, 8)
    state_dir = str(tmp_path / "state")
    batches = {
        week1: {1: ("a", "a"), 2: ("b", "a"), 3: ("b",)},
        week2: {4: ("b", "b"), 5: ()},
    }
    for week, batch in batches.items():
        source = _write_feed_files(
            spark,
            tmp_path / str(week),
            {line_id: raw_line(7, tags) for line_id, tags in batch.items()},
        )
        refresh.refresh_topics(spark, source, state_dir, week, k=1)
    expected = [(week1, 1, None, "a"), (week1, 2, None, "a")]
    expected += [
        (week2, 1, "a", None),
        (week2, 2, "a", "b"),
        (week2, 3, None, "b"),
        (week2, 4, None, "b"),
    ]
    assert_rows(
        refresh.refresh_topics(spark, source, state_dir, week2, k=1).drop("id"),
        expected,
    )
    stored_df = VersionedTable(spark, f"{state_dir}/topic_posts").read()
    assert_rows(stored_df.select("line_id", "topic"), [(2, "b"), (3, "b"), (4, "b")])

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.types import IntegerType, StructField, StructType

from tagtide.classifier.model import WordModel
from tagtide.schemas import NESTED_POST, POST, POST_UPDATE
from tagtide.sources.post_store import PostStore
from tagtide.sources.versioned import VersionedTable
from tagtide.streaming import activity, counts, posts, rankings
from tagtide.streaming.job import STATE_SETTINGS, StreamJob
from tagtide.streaming.replay import Replay
from tests.building import (
    format_created_at,
    frame,
    raw_line,
    posts_with_tags,
    topic_posts,
)
from tests.comparing import assert_rows

LINE_SCHEMA = "line_id BIGINT, received_at TIMESTAMP, line STRING"
MONDAY = datetime(2024, 1, 8, tzinfo=UTC)


def _replay(
    spark, base_dir: Path, schema: StructType | str, batches: list[list[dict]]
) -> Replay:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        {**row, "batch": batch_id}
        for batch_id, batch in enumerate(batches)
        for row in batch
    ]
    return Replay(
        frame(spark, StructType([*fields, StructField("batch", IntegerType())]), rows),
        str(base_dir),
    )


def _step(replay: Replay, job: StreamJob) -> None:
    replay.deliver()
    job.catch_up()


def _rerun_last_batch(job: StreamJob) -> None:
    """Simulate a restart after a crash between writing a batch's output and committing it to the checkpoint."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    job.catch_up()


def test_hashtag_enters_top_k_with_cumulative_count(spark, tmp_path):
    replay = _replay(
        spark,
        tmp_path,
        POST,
        [[{"hashtags": ["a", "a", "b"]}], [{"hashtags": ["b", "b"]}]],
    )
    job = rankings.top_hashtags(replay.stream, str(tmp_path / "job"), k=1)
    _step(replay, job)
    assert_rows(job.result(), [(1, "a", 2)])
    _step(replay, job)
    _rerun_last_batch(job)
    assert_rows(job.result(), [(1, "b", 3)])
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_deduplication_keeps_first_delivery(spark, tmp_path):
    def make_line(line_id: int, minute: int, post_id: int) -> dict:
        return {
            "line_id": line_id,
            "received_at": MONDAY + timedelta(minutes=minute),
            "line": raw_line(post_id),
        }

    batches = [
        [make_line(1, 2, 7), make_line(3, 1, 7), make_line(2, 1, 7)],
        [make_line(4, 9, 7), make_line(5, 9, 8)],
    ]
    replay = _replay(spark, tmp_path, LINE_SCHEMA, batches)
    job = posts.first_deliveries(replay.stream, str(tmp_path / "job"))
    _step(replay, job)
    _step(replay, job)
    _rerun_last_batch(job)
    assert_rows(job.result().select("id", "line_id"), [(7, 2), (8, 5)])


def test_late_lines_are_counted_and_quarantined_exactly_once(spark, tmp_path):
    delays = [-5, 600, 600.001]
    lines = [
        {
            "line_id": line_id,
            "received_at": MONDAY + timedelta(seconds=delay),
            "line": raw_line(line_id),
        }
        for line_id, delay in enumerate(delays)
    ]
    replay = _replay(spark, tmp_path, LINE_SCHEMA, [lines])
    job = counts.hourly_late_counts(replay.stream, str(tmp_path / "job"))
    _step(replay, job)
    _rerun_last_batch(job)
    assert_rows(job.result(), [(datetime(2024, 1, 8), 2, 1)])
    assert_rows(
        spark.read.parquet(f"{job.folder}/late_lines").select("line_id", "line"),
        [(2, raw_line(2))],
    )


def test_late_post_merges_waves_across_week_partitions(spark, tmp_path):
    def make_post(timestamp: str) -> dict:
        return {"created_at": format_created_at(timestamp), "hashtags": ["a"]}

    on_time_posts = [
        make_post("2024-01-10 23:00"),
        make_post("2024-01-11 01:00"),
        make_post("2024-01-11 02:00:01"),
    ]
    replay = _replay(
        spark, tmp_path, POST, [on_time_posts, [make_post("2024-01-11 00:00")]]
    )
    job = activity.hashtag_waves(replay.stream, str(tmp_path / "job"))
    _step(replay, job)
    assert_rows(job.result(), [])
    _step(replay, job)
    _rerun_last_batch(job)
    assert_rows(
        job.result(), [("a", datetime(2024, 1, 10, 23), datetime(2024, 1, 11, 1), 3)]
    )


def test_very_late_post_rewrites_only_affected_week_partition(spark, tmp_path):
    weekly_posts = [
        {
            "created_at": format_created_at(f"2024-01-{day:02}"),
            "hashtags": ["a", "a", "b"],
        }
        for day in (1, 8, 15, 22)
    ]
    late_posts = [
        {"created_at": format_created_at(ts), "hashtags": ["a"]}
        for ts in ("2024-01-01 00:30", "2024-02-01")
    ]
    replay = _replay(spark, tmp_path, POST, [weekly_posts, late_posts])
    waves_df = replay.run(
        lambda stream: activity.hashtag_waves(stream, str(tmp_path / "job"))
    )
    assert_rows(waves_df, [("a", datetime(2024, 1, 1), datetime(2024, 1, 1, 0, 30), 3)])
    assert (
        len(VersionedTable(spark, str(tmp_path / "job" / "waves")).unused_folders())
        == 1
    )


def test_flatten_posts_is_idempotent_on_batch_retry(spark, tmp_path):
    replay = _replay(
        spark,
        tmp_path,
        LINE_SCHEMA,
        [[{"line": raw_line(1)}, {"line": raw_line(1)}, {"line": "broken"}]],
    )
    job = posts.flatten_posts(replay.stream, str(tmp_path / "job"))
    _step(replay, job)
    _rerun_last_batch(job)
    assert_rows(job.result().select("id"), [(1,), (1,), (None,)])


def test_topic_assignment_and_classification_are_idempotent_on_batch_retry(
    spark, tmp_path
):
    post = {
        "id": 1,
        "text": "purr",
        "entities": {"hashtags": [{"text": "x"}, {"text": "cats"}]},
    }
    replay = _replay(spark, tmp_path, NESTED_POST, [[post, {"id": 2}]])
    model = WordModel.train(
        topic_posts(spark, [{"topic": "cats", "text": "purr purr"}]), hold_out=False
    )
    assign_job = posts.assign_topics(replay.stream, str(tmp_path / "assign"), ["cats"])
    classify_job = posts.classify(replay.stream, str(tmp_path / "classify"), model)
    replay.deliver()
    for job in (assign_job, classify_job):
        job.catch_up()
        _rerun_last_batch(job)
    assert_rows(assign_job.result().select("id", "topic"), [(1, "cats")])
    assert_rows(classify_job.result(), [(1, "cats", 2), (2, None, None)])


def test_country_daily_counts_are_idempotent_on_batch_retry(spark, tmp_path):
    replay = _replay(
        spark,
        tmp_path,
        POST,
        [[{"country_code": "AA", "created_at": format_created_at("2024-01-08")}] * 2],
    )
    job = counts.country_daily_counts(replay.stream, str(tmp_path / "job"))
    _step(replay, job)
    _rerun_last_batch(job)
    assert_rows(job.result().select("country_code", "count"), [("AA", 2)])


def test_quotes_match_exactly_once_regardless_of_arrival_order(spark, tmp_path):
    def make_post(post_id: int, quoted_id: int | None, timestamp: str) -> dict:
        return {
            "id": post_id,
            "quoted_status_id": quoted_id,
            "created_at": format_created_at(timestamp),
        }

    early = make_post(2, 1, "2024-01-11 12:00")
    original = make_post(1, None, "2024-01-10 12:00")
    later = [
        make_post(3, 1, "2024-01-11 12:00:01"),
        make_post(4, 1, "2024-01-10 11:59:59"),
        make_post(5, 1, "2024-01-11 11:00"),
    ]
    replay = _replay(
        spark,
        tmp_path,
        POST,
        [[early], [original], [early, *later, make_post(6, 6, "2024-02-01")]],
    )
    matches_df = replay.run(
        lambda stream: activity.quote_matches(stream, str(tmp_path / "job"))
    )
    assert_rows(matches_df, [(2, 1, 86400), (5, 1, 82800), (6, 6, 0)])


def test_quote_matches_are_computed_incrementally(spark, tmp_path, monkeypatch):
    noon = format_created_at("2024-01-10 12:00")
    original_unpublished = activity._unpublished
    match_counts = []
    quote_chain = [
        {"id": post_id, "quoted_status_id": post_id - 1, "created_at": noon}
        for post_id in range(202)
    ]

    def spy_unpublished(matches, published):
        match_counts.append(matches.count())
        return original_unpublished(matches, published)

    monkeypatch.setattr(activity, "_unpublished", spy_unpublished)
    replay = _replay(
        spark, tmp_path, POST, [quote_chain[1:-1], [quote_chain[0], quote_chain[-1]]]
    )
    assert (
        replay.run(
            lambda stream: activity.quote_matches(stream, str(tmp_path / "job"))
        ).count()
        == 201
    )
    assert match_counts == [199, 2]


def test_counts_stay_consistent_after_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    store = PostStore.create(
        posts_with_tags(spark, [["a", "a"], ["b"]]), str(tmp_path / "store")
    )
    update = {
        "update_id": 1,
        "received_at": MONDAY,
        "is_deleted": False,
        "id": 0,
        "hashtags": ["b"],
    }
    stale_update = {
        **update,
        "update_id": 2,
        "received_at": MONDAY - timedelta(hours=1),
        "hashtags": ["c"],
    }
    replay = _replay(spark, tmp_path, POST_UPDATE, [[update], [stale_update]])
    job = counts.corrected_hashtag_counts(replay.stream, str(tmp_path / "job"), store)

    def fail_merge(updates):
        raise OSError("the machine went down")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the machine went down"
    ):
        patch.setattr(store, "merge", fail_merge)
        _step(replay, job)
    _step(replay, job)
    assert_rows(job.result(), [("b", 2)])

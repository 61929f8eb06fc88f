import csv
from datetime import UTC, date, datetime
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tagtide.operators.countries import country_counts
from tagtide.plans.checkpoints import checkpoint
from tagtide.schemas import POST_UPDATE
from tagtide.sources.archive import read_archive, reload_day, write_archive
from tagtide.sources.csv_files import read_csv, write_csv
from tagtide.sources.filesystem import check_paths
from tagtide.sources.post_store import PostStore
from tagtide.sources.posts import read_posts
from tagtide.sources.versioned import VersionedTable
from tests.building import format_created_at, data_files, frame, posts, write_lines
from tests.comparing import assert_rows


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = Random(3)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "#",
        "a",
        "😀",
        "\ufeff",
        "\0",
        "'",
    ]
    texts = [None, "", "null", "NA", "\\N", "left", "right", "x" * 100_000]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(2000)]
    rows = [(text, rng.choice(texts)) for text in texts] + [
        (None, None),
        ("left", "right"),
    ]
    schema = "left STRING, right STRING"
    write_csv(frame(spark, schema, rows).repartition(3), str(tmp_path / "out"))
    assert_rows(read_csv(spark, str(tmp_path / "out"), schema), rows)


def test_csv_output_is_readable_by_standard_parser(spark, tmp_path):
    write_csv(
        frame(spark, "id INT, text STRING", [(1, 'a "b",\nc\\'), (2, None)]).coalesce(
            1
        ),
        str(tmp_path),
    )
    (file,) = data_files(tmp_path)
    with file.open(newline="") as lines:
        assert sorted(csv.reader(lines)) == [
            ["1", 'a "b",\nc\\'],
            ["2", ""],
            ["id", "text"],
        ]


def test_check_paths_rejects_overlapping_or_missing_paths(spark, tmp_path):
    source = write_lines(tmp_path / "in" / "posts.json", ["{}"])
    check_paths(spark, source, f"{tmp_path}/in2", f"{tmp_path}/out")
    for outputs in (
        [source],
        [f"{tmp_path}/in/"],
        [f"{tmp_path}/out", f"{tmp_path}/out/more"],
        [""],
    ):
        with pytest.raises(ValueError):
            check_paths(spark, source, *outputs)
    with pytest.raises(FileNotFoundError):
        check_paths(spark, f"{tmp_path}/none*", f"{tmp_path}/out")


def test_check_paths_only_allows_overwriting_previous_output(spark, tmp_path):
    source = write_lines(tmp_path / "posts.json", ["{}"])
    for name in ("part-00000.json", "_SUCCESS", "day=1/part-00000.json"):
        write_lines(tmp_path / "out" / name, [])
    check_paths(spark, source, str(tmp_path / "out"))
    unrelated_file = write_lines(tmp_path / "out" / "notes.txt", [])
    for output in (str(tmp_path / "out"), unrelated_file):
        with pytest.raises(ValueError, match="will not be replaced"):
            check_paths(spark, source, output)


@pytest.fixture
def archive(spark, tmp_path) -> str:
    timestamps = [
        format_created_at("2024-01-08"),
        format_created_at("2024-01-09 08:00", "+0900"),
        format_created_at("2024-01-09"),
        "unknown",
    ]
    rows = [
        {"id": post_id, "created_at": ts, "country_code": "AA"}
        for post_id, ts in enumerate(timestamps)
    ]
    write_archive(posts(spark, rows), str(tmp_path / "archive"))
    return str(tmp_path / "archive")


def test_reload_day_overwrites_only_target_partition(spark, archive):
    other_files = [
        path for path in data_files(archive) if "2024-01-08" not in str(path)
    ]
    new_rows = [
        {"id": 7, "created_at": format_created_at("2024-01-08")},
        {"id": 8, "created_at": format_created_at("2024-01-09")},
    ]
    reload_day(posts(spark, new_rows), archive, "01/08/2024")
    expected = [(7, date(2024, 1, 8)), (2, date(2024, 1, 9)), (3, None)]
    assert_rows(read_archive(spark, archive).select("id", "post_day"), expected)
    assert all(path.exists() for path in other_files)


def test_reload_day_clears_partition_when_no_posts_match(spark, archive):
    reload_day(
        posts(spark, [{"id": 8, "created_at": format_created_at("2024-01-09")}]),
        archive,
        "01/08/2024",
    )
    assert_rows(read_archive(spark, archive).select("id"), [(2,), (3,)])


def test_archive_report_prunes_partitions_outside_date_range(spark, archive):
    for path in data_files(archive):
        if "2024-01-08" not in str(path):
            path.write_text("not Parquet")
    assert_rows(
        country_counts(
            read_posts(spark, archive), "01/08/2024", "01/08/2024", more_than=0
        ),
        [("AA", 2)],
    )


def test_versioned_table_replaces_only_specified_partitions(spark, tmp_path):
    initial_df = frame(spark, "day INT, count BIGINT", [(1, 10), (2, 20), (3, 30)])
    table = VersionedTable.open_or_create(
        spark, str(tmp_path), initial_df.schema, "day"
    )
    assert_rows(table.read(), [])
    table.replace(initial_df, batch=0)
    table.replace(table.read({"2"}).withColumn("count", lit(21)), {"2", "3"}, batch=1)

    reopened = VersionedTable(spark, str(tmp_path))
    assert_rows(reopened.read(), [(1, 10), (2, 21)])
    assert reopened.has_batch(1) and not reopened.has_batch(2)
    assert [path[-6:] for path in reopened.unused_folders()] == ["part=2", "part=3"]


def _update(update_id: int, hour: int, post_id: int, text: str | None) -> dict:
    received_at = datetime(2024, 2, 5, hour, tzinfo=UTC)
    return {
        "update_id": update_id,
        "received_at": received_at,
        "is_deleted": text is None,
        "id": post_id,
        "text": text,
    }


def test_merge_keeps_latest_update_regardless_of_batch_order(spark, tmp_path):
    initial_rows = [
        {"id": post_id, "text": "old"} for post_id in (1, 1, 2, 3, 4, 4, None)
    ]
    store = PostStore.create(posts(spark, initial_rows), str(tmp_path))
    batch_1 = [
        _update(1, 9, 1, "edited"),
        _update(2, 9, 2, None),
        _update(3, 9, 3, None),
        _update(4, 9, 8, None),
    ]
    batch_2 = [
        _update(5, 8, 1, "stale"),
        _update(6, 8, 2, "stale"),
        _update(7, 9, 3, "back"),
        _update(8, 1, 9, "new"),
    ]
    for batch in (batch_1, batch_2, batch_1):
        store.merge(frame(spark, POST_UPDATE, batch))
    expected = [
        (1, "edited"),
        (3, "back"),
        (4, "old"),
        (4, "old"),
        (None, "old"),
        (9, "new"),
    ]
    assert_rows(PostStore(spark, str(tmp_path)).read().select("id", "text"), expected)


def test_failed_merge_preserves_previous_state(spark, tmp_path):
    store = PostStore.create(posts(spark, [{"id": 1, "text": "old"}]), str(tmp_path))
    store.merge(frame(spark, POST_UPDATE, [_update(1, 1, 1, "edited")]))
    updates_df = frame(spark, POST_UPDATE, [_update(2, 2, 1, "lost")]).repartition(2)
    with pytest.raises(PySparkException):
        store.merge(
            updates_df.withColumn(
                "text", raise_error("the machine went down").cast("string")
            )
        )
    assert_rows(
        PostStore(spark, str(tmp_path)).read().select("id", "text"), [(1, "edited")]
    )


def test_merge_skips_unaffected_partitions_and_compaction_keeps_tombstones(
    spark, tmp_path
):
    store = PostStore.create(
        posts(spark, [{"id": i} for i in range(40)]), str(tmp_path), rows_per_range=10
    )
    other_files = {
        path: path.read_bytes()
        for path in data_files(tmp_path)
        if path.parent.name != "part=0"
    }
    assert len(other_files) == 3
    for path in other_files:
        path.write_text("not Parquet")
    store.merge(
        frame(spark, POST_UPDATE, [_update(1, 9, 1, None), _update(2, 9, 2, "edited")])
    )
    store.compact()
    store.merge(
        frame(
            spark, POST_UPDATE, [_update(3, 8, 1, "stale"), _update(4, 8, 2, "stale")]
        )
    )
    current_df = store.rows_of(checkpoint(spark.range(1, 4)), POST_UPDATE.names)
    assert_rows(
        current_df.select("id", "is_deleted"), [(1, True), (2, False), (3, None)]
    )

    for path, content in other_files.items():
        path.write_bytes(content)
    expected = [(i, "edited" if i == 2 else None) for i in range(40) if i != 1]
    assert_rows(store.read().select("id", "text"), expected)

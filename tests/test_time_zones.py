from datetime import datetime, timedelta

import pytest

from tagtide import cli
from tagtide.functions.times import parse_zone
from tagtide.operators.countries import country_counts
from tagtide.operators.weekly import weekly_topic_counts
from tagtide.sources.archive import read_archive, write_archive
from tests.building import format_created_at, data_files, posts, write_posts
from tests.comparing import assert_rows


def post(timestamp: str, name: str, seconds: int = 0) -> dict:
    created_at = datetime.fromisoformat(timestamp) + timedelta(seconds=seconds)
    return {
        "created_at": format_created_at(created_at.isoformat()),
        "country_code": name,
        "hashtags": [name],
    }


def boundary_posts(start: str, end: str) -> list[dict]:
    return [
        post(start, "before", -1),
        post(start, "first"),
        post(end, "last"),
        post(end, "after", 1),
    ]


@pytest.mark.parametrize(
    ("time_zone", "day", "opens", "closes"),
    [
        pytest.param(
            "UTC", "1/8/2024", "2024-01-08 00:00", "2024-01-08 23:59:59", id="no offset"
        ),
        pytest.param(
            "Asia/Kathmandu",
            "1/8/2024",
            "2024-01-07 18:15",
            "2024-01-08 18:14:59",
            id="odd offset",
        ),
        pytest.param(
            "Europe/Berlin",
            "3/31/2024",
            "2024-03-30 23:00",
            "2024-03-31 21:59:59",
            id="23 hours",
        ),
        pytest.param(
            "America/Sao_Paulo",
            "11/4/2018",
            "2018-11-04 03:00",
            "2018-11-05 01:59:59",
            id="no midnight",
        ),
        pytest.param(
            "America/Sao_Paulo",
            "2/16/2019",
            "2019-02-16 02:00",
            "2019-02-17 02:59:59",
            id="last hour twice",
        ),
    ],
)
def test_daily_report_uses_inclusive_local_day_boundaries(
    spark, time_zone, day, opens, closes
):
    report_df = country_counts(
        posts(spark, boundary_posts(opens, closes)),
        day,
        day,
        more_than=0,
        time_zone=time_zone,
    )
    assert_rows(report_df, [("first", 1), ("last", 1)])


def test_maximum_date_range_includes_all_posts(spark):
    posts_df = posts(spark, [post("2024-01-08", "AA")])
    for time_zone in ("Asia/Tokyo", "America/Lima"):
        assert_rows(
            country_counts(
                posts_df, "1/1/0001", "12/31/9999", more_than=0, time_zone=time_zone
            ),
            [("AA", 1)],
        )


def test_week_ends_at_start_of_seventh_local_day_by_default(spark):
    posts_df = posts(spark, boundary_posts("2024-01-07 15:00", "2024-01-13 15:00"))
    week_df = weekly_topic_counts(posts_df, "1/8/2024", time_zone="Asia/Tokyo")
    assert_rows(week_df.select("topic"), [("first",), ("last",)])
    full_week_df = weekly_topic_counts(
        posts_df, "1/8/2024", full_last_day=True, time_zone="Asia/Tokyo"
    )
    assert_rows(full_week_df.select("topic"), [("first",), ("last",), ("after",)])


def test_archive_report_reads_only_partitions_overlapping_local_day(spark, tmp_path):
    archive = str(tmp_path / "archive")
    write_archive(
        posts(
            spark, [post(f"2024-01-0{day} 20:00", f"day {day}") for day in range(6, 10)]
        ),
        archive,
    )
    for day in ("2024-01-06", "2024-01-09"):
        (file,) = data_files(f"{archive}/post_day={day}")
        # Corrupt the file so the report fails if this partition is not pruned.
        file.write_text("not Parquet")
    report_df = country_counts(
        read_archive(spark, archive),
        "1/8/2024",
        "1/8/2024",
        more_than=0,
        time_zone="Asia/Tokyo",
    )
    assert_rows(report_df, [("day 7", 1)])


def test_cli_supports_time_zone_option(spark, tmp_path):
    source = write_posts(
        tmp_path / "posts.json",
        boundary_posts("2024-01-07 15:00", "2024-01-08 14:59:59"),
    )
    arguments = [
        "country-counts",
        source,
        "1/8/2024",
        "1/8/2024",
        str(tmp_path / "out"),
        "--more-than",
        "0",
    ]
    assert cli.main([*arguments, "--time-zone", "Asia/Tokyo"], spark) == 0
    assert cli.main([*arguments, "--time-zone", "Nowhere/Town"], spark) == 1
    (file,) = data_files(tmp_path / "out")
    assert file.read_text().splitlines() == ["country_code,count", "first,1", "last,1"]


@pytest.mark.parametrize("name", ["", "Europe", "Nowhere/Town", "../UTC"])
def test_parse_zone_rejects_unknown_time_zone(name):
    with pytest.raises(ValueError, match="no time zone"):
        parse_zone(name)

import json
from pathlib import Path

import pytest

from tagtide import cli
from tagtide.classifier.scoring import predict_held_out
from tagtide.jobs import chains, core, ingest, reports
from tagtide.schemas import POST_LINE
from tests.building import (
    format_created_at,
    data_files,
    frame,
    raw_line,
    write_lines,
    write_posts,
)
from tests.comparing import assert_rows, rows_of
from tests.test_classifier import PET_POSTS

DATES = ("01/01/2024", "01/31/2024", "01/08/2024")


@pytest.fixture
def flat_posts(tmp_path) -> str:
    country_tags = [
        ("BB", ["b", "a"]),
        ("AA", ["z", "z", "a,b"]),
        ("BB", ["b"]),
        ("", [None]),
    ]
    rows = [
        {
            "country_code": code,
            "hashtags": tags,
            "created_at": format_created_at("2024-01-09"),
        }
        for code, tags in country_tags
    ]
    return write_posts(
        tmp_path / "posts.json",
        [*rows, {**rows[2], "created_at": format_created_at("2024-01-15")}],
    )


def _read_single_file(output_dir: Path) -> list[str]:
    (file,) = data_files(output_dir)
    return file.read_text().splitlines()


def test_flatten_posts_omits_null_fields_and_overwrites_output(spark, tmp_path):
    for lines in (
        ['{"id": 1}', '{"id": 2}'],
        ['{"id": 3, "text": null}', "", "broken"],
    ):
        result = core.flatten_posts(
            spark, write_lines(tmp_path / "raw.json", lines), str(tmp_path / "out")
        )
    assert result.count == 2
    assert list(map(json.loads, _read_single_file(tmp_path / "out"))) == [{"id": 3}, {}]


def test_top_hashtags_formats_list_and_rejects_unsupported_extension(spark, flat_posts):
    assert core.top_hashtags(spark, flat_posts).as_list == "b, z, null, a, a,b"
    with pytest.raises(ValueError, match=r"\.json or \.parquet"):
        core.top_hashtags(spark, "posts.csv")


def test_country_report_writes_single_sorted_file(spark, flat_posts, tmp_path):
    core.country_counts(
        spark, flat_posts, "1/1/2024", "1/31/2024", str(tmp_path / "out"), more_than=0
    )
    assert _read_single_file(tmp_path / "out") == [
        "country_code,count",
        "BB,3",
        '"",1',
        "AA,1",
    ]
    core.country_counts(
        spark, flat_posts, "1/1/2024", "1/31/2024", str(tmp_path / "out")
    )
    assert _read_single_file(tmp_path / "out") == ["country_code,count"]


def test_weekly_report_writes_single_sorted_file_with_header(
    spark, flat_posts, tmp_path
):
    core.weekly_top_topics(spark, flat_posts, "01/08/2024", str(tmp_path / "out"))
    expected = [
        "Country,Topic-of-the-Week,# of tweets",
        '"",,1',
        "AA,z,2",
        'AA,"a,b",1',
        "BB,b,2",
        "BB,a,1",
    ]
    assert _read_single_file(tmp_path / "out") == expected


def test_all_weekly_reports_writes_one_file_per_week_and_drops_stale_partitions(
    spark, flat_posts, tmp_path
):
    write_lines(tmp_path / "out" / "week_start=2020-01-06" / "part-0.csv", ["stale"])
    reports.all_weekly_reports(spark, flat_posts, str(tmp_path / "out"), k=1)
    header = "country_code,rank,hashtag,count"
    assert {
        file.parent.name: file.read_text().splitlines()
        for file in data_files(tmp_path / "out")
    } == {
        "week_start=2024-01-08": [header, '"",1,,1', "AA,1,z,2", "BB,1,b,2"],
        "week_start=2024-01-15": [header, "BB,1,b,1"],
    }


def test_topic_predictions_reports_accuracy_and_supports_single_file_output(
    spark, tmp_path
):
    source = write_posts(tmp_path / "topics.json", PET_POSTS)
    result = core.topic_predictions(
        spark, source, str(tmp_path / "out"), single_file=True
    )
    assert (result.total, result.correct, result.accuracy, len(result.sample)) == (
        3,
        2,
        2 / 3,
        3,
    )
    assert (
        _read_single_file(tmp_path / "out")[0]
        == "id,text,topic,user_description,label,prediction"
    )


def test_topic_predictions_deletes_staged_posts_after_write(
    spark, tmp_path, monkeypatch
):
    staged_files = []

    def predict_and_record_inputs(posts, model, **options):
        staged_files.extend(
            Path(file.removeprefix("file:")) for file in posts.inputFiles()
        )
        assert staged_files and all(map(Path.exists, staged_files))
        return predict_held_out(posts, model, **options)

    monkeypatch.setattr(core, "predict_held_out", predict_and_record_inputs)
    source = write_posts(tmp_path / "topics.json", PET_POSTS)
    result = core.topic_predictions(spark, source, str(tmp_path / "out"))
    assert Path(source).exists() and not any(map(Path.exists, staged_files))
    assert result.predictions.count() == 3


def test_accuracy_is_zero_for_empty_test_split(spark, tmp_path):
    source = write_posts(tmp_path / "topics.json", PET_POSTS[:3])
    result = core.topic_predictions(
        spark, source, str(tmp_path / "out"), single_file=True
    )
    assert (result.total, result.correct, result.accuracy) == (0, 0, 0.0)


def test_ingest_either_accepts_or_quarantines_each_line(spark, tmp_path):
    lines = [
        raw_line(1),
        " ",
        "{cut",
        '{"limit": 5}',
        '{"id": 2, "created_at": "soon"}',
    ]
    lines_df = frame(
        spark, POST_LINE, [(n, "feed", None, line) for n, line in enumerate(lines)]
    )
    lines_df.write.parquet(str(tmp_path / "log"))
    report = ingest.ingest_with_quarantine(
        spark, *(str(tmp_path / name) for name in ("log", "posts", "rest"))
    )

    statuses = ["accepted", "blank", "malformed", "no_id", "bad_time"]
    assert report.counts == dict.fromkeys(statuses, 1)
    assert_rows(
        spark.read.parquet(str(tmp_path / "posts")).select("id", "country_code"),
        [(1, "AA")],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "rest")),
        [(n, "feed", statuses[n], lines[n]) for n in range(1, 5)],
    )


def test_count_new_files_processes_each_file_exactly_once(spark, tmp_path):
    def run_count_job() -> list[tuple]:
        counts_df = ingest.count_new_files(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return rows_of(counts_df.select("hashtag", "count"))

    write_lines(tmp_path / "in" / "monday.json", [raw_line(1, ("a",))])
    assert run_count_job() == run_count_job() == [("a", 1)]
    write_lines(tmp_path / "in" / "monday.json", [raw_line(1, ("changed",))])
    write_lines(tmp_path / "in" / "tuesday.json", [raw_line(2, ("a", "b"))])
    assert run_count_job() == [("a", 2), ("b", 1)]


def test_raw_to_topics_overwrites_all_previous_output(spark, tmp_path):
    for lines in (
        [raw_line(1, ("old",)), raw_line(2, ("old",))],
        [raw_line(3, ("new",))],
    ):
        ranking, result = chains.raw_to_topics(
            spark, write_lines(tmp_path / "raw.json", lines), str(tmp_path / "out")
        )
    assert (ranking.as_list, result.count) == ("new", 1)
    assert not any("old" in file.read_text() for file in data_files(tmp_path / "out"))


def test_full_run_validates_arguments_before_running_jobs(spark, tmp_path):
    source = write_lines(tmp_path / "raw.json", [raw_line(1)])
    with pytest.raises(ValueError):
        chains.full_run(spark, source, str(tmp_path / "out"), *DATES[:2], "next week")
    with pytest.raises(ValueError, match="no time zone"):
        chains.full_run(
            spark, source, str(tmp_path / "out"), *DATES, time_zone="Nowhere/Town"
        )
    with pytest.raises(FileNotFoundError):
        chains.full_run(
            spark, str(tmp_path / "none.json"), str(tmp_path / "out"), *DATES
        )
    assert not (tmp_path / "out").exists()


def test_full_run_reruns_only_jobs_with_incomplete_corrupt_or_stale_output(
    spark, tmp_path
):
    source = write_lines(
        tmp_path / "raw.json",
        [raw_line(i, ("a",), text="some words") for i in range(60)],
    )
    output_dir = str(tmp_path / "out")
    jobs = list(chains.OUTPUTS)
    assert (
        chains.full_run(spark, source, output_dir, *DATES, stop_after="assign_topics")
        == jobs[:3]
    )

    write_lines(
        Path(chains.get_output_path(output_dir, "country_counts"), "part-0.csv"),
        ["country_code,count", "half,1"],
    )
    assert chains.full_run(spark, source, output_dir, *DATES) == jobs[3:]
    assert _read_single_file(
        Path(chains.get_output_path(output_dir, "country_counts"))
    ) == ["country_code,count", "AA,60"]
    assert chains.full_run(spark, source, output_dir, *DATES) == []

    data_files(chains.get_output_path(output_dir, "assign_topics"))[0].write_text("")
    assert chains.full_run(spark, source, output_dir, *DATES) == [
        "assign_topics",
        "topic_predictions",
    ]
    assert chains.full_run(spark, source, output_dir, *DATES[:2], "01/15/2024") == [
        "weekly_top_topics"
    ]
    assert (
        chains.full_run(
            spark, source, output_dir, *DATES[:2], "01/15/2024", time_zone="Asia/Tokyo"
        )
        == jobs[4:]
    )


def test_full_run_restarts_when_source_changes_with_same_file_size(spark, tmp_path):
    for tag in ("old", "new"):
        write_lines(tmp_path / "raw" / "feed.json", [raw_line(1, (tag,))])
        jobs_run = chains.full_run(
            spark,
            str(tmp_path / "raw"),
            str(tmp_path / "out"),
            *DATES,
            stop_after="top_hashtags"
        )
        assert jobs_run == ["flatten_posts", "top_hashtags"]


def test_full_run_reuses_ranking_and_predicts_from_parquet(
    spark, tmp_path, monkeypatch
):
    def assert_parquet_and_predict(posts, model, **options):
        assert {
            Path(file).suffix
            for file in posts.inputFiles() + model.vocabulary.inputFiles()
        } == {".parquet"}
        return predict_held_out(posts, model, **options)

    monkeypatch.delattr("tagtide.operators.topics.top_hashtags")
    monkeypatch.setattr(core, "predict_held_out", assert_parquet_and_predict)
    source = write_lines(tmp_path / "raw.json", [raw_line(i, ("a",)) for i in range(9)])
    assert (
        len(
            chains.full_run(
                spark,
                source,
                str(tmp_path / "out"),
                *DATES,
                stop_after="topic_predictions"
            )
        )
        == 4
    )


def test_cli_runs_job_and_returns_exit_code(spark, flat_posts, tmp_path, capsys):
    assert (
        cli.main(
            ["weekly-topics", flat_posts, "1/8/2024", str(tmp_path / "out"), "-k", "1"],
            spark,
        )
        == 0
    )
    assert _read_single_file(tmp_path / "out")[1:] == ['"",,1', "AA,z,2", "BB,b,2"]
    assert "tweet_count" in capsys.readouterr().out
    assert (
        cli.main(["flatten", str(tmp_path / "none"), str(tmp_path / "out")], spark) == 1
    )


def test_cli_runs_follow_and_query_commands(spark, odd_dir, tmp_path, capsys):
    write_lines(tmp_path / "in" / "feed.json", [raw_line(1, ("trending",))])
    assert (
        cli.main(
            ["follow", "top-hashtags", str(tmp_path / "in"), str(tmp_path / "live")],
            spark,
        )
        == 0
    )
    assert "trending" in capsys.readouterr().out
    assert (
        cli.main(["query", "top_hashtags", odd_dir, str(tmp_path / "out")], spark) == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20


@pytest.mark.parametrize(
    "arguments",
    [[], ["weekly-topics", "in"], ["weekly-topics", "in", "2024-01-08", "out"]],
)
def test_cli_rejects_missing_and_malformed_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_cli_arguments_map_to_job_parameters(command):
    job, arguments = cli.COMMANDS[command]
    param_names = {
        argument.lstrip("-").replace("-", "_") for argument in arguments.split()
    }
    assert param_names <= set(job.__annotations__)

"""Pipelines that run the standard jobs in sequence, passing data through subfolders of one output folder."""

import json
import logging
from collections.abc import Callable
from datetime import date
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tagtide import schemas
from tagtide.functions.numbers import total
from tagtide.functions.times import parse_date, parse_zone
from tagtide.jobs import core
from tagtide.sources.csv_files import read_csv
from tagtide.sources.filesystem import Files, check_paths

# Output subfolder for each job, in execution order.
OUTPUTS = {
    "flatten_posts": "flat_posts.json",
    "top_hashtags": "top_hashtags.csv",
    "assign_topics": "topic_posts.json",
    "topic_predictions": "topic_predictions.csv",
    "country_counts": "country_counts.csv",
    "weekly_top_topics": "weekly_top_topics.csv",
}

log = logging.getLogger(__name__)


def get_output_path(folder: str, job: str) -> str:
    """Return a job's output path under the pipeline's output `folder`."""
    return f"{folder.rstrip('/')}/{OUTPUTS[job]}"


def raw_to_topics(
    spark: SparkSession, input_path: str, folder: str
) -> tuple[core.HashtagRanking, core.SavedPosts]:
    """Flatten raw JSON Lines files, rank their hashtags and assign topics."""
    _check_output_paths(spark, input_path, folder)
    flat_posts_path = get_output_path(folder, "flatten_posts")
    core.flatten_posts(spark, input_path, flat_posts_path)
    ranking = core.top_hashtags(
        spark, flat_posts_path, get_output_path(folder, "top_hashtags")
    )
    return ranking, core.assign_topics(
        spark,
        flat_posts_path,
        get_output_path(folder, "assign_topics"),
        ranking=ranking.table,
    )


def raw_to_predictions(
    spark: SparkSession, input_path: str, folder: str
) -> core.SavedPredictions:
    """Run the pipeline on raw JSON Lines files and return the saved topic predictions with their accuracy."""
    raw_to_topics(spark, input_path, folder)
    return core.topic_predictions(
        spark,
        get_output_path(folder, "assign_topics"),
        get_output_path(folder, "topic_predictions"),
    )


def full_run(
    spark: SparkSession,
    input_path: str,
    folder: str,
    start: date | str,
    end: date | str,
    week_start: date | str,
    stop_after: str | None = None,
    time_zone: str = "UTC",
) -> list[str]:
    """Run all six jobs, skipping those completed by a previous run.

    Each job writes a completion marker once its output is complete. The marker's name hashes the job's settings
    and its input and output fingerprints, so a change to any of them invalidates it. A partial or corrupt
    output is therefore recomputed, along with everything downstream of it.

    The two reports use `time_zone` for day boundaries. Returns the names of the jobs that ran.
    """
    start, end, week_start = map(parse_date, (start, end, week_start))
    parse_zone(time_zone)
    if stop_after is not None and stop_after not in OUTPUTS:
        raise ValueError(
            f"There is no job {stop_after!r}; choose one of {', '.join(OUTPUTS)}"
        )
    _check_output_paths(spark, input_path, folder)

    flat_posts_path = get_output_path(folder, "flatten_posts")
    topic_posts_path = get_output_path(folder, "assign_topics")

    def assign_topics(*args, **kwargs) -> None:
        ranking = read_csv(
            spark, get_output_path(folder, "top_hashtags"), schemas.HASHTAG_RANKING
        )
        core.assign_topics(*args, **kwargs, ranking=ranking)

    steps: dict[str, tuple[Callable, str, dict[str, date | str]]] = {
        "flatten_posts": (core.flatten_posts, input_path, {}),
        "top_hashtags": (core.top_hashtags, flat_posts_path, {}),
        "assign_topics": (assign_topics, flat_posts_path, {}),
        "topic_predictions": (core.topic_predictions, topic_posts_path, {}),
        "country_counts": (
            core.country_counts,
            flat_posts_path,
            {"start": start, "end": end, "time_zone": time_zone},
        ),
        "weekly_top_topics": (
            core.weekly_top_topics,
            flat_posts_path,
            {"start": week_start, "time_zone": time_zone},
        ),
    }
    files, executed_jobs = Files(spark), []
    for name, (job, source_path, settings) in steps.items():
        if files.exists(
            _build_completion_marker(files, folder, name, source_path, settings)[0]
        ):
            log.info("Skipping %s, which has finished", name)
        else:
            job(
                spark,
                source_path,
                output_path=get_output_path(folder, name),
                **settings,
            )
            files.publish_text(
                *_build_completion_marker(files, folder, name, source_path, settings)
            )
            executed_jobs.append(name)
        if name == stop_after:
            break
    return executed_jobs


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each job's output in a full run, and the sum of its count column if it has one."""
    null_sum = lit(None).cast("long")
    outputs = {
        "flatten_posts": (schemas.POST, null_sum),
        "top_hashtags": (schemas.HASHTAG_RANKING, total("count")),
        "assign_topics": (schemas.TOPIC_POST, null_sum),
        "topic_predictions": (schemas.PREDICTION, null_sum),
        "country_counts": (schemas.COUNTRY_REPORT, total("count")),
        "weekly_top_topics": (schemas.WEEKLY_REPORT, total("tweet_count")),
    }
    summaries = []
    for job, (schema, count_sum) in outputs.items():
        path = get_output_path(folder, job)
        output_df = (
            read_csv(spark, path, schema)
            if path.endswith(".csv")
            else spark.read.json(path, schema)
        )
        summaries.append(
            output_df.agg(
                lit(job).alias("job"),
                count("*").alias("row_count"),
                count_sum.alias("count_sum"),
            )
        )
    return reduce(DataFrame.union, summaries)


def _check_output_paths(spark: SparkSession, input_path: str, folder: str) -> None:
    if not folder:
        raise ValueError("The output folder is missing")
    check_paths(spark, input_path, *(get_output_path(folder, job) for job in OUTPUTS))


def _build_completion_marker(
    files: Files,
    folder: str,
    job: str,
    source_path: str,
    settings: dict[str, date | str],
) -> tuple[str, str]:
    """Return the completion marker's path and contents for a job's current settings, input and output."""
    output_path = get_output_path(folder, job)
    payload = json.dumps(
        {
            "settings": {name: str(value) for name, value in settings.items()},
            "input": files.fingerprint(source_path),
            "output": files.fingerprint(output_path),
        }
    )
    return (
        f"{folder.rstrip('/')}/finished/{job}-{sha256(payload.encode()).hexdigest()}.json",
        payload,
    )

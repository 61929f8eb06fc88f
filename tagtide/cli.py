"""Command-line interface: `python -m tagtide JOB ...`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.times import parse_date
from tagtide.jobs import chains, core, ingest, live, models, refresh, reports
from tagtide.queries import catalog
from tagtide.session import start_session

SHOWN_ROWS = 100


def _parse_date_arg(text: str) -> date:
    try:
        return parse_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"Expected a positive whole number, but got {text!r}"
        )
    return int(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"Expected NAME=VALUE, but got {text!r}")
    return name, value


# Each argument is passed to the job function as a keyword argument of the same name.
ARGUMENTS = {
    "input_path": {"help": "file, folder or glob pattern to read"},
    "output_path": {"help": "folder to write"},
    "folder": {"help": "folder whose subfolders take the outputs"},
    "model_path": {"help": "folder of the saved model"},
    "requests_path": {"help": "Parquet table of request_id, start_date and end_date"},
    "invalid_path": {"help": "folder for the rows that are set aside"},
    "start": {"type": _parse_date_arg, "help": "first day, as month/day/year"},
    "end": {"type": _parse_date_arg, "help": "last day, as month/day/year"},
    "week_start": {
        "type": _parse_date_arg,
        "help": "first day of the week, as month/day/year",
    },
    "time_zone": {"help": "time zone whose clock to report by, such as Europe/Berlin"},
    "question": {"help": "SQL over the views flat_posts and posts_with_topic"},
    "result": {"choices": list(live.STREAM_QUERIES), "help": "what to keep current"},
    "name": {
        "choices": list(catalog.QUERIES),
        "metavar": "name",
        "help": "one of the queries below",
    },
    "data_dir": {"help": "folder of Parquet tables"},
    "--every": {
        "type": _parse_positive_int,
        "metavar": "SECONDS",
        "help": "keep running, and look for new files this often",
    },
    "--parameters": {
        "type": _parse_key_value,
        "nargs": "+",
        "metavar": "NAME=VALUE",
        "help": "values for :NAME markers",
    },
    "--output-path": {"help": "folder in which to save the ranking as CSV"},
    "-k": {"type": _parse_positive_int, "help": "number of hashtags to keep"},
    "--top-words": {
        "type": _parse_positive_int,
        "help": "number of words to keep per topic",
    },
    "--more-than": {
        "type": int,
        "help": "report only countries with more posts than this",
    },
    "--time-zone": {
        "help": "time zone in which report days begin and end; UTC by default"
    },
    "--day": {
        "type": _parse_date_arg,
        "help": "load only this day again, as month/day/year",
    },
    "--stop-after": {
        "choices": list(chains.OUTPUTS),
        "help": "leave the later jobs for the next start",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write one CSV file instead of one per task",
    },
    "--strict": {
        "action": "store_true",
        "help": "give no prediction to posts that match no word",
    },
    "--hold-out": {"action": "store_true", "help": "do not train on the test posts"},
    "--full-last-day": {
        "action": "store_true",
        "help": "count the whole seventh day, not only its first instant",
    },
}

COMMANDS: dict[str, tuple[Callable, str]] = {
    "flatten": (core.flatten_posts, "input_path output_path"),
    "top-hashtags": (core.top_hashtags, "input_path --output-path -k"),
    "assign-topics": (core.assign_topics, "input_path output_path -k"),
    "predict-topics": (
        core.topic_predictions,
        "input_path output_path --top-words --single-file --strict",
    ),
    "country-counts": (
        core.country_counts,
        "input_path start end output_path --more-than --time-zone",
    ),
    "weekly-topics": (
        core.weekly_top_topics,
        "input_path start output_path -k --full-last-day --time-zone",
    ),
    "raw-to-topics": (chains.raw_to_topics, "input_path folder"),
    "raw-to-predictions": (chains.raw_to_predictions, "input_path folder"),
    "full-run": (
        chains.full_run,
        "input_path folder start end week_start --stop-after --time-zone",
    ),
    "ingest": (ingest.ingest_with_quarantine, "input_path output_path invalid_path"),
    "archive": (ingest.archive_posts, "input_path output_path --day"),
    "archive-raw": (ingest.archive_raw_lines, "input_path output_path"),
    "count-new-files": (ingest.count_new_files, "input_path folder"),
    "refresh-topics": (refresh.refresh_topics, "input_path folder week_start -k"),
    "posting-hours": (
        reports.country_posting_hours,
        "input_path start end time_zone output_path",
    ),
    "all-weeks": (reports.all_weekly_reports, "input_path output_path -k"),
    "country-requests": (
        reports.answer_country_requests,
        "input_path requests_path output_path invalid_path",
    ),
    "sql": (reports.answer_question, "input_path question --parameters"),
    "train": (models.train_model, "input_path model_path --top-words --hold-out"),
    "label": (models.label_topicless_posts, "input_path model_path output_path"),
    "infer-countries": (models.infer_countries, "input_path model_path output_path"),
    "follow": (live.follow_raw_files, "result input_path folder --every"),
    "query": (catalog.run_query, "name data_dir output_path"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Omitted options use the job function's defaults."""
    parser = argparse.ArgumentParser(
        prog="tagtide", description="Analytics for social-media posts on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, arg_names) in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    query_parser = subparsers.choices["query"]
    query_parser.epilog, query_parser.formatter_class = (
        catalog.describe_queries(),
        argparse.RawDescriptionHelpFormatter,
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    logging.getLogger("tagtide").setLevel(logging.INFO)
    try:
        result = job(spark or start_session(), **args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"tagtide: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(SHOWN_ROWS, truncate=80)
    return 0

"""A small edge-case dataset for tests. All data, including the malformed lines, is synthetic.

A third of the posts are duplicates of one row, and there are more topics and countries than fit in one matrix block.
"""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tagtide.schemas import POST, POST_UPDATE, TOPIC_POST
from tests.building import format_created_at

# The last two tags sort differently by code point than by UTF-16 code unit.
TAGS = [
    "sun",
    None,
    "",
    "Sun",
    "it's",
    "null",
    "é",
    "e\u0301",
    "a,b",
    'say "hi"',
    " pad ",
    "ｚ",
    "𝐳",
]
RARE_TAGS = [f"tag{i}" for i in range(40)]
COUNTRIES = [None, "", "NA", "AA", "AA", "AA", "aa"]
RARE_COUNTRIES = [f"C{i}" for i in range(40)]
WORDS = [
    "rain",
    "Rain",
    "wind,",
    "#sun",
    "a#b",
    "ok",
    "😀😀",
    "😀😀😀",
    "x\u00a0y",
    "ＡＢＣ",
    "\\n\\",
    '"q"',
    "&amp;",
]
SEPARATORS = [" ", " ", " ", "\t", "\r\n", "\n", "\r", "\x0b", "  "]
TIMES = [
    None,
    "",
    "unknown",
    "Fri Feb 30 10:15:00 +0000 2024",
    "Wed Jan 10 24:00:00 +0000 2024",
    "Wed Jan 10 08:30:00 +0000 2024\n",
    "Wed Jan 3 08:30:00 +0000 2024",
    format_created_at("1969-12-31 23:59:59"),
    format_created_at("2023-12-27 23:59:59"),
    format_created_at("2024-01-08"),
    format_created_at("2024-01-14"),
    format_created_at("2024-01-14 00:00:01"),
    format_created_at("2024-02-01 08:59:59", "+0900"),
    format_created_at("2031-05-05"),
]
MALFORMED_LINES = [
    "",
    " \t",
    "over capacity",
    "null",
    "7",
    '[{"id": 1}]',
    '{"id": 1, "text": "cut of',
    '{"id": 1} and more',
    '{"id": 1}{"id": 2}',
    '{"id": 1}}',
    "{'id': 1}",
    '{"id": 1, "user": {"verified": tru}, "text": "t"}',
    "{}",
    '{"delete": {"status": {"id": 4}}}',
    '{"id": "5", "retweet_count": "100+", "reply_count": 1.5, "quoted_status_id": 99999999999999999999, "text": "t"}',
    ' {"place": [], "id": 6, "entities": {"hashtags": ["x", {}, null, {"text": "sun"}]}, "more": [[1, null], []]} ',
]
DATE_RANGES = [
    ("01/08/2024", "01/14/2024"),
    ("1/8/2024", "1/14/2024"),
    ("12/01/2023", "02/29/2024"),
    ("01/01/1900", "12/31/2999"),
    ("01/10/2024", "01/10/2024"),
    ("01/20/2024", "01/10/2024"),
    ("02/30/2024", "03/05/2024"),
    ("2024-01-08", "2024-01-14"),
    ("01/08/24", "01/14/24"),
    (None, "01/14/2024"),
    ("06/01/2020", "06/30/2020"),
]


def _random_post(rng: Random) -> dict:
    def generate_text() -> str | None:
        words = rng.choices(WORDS + RARE_TAGS, k=rng.randrange(7))
        return rng.choice(
            [None, *["".join(word + rng.choice(SEPARATORS) for word in words)] * 5]
        )

    created_at = datetime(2023, 12, 25) + timedelta(
        days=rng.randrange(0, 42, 3), minutes=30 * rng.randrange(12)
    )
    tags = rng.choices(TAGS * 3 + RARE_TAGS, k=rng.randrange(5))
    return {
        "id": rng.choice([None, -(2**63), 2**63 - 1, *range(-5, 150)]),
        "text": generate_text(),
        "created_at": rng.choice(
            [
                rng.choice(TIMES),
                *[format_created_at(str(created_at), rng.choice(["+0000", "-0330"]))]
                * 5,
            ]
        ),
        "country_code": rng.choice(rng.choice([COUNTRIES, RARE_COUNTRIES])),
        "hashtags": rng.choice([None, *[tags] * 9]),
        "user_description": generate_text(),
        "retweet_count": rng.choice([None, 0, 0, -1, 3, 70_000, rng.randrange(10**9)]),
        "reply_count": rng.choice([None, 0, 2]),
        "quoted_status_id": rng.choice([None, None, None, None, 3, rng.randrange(200)]),
    }


def _random_posts(rng: Random, count: int) -> list[dict]:
    duplicate_post = {
        **_random_post(rng),
        "id": 3,
        "text": "rain wind,",
        "hashtags": ["sun", "é"],
        "created_at": format_created_at("2024-01-10"),
    }
    rows = [_random_post(rng) for _ in range(2 * count // 3)] + [
        {**duplicate_post, "quoted_status_id": None}
    ] * (count // 3)
    rng.shuffle(rows)
    return rows


def _to_nested_post(post: dict, rng: Random) -> dict:
    tags = post["hashtags"]
    hashtag_entries = tags and [
        None if tag is None and rng.random() < 0.5 else {"text": tag} for tag in tags
    ]
    struct_fields = {
        "place": {"country_code": post["country_code"]},
        "entities": {"hashtags": hashtag_entries},
        "user": {
            "screen_name": post["country_code"],
            "description": post["user_description"],
        },
    }
    flat_fields = {
        name: post[name]
        for name in post
        if name not in ("country_code", "hashtags", "user_description")
    }
    return {
        **flat_fields,
        **{
            name: None if rng.random() < 0.05 else struct
            for name, struct in struct_fields.items()
        },
    }


def build_tables() -> dict[str, pa.Table]:
    rng = Random(11)
    start = datetime(2024, 1, 1, tzinfo=UTC)
    tag_chain_posts = [{"hashtags": [f"link{i}", f"link{i + 1}"]} for i in range(4)] * 2
    topic_posts = [
        {**post, "topic": rng.choice(TAGS * 4 + RARE_TAGS)}
        for post in _random_posts(rng, 600)
    ]
    nested_posts = [_to_nested_post(post, rng) for post in _random_posts(rng, 300)]
    lines = [
        json.dumps(post, ensure_ascii=rng.random() < 0.5) for post in nested_posts
    ] + MALFORMED_LINES
    arrival_times = [
        start + timedelta(days=rng.randrange(20), minutes=rng.choice([0, 10, 11]))
        for _ in lines
    ]
    updates = [
        {
            **_random_post(rng),
            "id": rng.choice([3, rng.randrange(170)]),
            "update_id": update_id,
            "received_at": start + timedelta(hours=rng.randrange(4)),
            "is_deleted": rng.random() < 0.2,
        }
        for update_id in range(90)
    ]
    return {
        "posts": pa.Table.from_pylist(
            [
                *_random_posts(rng, 600),
                *tag_chain_posts,
                {"hashtags": ["link0", "sun"]},
                {},
            ],
            to_arrow_schema(POST),
        ),
        "topic_posts": pa.Table.from_pylist(topic_posts, to_arrow_schema(TOPIC_POST)),
        "raw_posts": pa.Table.from_pylist(nested_posts),
        "post_lines": pa.table(
            {
                "line_id": range(len(lines)),
                "file_name": [
                    f"feed-{arrival_time:%m-%d}.json" for arrival_time in arrival_times
                ],
                "received_at": arrival_times,
                "line": lines,
            }
        ),
        "post_updates": pa.Table.from_pylist(
            updates + updates[:9], to_arrow_schema(POST_UPDATE)
        ),
        "report_requests": pa.Table.from_pylist(
            [
                {
                    "request_id": i,
                    "start_date": date_range[0],
                    "end_date": date_range[1],
                }
                for i, date_range in enumerate(DATE_RANGES)
            ]
        ),
    }


def write(output_dir: Path, empty: bool = False) -> str:
    for name, table in build_tables().items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)

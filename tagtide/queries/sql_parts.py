"""Building blocks for the DuckDB SQL that stands beside the queries. Each is a list of CTEs or an expression."""

from tagtide import schemas

POST_COLUMNS = ", ".join(schemas.POST_COLUMNS)
TOPIC_POST_COLUMNS = ", ".join(schemas.TOPIC_POST_COLUMNS)

POST_TIME = r"""
    CASE WHEN regexp_full_match(
            created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d\d[0-5]\d \d{4}')
        AND created_at[22:25] <= '1800'
    THEN try_strptime(created_at[5:20] || created_at[27:30], '%b %d %H:%M:%S %Y')
        - to_hours(try_cast(created_at[21:23] AS INT))
        - to_minutes(try_cast(created_at[21] || created_at[24:25] AS INT))
    END"""

BY_COUNT = "count DESC, hashtag NULLS FIRST"

WORDS = r"""list_filter(
    regexp_split_to_array(lower(concat_ws(' ', text, user_description)), '[ \t\n\x0B\f\r]+'),
    lambda word: length(word) >= 3)"""


def dated_cte(source: str = "posts", name: str = "dated") -> str:
    """All rows with post_time, post_day and week_start, which are null where the time is unreadable."""
    return f"""{name} AS (
        SELECT *, post_time::DATE AS post_day, date_trunc('week', post_time)::DATE AS week_start
        FROM (SELECT *, {POST_TIME} AS post_time FROM {source}))"""


def located_ctes(source: str = "posts", name: str = "located") -> str:
    """The rows with a country and a time, and `name`_uses with one row for each of their tags."""
    return f"""{dated_cte(source, f"{name}_or_not")},
        {name} AS (SELECT * FROM {name}_or_not WHERE country_code IS NOT NULL AND post_time IS NOT NULL),
        {name}_uses AS (SELECT *, unnest(hashtags) AS hashtag FROM {name})"""


def ranked_tags_cte(source: str = "posts") -> str:
    """`ranked`: every tag with its count and rank."""
    return f"""ranked AS (
        SELECT (row_number() OVER (ORDER BY {BY_COUNT}))::INT AS rank, hashtag, count
        FROM (SELECT hashtag, count(*) AS count FROM (SELECT unnest(hashtags) AS hashtag FROM {source}) GROUP BY 1))"""


def assigned_topics_ctes(source: str = "posts", history: str | None = None) -> str:
    """`ranked`, and `assigned`: the rows that have a topic among their own top 20 tags or those of `history`."""
    return f"""{ranked_tags_cte(history or source)},
        listed AS (SELECT *, (SELECT list(hashtag) FROM ranked WHERE rank <= 20) AS topics FROM {source}),
        assigned AS (
            SELECT {TOPIC_POST_COLUMNS}
            FROM (SELECT *, list_filter(hashtags, lambda tag: list_contains(topics, tag))[1] AS topic FROM listed)
            WHERE topic IS NOT NULL)"""


def weekly_top_cte(source: str = "posts", name: str = "weekly_top") -> str:
    """The top five tags of every week and country."""
    return f"""{located_ctes(source, f"{name}_posts")},
        {name} AS (
            SELECT week_start, country_code,
                (row_number() OVER (PARTITION BY week_start, country_code ORDER BY {BY_COUNT}))::INT AS rank,
                hashtag, count
            FROM (SELECT week_start, country_code, hashtag, count(*) AS count FROM {name}_posts_uses GROUP BY ALL)
            QUALIFY rank <= 5)"""


def _json_integer(member: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{member}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.{member}' AS BIGINT) END AS {member}"""


# `parsed`: every line with its `doc` and the nine flat columns. `flat`: the flat post of each non-blank line.
PARSED_LINES = rf"""objects AS (
        SELECT *, NOT regexp_matches(line, '[^ \t\n\x0B\f\r]') AS is_blank,
            CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*[{{]') THEN line END::JSON AS doc
        FROM post_lines),
    parsed AS (
        SELECT *, {_json_integer("id")}, doc ->> '$.text' AS text, doc ->> '$.created_at' AS created_at,
            doc ->> '$.place.country_code' AS country_code,
            CASE WHEN json_type(doc, '$.entities.hashtags') = 'ARRAY' THEN list_transform(
                json_extract(doc, '$.entities.hashtags[*]'), lambda entry: json_extract_string(entry, '$.text'))
            END AS hashtags,
            doc ->> '$.user.description' AS user_description,
            {_json_integer("retweet_count")}, {_json_integer("reply_count")}, {_json_integer("quoted_status_id")}
        FROM objects),
    flat AS (SELECT {POST_COLUMNS} FROM parsed WHERE NOT is_blank)"""

# `updated`: the posts after all updates.
UPDATED_POSTS = f"""latest AS (
        SELECT * FROM post_updates
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, update_id DESC) = 1),
    updated AS (
        SELECT {POST_COLUMNS} FROM posts ANTI JOIN latest USING (id)
        UNION ALL SELECT {POST_COLUMNS} FROM latest WHERE NOT is_deleted)"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"((({value})::HUGEINT * {factor}) % 4294967296)::BIGINT"


def _rotate_left_uint32(column: str, bits: int) -> str:
    return f"((({column} << {bits}) & 4294967295) | ({column} >> {32 - bits}))"


def _murmur3(source: str) -> str:
    """A query that adds `h`: the MurmurHash3 (x86, 32 bits, seed 42) of the id's eight bytes, unsigned."""
    steps = []
    for half in ("id & 4294967295", "(id >> 32) & 4294967295"):
        steps += [
            ("k", _multiply_uint32(half, 0xCC9E2D51)),
            (
                "h",
                f"xor(h, {_multiply_uint32(_rotate_left_uint32('k', 15), 0x1B873593)})",
            ),
            ("h", f"({_rotate_left_uint32('h', 13)} * 5 + {0xE6546B64}) % 4294967296"),
        ]
    steps += [
        ("h", "xor(h, 8)"),
        ("h", _multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)),
        ("h", _multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35)),
        ("h", "xor(h, h >> 16)"),
    ]
    query = f"SELECT *, 42::BIGINT AS h, 0::BIGINT AS k FROM {source}"
    for column, value in steps:
        query = f"SELECT * REPLACE ({value} AS {column}) FROM ({query})"
    return query


def labeled_ctes(source: str = "topic_posts") -> str:
    """`topic_numbers`, and `labeled`: the rows with a topic, with label, fold, is_training, words and row_key."""
    return f"""topic_numbers AS (
        SELECT topic, count(*) AS row_count,
            (row_number() OVER (ORDER BY count(*) DESC, topic NULLS FIRST) - 1)::INT AS label
        FROM {source} GROUP BY topic),
    labeled AS MATERIALIZED (
        SELECT id, text, topic, coalesce(user_description, '') AS user_description, label,
            (least(h, 4294967296 - h) % 10)::INT AS fold, id IS NULL OR fold < 7 OR h = 2147483648 AS is_training,
            {WORDS} AS words, row_number() OVER () AS row_key
        FROM ({_murmur3(source)}) JOIN topic_numbers USING (topic))"""


def classifier_ctes(
    training: str = "SELECT 0 AS model, * FROM labeled WHERE is_training",
    test: str = "SELECT 0 AS model, * FROM labeled WHERE NOT is_training",
    top_words: str = "200",
) -> str:
    """The word-frequency classifier, once per value of `model`: vocabulary, scores, best and outcomes."""
    return f"""vocabulary AS (
        SELECT model, label, word, count(*) AS word_count,
            (row_number() OVER (PARTITION BY model, label ORDER BY count(*) DESC, word))::INT AS rank
        FROM (SELECT model, label, unnest(words) AS word FROM ({training})) GROUP BY model, label, word
        QUALIFY rank <= {top_words}),
    tested AS MATERIALIZED ({test}),
    scores AS (
        SELECT model, id, post.label AS actual_label, vocabulary.label AS candidate_label,
            count(*) AS matching_words, sum(word_count)::BIGINT AS total_weight
        FROM (SELECT model, id, label, unnest(words) AS word FROM tested) post JOIN vocabulary USING (model, word)
        GROUP BY ALL),
    best AS (
        SELECT model, id, candidate_label AS predicted_label, total_weight AS confidence FROM scores
        QUALIFY row_number() OVER (PARTITION BY model, id ORDER BY total_weight DESC, candidate_label) = 1),
    outcomes AS (SELECT * FROM tested LEFT JOIN best USING (model, id))"""


# The test rows of `classified` with their predictions.
PREDICTIONS = """
    SELECT id, text, topic, user_description, label, coalesce(predicted_label, label) AS prediction FROM outcomes"""

# `sets`: the distinct non-null tags of each row that has any. `members`: one row per set and tag.
# `pairs`: the rows that every two tags share.
TAG_SETS = """sets AS MATERIALIZED (
        SELECT row_number() OVER () AS set_key, list_distinct(hashtags) AS tags FROM posts WHERE len(tags) > 0),
    members AS (SELECT set_key, unnest(tags) AS hashtag FROM sets),
    pairs AS (
        SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS together
        FROM members a JOIN members b ON a.set_key = b.set_key AND a.hashtag <> b.hashtag GROUP BY ALL)"""

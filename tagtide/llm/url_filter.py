"""Apply URL allow and block rules, propagating blocks to every alias of a blocked URL.

Two URLs are aliases if they are connected by a chain of redirects and canonical links, in either direction.
"""

import html
from collections.abc import Collection, Iterable
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    lit,
    lower,
    make_valid_utf8,
    md5,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    substring_index,
    translate,
    udf,
    unhex,
    when,
)

from tagtide.llm.components import connected_components
from tagtide.llm.tasks import prepare_tasks
from tagtide.plans.checkpoints import Measured, checkpoint, write_table
from tagtide.plans.joins import lookup_join
from tagtide.plans.rows import unique_column_name

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Capture groups: scheme, host, path and query.
_URL = r"(?s)^(.*?)://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments and scripts so that tags inside them are skipped.
_HEAD_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""
# Capture the targets of the HTTP headers `Location` and `Link: <...>; rel=canonical`.
_LOCATION_HEADER = r"(?imd)^location:[ \t]*(\S+)"
_CANONICAL_HEADER = r"""(?imd)^link:.*?<([^<>\s]+)>[^<\n]*;\s*rel\s*=\s*"?canonical\b"""

# HTTP statuses for permanent redirects. Temporary redirects often send unrelated pages to one login or error page.
PERMANENT_REDIRECTS = (301, 308)


def url_host(url: Column | str) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?`, `#` or the end), lowercasing A-Z. Empty if no `://`."""
    return translate(_url_part(url, 2), _UPPER, _LOWER)


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?`, `#` or the end)."""
    return _url_part(url, 3)


def _url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL, group), lit(""))


def _hash_url(url: str) -> Column:
    """Return a 128-bit URL hash that ignores the fragment and the case of scheme and host. Null if there is no host."""
    parts = (
        lower(_url_part(url, 1)),
        lit("://"),
        url_host(url),
        url_path(url),
        _url_part(url, 4),
    )
    return when(_url_part(url, 2) != "", unhex(md5(concat(*parts))))


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (verdict, pattern) pairs such as `("block", "example.com/ads/")`."""
    rows = [
        (verdict, pattern.partition("/")[0], "".join(pattern.partition("/")[1:]))
        for verdict, pattern in rules
    ]
    return spark.createDataFrame(rows, "verdict STRING, host STRING, path STRING")


def extract_html_links(pages: DataFrame) -> DataFrame:
    """Return a (source, target) row per canonical link and meta refresh redirect in pages with `url` and `html`."""
    tags = pages.select(
        "url", explode(regexp_extract_all("html", lit(_HEAD_TAG), 1)).alias("tag")
    )
    reference = concat(
        regexp_extract("tag", _CANONICAL, 1), regexp_extract("tag", _REFRESH, 1)
    )
    return _resolve_links(tags.select("url", reference))


def extract_header_links(
    responses: DataFrame, statuses: Collection[int] = PERMANENT_REDIRECTS
) -> DataFrame:
    """Return a (source, target) row for each redirect with a status in `statuses` and each canonical link header.

    `responses` needs `target_uri`, `http_status` and `http_head`, which `read_warc` provides without decoding payloads.
    Rows missing a URI or headers produce no link, duplicate rows produce duplicate links, and invalid target URLs
    become null. Other columns are ignored.
    """
    location = when(
        col("http_status").isin(*statuses),
        regexp_extract("http_head", _LOCATION_HEADER, 1),
    )
    references = array(location, regexp_extract("http_head", _CANONICAL_HEADER, 1))
    return _resolve_links(responses.select("target_uri", explode(references)))


def _resolve_links(raw_links: DataFrame) -> DataFrame:
    """Resolve pairs of a page URL and a possibly relative reference to (source, target) links."""
    prepare_tasks(raw_links.sparkSession)
    references = raw_links.toDF("url", "reference").where(
        "url IS NOT NULL AND reference != ''"
    )
    resolve_udf = udf(_resolve_url, "string", useArrow=True)
    return references.select(
        "url", resolve_udf(*map(make_valid_utf8, ("url", "reference")))
    ).toDF("source", "target")


def _resolve_url(base: str, reference: str) -> str | None:
    try:
        return urljoin(
            base, html.unescape(reference) if ";" in reference else reference
        )
    except ValueError:
        return None


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `blocked_by` to a DataFrame with a `url` column.

    `rules` has `verdict` (allow or block), `host` and `path`. A rule matches URLs on its host or any subdomain by
    path prefix. The longest match takes precedence, and allow wins ties. An unmatched URL is blocked if a rule blocks
    any of its aliases in `links` (source, target), and `blocked_by` then holds the first such rule in sort order.
    An explicit allow is never overridden, but it applies only to its own URL: blocks still propagate through it.

    Null URLs and URLs without a host match no rule, have no aliases and are allowed. Rules and links containing nulls
    are ignored. Every row gets a verdict, including duplicates.
    """
    source = _hash_url("source")
    target = _hash_url("target")
    edges = write_table(
        links.select(
            "source", "target", source.alias("one"), target.alias("other")
        ).dropna()
    ).frame
    components = connected_components(edges.select("one", "other"))

    linked_urls = edges.selectExpr(
        "stack(2, one, source, other, target) AS (node, url)"
    )
    urls = pages.select(_hash_url("url").alias("node"), "url").union(linked_urls)
    nodes = urls.select(
        "node", url_host("url").alias("host"), url_path("url").alias("path")
    ).dropna()
    node_rules = lookup_join(
        _match_best_rules(nodes, rules), components, "node", "left"
    )
    node_rules = write_table(
        node_rules.withColumn("component", coalesce("component", "node"))
    ).frame

    blocked_components = (
        node_rules.where("verdict = 'block'")
        .groupBy("component")
        .agg(F.min("rule").alias("blocked_by"))
    )
    aliases = lookup_join(
        node_rules.where("rule IS NULL"), checkpoint(blocked_components), "component"
    )
    blocked_aliases = aliases.withColumn("verdict", lit("block"))
    verdicts = node_rules.where("rule IS NOT NULL").unionByName(
        blocked_aliases, allowMissingColumns=True
    )

    node_col = unique_column_name("_node", pages)
    decision_col = unique_column_name("_decision", pages)
    decisions = checkpoint(
        verdicts.select("node", struct("rule", "verdict", "blocked_by")).toDF(
            node_col, decision_col
        )
    )
    output_columns = {
        "host": url_host("url"),
        "path": url_path("url"),
        "rule": col(decision_col)["rule"],
        "verdict": coalesce(col(decision_col)["verdict"], lit("allow")),
        "blocked_by": col(decision_col)["blocked_by"],
    }
    joined = lookup_join(
        pages.withColumn(node_col, _hash_url("url")), decisions, node_col, "left"
    )
    return joined.withColumns(output_columns).drop(node_col, decision_col)


def _match_best_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct node with its best matching `rule` and `verdict`, or nulls if no rule matches.

    Matching uses an equi-join on domain and path prefix, so it scales to any number of rules per host.
    """
    rule_table = _validate_rules(rules)
    depths = range(1, (rule_table.metrics["depth"] or 1) + 1)
    lengths = sorted(rule_table.metrics["lengths"]) or [0]
    domains = array_distinct(
        array(*(substring_index("host", ".", -depth) for depth in depths))
    )
    prefixes = array_distinct(
        array(*(substring("path", 1, length) for length in lengths))
    )
    join_keys = nodes.withColumn("domain", explode(domains)).select(
        "node", "domain", explode(prefixes).alias("prefix")
    )
    rule = concat("domain", "prefix").alias("rule")
    best_match = F.min(
        when(col("verdict").isNotNull(), struct(-F.length(rule), "verdict", rule))
    ).alias("best")
    candidates = lookup_join(join_keys, rule_table, ["domain", "prefix"], "left")
    return (
        candidates.groupBy("node")
        .agg(best_match)
        .select("node", "best.rule", "best.verdict")
    )


def _validate_rules(rules: DataFrame) -> Measured:
    normalized = rules.select(
        "verdict", translate("host", _UPPER, _LOWER), "path"
    ).toDF("verdict", "domain", "prefix")
    rule_table = checkpoint(
        normalized.dropna(),
        depth=F.max(size(split("domain", r"\."))),
        lengths=collect_set(F.length("prefix")),
        unknown=count_if(~col("verdict").isin("allow", "block")),
    )
    if rule_table.metrics["unknown"]:
        raise ValueError("A rule's verdict must be 'allow' or 'block'")
    return rule_table

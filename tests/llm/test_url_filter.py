import pytest
from pyspark.sql.functions import lit

from tagtide.llm.url_filter import (
    extract_html_links,
    extract_header_links,
    apply_url_rules,
    create_rule_table,
)
from tagtide.llm.warc import read_warc
from tagtide.llm.warc_format import encode_record, gzip_member
from tests.building import frame
from tests.comparing import assert_rows

LINK_SCHEMA = "source STRING, target STRING"
RESPONSE_SCHEMA = "target_uri STRING, http_status INT, http_head STRING"
RULES = [
    ("allow", "com/"),
    ("block", "Example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "tie.test/"),
    ("allow", "tie.test/"),
    ("block", "bad.test"),
    ("block", "bad.test"),
]


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 5000 + "bad.test"
    long_path = "/" + "b" * 50_000
    expected = [
        (
            "HTTP://Blog.EXAMPLE.com/en/A?b#c",
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "https://x.www.example.com/en/",
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "https://example.com?to=http://bad.test/en/",
            "example.com",
            "",
            None,
            "allow",
        ),
        ("https://tie.test/", "tie.test", "/", "tie.test/", "allow"),
        *[("a\nb://É.bad.test#x", "É.bad.test", "", "bad.test", "block")] * 2,
        (f"x://{long_host}{long_path}", long_host, long_path, "bad.test", "block"),
        ("file:///en/", "", "/en/", None, "allow"),
        ("bad.test/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = frame(spark, "url STRING", [row[:1] for row in expected]).withColumns(
        {"host": lit(1), "_node": lit(2)}
    )
    result_df = apply_url_rules(
        pages, create_rule_table(spark, RULES), frame(spark, LINK_SCHEMA, [])
    )
    assert_rows(
        result_df.select("url", "host", "path", "rule", "verdict", "_node"),
        [(*row, 2) for row in expected],
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(salting_spark):
    links = [
        ("https://short.test/1", "https://hop.test/?id=1"),
        ("https://HOP.test/?id=1#top", "https://bad.test/never-crawled"),
        ("https://www.example.com/en/copy", "https://short.test/1"),
        ("https://www.example.com/en/copy", "https://beyond.test/"),
        ("https://hop.test/?id=2", "https://fine.test/"),
        ("https://fine.test/", None),
        ("https://bad.test/other", "no host"),
        ("https://fine.test/", "no host"),
        *((f"https://parked.test/{i}", "https://short.test/1") for i in range(300)),
    ]
    expected = [
        ("https://short.test/1#part", None, "block", "bad.test"),
        ("https://www.example.com/en/copy", "www.example.com/en/", "allow", None),
        ("https://beyond.test/", None, "block", "bad.test"),
        ("https://parked.test/77", None, "block", "bad.test"),
        ("https://hop.test/?id=2", None, "allow", None),
        ("https://fine.test/", None, "allow", None),
    ]
    pages = frame(salting_spark, "url STRING", [row[:1] for row in expected])
    result_df = apply_url_rules(
        pages,
        create_rule_table(salting_spark, RULES),
        frame(salting_spark, LINK_SCHEMA, links),
    )
    assert_rows(result_df.drop("host", "path"), expected)


def test_extracts_and_resolves_canonical_and_meta_refresh_links(spark):
    base_url = "https://a.test/x/y"
    pages = [
        '<LINK href="../z?a=1&amp;b=2" REL="canonical"><link rel=stylesheet href=s.css>',
        "<meta content='0; URL=//b.test/' http-equiv='Refresh'>",
        "<link\nrel=canonical href=https://c.test/>",
        '<!-- <link rel=canonical href=/no> --><script>"<link rel=canonical href=/no>"</script><link rel=canonical>',
        '<link rel=canonical href="https://[broken/">',
        None,
    ]
    targets = ["https://a.test/z?a=1&b=2", "https://b.test/", "https://c.test/", None]
    pages_df = frame(
        spark,
        "url STRING, html STRING",
        [(None, pages[0]), *((base_url, html) for html in pages)],
    )
    assert_rows(
        extract_html_links(pages_df), [(base_url, target) for target in targets]
    )


def test_extracts_and_resolves_permanent_redirects_and_canonical_headers(spark):
    # Synthetic responses from a fictional site.
    base_url = "https://a.test/x/y"
    header_cases = [
        *[(301, "Content-Location: /no\r\nLOCATION:../z?a=1&copy=2\r\nServer: none")]
        * 2,
        (308, f"X-Long: {'a' * 100_000}\r\nLocation: //b.test/"),
        (302, "Location: /login"),
        (201, "Location: /created"),
        (301, "Location:\r\nServer: none"),
        (301, "Location: https://[broken/"),
        (
            200,
            'Link: </s.css>; rel=preload\r\nLink: </next>; rel="next", <main>; type=a; rel="canonical"',
        ),
        (None, "Location: /no"),
        (301, ""),
        (301, None),
    ]
    rows = [
        (None, 301, "Location: /no"),
        *((base_url, *header_case) for header_case in header_cases),
    ]
    responses = frame(spark, RESPONSE_SCHEMA, rows).withColumns(
        {"url": lit(1), "reference": lit(2)}
    )
    canonical_url = "https://a.test/x/main"
    targets = [
        *["https://a.test/z?a=1&copy=2"] * 2,
        "https://b.test/",
        None,
        canonical_url,
    ]
    assert_rows(
        extract_header_links(responses), [(base_url, target) for target in targets]
    )
    assert_rows(
        extract_header_links(responses, [302]),
        [(base_url, "https://a.test/login"), (base_url, canonical_url)],
    )
    assert_rows(extract_header_links(responses, []), [(base_url, canonical_url)])
    assert_rows(extract_header_links(frame(spark, RESPONSE_SCHEMA, [])), [])


def test_block_propagates_through_warc_redirects(spark, tmp_path):
    redirects = {
        "https://short.test/1": "/2",
        "https://short.test/2": "https://bad.test/",
        "https://short.test/3": "/4",
    }
    records = [
        encode_record(
            {
                "WARC-Type": "response",
                "WARC-Target-URI": source,
                "Content-Type": "application/http",
            },
            f"HTTP/1.1 301 Moved\r\nLocation: {target}\r\n\r\n".encode(),
        )
        for source, target in redirects.items()
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip_member, records)))
    responses = read_warc(
        spark, str(tmp_path), ["target_uri", "http_status", "http_head"]
    )
    result_df = apply_url_rules(
        responses.selectExpr("target_uri AS url"),
        create_rule_table(spark, RULES),
        extract_header_links(responses),
    )
    assert_rows(
        result_df.select("url", "verdict"),
        list(zip(redirects, ["block", "block", "allow"], strict=True)),
    )


def test_handles_empty_inputs_and_rejects_invalid_rule_action(spark):
    pages = frame(spark, "url STRING", [("https://a.test/",)])
    links = frame(spark, LINK_SCHEMA, [])
    assert_rows(
        apply_url_rules(pages, create_rule_table(spark, []), links).select("verdict"),
        [("allow",)],
    )
    assert_rows(
        apply_url_rules(
            frame(spark, "url STRING", []), create_rule_table(spark, RULES), links
        ),
        [],
    )
    with pytest.raises(ValueError, match="'allow' or 'block'"):
        apply_url_rules(pages, create_rule_table(spark, [("maybe", "a.test/")]), links)

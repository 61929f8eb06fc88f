"""Tests for HTTP body decoding. All responses, including the malformed ones, are synthetic."""

import gzip
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagtide.llm.http_bodies import decode_body_text, decode_body

PAGE = "<p>Grüße – 5 €</p>"
ENCODERS = {
    "identity": bytes,
    "GZIP": gzip.compress,
    "deflate": zlib.compress,
    "Deflate": lambda body: zlib.compress(body, wbits=-zlib.MAX_WBITS),
    "deflate, gzip": lambda body: gzip.compress(zlib.compress(body)),
}


def encode_chunked(data: bytes, size: int) -> bytes:
    chunks = [*(data[start : start + size] for start in range(0, len(data), size)), b""]
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)


@given(st.binary(max_size=300), st.sampled_from(list(ENCODERS)), st.integers(1, 40))
def test_decodes_encodings_in_reverse_order(body, coding, size):
    head = (
        f"HTTP/1.1 200 OK\r\ntransfer-encoding: chunked\r\nContent-Encoding: {coding}"
    )
    assert decode_body(head, encode_chunked(ENCODERS[coding](body), size)) == body


def test_body_already_decoded_by_crawler_is_unchanged():
    for head in (
        None,
        "Transfer-Encoding: chunked\r\nContent-Encoding: gzip",
        "X-Original-Content-Encoding: br",
    ):
        assert decode_body(head, PAGE.encode()) == PAGE.encode()


@pytest.mark.parametrize(
    ("head", "payload"),
    [
        ("Content-Encoding: unheard-of", b"x"),
        ("Content-Encoding: gzip", gzip.compress(b"cut off", mtime=0)[:-5]),
        ("Content-Encoding: gzip", gzip.compress(bytes(1001), mtime=0)),
        ("Content-Encoding: deflate", b"\xff\xff"),
        ("Transfer-Encoding: chunked", b"ffffffffffffffffffff\r\ncut off"),
    ],
)
def test_returns_none_for_undecodable_or_oversized_body(head, payload):
    assert decode_body(head, payload, max_bytes=1000) is None


@pytest.mark.parametrize(
    ("declared", "tag", "codec"),
    [
        ("", "", "utf-8"),
        ("; charset=ISO-8859-1", "<meta charset=utf-8>", "cp1252"),
        (
            "; charset=unheard-of",
            '<META http-equiv="Content-Type" content="text/html; charset=windows-1252">',
            "cp1252",
        ),
        ("; charset=base64", "<meta charset='utf-16'>", "utf-8"),
        ("; charset=ascii", "", "utf-16"),
        ("; charset=ascii", "", "utf-8-sig"),
    ],
)
def test_detects_charset_from_bom_header_or_meta_tag(declared, tag, codec):
    assert (
        decode_body_text(
            f"Content-Type: text/html{declared}", (tag + PAGE).encode(codec)
        )
        == tag + PAGE
    )


def test_invalid_bytes_decode_to_replacement_character():
    assert (
        decode_body_text(None, b"a\xffb")
        == decode_body_text("Content-Type: text/html; charset=utf-7", b"a+2AA-b")
        == "a�b"
    )

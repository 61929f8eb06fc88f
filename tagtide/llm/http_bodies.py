"""Decoding of the raw HTTP response bodies archived by web crawlers."""

import codecs
import re
import zlib
from contextlib import suppress

# Guards against decompression bombs, where a few kilobytes inflate to gigabytes.
MAX_INFLATED_BYTES = 1 << 26

_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHARSET = r"""charset\s*=\s*["']?\s*([\w.:-]+)"""
# Number of bytes that browsers prescan for a charset declaration.
_PRESCAN_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Charset labels that refer to a superset encoding on the web.
_ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}


def decode_body(
    headers: str | None, payload: bytes, max_bytes: int = MAX_INFLATED_BYTES
) -> bytes | None:
    """Decode the content and transfer encodings listed in the HTTP headers: chunked, gzip and deflate.

    Some crawlers decode the body but keep the header, so chunked and gzip are skipped if the leading bytes do not match.
    Return None for an unsupported encoding, corrupt data, or data that decompresses to more than `max_bytes`.
    """
    encodings = re.findall(
        r"[\w-]+",
        f"{_get_header(headers, 'content-encoding')},{_get_header(headers, 'transfer-encoding')}".lower(),
    )
    body = payload
    while body and encodings:
        match encodings.pop():
            case "chunked":
                body = _decode_chunked(body) if _CHUNK_HEADER.match(body) else body
            case "gzip" | "x-gzip":
                body = (
                    _decompress(body, 16 + zlib.MAX_WBITS, max_bytes)
                    if body.startswith(b"\x1f\x8b")
                    else body
                )
            case "deflate":
                has_zlib_header = (
                    body[0] & 0x0F == zlib.DEFLATED
                    and int.from_bytes(body[:2]) % 31 == 0
                )
                body = _decompress(
                    body,
                    zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS,
                    max_bytes,
                )
            case other if other not in ("identity", "none"):
                return None
    return body


def decode_body_text(headers: str | None, body: bytes) -> str:
    """Decode a body using the charset from its BOM, HTTP headers or `meta` tag, in that order, falling back to UTF-8.

    Unknown charsets are skipped, and undecodable bytes become the replacement character.
    """
    charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    charsets += re.findall(f"(?i){_CHARSET}", _get_header(headers, "content-type"))
    # A page whose meta tag is readable as ASCII cannot be UTF-16, even if the tag declares it.
    meta_charsets = re.findall(
        f"(?i)<meta[^<>]*?{_CHARSET}", body[:_PRESCAN_BYTES].decode("latin-1")
    )
    for charset in [
        *charsets,
        *(
            charset
            for charset in meta_charsets
            if not charset.lower().startswith("utf-16")
        ),
    ]:
        with suppress(LookupError, UnicodeError):
            return _replace_lone_surrogates(
                body.decode(
                    _ENCODING_SUPERSETS.get(codecs.lookup(charset).name, charset),
                    "replace",
                )
            )
    return body.decode(errors="replace")


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which codecs such as UTF-7 can produce but string columns cannot store."""
    return re.sub("[\ud800-\udfff]", "�", text)


def _get_header(headers: str | None, name: str) -> str:
    return ",".join(re.findall(rf"(?im)^{name}:([^\r\n]*)", headers or ""))


def _decode_chunked(data: bytes) -> bytes | None:
    chunks, position = [], 0
    while position < len(data) and (
        chunk_header := _CHUNK_HEADER.match(data, position)
    ):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        position = chunk_header.end() + size
        chunks.append(data[chunk_header.end() : position])
    return None


def _decompress(data: bytes, window_bits: int, max_bytes: int) -> bytes | None:
    decompressor = zlib.decompressobj(window_bits)
    try:
        body = decompressor.decompress(data, max_bytes + 1)
    except zlib.error:
        return None
    return body if decompressor.eof and len(body) <= max_bytes else None

"""Python data source that implements the `warc` format for `spark.read` and `DataFrame.write`.

The reader assigns whole files to partitions. Predicates on header columns are pushed down and evaluated right after
header parsing, so payloads of non-matching records are skipped. All payloads are skipped if the schema has no payload
columns. Spark caches pushed filters on the loaded source, so load it once per query or use `warc.read_warc`.
"""

import io
import logging
import operator
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.llm.http_bodies import decode_body_text, decode_body
from tagtide.llm.tasks import resolve_filesystem
from tagtide.llm.warc_format import (
    CorruptArchiveError,
    Record,
    encode_record,
    gzip_member,
    read_records,
)

# Maps column names to standard WARC headers. The `headers` column holds all headers, keyed by lowercase name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
COLUMNS = {
    **dict.fromkeys(HEADER_COLUMNS, "STRING"),
    "content_length": "BIGINT",
    "headers": "MAP<STRING, STRING>",
    "file": "STRING",
    "offset": "BIGINT",
    "http_status": "INT",
    "http_head": "STRING",
    "payload": "BINARY",
}
# Opt-in columns: the payload with HTTP transfer and content encodings removed, as bytes and as text.
DECODED_COLUMNS = {"body": "BINARY", "text": "STRING"}

_WARC_HEADER_FILTER_COLUMNS = {*HEADER_COLUMNS, "content_length", "file", "offset"}
_HTTP_HEADER_FILTER_COLUMNS = {"http_status", "http_head"}
_PAYLOAD_COLUMNS = {"payload", *DECODED_COLUMNS}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_BATCH_ROWS, _BATCH_BYTES = 2000, 4 << 20

log = logging.getLogger(__name__)


def column_type(name: str) -> str:
    """Return a column's SQL type. Any WARC header name, such as `WARC-IP-Address`, is a valid string column."""
    sql_type = (
        "STRING" if _is_header_name(name) else (COLUMNS | DECODED_COLUMNS).get(name)
    )
    if sql_type is None:
        raise ValueError(f"A WARC record has no {name}")
    return sql_type


def _is_header_name(column: str | None) -> bool:
    return bool(column and re.fullmatch(r"(?i)warc-[\w-]+", column))


class WarcDataSource(api.DataSource):
    """WARC data source. Read options: `partition_bytes`, `skip_damaged`. Write option: `file_bytes`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"`{name}` {sql_type}" for name, sql_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        for name in schema.names:
            column_type(name)
        skip_damaged = self.options.get("skip_damaged", "false").lower() == "true"
        return WarcReader(
            self.options["path"],
            schema,
            int(self.options.get("partition_bytes", 1 << 27)),
            skip_damaged,
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only ever added to; use the mode 'append'")
        return WarcWriter(
            self.options["path"], int(self.options.get("file_bytes", 1 << 28))
        )


class WarcReader(api.DataSourceReader):
    """Reads a single file, or all `*.warc` and `*.warc.gz` files under a directory recursively."""

    def __init__(
        self, path: str, schema: StructType, partition_bytes: int, skip_damaged: bool
    ):
        self._path, self._schema = path, schema
        self._partition_bytes = partition_bytes
        self._skip_damaged = skip_damaged
        self._header_filters, self._http_filters = [], []
        header_columns = HEADER_COLUMNS | {
            name: name for name in schema.names if _is_header_name(name)
        }
        self._headers = {
            column: header.lower() for column, header in header_columns.items()
        }
        self._from_payload = _PAYLOAD_COLUMNS.intersection(schema.names)

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        for condition in filters:
            column = _get_filter_column(condition)
            if column in _WARC_HEADER_FILTER_COLUMNS or _is_header_name(column):
                self._header_filters.append(condition)
            elif column in _HTTP_HEADER_FILTER_COLUMNS:
                self._http_filters.append(condition)
            else:
                yield condition

    def partitions(self) -> list[api.InputPartition]:
        """Pack whole files, largest first, into partitions of up to `partition_bytes`. Larger files get their own."""
        file_groups = [[]]
        remaining_bytes = self._partition_bytes
        for file in sorted(self._files(), key=lambda file: (-file.size, file.path)):
            if file.size > remaining_bytes and file_groups[-1]:
                file_groups.append([])
                remaining_bytes = self._partition_bytes
            file_groups[-1].append(file.path)
            remaining_bytes -= file.size
        return [api.InputPartition(paths) for paths in file_groups]

    def _files(self) -> list[fs.FileInfo]:
        filesystem, base_path = resolve_filesystem(self._path)
        if (file_info := filesystem.get_file_info(base_path)).is_file:
            return [file_info]
        entries = filesystem.get_file_info(fs.FileSelector(base_path, recursive=True))
        return [
            entry
            for entry in entries
            if entry.is_file and entry.base_name.endswith((".warc", ".warc.gz"))
        ]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._rows_of, partition.value)):
            rows.append(row)
            batch_bytes += sum(len(row[column] or b"") for column in self._from_payload)
            if len(rows) == _BATCH_ROWS or batch_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def _rows_of(self, path: str) -> Iterator[dict]:
        with io.BufferedReader(
            resolve_filesystem(self._path)[0].open_input_file(path), 1 << 18
        ) as file:
            try:
                yield from filter(
                    None, (self._row(record, path) for record in read_records(file))
                )
            except CorruptArchiveError as error:
                if not self._skip_damaged:
                    raise CorruptArchiveError(f"{path}: {error}") from error
                log.warning("Skipping the rest of %s: %s", path, error)

    def _row(self, record: Record, path: str) -> dict | None:
        row = {
            column: record.headers.get(header)
            for column, header in self._headers.items()
        }
        row |= {
            "content_length": record.length,
            "headers": record.headers,
            "file": path,
            "offset": record.offset,
        }
        if not all(
            _evaluate_filter(condition, row) for condition in self._header_filters
        ):
            return None
        http_head = row["http_head"] = record.read_http_head()
        row["http_status"] = (
            int(match[1])
            if (match := re.match(r"HTTP/\S+ +(\d{3})", http_head or ""))
            else None
        )
        if not all(
            _evaluate_filter(condition, row) for condition in self._http_filters
        ):
            return None
        return (
            row | self._payload_columns(record, http_head)
            if self._from_payload
            else row
        )

    def _payload_columns(self, record: Record, http_head: str | None) -> dict:
        values = {"payload": record.read_rest()}
        if self._from_payload != {"payload"}:
            body = values["body"] = decode_body(http_head, values["payload"])
            if body is not None and "text" in self._from_payload:
                values["text"] = decode_body_text(http_head, body)
        return {column: values.get(column) for column in self._from_payload}


def _get_filter_column(condition: api.Filter) -> str | None:
    """Return the column a filter references, or None if `_evaluate_filter` does not support the filter type."""
    if isinstance(condition, api.Not):
        return _get_filter_column(condition.child)
    is_supported = isinstance(
        condition, (api.IsNull, api.IsNotNull, api.EqualNullSafe, *_COMPARISONS)
    )
    return ".".join(condition.attribute) if is_supported else None


def _evaluate_filter(condition: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter against a row using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    return (
        None
        if value is None or condition.value is None
        else _COMPARISONS[type(condition)](value, condition.value)
    )


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes one gzip member per row, using any of the header columns, `headers`, `http_head` and `payload`.

    Each task attempt writes uniquely named `.draft` staging files. Only files from attempts that Spark commits are
    renamed to their final paths.
    """

    def __init__(self, path: str, file_bytes: int):
        self._path, self._file_bytes = path, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, base_path = resolve_filesystem(self._path)
        chunks = (
            batch[start : start + 100]
            for batch in iterator
            for start in range(0, len(batch), 100)
        )
        members = (
            gzip_member(_encode_row(row))
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        paths = []
        for first_member in members:
            filesystem.create_dir(base_path)
            paths.append(
                f"{base_path}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
            )
            with filesystem.open_output_stream(
                f"{paths[-1]}.draft", compression=None, buffer_size=1 << 20
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= self._file_bytes:
                        break
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, base_path = resolve_filesystem(self._path)
        filesystem.create_dir(base_path)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(f"{path}.draft", path)

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, _ = resolve_filesystem(self._path)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            with suppress(FileNotFoundError):
                filesystem.delete_file(f"{path}.draft")


def _encode_row(row: dict) -> bytes:
    headers = {header: row.get(column) for column, header in HEADER_COLUMNS.items()}
    reserved_names = {
        "content-length",
        *(name.lower() for name, value in headers.items() if value is not None),
    }
    headers |= {
        name: value
        for name, value in row.get("headers") or []
        if name.lower() not in reserved_names
    }
    http_head = (
        b""
        if row.get("http_head") is None
        else row["http_head"].encode("latin-1", "replace") + b"\r\n\r\n"
    )
    return encode_record(headers, http_head + (row.get("payload") or b""))

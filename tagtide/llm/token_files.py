"""Store a corpus as a single stream of token ids in bit-packed files that support random access for training."""

import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tagtide.llm.bit_packing import TokenFile, TokenFileWriter
from tagtide.llm.tasks import (
    Columns,
    resolve_filesystem,
    map_batches,
    split_batches,
    sanitized_text,
)
from tagtide.llm.vocabulary import encoder_for, read_tokenizer_definition
from tagtide.plans.rows import shuffle_partitions
from tagtide.sources.filesystem import Files

MANIFEST = "manifest.json"

_READ_BATCH_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    files: int | None = None,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new folder in ascending `doc_id` order.

    A single shuffle range-partitions the texts into `files` partitions (default: the shuffle partition count), and
    each task writes one file. Files are renamed into place only once fully written, and the manifest, which records
    each file's offset in the stream, is written last. Tasks are therefore safe to retry, and a folder with a
    manifest is complete.

    A null or empty text is stored as just `end_id`. Null document ids sort first. Rows with duplicate ids are all
    stored, ordered by text hash. Empty input produces a manifest with no files. Other columns are ignored.
    """
    spark = docs.sparkSession
    storage = Files(docs.sparkSession)
    if not 0 <= end_id < 1 << 32:
        raise ValueError("The end id must be an unsigned 32-bit number")
    if storage.exists(folder):
        raise FileExistsError(folder)
    storage.make_folder(folder)
    folder, definition_bc = storage.qualified(folder), spark.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )

    # Include the source partition id so that a large group of identical rows can be split across ranges.
    sort_keys = ["doc_id", "text_hash", "source"]
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        sanitized_text(),
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("source"),
    )
    file_stats = map_batches(
        keyed_docs.repartitionByRange(
            files or shuffle_partitions(docs), *sort_keys
        ).sortWithinPartitions(*sort_keys),
        lambda batches: _write_file(batches, folder, definition_bc.value, end_id),
        "name STRING, n_documents BIGINT, n_tokens BIGINT",
    )
    entries, offset = [], 0
    for file in sorted(file_stats.collect()):
        entries.append({**file.asDict(), "start": offset})
        offset += file.n_tokens
    storage.publish_text(
        f"{folder}/{MANIFEST}",
        json.dumps({"end_id": end_id, "n_tokens": offset, "files": entries}),
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, definition: str, end_id: int
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder, (filesystem, base_path) = encoder_for(definition), resolve_filesystem(
        folder
    )
    name = f"part-{TaskContext.get().partitionId():07d}.tokens"
    temp_path = f"{base_path}/.{name}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        writer = TokenFileWriter(
            file, bits=max(encoder.highest_id, end_id, 1).bit_length()
        )
        for batch in split_batches(chain([first_batch], batches)):
            ids, lengths = encoder.encode(batch["text"])
            writer.add(
                batch["doc_id"], np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
            )
        writer.finish()
    filesystem.move(temp_path, f"{base_path}/{name}")
    yield {
        "name": [name],
        "n_documents": [writer.n_documents],
        "n_tokens": [writer.n_tokens],
    }


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (stream offset), `n_tokens` and `ids` (little-endian uint32)."""
    storage = Files(spark)
    folder = storage.qualified(folder)
    files = [
        (file["name"], file["start"])
        for file in json.loads(storage.read_text(f"{folder}/{MANIFEST}"))["files"]
    ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            yield from _read_documents(folder, *files[file_index])

    file_indices = spark.range(len(files), numPartitions=max(1, len(files)))
    return map_batches(
        file_indices,
        read_partition,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def _read_documents(folder: str, name: str, file_start: int) -> Iterator[Columns]:
    filesystem, base_path = resolve_filesystem(folder)
    with filesystem.open_input_file(f"{base_path}/{name}") as file:
        token_file = TokenFile(file)
        split_indices = (
            np.flatnonzero(np.diff(token_file.bounds[:-1] // _READ_BATCH_TOKENS)) + 1
        )
        for start_doc, end_doc in pairwise(
            [0, *split_indices.tolist(), len(token_file.doc_ids)]
        ):
            offsets = token_file.bounds[start_doc : end_doc + 1]
            ids = token_file.read(offsets[0], offsets[-1])
            yield {
                "doc_id": token_file.doc_ids[start_doc:end_doc],
                "start": file_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": [
                    ids[start:end].tobytes()
                    for start, end in pairwise((offsets - offsets[0]).tolist())
                ],
            }


class TokenStream:
    """Random-access reader over a folder of token files, for training data loaders that run without Spark."""

    def __init__(self, folder: str):
        self._system, self._place = resolve_filesystem(folder)
        with self._system.open_input_file(f"{self._place}/{MANIFEST}") as file:
            manifest = json.loads(file.read())
        self._files = manifest["files"]
        self.n_tokens = manifest["n_tokens"]

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the range [`start`, `end`) of the full stream."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(
                f"The stream has {self.n_tokens} ids, not those from {start} to {end}"
            )
        chunks = [np.empty(0, "<u4")]
        while start < end:
            entry = self._files[
                bisect_right(self._files, start, key=lambda file: file["start"]) - 1
            ]
            with self._system.open_input_file(f"{self._place}/{entry['name']}") as file:
                chunks.append(
                    TokenFile(file).read(
                        start - entry["start"],
                        min(end - entry["start"], entry["n_tokens"]),
                    )
                )
            start += len(chunks[-1])
        return np.concatenate(chunks)

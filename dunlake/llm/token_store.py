"""Store a corpus as token files sorted by ascending `doc_id`. Executors write and read the files directly.

    <folder>/<range>-<part>-<attempt>.zst    token files, see `token_file`
    <folder>/manifest                        Parquet: `doc_id` range, counts and global token offset per file

Each task attempt writes to unique file names, and Spark commits the manifest once all tasks have succeeded. Orphan
files from failed or speculative attempts are not listed in the manifest, so they are never read.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Collection, Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dunlake.llm.batches import CHUNK_BYTES, iter_chunks, lengths_to_offsets
from dunlake.llm.encoder import Encoder
from dunlake.llm.token_file import TokenFileReader, TokenFileWriter
from dunlake.sources import storage
from dunlake.sources.parquet import read_table

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)

# Larger chunks contain a higher proportion of repeated words.
_ENCODE_CHUNK_BYTES = 6 << 20

# Limits the size of the seek table, which both the writer and the reader hold in memory.
_DOCUMENTS_PER_FILE = 500_000

Document = tuple[int | None, np.ndarray]


def write_tokens(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    parse_special: bool = False,
    tokens_per_file: int = 1 << 28,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, write the token ids to `output_dir` and return the manifest.

    Null text is treated as empty and produces only the EOS token. Rows are not deduplicated. Null `doc_id` values
    sort first, and ties on `doc_id` are broken by a hash of the text. Other columns are ignored. Empty input
    produces an empty manifest. Fails if the directory already contains a manifest.

    Args:
        tokenizer_path: Path to a `tokenizers` JSON file. It only needs to exist on the driver.
        parse_special: Whether to encode special token strings in the text as special tokens.
    """
    spark = docs_df.sparkSession
    # Workers reuse a broadcast variable across tasks. The library never frees a tokenizer's word cache, so loading
    # one per task would exhaust executor memory.
    tokenizer = spark.sparkContext.broadcast(Tokenizer.from_file(tokenizer_path))
    uri = storage.absolute_uri(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because each task has only one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(tokenizer.value, parse_special)
        id_bytes = 2 if max(encoder.largest_id, eos_id) < 1 << 16 else 4
        file_system, path = _resolve_file_system(uri)
        file_system.create_dir(path)
        documents = _encode_documents(batches, encoder, eos_id)
        for part, first_doc in enumerate(documents):
            file_name = (
                f"{TaskContext.get().partitionId():08}-{part:06}-{uuid.uuid4().hex}.zst"
            )
            with file_system.open_output_stream(
                f"{path}/{file_name}", compression=None, buffer_size=CHUNK_BYTES
            ) as stream:
                stats = _write_token_file(
                    stream, chain([first_doc], documents), id_bytes, tokens_per_file
                )
            yield pa.record_batch(
                {"file": [file_name]}
                | {key: pa.array([n], pa.int64()) for key, n in stats.items()}
            )

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        docs_df.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest_df = sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).withColumn(
        "start", start_offset
    )
    manifest_df.write.parquet(f"{uri}/manifest")
    return read_table(spark, f"{uri}/manifest", manifest_df.schema)


def read_tokens(
    spark: SparkSession,
    input_dir: str,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read `doc_id`, `start` (the document's global token offset), `n_tokens` and `ids` from the token files.

    Args:
        doc_ids: Read only these documents. No other frame is fetched or decompressed.
        packed: Return `ids` as bytes (little-endian unsigned 32-bit integers) instead of an array.
    """
    uri = storage.absolute_uri(spark, input_dir)
    manifest_df = read_table(spark, f"{uri}/manifest")
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        first_id = F.col("first_doc_id")
        last_id = F.col("last_doc_id")
        id_array = F.lit(np.array(sorted(requested_ids), np.int64))
        manifest_df = manifest_df.filter(
            F.exists(
                id_array,
                lambda doc_id: doc_id.between(F.coalesce(first_id, doc_id), last_id),
            )
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_file_system(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{path}/{entry['file']}") as stream:
                reader = TokenFileReader(
                    io.BufferedReader(stream, CHUNK_BYTES)
                    if requested_ids is None
                    else stream
                )
                frames = np.flatnonzero(
                    [
                        requested_ids is None or doc_id in requested_ids
                        for doc_id in reader.doc_ids
                    ]
                )
                _, chunk_starts = np.unique(
                    reader.starts[frames] // CHUNK_BYTES, return_index=True
                )
                for chunk_frames in np.split(frames, chunk_starts)[1:]:
                    yield _read_frames(reader, chunk_frames, entry["start"], packed)

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[Document]:
    for chunk in iter_chunks(batches, size=_ENCODE_CHUNK_BYTES):
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        yield from zip(chunk["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))


def _write_token_file(
    stream: BinaryIO, documents: Iterator[Document], id_bytes: int, max_tokens: int
) -> dict[str, int | None]:
    """Write documents until the token or document limit is reached, and return the file's manifest statistics."""
    writer = TokenFileWriter(stream, id_bytes)
    doc_ids = []
    num_tokens = 0
    for doc_id, ids in documents:
        writer.append(doc_id, ids)
        doc_ids.append(doc_id)
        num_tokens += len(ids)
        if num_tokens >= max_tokens or len(doc_ids) >= _DOCUMENTS_PER_FILE:
            break
    writer.finish()
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_documents": len(doc_ids),
        "n_tokens": num_tokens,
    }


def _read_frames(
    reader: TokenFileReader, frames: np.ndarray, file_start: int, packed: bool
) -> pa.RecordBatch:
    documents = [reader.read(frame).astype("<u4") for frame in frames]
    lengths = np.array([len(ids) for ids in documents], np.int64)
    if packed:
        ids_column = pa.array([ids.tobytes() for ids in documents], pa.binary())
    else:
        ids_column = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32),
            np.concatenate(documents).view("<i4"),
        )
    doc_ids = pa.array([reader.doc_ids[frame] for frame in frames], pa.int64())
    starts = file_start + reader.starts[frames]
    return pa.record_batch(
        {"doc_id": doc_ids, "start": starts, "n_tokens": lengths, "ids": ids_column}
    )


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")

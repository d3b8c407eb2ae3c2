"""Read and write files of range-coded token ids, sorted by document id.

A file is a sequence of blocks, each containing whole documents. The block layout, in little-endian byte order, is:

- the magic bytes ``PTK1``, the CRC-32 of the rest of the block, the length of that data, and the document count;
- for each document, its id (8 bytes), a non-null flag for the id (1 byte) and its token count (4 bytes);
- all token ids in the block, encoded by :mod:`pagetrail.llm.range_coder`.

The folder's index lists every block to allow random access.
"""

import os
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pagetrail.llm import range_coder
from pagetrail.llm.arrays import (
    to_binary_array,
    bounded_slices,
    lengths_to_offsets,
    release_memory,
)
from pagetrail.llm.files import INDEX_FOLDER, open_file, part_path, write_parts
from pagetrail.llm.sharing import with_arrow_batch_bytes, broadcast_with_code
from pagetrail.llm.tokenising import TextEncoder
from pagetrail.operators.layout import task_count
from pagetrail.operators.ranking import with_running_totals
from pagetrail.session import bind_to_session, shuffle_partitions
from pagetrail.sources.filesystem import qualify_path

SUFFIX = ".tokens"
BLOCK_TOKENS = 2**21
_MAGIC = b"PTK1"
_FRAME, _SIZES = "<4sI", "<QI"
_FRAME_BYTES = struct.calcsize(_FRAME)
_SIZES_BYTES = struct.calcsize(_SIZES)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_INDEX_SCHEMA = "offset bigint, n_bytes bigint, tokens_before bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``end_id``, and write to a new folder in ascending ``doc_id`` order.

    Returns the index: each block's ``part``, ``offset``, ``n_bytes``, ``n_tokens`` and ``tokens_before`` (its token
    offset within the file). A document longer than ``block_tokens`` gets its own block.

    Null text is treated as empty and produces only ``end_id``. Rows with the same id are all written, sorted by
    text, and rows with a null id come last. Other columns are ignored, and empty input produces no token files.
    """
    encoder = broadcast_with_code(
        docs.sparkSession, TextEncoder.from_file(tokenizer_file)
    )

    def write_partition(
        batches: Iterator[pa.RecordBatch], stream: BinaryIO
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        release_memory()
        offset = tokens_before = 0
        for block in _iter_tokenised_blocks(batches, encoder.value, block_tokens):
            lengths = pc.list_value_length(block["ids"]).to_numpy()
            ids = np.insert(
                np.concatenate(pc.list_flatten(block["ids"]).chunks),
                np.cumsum(lengths),
                end_id,
            )
            n_bytes = stream.write(
                encode_block(block["doc_id"].combine_chunks(), lengths + 1, ids)
            )
            index_entry = {
                "offset": offset,
                "n_bytes": n_bytes,
                "tokens_before": tokens_before,
                "n_tokens": len(ids),
            }
            yield pa.RecordBatch.from_pylist([index_entry])
            offset = offset + n_bytes
            tokens_before = tokens_before + len(ids)

    df = with_arrow_batch_bytes(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    sort_key = col("doc_id").asc_nulls_last()
    sorted_df = df.repartitionByRange(task_count(df), sort_key).sortWithinPartitions(
        sort_key, "text"
    )
    return bind_to_session(
        docs.sparkSession,
        write_parts(sorted_df, folder, SUFFIX, write_partition, _INDEX_SCHEMA),
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset across all files), ``n_tokens`` and ``ids``.

    Token ids are little-endian unsigned 32-bit integers. A block with a checksum mismatch raises an error.
    """
    index = spark.read.schema(f"part int, {_INDEX_SCHEMA}").parquet(
        f"{folder}/{INDEX_FOLDER}"
    )
    part_totals = (
        index.groupBy("part")
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("earliness", -col("part"))
    )
    part_offsets = with_running_totals(part_totals, [], "earliness", {"base": "tokens"})
    blocks = index.join(part_offsets, "part").selectExpr(
        "part", "offset", "n_bytes", "base + tokens_before AS start"
    )
    reader = partial(_read_blocks, folder=qualify_path(spark, folder))
    n_partitions = max(1, min(shuffle_partitions(spark), index.count()))
    return blocks.repartition(n_partitions).mapInArrow(
        reader, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def encode_block(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialise document ids, token counts and token ids into the on-disk block format."""
    documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"], documents["n_tokens"] = (
        doc_ids.fill_null(0).to_numpy(),
        lengths,
    )
    documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    content = documents.tobytes() + range_coder.encode(ids)
    payload = struct.pack(_SIZES, _SIZES_BYTES + len(content), len(documents)) + content
    return struct.pack(_FRAME, _MAGIC, zlib.crc32(payload)) + payload


def decode_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Validate a block from :func:`encode_block` and return its document ids, token counts and token ids."""
    payload = block[_FRAME_BYTES:]
    if len(payload) < _SIZES_BYTES or struct.unpack_from(_FRAME, block) != (
        _MAGIC,
        zlib.crc32(payload),
    ):
        raise ValueError("the block is damaged")
    documents = np.frombuffer(
        payload, _DOCUMENT_DTYPE, struct.unpack_from(_SIZES, payload)[1], _SIZES_BYTES
    )
    ids = range_coder.decode(payload[_SIZES_BYTES + documents.nbytes :])
    return (
        pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
        documents["n_tokens"].astype(np.int64),
        ids,
    )


def _iter_tokenised_blocks(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, block_tokens: int
) -> Iterator[pa.Table]:
    """Tokenise documents and yield one table of ``doc_id`` and ``ids`` per block, regardless of batch boundaries."""
    pending_batches, pending_tokens = [], 0
    for batch in batches:
        ids = encoder.encode(batch["text"])
        pending_batches.append(pa.record_batch({"doc_id": batch["doc_id"], "ids": ids}))
        pending_tokens += len(ids.values) + len(ids)
        if pending_tokens > block_tokens:
            buffered = pa.Table.from_batches(pending_batches)
            token_counts = pc.list_value_length(buffered["ids"]).to_numpy() + 1
            *full_slices, remainder = bounded_slices(token_counts, block_tokens)
            yield from (buffered[block_slice] for block_slice in full_slices)
            pending_batches = buffered[remainder].to_batches()
            pending_tokens = token_counts[remainder].sum()
    if pending_tokens:
        yield pa.Table.from_batches(pending_batches)


def _read_blocks(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        path = part_path(folder, block["part"], SUFFIX)
        with open_file(path) as stream:
            stream.seek(block["offset"])
            try:
                doc_ids, lengths, ids = decode_block(stream.read(block["n_bytes"]))
            except ValueError as error:
                raise ValueError(
                    f"{path} has a damaged block at byte {block['offset']}"
                ) from error
        offsets = lengths_to_offsets(lengths)
        packed_ids = to_binary_array(
            ids.astype("<u4", copy=False).view(np.uint8), 4 * offsets
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": block["start"] + offsets[:-1],
                "n_tokens": lengths,
                "ids": packed_ids,
            }
        )

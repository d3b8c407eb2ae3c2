"""Read WARC archives in parallel splits, verifying record boundaries by following the record chain.

A payload may contain bytes that look like a valid record, so a task that starts mid-file cannot identify a
boundary on its own. However, every real record after the first is the successor of another real record. Tasks
list all candidate records with their successors, pointer jumping finds those reachable from the start of the
file, and only those are read.
"""

import math
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from pagetrail.llm.files import open_file
from pagetrail.llm.warc_records import (
    BLANK_LINE,
    GZIP_MAGIC,
    PLAIN_MAGIC,
    WarcRecord,
    payload_digest,
    read_record_at,
)
from pagetrail.session import shuffle_partitions
from pagetrail.sources.scratch import ScratchTable, materialise

SPLIT_BYTES = 8 * 2**20
_SPLITS_PER_TASK = 16
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    skip_damage: bool = False,
) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files at ``path``.

    Each row has the file ``path`` and the record's ``offset``, ``record_type``, ``record_id``, ``target_uri`` and
    ``headers`` keyed by lowercase name. ``payload`` is the content block without any HTTP header, and
    ``payload_digest`` is computed from it. Compressed files must have one gzip member per record.

    A corrupt or truncated record raises an error with its path and offset; with ``skip_damage`` the rest of that
    file is skipped instead. Empty files and directories yield no records.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    files = ScratchTable(
        listing.where("length > 0").selectExpr("path", "length AS size"),
        largest=F.max("size"),
        total=F.sum("size"),
    )
    target_tasks = (files.metrics["total"] or 0) // (_SPLITS_PER_TASK * split_bytes)
    num_tasks = min(
        max(spark.sparkContext.defaultParallelism, target_tasks),
        shuffle_partitions(spark),
    )
    splits = files.rows.withColumn(
        "offset", explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    )
    candidates = splits.repartition(num_tasks).mapInArrow(
        partial(_find_candidates, split_bytes=split_bytes),
        "path string, size bigint, offset bigint, jump bigint",
    )
    max_chain_length = math.ceil((files.metrics["largest"] or 0) / split_bytes)
    cross_split_pointers = candidates.where(
        f"jump DIV {split_bytes} > offset DIV {split_bytes} AND jump < size"
    )
    entries = _find_reachable_entries(
        files.rows, materialise(cross_split_pointers), max_chain_length
    )
    read_partition = partial(
        _read_splits, split_bytes=split_bytes, skip_damage=skip_damage
    )
    return entries.repartition(num_tasks).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_candidates(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate record offset with ``jump``, the offset where its chain exits the split or breaks."""
    for path, size, start in _places(batches):
        compressed = path.endswith(".gz")
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        successors = {}
        with open_file(path) as stream:
            stream.seek(start)
            for match in re.finditer(
                re.escape(magic), stream.read(split_bytes + len(magic) - 1)
            ):
                record = read_record_at(
                    stream, start + match.start(), size, compressed, with_block=False
                )
                if record is not None:
                    successors[start + match.start()] = record.successor
        if successors:
            offsets = np.array(list(successors))
            count = len(successors)
            jumps = _resolve_chain_ends(offsets, np.array(list(successors.values())))
            yield pa.record_batch(
                {
                    "path": [path] * count,
                    "size": [size] * count,
                    "offset": offsets,
                    "jump": jumps,
                }
            )


def _resolve_chain_ends(offsets: np.ndarray, jumps: np.ndarray) -> np.ndarray:
    """Apply pointer jumping within a split until no pointer targets any of ``offsets``."""
    while True:
        targets = np.searchsorted(offsets, jumps).clip(max=len(offsets) - 1)
        has_next = offsets[targets] == jumps
        if not has_next.any():
            return jumps
        jumps = np.where(has_next, jumps[targets], jumps)


def _find_reachable_entries(
    files: DataFrame, candidates: DataFrame, max_chain_length: int
) -> DataFrame:
    """Use pointer jumping across splits to find where the chain from the start of a file enters each split.

    After ``n`` iterations the first ``2^n`` entry offsets of every file are known, and each pointer spans as many.
    """
    join_keys = ["path", "size", "offset"]
    reachable = files.withColumn("offset", lit(0).cast("long"))
    candidate_entries = reachable.union(
        candidates.select("path", "size", "jump")
    ).distinct()
    pointers = candidates.join(candidate_entries, join_keys, "left_semi")
    for _ in range(max(max_chain_length - 1, 0).bit_length()):
        pointers = materialise(pointers)
        reachable = materialise(
            reachable.union(
                reachable.join(pointers, join_keys).select("path", "size", "jump")
            )
        )
        next_pointers = pointers.toDF("path", "size", "jump", "further")
        pointers = pointers.join(next_pointers, ["path", "size", "jump"]).selectExpr(
            *join_keys, "further AS jump"
        )
    return reachable


def _read_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int, skip_damage: bool
) -> Iterator[pa.RecordBatch]:
    """Read the records that start in each split, beginning at its verified entry offset."""
    for path, size, offset in _places(batches):
        end = min(size, (offset // split_bytes + 1) * split_bytes)
        rows = []
        with open_file(path) as stream:
            while offset < end and (
                record := read_record_at(stream, offset, size, path.endswith(".gz"))
            ):
                rows.append(_row(path, offset, record))
                offset = record.successor
        if offset < end and not skip_damage:
            raise ValueError(f"{path} has no whole WARC record at byte {offset}")
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _row(path: str, offset: int, record: WarcRecord) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = record.block.partition(BLANK_LINE)[2] if is_http else record.block
    fields = [
        headers.get(name) for name in ("warc-type", "warc-record-id", "warc-target-uri")
    ]
    return dict(
        zip(
            _RECORD_SCHEMA.names,
            [
                path,
                offset,
                *fields,
                list(headers.items()),
                payload,
                payload_digest(payload),
            ],
        )
    )


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int]]:
    for batch in batches:
        yield from zip(
            *(batch[name].to_pylist() for name in ("path", "size", "offset"))
        )

"""Batched shuffle for records that are too small and numerous to shuffle as individual Spark rows."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

from pagetrail.llm.arrays import run_start_mask

PAYLOAD_SCHEMA = "bucket bigint, parcel binary"
# Above this bucket count, each payload from a map task would contain only a few records.
MAX_DIRECT_BUCKETS = 2048


class Exchange:
    """Partitions records into numbered buckets, with one compressed payload per map task and bucket.

    When the bucket count is very high, records are first shuffled by bucket range and then rebucketed. This keeps
    payloads large at the cost of a second shuffle.
    """

    def __init__(
        self, total: int, bucket_size: int, max_direct_buckets: int = MAX_DIRECT_BUCKETS
    ):
        self.buckets = max(1, math.ceil(total / bucket_size))
        self._range_width = (
            1 if self.buckets <= max_direct_buckets else math.isqrt(self.buckets)
        )

    def pack(self, records: pa.Table, keys: np.ndarray) -> pa.Table:
        """Assign each record a ``bucket`` (key modulo bucket count) and serialize into ``PAYLOAD_SCHEMA`` rows."""
        bucket_ids = (keys % self.buckets).astype(np.int64)
        return _parcels(
            records.append_column("bucket", pa.array(bucket_ids)),
            bucket_ids // self._range_width,
        )

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Group payloads by bucket. Use :func:`deserialize_payloads` to read the records of each group."""
        if self._range_width > 1:
            # Salt by source partition id, which is stable across task retries, unlike the payload bytes.
            salted = parcels.withColumn(
                "lane", spark_partition_id() % self._range_width
            )
            parcels = salted.groupBy("bucket", "lane").applyInArrow(
                _rebucket_payloads, PAYLOAD_SCHEMA
            )
        return parcels.groupBy("bucket")


def deserialize_payloads(parcels: pa.Table) -> pa.Table:
    """Deserialize one or more payloads into a table with one chunk per payload, preserving record order."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = [
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
        for payload in parcels["parcel"]
    ]
    return pa.concat_tables(tables)


def _rebucket_payloads(parcels: pa.Table) -> pa.Table:
    records = deserialize_payloads(parcels)
    return _parcels(records, records["bucket"].to_numpy())


def _parcels(records: pa.Table, bucket_ids: np.ndarray) -> pa.Table:
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    records = records.take(order)
    bucket_ids = bucket_ids[order]
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    payloads = []
    for start, stop in zip(bucket_starts, [*bucket_starts[1:], len(order)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write_table(records[start:stop])
        payloads.append(sink.getvalue().to_pybytes())
    return pa.table(
        {"bucket": bucket_ids[bucket_starts], "parcel": pa.array(payloads, pa.binary())}
    )

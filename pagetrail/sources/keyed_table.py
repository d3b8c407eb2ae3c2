"""Upserts and running totals on plain Parquet, for tables updated incrementally in batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, when

from pagetrail.session import shuffle_partitions
from pagetrail.sources.bucketed import read_bucketed, write_bucketed
from pagetrail.sources.filesystem import create_marker, list_matching
from pagetrail.sources.tables import empty_dataframe

_CHANGES = "_CHANGES"
# Commit marker prefix for a base snapshot, followed by the bucket count.
_WHOLE = "_WHOLE_"


class KeyedTable:
    """A single-writer, merge-on-read table with one row per non-null key, upserted in numbered batches.

    Each batch writes only its own rows to ``batch=<number>`` and commits by creating a marker file, so partial
    writes are invisible and replayed batches are skipped. The first batch is the base snapshot. It is bucketed
    and sorted by key, so readers merge in later batches without shuffling it. Every ``compact_every`` batches
    the table is compacted into a new base snapshot, which bounds the number of directories a reader scans.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.compact_every = compact_every

    def next_batch(self) -> int:
        """Return the id after the last committed batch, or 0 if there is none."""
        return max(self._live_batches(), default=-1) + 1

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``matching``."""
        live_batches = self._live_batches()
        return (
            self._current(live_batches, matching)
            if live_batches
            else empty_dataframe(self.spark, self.schema)
        )

    def apply(self, batch_id: int, df: DataFrame) -> None:
        """Write and commit a batch unless it was already applied. ``df`` must have one row per key."""
        live_batches = self._live_batches()
        batch_dir = self._folder(batch_id)
        if live_batches and batch_id <= max(live_batches):
            return
        if 0 < len(live_batches) < self.compact_every:
            df.write.mode("overwrite").parquet(batch_dir)
            create_marker(self.spark, f"{batch_dir}/{_CHANGES}")
            return
        if live_batches:
            num_buckets = _get_bucket_count(live_batches)
            snapshot = self._current(
                live_batches, pending=df.withColumn("batch", lit(batch_id))
            )
        else:
            num_buckets = shuffle_partitions(self.spark)
            snapshot = df.repartition(num_buckets, *self.key)
        write_bucketed(snapshot, batch_dir, self.key, num_buckets)
        create_marker(self.spark, f"{batch_dir}/{_WHOLE}{num_buckets}")

    def superseded_folders(self) -> list[str]:
        """List batch directories that new readers no longer scan. The table owner may delete them at any time."""
        live_batches = self._live_batches()
        return [
            self._folder(batch_id)
            for batch_id in self._markers()
            if batch_id not in live_batches
        ]

    def _folded(self, name: str) -> Column:
        """Aggregate a column across a key's change batches by taking the latest value."""
        return max_by(name, "batch")

    def _updated(self, name: str) -> Column:
        """Merge a column from the base row and the ``change`` struct. Either side may be missing."""
        return when(isnull("change"), col(name)).otherwise(col("change")[name])

    def _current(
        self,
        live_batches: dict[int, str],
        matching: DataFrame | None = None,
        pending: DataFrame | None = None,
    ) -> DataFrame:
        (base_id, *change_ids), num_buckets = live_batches, _get_bucket_count(
            live_batches
        )
        base = read_bucketed(
            self.spark, self._folder(base_id), self.schema, self.key, num_buckets
        )
        changes = pending
        columns = base.columns
        value_columns = [name for name in base.columns if name not in self.key]
        if change_ids:
            reader = self.spark.read.schema(f"{self.schema}, batch bigint").option(
                "basePath", self.path
            )
            changes = reader.parquet(*map(self._folder, change_ids))
            changes = changes if pending is None else changes.unionByName(pending)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if matching is None:
                return df
            return df.join(
                matching.select(self.key).repartition(num_buckets, *self.key),
                self.key,
                "left_semi",
            )

        if changes is None:
            return filter_by_keys(base).select(columns)
        by_key = changes.repartition(num_buckets, *self.key).groupBy(self.key)
        net_changes = by_key.agg(
            struct(*[self._folded(name).alias(name) for name in value_columns]).alias(
                "change"
            )
        )
        # Filter after aggregating, or Spark pushes the semi-join below the repartition and shuffles the changes twice.
        merged = filter_by_keys(base).join(
            filter_by_keys(net_changes), self.key, "full"
        )
        return merged.withColumns(
            {name: self._updated(name) for name in value_columns}
        ).select(columns)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _markers(self) -> dict[int, str]:
        marker_paths = list_matching(
            self.spark, self.path, f"batch=*/{{{_CHANGES},{_WHOLE}*}}"
        )
        pairs = (path.removeprefix("batch=").split("/") for path in marker_paths)
        return dict(sorted((int(batch_id), marker) for batch_id, marker in pairs))

    def _live_batches(self) -> dict[int, str]:
        """Return commit markers by batch id for the latest base snapshot and all later batches."""
        markers = self._markers()
        base_id = max(
            (batch_id for batch_id, marker in markers.items() if marker != _CHANGES),
            default=0,
        )
        return {
            batch_id: marker
            for batch_id, marker in markers.items()
            if batch_id >= base_id
        }


class TotalsTable(KeyedTable):
    """A keyed table of running totals. Batches write increments without reading the table; readers sum them.

    All non-key columns are summed, except those listed in ``greatest``, which keep their maximum value.
    """

    def __init__(self, *table, greatest: Sequence[str] = (), **options):
        super().__init__(*table, **options)
        self.greatest = greatest

    def _folded(self, name: str) -> Column:
        return F.max(name) if name in self.greatest else F.sum(name)

    def _updated(self, name: str) -> Column:
        base, change = col(name), col("change")[name]
        return (
            F.greatest(base, change)
            if name in self.greatest
            else coalesce(base + change, base, change)
        )


def _get_bucket_count(live_batches: dict[int, str]) -> int:
    return int(live_batches[min(live_batches)].removeprefix(_WHOLE))

"""Embed texts using a lookup table of token vectors."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, base64, col, concat_ws, expr, isnull, size

from pagetrail.functions.text import digest, split_token_lines, to_token_line, tokenize
from pagetrail.functions.vectors import (
    scalar_projections,
    iter_slices,
    to_lists,
    to_matrix,
)
from pagetrail.operators.joins import HotKeys, join_lookup
from pagetrail.operators.layout import repartition_small_input
from pagetrail.operators.learning.reduction import release_memory, sum_vectors
from pagetrail.sources.scratch import materialise

VECTORS_SCHEMA = "token string, occurrences bigint, vector array<float>"
MAX_BROADCAST_BYTES = 128 * 2**20
# A broadcast up to this size is cheaper than the Spark jobs needed for a join.
_CHEAP_BROADCAST_BYTES = 8 * 2**20
# Budget for joined vectors, in bytes per corpus token. This keeps them much smaller than the text itself.
_JOINED_BYTES_PER_TOKEN = 2
_TOKENS_PER_STEP = 2**10


def min_broadcast_occurrences(
    table: DataFrame, dimensions: int, broadcast_bytes: int, tail_share: float = 0
) -> int:
    """Return the minimum ``occurrences`` threshold at which token vectors fit in a broadcast, or 0 if all fit.

    Unless the broadcast is cheap, also exclude the rarest tokens, up to ``tail_share`` of all occurrences.
    """
    aggregates = expr(f"sum(octet_length(token) + {4 * dimensions})"), expr(
        "coalesce(sum(double(occurrences)), 0)"
    )
    buckets = sorted(
        table.groupBy(expr("length(bin(occurrences)) AS bits"))
        .agg(*aggregates)
        .collect(),
        reverse=True,
    )
    used_bytes = 0
    occurrences = [count for *_, count in buckets]
    for index, (bits, bucket_bytes, _) in enumerate(buckets):
        used_bytes += bucket_bytes
        is_tail = sum(occurrences[index:]) < tail_share * sum(occurrences)
        if used_bytes > broadcast_bytes or (
            is_tail and used_bytes > _CHEAP_BROADCAST_BYTES
        ):
            return 2**bits
    return 0


class TokenVectors:
    """A stored table of ``token``, ``occurrences`` and ``vector``.

    The most frequent tokens, up to ``broadcast_bytes``, are broadcast and looked up without a shuffle. They make
    up most of any text and would be hot keys in a join. All remaining tokens are joined; the result does not
    depend on the threshold. A long tail that accounts for little of the text is joined even if it would fit, so
    that the data collected to the driver does not keep growing with the vocabulary.
    """

    def __init__(
        self,
        table: DataFrame,
        dimensions: int,
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.table = table
        self.dimensions = dimensions
        self.broadcast_bytes = broadcast_bytes

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TokenVectors":
        """Load vectors written by an earlier run."""
        table = spark.read.schema(VECTORS_SCHEMA).parquet(path)
        first_row = table.select(size("vector")).first()
        return cls(table, first_row[0] if first_row else 1)

    def of_words(self, phrases: Sequence[str]) -> np.ndarray:
        """Return the mean token vector of each word or phrase in a short list. Unknown tokens count as zero vectors."""
        phrases_df = self.table.sparkSession.createDataFrame(
            pa.table({"text": pa.array(phrases, pa.string())})
        )
        token_lists = [
            tokens for (tokens,) in phrases_df.select(tokenize("text")).collect()
        ]
        is_requested = col("token").isin(
            [token for tokens in token_lists for token in tokens]
        )
        vector_by_token = dict(
            self.table.filter(is_requested).select("token", "vector").collect()
        )
        zeros = np.zeros(self.dimensions)
        means = [
            np.mean(
                [vector_by_token.get(token, zeros) for token in tokens] or [zeros],
                axis=0,
            )
            for tokens in token_lists
        ]
        return np.reshape(means, (len(phrases), self.dimensions))

    def along(self, prototypes: np.ndarray) -> "TokenVectors":
        """Project every vector onto ``prototypes``. Fewer dimensions are cheaper to broadcast and sum."""
        table = self.table.withColumn(
            "vector", scalar_projections("vector", prototypes)
        )
        return TokenVectors(table, len(prototypes), self.broadcast_bytes)

    def with_sum(self, texts: DataFrame) -> DataFrame:
        """Add ``vector``, the sum of the token vectors of ``text``. Unknown tokens count as zero vectors.

        Only texts containing a non-broadcast token are joined, and the join key is built from those tokens alone.
        """
        return self._summed(texts)

    def with_mean(self, texts: DataFrame) -> DataFrame:
        """Add ``token_count`` and ``vector``, the mean over all tokens of ``text`` (zeros if there are none)."""
        summed_df = self._summed(texts, "token_count")
        return summed_df.withColumn(
            "vector", expr("transform(vector, x -> x / greatest(token_count, 1))")
        )

    def _summed(self, texts: DataFrame, *fields: str) -> DataFrame:
        """Add the ``vector`` sum over both common and rare tokens, plus extra ``fields`` from :meth:`_split_sum`."""

        def with_fields(df: DataFrame, sums: Column) -> DataFrame:
            return df.withColumns({name: sums[name] for name in ("vector", *fields)})

        texts = repartition_small_input(texts)
        if self._rare_below == 0:
            return with_fields(texts, self._split_sum())
        partial_sums = with_fields(
            materialise(texts.withColumn("sum", self._split_sum())), col("sum")
        )
        has_rare = size("sum.rare") > 0
        keyed_df = partial_sums.filter(has_rare).withColumn(
            "text_key", base64(digest(concat_ws(" ", "sum.rare")))
        )
        joined_df = join_lookup(
            keyed_df.drop("sum"),
            self._rare_sums(keyed_df.select("text_key", "sum.rare")),
            "text_key",
            "left",
        )
        total_vector = expr(
            "coalesce(zip_with(vector, rare_sum, (common, rare) -> common + rare), vector)"
        )
        common_only_df = partial_sums.filter(~has_rare).drop("sum")
        return common_only_df.unionByName(
            joined_df.withColumn("vector", total_vector).drop("text_key", "rare_sum")
        )

    @cached_property
    def _rare_below(self) -> int:
        """The minimum occurrence count for a token to be broadcast, or 0 if all tokens are."""
        tail_share = _JOINED_BYTES_PER_TOKEN / (4 * self.dimensions)
        return min_broadcast_occurrences(
            self.table, self.dimensions, self.broadcast_bytes, tail_share
        )

    @cached_property
    def _common(self) -> Broadcast:
        common = (
            self.table.filter(f"occurrences >= {self._rare_below}")
            .select("token", "vector")
            .toArrow()
        )
        lookup = common["token"].combine_chunks(), to_matrix(
            common["vector"], self.dimensions
        )
        return self.table.sparkSession.sparkContext.broadcast(lookup)

    def _rare_sums(self, token_lists: DataFrame) -> DataFrame:
        """Sum the ``rare`` token vectors per ``text_key`` into ``rare_sum``, omitting keys with no known token."""
        vectors = self.table.filter(f"occurrences < {self._rare_below}").select(
            "token", "vector"
        )
        hot_keys = HotKeys(token_lists.selectExpr("explode(rare) AS token"), "token")
        rare_vectors = join_lookup(
            token_lists.distinct().selectExpr("text_key", "explode(rare) AS token"),
            vectors,
            "token",
            hot=hot_keys,
        )
        return materialise(sum_vectors(rare_vectors, "text_key", self.dimensions)).toDF(
            "text_key", "rare_sum"
        )

    def _split_sum(self) -> Column:
        """Return a struct of a text's common-token ``vector`` sum, ``rare`` tokens and total ``token_count``.

        ``rare`` is empty when the whole table is broadcast.
        """
        common = self._common
        dimensions = self.dimensions
        has_rare = self._rare_below > 0

        @arrow_udf("vector array<double>, rare array<string>, token_count bigint")
        def sum_tokens(lines: pa.Array, is_null: pa.Array) -> pa.Array:
            vocabulary, vectors = common.value
            release_memory()
            token_lists = split_token_lines(lines)
            vocab_indices = pc.index_in(token_lists.flatten(), vocabulary)
            row_indices = pc.list_parent_indices(token_lists).to_numpy()
            is_common = vocab_indices.is_valid().to_numpy(zero_copy_only=False)
            vocab_indices = vocab_indices.drop_null().to_numpy()
            common_rows = row_indices[is_common]
            sums = np.zeros((len(token_lists), dimensions))
            for chunk in iter_slices(len(vocab_indices), _TOKENS_PER_STEP):
                starts = np.flatnonzero(np.diff(common_rows[chunk], prepend=-1))
                sums[common_rows[chunk][starts]] += np.add.reduceat(
                    vectors[vocab_indices[chunk]].astype(np.float64), starts
                )
            is_rare = ~is_common & has_rare
            offsets = np.searchsorted(
                row_indices[is_rare], np.arange(len(token_lists) + 1)
            ).astype(np.int32)
            rare_tokens = pa.ListArray.from_arrays(
                offsets, token_lists.flatten().filter(is_rare)
            )
            counts = pc.if_else(
                is_null,
                None,
                pc.list_value_length(token_lists).fill_null(0).cast(pa.int64()),
            )
            return pa.StructArray.from_arrays(
                [to_lists(sums), rare_tokens, counts], ["vector", "rare", "token_count"]
            )

        return sum_tokens(to_token_line("text"), isnull("text"))

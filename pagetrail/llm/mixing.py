"""Mix sources to target weights using hash-based sampling.

Every document has a deterministic sampling hash (``draw``). Each source is repeated for as many full epochs as its
target allows, and documents whose hash is below a threshold get one more copy. Thresholds come from histograms of
word counts by source and hash bucket. Only the boundary bucket is refined, so documents are never sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pagetrail.operators.joins import HotKeys, join_lookup
from pagetrail.sources.scratch import ScratchTable, materialise

DRAW_BITS = 60
BUCKET_BITS = 12

# Maps a source name to its weight. It is applied to one row per source, so it may use a window function.
WeightFunction = Callable[[Column], Column]


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a weight function that looks up sources by name. Unlisted sources get weight 0."""
    return lambda source: coalesce(
        *(when(source.eqNullSafe(name), w) for name, w in weights.items()), lit(0)
    )


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``cycle`` round-robin to sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        rank = row_number().over(Window.orderBy(source.asc_nulls_last()))
        return get(lit(list(cycle)), (rank - 1) % len(cycle))

    return get_weight


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


class SourceMix:
    """A sampling plan that assigns a copy count to each document, given its ``doc_id``, ``text`` and ``source``.

    One mix is planned for each of ``budgets``, given as fractions of the total word count, and each mix contains
    all smaller ones. A budget is split across sources by weight. A target is capped at ``max_epochs`` times its
    source's size, and the excess is redistributed to the other sources by weight. A source's sampled word count is
    within about half a document of its target.

    Null is treated as a regular source, and a null text has no words. A source with no words or no positive weight
    has target 0. Rows with the same id (including null) and size get the same copy count. The mix is deterministic
    for the same rows and ``seed``, regardless of partitioning. Empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: WeightFunction,
        budgets: Sequence[float] = (1.0,),
        max_epochs: int = 3,
        seed: int = 0,
    ):
        if not budgets or min(budgets) < 0 or max_epochs < 1:
            raise ValueError(
                "a mix needs budgets that are not negative, and at least one epoch"
            )
        self._docs = docs
        self._seed = seed
        self._budgets = list(dict.fromkeys(map(float, budgets)))
        self._measured = materialise(self._measure("doc_id", "source"))
        self._hot = HotKeys(self._measured, "source_key")
        targets = materialise(
            _compute_source_targets(self._measured, weights, self._budgets, max_epochs)
        )
        self._plan = materialise(
            targets.join(self._thresholds(targets), ["source_key", "budget"], "left")
        )

    def report(self, budget: float | None = None) -> DataFrame:
        """Return each document's ``size``, source size and ``target``, sampled words (``taken``) and ``copies``."""
        return self._with_copies(self._measured, budget).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )

    def documents(self, budget: float | None = None) -> DataFrame:
        """Return the mixed dataset: each input row, with all its columns, repeated by its copy count."""
        with_copies = self._with_copies(self._measure(struct("*").alias("row")), budget)
        return with_copies.select(
            "row", explode(array_repeat(lit(0), "copies"))
        ).select("row.*")

    def _measure(self, *columns: Column | str) -> DataFrame:
        doc_stats = self._docs.select(
            *columns,
            coalesce(concat(lit("="), "source"), lit("")).alias("source_key"),
            word_count(col("text")).alias("size"),
            xxhash64(lit(self._seed), "doc_id").alias("draw"),
        )
        return doc_stats.withColumn(
            "draw", shiftrightunsigned(xxhash64("draw", "size"), 64 - DRAW_BITS)
        )

    def _thresholds(self, targets: DataFrame) -> DataFrame:
        """Narrow each ``low`` to ``high`` range to the hash at which the cumulative word count reaches ``wanted``."""
        keys = ["source_key", "budget"]
        boundaries = targets.filter("wanted > 0").selectExpr(
            *keys, "wanted", "0L AS low", f"{2**DRAW_BITS}L AS high"
        )
        preceding_buckets = (
            Window.partitionBy(*keys)
            .orderBy("bucket")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
            in_range = join_lookup(
                self._measured, boundaries, "source_key", hot=self._hot
            ).filter("draw BETWEEN low AND high")
            histogram = in_range.groupBy(
                *keys, "wanted", shiftright("draw", shift).alias("bucket")
            ).agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            remaining = col("wanted") - coalesce(
                F.sum("words").over(preceding_buckets), lit(0)
            )
            boundary = (
                histogram.withColumn("wanted", remaining)
                .filter("wanted > 0 AND wanted <= words")
                .drop("bucket")
            )
            narrowed = ScratchTable(
                boundary, unsettled=count_if(col("low") < col("high"))
            )
            boundaries = narrowed.rows
            if not narrowed.metrics["unsettled"]:
                break
        return boundaries.selectExpr(
            *keys, "if(2 * wanted >= words, low + 1, low) AS threshold"
        )

    def _with_copies(self, doc_stats: DataFrame, budget: float | None) -> DataFrame:
        budget = self._budgets[0] if budget is None else budget
        if budget not in self._budgets:
            raise ValueError(
                f"the mix was planned for the budgets {self._budgets}, not for {budget}"
            )
        with_plan = join_lookup(
            doc_stats,
            self._plan.filter(col("budget") == budget),
            "source_key",
            hot=self._hot,
        )
        return with_plan.withColumn(
            "copies", expr("int(epochs) + if(draw < threshold, 1, 0)")
        )


def _compute_source_targets(
    doc_stats: DataFrame, weights: WeightFunction, budgets: list[float], max_epochs: int
) -> DataFrame:
    """Compute the ``target`` per source and budget, split into full ``epochs`` and remaining words (``wanted``)."""
    sizes = doc_stats.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    weight = greatest(weights(col("source")).cast("double"), lit(0.0))
    sources = sizes.select("source_key", "source_size", weight.alias("weight"))
    cap = max_epochs * col("source_size")
    # Water-filling: sources reach their caps in this order. For each source, `level` is the words per unit of weight
    # if only the preceding sources are capped. It rises while they really are capped and falls afterwards, so the
    # maximum is the correct level.
    budget_window = Window.partitionBy("budget")
    fill_window = budget_window.orderBy(try_divide(cap, "weight"), "source_key")
    capped_words = F.sum(when(col("weight") > 0, cap)).over(
        fill_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    reverse_window = budget_window.orderBy(
        desc(try_divide(cap, "weight")), desc("source_key")
    )
    budget_words = col("budget") * F.sum("source_size").over(budget_window)
    level = try_divide(
        budget_words - coalesce(capped_words, lit(0)),
        F.sum("weight").over(reverse_window),
    )
    levels = sources.withColumn("budget", explode(lit(budgets))).withColumn(
        "level", level
    )
    allocation = coalesce(col("weight") * F.max("level").over(budget_window), lit(0.0))
    return (
        levels.select(
            "source_key",
            "budget",
            "source_size",
            least(allocation, cap).alias("target"),
        )
        .withColumn("epochs", floor(col("target") / greatest("source_size", lit(1))))
        .withColumn("wanted", expr("bigint(round(target)) - epochs * source_size"))
    )

"""Page topics: the standard topic list and helpers for joining (``id``, ``topic``) labels to DataFrames."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from pagetrail.operators.joins import join_lookup
from pagetrail.sources.scratch import materialise

# The standard topic words, in tie-breaking order.
STANDARD_TOPICS = (
    "sports",
    "history",
    "science",
    "technology",
    "art",
    "geography",
    "literature",
    "music",
    "philosophy",
    "politics",
    "biology",
    "physics",
    "mathematics",
    "economics",
    "psychology",
    "engineering",
    "medicine",
    "astronomy",
    "education",
    "architecture",
)
UNKNOWN_TOPIC = "unknown"
MAX_TOPICS = 1_000
LABELS_PER_PASS = 256


def collect_topics(topics: DataFrame) -> list[str]:
    """Collect the ``topic`` values to the driver, ordered by ``list_order``."""
    rows = topics.orderBy("list_order").limit(MAX_TOPICS + 1).collect()
    if len(rows) > MAX_TOPICS:
        raise ValueError(f"a topic list may hold at most {MAX_TOPICS} words")
    return [row.topic for row in rows]


def iter_label_batches(classes: DataFrame, batch_size: int) -> Iterator[list[list]]:
    """Yield batches of up to ``batch_size`` rows, as lists of columns, from a table with one row per ``label``.

    Batching supports any number of classes, while a model with few classes needs only one pass over its input.
    """
    remaining = classes
    while rows := remaining.orderBy("label").limit(batch_size).collect():
        yield [list(column) for column in zip(*rows)]
        if len(rows) < batch_size:
            return
        remaining = materialise(remaining.filter(col("label") > rows[-1].label))


def with_label(
    df: DataFrame,
    labels: DataFrame,
    page_column: str = "id",
    name: str = "label",
    default: str | None = None,
    may_be_hot: bool = True,
) -> DataFrame:
    """Look up each page's ``topic`` in ``labels`` (one row per ``id``) and append it as the last column.

    If ``df`` is already aggregated by page, pass ``may_be_hot=False`` to skip hot key detection.
    """
    topics = labels.select(col("id").alias(page_column), col("topic").alias(name))
    labelled = (
        join_lookup(df, topics, page_column, "left")
        if may_be_hot
        else df.join(topics, page_column, "left")
    )
    return labelled.select(*df.columns, coalesce(name, lit(default)).alias(name))

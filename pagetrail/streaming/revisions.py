"""Streaming jobs that process raw article revisions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagetrail.operators.cleaning import clean_revisions
from pagetrail.operators.labels import STANDARD_TOPICS
from pagetrail.operators.learning.token_vectors import TokenVectors
from pagetrail.operators.learning.topics import TopicModel
from pagetrail.operators.revisions import (
    VERSION_SCHEMA,
    latest_versions,
    get_newer_versions,
)
from pagetrail.operators.vocabulary import word_counts
from pagetrail.sources.keyed_table import KeyedTable, TotalsTable
from pagetrail.sources.scratch import materialise
from pagetrail.streaming import launch


@dataclass(frozen=True)
class CurrentWordCounts:
    """Maintains word counts over the latest version of every revised article."""

    spark: SparkSession
    output: str

    def start(
        self, revisions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query that updates the stored counts."""
        return launch.start_foreach_batch(
            clean_revisions(revisions), self._apply, self.output, interval
        )

    def result(self) -> DataFrame:
        """Return the current counts, excluding words that no longer occur."""
        return self._counts.read().filter("word_count > 0")

    @property
    def _counts(self) -> TotalsTable:
        return TotalsTable(
            self.spark,
            f"{self.output}/counts",
            "word string, word_count bigint",
            ["word"],
        )

    def _apply(self, revisions: DataFrame, batch_id: int) -> None:
        versions_table = KeyedTable(
            self.spark, f"{self.output}/versions", VERSION_SCHEMA, ["id"]
        )
        incoming = latest_versions(revisions)
        changes = materialise(
            get_newer_versions(incoming, versions_table.read(matching=incoming))
        )
        signed_texts = changes.selectExpr(
            "stack(2, if(deleted, NULL, text), 1, if(replaces.deleted, NULL, replaces.text), -1) AS (text, sign)"
        )
        # Write the counts first: until the versions are committed, a replay recomputes the same changes.
        self._counts.apply(
            batch_id, word_counts(signed_texts, weight="sign").filter("word_count != 0")
        )
        versions_table.apply(batch_id, changes.drop("replaces"))


@dataclass(frozen=True)
class RevisionTopics:
    """Assigns a topic to every edit using the word vectors stored at ``word_vectors``."""

    spark: SparkSession
    output: str
    word_vectors: str
    topics: Sequence[str] = STANDARD_TOPICS

    def start(
        self, revisions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume scoring, skipping deletions and deduplicating by ``revision_id``."""
        edits = (
            clean_revisions(revisions)
            .filter("NOT deleted")
            .dropDuplicates(["revision_id"])
        )
        score_batch = partial(
            self._score,
            TopicModel(TokenVectors.load(self.spark, self.word_vectors), self.topics),
        )
        return launch.start_foreach_batch(edits, score_batch, self.output, interval)

    def result(self) -> DataFrame:
        """Return the revisions scored so far."""
        schema = "revision_id bigint, id string, topic string"
        return launch.read_appended(self.spark, f"{self.output}/topics", schema)

    def _score(self, model: TopicModel, edits: DataFrame, batch_id: int) -> None:
        scored = model.assign(edits).select("revision_id", "id", "topic")
        launch.append_batch(scored, f"{self.output}/topics", batch_id)

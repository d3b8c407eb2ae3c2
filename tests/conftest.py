"""Shared fixtures for the Spark session and test datasets."""

import pytest
from pyspark.sql import DataFrameWriter

from pagetrail.operators.joins import HOT_KEY_ROWS_SETTING
from pagetrail.operators.learning.skipgram import learn_word_vectors
from pagetrail.operators.learning.token_vectors import TokenVectors
from pagetrail.session import build_session, temporary_settings
from tests.corpus import themed_articles
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_scalable_plan, frame, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a large UTC offset to expose date logic that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    return build_session("tests", "local[*]", settings)


@pytest.fixture
def salted(spark, monkeypatch):
    """Force salted joins on small tables by disabling broadcasts and lowering the hot key threshold.

    Also assert that every Parquet write during the test has a scalable query plan.
    """
    original_write = DataFrameWriter.parquet

    def checked_write(writer: DataFrameWriter, path: str) -> None:
        assert_scalable_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS_SETTING: "3"}
    ):
        yield


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    """Run a test once per join strategy."""
    if request.param == "salted":
        request.getfixturevalue("salted")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        spark, generate_edge_case_tables(), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    tables = {
        name: rows if name == "topics" else []
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(spark, tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def corpus(spark):
    """Return articles with known themes, with columns ``id``, ``text`` and ``theme``."""
    return frame(spark, themed_articles(), "id string, text string, theme string")


@pytest.fixture(scope="session")
def corpus_words_path(corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "words")
    learn_word_vectors(corpus, path)
    return path


@pytest.fixture(scope="session")
def corpus_words(spark, corpus_words_path):
    """Load the saved word vectors trained on the corpus."""
    return TokenVectors.load(spark, corpus_words_path)

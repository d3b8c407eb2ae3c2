"""The stages of the corpus pipeline, with their production settings.

Each stage takes a Spark session, the previous stage's output and the directory of the corpus tables. All but the
last return rows from their input with every column unchanged. Empty input produces empty output.
"""

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from pagetrail.llm.decontamination import drop_contaminated
from pagetrail.llm.jaccard_join import drop_near_duplicates
from pagetrail.llm.language_id import fit_language_model, filter_by_language_score
from pagetrail.llm.mixing import SourceMix, cyclic_weights
from pagetrail.llm.tables import load
from pagetrail.llm.token_files import read_token_files, write_token_files
from pagetrail.sources.scratch import materialise, new_scratch_path, scratch_scope
from pagetrail.sources.tables import write_table

MIN_LANGUAGE_SCORE = 0.35
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language model training so that accuracy can be measured."""
    return expr("crc32(string(doc_id)) % 4 <=> 2")


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language learned from the documents' own labels.

    If there are no labels, every text that contains a letter is kept.
    """
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(~is_held_out())), MIN_LANGUAGE_SCORE
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of near-duplicates. Texts without words never match."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Documents keep their original ids."""
    return SourceMix(docs, cyclic_weights(SOURCE_WEIGHTS)).documents()


def encode_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files, then read them back to return each row's token offset, token count and checksum.

    Files go to scratch space by default. The tokenizer is loaded from the directory in the ``TOKENIZER_DIR``
    environment variable. A null text produces only the end token, and duplicate rows are all written.
    """
    folder = folder or new_scratch_path(spark, "tokens")
    write_token_files(
        docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), END_ID
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Apply named stages to the ``documents`` table, storing each result as Parquet for the next to read.

    Each stage's scratch files are deleted when it finishes, except the last stage's, which are the pipeline output.
    """
    docs = load(spark, data_dir, "documents")
    for name, stage in stages[:-1]:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, data_dir), path, "error")
    return materialise(stages[-1][1](spark, docs, data_dir))

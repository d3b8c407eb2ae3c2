"""Command-line interface: ``python -m pagetrail <job> ...``, or the same arguments with ``spark-submit``."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pagetrail.operators.learning.skipgram import SkipGramConfig
from pagetrail.plans import bronze, gold, medallion, merges, models, silver
from pagetrail.queries.catalogue import all_queries
from pagetrail.session import build_session
from pagetrail.sources.scratch import scratch_scope
from pagetrail.sources.tables import SAVE_MODES, write_table
from pagetrail.streaming import commands


def _parse_partition_count(text: str) -> int | None:
    return None if text == "auto" else int(text)


def _parse_skip_gram_settings(text: str) -> SkipGramConfig:
    field_types = {
        field.name: field.type for field in dataclasses.fields(SkipGramConfig)
    }
    pairs = [setting.split("=") for setting in text.split(",")]
    if any(name not in field_types for name, _ in pairs):
        raise argparse.ArgumentTypeError(f"the settings are {', '.join(field_types)}")
    return SkipGramConfig(**{name: field_types[name](value) for name, value in pairs})


_PATH_HELP = {
    "source": "folder or table to read",
    "clickstream": "silver click table",
    "articles": "silver article table",
    "labels": "table of editors' labels",
    "word_vectors": "stored word vectors",
    "cells": "gold table of topic crossings",
    "changes": "table with a batch of changes",
    "folder": "folder in which files land",
    "data_dir": "folder of the standard tables",
    "target": "table to write",
    "quarantine": "table to write rejected rows to",
    "output": "folder for the job's tables and progress",
}

# argparse options for each job parameter. Defaults come from the job's signature.
_ARGUMENTS = {
    **{name: {"help": text} for name, text in _PATH_HELP.items()},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "partitions": {
        "type": _parse_partition_count,
        "help": "partitions of a bronze table; 'auto' for one per file split",
    },
    "delimiter": {
        "type": lambda text: text.replace("\\t", "\t"),
        "help": "field separator",
    },
    "mode": {"choices": SAVE_MODES, "help": "what to do if the table exists"},
    "header": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether each file starts with a header",
    },
    "columns_from_header": {
        "action": "store_true",
        "help": "take column names and order from the header",
    },
    "extra_members": {"nargs": "+", "help": "further JSON members to keep in bronze"},
    "k": {"type": int, "help": "length of each list"},
    "topics": {"nargs": "+", "help": "topic words; the earlier wins a tie"},
    "settings": {
        "type": _parse_skip_gram_settings,
        "help": "word vector settings, e.g. 'dimensions=50,seed=1'",
    },
    "log_scale": {
        "action": "store_true",
        "help": "give ln(1 + clicks) in place of clicks",
    },
    "fraction": {"type": float, "help": "share of the pages to draw"},
    "seed": {"type": int, "help": "seed of the draw"},
    "resume": {
        "action": "store_true",
        "help": "keep the tables that earlier attempts finished",
    },
    "files_per_batch": {"type": int, "help": "most files to take into one batch"},
    "interval": {"help": "keep running and look for files this often, e.g. '1 minute'"},
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run one of the ready-made queries over a folder of the standard tables."""
    result_df = all_queries()[name](spark, data_dir)
    return result_df if target is None else write_table(result_df, target, "error")


JOBS: dict[str, Callable[..., DataFrame]] = {
    "ingest-clickstream": bronze.ingest_clickstream,
    "offer-delivery": bronze.offer_delivery,
    "ingest-articles": bronze.ingest_articles,
    "clean-clickstream": silver.clean_clickstream,
    "clean-articles": silver.clean_articles,
    "split-clickstream": silver.split_clickstream,
    "quarantine-article-lines": silver.quarantine_article_lines,
    "quarantine-article-files": silver.quarantine_article_files,
    "sample-pages": silver.sample_pages,
    "most-frequent-pages": gold.most_frequent_pages,
    "long-tail-curve": gold.long_tail_curve,
    "article-length-by-topic": gold.article_length_by_topic,
    "topic-crossings": gold.topic_crossings,
    "topic-matrix": gold.topic_matrix,
    "word-count": gold.word_count,
    "health-check": medallion.check_health,
    "run-medallion": medallion.run_medallion,
    "train-word-vectors": models.train_word_vectors,
    "assign-topics": models.assign_topics,
    "classify-topics": models.classify_topics,
    "merge-click-feed": merges.merge_click_feed,
    "merge-article-revisions": merges.merge_article_revisions,
    "stream-click-files": commands.stream_click_files,
    "stream-article-files": commands.stream_article_files,
    "stream-frequent-pages": commands.stream_frequent_pages,
    "stream-daily-page-clicks": commands.stream_daily_page_clicks,
    "stream-weekly-topic-clicks": commands.stream_weekly_topic_clicks,
    "stream-word-counts": commands.stream_word_counts,
    "stream-revision-topics": commands.stream_revision_topics,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(
        prog="pagetrail", description="Clickstream and article analytics."
    )
    parser.add_argument("--master", help="Spark master; spark-submit sets its own")
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to preview",
    )
    parser.add_argument(
        "--whole-values",
        action="store_true",
        help="do not shorten values in the preview",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for command, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(command, help=summary, description=summary)
        for name, parameter in inspect.signature(job).parameters.items():
            if name not in _ARGUMENTS:
                continue
            if parameter.default is parameter.empty:
                subparser.add_argument(name, **_ARGUMENTS[name])
            else:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    **_ARGUMENTS[name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and preview its result."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pagetrail").setLevel(logging.INFO)
    spark = build_session(f"pagetrail {arguments['job']}", arguments["master"])
    with scratch_scope(spark):
        result_df = JOBS[arguments["job"]](
            spark, **{name: arguments[name] for name in arguments if name in _ARGUMENTS}
        )
        if arguments["show"] > 0:
            result_df.show(arguments["show"], truncate=not arguments["whole_values"])

"""Readers for raw input: delimited click files and JSON Lines article files.

The parsing readers accept ``spark.read`` or ``spark.readStream``, so batch and streaming loads share parsing logic.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    from_csv,
    inline,
    monotonically_increasing_id,
)
from pyspark.sql.streaming import DataStreamReader

from pagetrail.functions.json_lines import parse_object
from pagetrail.functions.text import is_blank
from pagetrail.sources import schemas
from pagetrail.sources.scratch import materialise

Reader = DataFrameReader | DataStreamReader


def read_click_files(
    reader: Reader,
    folder: str,
    delimiter: str = "\t",
    header: bool = True,
    schema: str | None = schemas.CLICKS_SCHEMA,
) -> DataFrame:
    """Read delimited files as string columns, without trimming or casting.

    With ``header``, only the first line of each file is skipped. See :func:`parse_click_lines` for the parsing
    rules. Pass ``schema=None`` to take column names from the header, for files with a different layout.
    """
    if schema is None and not header:
        raise ValueError("files without a header line need a schema")
    lines = reader.text(folder, recursiveFileLookup=True)
    if schema is None:
        schema = reader.csv(
            folder, sep=delimiter, header=True, escape='"'
        ).schema.toDDL()
    if header:
        first_split_hash = expr(
            "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path), 0) AS file"
        )
        lines = lines.select("value", first_split_hash).mapInArrow(
            _skip_header_lines, "value string"
        )
    return parse_click_lines(lines.toDF("line"), delimiter, schema)


def parse_click_lines(
    lines: DataFrame, delimiter: str = "\t", schema: str = schemas.CLICKS_SCHEMA
) -> DataFrame:
    """Parse each ``line`` into a row, skipping lines that are empty or contain only spaces and tabs.

    Empty and missing fields become null, and extra fields are dropped.
    """
    # Use the quote as the escape character to preserve backslashes in titles.
    fields = from_csv("line", schema, {"sep": delimiter, "escape": '"'})
    # The generator blocks predicate pushdown, so downstream filters cannot cause a line to be parsed again.
    return lines.filter(~is_blank("line")).select(inline(array(fields)))


def _skip_header_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop header lines. Lines arrive in order, split by split, so a new non-zero ``file`` hash marks a header."""
    previous_hash = 0
    for batch in filter(len, batches):
        hashes = batch["file"].to_numpy()
        yield batch.select(["value"]).filter(
            (hashes == 0) | (hashes == np.append(previous_hash, hashes[:-1]))
        )
        previous_hash = hashes[-1]


def with_parsed_article(
    lines: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse ``line`` into an ``article`` struct of id, text and title, or null if it is not a single JSON object."""
    article = parse_object("line", (*schemas.ARTICLE_COLUMNS, *extra_fields))
    # The generator blocks predicate pushdown, so downstream filters cannot cause a line to be parsed again.
    return lines.withColumn("article", explode(array(article)))


def read_article_files(
    reader: Reader, folder: str, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Read JSON Lines files into ``id``, ``text``, ``title`` and ``corrupt_record`` columns.

    Blank lines are skipped. Fields listed in ``extra_fields`` are kept as strings; any others are ignored.
    A malformed line yields nulls and is preserved verbatim in ``corrupt_record``, without affecting other rows.
    """
    lines = (
        reader.text(folder, recursiveFileLookup=True)
        .toDF("line")
        .filter(~is_blank("line"))
    )
    parsed = with_parsed_article(lines, extra_fields)
    return parsed.selectExpr(
        "article.*", "if(article IS NULL, line, NULL) AS corrupt_record"
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``line`` of the text files in ``folder``, with its ``file_name`` and 1-based ``line_no``.

    Large files are read as parallel splits. The first pass counts the lines in each split, so the second
    can number them without sorting a file or moving it to a single partition.
    """
    lines = spark.read.text(folder, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("line"),
    )
    splits = lines.groupBy("file_name", "split").agg(
        F.max("row").alias("last_row"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = materialise(
        splits.select(
            "file_name", "split", (last_line_no - col("last_row")).alias("offset")
        )
    )
    return lines.join(offsets, ["file_name", "split"]).selectExpr(
        "file_name", "row + offset AS line_no", "line"
    )

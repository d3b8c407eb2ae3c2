"""Binary files that tasks write and read themselves, in any store that Arrow can reach."""

import io
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pagetrail.sources.filesystem import exists, qualify_path
from pagetrail.sources.tables import write_table

INDEX_FOLDER = "_index"
_BUFFER_BYTES = 2**20

# Writes the batches of a partition to a stream, and yields rows that describe what it wrote.
PartWriter = Callable[[Iterator[pa.RecordBatch], BinaryIO], Iterator[pa.RecordBatch]]


def part_path(folder: str, part: int, suffix: str) -> str:
    return f"{folder}/part-{part:06d}{suffix}"


def write_parts(
    rows: DataFrame, folder: str, suffix: str, write: PartWriter, index_schema: str
) -> DataFrame:
    """Write a file for each partition into a new folder, and return its index: what ``write`` yields, by ``part``.

    A file gets its name only when it is whole, and a repeated task puts the same rows under the same name. The
    index is a Parquet table in the folder; once that is committed, so are all files.
    """
    if exists(rows.sparkSession, folder):
        raise FileExistsError(
            f"{folder} exists; binary files are only written to a new folder"
        )
    folder = qualify_path(rows.sparkSession, folder)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        with _open_atomic_writer(part_path(folder, part, suffix)) as stream:
            for entries in write(
                (batch for source in ([first], batches) for batch in source), stream
            ):
                yield entries.add_column(
                    0, "part", pa.array([part] * len(entries), pa.int32())
                )

    return write_table(
        rows.mapInArrow(write_part, f"part int, {index_schema}"),
        f"{folder}/{INDEX_FOLDER}",
        "error",
    )


def open_file(path: str) -> BinaryIO:
    """Open the file at a qualified path for reading at any offset."""
    file_system, name = _resolve_arrow_filesystem(path)
    return io.BufferedReader(file_system.open_input_file(name), _BUFFER_BYTES)


@contextmanager
def _open_atomic_writer(path: str) -> Iterator[BinaryIO]:
    file_system, name = _resolve_arrow_filesystem(path)
    folder = name.rpartition("/")[0]
    file_system.create_dir(folder)
    # Readers skip names that start with an underscore, and so whatever a lost executor leaves behind.
    unfinished = f"{folder}/_unfinished-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        unfinished, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(unfinished, name)


def _resolve_arrow_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )

"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    escaped_folder = "".join(
        "\\" + char if char in "*?[]{}" else char for char in folder
    )
    file_system, glob_path = resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = [
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or []
    ]
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never see a partial write."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, True).close()


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if the paths are equal or nested, since writing the target would corrupt the source."""
    source_prefix, target_prefix = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"output {target} overlaps input {source}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()

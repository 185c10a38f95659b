"""Helpers for inspecting paths, creating marker files and copying files through Spark's Hadoop FileSystem API."""

import string
from urllib.parse import quote

from pyspark.sql import SparkSession

_SPARK_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    "__magic",
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of files that match a glob pattern, excluding folders."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in fs.globStatus(hadoop_path) or []
        if status.isFile()
    ]


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new path, which may be on a different file system."""
    copy_args = *_get_fs_and_path(spark, source), *_get_fs_and_path(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, False, spark._jsc.hadoopConfiguration()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute URI in the format of Spark's ``_metadata.file_path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.makeQualified(hadoop_path)
        .toUri()
        .toString()
        .replace(":///", ":/", 1)
        .rstrip("/")
    )


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the path as an ASCII URI, resolving Hadoop mount points if the path exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    resolved = (
        fs.resolvePath(hadoop_path)
        if fs.exists(hadoop_path)
        else fs.makeQualified(hadoop_path)
    )
    return quote(resolved.toUri().toString(), safe=string.punctuation).rstrip("/")


def require_no_overlap(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise ``ValueError`` if overwriting the output path would delete one of the inputs."""
    output_prefix = qualify_path(spark, output) + "/"
    for path in inputs:
        if (qualify_path(spark, path) + "/").startswith(output_prefix):
            raise ValueError(f"Writing to {output} would replace the input {path}.")


def require_replaceable(spark: SparkSession, output: str, *partition_by: str) -> None:
    """Raise ``FileExistsError`` if the output path contains anything but Spark part files, partitions and markers."""
    allowed_prefixes = (*_SPARK_OUTPUT_PREFIXES, *(f"{name}=" for name in partition_by))
    unexpected = [
        name
        for name in list_child_names(spark, output)
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"{output} is not an earlier output: it holds {unexpected[0]}."
        )

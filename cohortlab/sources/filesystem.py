"""Path operations on any file system supported by the session's Hadoop configuration."""

import itertools
import posixpath
import re
import uuid
from collections.abc import Mapping
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_OUTPUT_ENTRY_GLOB = "{part-*,*=*,_*,.spark-staging-*,.*.crc}"


class PathError(ValueError):
    """Raised when a job's input or output paths are invalid."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a percent-encoded URI with scheme and authority."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString().rstrip("/")


def validate_paths(
    spark: SparkSession, inputs: Mapping[str, str], outputs: Mapping[str, str]
) -> None:
    """Raise if a path is unset, an input is missing, or an output would overwrite an input or another output."""
    paths = {**inputs, **outputs}
    for name, path in paths.items():
        if not path:
            raise PathError(f"no path given for {name}")
    for name, path in inputs.items():
        if not exists(spark, path):
            raise PathError(f"{name} does not exist: {path}")
    uris = {name: f"{to_absolute_uri(spark, path)}/" for name, path in paths.items()}
    for output, other in itertools.product(outputs, paths):
        if output != other and uris[other].startswith(uris[output]):
            raise PathError(f"writing {output} would replace {other}")


def validate_overwrite_target(spark: SparkSession, directory: str) -> None:
    """Raise if ``directory`` contains anything other than Spark output, since an overwrite deletes its contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if fs.exists(hadoop_path):
        spark_output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(
            _OUTPUT_ENTRY_GLOB
        )
        if len(fs.listStatus(hadoop_path, spark_output_filter)) < len(
            fs.listStatus(hadoop_path)
        ):
            raise PathError(f"{directory} holds something other than an earlier output")


def create_empty_directory(spark: SparkSession, directory: str) -> None:
    """Create a directory for custom-named files. Raise if it is not empty, since stale files would remain."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext():
        raise PathError(f"{directory} is not empty")
    fs.mkdirs(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers interpret paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under ``directory`` that match ``pattern``, relative to that directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(directory)}/{pattern}")
    depth = pattern.count("/") + 1
    matches = fs.globStatus(hadoop_path) or []
    return [
        "/".join(match.getPath().toString().split("/")[-depth:]) for match in matches
    ]


def list_children(
    spark: SparkSession, directory: str, pattern: str
) -> tuple[list[str], list[str]]:
    """Return the file names and subdirectory names directly under ``directory`` that match ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    files, subdirs = [], []
    for status in fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    ):
        (files if status.isFile() else subdirs).append(status.getPath().getName())
    return files, subdirs


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Return a file's URI, or the URIs of the files directly under a directory, excluding markers and checksums."""
    uri = to_absolute_uri(spark, path)
    return (
        [f"{uri}/{quote(name)}" for name in list_children(spark, path, "[^._]*")[0]]
        if is_directory(spark, path)
        else [uri]
    )


def create_temp_directory(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. Raise if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def delete_directory(spark: SparkSession, directory: str) -> None:
    """Delete a directory recursively. Callers must only pass directories they created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within its file system, overwriting any existing file at ``target``."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if not fs.rename(source_path, target_path):
        # HDFS only supports overwriting on rename through the newer FileContext API.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            source_path, target_path, options
        )


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy ``source`` to ``target`` via a temporary file, so an interruption never leaves a truncated target."""
    if is_directory(spark, target):
        raise IsADirectoryError(target)
    temp_path = posixpath.join(
        posixpath.dirname(target), f"_unfinished-{uuid.uuid4().hex}"
    )
    delete_source = False
    hadoop_conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, temp_path),
        delete_source,
        hadoop_conf,
    )
    rename(spark, temp_path, target)


def resolve_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for ``uri``.

    Tasks access specific files through PyArrow because Spark's readers skip some file names and its
    writers generate their own.
    """
    return FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))

"""Read and write folders with one expression TSV file per sample: a header, then rows of gene key and count."""

import itertools
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    explode,
    forall,
    from_csv,
    lit,
    octet_length,
    regexp_count,
    replace,
    sequence,
    spark_partition_id,
    split,
    url_decode,
    when,
)

from cohortlab.functions.parsing import GENE_FILE_SUFFIX
from cohortlab.functions.spooling import map_in_small_batches
from cohortlab.operators.skew import find_hot_keys
from cohortlab.sources import filesystem
from cohortlab.sources.delimited import (
    UNQUOTED_TSV,
    is_skipped_by_scans,
    read_lines_by_name,
    tab_separated,
)
from cohortlab.sources.filesystem import resolve_arrow_filesystem
from cohortlab.sources.tables import create_local_dataframe
from cohortlab.workspace import materialize_table, create_work_directory

LINES_PER_TASK = 1 << 21

# Standard gene file header. Other headers are also skipped on read, but Spark logs each mismatch.
_HEADER = b"gene_id\tnormalized_count\n"
_LINE_SCHEMA = "gene_id string, normalized_count double"
_MAX_NAME_BYTES = 255
_MAX_PATH_BYTES = 4095
_COPY_BYTES = 8 << 20
_WRITTEN_SCHEMA = "file string, part bigint"
_WHOLE = -1
# The CSV parser allocates a new buffer per file, and the default size is far larger than a gene file.
_PARSER_BUFFER = 4096
# With the default open cost of 4 MB, Spark starts a task for every 32 files, however small they are.
_OPEN_COST = {"spark.sql.files.openCostInBytes": "16k"}


def _create_small_file_session(spark: SparkSession) -> SparkSession:
    """Clone ``spark`` with a low open cost so that scans pack files by size. The caller's session is not modified."""
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | _OPEN_COST
    ).items() - session.conf.getAll.items():
        # A reused session also lists static configs supplied after startup, which Spark refuses to set.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    return session


def read_expression_folder(
    spark: SparkSession, folder: str, suffix: str = GENE_FILE_SUFFIX
) -> DataFrame:
    """Read the data lines of the folder's gene files as ``file``, ``gene_key`` and ``normalized_count``.

    Gene files are the direct children whose name ends in ``suffix``. They are read in a single scan, in
    which Spark packs many small files into one task and splits large files.
    """
    pattern = f"*{filesystem.escape_glob(suffix)}"
    # Spark's file scans skip names starting with a dot or underscore, fail on colons, and treat a subfolder
    # with an equals sign in its name as a partition. Each workaround is applied only when needed.
    special_files, special_folders = filesystem.list_children(
        spark, folder, "{[._]*,*[:=]*}"
    )
    skipped_files = [
        name
        for name in special_files
        if name.endswith(suffix) and is_skipped_by_scans(name)
    ]
    recursive = any("=" in name for name in special_folders)

    reader = _create_small_file_session(spark).read.schema(_LINE_SCHEMA)
    reader = reader.options(header=True, inputBufferSize=_PARSER_BUFFER, **UNQUOTED_TSV)
    lines = reader.csv(
        filesystem.escape_glob(folder),
        pathGlobFilter=pattern,
        recursiveFileLookup=recursive,
    )
    encoded = col("_metadata.file_name")
    if recursive:
        depth = urlsplit(filesystem.to_absolute_uri(spark, folder)).path.count("/") + 1
        lines = lines.where(
            col("_metadata.file_path").rlike(
                rf"\A[^:]+:(?://[^/]*+)?+(?:/[^/]+){{{depth}}}\z"
            )
        )
    if skipped_files:
        lines = lines.where(~encoded.contains(":"))
    name = when(
        encoded.contains("%"), url_decode(replace(encoded, lit("+"), lit("%2B")))
    ).otherwise(encoded)
    lines = lines.select(name.alias("file"), "gene_id", "normalized_count")
    # A union inherits the session of its first DataFrame, so everything after the scan runs in the caller's session.
    lines = create_local_dataframe(spark, [], lines.schema.toDDL()).unionByName(lines)
    if skipped_files:
        lines = lines.unionByName(_read_named_files(spark, folder, skipped_files))
    return lines.withColumnRenamed("gene_id", "gene_key")


def _publish(uri: str, name: str, blocks: Iterable[bytes]) -> None:
    """Write a temporary file and move it into place, so that task retries leave no partial or duplicate output."""
    fs, root = resolve_arrow_filesystem(uri)
    temp_path = f"{root}/_unfinished-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for block in blocks:
            stream.write(block)
    if "/" in name:
        fs.create_dir(f"{root}/{posixpath.dirname(name)}")
    fs.move(temp_path, f"{root}/{name}")


def _stream_file_bytes(uri: str, names: Iterable[str]) -> Iterator[bytes]:
    fs, root = resolve_arrow_filesystem(uri)
    for name in names:
        with fs.open_input_file(f"{root}/{name}") as stream:
            yield from iter(lambda: stream.read(_COPY_BYTES), b"")


def write_expression_folder(
    expression_raw: DataFrame, folder: str, lines_per_task: int = LINES_PER_TASK
) -> int:
    """Write one file per ``file`` value into a new or empty ``folder`` and return the number of files written.

    A ``/`` creates a subfolder, and values that are not valid paths inside the folder are skipped. Lines are
    formatted and concatenated before the shuffle, so the task that writes a file only appends blocks of text.
    Files with more than ``lines_per_task`` lines are written in parts by multiple tasks and then concatenated.
    """
    spark = expression_raw.sparkSession
    filesystem.create_empty_directory(spark, folder)
    staging_dir = create_work_directory(spark, "parts")
    uri, staging_uri = (
        filesystem.to_absolute_uri(spark, path) for path in (folder, staging_dir)
    )
    hot_keys = find_hot_keys(expression_raw, "file", lines_per_task)

    def write_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        name, part = (value.as_py() for value in key)
        blocks = ("".join(batch["text"].to_pylist()).encode() for batch in batches)
        if part == _WHOLE:
            _publish(uri, name, itertools.chain([_HEADER], blocks))
        else:
            _publish(staging_uri, f"{hot_keys.index(name)}-{part}", blocks)
        yield pa.record_batch({"file": [name], "part": [part]})

    def merge_parts(parts: pa.Table) -> pa.Table:
        name = parts["file"][0].as_py()
        names = (
            f"{hot_keys.index(name)}-{part}"
            for part in sorted(parts["part"].to_pylist())
        )
        _publish(
            uri,
            name,
            itertools.chain([_HEADER], _stream_file_bytes(staging_uri, names)),
        )
        return parts[:1]

    line = concat(
        tab_separated(expression_raw, "gene_key", "normalized_count"), lit("\n")
    )
    # A plain literal part would be constant-folded out of the join keys, sending all rows of a hot key to one partition.
    conflicts = _find_path_conflicts(expression_raw).withColumn(
        "part", explode(lit([_WHOLE]))
    )
    hot_conflicts = (
        [row.file for row in conflicts.where(col("file").isin(hot_keys)).collect()]
        if hot_keys
        else []
    )
    lines = expression_raw.where(~col("file").isin(hot_conflicts)).select(
        "file", line.alias("line")
    )
    written = (
        map_in_small_batches(lines, _concat_lines, "file string, text string")
        .where(_is_safe_relative_path(col("file"), _MAX_PATH_BYTES - len(uri) - 1))
        .withColumn(
            "part",
            when(col("file").isin(hot_keys), spark_partition_id()).otherwise(_WHOLE),
        )
        .join(conflicts.hint("merge"), ["file", "part"], "left_anti")
        .groupBy("file", "part")
        .applyInArrow(write_group, _WRITTEN_SCHEMA)
    )
    if hot_keys:
        written = materialize_table(written)
        is_whole_file = col("part") == _WHOLE
        merged = (
            written.where(~is_whole_file)
            .groupBy("file")
            .applyInArrow(merge_parts, _WRITTEN_SCHEMA)
        )
        written = written.where(is_whole_file).unionByName(merged)
    num_files = written.count()
    filesystem.delete_directory(spark, staging_dir)
    return num_files


def _concat_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each run of consecutive lines from the same file into one block of text."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        lines = pa.ListArray.from_arrays(
            pa.array(np.r_[0, runs.run_ends], pa.int32()), batch["line"]
        )
        yield pa.record_batch({"file": runs.values, "text": pc.binary_join(lines, "")})


def _is_safe_relative_path(name: Column, max_bytes: int) -> Column:
    def is_valid_segment(segment: Column) -> Column:
        return ~segment.isin("", ".", "..") & (octet_length(segment) <= _MAX_NAME_BYTES)

    return (
        forall(split(name, "/"), is_valid_segment)
        & ~name.contains("\0")
        & (octet_length(name) <= max_bytes)
    )


def _find_path_conflicts(expression_raw: DataFrame) -> DataFrame:
    """Return the file names with an ancestor directory that collides with another file name."""
    names = expression_raw.select("file").distinct()
    depths = sequence(lit(1), regexp_count("file", lit("/")))
    nested = names.where(col("file").contains("/")).withColumn("depth", explode(depths))
    folder = call_function("substring_index", col("file"), lit("/"), col("depth"))
    return nested.join(
        names.toDF("folder"), folder == col("folder"), "left_semi"
    ).select("file")


def _read_named_files(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    uri = filesystem.to_absolute_uri(spark, folder)
    lines = read_lines_by_name(
        spark, {name: f"{uri}/{quote(name)}" for name in names}, skip=1
    )
    fields = from_csv("value", _LINE_SCHEMA, UNQUOTED_TSV)
    return lines.select("file", fields.alias("fields")).select("file", "fields.*")

"""Read and write folders of UTF-8 text files. Readers accept LF, CR and CRLF line endings; writers use LF."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.errors import KeyloomError, OutputExists
from keyloom.files import HadoopFileSystemClient
from keyloom.operators.ordering import number_presorted_rows
from keyloom.session import read_with_conf
from keyloom.sizing import get_shuffle_partitions

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Spark pads part numbers to five digits, so file names sort in partition order only up to this many files.
MAX_ORDERED_FILES = 100_000
# The low 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
ROWS_PER_PARTITION = 1 << 33


def read_lines(spark: SparkSession, path: str, fixed_splits: bool = False) -> DataFrame:
    """Read every line under ``path`` as ``file``, ``block`` and ``line``; ``block`` is the file split's start offset.

    Spark sizes file splits by the number of cores currently available. With ``fixed_splits``, every evaluation of the
    result uses the same splits and partitions, even if executors are added or removed in between.
    """
    conf = (
        {"spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism}
        if fixed_splits
        else {}
    )
    lines = read_with_conf(
        spark, conf, lambda reader: reader.text(path, recursiveFileLookup=True)
    )
    return lines.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def list_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file`` path (as in :func:`read_lines`) and ``size`` of every non-empty file under ``path``."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files_df.selectExpr("_metadata.file_path AS file", "length AS size").filter(
        "size > 0"
    )


def read_positioned_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file``, ``line`` and a ``position`` sort key that orders lines by file name, then by line order."""
    position = F.struct("file", "block", F.monotonically_increasing_id().alias("row"))
    return read_lines(spark, path).select("file", "line", position.alias("position"))


def read_numbered_lines(
    spark: SparkSession, path: str, per_file: bool = False
) -> DataFrame:
    """Return ``file``, ``line`` and a 1-based ``line_no``, numbered across all files in name order or per file."""
    split_cols, group_cols = (
        (["block"], ["file"]) if per_file else (["file", "block"], [])
    )
    lines = read_lines(spark, path, fixed_splits=True)
    return number_presorted_rows(lines, "line_no", split_cols, group_cols).select(
        "file", "line", "line_no"
    )


def extract_part_number(file_path: Column) -> Column:
    """Extract the part number from the path of a file written by this module."""
    return F.regexp_extract(file_path, r"/part-([0-9]+)[^/]*\z", 1).cast("int")


def require_new_folder(spark: SparkSession, folder: str) -> None:
    if HadoopFileSystemClient(spark, folder).exists(folder):
        raise OutputExists(f"the output folder {folder} already exists")


def write_lines(df: DataFrame, line: Column, folder: str) -> None:
    """Write ``line`` for every row, one file per partition, to a folder that must not already exist."""
    require_new_folder(df.sparkSession, folder)
    # Readers strip a byte order mark at the start of a file, so add a second one if the first line begins with one.
    lines = df.select(line.alias("line"), F.monotonically_increasing_id().alias("row"))
    needs_extra_bom = (F.col("row") % ROWS_PER_PARTITION == 0) & F.col(
        "line"
    ).startswith(BYTE_ORDER_MARK)
    escaped_line = F.when(
        needs_extra_bom, F.concat(F.lit(BYTE_ORDER_MARK), "line")
    ).otherwise(F.col("line"))
    lines.select(escaped_line).write.text(folder)


def write_sorted_parts(
    df: DataFrame, line: Column, folder: str, key: str, num_files: int | None = None
) -> None:
    """Write part files that are each sorted by ``key``.

    If ``num_files`` is set, rows are hash partitioned into exactly that many files, so a key's file depends only on
    the key and ``num_files``. Otherwise the existing partitioning is kept.
    """
    if num_files:
        # Partitioning by the key itself could be merged with an earlier shuffle, whose partitions Spark may coalesce.
        df = df.repartition(num_files, F.xxhash64(key))
    write_lines(df.sortWithinPartitions(key), line, folder)
    if num_files and num_files > 1:
        fs = HadoopFileSystemClient(df.sparkSession, folder)
        written_parts = {
            int(name.split("-")[1])
            for name in fs.names(folder)
            if name.startswith("part-")
        }
        for missing_part in set(range(num_files)) - written_parts:
            fs.write_text(f"{folder}/part-{missing_part:05d}-empty.txt", "")


def write_globally_sorted(
    df: DataFrame,
    line: Column,
    folder: str,
    order_by: Sequence[str],
    max_files: int | None = None,
) -> None:
    """Write at most ``max_files`` files whose rows are globally sorted when read in file name order."""
    if max_files and max_files > MAX_ORDERED_FILES:
        raise KeyloomError(
            f"the names of more than {MAX_ORDERED_FILES} files would not sort in their order"
        )
    num_partitions = max_files or get_shuffle_partitions(df.sparkSession)
    if max_files or num_partitions > MAX_ORDERED_FILES:
        df = df.repartitionByRange(
            min(num_partitions, MAX_ORDERED_FILES), *order_by
        ).sortWithinPartitions(*order_by)
    else:
        df = df.orderBy(*order_by)
    write_lines(df, line, folder)

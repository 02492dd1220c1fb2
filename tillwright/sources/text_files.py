"""Read text files of any size in parallel while tracking the position of each line."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.operators.numbering import index_in_partition
from tillwright.operators.skew import lookup_join, get_shuffle_partitions

# Sort columns for the output of ``read_lines``: by file name, then by position within the file.
READ_ORDER_COLUMNS = ["archivo", "split_start", "row_in_task"]

# Spark pads part file numbers to five digits, so file names only sort correctly up to this many files.
_MAX_ORDERED_FILES = 100_000


def list_unread_files(
    spark: SparkSession, path: str, processed_df: DataFrame
) -> list[str]:
    """List the files under ``path`` that are not in ``processed_df.archivo``, with glob characters escaped."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    unread_df = files_df.selectExpr("path", "_metadata.file_path AS archivo").join(
        processed_df, "archivo", "left_anti"
    )
    return [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row["path"]) for row in unread_df.collect()
    ]


def read_lines(
    spark: SparkSession, paths: list[str], archived: bool = False
) -> DataFrame:
    """Read each line into ``texto``, with its position in ``READ_ORDER_COLUMNS``.

    Any standard line ending is accepted. In ``archived`` files, as written by ``write_lines``, the only line
    separator is LF and each line is prefixed with its ``origin``.
    """
    line = F.col("value")
    origin, text = (
        (F.get(F.split(line, "\t", 2), index) for index in (0, 1))
        if archived
        else (F.lit(""), line)
    )
    return spark.read.text(
        paths, lineSep="\n" if archived else None, recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("archivo"),
        F.col("_metadata.file_block_start").alias("split_start"),
        index_in_partition().alias("row_in_task"),
        origin.alias("origin"),
        F.coalesce(text, line).alias("texto"),
    )


def add_line_numbers(lines: DataFrame, among: DataFrame) -> DataFrame:
    """Replace the position columns of ``lines`` with ``linea``, the 1-based line number within the file.

    Archived lines get their original file and line number instead. ``among`` holds all lines that were read.
    It must be materialized, because Spark may split the files differently on another read.
    """
    preceding_splits = (
        Window.partitionBy("archivo")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum("size").over(preceding_splits), F.lit(0)) - F.col("first")
    offsets_df = (
        among.groupBy("archivo", "split_start")
        .agg(F.count("*").alias("size"), F.min("row_in_task").alias("first"))
        .select("archivo", "split_start", offset.alias("shift"))
    )
    numbered_df = lookup_join(lines, offsets_df, ["archivo", "split_start"]).withColumn(
        "linea", F.expr("row_in_task + shift + 1")
    )
    origin = F.from_json("origin", "archivo string, linea_id bigint")
    location_columns = {
        "archivo": F.coalesce(origin["archivo"], "archivo"),
        "linea": F.coalesce(origin["linea_id"], "linea"),
    }
    return numbered_df.withColumns(location_columns).drop(
        "split_start", "row_in_task", "shift", "origin"
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Archive lines to a new folder, so that reading its files in name order yields ``linea_id`` order.

    Each ``texto`` is prefixed with its ``archivo`` and ``linea_id``, so a rejected line can be traced to its source.
    """
    partition_args = (
        [_MAX_ORDERED_FILES]
        if get_shuffle_partitions(lines.sparkSession) > _MAX_ORDERED_FILES
        else []
    )
    sorted_df = lines.repartitionByRange(
        *partition_args, "linea_id"
    ).sortWithinPartitions("linea_id")
    sorted_df.select(
        F.concat_ws("\t", F.to_json(F.struct("archivo", "linea_id")), "texto")
    ).write.text(path)

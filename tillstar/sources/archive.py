"""Restore a delivery's CSV files from its archive table, which has one row per line."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.sources.files import Files
from tillstar.sources.scratch import new_scratch_path

LINES_PER_PART = 1_000_000

# The original file name is hex-encoded in the partition path so it is safe on any file system.
# Folder names have a length limit, so each level encodes at most NAME_BYTES bytes of the name.
NAME_FOLDER, NAME_BYTES = "delivered_as", 100


def drop_header_lines(archived: DataFrame) -> DataFrame:
    """Drop each archived file's first line, which is always treated as a header."""
    return archived.filter("line_no > 1")


def restore_delivery(archived: DataFrame, part_lines: int = LINES_PER_PART) -> str:
    """Restore a delivery to scratch space with ``write_delivery`` and return the folder."""
    folder = new_scratch_path(archived.sparkSession, "delivery")
    write_delivery(archived, folder, part_lines)
    return folder


def write_delivery(
    archived: DataFrame, folder: str, part_lines: int = LINES_PER_PART
) -> None:
    """Write one CSV file per ``file_name`` to a new folder, each in its own subfolder.

    If the file system supports concatenation, large files are written in parallel parts and merged.
    """
    files = Files(archived.sparkSession, folder)
    name_lengths = archived.select(F.octet_length("file_name").alias("length"))
    (max_name_length,) = name_lengths.orderBy(F.desc("length")).first() or (0,)
    name_chunks = {
        f"{NAME_FOLDER}{i}": F.hex("file_name").substr(
            2 * NAME_BYTES * i + 1, 2 * NAME_BYTES
        )
        for i in range(max(1, math.ceil(max_name_length / NAME_BYTES)))
    }
    part = F.expr(
        f"(line_no - 1) div {part_lines}" if files.can_concatenate(folder) else "0"
    )
    header = F.expr("coalesce(max(if(line_no = 1, raw_line, NULL)), '') AS raw_line")
    (
        drop_header_lines(archived)
        .unionByName(
            archived.groupBy("file_name").agg(F.lit(1).alias("line_no"), header)
        )
        .withColumns({**name_chunks, "part": part})
        .repartition(*name_chunks, "part")
        .sortWithinPartitions(*name_chunks, "part", "line_no")
        .select(*name_chunks, "part", "raw_line")
        .write.partitionBy(*name_chunks, "part")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )
    extra_parts = defaultdict(list)
    for path in files.matching(folder, "*/" * len(name_chunks) + "part=[1-9]*"):
        subfolder, _, part_number = path.rpartition("/part=")
        extra_parts[subfolder].append(int(part_number))
    for subfolder, part_numbers in extra_parts.items():
        part_paths = [
            files.matching(subfolder, f"part={n}/part-*")[0]
            for n in (0, *sorted(part_numbers))
        ]
        files.concatenate(part_paths, f"{subfolder}/part-all.txt")


def original_file_name(path: Column) -> Column:
    """Extract the original file name from the URI of a delivered or restored file."""
    name_chunks = F.regexp_extract_all(path, F.lit(rf"/{NAME_FOLDER}\d+=([0-9A-F]*)"))
    decoded_name = F.unhex(F.array_join(name_chunks, "")).cast("string")
    basename = F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B"))
    return F.when(path.contains(f"/{NAME_FOLDER}0="), decoded_name).otherwise(
        F.url_decode(basename)
    )

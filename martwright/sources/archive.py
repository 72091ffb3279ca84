"""Unpack export files stored as table rows into a landing directory for reloading.

An archive has the columns `file_no`, `export_date`, `source_name`, `file_name` and `file_text`.
Spark can't set output file names, so each export is unpacked into a partition directory named after it:

    <landing>/source_name=orders/shard=0000000000000003/file=10000000000000000042_2024-03-07.csv/part-*.txt
"""

import re
import uuid
from collections.abc import Iterable, Sequence
from itertools import groupby
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, concat, expr, lit, lpad, regexp_extract

from martwright.sources.filesystem import Location

# Added to `file_no` in paths so that lexicographic order matches numeric order for all 64-bit integers.
_FILE_NO_OFFSET = str(10**19)
_FILE_PATH_PATTERN = r"/file=(\d{20})_(\d{4}-\d\d-\d\d)[^/]*/[^/]*$"
# Maximum number of directories that Spark lists on the driver before switching to one task per directory.
_FILES_PER_SHARD = 32
# Match Spark's encoding of partition values in directory names.
_ESCAPED_CHARS_PATTERN = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def unpack_archive(
    archive_df: DataFrame, landing_dir: str, *outer_partition_cols: str
) -> None:
    """Write each archived export to a file. `outer_partition_cols` adds top-level partition directories."""
    padded_file_no = lpad((col("file_no") + _file_no_offset()).cast("string"), 20, "0")
    extension = regexp_extract("file_name", r"\.\w+$", 0)
    file_name = concat(
        padded_file_no, lit("_"), col("export_date").cast("string"), extension
    )
    files_df = archive_df.select(
        *outer_partition_cols, "source_name", file_name.alias("file"), "file_text"
    )
    # Group consecutive files into shard directories. This keeps paths in source order and avoids
    # per-file overhead in both the commit and later listings.
    num_partitions = int(
        archive_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sorted_df = files_df.repartitionByRange(
        num_partitions, "file"
    ).sortWithinPartitions(*outer_partition_cols, "source_name", "file")
    shard = expr(f"lpad(monotonically_increasing_id() div {_FILES_PER_SHARD}, 16, '0')")
    sharded_df = sorted_df.withColumn("shard", shard)
    partition_cols = [*outer_partition_cols, "source_name", "shard", "file"]
    if mounted_path := Location(archive_df.sparkSession, landing_dir).mounted_path():
        _write_to_shared_mount(sharded_df, partition_cols, mounted_path)
    else:
        sharded_df.write.partitionBy(*partition_cols).text(landing_dir)


def file_no(file_path: Column | str = "file_path") -> Column:
    """Extract the original `file_no` from an unpacked file's path."""
    return (
        (
            regexp_extract(file_path, _FILE_PATH_PATTERN, 1).cast("decimal(20, 0)")
            - _file_no_offset()
        )
        .cast("bigint")
        .alias("file_no")
    )


def export_date(file_path: Column | str = "file_path") -> Column:
    """Extract the original `export_date` from an unpacked file's path."""
    return regexp_extract(file_path, _FILE_PATH_PATTERN, 2).cast("date")


def _write_to_shared_mount(
    files_df: DataFrame, partition_cols: Sequence[str], landing_dir: str
) -> None:
    """Write the same output as Spark's text writer directly from tasks to a new directory on a shared mount.

    Without its native library, Hadoop spawns a `chmod` process for each directory, file and checksum on the
    mount, which takes far longer than writing a small export. A retried task writes to the same paths.
    """

    def write_partition(rows: Iterable[Row]) -> None:
        for partition_values, file_rows in groupby(rows, lambda row: row[:-1]):
            escaped_values = [
                re.sub(
                    _ESCAPED_CHARS_PATTERN,
                    lambda match: f"%{ord(match[0]):02X}",
                    value or _HIVE_DEFAULT_PARTITION,
                )
                for value in partition_values
            ]
            partition_dir = Path(
                landing_dir,
                *(
                    f"{name}={value}"
                    for name, value in zip(partition_cols, escaped_values)
                ),
            )
            partition_dir.mkdir(parents=True, exist_ok=True)
            temp_path = partition_dir / f".{uuid.uuid4().hex}.draft"
            with temp_path.open("wb") as stream:
                stream.writelines((row[-1] or b"") + b"\n" for row in file_rows)
            temp_path.replace(partition_dir / "part-00000.txt")

    Path(landing_dir).mkdir(parents=True)
    partition_exprs = [col(name).cast("string") for name in partition_cols]
    files_df.select(*partition_exprs, col("file_text").cast("binary")).foreachPartition(
        write_partition
    )


def _file_no_offset() -> Column:
    return lit(_FILE_NO_OFFSET).cast("decimal(20, 0)")

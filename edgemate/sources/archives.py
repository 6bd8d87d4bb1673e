"""Text files archived as a table with one row per line.

An archive has the columns ``file_name``, ``line_no``, ``line`` and optionally ``folder``. An
empty file is stored as a single row with a null line. An archive with a ``folder`` column
represents a job's working directory, where names starting with ``_`` or ``.`` denote non-data
files. In a flat archive, every file is a data file.

Tasks write each data file directly to its final location, ``file=NAME/part-...``. Large files
are split into further chunks (``file=NAME.1`` and so on), so that no task writes more than
``LINES_PER_FILE`` lines of one file.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from edgemate.functions.lines import escape_bom
from edgemate.plans import files
from edgemate.settings import shuffle_partitions
from edgemate.sources.round_folders import SUCCESS_MARKER

LINES_PER_FILE = 2_000_000


def restore_files(archive: DataFrame, output_dir: str) -> None:
    """Restore an archive's data files and success markers to a new directory."""
    spark = archive.sparkSession
    files.require_absent(spark, output_dir)
    if "folder" not in archive.columns:
        write_data_files(archive, output_dir)
        return
    nested_archive = archive.withColumn("subfolder", expr(_encode_file_name("folder")))
    write_data_files(nested_archive, output_dir, ["subfolder"])
    for partition in files.list_children(spark, output_dir, "subfolder="):
        name = unquote(partition.removeprefix("subfolder="))
        files.publish(spark, f"{output_dir}/{partition}", f"{output_dir}/{name}")
    completed_dirs = (
        nested_archive.filter(col("file_name") == SUCCESS_MARKER)
        .select("subfolder")
        .distinct()
    )
    for (name,) in completed_dirs.collect():
        files.touch(spark, f"{output_dir}/{name}/{SUCCESS_MARKER}")


def write_data_files(
    archive: DataFrame, output_dir: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write an archive's data files to ``output_dir``, partitioned by ``partition_cols``."""
    lines = archive.filter("line IS NOT NULL")
    if "folder" in archive.columns:
        lines = lines.filter("left(file_name, 1) NOT IN ('_', '.')")
    chunk_suffix = f"string(nullif((line_no - 1) DIV {LINES_PER_FILE}, 0))"
    name_expr = f"concat_ws('.', {', '.join(map(_encode_file_name, file_columns(archive)))}, {chunk_suffix})"
    is_first_line = (
        row_number().over(
            Window.partitionBy(*partition_cols, "file").orderBy("line_no")
        )
        == 1
    )
    (
        lines.withColumn("file", expr(name_expr))
        .repartition(shuffle_partitions(archive.sparkSession), *partition_cols, "file")
        .select(
            *partition_cols,
            "file",
            escape_bom(col("line"), is_first_line).alias("line"),
        )
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(*partition_cols, "file")
        .text(output_dir)
    )


def file_columns(archive: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a file in the archive."""
    return [name for name in ("folder", "file_name") if name in archive.columns]


def _encode_file_name(name: str) -> str:
    """Build SQL that URL-encodes a name so it cannot be read as a path, glob or hidden file."""
    escaped = f"replace(url_encode(if({name} = '', ' ', {name})), '*', '%2A')"
    return f"regexp_replace(replace({escaped}, '.', '%2E'), '^_', '%5F')"

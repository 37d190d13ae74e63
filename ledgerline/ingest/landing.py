"""Ingest raw text files into the landing tables used for loading and file validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, zeroifnull

from ledgerline.operators.sequence import preceding_rows_window
from ledgerline.schemas import Table
from ledgerline.sources.scratch import materialize
from ledgerline.sources.tables import has_table, read_table, get_table_path


def land_files(
    spark: SparkSession, source_path: str, data_dir: str, table: Table
) -> None:
    """Append the lines from `source_path`, a path or glob pattern, that are not yet in `table`.

    New lines get ids greater than all existing ones, increasing within each file.
    """
    lines = read_lines(spark, source_path)
    if has_table(spark, data_dir, table):
        existing_lines = read_table(spark, data_dir, table)
        (max_line_id,) = existing_lines.agg(zeroifnull(F.max("line_id"))).first()
        lines = (
            lines.join(existing_lines.groupBy("file_name").count(), "file_name", "left")
            .filter(col("line_no") > zeroifnull("count"))
            .withColumn("line_id", col("line_id") + max_line_id)
        )
    table.conform(lines).write.mode("append").parquet(get_table_path(data_dir, table))


def read_lines(spark: SparkSession, source_path: str) -> DataFrame:
    """Read each `line` with its `file_name`, per-file `line_no` and global `line_id` (1-based).

    A large file is read in blocks by many tasks. Lines are numbered within their block and then
    offset by the line count of the preceding blocks, so no task has to process a whole file.
    """
    block_key = ["file_name", "block_start"]
    raw_lines = spark.read.text(source_path).select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("read_order"),
    )
    raw_lines = materialize(raw_lines, "lines")
    # These windows process only one row per block, as many rows as the scan has tasks.
    windows = {
        "line_no": preceding_rows_window(block_key[:1], block_key[1:]),
        "line_id": preceding_rows_window([], block_key),
    }
    offsets = {
        name: zeroifnull(F.sum("lines").over(window)) + 1 - col("first")
        for name, window in windows.items()
    }
    block_stats = raw_lines.groupBy(*block_key).agg(
        count("*").alias("lines"), F.min("read_order").alias("first")
    )
    line_number_columns = [
        (col("read_order") + col(name)).alias(name) for name in windows
    ]
    return raw_lines.join(block_stats.withColumns(offsets), block_key).select(
        *line_number_columns, "file_name", "line"
    )

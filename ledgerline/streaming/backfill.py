"""Backfill a streaming job by replaying historical data from stored tables."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, unix_date, width_bucket

from ledgerline.operators.frames import union_all
from ledgerline.schemas import DATE, Table
from ledgerline.sources.tables import read_table
from ledgerline.streaming.job import StreamJob


def backfill(job: StreamJob, data_dir: str, num_batches: int) -> None:
    """Replay the job's input tables unchanged in batches, oldest first, running it after each.

    Batches are moved into the landing folder atomically. Rerunning on the same tables after an
    interruption skips batches that have already landed, so no rows are lost or duplicated.
    """
    staging_dir = _stage_batches(job, data_dir, num_batches)
    for batch_number in range(1, num_batches + 1):
        for table in job.inputs:
            staged_path = f"{staging_dir}/{table.name}/delivery={batch_number}"
            landing_path = f"{table.name}/backfill-{batch_number:04d}"
            if job.landing.exists(staged_path) and not job.landing.exists(landing_path):
                job.landing.move(staged_path, landing_path)
        job.catch_up()


def _stage_batches(job: StreamJob, data_dir: str, num_batches: int) -> str:
    """Stage all inputs using the same batch boundaries and return the staging folder's name.

    Each batch is a filtered scan. A single partitioned write would sort and spill the whole input.
    """
    inputs = [(table, read_table(job.spark, data_dir, table)) for table in job.inputs]
    arrivals = union_all(
        df.select(_build_arrival_order_expr(table).alias("arrival"))
        for table, df in inputs
    )
    min_arrival, max_arrival = arrivals.agg(F.min("arrival"), F.max("arrival")).first()
    staging_dir = f"outbox-{uuid.uuid4().hex}"
    for table, df in inputs:
        bucket = width_bucket(
            _build_arrival_order_expr(table),
            lit(min_arrival),
            lit(max_arrival),
            num_batches,
        )
        batch_col = least(bucket, lit(num_batches))
        order_col = col(_get_arrival_column_name(table))
        # Collect one row per batch. Its bounds are pushed down to skip other batches' files.
        for batch_number, low, high in (
            df.groupBy(batch_col).agg(F.min(order_col), F.max(order_col)).collect()
        ):
            batch = df.filter(
                (batch_col == batch_number)
                & (order_col.between(low, high) | order_col.isNull())
            )
            batch.write.parquet(
                f"{job.landing.uri}/{staging_dir}/{table.name}/delivery={batch_number}"
            )
    return staging_dir


def _build_arrival_order_expr(table: Table) -> Column:
    column = _get_arrival_column_name(table)
    return unix_date(column) if table.schema[column].dataType == DATE else col(column)


def _get_arrival_column_name(table: Table) -> str:
    """Return the arrival order column: booking date for events, line ID for raw lines."""
    return "transaction_date" if "transaction_date" in table.columns else "line_id"

"""Continuous monitoring of the subsidiary data quality rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date, window
from pyspark.sql.streaming import StreamingQuery

from ledgerline.quality.evaluation import outcomes
from ledgerline.quality.rules import Suite
from ledgerline.quality.standard_suites import (
    SUBSIDIARY_ALLOWED_VALUES_RULE,
    SUBSIDIARY_NOT_NULL_RULE,
)
from ledgerline.schemas import DATE, EXTRA_INFO, BOOLEAN, LONG, Table, build_schema
from ledgerline.sources.store import Store
from ledgerline.sources.upserts import KeyedTable
from ledgerline.streaming.job import StreamJob

_WINDOW_RESULTS = KeyedTable.last_write_wins(
    Table(
        "window_results",
        build_schema(
            window_start=DATE,
            row_count=LONG,
            null_count=LONG,
            invalid_count=LONG,
            success=BOOLEAN,
        ),
        key=("window_start",),
    )
)

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_PARTITIONS = 4


class SubsidiaryQuality(StreamJob):
    """Evaluate the standard subsidiary rules over seven-day sliding windows starting each midnight.

    Windows never expire, so the state grows by one small entry per calendar day.
    """

    inputs = (EXTRA_INFO,)
    output_mode = "update"

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        # A query's shuffle partition count is fixed at first start, and every batch writes state
        # files per partition. This small state needs far fewer partitions than the other jobs.
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS)
        self.spark.conf.set(_SHUFFLE_PARTITIONS, _STATE_PARTITIONS)
        try:
            return super().start(interval, files_per_batch)
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)

    def transform(self, stream: DataFrame) -> DataFrame:
        suite = Suite(
            EXTRA_INFO,
            dict(enumerate([SUBSIDIARY_NOT_NULL_RULE, SUBSIDIARY_ALLOWED_VALUES_RULE])),
        )
        not_null_result = col("outcomes")[0]
        allowed_values_result = col("outcomes")[1]
        return (
            stream.groupBy(window("transaction_datetime", "7 days", "1 day"))
            .agg(outcomes(suite).alias("outcomes"))
            .select(
                to_date("window.start").alias("window_start"),
                not_null_result.checked_count.alias("row_count"),
                not_null_result.unexpected_count.alias("null_count"),
                allowed_values_result.unexpected_count.alias("invalid_count"),
                (not_null_result.success & allowed_values_result.success).alias(
                    "success"
                ),
            )
        )

    def apply(self, store: Store, batch: DataFrame) -> None:
        _WINDOW_RESULTS.upsert(store, batch)

    def result(self) -> DataFrame:
        return _WINDOW_RESULTS.read(self.open_store())

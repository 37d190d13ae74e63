"""Test helpers for building small tables and comparing query results."""

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerline import schemas
from ledgerline.operators.skew import HOT_KEY_ROWS
from ledgerline.plans.expected import load_baseline_sql
from ledgerline.schemas import Table

ALL_TABLES = (
    *schemas.FEEDS,
    schemas.HISTORY,
    schemas.PURCHASE_LINES,
    schemas.PRODUCT_ITEM_LINES,
    schemas.RUN_REQUEST,
    schemas.QUALITY_RULE,
)

# Treat keys with more than eight rows as hot keys and disable automatic broadcast joins.
LARGE_DATA_SETTINGS = {HOT_KEY_ROWS: "8", "spark.sql.autoBroadcastJoinThreshold": "-1"}

_PARSERS_BY_TYPE = {
    schemas.DATE: date.fromisoformat,
    schemas.TIMESTAMP: datetime.fromisoformat,
    schemas.MONEY: Decimal,
    schemas.QUALITY_RULE.schema["mostly"].dataType: Decimal,
}


def make_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def make_purchase(purchase_id: int, event_time: str, **values) -> dict:
    """Build a purchase event dated by `event_time`. Dates, timestamps and amounts may be strings."""
    defaults = {
        "purchase_partition": 0,
        "buyer_id": 1,
        "prod_item_id": 1,
        "prod_item_partition": 0,
        "order_date": "2023-01-01",
        "producer_id": 1,
        "purchase_total_value": "10",
        "purchase_status": schemas.STARTED,
    }
    return {
        "purchase_id": purchase_id,
        **defaults,
        **_make_transaction_fields(event_time),
        **values,
    }


def make_item(prod_item_id: int, event_time: str, **values) -> dict:
    defaults = {
        "prod_item_partition": 0,
        "product_id": 1,
        "item_quantity": 1,
        "purchase_value": "10",
    }
    return {
        "prod_item_id": prod_item_id,
        **defaults,
        **_make_transaction_fields(event_time),
        **values,
    }


def make_extra_info(
    purchase_id: int,
    event_time: str,
    subsidiary: str | None = schemas.DOMESTIC,
    **values,
) -> dict:
    key = {"purchase_id": purchase_id, "purchase_partition": 0}
    return {
        **key,
        "subsidiary": subsidiary,
        **_make_transaction_fields(event_time),
        **values,
    }


def version(
    purchase_id: int, valid_from: str, valid_to: str | None = None, **values
) -> dict:
    validity = {
        "valid_from": valid_from,
        "valid_to": valid_to,
        "is_current": valid_to is None,
    }
    return {
        **make_purchase(purchase_id, valid_from),
        "row_hash": 0,
        **validity,
        **values,
    }


def make_rule(
    rule_id: int, table: str, kind: str, column: str | None = None, **values
) -> dict:
    target = {"table_name": table, "column_name": column}
    return {"rule_id": rule_id, "rule_kind": kind, **target, **values}


def make_landed_lines(file_name: str, *lines: str, first_id: int = 1) -> list[dict]:
    return [
        {"line_id": line_id, "file_name": file_name, "line": line}
        for line_id, line in enumerate(lines, first_id)
    ]


def make_arrow_table(table: Table, rows: Sequence[Mapping]) -> pa.Table:
    def coerce_value(value, dtype):
        return (
            _PARSERS_BY_TYPE[dtype](value)
            if isinstance(value, str) and dtype in _PARSERS_BY_TYPE
            else value
        )

    records = [
        {f.name: coerce_value(row.get(f.name), f.dataType) for f in table.schema}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(folder: Path, rows_by_table: Mapping[Table, Sequence[Mapping]]) -> str:
    """Write every table to `folder` as Parquet. Tables missing from `rows_by_table` are empty."""
    folder.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def run_baseline_query(name: str, data_dir: str | Path) -> duckdb.DuckDBPyRelation:
    return connect_duckdb(data_dir).sql(load_baseline_sql(name))


def collect_sorted_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with dates, timestamps and decimals as strings for readability."""

    def format_value(value):
        return str(value) if isinstance(value, date | Decimal) else value

    rows = df.select(*columns or df.columns).collect()
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [tuple(map(format_value, row)) for row in sorted_rows]


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows output by its Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    parquet_scans = (
        scan for scan in scans if scan.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def plans_run(spark: SparkSession, folder: Path) -> Iterator[list[str]]:
    """Capture the physical plans of the queries run inside the block.

    The yielded list is populated on exit. The Spark event log is written to `folder`.
    """
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    plans = []
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield plans
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if event["Event"].endswith("SQLExecutionStart"):
            plans.append(event["physicalPlanDescription"])


def assert_equals_sql(actual: pa.Table, sql: str, data_dir: str | Path) -> None:
    """Assert that `actual` matches the DuckDB result of `sql`.

    Column order and duplicate counts must match; row order is ignored.
    """
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        Counter(map(_round_if_float, table.to_pylist())) for table in (actual, expected)
    )
    assert (
        actual_rows == expected_rows
    ), f"surplus: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def _round_if_float(value):
    if isinstance(value, dict):
        return tuple(map(_round_if_float, value.values()))
    if isinstance(value, list):
        return tuple(map(_round_if_float, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value


def _make_transaction_fields(event_time: str) -> dict:
    return {"transaction_datetime": event_time, "transaction_date": event_time[:10]}

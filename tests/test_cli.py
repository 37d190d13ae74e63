"""Tests for CLI arguments, defaults and exit codes."""

import shutil
from datetime import date, timedelta

import pytest

from ledgerline.cli import build_parser, main
from ledgerline.history.table import HistoryTable
from ledgerline.plans.registry import QUERIES
from ledgerline.quality.results import ResultStore
from ledgerline.schemas import HISTORY, PRODUCT_ITEM, PURCHASE, QUALITY_RULE
from ledgerline.sources.tables import read_table
from tests.support import (
    make_item,
    make_purchase,
    make_rule,
    collect_sorted_values,
    version,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_end_to_end_from_generated_feeds_to_daily_report(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    output_path = str(tmp_path / "report")
    assert main(["generate", data_dir, "--purchases", "200"]) == 0
    assert main(["run", data_dir]) == 0
    assert date.today() - HistoryTable(spark, data_dir).last_run() == timedelta(days=1)
    assert (
        main(["query", "daily_gmv_by_subsidiary", data_dir, "--save-to", output_path])
        == 0
    )

    events_df = spark.read.parquet(f"{data_dir}/purchase.parquet")
    approved_total_df = (
        events_df.filter("purchase_status = 'APROVADA'")
        .groupBy()
        .sum("purchase_total_value")
    )
    assert (
        spark.read.parquet(output_path).groupBy().sum("gmv").first()
        == approved_total_df.first()
    )


def test_failed_validation_exits_with_code_1(tmp_path):
    rules = [make_rule(1, "purchase", "row_count", min_value="1")]
    data_dir = write_tables(tmp_path, {QUALITY_RULE: rules})
    assert main(["validate", data_dir]) == 1
    assert main(["validate", data_dir, "--table", "product_item"]) == 0
    assert main(["validate", data_dir, "--table", "product_item", "--standard"]) == 1
    assert main(["run", data_dir]) == 1
    assert main(["scheduled", data_dir, "2023-01-02", "--retry-minutes", "0"]) == 1


def test_runs_extend_existing_history_and_reject_earlier_run_dates(
    spark, tmp_path, capsys
):
    correction = make_purchase(7, "2023-01-06", buyer_id=2)
    tables = {HISTORY: [version(7, "2023-01-05")], PURCHASE: [correction]}
    data_dir = write_tables(tmp_path, tables)
    assert main(["run", data_dir, "--run-date", "2023-01-04"]) == 1
    assert main(["scheduled", data_dir, "2023-01-07"]) == 0
    assert main(["trail", data_dir, "7"]) == 0
    assert "|2023-01-05|2023-01-06|" in capsys.readouterr().out

    assert main(["rebuild", data_dir, "2023-01-31"]) == 0
    assert main(["stale", data_dir]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 3

    output_path = str(tmp_path / "ages")
    sql = "SELECT datediff(:ref_date, valid_from) AS age FROM gmv_hist"
    assert (
        main(
            ["sql", data_dir, sql, "--ref-date", "2023-01-10", "--save-to", output_path]
        )
        == 0
    )
    assert collect_sorted_values(spark.read.parquet(output_path)) == [(4,)]


def test_landed_csv_files_are_streamed_into_current_items(tmp_path, capsys):
    data_dir = tmp_path / "data"
    landing_dir = tmp_path / "landing"
    csv_path = tmp_path / "items.csv"
    # Synthetic records; the second is deliberately malformed.
    csv_path.write_text("1,0,4711,1,10,2023-01-01T00:00:00,2023-01-01\nexport failed\n")
    assert main(["land", str(data_dir), "product_item", str(csv_path)]) == 0
    shutil.copytree(
        data_dir / "product_item_csv.parquet", landing_dir / "product_item_csv"
    )
    initial_state_dir = write_tables(
        tmp_path / "stored", {PRODUCT_ITEM: [make_item(815, "2022-01-01")]}
    )
    dir_args = [str(landing_dir), str(tmp_path / "out")]
    assert main(["stream", "items", *dir_args, "--start-from", initial_state_dir]) == 0
    stdout = capsys.readouterr().out
    assert " 4711|" in stdout and " 815|" in stdout


def test_individual_tasks_load_landed_files_into_history(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data", {PURCHASE: [make_purchase(1, "2023-01-01")]}
    )
    (tmp_path / "data" / "purchase_csv.parquet").unlink()
    original_bytes = (tmp_path / "data" / "purchase.parquet").read_bytes()
    # Synthetic files; the last contains a record with no purchase_id.
    for file_name, purchase_ids in (
        ("a.csv", [2]),
        ("b.csv", [3, 2]),
        ("c.csv", [4, ""]),
    ):
        fields = "0,1,1,0,2023-01-01,,1,10,INICIADA,2023-01-01 00:00:00,2023-01-01"
        (tmp_path / file_name).write_text(
            "".join(f"{purchase_id},{fields}\n" for purchase_id in purchase_ids)
        )
    assert main(["land", data_dir, "purchase", f"{tmp_path}/*.csv"]) == 0
    assert main(["load", data_dir]) == main(["load", data_dir]) == 0
    assert "[empty purchase_id]" in capsys.readouterr().out

    assert main(["validate", data_dir, "--table", "feeds"]) == 0
    assert main(["merge", data_dir, "--run-date", "2023-01-02"]) == 0
    assert main(["validate", data_dir, "--table", "gmv_hist"]) == 0
    expected = [(1,), (2,), (3,)]
    assert (
        collect_sorted_values(HistoryTable(spark, data_dir).read(), "purchase_id")
        == expected
    )
    assert (
        collect_sorted_values(read_table(spark, data_dir, PURCHASE), "purchase_id")
        == expected
    )
    assert (tmp_path / "data" / "purchase.parquet").read_bytes() == original_bytes


def test_run_reports_duplicate_keys_and_rollback_removes_them(spark, tmp_path):
    duplicate_versions = [
        version(7, "2023-01-05", "2023-01-05"),
        version(7, "2023-01-05"),
    ]
    data_dir = write_tables(tmp_path, {HISTORY: duplicate_versions})
    assert main(["run", data_dir, "--run-date", "2023-01-06"]) == 1
    assert collect_sorted_values(
        ResultStore(spark, data_dir).read(), "unexpected_count"
    ) == [(2,)]
    assert main(["rollback", data_dir, "2023-01-04"]) == 0
    assert main(["run", data_dir, "--run-date", "2023-01-05"]) == 0


def test_last_stored_run_option_allows_run_with_future_dated_version(tmp_path):
    data_dir = write_tables(tmp_path, {HISTORY: [version(7, "2032-01-01")]})
    command = ["run", data_dir, "--run-date", "2023-07-15"]
    assert main(command) == 1
    assert main([*command, "--last-stored-run", "2023-06-30"]) == 0


def test_complete_through_option_finalizes_run_date_with_idle_feed(
    spark, tmp_path, caplog
):
    data_dir = write_tables(
        tmp_path / "data", {PURCHASE: [make_purchase(7, "2023-01-01")]}
    )
    (tmp_path / "landing" / "purchase").mkdir(parents=True)
    shutil.copy(f"{data_dir}/purchase.parquet", tmp_path / "landing" / "purchase")
    history = HistoryTable(spark, str(tmp_path / "out"))
    command = ["stream", "history", str(tmp_path / "landing"), str(tmp_path / "out")]
    command += ["--run-dates", "2023-01-31", "2023-02-28"]
    assert main(command) == 0
    assert (
        not history.exists() and "2023-01-31 is waiting for product_item" in caplog.text
    )
    assert main([*command, "--complete-through", "2023-02-01"]) == 0
    assert collect_sorted_values(history.read(), "purchase_id", "valid_from") == [
        (7, "2023-01-31")
    ]
    assert history.last_run() == date(2023, 1, 31)


def test_options_are_parsed_using_query_parameter_types():
    parse_args = build_parser().parse_args
    args = parse_args(
        ["query", "gmv_history_first_runs", "data", "--run-dates", "2023-01-02"]
    )
    assert (args.run_dates, args.out_dir) == ([date(2023, 1, 2)], None)
    assert all(
        parse_args(["query", name, "data"]).function is query
        for name, query in QUERIES.items()
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["sql", "data", "SELECT 1", "--ref-date", "tomorrow"],
        ["validate", "data", "--table", "orders"],
        ["trail", "data", "fifty-five"],
        ["query", "no_such_query", "data"],
    ],
)
def test_invalid_arguments_exit_with_code_2(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)

"""Test atomic commits, upserts and the shared scratch directory."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from ledgerline.operators.key_set import KeySet
from ledgerline.schemas import LONG, PURCHASE, Table, build_schema
from ledgerline.sources.scratch import CHECKPOINT_DIR, materialize, new_scratch_dir
from ledgerline.sources.store import Store
from ledgerline.sources.tables import read_table
from ledgerline.sources.upserts import KeyedTable
from tests.support import (
    make_df,
    make_purchase,
    count_scanned_rows,
    make_session,
    collect_sorted_values,
)

STOCK = Table("stock", build_schema(article=LONG, amount=LONG), key=("article",))
SOLD_OUT = STOCK.extended("sold_out")


def create_stock_df(spark, amounts: dict):
    return make_df(
        spark,
        STOCK,
        *({"article": key, "amount": amount} for key, amount in amounts.items()),
    )


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path / "a store"))


def test_changes_are_invisible_until_committed(spark, open_store):
    store = open_store()
    store.split(
        create_stock_df(spark, {1: 5, 2: 0, 3: None}),
        col("amount") > 0,
        STOCK,
        SOLD_OUT,
    )
    assert open_store().read(STOCK).isEmpty()
    store.commit(step=1)

    reopened_store = open_store()
    assert collect_sorted_values(reopened_store.read(STOCK)) == [(1, 5)]
    assert collect_sorted_values(reopened_store.read(SOLD_OUT)) == [(2, 0), (3, None)]
    assert reopened_store.properties == {"step": 1}


def test_split_compacts_small_output_files(spark, open_store):
    stock_df = spark.range(4000, numPartitions=40).selectExpr(
        "id AS article", "id % 100 AS amount"
    )
    sold_out_df = open_store().split(stock_df, col("amount") == 0, SOLD_OUT, STOCK)
    assert (sold_out_df.count(), len(sold_out_df.inputFiles())) == (40, 1)


def test_reader_keeps_snapshot_when_table_is_replaced(spark, open_store):
    store = open_store()
    snapshot_df = store.append(STOCK, create_stock_df(spark, {1: 5}))
    store.commit()
    store.replace(STOCK, snapshot_df.withColumn("amount", col("amount") + 1))
    store.commit()
    assert (
        collect_sorted_values(snapshot_df),
        collect_sorted_values(open_store().read(STOCK)),
    ) == ([(1, 5)], [(1, 6)])


def test_conflicting_concurrent_commit_is_rejected(open_store):
    first_writer = open_store()
    second_writer = open_store()
    first_writer.commit(writer="faster")
    with pytest.raises(FileExistsError):
        second_writer.commit(writer="slower")
    assert open_store().properties == {"writer": "faster"}


def test_store_reads_latest_commit(open_store):
    for step in range(12):
        open_store().commit(step=step)
    assert open_store().properties == {"step": 11}


def test_upserts_update_and_delete_rows_and_are_compacted(
    spark, open_store, monkeypatch
):
    monkeypatch.setattr("ledgerline.sources.store.MAX_FOLDERS", 2)
    keyed_table = KeyedTable.last_write_wins(STOCK, alive="amount > 0")
    expected = {}
    for changes in ({1: 5, 2: 5, None: 5}, {1: 2, 2: 0}, {None: 1, 3: 9}, {2: 4, 3: 0}):
        store = open_store()
        keyed_table.upsert(store, create_stock_df(spark, changes))
        store.commit()
        expected = {
            key: amount for key, amount in (expected | changes).items() if amount
        }
        assert collect_sorted_values(keyed_table.read(store)) == collect_sorted_values(
            create_stock_df(spark, expected)
        )
        assert len(store.paths(STOCK.name)) <= 2


def test_small_upserts_do_not_rewrite_large_table(spark, open_store, monkeypatch):
    monkeypatch.setattr("ledgerline.sources.store.MAX_FOLDERS", 2)
    keyed_table = KeyedTable.last_write_wins(STOCK, alive="amount > 0")
    base_df = spark.range(20_000).selectExpr("id AS article", "1L AS amount")
    base_paths = set()
    for changes_df in (
        base_df,
        create_stock_df(spark, {0: 0}),
        create_stock_df(spark, {1: 7}),
        create_stock_df(spark, {1: 8}),
    ):
        store = open_store()
        keyed_table.upsert(store, changes_df)
        store.commit()
        base_paths.add(store.paths(STOCK.name)[0])
    assert len(base_paths) == 1 and len(store.paths(STOCK.name)) == 2
    assert collect_sorted_values(keyed_table.read(store).filter("article < 3")) == [
        (1, 8),
        (2, 1),
    ]


def test_key_lookup_avoids_full_scan_of_compacted_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ledgerline.sources.store.MAX_FOLDERS", 1)
    session = make_session(spark, {"spark.sql.adaptive.enabled": "false"})
    keyed_table = KeyedTable.last_write_wins(STOCK)
    store = Store(session, str(tmp_path))
    for amount in ("1L", "2L"):
        unsorted_stock_exprs = ("id * 7919 % 80000 AS article", f"{amount} AS amount")
        keyed_table.upsert(
            store, session.range(80_000).selectExpr(*unsorted_stock_exprs)
        )
        store.commit()
    matched_df = keyed_table.read(
        store, KeySet(create_stock_df(session, {3: 0, 79_000: 0}).select("article"))
    )
    assert collect_sorted_values(matched_df) == [(3, 2), (79_000, 2)]
    assert (
        0
        < count_scanned_rows(matched_df)
        < count_scanned_rows(keyed_table.read(store)) / 3
    )


@pytest.mark.parametrize("broadcast_ids", [1000, 0], ids=["broadcast", "shuffled"])
def test_key_set_selects_only_matching_ids(spark, monkeypatch, broadcast_ids):
    monkeypatch.setattr("ledgerline.operators.key_set.MAX_BROADCAST_IDS", broadcast_ids)
    expected_ids = [-(2**63), -7, *(n * n for n in range(40)), 2**63 - 1]
    stock_df = create_stock_df(
        spark, dict.fromkeys([*expected_ids, *range(-9, 2000)], 0)
    )
    key_set = KeySet(
        create_stock_df(spark, dict.fromkeys(expected_ids)).select("article")
    )
    assert collect_sorted_values(key_set.pick(stock_df), "article") == list(
        zip(expected_ids)
    )
    assert KeySet(stock_df.select("article").limit(0)).pick(stock_df).isEmpty()


def test_partitioned_tables_are_read_in_schema_column_order(
    spark, tmp_path, open_store
):
    events_df = make_df(
        spark, PURCHASE, make_purchase(1, "2023-01-01"), make_purchase(2, "2023-01-02")
    )
    path = str(tmp_path / "purchase.parquet")
    events_df.write.partitionBy("transaction_date", "purchase_partition").parquet(path)
    assert collect_sorted_values(
        read_table(spark, str(tmp_path), PURCHASE)
    ) == collect_sorted_values(events_df)

    store = open_store()
    store.link(PURCHASE.name, path)
    store.append(PURCHASE, events_df)
    assert collect_sorted_values(store.read(PURCHASE)) == collect_sorted_values(
        events_df.union(events_df)
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert spark.conf.get(CHECKPOINT_DIR) in file_path


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_dir(cluster_session, "anything")

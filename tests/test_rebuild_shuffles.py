"""Test that history rebuilds and comparisons stay correct while minimizing shuffles."""

from ledgerline.history.rebuild import rebuild_history, find_rewritten_versions
from ledgerline.schemas import HISTORY, PRODUCT_ITEM, PURCHASE
from ledgerline.sources.tables import Feeds
from tests.support import (
    make_df,
    make_item,
    make_purchase,
    make_session,
    collect_sorted_values,
    version,
    write_tables,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_rebuild_shuffles_wide_purchase_rows_once(spark, awkward_dir, capsys):
    session = make_session(
        spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    )
    rebuild_history(Feeds.read(session, awkward_dir)).explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    assert (
        sum(") Exchange\n" in node and "purchase_status" in node for node in plan_nodes)
        == 1
    )


def test_events_with_null_purchase_id_are_joined_to_items(spark, tmp_path):
    tables = {
        PURCHASE: [make_purchase(None, "2023-01-01"), make_purchase(1, "2023-01-01")],
        PRODUCT_ITEM: [make_item(1, "2023-01-01", product_id=7)],
    }
    rebuilt_df = rebuild_history(Feeds.read(spark, write_tables(tmp_path, tables)))
    assert collect_sorted_values(rebuilt_df, "purchase_id", "product_id") == [
        (None, 7),
        (1, 7),
    ]


def test_comparison_avoids_shuffle_when_closed_versions_are_unchanged(spark, capsys):
    session = make_session(spark, NO_BROADCAST)
    closed_version = version(1, "2023-01-01", "2023-01-02")
    old_df = make_df(session, HISTORY, closed_version, version(1, "2023-01-02"))
    new_df = make_df(
        session, HISTORY, closed_version, version(1, "2023-01-02", "2023-01-03")
    )
    rewritten_df = find_rewritten_versions(old_df, new_df)
    rewritten_df.explain()
    assert "Exchange" not in capsys.readouterr().out and rewritten_df.isEmpty()


def test_detects_values_swapped_between_closed_versions(spark):
    def make_closed_history(*buyer_ids):
        rows = (
            version(i, "2023-01-01", "2023-01-02", buyer_id=buyer_id)
            for i, buyer_id in enumerate(buyer_ids)
        )
        return make_df(spark, HISTORY, *rows)

    rewritten_df = find_rewritten_versions(
        make_closed_history(5, None, 7), make_closed_history(None, 5, 7)
    )
    assert collect_sorted_values(rewritten_df, "purchase_id") == [(0,), (1,)]

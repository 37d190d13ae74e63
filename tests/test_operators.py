"""Test the generic operators against brute-force results on uniform and skewed keys."""

from collections import Counter
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from ledgerline.operators.components import connected_components
from ledgerline.operators.frames import create_local_dataframe
from ledgerline.operators.ranking import get_latest_events
from ledgerline.operators.sequence import asof_join, with_previous
from ledgerline.operators.skew import find_hot_keys, salted_join
from ledgerline.schemas import LONG, PURCHASE, build_schema
from tests.support import (
    LARGE_DATA_SETTINGS,
    make_df,
    make_purchase,
    make_session,
    collect_sorted_values,
)


def numbers(spark, columns: str, rows):
    return create_local_dataframe(
        spark, rows, build_schema(**dict.fromkeys(columns.split(), LONG))
    )


def generate_skewed_keys(rng: Random, count: int) -> list[int | None]:
    """Generate keys where about a third are 0, a sixth are null and the rest are low-frequency."""
    return rng.choices([*[0] * 40, *[None] * 20, *range(1, 61)], k=count)


def nulls_first(row) -> list:
    return [(value is not None, value) for value in row]


def test_latest_event_orders_by_timestamp_and_breaks_ties_by_content(spark):
    events_df = make_df(
        spark,
        PURCHASE,
        make_purchase(1, "2023-01-02 10:00", buyer_id=None),
        make_purchase(1, "2023-01-02 09:00", buyer_id=7, transaction_date="2023-03-01"),
        make_purchase(2, "2023-01-02 10:00", buyer_id=None, purchase_partition=1),
        make_purchase(2, "2023-01-02 10:00", buyer_id=5, purchase_partition=1),
        make_purchase(2, "2023-01-02 10:00", buyer_id=9, purchase_partition=None),
    )
    expected = [(1, None), (2, 5)]
    assert (
        collect_sorted_values(
            get_latest_events(events_df, PURCHASE), "purchase_id", "buyer_id"
        )
        == expected
    )
    assert (
        collect_sorted_values(get_latest_events(events_df, PURCHASE, ["buyer_id"]))
        == expected
    )


def test_detects_hot_keys_and_their_split_counts(spark):
    key = expr("CASE WHEN id < 400000 THEN 7 WHEN id < 650000 THEN NULL ELSE id END")
    hot_keys = find_hot_keys(spark.range(1_200_000).withColumn("key", key), ["key"])
    split_counts = dict(hot_keys.parts.collect())
    assert set(split_counts) == {7, None}
    assert split_counts[7] in (4, 5) and split_counts[None] == 3


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert not find_hot_keys(spark.range(1_200_000), ["id"])


def test_hot_key_threshold_scales_with_advisory_partition_size(spark):
    small_partition_settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    for settings, is_hot in (({}, False), (small_partition_settings, True)):
        df = (
            make_session(spark, settings).range(30_000).withColumn("key", col("id") % 3)
        )
        assert bool(find_hot_keys(df, ["key"])) == is_hot


def test_detects_hot_key_in_highly_compressed_files(spark, tmp_path):
    spark.range(2_000_000).select(lit(7).alias("key")).write.parquet(
        str(tmp_path / "copies")
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100_000
    hot_keys = find_hot_keys(spark.read.parquet(str(tmp_path / "copies")), ["key"])
    assert collect_sorted_values(hot_keys.parts, "key") == [(7,)]


def test_retains_all_hot_keys_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.operators.skew.MAX_BROADCAST_KEYS", 5)
    session = make_session(spark, LARGE_DATA_SETTINGS)
    left_df = session.range(800).withColumn("key", col("id") % 40)
    right_df = session.range(40).selectExpr("id AS key", "-id AS b")
    hot_keys = find_hot_keys(left_df, ["key"])
    assert hot_keys.parts.count() == 40 and not hot_keys.is_short
    salted_df = salted_join(left_df, right_df, hot_keys, "inner", spread_by=["id"])
    assert collect_sorted_values(salted_df, "id", "b") == collect_sorted_values(
        left_df.join(right_df, "key"), "id", "b"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(any_scale, how):
    rng = Random(1)
    left_df = numbers(
        any_scale, "key a", zip(generate_skewed_keys(rng, 300), range(300), strict=True)
    )
    right_df = numbers(
        any_scale, "key b", [(0, 1), (0, 2), (0, 2), (None, 3), (5, 4), (999, 5)]
    )
    salted_df = salted_join(
        left_df, right_df, find_hot_keys(left_df, ["key"]), how, spread_by=["a"]
    )
    assert collect_sorted_values(salted_df) == collect_sorted_values(
        left_df.join(right_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = make_session(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    )
    left_df = session.range(4000).withColumn("key", expr("id DIV 4000"))
    right_df = numbers(session, "key b", [(0, 1)])
    joined_df = salted_join(
        left_df, right_df, find_hot_keys(left_df, ["key"]), "inner", spread_by=["id"]
    )
    rows_per_partition = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert (
        rows_per_partition.total() == 4000 and max(rows_per_partition.values()) < 1400
    )


def test_with_previous_adds_previous_row_and_position(any_scale):
    rng = Random(2)
    rows = [
        (key, rng.choice([None, *range(25)])) for key in generate_skewed_keys(rng, 400)
    ]
    expected = []
    for key, group in groupby(sorted(rows, key=nulls_first), key=lambda row: row[0]):
        pairs = pairwise([None, *((value,) for _, value in group)])
        expected += [
            (key, position, *current, previous)
            for position, (previous, current) in enumerate(pairs, 1)
        ]

    df = numbers(any_scale, "key value", rows)
    result_rows = with_previous(df, find_hot_keys(df, ["key"]), ["value"]).collect()
    expanded_rows = [
        (
            row.key,
            row.position + offset,
            row.value,
            row.previous and tuple(row.previous),
        )
        for row in result_rows
        for offset in range(row.copies)
    ]
    assert Counter(expanded_rows) == Counter(expected)


def test_asof_join_matches_latest_event_at_or_before_probe_time(any_scale):
    rng = Random(3)
    events = [
        (key, rng.randrange(40), rng.randrange(3))
        for key in generate_skewed_keys(rng, 150)
    ]
    probes = [
        (key, rng.randrange(-5, 45), probe_id)
        for probe_id, key in enumerate(generate_skewed_keys(rng, 200))
    ]
    expected = {
        probe_id: max(
            (e[1:] for e in events if e[0] == key is not None and e[1] <= probe_time),
            default=None,
        )
        for key, probe_time, probe_id in probes
    }

    probes_df = numbers(any_scale, "key at n", probes)
    hot_keys = find_hot_keys(probes_df, ["key"])
    joined_df = asof_join(
        probes_df, numbers(any_scale, "key at price", events), hot_keys, ["at", "price"]
    )
    assert sorted((row.n, row.matched) for row in joined_df.collect()) == list(
        expected.items()
    )


def test_connected_components_of_chains_stars_and_cycles(any_scale):
    nodes = Random(4).sample(range(-(2**40), 2**40), 260)
    chain = nodes[:200]
    star = nodes[200:250]
    cycle = nodes[250:257]
    pair = nodes[257:259]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise(cycle + cycle[:1]),
    ]
    edges += [tuple(pair), tuple(pair), (nodes[259], nodes[259]), (nodes[259], None)]

    edges_df = numbers(any_scale, "node neighbour", edges)
    components_df = connected_components(edges_df)
    expected_components = (chain, star, cycle, pair)
    assert collect_sorted_values(components_df) == sorted(
        (node, min(c), len(c)) for c in expected_components for node in c
    )

"""Test data quality rules, stored validation results and row quarantining."""

import re
from collections import Counter
from dataclasses import replace
from decimal import Decimal

from ledgerline.quality.evaluation import evaluate
from ledgerline.quality.quarantine import get_clean_table, quarantine
from ledgerline.quality.results import ResultStore
from ledgerline.quality.rules import (
    AT_LEAST,
    NOT_NULL,
    ONE_OF,
    ROW_COUNT,
    Rule,
    Suite,
    read_suites,
)
from ledgerline.quality.standard_suites import STANDARD_SUITES
from ledgerline.schemas import EXTRA_INFO, PURCHASE
from ledgerline.sources.store import Store
from ledgerline.sources.tables import read_table
from tests.support import make_extra_info, make_df, collect_sorted_values


def get_rule_outcomes(spark, subsidiaries, *rules) -> list[tuple]:
    df = make_df(
        spark,
        EXTRA_INFO,
        *(make_extra_info(1, "2023-01-01", name) for name in subsidiaries)
    )
    results_df = evaluate(Suite(EXTRA_INFO, dict(enumerate(rules))), df)
    outcomes = collect_sorted_values(
        results_df, "rule_id", "checked_count", "unexpected_count", "success"
    )
    return [outcome[1:] for outcome in outcomes]


def test_rule_passes_exactly_at_mostly_threshold(spark):
    # In double precision, 0.55 * 100 is slightly greater than 55.
    rules = (
        Rule(NOT_NULL, "subsidiary", mostly=Decimal(threshold))
        for threshold in ("0.55", "0.56")
    )
    outcomes = get_rule_outcomes(spark, ["nacional"] * 55 + [None] * 45, *rules)
    assert outcomes == [(100, 45, True), (100, 45, False)]


def test_value_rules_skip_nulls_and_compare_strings_exactly(spark):
    assert get_rule_outcomes(
        spark,
        ["nacional", "Nacional", "nacional ", "", None],
        Rule(ONE_OF, "subsidiary", allowed_values=("nacional",)),
        Rule(ONE_OF, "subsidiary", allowed_values=()),
        Rule(NOT_NULL, "subsidiary"),
        Rule(AT_LEAST, "transaction_datetime", min_value="2023-01-01 00:00:00"),
        Rule(AT_LEAST, "transaction_datetime", min_value="2023-01-01 00:00:00.000001"),
        Rule(ROW_COUNT, min_value="5"),
        Rule(ROW_COUNT, min_value="6"),
    ) == [
        (4, 3, False),
        (4, 4, False),
        (5, 1, False),
        (5, 0, True),
        (5, 5, False),
        (5, 0, True),
        (5, 0, False),
    ]


def test_each_invalid_rule_reports_one_failure(spark):
    invalid_rules = (
        Rule("at_most", "purchase_id", min_value="1"),
        Rule(NOT_NULL, "no_such_column"),
        Rule(NOT_NULL),
        Rule(AT_LEAST, "purchase_id", min_value="one"),
        Rule(AT_LEAST, "transaction_date", min_value="today"),
        Rule(ONE_OF, "subsidiary"),
        Rule(ROW_COUNT),
    )
    assert get_rule_outcomes(spark, ["a", "b"], *invalid_rules) == [
        (None, None, False)
    ] * len(invalid_rules)


def test_each_validation_run_appends_results_and_writes_report(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    suite = STANDARD_SUITES[EXTRA_INFO.name]
    passed_run = store.validate(
        [(suite, make_df(spark, EXTRA_INFO, make_extra_info(1, "2023-01-01")))]
    )
    failed_run = store.validate(
        [(suite, make_df(spark, EXTRA_INFO, make_extra_info(0, "2023-01-01")))]
    )
    assert (passed_run.failed_tables, failed_run.failed_tables) == (
        [],
        [EXTRA_INFO.name],
    )

    stored_results = store.read().collect()
    assert list(Counter(row.run_id for row in stored_results).values()) == [8, 8]
    assert all(
        re.fullmatch(r"\d{8}-\d{6}-purchase_extra_info", row.run_name)
        for row in stored_results
    )
    reports = "".join(path.read_text() for path in tmp_path.glob("validations/*/*.md"))
    assert "**PASSED**: 0 of 8" in reports and "**FAILED**: 1 of 8" in reports
    assert "| failed | 305 | at_least | purchase_id | 1 | 1 |" in reports


def test_union_of_clean_and_quarantined_rows_equals_input(spark, tmp_path, awkward_dir):
    purchases_df = read_table(spark, awkward_dir, PURCHASE)
    stored_suite = read_suites(spark, awkward_dir)[PURCHASE.name]
    for suite in (stored_suite, STANDARD_SUITES[PURCHASE.name]):
        quarantined_df = quarantine(Store(spark, str(tmp_path)), suite, purchases_df)
    clean_df = Store(spark, str(tmp_path)).read(get_clean_table(PURCHASE))
    assert not clean_df.isEmpty() and not quarantined_df.isEmpty()
    assert collect_sorted_values(
        clean_df.union(PURCHASE.conform(quarantined_df))
    ) == collect_sorted_values(purchases_df)


def test_standard_suites_match_sample_rule_table(spark, samples):
    def normalize_rules(suite: Suite) -> set[Rule]:
        return {
            replace(r, column=None) if r.kind == ROW_COUNT else r
            for r in suite.rules.values()
        }

    for table_name, stored_suite in read_suites(
        spark, str(samples / "sf0.001")
    ).items():
        assert normalize_rules(stored_suite) == normalize_rules(
            STANDARD_SUITES[table_name]
        )

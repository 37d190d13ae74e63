"""Validation runs, result storage and per-table Markdown reports."""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession

from ledgerline.operators.frames import union_all
from ledgerline.quality.evaluation import Check, evaluate
from ledgerline.quality.rules import Rule, Suite
from ledgerline.schemas import BOOLEAN, LONG, STRING, build_schema
from ledgerline.sources.files import Folder

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = build_schema(
    rule_id=LONG,
    table_name=STRING,
    column_name=STRING,
    rule_kind=STRING,
    checked_count=LONG,
    unexpected_count=LONG,
    success=BOOLEAN,
    run_name=STRING,
)


@dataclass(frozen=True)
class Outcome:
    """The result of one rule in one run. The counts are None if the rule could not be evaluated."""

    rule_id: int | None
    table_name: str
    column_name: str | None
    rule_kind: str
    checked_count: int | None
    unexpected_count: int | None
    success: bool
    run_name: str


class ValidationError(Exception):
    """Raised when one or more tables fail their validation suites."""

    def __init__(self, tables: Sequence[str], reports_path: str):
        super().__init__(
            f"validation failed for {', '.join(tables)}; see {reports_path}"
        )
        self.tables = list(tables)


@dataclass(frozen=True)
class ValidationRun:
    """A run's rule outcomes by table name, and the path to its results and reports."""

    outcomes: dict[str, list[Outcome]]
    path: str

    @property
    def failed_tables(self) -> list[str]:
        return [
            name
            for name, outcomes in self.outcomes.items()
            if not all(o.success for o in outcomes)
        ]

    def raise_on_failure(self) -> None:
        if self.failed_tables:
            raise ValidationError(self.failed_tables, self.path)


class ResultStore:
    """Stores validation results under `<out_dir>/validations`, in one directory per run."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self._root = Folder(spark, f"{out_dir}/validations")

    def validate(self, checks: Sequence[Check]) -> ValidationRun:
        """Evaluate all checks in a single Spark query, then write the results and reports."""
        started_at = datetime.now(UTC).strftime("%Y%m%d-%H%M%S")
        run_dir = f"run_id={started_at}-{uuid.uuid4().hex[:8]}"
        # Safe to collect: one row per rule, regardless of table size.
        result_rows = union_all(evaluate(suite, df) for suite, df in checks).collect()

        run = ValidationRun({}, f"{self._root.uri}/{run_dir}")
        for suite, _ in checks:
            name = suite.table.name
            run_name = f"{started_at}-{name}"
            outcomes = [
                _build_outcome(row, suite, run_name)
                for row in result_rows
                if row.table_name == name
            ]
            run.outcomes[name] = outcomes
            self._root.create_text(
                f"{run_dir}/{name}.md", _render_report(run_name, outcomes)
            )
            if name in run.failed_tables:
                log.warning("%s failed its suite; see %s/%s.md", name, run.path, name)
            else:
                log.info("%s passed its suite", name)
        lines = (
            json.dumps(asdict(outcome)) for outcome in chain(*run.outcomes.values())
        )
        self._root.create_text(f"{run_dir}/results.json", "\n".join(lines))
        return run

    def read(self, run: ValidationRun | None = None) -> DataFrame:
        """Read the results of `run`, or of all runs with a `run_id` column if it is omitted."""
        reader = self.spark.read.schema(_OUTCOME_SCHEMA).option(
            "pathGlobFilter", "results.json"
        )
        return reader.json(run.path if run else self._root.uri)


def _build_outcome(result_row: Row, suite: Suite, run_name: str) -> Outcome:
    unique_key_rule = Rule("unique", ",".join(suite.unique_key))
    rule = suite.rules.get(result_row.rule_id, unique_key_rule)
    return Outcome(
        **result_row.asDict(),
        column_name=rule.column,
        rule_kind=rule.kind,
        run_name=run_name,
    )


def _render_report(run_name: str, outcomes: Sequence[Outcome]) -> str:
    """Render one table's outcomes as a Markdown report, listing failed rules first."""
    failed_count = sum(not outcome.success for outcome in outcomes)
    lines = [
        f"# {run_name}",
        "",
        f"**{'FAILED' if failed_count else 'PASSED'}**: {failed_count} of {len(outcomes)} rules failed.",
        "",
        "| result | rule | kind | column | checked | unexpected |",
        "|---|---|---|---|---:|---:|",
    ]
    for outcome in sorted(outcomes, key=lambda outcome: outcome.success):
        failure_label = "unusable" if outcome.checked_count is None else "failed"
        cells = (
            "passed" if outcome.success else failure_label,
            outcome.rule_id,
            outcome.rule_kind,
            outcome.column_name,
            outcome.checked_count,
            outcome.unexpected_count,
        )
        lines.append(
            "| "
            + " | ".join("" if cell is None else str(cell) for cell in cells)
            + " |"
        )
    return "\n".join(lines) + "\n"

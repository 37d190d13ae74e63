"""Reference implementations of the exact queries in plain DuckDB SQL.

The statements in `sql/` favor obvious correctness over performance. Tests compare the Spark
results against them, using default parameters and one view per input table. Those in
`sql/yardsticks/` provide exact baselines for approximate queries and random samples. A `${name}`
placeholder expands to the contents of `sql/fragments/name.sql`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_expected_sql(name: str) -> str:
    """Load the SQL that produces the expected result for the query `name`."""
    return expand_sql_fragments((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def load_baseline_sql(name: str) -> str:
    return load_expected_sql(f"yardsticks/{name}")


def list_queries_with_expected_sql() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def expand_sql_fragments(sql: str) -> str:
    """Replace each `${name}` placeholder in `sql` with the corresponding fragment."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: load_expected_sql(f"fragments/{match[1]}").strip(),
        sql,
    )

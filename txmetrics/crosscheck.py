"""Independent reference implementations in DuckDB SQL, for testing queries with exact results.

Each package keeps these in its `sql` folder, one file per query and named after it. They build on
the cleaned input CTEs that `sources/sql` defines over the raw tables.
"""

import re
from pathlib import Path

_PACKAGE_ROOT = Path(__file__).parent
_INPUT_SQL_FOLDER = _PACKAGE_ROOT / "sources" / "sql"

# In dependency order: each CTE may reference those before it.
_INPUT_CTE_NAMES = (
    "standard_rules",
    "export_rows",
    "export_payments",
    "topic_rows",
    "topic_payments",
    "ledger_transactions",
    "ledger_payments",
    "holders",
    "places",
)


def load_statements(root: Path = _PACKAGE_ROOT) -> dict[str, str]:
    """Load the reference SQL under `root`, with input CTEs prepended, keyed by query name."""
    paths = (
        path
        for path in sorted(root.glob("*/sql/*.sql"))
        if path.parent != _INPUT_SQL_FOLDER
    )
    return {
        path.stem: prepend_input_ctes(path.read_text(encoding="utf-8"))
        for path in paths
    }


def prepend_input_ctes(sql: str) -> str:
    """Prepend the input CTEs that `sql` references, directly or transitively."""
    ctes = []
    for name in reversed(_INPUT_CTE_NAMES):
        if re.search(rf"\b{name}\b", "\n".join([sql, *ctes])):
            body = (_INPUT_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
            ctes.insert(0, f"{name} AS (\n{body})")
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})"

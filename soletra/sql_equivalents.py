"""Reference DuckDB SQL for the named queries, used to validate the output of the Spark jobs.

Each statement is in `sql/<query>.sql` next to its query, and shared steps are in `sql/steps/`. The directive
`-- uses: a, b=c` prepends statement `a`, and statement `c` aliased as `b`, as common table expressions (CTEs).
Each name is bound only once, so an earlier `b=c` also overrides every later use of `b`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def compose_statement(sql_path: Path) -> str:
    """Return the file's SQL with its dependencies as CTEs, resolved from the package and the file's folder."""
    sql_files = {
        path.stem: path
        for folder in (_PACKAGE_DIR, sql_path.parent)
        for path in folder.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> str:
        for dependency in ", ".join(_USES_PATTERN.findall(sql)).split(", "):
            name, _, source = dependency.partition("=")
            if name and name not in ctes:
                ctes[name] = resolve_dependencies(
                    sql_files[source or name].read_text(encoding="utf-8")
                )
        return _USES_PATTERN.sub("", sql).strip()

    body = resolve_dependencies(sql_path.read_text(encoding="utf-8"))
    cte_definitions = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body}\n)" if ctes else body


def load_statements(root: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Return the composed SQL for every query file under `root`, keyed by query name."""
    return {
        path.stem: compose_statement(path) for path in sorted(root.glob("*/sql/*.sql"))
    }

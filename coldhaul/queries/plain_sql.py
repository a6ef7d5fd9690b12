"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

`sql/<query>.sql` is one statement over views named after the source tables. It may use the
CTEs in `sql/shared/` and the single-argument macros in `sql/macros/`.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_LEADING_WITH = re.compile(r"\A((?:--.*\n)*)WITH(?: RECURSIVE)?\b")


def load_statements() -> dict[str, str]:
    """Load and expand the available SQL statements, keyed by query name."""
    return {
        name: expand_statement(statement)
        for name, statement in _read_sql_files(_SQL_DIR).items()
    }


def expand_statement(statement: str) -> str:
    """Prepend the shared CTEs that the statement depends on and expand its macros."""
    shared_ctes = _read_sql_files(_SQL_DIR / "shared")
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in shared_ctes and name not in required_ctes:
                collect_dependencies(shared_ctes[name])
                required_ctes[name] = f"{name} AS (\n{shared_ctes[name]}\n)"

    collect_dependencies(statement)
    if required_ctes:
        cte_sql = ",\n".join(required_ctes.values())
        statement = f"WITH RECURSIVE {cte_sql}\n" + _LEADING_WITH.sub(r"\1,", statement)
    for name, body in _read_sql_files(_SQL_DIR / "macros").items():
        template = "(" + body.replace("\\", "\\\\").replace("$1", r"\1") + ")"
        statement = re.sub(rf"\b{name}\((\w+)\)", template, statement)
    return statement


def _read_sql_files(folder: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8").strip()
        for path in sorted(folder.glob("*.sql"))
    }

"""DuckDB SQL reference implementations that the tests compare job results against.

Each statement is stored in the `sql` directory next to its job and reads the input tables by name.
A `-- uses: a, b` line declares its dependencies on other statements.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements, both for jobs and for shared steps."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained query with all dependencies included as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        (path,) = _PACKAGE_DIR.glob(f"*/sql/{cte_name}.sql")
        sql = path.read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"

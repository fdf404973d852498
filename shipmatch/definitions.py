"""Reference SQL definitions of the results, for validating the Spark jobs on data small enough for DuckDB.

Each definition is a ``<name>.sql`` file next to the code it describes. A ``-- uses: a, b`` line
declares its dependencies on other definitions.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def definition(name: str, *extra_dirs: Path) -> str:
    """Build a single DuckDB query that computes ``name`` from the input tables, with its dependencies as CTEs."""
    sql_files = {
        path.stem: path
        for directory in (PACKAGE_DIR, *extra_dirs)
        for path in directory.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"

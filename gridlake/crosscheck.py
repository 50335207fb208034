"""DuckDB reference queries for validating the output of the Spark jobs.

Each is a file in the `sql` directory next to its Spark query and reads the archive's tables through
views of the same name. A `-- uses: a, b` line includes the queries `a` and `b` as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_load_sql_files())


def build_query(name: str) -> str:
    """Build a self-contained query with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = re.findall(
        r"\w+",
        " ".join(re.findall(r"^-- uses:(.*)$", _load_sql_files()[name], re.MULTILINE)),
    )
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )

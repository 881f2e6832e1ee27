"""Reference SQL queries that define each job's expected output.

If the output of a job `run_x` can be expressed in SQL, an `x.sql` file sits next to its module.
The queries are naive DuckDB implementations over the input tables, written independently of the
Spark code, and the tests compare the two. Shared CTEs are defined in `terms.sql`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_CTE_PATH = Path(__file__).with_name("terms.sql")


def get_sql_definition(job: Callable) -> str | None:
    """Return the full reference query for a `run_...` function, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(
        f"{job.__name__.removeprefix('run_')}.sql"
    )
    return prepend_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def prepend_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query depends on, directly or transitively."""
    required_ctes = []
    for name, cte in reversed(_load_ctes().items()):
        if re.search(rf"\b(?:FROM|JOIN) {name}\b", "\n".join([query, *required_ctes])):
            required_ctes.insert(0, cte)
    return (
        "WITH " + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{query})"
        if required_ctes
        else query
    )


def _load_ctes() -> dict[str, str]:
    matches = re.finditer(
        r"(?ms)^(\w+) AS .*?^\)", _CTE_PATH.read_text(encoding="utf-8")
    )
    return {match[1]: match[0] for match in matches}

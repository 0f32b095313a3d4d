"""Reference definitions of each plan's result, in plain DuckDB SQL over the input tables.

The statements in ``sql/`` favour clarity over scalability and share no code with the Spark jobs. They serve as
documentation, and the tests compare each plan with its statement. A statement can reference any other by its
file name, such as the shared views in ``sql/views``. All timestamps are timezone-naive UTC.
"""

import re
from pathlib import Path

_SQL_FILES = {
    file.stem: file for file in sorted(Path(__file__).with_name("sql").glob("*/*.sql"))
}


def load_sql_definitions() -> dict[str, str]:
    """Load the SQL definition of every plan whose full result is expressible in SQL, keyed by plan name."""
    return {
        name: load_sql_definition(name)
        for name, file in _SQL_FILES.items()
        if file.parent.name != "views"
    }


def load_sql_definition(name: str) -> str:
    """Load the SQL for a plan or view, with all of its dependencies prepended as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{statement})"
        for cte_name, statement in _resolve_dependencies(name).items()
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    statement = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies = {}
    for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
        if source in _SQL_FILES:
            dependencies |= _resolve_dependencies(source)
    return dependencies | {name: statement}

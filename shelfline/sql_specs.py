"""Reference queries in DuckDB SQL that the tests use to verify each job's output.

Each query lives in a ``.sql`` file next to its job. ``{{name}}`` inlines another such file as a
subquery. ``{{source > step}}`` inlines the file ``step`` with ``input_rows`` replaced by
``source``, which may be a SQL file or a table.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _subquery(placeholder: re.Match) -> str:
    source, *steps = (name.strip() for name in placeholder[1].split(">"))
    relation = f"({load_sql(source)})" if source in SQL_FILES else source
    for step in steps:
        relation = f"({load_sql(step).replace('input_rows', relation)})"
    return relation


def expand_sql(template: str) -> str:
    """Replace every placeholder in ``template`` with its subquery."""
    return re.sub(r"\{\{([\w >]+)\}\}", _subquery, template)


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` and expand it into a self-contained query."""
    return expand_sql(SQL_FILES[name].read_text(encoding="utf-8"))

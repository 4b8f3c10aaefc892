"""DuckDB SQL reference implementations of the query plans.

``NAME.sql`` favours clarity over speed and shares no code with the plan ``NAME``, so the two can be
cross-checked. It expects each table in the data folder to be registered as a view of the same name
and returns timezone-naive UTC timestamps. ``{{name}}`` includes the text of ``shared/name.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    """Return the sorted names of the plans that have a SQL implementation."""
    file_names = (path.name for path in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the SQL for the plan ``name``, with includes expanded recursively."""
    template = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8").rstrip()
    return _INCLUDE_PATTERN.sub(lambda match: statement(f"shared/{match[1]}"), template)

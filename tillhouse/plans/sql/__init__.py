"""What the plans return, stated a second time as DuckDB SQL so that tests can compare the two.

The statements expect the snapshot's tables as views under their names. They leave out columns whose
values are open, such as the time of a run.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_SQL_NAME = "_layers"


def _read_sql(name: str) -> str:
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def list_sql_plans() -> list[str]:
    """The names of the plans that have a statement."""
    names = (
        entry.name.removesuffix(".sql")
        for entry in files(__package__).iterdir()
        if entry.name.endswith(".sql")
    )
    return sorted(name for name in names if name != _SHARED_SQL_NAME)


def with_layer_ctes(select: str) -> str:
    """Make the shared definitions of the layers available to a `SELECT`."""
    return f"{_read_sql(_SHARED_SQL_NAME)}\nSELECT * FROM (\n{select}\n)"


def statement(plan: str) -> str:
    """The complete SQL for one of the `stated_plans`."""
    return with_layer_ctes(_read_sql(plan))

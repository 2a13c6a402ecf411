"""DuckDB SQL restating what some named queries return, one ``<query>.sql`` file each.

The statements read the input tables as views named after them; tests compare each query with
its statement.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """``{query name: SQL}`` for every statement shipped with the package."""
    folder = resources.files(__package__)
    return {
        f.name[: -len(".sql")]: f.read_text()
        for f in folder.iterdir()
        if f.name.endswith(".sql")
    }

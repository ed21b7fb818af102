"""DuckDB SQL stating what several reports compute, as a cross-check.

Each file reads the tables as views named after them and returns the same
columns as its report; the tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()

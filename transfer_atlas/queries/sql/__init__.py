"""DuckDB reference implementations of the queries, written independently to verify their results.

Each ``.sql`` file is named for what it computes. Two macros keep them readable: ``{name}`` inlines
another file as a subquery, and ``round_half_up(x, n)`` rounds a double using its decimal string
representation. ``round_half_up`` must be the last call on its line.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)\}")
_ROUNDING_PATTERN = re.compile(r"round_half_up\((.+), (\d)\)")
_ROUNDING_REPLACEMENT = r"round((\1)::VARCHAR::DECIMAL(38, 20), \2)::DOUBLE"


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    filenames = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Expand a SQL file's macros into a self-contained statement over the input tables."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_statement(match[1])})",
        _ROUNDING_PATTERN.sub(_ROUNDING_REPLACEMENT, template),
    )

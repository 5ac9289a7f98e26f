"""DuckDB reference implementations of the named queries, used as expected results in tests.

The SQL is written for clarity rather than scale and expects the input tables as views. A file can
declare dependencies on other files with a ``-- uses: a, b`` line.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return sorted(
        f.name.removesuffix(".sql")
        for f in _SQL_DIR.iterdir()
        if f.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained statement with all of its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_text(cte)})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _text(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _text(name), re.MULTILINE)
    direct_deps = uses_match.group(1).split(", ") if uses_match else []
    return [cte for dep in direct_deps for cte in _resolve_dependencies(dep)] + [name]

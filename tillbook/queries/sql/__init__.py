"""Reference implementations of the queries in plain DuckDB SQL, used as test oracles.

The statements favor simplicity over speed so that they do not share bugs with the Spark code.
They read the input tables as views; ``{{name}}`` is a placeholder for the result of ``name.sql``.
"""

import re
from importlib.resources import files


def render_statement(name: str) -> str:
    """Return the SQL for ``name`` with its dependencies recursively inlined as subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_statement(match[1])})", template
    )


def list_statement_names() -> list[str]:
    """Return the names of all statements, including those used only as subqueries."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )

"""Reference SQL statements that reproduce the jobs' results, for verification with DuckDB.

Each statement is named after its job, is stored in the ``sql`` directory next to it, and reads the
source tables as views. A ``{{name}}`` placeholder expands to another statement as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files


def get_sql_statements() -> dict[str, str]:
    """Return all statements keyed by job name, with placeholders expanded."""
    templates = {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in ("waybill.plans", "waybill.streaming")
        for path in (files(package) / "sql").iterdir()
    }

    def render(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{render(match[1])})", templates[name]
        )

    return {name: render(name) for name in sorted(templates)}

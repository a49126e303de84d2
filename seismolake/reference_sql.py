"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is DuckDB SQL over the landed tables registered
as views under their table names.  The tests run it next to the Spark query
and compare the results; it is a statement of what the query returns, not
how the library computes it.  ``{{name}}`` in a text stands for the rows that the
query of that name returns.
"""

from __future__ import annotations

import re
from importlib import resources


def expand(text: str, texts: dict[str, str]) -> str:
    """``text`` with every ``{{name}}`` replaced by the SQL of that query, as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda name: f"(\n{expand(texts[name[1]], texts)}\n)", text)


def reference_sql_texts() -> dict[str, str]:
    """All reference SQL texts by query name."""
    folder = resources.files("seismolake") / "sql"
    texts = {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
    return {name: expand(text, texts) for name, text in texts.items()}

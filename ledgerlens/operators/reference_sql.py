"""Reference SQL of the report operators, for checking them with an independent engine.

Each ``sql/<name>.sql`` file states in plain SQL what the operator of the
same name returns, over tables registered under their own names.  ``{shaped}``
stands for the shaped ledger (``sql/shaped_ledger.sql``) and other
``{name}`` markers for the reference query of that name.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_MARKER = re.compile(r"\{([a-z_]+)\}")


def _read(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def reference_sql(name: str) -> str | None:
    """The self-contained reference query of ``name``, or None when there is none."""
    text = _read(name)
    if text is None:
        return None

    def expand(match: re.Match) -> str:
        inner = match.group(1)
        sub = _read("shaped_ledger") if inner == "shaped" else reference_sql(inner)
        if sub is None:
            raise KeyError(f"no reference query named {inner}")
        return f"(\n{sub}\n)"

    return _MARKER.sub(expand, text)


def reference_names() -> list[str]:
    """Names of all reference queries (the building block shaped_ledger excluded)."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "shaped_ledger")

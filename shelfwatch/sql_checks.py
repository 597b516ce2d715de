"""Plain-SQL statements of what some jobs return, for cross-checking in tests.

Each ``<name>.sql`` file beside a job's operator states that job's result
in portable SQL over the input tables, registered as views under their own
names.  ``@F@`` stands for the latest-observations query and ``@name@`` for
another statement, so each statement expands into a standalone query.
"""

from __future__ import annotations

import re
from pathlib import Path

_OPERATORS = Path(__file__).parent / "operators"
_PLANS = Path(__file__).parent / "plans"


def _find(name: str) -> Path:
    for folder in (_OPERATORS, _PLANS):
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    raise KeyError(name)


def statement(name: str) -> str:
    """The standalone SQL for ``name`` with referenced statements expanded."""
    text = _find(name).read_text()
    text = text.replace("@F@", "@latest_observations@")
    # The discount statement over the rows that a statement names ``known``.
    text = text.replace("@published_depth@", statement("discount_depth").replace("price_observations", "known")) if "@published_depth@" in text else text
    return re.sub(r"@(\w+)@", lambda m: statement(m.group(1)), text)


def available() -> list[str]:
    names = []
    for folder in (_OPERATORS, _PLANS):
        names += [p.stem for p in folder.glob("*.sql")]
    return sorted(names)

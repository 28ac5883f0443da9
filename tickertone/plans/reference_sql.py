"""SQL restatements of jobs whose result plain SQL can state, kept beside the jobs as .sql files.

They read the raw tables registered as views under their own names and are
used by the test suite to check the Spark jobs on real tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``, with ``{{other}}`` replaced by the text of ``sql/other.sql``."""
    text = (_DIR / f"{name}.sql").read_text()
    for match in re.findall(r"\{\{(\w+)\}\}", text):
        text = text.replace("{{" + match + "}}", reference_sql(match))
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))

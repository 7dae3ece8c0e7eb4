"""Expected-result SQL of queries, for checking results against an independent engine."""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL, from the ``.sql`` files that sit beside each query's code."""
    out = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        out[path.stem] = path.read_text()
    return out

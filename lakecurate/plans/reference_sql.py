"""Reference SQL of the queries whose result plain SQL can state exactly.

Each statement is its own ``<query>.sql`` file beside the plans, written for
DuckDB over the input tables registered as views under their table names.
The test suite runs each statement and compares it with the Spark query.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file beside the plans."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}

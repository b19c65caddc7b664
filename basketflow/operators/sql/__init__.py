"""Reference SQL for the queries, in DuckDB's dialect, written independently of
the DataFrame code as a second statement of what each query returns.

A file may start with ``-- uses: a, b`` to read the result of other files as
named tables; :func:`reference_sql` inlines those as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _raw(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The full SQL of ``name`` over the raw tables, dependencies inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_raw(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _raw(name)
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_raw(dep)}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"

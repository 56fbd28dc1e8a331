"""Reference SQL (DuckDB dialect) stating what several jobs return, for tests.

Each ``sql/<name>.sql`` file is a query over the raw tables registered as views under
their own names.  A first line ``-- uses: a, b`` names the shared steps (other files in
the same folder) it builds on; :func:`reference_sql` inlines them as common table
expressions in dependency order.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(_read(name)):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """The full SQL text of ``name`` with its shared steps inlined."""
    deps: list[str] = []
    _order(name, deps)
    body = _read(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)}\n)" for d in deps)
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of the jobs with reference SQL (shared steps excluded)."""
    shared = {"holidays", "weather_codes", "staged_flights", "staged_weather", "month_weather",
              "matched_weather", "matched_flights", "filled_flights", "dashboard"}
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in shared)

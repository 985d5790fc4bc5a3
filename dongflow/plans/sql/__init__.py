"""Reference SQL (DuckDB dialect) stating what the core tables and analyses return.

Each ``<name>.sql`` file is one SELECT over the raw feed tables and over the
tables it lists on its first line (``-- needs: a, b``). :func:`reference_sql`
resolves those dependencies into a single ``WITH`` query, which the tests run
in DuckDB against the same Parquet files and compare with the Spark result.
"""

from __future__ import annotations

from functools import cache
from importlib import resources


@cache
def _statement(name: str) -> tuple[tuple[str, ...], str]:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    first, _, body = text.partition("\n")
    if not first.startswith("-- needs:"):
        raise ValueError(f"{name}.sql must start with a '-- needs:' line")
    needs = tuple(n.strip() for n in first[len("-- needs:"):].split(",") if n.strip())
    return needs, body.strip()


def available() -> list[str]:
    """Names that have reference SQL."""
    root = resources.files(__package__)
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """One self-contained query computing ``name`` from the raw tables."""
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for dep in _statement(n)[0]:
            visit(dep)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_statement(n)[1]}\n)" for n in order[:-1]]
    body = _statement(name)[1]
    if ctes and body.lstrip().upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n) AS {name}_result"
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body

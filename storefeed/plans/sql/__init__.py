"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them."""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def load(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as handle:
        return handle.read()


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))

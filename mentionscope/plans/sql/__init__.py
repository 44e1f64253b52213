"""DuckDB SQL stating what some jobs return, over the tables registered as views.

Each ``<job>.sql`` file is one query.  A line ``-- include: <part>`` is
replaced by ``<part>.sql``, a block of common table expressions (it ends with
a comma, so the including query continues with its own ``WITH`` items).
"""

from __future__ import annotations

from importlib import resources

INCLUDE = "-- include: "


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    lines = []
    for line in _read(name).splitlines():
        if line.startswith(INCLUDE):
            lines.append(load(line[len(INCLUDE):].strip()).rstrip())
        else:
            lines.append(line)
    return "\n".join(lines) + "\n"


def available() -> list[str]:
    files = resources.files(__package__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and not f.name.startswith("_"))

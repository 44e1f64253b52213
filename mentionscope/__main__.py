"""Command line: list the read-only jobs, print one, or save one as Parquet.

    python -m mentionscope list
    python -m mentionscope show JOB BASE_DIR [ROWS]
    python -m mentionscope save JOB BASE_DIR OUT_DIR
"""

from __future__ import annotations

import inspect
import sys

from mentionscope.plans import catalog
from mentionscope.session import build_session


def jobs() -> dict:
    found = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != catalog.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base_dir"]:
            found[name] = fn
    return found


def main(argv: list[str]) -> int:
    if not argv or argv[0] not in ("list", "show", "save"):
        print(__doc__)
        return 2
    if argv[0] == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    name, base_dir = argv[1], argv[2]
    spark = build_session()
    df = jobs()[name](spark, base_dir)
    if argv[0] == "show":
        df.show(int(argv[3]) if len(argv) > 3 else 20, truncate=80)
    else:
        df.write.mode("errorifexists").parquet(argv[3])
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))

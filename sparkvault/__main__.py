"""Run a job from the command line.

    python -m sparkvault JOB ROOT [--output PATH] [--format parquet|csv] [--show N]

JOB is a job name (see ``python -m sparkvault --list``), ROOT the folder of
feed tables.  The result is written to PATH (replacing it) or, without
``--output``, its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sparkvault.plans import households, incremental, mart_changes, positions, reports, running_profile, timeline, warehouse
from sparkvault.session import build_session
from sparkvault.streaming import jobs as streaming

MODULES = (warehouse, reports, households, incremental, mart_changes, positions, running_profile, timeline, streaming)


def jobs() -> dict:
    """Public functions of the job modules: (spark, root) -> DataFrame."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            written = inspect.unwrap(fn)  # below decorators
            code = written.__code__
            required = code.co_argcount - len(written.__defaults__ or ())
            if (code.co_varnames[:2] == ("spark", "root") and required == 2
                    and fn.__annotations__.get("return") == "DataFrame"):
                found.setdefault(name, fn)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sparkvault")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(available))
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT")
    spark = build_session()
    result = available[args.job](spark, args.root)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

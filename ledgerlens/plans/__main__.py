"""Run one job from the command line.

    python -m ledgerlens.plans <job> <tables_dir> [--output PATH] [--show N]
    spark-submit --py-files ledgerlens.zip -m ledgerlens.plans <job> <tables_dir> --output PATH

With ``--output`` the result is written as Parquet (replacing the folder);
otherwise the first rows are printed.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerlens.plans import jobs
from ledgerlens.session import build_session


def available_jobs() -> dict:
    """Public job functions of :mod:`ledgerlens.plans.jobs` by name."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv=None) -> int:
    """Parse the arguments, run the job and write or print its result."""
    parser = argparse.ArgumentParser(prog="python -m ledgerlens.plans", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; use --list")
    spark = build_session()
    result = known[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job over a folder of stored tables and write its result as Parquet.

    python -m starforge <job> <data_dir> <output_dir> [--master local[8]] [--checkpoint-dir DIR]

``<job>`` is a function name from ``starforge.jobs`` (for example
``refresh_warehouse_full`` or ``market_watch_latest_day``); ``python -m
starforge --list`` prints them.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from starforge.session import build_session

JOB_MODULES = ("staging", "warehouse", "refresh", "reports", "extraction", "handoff", "streaming")


def available_jobs() -> dict:
    jobs = {}
    for name in JOB_MODULES:
        mod = importlib.import_module(f"starforge.jobs.{name}")
        for fn_name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not fn_name.startswith("_") and params == ["spark", "data_dir"]:
                jobs[fn_name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.data_dir or not args.output_dir:
        parser.error("give a known job, a data folder and an output folder (see --list)")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(f"starforge-{args.job}", args.master, **conf)
    jobs[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())

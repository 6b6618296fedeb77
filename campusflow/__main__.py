"""Run one analysis from the command line.

    python -m campusflow list
    python -m campusflow calls_by_week /data/tables year=2017 --show 20
    python -m campusflow delay_bands /data/tables --out /data/out/bands

Jobs that take a folder of Parquet tables (``<table>.parquet`` per
dataset) can be run this way; ``name=value`` pairs set the job's keyword
parameters (numbers are converted).  Results are shown, or written as
Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from campusflow.plans import bikes, candy, devices, employees, fire, flights
from campusflow.session import build_session
from campusflow.streaming import jobs as streams


def data_folder_jobs() -> dict:
    """Public jobs whose first two parameters are ``spark`` and ``data_dir``."""
    found = {}
    for module in (bikes, candy, devices, employees, fire, flights, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if (fn.__module__ != module.__name__ or name.startswith("_")
                    or name.startswith(("load_", "save_"))):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m campusflow")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder of <table>.parquet files")
    parser.add_argument("params", nargs="*", help="name=value job parameters")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--out", help="write the result here as Parquet instead")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    jobs = data_folder_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; try 'list'")
    kwargs = dict(p.split("=", 1) for p in args.params)
    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.data_dir, **{k: _value(v) for k, v in kwargs.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one ready-made job from the command line.

    python -m serialstock <job> <tables-folder> [--out FOLDER] [--format parquet|csv]
                          [--master local[8]] [--show N] [--set name=value ...]

Jobs are the functions of ``serialstock.plans`` (``python -m serialstock --list``).
``--set`` gives a job's parameters. Times (``now``, ``as_of``, ``cutoff``) have to be given.
The result is written to ``--out`` when given, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable
from datetime import datetime

from serialstock.plans import exports, fulfilment, intake, reports
from serialstock.session import build_session
from serialstock.streaming import order_sync_stream, scan_intake_stream, shipped_orders_stream

TIMES = ("now", "as_of", "cutoff")


def available_jobs() -> dict:
    jobs = {}
    for module in (reports, fulfilment, intake, exports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"]:
                jobs[name] = fn
    jobs["order_sync_stream"] = order_sync_stream.run_order_sync_stream
    jobs["scan_intake_stream"] = scan_intake_stream.run_scan_intake_stream
    jobs["shipped_orders_stream"] = shipped_orders_stream.run_shipped_orders_stream
    return jobs


def job_parameters(job: Callable, settings: list[str]) -> dict:
    """Keyword arguments of ``job`` from ``name=value`` texts, typed like its defaults.

    Raises ValueError for an unknown name, an unreadable value, or a missing time.
    """
    known = {name: p.default for name, p in inspect.signature(job).parameters.items()
             if p.default is not inspect.Parameter.empty}
    given = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known:
            raise ValueError(f"unknown parameter {name!r}; the job has {sorted(known)}")
        if isinstance(known[name], datetime):
            given[name] = datetime.fromisoformat(value)
        else:
            given[name] = int(value) if isinstance(known[name], int) else value
    missing = [name for name in TIMES if name in known and name not in given]
    if missing:
        raise ValueError(f"the job needs a time: --set {missing[0]}=<ISO 8601 time>")
    return given


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="serialstock")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    try:
        parameters = job_parameters(jobs[args.job], args.set)
    except ValueError as problem:
        parser.error(str(problem))
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.root, **parameters)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

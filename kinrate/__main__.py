"""Command line: ``python -m kinrate list`` and ``python -m kinrate run JOB DATA_DIR OUT_DIR``."""

from __future__ import annotations

import argparse
import inspect

from kinrate.plans import jobs
from kinrate.session import build_session
from kinrate.streaming import jobs as stream_jobs


def available() -> dict:
    """Every job taking (spark, data_dir), by name."""
    out = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kinrate")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder of the dataset's Parquet tables")
    run.add_argument("out_dir", help="output folder (must not exist)")
    run.add_argument("--run-dir", help="folder that a restartable job keeps its progress in; name it again to resume")
    args = parser.parse_args(argv)
    table = available()
    if args.command == "list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    spark = build_session()
    more = {"run_dir": args.run_dir} if args.run_dir else {}
    if more and "run_dir" not in inspect.signature(table[args.job]).parameters:
        parser.error(f"{args.job} keeps no progress, so it takes no --run-dir")
    table[args.job](spark, args.data_dir, **more).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()

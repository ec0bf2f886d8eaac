"""Command line: list the jobs, or run one over a folder of tables.

    python -m sigflow list
    python -m sigflow run watchlist_match --tables /data/tables --out /out/lines --format text
    python -m sigflow run top_words --tables /data/tables --format show
"""

from __future__ import annotations

import argparse
import sys

from sigflow.jobs import all_jobs
from sigflow.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sigflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder of <name>.parquet tables")
    run.add_argument("--out", help="output folder (not needed for --format show)")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "text", "show"])
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    run.add_argument("--master", default=None, help="Spark master; spark-submit sets it otherwise")
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m sigflow list'")
    if args.format != "show" and not args.out:
        parser.error("--out is needed unless --format show")
    spark = build_session(f"sigflow-{args.job}", master=args.master)
    df = jobs[args.job](spark, args.tables)
    if args.format == "show":
        df.show(50, truncate=False)
    elif args.format == "text":
        if len(df.columns) != 1:
            parser.error(f"{args.job} has {len(df.columns)} columns; text output needs one")
        df.write.mode(args.mode).text(args.out)
    else:
        getattr(df.write.mode(args.mode), args.format)(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

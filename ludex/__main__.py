"""Run one job from the command line.

    python -m ludex JOB SOURCE_DIR [--out PATH] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet (replacing earlier output). ``python -m ludex --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ludex.jobs import analytics, catalog, documents, loads, profiling, prototype, quality, relational, streams

JOB_MODULES = (analytics, catalog, documents, loads, profiling, prototype, quality, relational, streams)


def available_jobs() -> dict:
    """Every public function of the job modules that takes (spark, source_dir)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ludex", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the staged tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master URL (default: the environment's)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.source_dir:
        parser.error("give a job name from --list and a source folder")
    from ludex.session import build_session
    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job by name over a folder of tables.

    python -m saleslane.cli daily_revenue /data/sales --show 20
    python -m saleslane.cli revenue_cube /data/sales --out /data/reports/revenue_cube --checkpoint-dir /shared/ckpt

A job is any function of ``(spark, folder)`` in ``saleslane.plans.reports``,
``saleslane.plans.feed`` or ``saleslane.plans.jobs``.
"""

from __future__ import annotations

import argparse
import inspect

from saleslane.plans import feed, jobs, reports

MODULES = (reports, feed, jobs)


def find_job(name: str):
    """The public ``(spark, folder)`` function called ``name`` in the plan modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and inspect.getmodule(fn) is module:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                return fn
    raise SystemExit(f"unknown job {name!r}; see --list")


def job_names() -> list[str]:
    names = []
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and inspect.getmodule(fn) is module:
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                    names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a saleslane job over a folder of Parquet tables.")
    parser.add_argument("job", nargs="?", help="job name, e.g. daily_revenue")
    parser.add_argument("folder", nargs="?", help="folder holding tx_messages.parquet, tx_documents.parquet, ...")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job output, if the session has none")
    parser.add_argument("--list", action="store_true", help="list job names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if not args.folder:
        parser.error("folder is required")
    from saleslane.session import build_session

    spark = build_session(master=args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = find_job(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Run one job on a registry folder and store its result.

    python -m trialscope plans.cohort.class_summary /data/registry --out /data/out/class_summary
    python -m trialscope plans.sponsors.sponsor_requests /data/registry --out /data/out/req --format csv

The job is ``trialscope.<module>.<name>_job``; its DataFrame is written as
Parquet (default) or as a headed CSV. Without ``--out`` the first rows are
shown.
"""

from __future__ import annotations

import argparse
import importlib

from trialscope.session import build_session
from trialscope.sources.files import save_table, write_csv


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module:
        raise SystemExit("name the job as <module>.<name>, e.g. plans.cohort.class_summary")
    try:
        return getattr(importlib.import_module(f"trialscope.{module}"), f"{name}_job")
    except (ImportError, AttributeError) as err:
        raise SystemExit(f"no job {job}: {err}") from err


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m trialscope", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<name>, e.g. plans.cohort.class_summary")
    parser.add_argument("root", help="folder holding the registry tables as <name>.parquet")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; leave unset on a cluster")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(args.master)
    df = job(spark, args.root)
    if args.out is None:
        df.show(20, truncate=False)
    elif args.format == "csv":
        write_csv(df, args.out)
    else:
        save_table(df, args.out)


if __name__ == "__main__":
    main()

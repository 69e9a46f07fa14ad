"""Run one job from the command line.

    python -m downfield JOB FOLDER [--show N] [--out PATH] [--format parquet|csv|json]

FOLDER holds the source tables. Without ``--out`` the first N rows are shown;
with it the result is written there; the path must not exist yet.
"""

from __future__ import annotations

import argparse

from downfield.catalog import JOBS
from downfield.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="downfield", description="Run a football analytics job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding the source Parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default="local[*]", help="Spark master for a local run")
    args = parser.parse_args(argv)

    cores = args.master.removeprefix("local[").removesuffix("]") if args.master.startswith("local[") else "*"
    spark = local_session("downfield", cores=cores)
    df = JOBS[args.job](spark, args.folder)
    if args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()

"""Run one job from the command line.

    python -m starmart sales_by_month /data/landing --show 20
    python -m starmart build_star /data/landing --target /data/star
    spark-submit --py-files starmart.zip --conf spark.checkpoint.dir=hdfs:///tmp/ckpt \\
        starmart/__main__.py next_sale_gap hdfs:///landing --out hdfs:///reports/next_gap

Jobs are the ``run_<name>`` functions of ``starmart.plans.jobs``; ``--list``
prints their names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import jobs


def job_names() -> list[str]:
    return sorted(n[len("run_"):] for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if n.startswith("run_"))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame | None:
    parser = argparse.ArgumentParser(prog="starmart", description="Run one starmart job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. sales_by_month")
    parser.add_argument("source_dir", nargs="?", help="folder of landed raw tables, or of a stored star")
    parser.add_argument("--target", help="where load and star jobs store tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="print the job names and stop")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return None
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.source_dir:
        parser.error("source_dir is required")
    session = spark or SparkSession.builder.appName(f"starmart {args.job}").getOrCreate()
    run = getattr(jobs, f"run_{args.job}")
    kwargs = {}
    if args.target and "target_dir" in inspect.signature(run).parameters:
        kwargs["target_dir"] = args.target
    result = run(session, args.source_dir, **kwargs)
    if isinstance(result, dict):
        for name, df in result.items():
            print(f"{name}: {df.count()} rows")
        return None
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return result


if __name__ == "__main__":
    main(sys.argv[1:])

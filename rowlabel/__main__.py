"""Run one job on a data folder from the command line.

    python -m rowlabel list
    python -m rowlabel run high_value_customers_job /data/folder --show 20
    python -m rowlabel run classify_from_rule_tables /data/folder --param scenario=churn_watch \\
        --output /shared/out/churn --format parquet

Jobs are the public functions of ``rowlabel.plans``; ``--param`` passes extra
keyword arguments as text. With ``--output`` the result is written (without
being collected); otherwise ``--show`` prints that many rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import assembly, etl, io, labelling, models, orders, scenarios
from .session import local_session
from .sources.writers import write_frame

MODULES = (labelling, scenarios, assembly, etl, orders, io, models)


def jobs() -> dict[str, object]:
    """Every job: public functions of the plan modules taking (spark, data_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _session(cores: int):
    """The submitting cluster's session when launched by spark-submit, else a local one."""
    from pyspark import SparkConf
    from pyspark.sql import SparkSession

    if SparkConf().contains("spark.master"):
        return SparkSession.builder.appName("rowlabel").getOrCreate()
    return local_session(cores)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rowlabel", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--param", action="append", default=[], help="name=value keyword argument")
    run.add_argument("--output", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--cores", type=int, default=8, help="local cores when no cluster session exists")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n\n")[0].replace("\n", " ")
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; try: python -m rowlabel list")
    params = dict(p.split("=", 1) for p in args.param)
    spark = _session(args.cores)
    df = registry[args.job](spark, args.data_dir, **params)
    if args.output:
        write_frame(df, args.output, args.format, "overwrite")
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

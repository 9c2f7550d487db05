"""Run one job from the command line.

    python -m feedpulse JOB DATA_DIR [--as-of YYYY-MM-DD] [--day YYYY-MM-DD] [--output PATH] [--show N]

With ``--output`` the result is written as Parquet (overwriting that path); otherwise the
first rows are printed. ``--list`` prints the available jobs. The session is the one
``spark-submit`` provides, or a local one when run directly.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from feedpulse.plans import catalog


def jobs() -> dict:
    out = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != catalog.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"] and name not in {"default_as_of", "slice_table", "default_mark"}:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="feedpulse", description="Run a feedpulse job over a data folder.")
    p.add_argument("job", nargs="?")
    p.add_argument("data_dir", nargs="?")
    p.add_argument("--as-of", dest="as_of")
    p.add_argument("--day")
    p.add_argument("--output")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--list", action="store_true")
    args = p.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        p.error(f"unknown job or missing data folder; jobs: {', '.join(sorted(available))}")
    fn = available[args.job]
    kwargs = {}
    params = inspect.signature(fn).parameters
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.day and "day" in params:
        kwargs["day"] = args.day
    spark = SparkSession.getActiveSession()
    if spark is None:
        from feedpulse.session import local_session

        spark = local_session()
    df = fn(spark, args.data_dir, **kwargs)
    if isinstance(df, dict):
        for name, part in df.items():
            print(f"== {name}")
            part.show(args.show, truncate=False)
        return 0
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

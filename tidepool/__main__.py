"""Run one query and write its result.

    python -m tidepool logs.daily_log_counts /data/landing /data/reports/daily
    spark-submit --py-files tidepool.zip tidepool/__main__.py \
        changes.current_state /data/landing /data/state/user_info

The query is ``<module>.<function>`` inside ``tidepool.plans``. The output
folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, fn = name.rpartition(".")
    if not module or not fn:
        raise SystemExit(f"query must look like <module>.<function>, got {name!r}")
    try:
        return getattr(importlib.import_module(f"tidepool.plans.{module}"), fn)
    except (ImportError, AttributeError) as e:
        raise SystemExit(f"no query {name!r} in tidepool.plans: {e}") from e


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m tidepool", description=__doc__.split("\n")[0])
    p.add_argument("query", help="<module>.<function> in tidepool.plans, e.g. logs.daily_log_counts")
    p.add_argument("tables_dir", help="folder holding the landed tables as <name>.parquet")
    p.add_argument("output", help="folder to create with the result")
    p.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = p.parse_args(argv)
    fn = resolve(args.query)
    spark = SparkSession.builder.appName(f"tidepool {args.query}").getOrCreate()
    fn(spark, args.tables_dir).write.format(args.format).mode("errorifexists").save(args.output)


if __name__ == "__main__":
    main()

"""Run one job over a folder of tables and write its result as a Parquet table.

    python -m eventlens JOB DATA_DIR OUT_DIR
    python -m eventlens --list
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import eventlens.plans


def jobs() -> dict:
    """Every ``job(spark, data_dir)`` function of the plan modules, by name."""
    found = {}
    for info in pkgutil.iter_modules(eventlens.plans.__path__):
        mod = importlib.import_module(f"eventlens.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == mod.__name__ and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if not (args.data_dir and args.out_dir):
        parser.error("JOB needs DATA_DIR and OUT_DIR")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"eventlens-{args.job}").getOrCreate()
    registry[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out_dir)


if __name__ == "__main__":
    main()

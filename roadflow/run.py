"""Command line: run one job over a tables folder and write its result as Parquet.

    spark-submit --py-files roadflow.zip roadflow/run.py fastest_links /data/tables /data/out/fastest \\
        --param range_start="2026-05-04 07:00:00" --param range_end="2026-05-04 09:00:00"

``python -m roadflow.run --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from roadflow.plans import learn, live, logs, network, stores, streams, topic

_MODULES = (stores, logs, topic, streams, live, network, learn)


def jobs() -> dict:
    """Every public job function of the plans modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    """A parameter from text: int, float, a comma-separated list of those, or the text."""
    if "," in text:
        return [_value(part.strip()) for part in text.split(",")]
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadflow.run", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--param", action="append", default=[], help="job keyword argument as key=value")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir or not args.out:
        parser.error("give a known job, a tables folder and an output path")
    kwargs = dict(p.split("=", 1) for p in args.param)
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"roadflow-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in kwargs.items()})
    result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

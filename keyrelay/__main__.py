"""Run one job over a folder of tables and write its result as Parquet.

    python -m keyrelay party.rows_in_conflict /data/tables /out/conflicts

The job is ``<module>.<function>`` of ``keyrelay.plans`` or
``keyrelay.streaming``; it is called with the session and the tables folder,
and its result is written to the output folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PACKAGES = ("keyrelay.plans", "keyrelay.streaming")


def resolve(job: str):
    """The job function named ``<module>.<function>`` (``party.rows_in_conflict``),
    or by a longer dotted path (``streaming.topics.stream_case_stats``)."""
    module_name, _, func = job.rpartition(".")
    if not module_name or not func:
        raise SystemExit(f"name a job as <module>.<function>, not {job!r}")
    candidates = [f"{package}.{module_name}" for package in PACKAGES]
    candidates += [f"keyrelay.{module_name}", module_name]
    for candidate in candidates:
        if not candidate.startswith("keyrelay."):
            continue
        try:
            module = importlib.import_module(candidate)
        except ModuleNotFoundError:
            continue
        fn = getattr(module, func, None)
        if callable(fn) and not func.startswith("_"):
            return fn
    raise SystemExit(f"no job {job!r} in {', '.join(PACKAGES)}")


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    parser = argparse.ArgumentParser(prog="python -m keyrelay", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. party.rows_in_conflict")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    session = spark or SparkSession.builder.appName(f"keyrelay {args.job}").getOrCreate()
    fn(session, args.tables_dir).write.mode("errorifexists").parquet(args.output)
    return args.output


if __name__ == "__main__":
    main()

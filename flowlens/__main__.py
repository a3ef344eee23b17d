"""Run one job: ``python -m flowlens JOB DATA_DIR [OUTPUT] [--format parquet|console|json]``.

``JOB`` is a job function of ``flowlens.plans`` (for example ``pv_uv_daily``); the
result is written to ``OUTPUT`` in the given format, or printed with ``console``.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

from pyspark.sql import SparkSession

import flowlens.plans
from flowlens.config import apply_defaults
from flowlens.sinks.table import write_result


def find_job(name: str):
    """The job function called ``name`` in the plan modules."""
    for info in pkgutil.iter_modules(flowlens.plans.__path__):
        module = importlib.import_module(f"flowlens.plans.{info.name}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and name.islower():
            return job
    raise SystemExit(f"no job named {name!r} in flowlens.plans")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flowlens", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "console", "json"])
    args = parser.parse_args(argv)
    if args.format != "console" and not args.output:
        parser.error("an output folder is needed unless --format console")
    spark = apply_defaults(SparkSession.builder.appName(f"flowlens-{args.job}").getOrCreate())
    write_result(find_job(args.job)(spark, args.data_dir), args.output, args.format)


if __name__ == "__main__":
    main()

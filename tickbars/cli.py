"""Run one job over a folder of tables from the command line.

    python -m tickbars <job> <data_dir> [--out PATH] [--show N] [--param key=value ...]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet.  Parameters are passed to the job as strings (dates and times in
ISO form).
"""

from __future__ import annotations

import argparse
import inspect
import re

from pyspark.sql import SparkSession

from tickbars.plans import bars, pages, tiers
from tickbars.streaming import jobs as streams


def available_jobs() -> dict:
    """Every job function of the plans and streaming modules, by name."""
    found = {}
    for module in (pages, bars, tiers, streams):
        for name in module.__all__:
            fn = getattr(module, name)
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _parse_param(text: str, annotation) -> object:
    key, _, value = text.partition("=")
    if annotation in (int, "int"):
        return key, int(value)
    if annotation in (float, "float"):
        return key, float(value)
    if "," in value or re.match("(tuple|list|Sequence|Iterable)", str(annotation)):
        return key, tuple(int(v) if v.lstrip("-").isdigit() else v for v in value.split(","))
    return key, value


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tickbars", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--param", action="append", default=[])
    args = parser.parse_args(argv)

    job = jobs[args.job]
    annotations = {n: p.annotation for n, p in inspect.signature(job).parameters.items()}
    kwargs = dict(_parse_param(p, annotations.get(p.partition("=")[0])) for p in args.param)
    spark = SparkSession.builder.appName(f"tickbars-{args.job}").getOrCreate()
    result = job(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

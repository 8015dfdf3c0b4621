"""Command-line runner for the jobs.

    python -m farebox list
    python -m farebox run monthly_zone_revenue --data /data/trips --show 20
    python -m farebox run hourly_zone_revenue --data /data/trips --out /data/reports/hourly \\
        --param since="2021-01-01 00:00:00"

A job is any public function of a module in ``farebox.plans`` that can be called
with ``spark`` and ``sf_dir`` alone.  ``--out`` writes the result as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

from farebox import plans


def discover_jobs() -> dict[str, Callable]:
    """Jobs of the plan modules, by function name."""
    found: dict[str, Callable] = {}
    for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(info.name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters
            needed = [name for name, p in params.items() if p.default is p.empty and p.kind != p.VAR_KEYWORD]
            if needed == ["spark", "sf_dir"]:
                found[attr] = fn
    return found


def _parse_params(fn: Callable, items: list[str]) -> dict[str, object]:
    """``name=value`` pairs, each value converted to the type of the
    parameter's default (int, float or bool); other values stay text."""
    defaults = {name: p.default for name, p in inspect.signature(fn).parameters.items()}
    out: dict[str, object] = {}
    for item in items:
        key, _, value = item.partition("=")
        default = defaults.get(key)
        if isinstance(default, bool):
            out[key] = value.strip().lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[key] = int(value)
        elif isinstance(default, float):
            out[key] = float(value)
        else:
            out[key] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farebox", description="Run taxi-trip jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the input tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    run.add_argument("--param", action="append", default=[], help="job parameter name=value")
    args = parser.parse_args(argv)

    jobs = discover_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m farebox list'", file=sys.stderr)
        return 2
    from farebox.session import build_session

    spark = build_session(args.master)
    job = jobs[args.job]
    result = job(spark, args.data, **_parse_params(job, args.param))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0

"""Command line: run one job over a folder of tables.

    python -m meritmap list
    python -m meritmap enrich_cached /data/results --out /shared/runs/2025-06 [--show 20]

The job's result is written as Parquet to ``--out``/result (or only counted
when no ``--out`` is given); jobs that write snapshots, CSV files or layers
put them below ``--out`` as well.
"""

from __future__ import annotations

import argparse
import inspect

from meritmap import jobs
from meritmap.session import build_session

ALIASES = {"value_after_label": "value_after_label_query",
           "value_by_pattern": "value_by_pattern_query",
           "extract_address": "extract_address_query"}


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "folder"]:
            names.append(next((k for k, v in ALIASES.items() if v == name), name))
    return sorted(names)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="meritmap")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="new output folder")
    parser.add_argument("--master", help="Spark master (default: from the environment)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return
    spark = build_session(args.master)
    fn = getattr(jobs, ALIASES.get(args.job, args.job))
    kwargs = {}
    params = inspect.signature(fn).parameters
    if args.out and "out_dir" in params:
        kwargs["out_dir"] = f"{args.out}/job"
    elif args.out and "state_dir" in params:
        kwargs["state_dir"] = f"{args.out}/state"
    result = fn(spark, args.folder, **kwargs)
    if args.out:
        result.write.parquet(f"{args.out}/result")
        print(f"wrote {args.out}/result")
    else:
        print(f"{result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

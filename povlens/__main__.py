"""Command line: list jobs, run one over a folder of raw exports, or build the warehouse.

    python -m povlens list
    python -m povlens run decile_ratio /data/exports --show 15
    python -m povlens run country_indicators /data/exports --write /data/out/ci --format parquet
    python -m povlens build /data/exports /data/warehouse --database poverty
"""

from __future__ import annotations

import argparse
import inspect

from povlens import jobs


def _job_names() -> list[str]:
    return sorted(
        n
        for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="povlens")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list runnable jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=_job_names())
    run.add_argument("data_dir", help="folder holding one Parquet table per raw export")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--write", help="write the result to this folder instead of printing")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    build = sub.add_parser("build", help="build and store every table")
    build.add_argument("data_dir")
    build.add_argument("out_dir")
    build.add_argument("--database")
    build.add_argument(
        "--quarantine", action="store_true", help="set aside survey rows lacking a year or population instead of failing"
    )
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    if args.cmd == "list":
        for name in _job_names():
            summary = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:34s} {summary[0] if summary else ''}")
        return

    from povlens.session import get_session

    spark = get_session("povlens", master=args.master)
    if args.cmd == "run":
        df = getattr(jobs, args.job)(spark, args.data_dir)
        if args.write:
            from povlens.sources.io import write_csv, write_parquet

            (write_csv if args.format == "csv" else write_parquet)(df, args.write)
        else:
            df.show(args.show, truncate=False)
    else:
        from povlens.plans.warehouse import RawExports, build_warehouse

        raw = RawExports(spark, args.data_dir)
        build_warehouse(spark, raw, args.out_dir, args.database, quarantine=args.quarantine).show()


if __name__ == "__main__":
    main()

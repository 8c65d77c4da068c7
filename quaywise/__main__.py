"""Command line: run one job over a folder of Parquet source tables.

    python -m quaywise songplays_fact /data/sources --out /data/out/songplays
    python -m quaywise music_warehouse /data/sources --show

Jobs that publish tables (the warehouse, lookup and upsert jobs) create their
own database; the rows they return (row counts, or the resulting table) are
written to ``--out`` as Parquet or printed with ``--show``.
"""

from __future__ import annotations

import argparse

from quaywise.plans import history, logs, music, music_reports, rental, rental_updates, traffic
from quaywise.session import build_session

JOBS = {
    name[: -len("_job")]: getattr(module, name)
    for module in (music, music_reports, rental, rental_updates, history, traffic, logs)
    for name in dir(module)
    if name.endswith("_job") and callable(getattr(module, name))
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quaywise", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir", help="folder holding the source tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", action="store_true", help="print up to 50 result rows")
    parser.add_argument("--master", default=None, help="Spark master; default from the environment")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    result = JOBS[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()

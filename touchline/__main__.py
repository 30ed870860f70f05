"""Run one named job from the command line.

    python -m touchline JOB SOURCE_DIR [--out PATH] [--show N] [--master URL]

JOB is a function of ``touchline.queries`` (for example
``win_rate_by_possession`` or ``build_star_schema``); SOURCE_DIR holds one
Parquet file per source table.  With ``--out`` the result is written there
as Parquet (the folder must not exist); otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from touchline import queries
from touchline.session import build_session


def jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv=None) -> int:
    available = jobs()
    p = argparse.ArgumentParser(prog="python -m touchline", description="Run a touchline job.")
    p.add_argument("job", choices=sorted(available))
    p.add_argument("source_dir")
    p.add_argument("--out")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--master", default=None, help="Spark master; by default the launcher's (local when run directly)")
    args = p.parse_args(argv)
    spark = build_session(args.master)
    df = available[args.job](spark, args.source_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

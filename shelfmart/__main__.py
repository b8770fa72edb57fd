"""Command line: run one job on a folder of raw exports and show its result.

    python -m shelfmart <job> <raw_dir> [--rows N] [--out PATH] [--version V]

``--out`` writes the result as Parquet instead of showing it.  ``--version``
names the warehouse version to read: ``latest`` (the default), ``loaded`` for the
first load, or a number from the warehouse's log.  The session
needs ``spark.checkpoint.dir`` (pass it with spark-submit ``--conf``).
"""

from __future__ import annotations

import argparse

from shelfmart.plans import jobs
from shelfmart.plans.warehouse import LATEST, VERSION_SETTING
from shelfmart.session import build_session


def main() -> None:
    names = sorted(n[:-4] for n in jobs.__all__)
    parser = argparse.ArgumentParser(prog="shelfmart")
    parser.add_argument("job", choices=names)
    parser.add_argument("raw_dir")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--version", default=LATEST)
    args = parser.parse_args()
    spark = build_session(f"shelfmart-{args.job}", conf={VERSION_SETTING: args.version})
    result = getattr(jobs, f"{args.job}_job")(spark, args.raw_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

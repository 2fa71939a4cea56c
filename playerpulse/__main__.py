"""Run one job of the study from the command line.

    python -m playerpulse JOB DATA_DIR [--out PATH] [--show N]

With ``--out`` the result is written as Parquet to PATH (which must not exist yet);
otherwise the first rows are printed. ``python -m playerpulse --list`` names every job.
"""

from __future__ import annotations

import argparse
import sys

from playerpulse.catalog import JOBS
from playerpulse.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="playerpulse", description="Run one player-engagement job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            print(name)
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job from --list and the data folder")
    spark = build_session(app_name=f"playerpulse-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

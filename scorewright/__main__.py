"""Command line: ``python -m scorewright <job> <data_dir> [--out DIR] [--master URL]``.

Runs one job on a data folder and writes its result as CSV (or shows the
first rows with ``--show``).
"""

from __future__ import annotations

import argparse
import sys

from scorewright.session import build_session


def _registry():
    from scorewright.plans import jobs
    from scorewright.streaming import jobs as streams

    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))]
    reg = {n: getattr(jobs, n) for n in names if getattr(getattr(jobs, n), "__module__", "") == jobs.__name__}
    reg.update({n: getattr(streams, n) for n in dir(streams)
                if not n.startswith("_") and getattr(getattr(streams, n), "__module__", "") == streams.__name__})
    for name in ("grade_course_files", "valid_inputs"):
        reg.pop(name, None)
    return reg


def main(argv: list[str] | None = None) -> int:
    reg = _registry()
    parser = argparse.ArgumentParser(prog="scorewright", description=__doc__)
    parser.add_argument("job", choices=sorted(reg))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as CSV below this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    df = reg[args.job](spark, args.data_dir)
    if args.out:
        from scorewright.sources.csv_files import write_csv

        print(write_csv(df, args.out))
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

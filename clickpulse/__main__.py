"""Run one job from the command line.

    python -m clickpulse hot_categories --input /data/logs --param n=10 --output /data/out/hot
    python -m clickpulse --list

Without ``--output`` the first rows are printed.  ``--checkpoint-dir`` sets
``spark.checkpoint.dir`` when the cluster configuration does not.
"""

from __future__ import annotations

import argparse
import sys


def _value(text: str):
    """A number, a list for a text with commas, or the text itself."""
    if "," in text:
        return [_value(item) for item in text.split(",")]
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickpulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--input", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints, if not configured")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)

    from clickpulse.catalog import JOBS
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS or not args.input:
        parser.error("name a known job and give --input")

    from clickpulse.session import CHECKPOINT_CONF, build_session
    extra = {CHECKPOINT_CONF: args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, f"clickpulse-{args.job}", **extra)
    params = dict(p.split("=", 1) for p in args.param)
    result = JOBS[args.job](spark, args.input, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

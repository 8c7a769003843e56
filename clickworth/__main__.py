"""Command line: run one named job over a delivery folder and write its result.

    python -m clickworth list
    python -m clickworth <job> <data_dir> <output_path> [--format parquet|csv] [--master local[8]]

``<job>`` is any ``<name>_job`` function of the plan and streaming modules, e.g.
``session_profile``, ``daily_activity`` or ``three_model_stack_submission``.  ``<output_path>`` must be new.
"""

from __future__ import annotations

import argparse
import sys

from clickworth.plans import (
    activity, baskets, cleaning, features, folds, history, modelling, profiles, quality, restoration, scoring, sequences,
    submission, summaries, validation,
)
from clickworth.runtime import build_session
from clickworth.streaming import profiles as streaming, scores

MODULES = (profiles, features, activity, baskets, history, quality, cleaning, restoration, sequences, folds, summaries,
           submission, modelling, validation, scoring, streaming, scores)


def jobs() -> dict:
    """Every ``<name>_job`` function of the job modules, by name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_") and callable(getattr(module, attr)):
                found.setdefault(attr[:-4], getattr(module, attr))
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickworth", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name}\t{(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.data_dir or not args.output:
        parser.error("give a job from `list`, a data folder and an output path")
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.format == "csv" and result.columns == ["user_session", "session_value"]:
        submission.write_submission_csv(result, args.output)
        return 0
    writer = result.write
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line and show its answer.

    python -m cellarlake                      # list the jobs
    python -m cellarlake JOB FEEDS_DIR [ROWS] # run JOB over the feeds in FEEDS_DIR
"""

from __future__ import annotations

import inspect
import sys

from . import jobs
from .session import build_session


def _jobs() -> dict[str, object]:
    return {name.removesuffix("_job"): fn for name, fn in inspect.getmembers(jobs)
            if name.endswith("_job") and inspect.isfunction(fn)}


def main(argv: list[str]) -> int:
    available = _jobs()
    if len(argv) < 2 or argv[0] not in available:
        print(__doc__)
        print("jobs:", ", ".join(sorted(available)))
        return 0 if not argv else 2
    spark = build_session()
    rows = int(argv[2]) if len(argv) > 2 else 20
    available[argv[0]](spark, argv[1]).show(rows, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))

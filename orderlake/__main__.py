"""Command-line runner: ``python -m orderlake JOB RAW_DIR [--out OUT_DIR] [--run-ts TS]``.

Under ``spark-submit`` the master and resources come from the submit
command; run directly, the session defaults to local mode.  The job's
result table is printed (up to ``--show`` rows).  The exit code is 1 when the
job's run table holds a failed step, so that a scheduler sees the failure.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from orderlake.plans import jobs
from orderlake.session import build_session

def _runnable(fn) -> bool:
    """A job taking the session and the raw folder, everything else optional."""
    params = list(inspect.signature(fn).parameters.values())
    return ([p.name for p in params[:2]] == ["spark", "raw_dir"]
            and all(p.default is not inspect.Parameter.empty for p in params[2:]))


# Jobs that can be run by name (database jobs need a connection URL and are
# called from code instead).
RUNNABLE = {
    name: fn for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    and _runnable(fn)
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(RUNNABLE))
    parser.add_argument("raw_dir")
    parser.add_argument("--out", dest="out_dir")
    parser.add_argument("--run-ts", help="run stamp, 'yyyy-mm-dd hh:mm:ss'")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--allow-failed-checks", action="store_true",
                        help="go on with a refresh when quality checks fail")
    args = parser.parse_args(argv)
    fn = RUNNABLE[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.out_dir and "out_dir" in params:
        kwargs["out_dir"] = args.out_dir
    if args.run_ts and "run_ts" in params:
        kwargs["run_ts"] = datetime.fromisoformat(args.run_ts)
    if args.allow_failed_checks and "fail_on_check" in params:
        kwargs["fail_on_check"] = False
    spark = build_session(args.master)
    result = fn(spark, args.raw_dir, **kwargs)
    result.show(args.show, truncate=False)
    if "step_name" in result.columns:
        return int(not result.filter("status = 'FAIL'").isEmpty())
    return 0


if __name__ == "__main__":
    sys.exit(main())

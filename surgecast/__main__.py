"""Command line: run a named job over a data folder and write its output.

    python -m surgecast list
    python -m surgecast run hourly_surcharge --data /path/to/tables --out /path/to/output

``run`` writes the result as Parquet to ``--out/<job>/table``.  Jobs with
other outputs (CSV copies, quarantine tables, route tables, GeoJSON files)
write those beside it.  The folder ``--out/<job>`` must be new.
"""

from __future__ import annotations

import argparse
import inspect

from surgecast.plans import jobs
from surgecast.session import local_session
from surgecast.sources import writers

def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def run(name: str, data_dir: str, out_dir: str, master: str) -> None:
    spark = local_session(f"surgecast-{name}", cores=master)
    fn = getattr(jobs, name)
    out = f"{out_dir.rstrip('/')}/{name}"
    if "out" in inspect.signature(fn).parameters:
        fn(spark, data_dir, out=out).count()
    else:
        writers.write_result(fn(spark, data_dir), f"{out}/table")
    spark.stop()


def main() -> None:
    parser = argparse.ArgumentParser(prog="surgecast", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the job names")
    r = sub.add_parser("run", help="run one job and write its output")
    r.add_argument("job", choices=job_names())
    r.add_argument("--data", required=True, help="folder holding the input tables as Parquet")
    r.add_argument("--out", required=True, help="output folder")
    r.add_argument("--cores", default="*", help="local cores when no cluster master is configured")
    args = parser.parse_args()
    if args.cmd == "list":
        print("\n".join(job_names()))
    else:
        run(args.job, args.data, args.out, args.cores)


if __name__ == "__main__":
    main()

"""Run one job from the command line and write its result as Parquet.

    python -m tallybook billing_report /data/billing /out/billing_report [--master local[8]]
    python -m tallybook billing_run /data/billing /out/report --accounts 1078,1100 --cutoff 2025-01-01 --max-months 50
    python -m tallybook rollback billing_users billing_order_forms
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tallybook import jobs
from tallybook.session import build_session
from tallybook.sources.catalog import drop_table


def job_names() -> list[str]:
    """Every job that takes a session and a data folder."""
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__
                  and f.__code__.co_varnames[:2] == ("spark", "data_dir"))


def ids(text: str) -> tuple[int, ...] | None:
    """``1078,1100`` as numbers; ``all`` stands for no limit."""
    return None if text == "all" else tuple(int(i) for i in text.split(",") if i.strip())


def parse(argv: list[str]) -> tuple[argparse.Namespace, dict]:
    """The arguments of a job and the run parameters that were given for it."""
    parser = argparse.ArgumentParser(prog="python -m tallybook", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding one <table>.parquet dataset per table")
    parser.add_argument("out_dir", help="where the result is written as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the cluster's")
    parser.add_argument("--accounts", dest="account_ids", type=ids, help="accounts to bill, e.g. 1078,1100, or all")
    parser.add_argument("--cutoff", help="bill approvals from this time on, e.g. 2024-01-01")
    parser.add_argument("--excluded", type=ids, help="task categories that are never billed, e.g. 5,9,15")
    parser.add_argument("--max-months", type=int, help="bill only the first listed months of a contract")
    given = [a for a in argv if a.startswith("--")]
    args = parser.parse_args(argv)
    options = {"account_ids": "--accounts", "cutoff": "--cutoff", "excluded": "--excluded", "max_months": "--max-months"}
    parameters = {name: getattr(args, name) for name, flag in options.items() if any(g.split("=")[0] == flag for g in given)}
    unknown = [options[name] for name in parameters if name not in inspect.signature(getattr(jobs, args.job)).parameters]
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(unknown)}")
    return args, parameters


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and write its result, or drop the named tables."""
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["rollback"]:
        spark = build_session("tallybook-rollback")
        for table in argv[1:]:
            drop_table(spark, table)
    else:
        args, parameters = parse(argv)
        spark = build_session(f"tallybook-{args.job}", master=args.master)
        getattr(jobs, args.job)(spark, args.data_dir, **parameters).write.mode("overwrite").parquet(args.out_dir)
    spark.stop()


if __name__ == "__main__":
    main()

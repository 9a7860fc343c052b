"""Run one query over a tables folder from the command line.

    python -m tidemark report.folder_summary /data/mailbox --show 20
    python -m tidemark report.folder_summary /data/mailbox --start 2025-01-20 --end 2025-01-31 --folder Inbox
    python -m tidemark triage.route_messages /data/mailbox --out /data/out/decisions

The query is ``<module>.<function>`` from ``tidemark.plans`` (``ingest``,
``report`` or ``triage``); every such function takes (spark, tables_dir).
With ``--out`` the result is written as Parquet, otherwise rows are shown.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

from pyspark.sql import SparkSession

MODULES = ("ingest", "report", "triage")


def resolve(name: str):
    """The query function named ``<module>.<function>``; exits with a message if unknown."""
    module, _, function = name.partition(".")
    if module not in MODULES or not function or function.startswith("_"):
        raise SystemExit(f"query must be <{'|'.join(MODULES)}>.<function>, got {name!r}")
    fn = getattr(importlib.import_module(f"tidemark.plans.{module}"), function, None)
    if not callable(fn):
        raise SystemExit(f"no query {function!r} in tidemark.plans.{module}")
    return fn


def available() -> list[tuple[str, str]]:
    """Every query as (name, first docstring line)."""
    out = []
    for module in MODULES:
        mod = importlib.import_module(f"tidemark.plans.{module}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                out.append((f"{module}.{name}", (inspect.getdoc(fn) or "").split("\n")[0]))
    return out


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the query and show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", nargs="?", help="<module>.<function>, e.g. report.folder_summary")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the mailbox tables")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    selection = parser.add_argument_group("report panels")
    selection.add_argument("--start", type=dt.date.fromisoformat, help="first day, YYYY-MM-DD")
    selection.add_argument("--end", type=dt.date.fromisoformat, help="last day, YYYY-MM-DD")
    selection.add_argument("--folder", dest="folders", action="append", help="only this folder; may be repeated")
    parser.add_argument("--max-messages", type=int, help="for triage.scan_unread: only the newest messages")
    args = parser.parse_args(argv)
    if args.list:
        for name, doc in available():
            print(f"{name:48s} {doc}")
        return
    if not args.query or not args.tables_dir:
        parser.error("a query and a tables folder are required")
    fn = resolve(args.query)
    options = {k: v for k in ("start", "end", "folders", "max_messages") if (v := getattr(args, k)) is not None}
    accepted = set(inspect.signature(fn).parameters)
    if "selection" in accepted:
        accepted |= {"start", "end", "folders"}
    if refused := sorted(set(options) - accepted):
        parser.error(f"{args.query} does not take {', '.join(refused)}")
    spark = SparkSession.builder.appName(f"tidemark {args.query}").getOrCreate()
    result = fn(spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

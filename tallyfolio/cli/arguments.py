"""CLI subcommand and option definitions."""

import argparse
from collections.abc import Callable
from datetime import date, datetime

from tallyfolio.catalog import discover_queries
from tallyfolio.cli import actions


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The parsed options expose the command's handler as ``action``."""
    parser = argparse.ArgumentParser(
        prog="tallyfolio", description="Reconcile hotel claims with payment orders."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    now = datetime.now().replace(microsecond=0)

    def add_command(
        name: str, action: Callable, with_as_of: bool = False, with_strict: bool = False
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(
            action=action, source=None, table=None, output=None, stop_after=None
        )
        sub.add_argument(
            "--book", required=True, metavar="FOLDER", help="where the book is kept"
        )
        if action not in (actions.run_query, actions.run_sql, actions.run_export):
            source_group = sub.add_mutually_exclusive_group()
            source_group.add_argument(
                "--source",
                metavar="FOLDER",
                help="the tables that a new book starts with",
            )
            source_group.add_argument(
                "--table",
                nargs=2,
                action="append",
                metavar=("NAME", "PATH"),
                help="one such table",
            )
        if with_as_of:
            sub.add_argument(
                "--as-of",
                type=datetime.fromisoformat,
                default=now,
                metavar="TIME",
                help="default: now",
            )
        if with_strict:
            sub.add_argument(
                "--strict",
                action="store_true",
                help="fail rather than set bad rows aside",
            )
        return sub

    sub = add_command("reconcile", actions.run_reconcile, with_as_of=True)
    mode_group = sub.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--with-reports",
        action="store_true",
        help="also publish the remittance and the audit trail",
    )
    mode_group.add_argument(
        "--instalments",
        type=int,
        metavar="N",
        help="commit in N parts, or resume such a run",
    )
    sub.add_argument(
        "--stop-after",
        type=int,
        metavar="N",
        help="end this attempt after N instalments",
    )
    sub = add_command("catch-up", actions.run_catch_up)
    sub.add_argument(
        "--first-day", type=date.fromisoformat, required=True, metavar="DAY"
    )
    sub.add_argument(
        "--last-day", type=date.fromisoformat, required=True, metavar="DAY"
    )
    add_command("retry", actions.run_retry, with_as_of=True)
    add_command("admit", actions.run_admit)
    sub = add_command("merge-feed", actions.run_merge_feed)
    sub.add_argument(
        "--checked",
        action="store_true",
        help="quarantine the versions that break a table rule",
    )
    add_command("close", actions.run_close, with_as_of=True)

    sub = add_command(
        "statements", actions.run_statements, with_as_of=True, with_strict=True
    )
    sub.add_argument("--only", metavar="LOCATOR", help="decide this statement alone")
    sub.add_argument(
        "--exact-case", action="store_true", help="let the case of booking codes count"
    )
    add_command("by-status", actions.run_by_status, with_as_of=True)
    for name, action in (
        ("reload", actions.run_reload),
        ("restore", actions.run_restore),
    ):
        sub = add_command(name, action, with_as_of=name == "restore", with_strict=True)
        sub.add_argument(
            "--dump", required=True, metavar="FOLDER", help="the three import tables"
        )
    sub = add_command("repair", actions.run_repair)
    sub.add_argument(
        "--undo", type=int, metavar="REPAIR", help="the number of a repair"
    )
    add_command("link", actions.run_link)
    add_command("migrate", actions.run_migrate, with_strict=True)
    add_command("cut-over", actions.run_cut_over, with_as_of=True, with_strict=True)

    add_command("check", actions.run_check)
    add_command("rebuild", actions.run_rebuild)
    add_command("backfill", actions.run_backfill)
    sub = add_command("archive", actions.run_archive)
    sub.add_argument(
        "--cutoff", type=datetime.fromisoformat, required=True, metavar="TIME"
    )
    add_command("compact", actions.run_compact).add_argument("name", metavar="TABLE")
    sub = add_command("profile", actions.run_profile)
    sub.add_argument("--exact", action="store_true", help="count rather than estimate")

    sub = add_command("model", actions.run_model)
    sub.add_argument("name", choices=actions.MODELS)
    sub.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        default=now,
        help="learn from rows before this time",
    )
    sub = add_command("stream", actions.run_stream, with_as_of=True)
    sub.add_argument("job", choices=actions.STREAMS)
    sub.add_argument("--follow", nargs="+", required=True, metavar="FOLDER")
    sub.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute' or so",
    )
    add_command("relay", actions.run_relay).add_argument(
        "--to", required=True, metavar="FOLDER"
    )

    sub = add_command("query", actions.run_query, with_as_of=True)
    sub.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    sub.add_argument(
        "--output", metavar="FOLDER", help="write the whole result to this new folder"
    )
    sub = add_command("sql", actions.run_sql)
    sub.add_argument("statement", metavar="QUERY")
    sub.add_argument(
        "--output", metavar="FOLDER", help="write the whole result to this new folder"
    )
    sub = add_command("export", actions.run_export)
    sub.add_argument("name", metavar="TABLE")
    sub.add_argument(
        "--output", metavar="FOLDER", help="write the whole table to this new folder"
    )
    return parser

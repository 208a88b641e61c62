"""Subcommand and argument definitions for the CLI."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import datetime

from rollkeeper.catalog import all_queries
from rollkeeper.cli import commands
from rollkeeper.corrections.members import OMISSION_LIMIT
from rollkeeper.sources.feed_lines import LINE_PARSERS
from rollkeeper.sources.status_tables import ARCHIVE, CURRENT, HISTORY
from rollkeeper.sources.tables import UPSERT_MODES

_RUN_ID_HELP = "names the run; a finished one isn't repeated"


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rollkeeper", description="Member eligibility status on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *arg_adders: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_arguments in (_add_store_args, *arg_adders):
            add_arguments(subparser)
        return subparser

    command = add_command(
        "sponsor",
        commands.apply_sponsor,
        _add_feed_args,
        _add_event_args,
        _add_undoable_arg,
    )
    command.add_argument("--sponsor-id", required=True)
    preview_help = "before any write, print that many derived statuses, stored rows and changes; 20 if left open"
    command.add_argument(
        "--preview",
        type=int,
        nargs="?",
        const=20,
        default=0,
        metavar="ROWS",
        help=preview_help,
    )

    command = add_command(
        "nightly", commands.apply_night, _add_feed_args, _add_undoable_arg
    )
    command.add_argument(
        "--runs",
        required=True,
        help="Parquet table of sponsor_id, event_id and started_at",
    )
    command.add_argument("--night-id", required=True, help=_RUN_ID_HELP)
    command.add_argument(
        "--mend",
        action="store_true",
        help="first put mistyped keys and misspelled flags right",
    )
    command.add_argument(
        "--termination-limit",
        type=float,
        help="hold deliveries that end a larger share of members",
    )

    command = add_command("files", commands.apply_files, _add_event_args)
    command.add_argument("--folder", required=True)
    command.add_argument("--line-format", required=True, choices=LINE_PARSERS)

    command = add_command("watch", commands.watch_inbox)
    command.add_argument("--inbox", required=True)
    command.add_argument(
        "--every",
        help="such as '5 minutes'; without it, stop when the inbox is worked off",
    )

    add_command("backlog", commands.apply_backlog, _add_feed_args)
    add_command("queue", commands.apply_queue, _run).add_argument(
        "--writes", required=True
    )

    add_command("reinstate", commands.reinstate, _add_feed_args, _add_event_args)
    add_command("refresh", commands.refresh_attributes, _add_feed_args, _add_event_args)
    command = add_command(
        "terminate-omitted", commands.terminate_omitted, _add_feed_args, _add_event_args
    )
    command.add_argument(
        "--limit",
        type=float,
        default=OMISSION_LIMIT,
        help="spare sponsors who omit a larger share",
    )

    command = add_command("undo", commands.undo, _run)
    command.add_argument(
        "--undo-rows", required=True, help="the folder that the run's report gives"
    )
    command.add_argument("--sponsor-id", help="take back only this sponsor's rows")

    add_command("repair", commands.repair, _run)
    add_command("rebuild", commands.rebuild, _run)
    add_command("rollback", commands.roll_back, _run, _add_cutoff_arg)
    add_command("compact", commands.compact, _run)
    add_command("archive", commands.archive, _run, _add_cutoff_arg)
    add_command("redact", commands.redact, _run, _add_cutoff_arg)
    add_command("unused", commands.list_unused)

    command = add_command("import", commands.copy_in)
    command.add_argument("--from-current")
    command.add_argument("--from-history")
    command.add_argument("--from-format", default="parquet")

    command = add_command("export", commands.copy_out, _add_output_args)
    command.add_argument(
        "--table", default=CURRENT, choices=(CURRENT, HISTORY, ARCHIVE)
    )
    command.add_argument("--where", help="a SQL condition on the rows")

    command = add_command("extract", commands.write_extract, _add_output_args)
    command.add_argument(
        "--last-sent",
        help="an export of the table as last sent; without it, all are added",
    )

    subparsers.add_parser("queries", help=commands.list_queries.__doc__)
    command = subparsers.add_parser("query", help=commands.run_query.__doc__)
    command.add_argument("name", choices=all_queries(), metavar="NAME")
    command.add_argument(
        "--data", required=True, help="folder with the input tables as <name>.parquet"
    )
    command.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are printed",
    )
    return parser


def _add_store_args(command: ArgumentParser) -> None:
    group = command.add_argument_group("where the tables are")
    group.add_argument(
        "--store",
        required=True,
        help="folder of the journal and, by default, of the tables",
    )
    group.add_argument(
        "--flat",
        action="store_true",
        help="don't partition a new current table by sponsor",
    )
    group.add_argument(
        "--current-upsert",
        choices=UPSERT_MODES,
        help="needed unless the table is plain files",
    )
    for name in (CURRENT, HISTORY):
        group.add_argument(
            f"--{name}-table",
            metavar="NAMESPACE.NAME",
            help="a catalog table, instead of the below",
        )
        group.add_argument(
            f"--{name}-format",
            default="parquet",
            help="a file format or the name of a connector",
        )
        group.add_argument(f"--{name}-location")
        group.add_argument(
            f"--{name}-option",
            type=_option,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )


def _add_feed_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--feed", required=True, help="location of the delivered records"
    )
    command.add_argument("--feed-format", default="parquet")
    command.add_argument(
        "--feed-option", type=_option, action="append", default=[], metavar="NAME=VALUE"
    )


def _add_event_args(command: ArgumentParser) -> None:
    command.add_argument("--event-id", required=True, help=_RUN_ID_HELP)
    command.add_argument(
        "--run-time", type=datetime.fromisoformat, help="UTC; by default the present"
    )


def _add_undoable_arg(command: ArgumentParser) -> None:
    command.add_argument(
        "--undoable",
        action="store_true",
        help="keep the rows that the command undo needs",
    )


def _run(command: ArgumentParser) -> None:
    command.add_argument("--run-id", required=True, help=_RUN_ID_HELP)


def _add_cutoff_arg(command: ArgumentParser) -> None:
    command.add_argument(
        "--cutoff", required=True, type=datetime.fromisoformat, help="UTC"
    )


def _add_output_args(command: ArgumentParser) -> None:
    command.add_argument("--output", required=True, help="a new folder")
    command.add_argument("--output-format", default="parquet")


def _option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value

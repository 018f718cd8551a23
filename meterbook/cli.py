"""The command line: what a scheduler, an alerting system or an operator calls."""

import argparse
import logging
import os
import pkgutil
import signal
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import fields
from datetime import UTC, datetime, timedelta
from threading import Event
from typing import NoReturn

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from meterbook import catalog
from meterbook.functions.clock import WEEK, TimeRange
from meterbook.functions.text import JSON_OUTPUT
from meterbook.operators.freshness import STATES
from meterbook.operators.usage import GROUP_BY_COLUMNS
from meterbook.plans import acceptance, backfill, cycle, monitoring, quality, reports
from meterbook.session import build_session
from meterbook.settings import Settings
from meterbook.workspace import Workspace

log = logging.getLogger(__name__)

FATAL_EXIT_CODE = 1
UNREADABLE_STATUS_EXIT_CODE = 3


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterbook").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    if options.command is None:
        for name, job in sorted(catalog.jobs().items()):
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return 0
    try:
        given = {field.name for field in fields(Settings)} & vars(options).keys()
        settings = Settings(**{name: getattr(options, name) for name in given})
        return options.command(
            Workspace(build_session(), options.data, settings), options
        )
    except Exception:
        log.exception("fatal error")
        return (
            UNREADABLE_STATUS_EXIT_CODE
            if options.command is _watchdog
            else FATAL_EXIT_CODE
        )


def _run(workspace: Workspace, options: argparse.Namespace) -> int:
    """Run any job, and show its result or write it to a new folder."""
    _write_or_show(_call_job(catalog.jobs()[options.job], workspace), options)
    return 0


def _sql(workspace: Workspace, options: argparse.Namespace) -> int:
    """Query token_usage, rollup_watermark, watchdog_status and quarantine with Spark SQL."""
    _write_or_show(workspace.sql(options.query), options)
    return 0


def _cycle(workspace: Workspace, options: argparse.Namespace) -> int:
    """Collect the last closed hour. Ends with 0, 2 after a source error, or 1 after a fatal one."""
    custom = [pkgutil.resolve_name(factory)() for factory in options.custom]
    report = _call_job(
        cycle.collection_cycle, workspace, enabled=options.sources, custom=custom
    )
    report.show(report.count(), truncate=False)
    verified = _verify(workspace, options) if options.verify else 0
    return report.first().exit_code or verified


def _catchup(workspace: Workspace, options: argparse.Namespace) -> int:
    """Load the windows that skipped or failed cycles left due, and count them by reason."""
    custom = [pkgutil.resolve_name(factory)() for factory in options.custom]
    rows = _call_job(
        cycle.collection_catch_up, workspace, enabled=options.sources, custom=custom
    )
    _print_json(rows.groupBy("source_system", "load_reason").count())
    return 0


def _accept(workspace: Workspace, options: argparse.Namespace) -> int:
    """Bring an installation up and judge it. Ends with 0 if every check passes, else 1."""
    checks = _call_job(
        acceptance.deployment_acceptance, workspace, enabled=options.sources
    )
    checks.show(truncate=False)
    return 0 if checks.filter("NOT passed").isEmpty() else 1


def _verify(workspace: Workspace, options: argparse.Namespace) -> int:
    """Check the fact table. Ends with 0 if it passes, else 1."""
    verdict = _call_job(quality.verification_run, workspace)
    _print_json(verdict)
    return verdict.first().exit_code


def _watchdog(workspace: Workspace, options: argparse.Namespace) -> int:
    """Read the recorded states. Ends with 0, 1 (stale source), 2 (worker down) or 3 (no table)."""
    verdict = _call_job(
        monitoring.watchdog_verdict, workspace, look_ahead=[timedelta(0)]
    ).first()
    if options.json:
        _print_json(monitoring.status_document(workspace, workspace.recorded_status()))
    log.info(
        "%s", ", ".join(f"{verdict[f'{state}_count']} {state}" for state in STATES)
    )
    report = _call_job(monitoring.watchdog_report, workspace)
    for line in report.filter("alert_line IS NOT NULL").toLocalIterator():
        log.warning("stale: %s", line.alert_line)
    if verdict.heartbeat_stale or not verdict.heartbeat_seen:
        log.error(
            "the heartbeat is %s", "overdue" if verdict.heartbeat_seen else "missing"
        )
    return verdict.exit_code


def _report(workspace: Workspace, options: argparse.Namespace) -> int:
    """Print the usage endpoint's answer as one JSON document, a group at a time."""
    period = TimeRange(
        options.start or workspace.now - WEEK, options.end or workspace.now
    )
    request = {name: getattr(options, name) for name in ("group", "source", "provider")}
    answer = _call_job(reports.usage_report, workspace, period=period, **request)
    print('{"rows":[', end="")
    for number, row in enumerate(
        _json_lines(answer.filter("NOT is_summary").drop("is_summary"))
    ):
        print("," if number else "", row, sep="", end="")
    total = answer.filter("is_summary").select(
        "input_tokens", "output_tokens", "cost_usd"
    )
    print(f'],"summary":{next(_json_lines(total))}}}')
    return 0


def _stream(workspace: Workspace, options: argparse.Namespace) -> int:
    """Process the files that have landed since the last run, once or until terminated."""
    job = catalog.streams()[options.name](workspace)
    if options.every is None:
        job.drain()
    else:
        stop = Event()
        signal.signal(signal.SIGTERM, lambda *_: stop.set())
        job.follow(options.every, stop)
    return 0


def _watch(workspace: Workspace, options: argparse.Namespace) -> int:
    """Watch a source, change its staleness budget, or pause or resume its alerts."""
    monitoring.watch_source(workspace, options.source, options.budget, options.pause)
    return 0


def _rewind(workspace: Workspace, options: argparse.Namespace) -> int:
    """Set proxy watermarks back, so that the next backfill redoes the windows since then."""
    backfill.rewind_watermarks(workspace, options.to, options.users)
    return 0


def _superseded(workspace: Workspace, options: argparse.Namespace) -> int:
    """List the data folders of a table that recent versions no longer need."""
    for folder in workspace.table(options.table).superseded_folders(options.keep):
        print(folder)
    return 0


def _call_job(
    job: catalog.Job, workspace: Workspace, **parameters: object
) -> DataFrame:
    return job(
        workspace.spark, workspace.landing.path, workspace.settings, **parameters
    )


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _print_json(documents: DataFrame) -> None:
    for text in _json_lines(documents):
        print(text)


def _json_lines(rows: DataFrame) -> Iterator[str]:
    return (
        row[0]
        for row in rows.select(to_json(struct("*"), JSON_OUTPUT)).toLocalIterator()
    )


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        """Exit with a code of its own; the usual 2 means a source error or a dead worker here."""
        self.print_usage(sys.stderr)
        self.exit(os.EX_USAGE, f"{self.prog}: error: {message}\n")


def _build_common_parser() -> argparse.ArgumentParser:
    """The options of every command. Those that aren't given keep the defaults of ``Settings``."""
    parser = _Parser(add_help=False, argument_default=argparse.SUPPRESS)
    add = parser.add_argument
    add("--data", required=True, help="folder of the landed inputs")
    add(
        "--warehouse", help="folder of the stored tables; without it the run is a trial"
    )
    add(
        "--now",
        type=_instant,
        default=None,
        help="ISO time of the run; default: the clock",
    )
    add("--history-start", type=_instant, help="ISO time at which collection began")
    for name in ("lag", "window-width", "backfill-cap", "retention"):
        add(f"--{name}", type=_minutes, metavar="MINUTES")
    add("--stale-after-hours", type=int)
    add("--default-user", help="identity for inputs that name none")
    add("--checked-by", help="name that freshness rows are signed with")
    add("--quiet", action="store_true", help="log only warnings and errors")
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(prog="meterbook", description="Without a command, lists the jobs.")
    parser.set_defaults(command=None, quiet=False)
    commands = parser.add_subparsers()

    def command(action: Callable[[Workspace, argparse.Namespace], int]) -> Callable:
        name = action.__name__.lstrip("_")
        purpose = action.__doc__
        sub = commands.add_parser(name, help=purpose, parents=[_build_common_parser()])
        sub.set_defaults(command=action)
        return sub.add_argument

    add_to_run = command(_run)
    add_to_sql = command(_sql)
    add_to_run("job", choices=sorted(catalog.jobs()), metavar="JOB")
    add_to_sql("query")
    for add in (add_to_run, add_to_sql):
        add("--output", help="new folder for the result, as Parquet")
        add("--rows", type=int, default=20, help="how many rows to show")

    add_to_cycle = command(_cycle)
    add_to_catchup = command(_catchup)
    for add in (add_to_cycle, add_to_catchup, command(_accept)):
        add("--sources", nargs="+", help="source systems to run; default: all")
    for add in (add_to_cycle, add_to_catchup):
        add(
            "--custom",
            nargs="+",
            default=[],
            metavar="MODULE:CLASS",
            help="further sources",
        )
    add_to_cycle(
        "--verify", action="store_true", help="check the fact table afterwards"
    )

    command(_verify)
    command(_watchdog)("--json", action="store_true", help="print the summary as JSON")

    add = command(_report)
    add("--from", dest="start", type=_instant, help="default: a week ago")
    add("--to", dest="end", type=_instant, help="exclusive; default: now")
    add("--group", choices=GROUP_BY_COLUMNS, default="provider")
    add("--source")
    add("--provider")

    add = command(_stream)
    add("name", choices=sorted(catalog.streams()))
    add(
        "--every",
        type=_minutes,
        metavar="MINUTES",
        help="keep running, with this pause",
    )

    add = command(_watch)
    add("source")
    add("--budget", type=_minutes, metavar="MINUTES")
    add("--pause", metavar="REASON", help="leave out to resume")

    add = command(_rewind)
    add("--to", type=_instant, required=True)
    add("--users", nargs="+", default=[], help="default: all")

    add = command(_superseded)
    add("table")
    add(
        "--keep",
        type=int,
        default=10,
        help="how many of the latest versions stay readable",
    )
    return parser

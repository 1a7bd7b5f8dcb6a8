"""The command line: `python -m perigee COMMAND`, or the same arguments to `spark-submit`."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from perigee.analyses import ANALYSES, run_analysis
from perigee.config import load_settings
from perigee.jobs import find_jobs
from perigee.operators.layout import cluster_table
from perigee.plans import evolution, gold, runs
from perigee.plans.catalogue import load_catalogue
from perigee.plans.corrections import deduplicate_facts
from perigee.plans.lake import Lake
from perigee.plans.maintenance import maintain_lake
from perigee.plans.reload import reload_windows
from perigee.plans.rollback import roll_back
from perigee.plans.runlog import FAILED, Attempt
from perigee.session import build_session
from perigee.sources.table import Table
from perigee.streaming.catalogue import STREAMS, start_stream


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 1 if a window or table failed, otherwise 0."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("perigee").setLevel(logging.INFO)
    return arguments.command(arguments) or 0


def load(arguments: Namespace) -> int:
    """Load the window at the cursor through bronze, silver and gold."""
    return _print_attempts(runs.load_next_window(_build_lake(arguments)))


def catch_up(arguments: Namespace) -> int:
    """Load window after window up to the run date, or until one cannot be loaded."""
    lake = _build_lake(arguments)
    return _print_attempts(runs.catch_up(lake, through=lake.settings.run_date))


def backfill(arguments: Namespace) -> int:
    """Load every landed batch up to the run date, stepping over gaps."""
    lake = _build_lake(arguments)
    return _print_attempts(runs.backfill(lake, through=lake.settings.run_date))


def reload(arguments: Namespace) -> int:
    """Load a range of past windows again, adding what is missing and leaving the cursor alone."""
    return _print_attempts(
        reload_windows(_build_lake(arguments), arguments.first, arguments.last)
    )


def rollback(arguments: Namespace) -> None:
    """Remove the batches from a date on, and set the cursor back to it."""
    print(
        json.dumps(
            {"cursor": roll_back(_build_lake(arguments), arguments.to).isoformat()}
        )
    )


def catalogue(arguments: Namespace) -> int:
    """Refresh the dimension from the service's catalogue, and list the chains that broke."""
    broken = load_catalogue(_build_lake(arguments))
    for chain in broken.toLocalIterator():
        print(json.dumps(chain.asDict()))
    return int(not broken.isEmpty())


def redescribe(arguments: Namespace) -> None:
    """Describe every asteroid anew from the landed lookups, to fill newly configured columns."""
    evolution.backfill_descriptions(_build_lake(arguments))


def stream(arguments: Namespace) -> None:
    """Run a stream over the landing folder, once or at an interval."""
    start_stream(
        _build_lake(arguments), arguments.name, arguments.every
    ).awaitTermination()


def adopt(arguments: Namespace) -> None:
    """Start an empty lake from the silver tables and run log of another loader."""
    runs.adopt(_build_lake(arguments), arguments.folder)


def deduplicate(arguments: Namespace) -> None:
    """Leave one silver fact per asteroid and instant."""
    lake = _build_lake(arguments)
    deduplicate_facts(lake.silver_approaches, lake.repairs)


def refresh_gold(arguments: Namespace) -> None:
    """Mend the mart's rows of the asteroids that it lacks or describes out of date."""
    gold.refresh_stale_asteroids(
        _build_lake(arguments), per_batch=not arguments.rebuilt
    )


def rebuild_gold(arguments: Namespace) -> None:
    """Overwrite the mart from all of silver."""
    lake = _build_lake(arguments)
    gold.rebuild_mart(lake, lake.silver_approaches.read(), lake.silver_asteroids.read())


def maintain(arguments: Namespace) -> int:
    """Compact every table and list the replaced files whose retention is over."""
    lake = _build_lake(arguments)
    reports = maintain_lake(lake.spark, lake.settings)
    for table_report in reports:
        print(json.dumps(table_report._asdict()))
    return int(any(table_report.error for table_report in reports))


def cluster(arguments: Namespace) -> None:
    """Rewrite a table so that rows close in the given columns share files."""
    cluster_table(
        Table(build_session(), arguments.table),
        arguments.columns,
        where=arguments.where,
    )


def report(arguments: Namespace) -> None:
    """Run an audit, report or model on the lake, and show or save its result."""
    _write_or_show(
        run_analysis(_build_lake(arguments), arguments.name), arguments.output
    )


def jobs(arguments: Namespace) -> None:
    """List the jobs that `run` knows."""
    for name, job in find_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def run(arguments: Namespace) -> None:
    """Run one job over a folder of extracts, and show or save its result."""
    _write_or_show(
        find_jobs()[arguments.job](build_session(), arguments.folder), arguments.output
    )


def _build_parser() -> ArgumentParser:
    on_lake, dated, with_result = (ArgumentParser(add_help=False) for _ in range(3))
    on_lake.add_argument("--config", required=True, help="the lake's TOML settings")
    dated.add_argument("--run-date", type=date.fromisoformat, help="yyyy-mm-dd")
    with_result.add_argument(
        "--output", help="a new folder to save the whole result in"
    )

    parser = ArgumentParser(
        prog="perigee", description="Load and analyse close approaches."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Namespace], int | None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        own = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        own.set_defaults(command=command, run_date=None)
        return own

    for command in (load, catch_up, backfill, catalogue):
        add(command, on_lake, dated)
    reloading = add(reload, on_lake)
    for bound in ("first", "last"):
        reloading.add_argument(
            bound, type=date.fromisoformat, help=f"the {bound} batch to reload"
        )
    add(rollback, on_lake).add_argument(
        "to", type=date.fromisoformat, help="the first bad batch"
    )
    streaming = add(stream, on_lake)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument("--every", help='an interval such as "10 minutes"')
    add(adopt, on_lake).add_argument(
        "folder", help="the folder of extracts to take over"
    )
    for command in (deduplicate, redescribe, rebuild_gold, maintain):
        add(command, on_lake)
    refreshing = add(refresh_gold, on_lake)
    refreshing.add_argument(
        "--rebuilt", action="store_true", help="count as rebuild-gold does"
    )
    clustering = add(cluster)
    clustering.add_argument("table", help="the table's folder")
    clustering.add_argument("columns", nargs="+")
    clustering.add_argument(
        "--where", help="a SQL filter for the partitions to rewrite"
    )
    reporting = add(report, on_lake, with_result)
    reporting.add_argument(
        "name", choices=ANALYSES, metavar="NAME", help="one of %(choices)s"
    )
    add(jobs)
    running = add(run, with_result)
    running.add_argument(
        "job", choices=find_jobs(), metavar="JOB", help="see `perigee jobs`"
    )
    running.add_argument("folder", help="the folder of extracts")
    return parser


def _build_lake(arguments: Namespace) -> Lake:
    settings = load_settings(arguments.config)
    settings = replace(settings, run_date=arguments.run_date or settings.run_date)
    return Lake(build_session(conf=settings.spark), settings)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        Table(result.sparkSession, output).save(result, mode="error")
    else:
        result.show(truncate=False)


def _print_attempts(attempts: Sequence[Attempt]) -> int:
    for attempt in attempts:
        print(json.dumps(attempt._asdict(), default=str))
    return int(any(attempt.status == FAILED for attempt in attempts))

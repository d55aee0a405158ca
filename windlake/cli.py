"""Build, audit and query the warehouse under a root folder."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from windlake.catalogue import get_all_queries
from windlake.errors import WindlakeError
from windlake.operators.frames import cached
from windlake.periods import FIRST_MONTH, LATEST_MONTH
from windlake.plans.adoption import import_warehouse, read_parquet_warehouse
from windlake.plans.build import STAGES, run_build
from windlake.plans.republished import sync_published_files
from windlake.plans.totals import control_totals
from windlake.quality.audit import COMPLETENESS_THRESHOLD, audit_warehouse
from windlake.quality.files import count_landed_files
from windlake.quality.integrity import check_key_integrity
from windlake.reports.generation import DAILY, MONTHLY, project_generation
from windlake.reports.projects import (
    sample_plant_mapping,
    get_project_locations,
    count_rows_by_project,
)
from windlake.reports.restrictions import restrictions_by_reason
from windlake.session import get_session
from windlake.sources.inputs import InputTables
from windlake.sources.lake import PORTFOLIO_PLANTS, Lake
from windlake.sources.landing import land_months
from windlake.streaming.ingest import FileIngest
from windlake.streaming.runtime import StreamTarget

_MAX_DISPLAY_ROWS = 1000


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print or write its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("windlake").setLevel(args.log_level)
    spark = get_session()
    try:
        result = args.command(Lake(spark, args.root), args)
    except WindlakeError as error:
        print(f"windlake: {error}", file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)
    return 0


def _show(result: DataFrame) -> None:
    with cached(result.limit(_MAX_DISPLAY_ROWS + 1)) as preview:
        preview.show(_MAX_DISPLAY_ROWS, truncate=False)
        if preview.count() > _MAX_DISPLAY_ROWS:
            print(
                "windlake: there are more rows; --output stores them all",
                file=sys.stderr,
            )


def _land(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Extract monthly files from the publisher's archive tables into the raw folders."""
    archive = InputTables(lake.spark, args.archive)
    return land_months(
        archive.files, archive.lines, lake.raw_root, args.start, args.end
    )


def _follow(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Land and parse new and republished CSV files from a publisher's folder."""
    return sync_published_files(lake, args.publisher)


def _adopt(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Validate five externally written Parquet tables and import them as the warehouse."""
    import_warehouse(read_parquet_warehouse(lake.spark, args.source), lake)
    return check_key_integrity(lake.warehouse())


def _build(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Build and audit the warehouse from raw/<feed>/*.csv and registry.csv."""
    run_build(
        lake,
        args.threshold,
        first_stage=args.from_stage,
        fresh_from=args.fresh_from,
        formats=args.instant_format,
    )
    return control_totals(lake)


def _audit(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Check the warehouse's schema, freshness, physical rules and completeness."""
    return audit_warehouse(lake.warehouse(), args.threshold, args.fresh_from)


def _integrity(lake: Lake, _args: argparse.Namespace) -> DataFrame:
    """Check the warehouse's key uniqueness and referential integrity."""
    return check_key_integrity(lake.warehouse())


def _coverage(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Show which months have files in the raw folders."""
    return count_landed_files(lake, args.start, args.end)


def _ingest(lake: Lake, _args: argparse.Namespace) -> DataFrame:
    """Incrementally ingest new raw files into one table per feed."""
    ingest = FileIngest(lake.raw_root, StreamTarget(lake.spark, f"{lake.root}/ingest"))
    ingest.start().awaitTermination()
    return ingest.summary()


def _projects(lake: Lake, _args: argparse.Namespace) -> DataFrame:
    """List the projects with their state and subsystem."""
    return get_project_locations(lake.warehouse())


def _generation(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Sum a project's verified generation per month or day."""
    return project_generation(
        lake.warehouse(), args.project, args.start, args.end, args.grain
    )


def _restrictions(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Sum restricted hours and lost energy by reason."""
    return restrictions_by_reason(lake.warehouse(), args.project, args.start, args.end)


def _mapping(lake: Lake, _args: argparse.Namespace) -> DataFrame:
    """Show the first rows of the plant-to-project mapping."""
    return sample_plant_mapping(lake.table(PORTFOLIO_PLANTS).read())


def _rows(lake: Lake, _args: argparse.Namespace) -> DataFrame:
    """Count the readings of each project."""
    return count_rows_by_project(lake.table(PORTFOLIO_PLANTS).read())


def _query(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a root folder of typed input tables."""
    return get_all_queries()[args.name](lake.spark, lake.root)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="windlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "root", help="the root folder: a path or any URI that Spark reads"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--log-level", default="INFO", choices=["INFO", "WARNING", "ERROR"]
        )
        return subparser

    land = add_command("land", _land)
    coverage = add_command("coverage", _coverage)
    land.add_argument(
        "archive", help="the folder with feed_files.parquet and feed_lines.parquet"
    )
    for command_parser in (land, coverage):
        command_parser.add_argument(
            "--start", type=date.fromisoformat, default=FIRST_MONTH
        )
        command_parser.add_argument(
            "--end", type=date.fromisoformat, default=LATEST_MONTH
        )

    build = add_command("build", _build)
    audit = add_command("audit", _audit)
    build.add_argument(
        "--from-stage", choices=STAGES, default=STAGES[0], help="resume from here"
    )
    build.add_argument(
        "--instant-format", action="append", help="a Spark pattern; repeatable"
    )
    for command_parser in (build, audit):
        command_parser.add_argument(
            "--threshold", type=float, default=COMPLETENESS_THRESHOLD
        )
        command_parser.add_argument(
            "--fresh-from", type=date.fromisoformat, default=LATEST_MONTH
        )

    generation = add_command("generation", _generation)
    restrictions = add_command("restrictions", _restrictions)
    generation.add_argument("project")
    generation.add_argument("--grain", choices=[MONTHLY, DAILY], default=MONTHLY)
    restrictions.add_argument("--project")
    for command_parser in (generation, restrictions):
        command_parser.add_argument(
            "--start", help="inclusive; a date alone means midnight"
        )
        command_parser.add_argument(
            "--end", help="inclusive; a date alone means midnight"
        )

    add_command("follow", _follow).add_argument(
        "publisher", help="the folder with <feed>/*.csv"
    )
    add_command("adopt", _adopt).add_argument(
        "source", help="the tables' folder, outside the root"
    )
    add_command("projects", _projects)
    add_command("mapping", _mapping)
    add_command("rows", _rows)
    add_command("integrity", _integrity)
    add_command("ingest", _ingest)

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="one of those below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {job.__doc__}" for name, job in get_all_queries().items()
    )
    return parser

"""Command-line interface: ``python -m pitchledger``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchledger.jobs import (
    analysis,
    cleaning,
    dashboard,
    end_to_end,
    extraction,
    landing,
    live,
    loading,
    modelling,
    quality,
)
from pitchledger.plans.reports import DEFAULT_TOP_N, SELECT_ALL, Selection
from pitchledger.session import build_session
from pitchledger.sources.csv_files import write_csv
from pitchledger.sources.relational import read_published
from pitchledger.sources.sql_stores import get_configured_store
from pitchledger.sources.tables import write_table
from pitchledger.stages.export import export_reports
from pitchledger.stages.ingest import ingest

JOB_MODULES = (
    extraction,
    landing,
    cleaning,
    loading,
    end_to_end,
    dashboard,
    analysis,
    quality,
    live,
    modelling,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def _build_session_from_args(args: argparse.Namespace) -> SparkSession:
    return build_session(
        args.local, **dict(setting.split("=", 1) for setting in args.conf)
    )


def _build_selection(args: argparse.Namespace) -> Selection:
    return Selection(
        teams=tuple(args.team),
        nationalities=tuple(args.nationality),
        seasons=tuple(args.season),
        competition=args.competition,
        top_n=args.top_n,
    )


def _list(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    cli_options = {
        "out_dir": args.out,
        "selection": _build_selection(args),
        "literal": args.literal,
    }
    options = {
        name: value
        for name, value in cli_options.items()
        if value and value != SELECT_ALL
    }
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} takes no {' or '.join(sorted(unsupported))}.")
    result_df = job(_build_session_from_args(args), args.data_dir, **options)
    if args.save is None:
        result_df.show(50, truncate=40)
    elif args.save.endswith(".csv"):
        write_csv(result_df, args.save)
    else:
        write_table(result_df, args.save)


def _ingest(args: argparse.Namespace) -> None:
    files_df = ingest(
        _build_session_from_args(args),
        args.folder,
        args.data_dir,
        args.league,
        args.season,
    )
    print(f"team_files now holds {files_df.count()} files.")


def _export(args: argparse.Namespace) -> None:
    export_reports(
        read_published(get_configured_store(_build_session_from_args(args))),
        args.out,
        _build_selection(args),
    )


def _result_path(path: str) -> str:
    if not path.endswith((".csv", ".parquet")):
        raise argparse.ArgumentTypeError("must end in .csv or .parquet")
    return path


def _build_parser() -> argparse.ArgumentParser:
    repeatable = {"action": "append", "default": []}
    parser = argparse.ArgumentParser(
        prog="pitchledger", description="Football data on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **repeatable
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    selection_parser = argparse.ArgumentParser(add_help=False)
    for filter_name in ("team", "nationality", "season"):
        selection_parser.add_argument(
            f"--{filter_name}", help=f"select a {filter_name}; repeatable", **repeatable
        )
    selection_parser.add_argument(
        "--competition", help="count only this competition's results"
    )
    selection_parser.add_argument(
        "--top-n", type=int, default=DEFAULT_TOP_N, help="length of rankings"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[selection_parser], help="run a job and show its result"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("data_dir", help="folder of input tables")
    run_parser.add_argument("--out", help="folder for what the job writes")
    run_parser.add_argument(
        "--save", type=_result_path, help="save the result as this .csv or .parquet"
    )
    run_parser.add_argument(
        "--literal", action="store_true", help="read '1 (4)' as 0 and not as 1"
    )
    run_parser.set_defaults(command=_run)

    ingest_parser = subparsers.add_parser(
        "ingest", help="add team folders of CSV to the team_files table"
    )
    ingest_parser.add_argument(
        "folder", help="holds a folder per team, or the CSV files themselves"
    )
    ingest_parser.add_argument("data_dir", help="folder of input tables")
    for partition_key in ("league", "season"):
        ingest_parser.add_argument(
            f"--{partition_key}",
            help=f"needed unless a folder {partition_key}=NAME gives it",
        )
    ingest_parser.set_defaults(command=_ingest)

    export_parser = subparsers.add_parser(
        "export", parents=[selection_parser], help="report from the SQL store"
    )
    export_parser.add_argument("out", help="folder for the ten CSV reports")
    export_parser.set_defaults(command=_export)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.command(args)

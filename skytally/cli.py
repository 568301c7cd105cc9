"""The command line: run a stage of a deployment, or any query on a folder of tables."""

import argparse
import inspect
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skytally.catalog import discover_queries
from skytally.deployment import Deployment
from skytally.jobs.aggregate import aggregate
from skytally.jobs.cities import onboard_cities
from skytally.jobs.ingest import ingest
from skytally.jobs.load import load
from skytally.jobs.poll import poll
from skytally.session import build_session
from skytally.sources.city_files import read_city_lines
from skytally.sources.topics import read_topics
from skytally.streaming.runtime import RunPolicy
from skytally.streaming.wall_clock import summarize_by_processing_time


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    elif args.command == "run":
        _run_query(spark or build_session(), args)
    else:
        _run_stage(Deployment.read(spark or build_session(), args.deployment), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = discover_queries()[args.name]
    if args.workspace and "out_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{args.name} keeps nothing between runs and takes no --workspace"
        )
    query_kwargs = {"out_dir": args.workspace} if args.workspace else {}
    result_df = query(spark, args.data_dir, **query_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _run_stage(deployment: Deployment, args: argparse.Namespace) -> None:
    workspace = deployment.workspace
    match args.command:
        case "poll":
            if not deployment.endpoints:
                raise SystemExit(f"{args.deployment} has no [endpoints] to poll")
            poll(deployment.cities(), deployment.endpoints, deployment.responses())
            while args.pause is not None:
                time.sleep(args.pause)
                poll(deployment.cities(), deployment.endpoints, deployment.responses())
        case "ingest":
            ingest(
                deployment.cities(),
                deployment.responses(),
                workspace,
                patience=deployment.inputs.patience,
                pace=RunPolicy(args.every),
            )
        case "aggregate":
            aggregate(
                workspace.topics("messages"),
                workspace,
                windows=deployment.windows,
                pace=RunPolicy(args.every),
                debug=args.debug,
            )
        case "clock":
            topics = workspace.topics("messages")
            summarize_by_processing_time(
                topics, workspace, deployment.windows, debug=args.debug
            )
        case "load":
            load(
                workspace.topics("summaries"), workspace, retry_delay_s=args.retry_delay
            )
        case "cities":
            lines_df = read_city_lines(workspace.spark, args.csv)
            responses = read_topics(deployment.responses())
            updated_df = onboard_cities(
                lines_df, workspace, deployment.cities(), responses
            )
            updated_df.groupBy("action").count().show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("skytally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparsers.add_parser("list", help="list the queries")
    run_parser = subparsers.add_parser("run", help="run a query on a folder of tables")
    run_parser.add_argument("name", choices=discover_queries(), metavar="name")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--workspace", help="folder for its tables and progress (default: a new one)"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result (default: show the first rows)"
    )

    def add_stage_parser(name: str, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "deployment", help="TOML file that describes the deployment"
        )
        return subparser

    poll_parser = add_stage_parser(
        "poll", "ask both endpoints about every city and land the responses"
    )
    poll_parser.add_argument(
        "--pause", type=float, help="keep polling, resting this many seconds"
    )
    ingest_parser = add_stage_parser(
        "ingest", "publish landed responses to the raw topics"
    )
    aggregate_parser = add_stage_parser(
        "aggregate", "publish means per window of sending time"
    )
    for subparser in (ingest_parser, aggregate_parser):
        subparser.add_argument(
            "--every", help="keep running at this interval, such as '30 seconds'"
        )
    clock_parser = add_stage_parser(
        "clock", "keep publishing means per window of processing time instead"
    )
    for subparser in (aggregate_parser, clock_parser):
        subparser.add_argument(
            "--debug", action="store_true", help="print readings and summaries"
        )
    load_parser = add_stage_parser("load", "append new summaries to the two tables")
    load_parser.add_argument(
        "--retry-delay", type=float, default=300, metavar="SECONDS"
    )
    add_stage_parser("cities", "apply a CSV file to the city list").add_argument("csv")
    return parser

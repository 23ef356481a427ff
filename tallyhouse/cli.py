"""Command-line interface: `tallyhouse job <name> ...` and `tallyhouse query <name> <data_dir>`.

Job arguments are derived from the function signature: required parameters are positional, the rest are options.
Pass lists as `Aurvex,Brelio` and mappings as `Overall=67,55=75`.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args

from tallyhouse.plans.forum import jobs as forum_jobs
from tallyhouse.plans.forum import queries as forum_queries
from tallyhouse.plans.housing import jobs as housing_jobs
from tallyhouse.plans.housing import queries as housing_queries
from tallyhouse.plans.market import jobs as market_jobs
from tallyhouse.plans.market import queries as market_queries
from tallyhouse.plans.prices import jobs as price_jobs
from tallyhouse.plans.prices import queries as price_queries
from tallyhouse.plans.returns import jobs as return_jobs
from tallyhouse.plans.returns import queries as return_queries
from tallyhouse.session import build_session
from tallyhouse.sources.outputs import write_table
from tallyhouse.streaming.forum import stream_location_vote, stream_news_link_counts
from tallyhouse.streaming.housing import stream_price_scoring
from tallyhouse.streaming.market import stream_brand_share
from tallyhouse.streaming.prices import stream_price_board
from tallyhouse.streaming.returns import stream_return_monitor

JOBS = (
    market_jobs.publish_value_map,
    market_jobs.publish_brand_dashboard,
    market_jobs.load_sales_facts,
    market_jobs.merge_market_totals,
    market_jobs.backfill_share_reports,
    market_jobs.publish_weekly_brief,
    market_jobs.publish_price_index_chart,
    market_jobs.load_report_grid,
    market_jobs.publish_outlet_summary,
    stream_brand_share,
    price_jobs.publish_price_monitor,
    price_jobs.merge_price_history,
    stream_price_board,
    return_jobs.publish_return_test,
    stream_return_monitor,
    forum_jobs.publish_author_activity,
    forum_jobs.publish_author_locations,
    forum_jobs.publish_vote_validation,
    forum_jobs.publish_news_links,
    forum_jobs.publish_story_spread,
    forum_jobs.merge_comment_extracts,
    stream_location_vote,
    stream_news_link_counts,
    housing_jobs.publish_screening_shards,
    housing_jobs.merge_register_releases,
    housing_jobs.publish_price_index,
    housing_jobs.publish_model_input,
    housing_jobs.publish_learning_curve,
    housing_jobs.publish_price_predictions,
    housing_jobs.train_scoring_models,
    stream_price_scoring,
    housing_jobs.publish_run_comparison,
)
QUERIES = {
    name: function
    for module in (
        market_queries,
        price_queries,
        return_queries,
        forum_queries,
        housing_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _names(text: str) -> list[str]:
    return text.split(",")


def _numbers_by_name(text: str) -> dict[str, int]:
    return {
        key: int(value)
        for key, value in (entry.split("=") for entry in text.split(","))
    }


_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[str]: _names,
    Mapping[str, int]: _numbers_by_name,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    spark = build_session(args.pop("master"))
    function = args.pop("function")
    if args.pop("kind") == "job":
        function(spark, **args)
    elif args["output"]:
        write_table(
            function(spark, args["data_dir"]), args["output"], function.__name__
        )
    else:
        function(spark, args["data_dir"]).show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="kind", required=True)

    jobs = subparsers.add_parser("job", help="run a file-to-file job").add_subparsers(
        required=True, metavar="name"
    )
    for job in JOBS:
        command = _add_command(jobs, job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(command, parameter)

    query_help = "show or save one report over a folder of Parquet tables"
    queries = subparsers.add_parser("query", help=query_help).add_subparsers(
        required=True, metavar="name"
    )
    for query in QUERIES.values():
        command = _add_command(queries, query)
        command.add_argument("data_dir")
        command.add_argument(
            "--output",
            help="write Parquet into this folder instead of showing the first rows",
        )
    return parser


def _add_command(subparsers, function: Callable) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(function)
    command = subparsers.add_parser(
        function.__name__, help=docstring.splitlines()[0], description=docstring
    )
    command.set_defaults(function=function)
    return command


def _add_parameter(command: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    arg_type = (
        get_args(param.annotation)[0]
        if isinstance(param.annotation, UnionType)
        else param.annotation
    )
    option = "--" + param.name.replace("_", "-")
    if param.default is param.empty:
        command.add_argument(param.name, type=_ARGUMENT_PARSERS.get(arg_type, arg_type))
    elif arg_type is bool:
        command.add_argument(
            option, default=param.default, action=argparse.BooleanOptionalAction
        )
    else:
        command.add_argument(
            option,
            default=param.default,
            type=_ARGUMENT_PARSERS.get(arg_type, arg_type),
        )

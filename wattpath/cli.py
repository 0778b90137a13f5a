"""The command line: load a network, learn a route, resume a run, or run a ready-made query."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattpath.functions.geo import Box
from wattpath.jobs import network as loading
from wattpath.jobs.backtests import compare_policies
from wattpath.jobs.replay import FEEDBACK_KINDS
from wattpath.jobs.runs import LearningRun, RunSettings
from wattpath.operators.beliefs import DEFAULT_RELATIVE_STDDEV, init_beliefs
from wattpath.operators.layouts import LAYOUT_KINDS, Layout
from wattpath.operators.observations import last_round, assign_rounds_by_arrival
from wattpath.operators.policies import DEFAULT_ARMS, DEFAULT_SEED, POLICY_KINDS, Policy
from wattpath.operators.segments import filter_bbox, with_true_costs
from wattpath.plans.catalog import all_plans
from wattpath.plans.learning import MAX_ROUNDS
from wattpath.session import build_session
from wattpath.sources.segment_csv import read_lines
from wattpath.sources.tables import SCHEMAS
from wattpath.sources.versioned import VersionedTable

DEFAULT_PARTITIONS = 8

_LOADERS = {
    "positional": loading.load_positional_network,
    "header": loading.load_header_network,
}
_DISPLAY_COLUMNS = [
    "round_no",
    "planned_cost",
    "actual_cost",
    "best_cost",
    "regret",
    "search_seconds",
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active Spark session if there is one."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattpath").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattpath", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    network_options = argparse.ArgumentParser(add_help=False)
    network_options.add_argument(
        "--network", required=True, help="file or folder of road segments"
    )
    network_options.add_argument(
        "--box",
        required=True,
        nargs=4,
        type=float,
        metavar=("MIN_X", "MAX_X", "MIN_Y", "MAX_Y"),
        help="keep the segments that start strictly inside",
    )
    network_options.add_argument(
        "--spread", type=float, default=DEFAULT_RELATIVE_STDDEV, help="of the priors"
    )

    history_options = argparse.ArgumentParser(add_help=False)
    history_options.add_argument(
        "--observations", required=True, help="Parquet log of measured costs"
    )
    history_options.add_argument(
        "--rounds", type=int, help="default: as many as the log has"
    )

    route_options = argparse.ArgumentParser(add_help=False)
    route_options.add_argument(
        "--source", required=True, type=int, help="junction to start from"
    )
    route_options.add_argument(
        "--target", required=True, type=int, help="junction to reach"
    )
    route_options.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="of the Thompson draws"
    )
    route_options.add_argument(
        "--arms", type=int, default=DEFAULT_ARMS, help="of the confidence bound"
    )
    route_options.add_argument("--output", required=True, help="folder for the run")

    known_help = "Parquet table of the segments whose ids the log uses"
    load_parser = add_command("load", _load_network, network_options)
    load_parser.add_argument(
        "--csv", required=True, choices=_LOADERS, help="how columns are found"
    )
    load_parser.add_argument("--known", help=known_help)
    load_parser.add_argument(
        "--output", required=True, help="folder for the edges and the rejects"
    )

    survey_parser = add_command("load-survey", _load_survey, network_options)
    survey_parser.add_argument("--known", required=True, help=known_help)
    survey_parser.add_argument("--output", required=True, help="folder for the edges")

    costs_parser = add_command("learn-costs", _learn_costs)
    costs_parser.add_argument("--network", required=True, help="CSV files with headers")
    costs_parser.add_argument("--known", required=True, help=known_help)
    costs_parser.add_argument(
        "--observations", required=True, help="Parquet log of measured costs"
    )
    costs_parser.add_argument(
        "--output", required=True, help="folder for the beliefs and the rejects"
    )

    learn_parser = add_command(
        "learn", _learn_route, network_options, history_options, route_options
    )
    format_group = learn_parser.add_mutually_exclusive_group()
    format_group.add_argument(
        "--csv", choices=_LOADERS, help="default: the network is Parquet"
    )
    format_group.add_argument(
        "--loaded", action="store_true", help="the network is the output of a load"
    )
    learn_parser.add_argument("--known", help=f"with --csv: {known_help}")
    learn_parser.add_argument("--policy", choices=POLICY_KINDS, default="thompson")
    learn_parser.add_argument("--feedback", choices=FEEDBACK_KINDS, default="induced")
    learn_parser.add_argument(
        "--layout", choices=LAYOUT_KINDS, help="store and search the edges in parts"
    )
    learn_parser.add_argument(
        "--parts", type=int, default=DEFAULT_PARTITIONS, help="of the layout"
    )
    learn_parser.add_argument(
        "--true-costs", help="Parquet table to score the routes against"
    )

    compare_parser = add_command(
        "compare", _compare_policies, network_options, route_options
    )
    compare_parser.add_argument(
        "--observations", required=True, help="Parquet log of measured costs"
    )
    compare_parser.add_argument(
        "--rounds", type=int, default=MAX_ROUNDS, help="to cut the log into"
    )
    compare_parser.add_argument(
        "--true-costs", required=True, help="Parquet table to score against"
    )

    resume_parser = add_command("resume", _resume_run, history_options)
    resume_parser.add_argument("run", help="folder of the run")

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=all_plans(), metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the standard tables"
    )
    query_parser.add_argument(
        "--output", help="new folder for Parquet; default: show the first rows"
    )

    add_command("list", _list_queries)
    return parser


def _load_network(arguments: argparse.Namespace) -> loading.LoadedNetwork:
    """Turn CSV files into a stored, cropped edge table with prior beliefs."""
    known_segments_df = (
        _read_parquet(arguments.known, "road_segments") if arguments.known else None
    )
    lines_df = read_lines(_get_session(), arguments.network)
    loader = _LOADERS[arguments.csv]
    return loader(
        lines_df,
        _parse_box(arguments),
        arguments.output,
        arguments.spread,
        known_segments_df,
    )


def _load_survey(arguments: argparse.Namespace) -> None:
    """Store the known network with a survey's positional CSV files laid over it."""
    lines_df = read_lines(_get_session(), arguments.network)
    known_segments_df = _read_parquet(arguments.known, "road_segments")
    loading.load_survey(
        lines_df,
        known_segments_df,
        _parse_box(arguments),
        arguments.output,
        arguments.spread,
    )


def _learn_costs(arguments: argparse.Namespace) -> None:
    """Learn the cost of every road in CSV files from a whole log."""
    loading.learn_survey_costs(
        read_lines(_get_session(), arguments.network),
        _read_parquet(arguments.known, "road_segments"),
        _read_parquet(arguments.observations, "observations"),
        arguments.output,
    )


def _learn_route(arguments: argparse.Namespace) -> None:
    """Learn the cheapest route between two junctions, round by round."""
    settings = RunSettings(
        source_id=arguments.source,
        target_id=arguments.target,
        policy=Policy(arguments.policy, arguments.seed, arguments.arms),
        box=_parse_box(arguments),
        spread=arguments.spread,
        layout=Layout(arguments.layout, arguments.parts) if arguments.layout else None,
        feedback=arguments.feedback,
    )
    if arguments.csv:
        network = _load_network(arguments)
        edges_df = network.edges
        segment_ids_df = network.all_ids
    elif arguments.loaded:
        edges_df = segment_ids_df = VersionedTable(
            _get_session(), f"{arguments.network}/edges"
        ).read()
    else:
        edges_df = segment_ids_df = _read_parquet(arguments.network, "road_segments")

    loading.require_matching_ids(
        _read_parquet(arguments.observations, "observations"), "log", segment_ids_df
    )
    true_costs_df = (
        _read_parquet(arguments.true_costs, "true_costs")
        if arguments.true_costs
        else None
    )
    if true_costs_df is not None:
        loading.require_matching_ids(true_costs_df, "true costs", segment_ids_df)

    if arguments.csv or arguments.loaded:
        priors_df = init_beliefs(filter_bbox(edges_df, settings.box), settings.spread)
        run = LearningRun.from_beliefs(
            priors_df, settings, arguments.output, true_costs_df
        )
    else:
        run = LearningRun.from_segments(
            edges_df, settings, arguments.output, true_costs_df
        )
    _advance_run(run, arguments)


def _compare_policies(arguments: argparse.Namespace) -> None:
    """Run both exploring policies for many rounds, re-planning as the log arrives."""
    edges_df = filter_bbox(
        _read_parquet(arguments.network, "road_segments"), _parse_box(arguments)
    )
    edges_df = with_true_costs(
        edges_df, _read_parquet(arguments.true_costs, "true_costs")
    )
    rounds_df = compare_policies(
        init_beliefs(edges_df, arguments.spread),
        arguments.source,
        arguments.target,
        {
            kind: Policy(kind, arguments.seed, arguments.arms)
            for kind in ("ucb", "thompson")
        },
        assign_rounds_by_arrival(
            _read_parquet(arguments.observations, "observations"), arguments.rounds
        ),
        arguments.rounds,
        arguments.output,
        look_ahead=True,
    )
    rounds_df.groupBy("scenario").sum("regret").show()


def _resume_run(arguments: argparse.Namespace) -> None:
    """Continue a run at its first unfinished round."""
    _advance_run(LearningRun(_get_session(), arguments.run), arguments)


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a ready-made query over the standard tables."""
    result_df = all_plans()[arguments.name](_get_session(), arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _list_queries(_: argparse.Namespace) -> None:
    """Name the ready-made queries."""
    for name, plan in all_plans().items():
        print(f"{name:28}{plan.__doc__.splitlines()[0]}")


def _advance_run(run: LearningRun, arguments: argparse.Namespace) -> None:
    observations_df = _read_parquet(arguments.observations, "observations")
    n_rounds = (
        last_round(observations_df) if arguments.rounds is None else arguments.rounds
    )
    run.advance(observations_df, n_rounds).select(_DISPLAY_COLUMNS).orderBy(
        "round_no"
    ).show(n_rounds)


def _parse_box(arguments: argparse.Namespace) -> Box:
    min_x, max_x, min_y, max_y = arguments.box
    return Box(min_x=min_x, max_x=max_x, min_y=min_y, max_y=max_y)


def _read_parquet(path: str, table_name: str) -> DataFrame:
    return _get_session().read.schema(SCHEMAS[table_name]).parquet(path)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()

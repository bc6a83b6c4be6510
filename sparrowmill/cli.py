"""Run a job on files, or a query on a folder of Parquet tables.

A job's command takes the arguments of its function: a path for each table or folder, and an option for each
number, text or flag that has a default.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sparrowmill.catalog import get_all_queries, get_description
from sparrowmill.functions.dates import DayRange
from sparrowmill.plans.ads.drift import run_drift_report
from sparrowmill.plans.ads.preparation import run_preparation
from sparrowmill.plans.ads.scoring import run_scoring
from sparrowmill.plans.ads.training import run_model_selection
from sparrowmill.plans.books.count_models import (
    run_count_models,
    run_prompt_continuation,
)
from sparrowmill.plans.books.recurrent_models import (
    run_recurrent_generation,
    run_recurrent_training,
)
from sparrowmill.plans.books.texts import run_window_preparation
from sparrowmill.plans.books.words import run_word_embeddings
from sparrowmill.plans.coins.features import run_feature_table
from sparrowmill.plans.coins.folders import run_folder_load
from sparrowmill.plans.coins.forecasts import run_leaderboard
from sparrowmill.plans.coins.loads import run_backfill, run_daily_load
from sparrowmill.plans.coins.store import PriceStore, run_table_creation
from sparrowmill.plans.posts.classifiers import run_classifier_report
from sparrowmill.plans.posts.labelling import run_topic_labelling, run_topic_training
from sparrowmill.plans.promotions.reports import run_experiment_report
from sparrowmill.plans.recommender.recommendations import run_recommender
from sparrowmill.plans.translation.sequences import run_sequence_preparation
from sparrowmill.plans.translation.translator import (
    run_new_translations,
    run_translator,
)
from sparrowmill.plans.vectors.loading import run_vector_load
from sparrowmill.session import start_session
from sparrowmill.sources.tables import read_parquet
from sparrowmill.sources.text_files import read_lines
from sparrowmill.streaming.prices import (
    run_extremes_stream,
    run_ingest_stream,
    run_quote_stream,
)
from sparrowmill.streaming.redemptions import run_redemption_stream
from sparrowmill.streaming.scoring import run_scoring_stream

JOBS: dict[str, Callable[..., DataFrame]] = {
    "experiment-report": run_experiment_report,
    "redemption-stream": run_redemption_stream,
    "recommend": run_recommender,
    "create-price-store": run_table_creation,
    "daily-load": run_daily_load,
    "backfill": run_backfill,
    "folder-load": run_folder_load,
    "ingest-stream": run_ingest_stream,
    "extremes-stream": run_extremes_stream,
    "quote-stream": run_quote_stream,
    "price-features": run_feature_table,
    "price-models": run_leaderboard,
    "prepare-ads": run_preparation,
    "train-ads": run_model_selection,
    "score-ads": run_scoring,
    "scoring-stream": run_scoring_stream,
    "ads-drift": run_drift_report,
    "classify-posts": run_classifier_report,
    "train-topics": run_topic_training,
    "label-topics": run_topic_labelling,
    "word-embeddings": run_word_embeddings,
    "load-vectors": run_vector_load,
    "character-windows": run_window_preparation,
    "count-models": run_count_models,
    "continue-prompts": run_prompt_continuation,
    "recurrent-models": run_recurrent_training,
    "continue-books": run_recurrent_generation,
    "translation-sequences": run_sequence_preparation,
    "translate": run_translator,
    "translate-new": run_new_translations,
}

# Maps each DataFrame parameter name used by the jobs to its input table.
TABLE_ARGUMENTS = {
    "raw_offers": "promo_offers",
    "prices": "coin_raw_data",
    "responses": "coin_responses",
    "calendar": "holiday_calendar",
    "users": "ad_users",
    "raw_posts": "forum_posts",
    "books": "book_files",
    "lines": "pair_lines",
    "prompts": "pair_lines",
    "stop_words": "pair_lines",
    "sentences": "new_sentences",
    "vector_lines": "vector_lines",
}


def day_range(text: str) -> DayRange:
    first, _, last = text.partition(":")
    return DayRange.parse(first, last)


OPTION_TYPES = {
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "bool": {"action": argparse.BooleanOptionalAction},
    "DayRange": {"type": day_range, "metavar": "FIRST:LAST"},
    "Sequence[str] | None": {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sparrowmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    subparsers.add_parser("list", help="List the queries and what they are for.")
    query_parser = subparsers.add_parser(
        "query", help="Run a query on a folder of Parquet tables."
    )
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet folder"
    )
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=get_description(job), description=inspect.getdoc(job)
        )
        job_parser.add_argument(
            "--save",
            metavar="PATH",
            help="also write the job's result as a new Parquet folder",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is parameter.empty and parameter.name != "spark":
                job_parser.add_argument(parameter.name)
            elif parameter.annotation in OPTION_TYPES:
                flag = f"--{parameter.name.replace('_', '-')}"
                job_parser.add_argument(
                    flag,
                    default=parameter.default,
                    **OPTION_TYPES[parameter.annotation],
                )
    return parser


def read_input_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read an input table from Parquet. Prices may also come from a price store, and lines from plain text files."""
    if table == "coin_raw_data" and PriceStore(spark, path).exists():
        return PriceStore(spark, path).prices()
    if table in ("pair_lines", "vector_lines") and not path.endswith(".parquet"):
        return read_lines(spark, path)
    return read_parquet(spark, path, table)


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    save_path = args.pop("save", None)
    if command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:32} {get_description(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sparrowmill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session(f"sparrowmill {command}")
    function = (
        get_all_queries()[args.pop("name")] if command == "query" else JOBS[command]
    )
    args |= {
        name: read_input_table(spark, args[name], table)
        for name, table in TABLE_ARGUMENTS.items()
        if name in args
    }
    if "spark" in inspect.signature(function).parameters:
        args["spark"] = spark
    result = function(**args)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()

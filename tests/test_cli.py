"""Test the CLI end to end, from argument parsing to output tables. All API responses are synthetic."""

import inspect
import re
from datetime import date
from pathlib import Path

import pytest

from sparrowmill import cli
from sparrowmill.functions.dates import DayRange
from sparrowmill.sources.outputs import OutputFolder
from tests.odd_rows import make_response_body, make_response_row, make_price_history
from tests.support import assert_rows_equal, write_tables


@pytest.mark.parametrize("job", cli.JOBS)
def test_dataframe_parameters_are_registered_table_arguments(job):
    parameters = inspect.signature(cli.JOBS[job]).parameters.values()
    assert {
        param.name for param in parameters if param.annotation == "DataFrame"
    } <= set(cli.TABLE_ARGUMENTS)


def test_options_are_parsed_and_validated():
    parse = cli.build_parser().parse_args
    paths = ["offers.csv", "orders.csv", "out"]
    args = parse(
        [
            "experiment-report",
            *paths,
            "--season",
            "2024-12-01:2024-12-21",
            "--outlier-factor",
            "1.5",
        ]
    )
    assert (args.season, args.outlier_factor) == (
        DayRange(date(2024, 12, 1), date(2024, 12, 21)),
        1.5,
    )
    with pytest.raises(SystemExit):
        parse(["experiment-report", *paths, "--season", "2024-12-01"])


def test_query_result_is_saved_as_parquet(spark, odd_dir, out_dir):
    cli.main(["query", "invoice_preview_sample", odd_dir, "--save", out_dir])
    assert spark.read.parquet(out_dir).count() == 10


def test_price_pipeline_from_store_creation_to_features(
    spark, tmp_path, out_dir, capsys
):
    tables = {
        "coin_raw_data": make_price_history("old", [2], last_day=date(2025, 10, 29)),
        "coin_responses": [
            make_response_row(1, "old", "2025-10-30", make_response_body("4")),
            make_response_row(2, "other", "2025-10-30", make_response_body("1")),
        ],
        "holiday_calendar": [(date(2025, 10, 30), "US", "Made-up day")],
    }
    data_dir = write_tables(tmp_path / "tables", tables)
    store_dir = str(tmp_path / "store")
    cli.main(["create-price-store", f"{data_dir}/coin_raw_data.parquet", store_dir])
    cli.main(
        [
            "daily-load",
            f"{data_dir}/coin_responses.parquet",
            store_dir,
            out_dir,
            "2025-10-30",
            "--coins",
            "old",
        ]
    )
    assert "inserted" in capsys.readouterr().out
    cli.main(
        ["price-features", store_dir, f"{data_dir}/holiday_calendar.parquet", out_dir]
    )
    features_df = OutputFolder(spark, out_dir).read("features")
    assert_rows_equal(
        features_df.select("coin_id", "is_holiday", "target_price"),
        [("old", 0, 4), ("old", 1, None)],
    )

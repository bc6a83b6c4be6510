"""Test that streams recover from mid-batch failures and match the batch results. The API responses are synthetic."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from sparrowmill.plans.coins.sql import RESPONSES_CTES
from sparrowmill.plans.coins.store import PriceStore
from sparrowmill.sources.tables import read_table
from sparrowmill.streaming import sql
from sparrowmill.streaming.prices import run_ingest_stream
from tests import odd_rows
from tests.support import assert_matches_sql, create_table_df, write_rows


def write_stream_input_files(tmp_path, table):
    """Write the table's edge-case rows to two files in random order and return the input directory."""
    rows = random.Random(3).sample(odd_rows.TABLES[table], len(odd_rows.TABLES[table]))
    for file_index in range(2):
        write_rows(
            tmp_path / "inbox" / f"{file_index}.parquet", table, rows[file_index::2]
        )
    return str(tmp_path / "inbox")


def run_and_crash_after_step(monkeypatch, target, step_name, job_fn):
    """Run the job and inject a failure after the named step, before its micro-batch is committed."""
    original_step = getattr(target, step_name)

    def run_step_and_fail(*args, **kwargs):
        original_step(*args, **kwargs)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(target, step_name, run_step_and_fail)
        job_fn()


def test_recovers_from_failure_between_raw_and_summary_writes(
    spark, odd_dir, tmp_path, out_dir, monkeypatch
):
    input_dir = write_stream_input_files(tmp_path, "coin_responses")
    store = PriceStore(spark, out_dir)
    store.create(read_table(spark, odd_dir, "coin_raw_data"))

    def run_job():
        return run_ingest_stream(spark, input_dir, out_dir, files_per_batch=1)

    run_and_crash_after_step(monkeypatch, PriceStore, "upsert_prices", run_job)
    assert_matches_sql(run_job(), odd_dir, sql.COIN_INGEST_STREAM)
    rejected_sql = f"WITH {RESPONSES_CTES} SELECT fetch_id, verdict FROM judged WHERE verdict <> 'accepted'"
    assert_matches_sql(
        store.rejects.read().select("fetch_id", "verdict"), odd_dir, rejected_sql
    )


def test_recreated_store_reprocesses_input_files(spark, tmp_path, out_dir):
    responses = [
        odd_rows.make_response_row(
            1, "new", "2025-10-30", odd_rows.make_response_body("7")
        ),
        odd_rows.make_response_row(2, "new", "soon", "{}"),
    ]
    write_rows(tmp_path / "inbox" / "0.parquet", "coin_responses", responses)
    store = PriceStore(spark, out_dir)
    for _ in range(2):
        store.create(
            create_table_df(
                spark, "coin_raw_data", odd_rows.make_price_history("old", [2])
            )
        )
        assert (store.prices().count(), store.rejects.read().count()) == (1, 0)
        run_ingest_stream(spark, str(tmp_path / "inbox"), out_dir)
        assert (store.prices().count(), store.rejects.read().count()) == (2, 1)

"""Test file readers and writers. The edge-case strings are synthetic test data."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from sparrowmill.sources.csv_files import CORRUPT_RECORD_COLUMN, read_records, write_csv
from sparrowmill.sources.exports import load_export
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.scratch import create_scratch_dir, get_checkpoint_dir
from sparrowmill.sources.tables import create_literal_df, read_database_table
from tests.support import assert_rows_equal


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def sum_amount_by_id(df):
    return df.groupBy("id").agg(F.sum("amount").alias("amount"))


def test_csv_round_trip_preserves_values(spark, out_dir):
    rows = [
        (1, " a ", 0.1),
        (2, 'x,"y"\nz', -1e-300),
        (3, "ñ🜁\\", None),
        (None, None, None),
    ]
    schema = "id int, text string, number double"
    write_csv(create_literal_df(spark, rows, schema), out_dir)
    assert_rows_equal(
        read_records(spark, out_dir, schema, multi_line=True).drop(
            CORRUPT_RECORD_COLUMN
        ),
        rows,
        tolerance=0,
    )


@pytest.mark.parametrize(
    ("text", "multi_line"), [('say ""hi""', False), ("two\nlines", True)]
)
def test_csv_is_splittable_unless_multi_line(
    spark, tmp_path, tiny_splits, text, multi_line
):
    (tmp_path / "export.csv").write_text(
        "id,text\n" + "".join(f'{row_id},"{text}"\n' for row_id in range(1000))
    )
    df = read_records(
        spark, str(tmp_path / "*.csv"), "id int, text string", multi_line
    ).drop(CORRUPT_RECORD_COLUMN)
    assert_rows_equal(df, enumerate([text.replace('""', '"')] * 1000))
    assert (df.rdd.getNumPartitions() == 1) == multi_line


def test_unclosed_quote_quarantines_one_record_or_fails_multi_line_load(
    spark, tmp_path, out_dir
):
    outputs = OutputFolder(spark, out_dir)
    csv_path = tmp_path / "users.csv"
    lines = [f"{user_id},Male,30,5000,1" for user_id in range(1000)]
    csv_path.write_text(
        "\n".join(
            [
                "User ID,Gender,Age,EstimatedSalary,Purchased",
                '-1,"Male,30,5000,1',
                *lines,
            ]
        )
    )
    assert load_export(outputs, str(csv_path), "ad_users").count() == 1000
    assert_rows_equal(outputs.read("unreadable_ad_users"), [('-1,"Male,30,5000,1',)])
    with pytest.raises(ValueError, match="never closed"):
        load_export(outputs, str(csv_path), "ad_users", multi_line=True)


def test_corrupt_records_are_quarantined_verbatim_and_misordered_header_raises(
    spark, tmp_path, out_dir
):
    outputs = OutputFolder(spark, out_dir)
    csv_path = tmp_path / "export.csv"
    corrupt = [
        "1,1.0,5,20240301,2",
        "2,1,5,2024-03-01,2",
        "3,1,5",
        "4,1,5,20240301,2,9",
    ]
    csv_path.write_text(
        "\n".join(
            [
                ",account_id,sku_id,invoice_date,items_phys_cases",
                "0,,5,20240301,3.0",
                *corrupt,
            ]
        )
    )
    assert_rows_equal(
        load_export(outputs, str(csv_path), "invoice_lines"),
        [(0, None, 5, 20240301, 3.0)],
    )
    assert_rows_equal(outputs.read("unreadable_invoice_lines"), zip(corrupt))
    csv_path.write_text("poc_id,order_date,sku,total_volume,unidades\n1,soon,5,0.5,2\n")
    assert_rows_equal(
        load_export(outputs, str(csv_path), "outlet_orders"), [(1, None, 5, 0.5, 2)]
    )
    csv_path.write_text(
        "poc_id,sku,order_date,total_volume,unidades\n1,5,20231201,0.5,2\n"
    )
    with pytest.raises(ValueError, match="misplaces"):
        load_export(outputs, str(csv_path), "outlet_orders")


def test_records_between_two_unclosed_quotes_are_not_lost(spark, tmp_path, out_dir):
    outputs = OutputFolder(spark, out_dir)
    csv_path = tmp_path / "users.csv"
    lines = [
        '1,"Male,30,5000,1',
        "2,Male,30,5000,1",
        '3,"Male,30,5000,1',
        "4,Male,30,5000,1",
    ]
    csv_path.write_text(
        "\n".join(["User ID,Gender,Age,EstimatedSalary,Purchased", *lines])
    )
    assert (
        load_export(outputs, str(csv_path), "ad_users").count()
        == outputs.read("unreadable_ad_users").count()
        == 2
    )
    with pytest.raises(ValueError, match="never closed"):
        load_export(outputs, str(csv_path), "ad_users", multi_line=True)


def test_csv_round_trip_preserves_quotes_commas_and_newlines(spark, out_dir):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('",\na', repeat=length)
    ]
    rows = list(product(texts, repeat=2))
    schema = "one string, other string"
    write_csv(create_literal_df(spark, rows, schema), out_dir)
    assert_rows_equal(
        read_records(spark, out_dir, schema, multi_line=True).drop(
            CORRUPT_RECORD_COLUMN
        ),
        rows,
    )


def test_header_is_validated_for_every_file(spark, tmp_path, out_dir):
    outputs = OutputFolder(spark, out_dir)
    pattern = str(tmp_path / "*.csv")
    (tmp_path / "a.csv").write_text(
        ",account_id,sku_id,invoice_date,items_phys_cases\n" + "0,1,5,20240301,3\n" * 9
    )
    (tmp_path / "b.csv").write_text(
        ",ACCOUNT_ID,SKU_ID,invoice_date,items_phys_cases\n1,1,5,20240301,3\n"
    )
    assert load_export(outputs, pattern, "invoice_lines").count() == 10
    (tmp_path / "c.csv").write_text(
        ",sku_id,account_id,invoice_date,items_phys_cases\n2,5,1,20240301,3\n"
    )
    with pytest.raises(Exception, match=r"c\.csv"):
        load_export(outputs, pattern, "invoice_lines")


def test_rerun_overwrites_output_only_on_success(spark, out_dir):
    outputs = OutputFolder(spark, out_dir)
    with pytest.raises(FileNotFoundError):
        outputs.read("numbers")
    outputs.write("numbers", spark.range(3))
    outputs.write("numbers", spark.range(1))
    with pytest.raises(PySparkException):
        outputs.write("numbers", spark.range(2).selectExpr("1 div id AS id"))
    assert_rows_equal(outputs.read("numbers"), [(0,)])
    for version in range(11):
        outputs.save("note", {"ñ": version})
    assert outputs.load("note") == {"ñ": 10}


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    scratch_dir = create_scratch_dir(spark, "probe")
    assert scratch_dir.startswith(get_checkpoint_dir(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in scratch_dir
    assert Path(scratch_dir.removeprefix("file:")).is_dir()


def test_checkpoint_dir_is_required_on_cluster():
    session = SimpleNamespace(
        sparkContext=Mock(master="yarn", **{"getCheckpointDir.return_value": None}),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_jdbc_reads_are_range_partitioned():
    session = Mock()
    read_database_table(
        session,
        "jdbc:made-up:prices",
        "coin_raw_data",
        "data_date",
        ("2025-01-01", "2025-12-31"),
        4,
    )
    options = session.read.load.call_args.kwargs
    assert (
        options["format"],
        options["partitionColumn"],
        options["numPartitions"],
    ) == ("jdbc", "data_date", 4)

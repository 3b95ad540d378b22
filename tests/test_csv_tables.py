"""Tests for reading and writing the merged quote CSV and the membership CSVs."""

import pytest
from pyspark.sql.functions import col, lit

from daybars import Market
from daybars.functions.bars import clean_field
from daybars.functions.values import null_if_empty
from daybars.plans import exchange
from daybars.sources import csv_tables
from tests.compare import assert_rows_equal
from tests.tables import make_df, october, make_quote

HEADER = ",DATE_TIME,WIND_CODE,AMT,CHG,HIGH3,LOW3,CLOSE3,TRADE_STATUS,MAXUP,MAXUPORDOWN"


def nullify_empty_strings(df):
    return df.withColumns(
        {
            name: null_if_empty(col(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def test_merged_quotes_round_trip(spark, awkward_dir, tmp_path):
    quotes = Market(spark, awkward_dir).quotes.drop("landed_at")
    path = str(tmp_path / "merged")
    csv_tables.write_merged_quotes(quotes, path)
    expected = nullify_empty_strings(
        quotes.select([clean_field(name) for name in quotes.columns])
    )
    assert_rows_equal(
        csv_tables.read_merged_quotes(spark, path, line_breaks=True), expected
    )


def test_member_lists_round_trip(spark, awkward_dir, tmp_path):
    members = Market(spark, awkward_dir).industry
    path = str(tmp_path / "industry")
    csv_tables.write_member_list(members, path)
    expected = nullify_empty_strings(members).select(lit("industry"), "*")
    assert_rows_equal(exchange.read_member_lists(spark, {"industry": path}), expected)


def test_merged_csv_has_expected_layout(spark, tmp_path):
    rows = [make_quote("007", 20, quote_id=5, amt=None, chg=float("nan"), limit_flag=1)]
    csv_tables.write_merged_quotes(
        make_df(spark, "quotes", rows), str(tmp_path / "merged")
    )
    [part_file] = (tmp_path / "merged").glob("*.csv")
    assert part_file.read_text("utf-8").splitlines() == [
        HEADER,
        "5,2020-10-20,007,,NaN,10.5,9.5,10.0,交易,11.0,1.0",
    ]


def test_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "merged.csv"
    path.write_text(
        ",MAXUPORDOWN,NOTE,MAXUP,TRADE_STATUS,CLOSE3,LOW3,HIGH3,CHG,AMT,WINDCODE,DATE_TIME\r\n"
        "3,-1.0,x,11, open ,10,9,12,nan,1e3,007,20201020\r\n",
        "utf-8-sig",
    )
    expected = [
        (3, "007", october(20), 1000.0, None, 12.0, 9.0, 10.0, " open ", 11.0, -1)
    ]
    assert_rows_equal(csv_tables.read_merged_quotes(spark, str(path)), expected)


def test_missing_file_or_column_raises(spark, tmp_path):
    path = tmp_path / "merged.csv"
    with pytest.raises(FileNotFoundError, match="download"):
        csv_tables.read_merged_quotes(spark, str(path))
    path.write_text(HEADER.replace(",CHG", "") + "\n")
    with pytest.raises(ValueError, match="no column for chg"):
        csv_tables.read_merged_quotes(spark, str(path))
    with pytest.raises(ValueError, match="no column for symbol"):
        csv_tables.read_member_list(spark, str(path))


def test_part_files_with_mismatched_headers_raise(spark, tmp_path):
    line = "0,2020-10-20,A,1,2,3,4,5,open,6,0"
    (tmp_path / "one.csv").write_text(f"{HEADER}\n{line}\n")
    (tmp_path / "two.csv").write_text(
        f"{HEADER.replace('AMT,CHG', 'CHG,AMT')}\n{line}\n"
    )
    with pytest.raises(Exception, match="(?i)header|FAILED_READ_FILE"):
        csv_tables.read_merged_quotes(spark, str(tmp_path)).collect()

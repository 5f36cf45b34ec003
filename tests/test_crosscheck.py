"""Cross-check every query that has a SQL equivalent against DuckDB on the same tables."""

import pytest

from tests.support import run_duckdb_query, assert_results_equal, rows_of
from txmetrics import crosscheck
from txmetrics.catalog import get_all_queries

STATEMENTS = crosscheck.load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, duck, data_dir, name):
    expected = duck.sql(STATEMENTS[name]).to_arrow_table()
    assert expected.num_rows > 0
    assert_results_equal(get_all_queries()[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("batch_load_transactions", "export_payments"),
        ("batch_leisure", "export_payments WHERE category = 'OCIO'"),
        ("speed_load_transactions", "topic_payments"),
        ("speed_leisure", "topic_payments WHERE category = 'OCIO'"),
    ],
)
def test_transactions_match_reference_sql_and_have_unique_ids(
    spark, duck, data_dir, name, source
):
    result_df = get_all_queries()[name](spark, data_dir)
    without_ids_df = result_df.drop("transaction_id")
    assert_results_equal(
        without_ids_df,
        run_duckdb_query(duck, f"FROM {source}").select(without_ids_df.columns),
    )

    ids = rows_of(result_df.select("transaction_id"))
    assert len(set(ids)) == len(ids)
    assert (None,) not in ids

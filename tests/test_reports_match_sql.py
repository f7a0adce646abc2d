"""Test that each report with a reference SQL query returns exactly the same results as that query."""

from functools import partial

import pytest

from account_pulse.queries import catalog
from tests.helpers import assert_tables_equal, run_sql

REPORTS_WITH_SQL = [
    name
    for name in catalog.get_reports()
    if (catalog.SQL_FOLDER / f"{name}.sql").exists()
]


def check(spark, data_dir, name):
    actual = catalog.get_reports()[name](spark, data_dir).toArrow()
    assert_tables_equal(actual, run_sql(catalog.load_report_sql(name), data_dir))
    return actual


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_matches_sql_on_typical_tables(spark, in_parallel, typical_dir, name):
    assert in_parallel(partial(check, spark, typical_dir), name).num_rows > 0


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_scale_query_plans(
    spark, in_parallel, at_scale, awkward_dir, name
):
    in_parallel(partial(check, spark, awkward_dir), name)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, in_parallel, empty_dir, name):
    in_parallel(partial(check, spark, empty_dir), name)


@pytest.mark.parametrize(
    "name", [name for name in catalog.get_reports() if name not in REPORTS_WITH_SQL]
)
def test_reports_without_sql_return_no_rows_on_empty_tables(spark, empty_dir, name):
    assert catalog.get_reports()[name](spark, empty_dir).collect() == []


def test_account_detail_is_sorted_by_account_id(spark, at_scale, awkward_dir):
    account_ids = [
        row.account_id
        for row in catalog.get_reports()["account_detail"](spark, awkward_dir).collect()
    ]
    assert len(account_ids) > 10 and account_ids == sorted(account_ids)

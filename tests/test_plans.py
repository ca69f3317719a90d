"""Physical plan shape: limits before shuffles, pushed filters, pruned columns, no Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import table_folder
from telesight.plans import catalog
from telesight.plans.catalog_sql import CATALOG_SQL

EAGER = {"check_suite_basic", "check_suite_intermediate", "quality_warnings", "csv_report_sink"}


def plan_text(df, mode: str = "formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return table_folder(data_root, "odd")


def test_top_sellers_is_a_take_ordered(spark, folder):
    assert "TakeOrderedAndProject" in plan_text(catalog.report_top_sellers(spark, folder))


@pytest.mark.parametrize(
    "name",
    [
        "report_top_performers",
        "report_top_products",
        "report_country_leaders",
        "top_n_per_group",
        "top_n_by_total",
        "group_leaders",
        "top_products_per_country",
        "bonus_winner",
    ],
)
def test_ranked_reports_limit_each_group_before_the_shuffle(spark, folder, name):
    text = plan_text(getattr(catalog, name)(spark, folder), "simple")
    assert "WindowGroupLimit" in text and "Partial" in text


def test_filters_reach_the_scan(spark, folder):
    assert "EqualTo(country,Netherlands)" in plan_text(catalog.report_top_products(spark, folder))
    assert "EqualTo(area,IT)" in plan_text(catalog.report_top_sellers(spark, folder))
    assert "EqualTo(area,Marketing)" in plan_text(catalog.report_mailing_list(spark, folder))


def test_only_needed_columns_are_read(spark, folder):
    text = plan_text(catalog.report_country_leaders(spark, folder))
    assert "ReadSchema: struct<caller_id:bigint,country:string,quantity:int>" in text
    assert "ReadSchema: struct<id:bigint,name:string>" in text


def test_sales_are_summed_per_caller_before_the_join(spark, folder):
    text = plan_text(catalog.report_top_products(spark, folder), "simple")
    join_at = text.index("Join")
    assert text.find("partial_sum(quantity", join_at) > join_at


@pytest.mark.parametrize("name", sorted(set(CATALOG_SQL) - EAGER))
def test_no_python_evaluation(spark, folder, name):
    text = plan_text(getattr(catalog, name)(spark, folder), "simple")
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text

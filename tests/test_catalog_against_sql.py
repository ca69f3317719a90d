"""Every catalog query with a SQL statement returns the same rows as DuckDB.

Both engines read the same Parquet tables: a scaled folder and the small
folder with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duckdb_rows, table_folder
from telesight.plans import catalog
from telesight.plans.catalog_sql import CATALOG_SQL

FOLDERS = ("sf0.01", "odd")
ORDERED = {
    "report_top_sellers": ["sales_amount", "id"],
    "sort_rows": ["area", "id"],
    "report_department_summary": ["area"],
    "report_top_performers": ["area", "rank"],
    "report_top_products": ["area", "rank"],
    "report_country_leaders": ["country"],
    "csv_report_sink": ["area"],
    "department_summary_normalised": ["area"],
}


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", sorted(CATALOG_SQL))
def test_query_matches_sql(spark, data_root, name, folder_name):
    folder = table_folder(data_root, folder_name)
    df = getattr(catalog, name)(spark, folder)
    actual = df.collect()
    names, expected = duckdb_rows(folder, CATALOG_SQL[name])
    assert df.columns == names
    assert_same_rows([tuple(r) for r in actual], expected, f"{name} on {folder_name}")
    if name in ORDERED:
        keys = [names.index(k) for k in ORDERED[name]]
        spark_keys = [tuple(r[i] for i in keys) for r in actual]
        sql_keys = [tuple(r[i] for i in keys) for r in expected]
        assert spark_keys == sql_keys, f"{name}: row order differs"

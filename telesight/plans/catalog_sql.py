"""Independent SQL statements of what the catalog queries return.

Each constant is plain DuckDB SQL over the tables registered as views under
their own names (``staff_calls``, ``staff_profile``, ``telesales``). They
restate the query semantics without the Spark operators, so tests can compare
the two. DuckDB differs from Spark in a few defaults, handled here: NULLs
sort last unless ``NULLS FIRST`` is given, ``regexp_replace`` replaces all
matches only with the ``'g'`` flag, integer sums are HUGEINT, ranks are
BIGINT, and ``round`` works on the binary value of a double, so amounts are
rounded through their shortest decimal text.
"""

from __future__ import annotations

POSTCODE = r"\d{4}\s[A-Z]{2}"
ADDRESS_FORMAT = r"^[A-Za-z0-9 ]+,\s*\d+,\s*\d{4}\s[A-Z]{2}"

# Staff rows: the inner join of the two staff tables on id.
_STAFF = """
    SELECT c.id, c.area, c.calls_made, c.calls_successful, p.name, p.address, p.sales_amount
    FROM staff_calls c JOIN staff_profile p ON c.id = p.id
"""


def _rate(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0))"


def _pct(ratio: str) -> str:
    return f"(CASE WHEN {ratio} IS NULL THEN NULL ELSE format('{{:,.2f}}', {ratio} * 100) || '%' END)"


def _round2(x: str) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)"


def _street(a: str) -> str:
    s = f"regexp_replace({a}, '{POSTCODE}', '', 'g')"
    s = f"regexp_replace({s}, ',\\s*,', ',', 'g')"
    s = f"regexp_replace({s}, '^,\\s*', '')"
    s = f"regexp_replace({s}, '\\s*,$', '')"
    return f"trim({s}, ' ')"


def _dup(col: str) -> str:
    return f"(count(*) - count(DISTINCT {col}) - coalesce(max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END), 0))"


_DATASETS = ("staff_calls", "staff_profile", "telesales")
_SIGNED = (
    ("staff_calls", "calls_made"),
    ("staff_calls", "calls_successful"),
    ("staff_profile", "sales_amount"),
    ("telesales", "age"),
    ("telesales", "quantity"),
)

CHECK_KEY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dataset, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_ids,
       CAST({_dup('id')} AS BIGINT) AS duplicate_ids,
       count(*) FILTER (WHERE id IS NULL) = 0 AND {_dup('id')} = 0 AS passed
FROM {d}"""
    for d in _DATASETS
)

CHECK_ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dataset, CAST(count(*) AS BIGINT) AS observed, CAST({e} AS BIGINT) AS expected, "
    f"count(*) = {e} AS passed FROM {d}"
    for d, e in zip(_DATASETS, (1000, 1000, 10000))
)

CHECK_NON_NEGATIVE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dataset, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} < 0) AS BIGINT) AS violations, "
    f"count(*) FILTER (WHERE {c} < 0) = 0 AS passed FROM {d}"
    for d, c in _SIGNED
)

_ORPHANS = """
    FROM telesales t
    WHERE t.caller_id IS NULL OR NOT EXISTS (SELECT 1 FROM staff_calls s WHERE s.id = t.caller_id)
"""

CHECK_FOREIGN_KEY_SQL = f"SELECT CAST(count(*) AS BIGINT) AS orphan_rows, count(*) = 0 AS passed {_ORPHANS}"

CHECK_COLUMN_ORDER_SQL = """
SELECT CAST(count(*) FILTER (WHERE calls_successful > calls_made) AS BIGINT) AS violations,
       count(*) FILTER (WHERE calls_successful > calls_made) = 0 AS passed
FROM staff_calls
"""

CHECK_PATTERN_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE NOT regexp_matches(address, '{ADDRESS_FORMAT}')) AS BIGINT) AS violations,
       count(*) FILTER (WHERE NOT regexp_matches(address, '{ADDRESS_FORMAT}')) = 0 AS passed
FROM staff_profile
"""


def _finding(seq: int, dataset: str, rule: str, column: str | None, observed: str, expected: int,
             source: str, message: str) -> str:
    col = "NULL" if column is None else f"'{column}'"
    return (
        f"SELECT CAST({seq} AS INTEGER) AS seq, '{dataset}' AS dataset, '{rule}' AS rule, "
        f"CAST({col} AS VARCHAR) AS column_name, CAST({observed} AS BIGINT) AS observed, "
        f"CAST({expected} AS BIGINT) AS expected, CAST({observed} AS BIGINT) = {expected} AS passed, "
        f"{message} AS message {source}"
    )


def _msg(before: str, after: str, observed: str) -> str:
    before = before.replace("'", "''")
    after = after.replace("'", "''")
    return f"'DATA QUALITY ISSUE: {before}' || CAST(CAST({observed} AS BIGINT) AS VARCHAR) || '{after}'"


def _basic_findings() -> list[str]:
    out = []
    for i, d in enumerate(_DATASETS):
        nulls = "count(*) FILTER (WHERE id IS NULL)"
        out.append(_finding(1 + 2 * i, d, "not_null", "id", nulls, 0, f"FROM {d}",
                            _msg(f"[{d}] Column 'id' has ", " NULL value(s).", nulls)))
        out.append(_finding(2 + 2 * i, d, "unique", "id", _dup("id"), 0, f"FROM {d}",
                            _msg(f"[{d}] Column 'id' has ", " duplicate value(s).", _dup("id"))))
    for i, (d, e) in enumerate(zip(_DATASETS, (1000, 1000, 10000))):
        out.append(_finding(7 + i, d, "row_count", None, "count(*)", e, f"FROM {d}",
                            _msg(f"[{d}] Expected {e} rows, found ", ".", "count(*)")))
    for i, (d, c) in enumerate(_SIGNED):
        neg = f"count(*) FILTER (WHERE {c} < 0)"
        out.append(_finding(10 + i, d, "non_negative", c, neg, 0, f"FROM {d}",
                            _msg(f"[{d}] Column '{c}' has ", " negative value(s).", neg)))
    return out


def _intermediate_findings() -> list[str]:
    over = "count(*) FILTER (WHERE calls_successful > calls_made)"
    bad = f"count(*) FILTER (WHERE NOT regexp_matches(address, '{ADDRESS_FORMAT}'))"
    return [
        _finding(15, "telesales", "foreign_key", "caller_id", "count(*)", 0, _ORPHANS,
                 _msg("[telesales] ", " caller_id value(s) have no matching id in staff_calls.", "count(*)")),
        _finding(16, "staff_calls", "calls_successful_le_calls_made", "calls_successful", over, 0,
                 "FROM staff_calls",
                 _msg("[staff_calls] ", " row(s) where calls_successful > calls_made.", over)),
        _finding(17, "staff_profile", "address_format", "address", bad, 0, "FROM staff_profile",
                 _msg("[staff_profile] ", " address(es) do not match the expected format.", bad)),
    ]


_FINDING_COLUMNS = "seq, dataset, rule, column_name, observed, expected, passed"

CHECK_SUITE_BASIC_SQL = (
    f"SELECT {_FINDING_COLUMNS} FROM (\n" + "\nUNION ALL\n".join(_basic_findings()) + "\n) ORDER BY seq"
)

CHECK_SUITE_INTERMEDIATE_SQL = (
    f"SELECT {_FINDING_COLUMNS} FROM (\n" + "\nUNION ALL\n".join(_intermediate_findings()) + "\n) ORDER BY seq"
)

QUALITY_WARNINGS_SQL = (
    "SELECT seq, message FROM (\n"
    + "\nUNION ALL\n".join(_basic_findings() + _intermediate_findings())
    + "\n) WHERE NOT passed ORDER BY seq"
)

VIOLATION_ROWS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{d}' AS dataset, 'not_null' AS rule, 'id' AS column_name, id FROM {d} WHERE id IS NULL"
        for d in _DATASETS
    ]
    + [
        f"SELECT '{d}', 'unique', 'id', id FROM {d} "
        f"WHERE id IN (SELECT id FROM {d} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)"
        for d in _DATASETS
    ]
    + [f"SELECT '{d}', 'non_negative', '{c}', id FROM {d} WHERE {c} < 0" for d, c in _SIGNED]
    + [
        f"SELECT 'telesales', 'foreign_key', 'caller_id', id {_ORPHANS}",
        "SELECT 'staff_calls', 'calls_successful_le_calls_made', 'calls_successful', id FROM staff_calls "
        "WHERE calls_successful > calls_made",
        f"SELECT 'staff_profile', 'address_format', 'address', id FROM staff_profile "
        f"WHERE NOT regexp_matches(address, '{ADDRESS_FORMAT}')",
    ]
)

_WHOLE_ROW = {
    "staff_calls": "id, area, calls_made, calls_successful",
    "staff_profile": "id, name, address, sales_amount",
    "telesales": "id, caller_id, company, recipient, age, country, product_sold, quantity",
}

DUPLICATE_IDS_LISTING_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dataset, id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT {cols}, count(*) AS n FROM {d} WHERE id IS NOT NULL GROUP BY {cols})
GROUP BY id HAVING sum(n) > 1"""
    for d, cols in _WHOLE_ROW.items()
)

COUNT_ROWS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS negative_quantity
FROM telesales
"""

COUNT_DISTINCT_WITH_NULL_SQL = f"""
SELECT CAST(count(*) - {_dup('id')} AS BIGINT) AS distinct_ids, CAST({_dup('id')} AS BIGINT) AS duplicates
FROM telesales
"""

JOIN_SHARED_KEY_SQL = _STAFF

JOIN_MAPPED_KEY_SQL = """
SELECT t.*, c.id AS staff_id, c.area FROM telesales t JOIN staff_calls c ON t.caller_id = c.id
"""

JOIN_LOOKUP_SQL = """
SELECT t.caller_id, t.id, t.company, t.recipient, t.age, t.country, t.product_sold, t.quantity, p.name
FROM telesales t JOIN staff_profile p ON t.caller_id = p.id
"""

JOIN_ANTI_SQL = f"SELECT t.* {_ORPHANS}"

GROUP_MULTI_SUM_SQL = f"""
SELECT area, sum(sales_amount) AS sum_sales_amount, CAST(sum(calls_made) AS BIGINT) AS sum_calls_made,
       CAST(sum(calls_successful) AS BIGINT) AS sum_calls_successful
FROM ({_STAFF}) GROUP BY area
"""

GROUP_COMPOSITE_SUM_SQL = """
SELECT country, product_sold, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM telesales GROUP BY country, product_sold
"""

GROUP_RATIO_OF_SUMS_SQL = f"""
SELECT area, {_rate('sum(calls_successful)', 'sum(calls_made)')} AS success_rate FROM staff_calls GROUP BY area
"""

TOP_N_PER_GROUP_SQL = f"""
SELECT area, id, rate, sales_amount, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT area, id, rate, sales_amount,
         rank() OVER (PARTITION BY area ORDER BY rate DESC NULLS LAST, sales_amount DESC NULLS LAST) AS rnk
  FROM (SELECT *, {_rate('calls_successful', 'calls_made')} AS rate FROM ({_STAFF}))
) WHERE rnk <= 3
"""

TOP_N_BY_TOTAL_SQL = """
SELECT country, product_sold, total_quantity, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY country ORDER BY total_quantity DESC NULLS LAST) AS rnk
  FROM (SELECT country, product_sold, CAST(sum(quantity) AS BIGINT) AS total_quantity
        FROM telesales GROUP BY country, product_sold)
) WHERE rnk <= 3
"""

GROUP_LEADERS_SQL = """
SELECT country, caller_id, total_quantity FROM (
  SELECT *, rank() OVER (PARTITION BY country ORDER BY total_quantity DESC NULLS LAST) AS rnk
  FROM (SELECT country, caller_id, CAST(sum(quantity) AS BIGINT) AS total_quantity
        FROM telesales GROUP BY country, caller_id)
) WHERE rnk = 1
"""

TOP_K_SQL = """
SELECT id, name, address, sales_amount FROM staff_profile
ORDER BY sales_amount DESC NULLS LAST, id ASC NULLS LAST LIMIT 100
"""

PROJECT_COLUMNS_SQL = "SELECT id AS caller_id, name FROM staff_profile"

DERIVE_COLUMNS_SQL = f"""
SELECT id, area, calls_made, calls_successful, {_rate('calls_successful', 'calls_made')} AS success_rate,
       {_pct(_rate('calls_successful', 'calls_made'))} AS success_rate_pct
FROM staff_calls
"""

FILTER_EQUALS_SQL = "SELECT * FROM staff_calls WHERE area = 'IT'"

FILTER_THRESHOLD_SQL = "SELECT * FROM staff_profile WHERE sales_amount < 0"

FILTER_COLUMN_COMPARE_SQL = "SELECT * FROM staff_calls WHERE calls_successful > calls_made"

FILTER_IS_NULL_SQL = "SELECT * FROM telesales WHERE id IS NULL"

FILTER_REGEX_MISMATCH_SQL = f"SELECT * FROM staff_profile WHERE NOT regexp_matches(address, '{ADDRESS_FORMAT}')"

SORT_ROWS_SQL = "SELECT * FROM staff_calls ORDER BY area ASC NULLS FIRST, id ASC NULLS FIRST"

REGEX_EXTRACT_SQL = f"SELECT id, address, regexp_extract(address, '({POSTCODE})', 1) AS zip_code FROM staff_profile"

REGEX_CLEANUP_SQL = f"SELECT id, address, {_street('address')} AS street_address FROM staff_profile"

SPLIT_ADDRESS_SQL = f"""
SELECT id, name, address, sales_amount, regexp_extract(address, '({POSTCODE})', 1) AS zip_code,
       {_street('address')} AS street_address
FROM staff_profile
"""

ROW_RATIO_SQL = f"""
SELECT id, calls_made, calls_successful, {_rate('calls_successful', 'calls_made')} AS success_rate FROM staff_calls
"""

ROUND_AMOUNT_SQL = f"SELECT id, sales_amount, {_round2('sales_amount')} AS sales_amount_rounded FROM staff_profile"

FORMAT_PERCENT_SQL = f"SELECT id, {_pct(_rate('calls_successful', 'calls_made'))} AS success_rate_pct FROM staff_calls"

REPORT_TOP_SELLERS_SQL = f"""
SELECT * FROM ({_STAFF}) WHERE area = 'IT' ORDER BY sales_amount DESC NULLS LAST, id ASC LIMIT 100
"""

REPORT_MAILING_LIST_SQL = f"""
SELECT {_street('address')} AS street_address, regexp_extract(address, '({POSTCODE})', 1) AS zip_code
FROM ({_STAFF}) WHERE area = 'Marketing'
"""

MAILING_LIST_UNPARSED_SQL = f"""
SELECT id, name, address FROM ({_STAFF})
WHERE area = 'Marketing' AND (address IS NULL OR NOT regexp_matches(address, '{POSTCODE}'))
"""

REPORT_DEPARTMENT_SUMMARY_SQL = f"""
SELECT area, {_round2('sum(sales_amount)')} AS total_sales_amount,
       {_pct(_rate('sum(calls_successful)', 'sum(calls_made)'))} AS call_success_rate
FROM ({_STAFF}) GROUP BY area ORDER BY area ASC NULLS FIRST
"""

CSV_REPORT_SINK_SQL = REPORT_DEPARTMENT_SUMMARY_SQL

_DEPARTMENTS = ("IT", "Marketing", "Games", "Finance", "HR", "Sales", "Support")
_FOLDED = (
    "upper(regexp_replace(translate(area, 'áàâäãåéèêëíìîïóòôöõúùûüñçÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇ', "
    "'aaaaaaeeeeiiiiooooouuuuncAAAAAAEEEEIIIIOOOOOUUUUNC'), '[\\s.]', '', 'g'))"
)
_DEPARTMENT = "CASE " + " ".join(f"WHEN {_FOLDED} = '{d.upper()}' THEN '{d}'" for d in _DEPARTMENTS) + " ELSE area END"

DEPARTMENT_SUMMARY_NORMALISED_SQL = f"""
SELECT department AS area, {_round2('sum(sales_amount)')} AS total_sales_amount,
       {_pct(_rate('sum(calls_successful)', 'sum(calls_made)'))} AS call_success_rate,
       CAST(count(DISTINCT area) AS BIGINT) AS spellings
FROM (SELECT *, {_DEPARTMENT} AS department FROM ({_STAFF}))
GROUP BY department ORDER BY area ASC NULLS FIRST
"""

_PERFORMERS = f"""
SELECT area, name, {_pct('rate')} AS success_rate_pct, sales_amount, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY area ORDER BY rate DESC NULLS LAST, sales_amount DESC NULLS LAST) AS rnk
  FROM (SELECT *, {_rate('calls_successful', 'calls_made')} AS rate FROM ({_STAFF}))
  WHERE rate > 0.75
) WHERE rnk <= 3
"""

REPORT_TOP_PERFORMERS_SQL = f"SELECT * FROM ({_PERFORMERS}) ORDER BY area ASC NULLS FIRST, rank"

BONUS_WINNER_SQL = f"""
SELECT area, name, success_rate_pct, sales_amount, rank FROM (
  SELECT *, rank() OVER (ORDER BY sales_amount DESC NULLS LAST) AS best FROM ({_PERFORMERS})
) WHERE best = 1
"""

REPORT_TOP_PRODUCTS_SQL = """
SELECT area, product_sold, total_quantity, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY area ORDER BY total_quantity DESC NULLS LAST) AS rnk
  FROM (SELECT c.area, t.product_sold, CAST(sum(t.quantity) AS BIGINT) AS total_quantity
        FROM telesales t JOIN staff_calls c ON t.caller_id = c.id
        WHERE t.country = 'Netherlands' GROUP BY c.area, t.product_sold)
) WHERE rnk <= 3 ORDER BY area ASC NULLS FIRST, rank
"""

TOP_PRODUCTS_PER_COUNTRY_SQL = """
SELECT country, area, product_sold, total_quantity, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY country, area ORDER BY total_quantity DESC NULLS LAST) AS rnk
  FROM (SELECT t.country, c.area, t.product_sold, CAST(sum(t.quantity) AS BIGINT) AS total_quantity
        FROM telesales t JOIN staff_calls c ON t.caller_id = c.id
        GROUP BY t.country, c.area, t.product_sold)
) WHERE rnk <= 3
"""

SALES_DASHBOARD_TOTALS_SQL = """
SELECT t.country, c.area, t.product_sold,
       grouping(t.country) = 1 AS all_countries, grouping(c.area) = 1 AS all_areas, grouping(t.product_sold) = 1 AS all_products,
       CAST(sum(t.quantity) AS BIGINT) AS total_quantity, count(DISTINCT t.company) AS companies, count(DISTINCT t.caller_id) AS callers
FROM telesales t JOIN staff_calls c ON t.caller_id = c.id
GROUP BY CUBE (t.country, c.area, t.product_sold)
"""

SAME_PERSON_IDS_SQL = """
WITH RECURSIVE keyed AS (
  SELECT DISTINCT id, translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS n,
         translate(trim(address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS a
  FROM staff_profile WHERE id IS NOT NULL AND trim(name, ' ') != '' AND trim(address, ' ') != ''
), links AS (SELECT DISTINCT x.id AS one, y.id AS other FROM keyed x JOIN keyed y ON x.n = y.n AND x.a = y.a WHERE x.id != y.id),
reached AS (SELECT one, other FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON r.other = l.one)
SELECT one AS id, min(least(one, other)) AS person_id FROM reached GROUP BY one
"""

REPORT_COUNTRY_LEADERS_SQL = """
SELECT country, name, total_quantity FROM (
  SELECT *, rank() OVER (PARTITION BY country ORDER BY total_quantity DESC NULLS LAST) AS rnk
  FROM (SELECT t.country, p.name, CAST(sum(t.quantity) AS BIGINT) AS total_quantity
        FROM telesales t JOIN staff_profile p ON t.caller_id = p.id GROUP BY t.country, p.name)
) WHERE rnk = 1 ORDER BY country ASC NULLS FIRST
"""

COUNTRY_LEADERS_BY_EMPLOYEE_SQL = """
SELECT country, caller_id, name, total_quantity FROM (
  SELECT *, rank() OVER (PARTITION BY country ORDER BY total_quantity DESC NULLS LAST) AS rnk
  FROM (SELECT t.country, t.caller_id, p.name, CAST(sum(t.quantity) AS BIGINT) AS total_quantity
        FROM telesales t JOIN staff_profile p ON t.caller_id = p.id GROUP BY t.country, t.caller_id, p.name)
) WHERE rnk = 1 ORDER BY country ASC NULLS FIRST
"""

CALLER_SALES_TOTALS_SQL = """
SELECT t.caller_id, p.name, CAST(sum(t.quantity) AS BIGINT) AS total_quantity, CAST(count(*) AS BIGINT) AS sales_rows
FROM telesales t JOIN staff_profile p ON t.caller_id = p.id GROUP BY t.caller_id, p.name
"""

ORPHAN_SALES_BY_COUNTRY_SQL = f"""
SELECT country, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(sum(quantity) AS BIGINT) AS orphan_quantity
{_ORPHANS} GROUP BY country
"""

EMPLOYEE_SCORECARD_SQL = f"""
SELECT s.id, s.name, s.area, s.calls_made, s.calls_successful, {_rate('s.calls_successful', 's.calls_made')} AS success_rate,
       s.sales_amount, CAST(t.units_sold AS BIGINT) AS units_sold, CAST(coalesce(t.sale_rows, 0) AS BIGINT) AS sale_rows,
       CAST(coalesce(t.countries, 0) AS BIGINT) AS countries
FROM ({_STAFF}) s
LEFT JOIN (SELECT caller_id, sum(quantity) AS units_sold, count(*) AS sale_rows, count(DISTINCT country) AS countries
           FROM telesales WHERE caller_id IS NOT NULL GROUP BY caller_id) t ON s.id = t.caller_id
"""

ADDRESS_AUDIT_SQL = f"""
SELECT id, address, regexp_extract(address, '({POSTCODE})', 1) AS zip_code, {_street('address')} AS street_address,
       regexp_matches(address, '{ADDRESS_FORMAT}') AS format_ok
FROM staff_profile
"""

# Query name to its SQL, for the queries whose result SQL can state exactly.
CATALOG_SQL = {
    "check_key": CHECK_KEY_SQL,
    "check_row_count": CHECK_ROW_COUNT_SQL,
    "check_non_negative": CHECK_NON_NEGATIVE_SQL,
    "check_foreign_key": CHECK_FOREIGN_KEY_SQL,
    "check_column_order": CHECK_COLUMN_ORDER_SQL,
    "check_pattern": CHECK_PATTERN_SQL,
    "check_suite_basic": CHECK_SUITE_BASIC_SQL,
    "check_suite_intermediate": CHECK_SUITE_INTERMEDIATE_SQL,
    "quality_warnings": QUALITY_WARNINGS_SQL,
    "violation_rows": VIOLATION_ROWS_SQL,
    "duplicate_ids_listing": DUPLICATE_IDS_LISTING_SQL,
    "count_rows": COUNT_ROWS_SQL,
    "count_distinct_with_null": COUNT_DISTINCT_WITH_NULL_SQL,
    "join_shared_key": JOIN_SHARED_KEY_SQL,
    "join_mapped_key": JOIN_MAPPED_KEY_SQL,
    "join_lookup": JOIN_LOOKUP_SQL,
    "join_anti": JOIN_ANTI_SQL,
    "group_multi_sum": GROUP_MULTI_SUM_SQL,
    "group_composite_sum": GROUP_COMPOSITE_SUM_SQL,
    "group_ratio_of_sums": GROUP_RATIO_OF_SUMS_SQL,
    "top_n_per_group": TOP_N_PER_GROUP_SQL,
    "top_n_by_total": TOP_N_BY_TOTAL_SQL,
    "group_leaders": GROUP_LEADERS_SQL,
    "top_k": TOP_K_SQL,
    "project_columns": PROJECT_COLUMNS_SQL,
    "derive_columns": DERIVE_COLUMNS_SQL,
    "filter_equals": FILTER_EQUALS_SQL,
    "filter_threshold": FILTER_THRESHOLD_SQL,
    "filter_column_compare": FILTER_COLUMN_COMPARE_SQL,
    "filter_is_null": FILTER_IS_NULL_SQL,
    "filter_regex_mismatch": FILTER_REGEX_MISMATCH_SQL,
    "sort_rows": SORT_ROWS_SQL,
    "regex_extract": REGEX_EXTRACT_SQL,
    "regex_cleanup": REGEX_CLEANUP_SQL,
    "split_address": SPLIT_ADDRESS_SQL,
    "row_ratio": ROW_RATIO_SQL,
    "round_amount": ROUND_AMOUNT_SQL,
    "format_percent": FORMAT_PERCENT_SQL,
    "report_top_sellers": REPORT_TOP_SELLERS_SQL,
    "report_mailing_list": REPORT_MAILING_LIST_SQL,
    "mailing_list_unparsed": MAILING_LIST_UNPARSED_SQL,
    "report_department_summary": REPORT_DEPARTMENT_SUMMARY_SQL,
    "csv_report_sink": CSV_REPORT_SINK_SQL,
    "department_summary_normalised": DEPARTMENT_SUMMARY_NORMALISED_SQL,
    "report_top_performers": REPORT_TOP_PERFORMERS_SQL,
    "bonus_winner": BONUS_WINNER_SQL,
    "report_top_products": REPORT_TOP_PRODUCTS_SQL,
    "top_products_per_country": TOP_PRODUCTS_PER_COUNTRY_SQL,
    "report_country_leaders": REPORT_COUNTRY_LEADERS_SQL,
    "country_leaders_by_employee": COUNTRY_LEADERS_BY_EMPLOYEE_SQL,
    "caller_sales_totals": CALLER_SALES_TOTALS_SQL,
    "orphan_sales_by_country": ORPHAN_SALES_BY_COUNTRY_SQL,
    "employee_scorecard": EMPLOYEE_SCORECARD_SQL,
    "address_audit": ADDRESS_AUDIT_SQL,
    "sales_dashboard_totals": SALES_DASHBOARD_TOTALS_SQL,
    "same_person_ids": SAME_PERSON_IDS_SQL,
}

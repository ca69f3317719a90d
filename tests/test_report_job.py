"""The gated batch job in warn, halt and skip modes on small made-up CSV files."""

from __future__ import annotations

import logging
import os

import pytest

from telesight.plans.report_job import REPORTS, main, report_line_counts, run_checks_and_reports, run_report_job
from telesight.quality.suites import DataQualityError
from telesight.sources.csv_files import write_single_csv
from telesight.sources.tables import STAFF_CALLS_SCHEMA, STAFF_PROFILE_SCHEMA, TELESALES_SCHEMA

# Made up for these tests and written as CSV files for the job.
CALLS = [
    (11, "IT", 200, 170),
    (12, "IT", 40, 31),
    (13, "Finance", 90, 81),
    (14, "Marketing", 25, 10),
    (15, "Marketing", 80, 64),
    (16, "Support", 30, 6),
]
PROFILES = [
    (11, "Tjitske Wolda", "Turfsingel, 61, 9711 VK", 41250.5),
    (12, "Ravi Bos", "Zonnedauw, 8, 6534 XL", 18800.0),
    (13, "Imke Terpstra", "Grachtzijde, 204, 3511 NR", 52000.25),
    (14, "Noor Haas", "Beukenpad, 33, 7314 PW", 9900.0),
    (15, "Cem Yildiz", "Wilgenstee, 2, 8243 RT", 27300.0),
    (16, "Jelle Mol", "Duinrand, 19, 1976 BA", 4100.0),
]
SALES = [
    (501, 13, "Zeewier BV", "Ottilie", 44, "Netherlands", "Monitor", 7),
    (502, 13, "Kaasmakerij", "Bram", 61, "Netherlands", "Keyboard", 9),
    (503, 11, "Fietshal", "Saar", 29, "Netherlands", "Monitor", 4),
    (504, 12, "Fietshal", "Saar", 29, "Netherlands", "Monitor", 6),
    (505, 15, "Brouwhuis", "Leopold", 52, "Belgium", "Webcam", 11),
    (506, 16, "Glasatelier", "Mette", 37, "Denmark", "Keyboard", 2),
    (507, 11, "Lodge Nord", "Aksel", 48, "Denmark", "Monitor", 5),
    (508, 15, "Tuinderij", "Fenna", 33, "Netherlands", "Webcam", 3),
]
EXPECTED_LINES = {
    "it_data": 2,
    "marketing_address_info": 2,
    "department_breakdown": 4,
    "top_3": 4,
    "top_3_most_sold_per_department_netherlands": 4,
    "best_salesperson": 3,
}


def write_inputs(spark, root, calls=CALLS, profiles=PROFILES, sales=SALES):
    return [
        write_single_csv(spark.createDataFrame(rows, schema), os.path.join(root, name))
        for name, rows, schema in [
            ("staff_calls", calls, STAFF_CALLS_SCHEMA),
            ("staff_profile", profiles, STAFF_PROFILE_SCHEMA),
            ("telesales", sales, TELESALES_SCHEMA),
        ]
    ]


def test_clean_inputs_pass_and_write_six_reports(spark, tmp_path):
    paths = write_inputs(spark, str(tmp_path / "in"))
    out = str(tmp_path / "out")
    result = run_report_job(spark, *paths, out, halt_on_failure=True, expected_rows=(6, 6, 8))
    assert all(r.passed for r in result.findings) and len(result.findings) == 17
    assert sorted(os.listdir(out)) == sorted(EXPECTED_LINES)
    for folder in EXPECTED_LINES:
        assert os.listdir(os.path.join(out, folder)) == [f"{folder}.csv"]
    counts = {r.report: r.rows for r in report_line_counts(spark, out).collect()}
    assert counts == EXPECTED_LINES
    with open(os.path.join(out, "it_data", "it_data.csv"), encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0] == "id,area,calls_made,calls_successful,name,address,sales_amount"
    assert [line.split(",")[0] for line in lines[1:]] == ["11", "12"]


def test_warn_mode_writes_reports_despite_failures(spark, tmp_path, caplog):
    paths = write_inputs(spark, str(tmp_path / "in"))
    out = str(tmp_path / "out")
    with caplog.at_level(logging.WARNING, logger="telesight.job"):
        result = run_report_job(spark, *paths, out)
    failed = [r.seq for r in result.findings if not r.passed]
    assert failed == [7, 8, 9]
    assert "DATA QUALITY ISSUE: [telesales] Expected 10000 rows, found 8." in [r.getMessage() for r in caplog.records]
    assert {r.report: r.rows for r in report_line_counts(spark, out).collect()} == EXPECTED_LINES


def test_halt_mode_writes_nothing_and_keeps_earlier_output(spark, tmp_path):
    paths = write_inputs(spark, str(tmp_path / "in"))
    out = str(tmp_path / "out")
    run_report_job(spark, *paths, out)
    before = {f: os.path.getmtime(os.path.join(out, f, f"{f}.csv")) for f in EXPECTED_LINES}
    bad = write_inputs(spark, str(tmp_path / "bad"), calls=CALLS + [(11, "IT", 1, 2)])
    with pytest.raises(DataQualityError) as err:
        run_report_job(spark, *bad, out, halt_on_failure=True, expected_rows=(7, 6, 8))
    assert str(err.value) == "[staff_calls] Column 'id' has 1 duplicate value(s)."
    assert [r.seq for r in err.value.findings if not r.passed] == [2, 16]
    after = {f: os.path.getmtime(os.path.join(out, f, f"{f}.csv")) for f in EXPECTED_LINES}
    assert before == after


def test_skip_intermediate_runs_only_basic_checks(spark, tmp_path):
    sales = SALES + [(509, 99, "Visafslag", "Doutzen", 58, "Netherlands", "Laptop", 1)]
    paths = write_inputs(spark, str(tmp_path / "in"), sales=sales)
    out = str(tmp_path / "out")
    result = run_report_job(spark, *paths, out, halt_on_failure=True, skip_intermediate=True, expected_rows=(6, 6, 9))
    assert [r.seq for r in result.findings] == list(range(1, 15))
    assert len(os.listdir(out)) == len(REPORTS)


def test_command_line_runs_and_halts(spark, tmp_path):
    calls, profiles, sales = write_inputs(spark, str(tmp_path / "in"))
    out = str(tmp_path / "out")
    common = ["--staff-calls", calls, "--staff-profile", profiles, "--telesales", sales, "--output", out]
    assert main(common + ["--expected-rows", "6", "6", "8", "--halt-on-failure"]) == 0
    assert sorted(os.listdir(out)) == sorted(EXPECTED_LINES)
    halted = str(tmp_path / "halted")
    assert main(common[:-1] + [halted, "--halt-on-failure"]) == 1
    assert not os.path.exists(halted)


def test_checks_and_reports_on_dataframes(spark, tmp_path):
    tables = {
        "staff_calls": spark.createDataFrame(CALLS, STAFF_CALLS_SCHEMA),
        "staff_profile": spark.createDataFrame(PROFILES, STAFF_PROFILE_SCHEMA),
        "telesales": spark.createDataFrame(SALES, TELESALES_SCHEMA),
    }
    out = str(tmp_path / "out")
    result = run_checks_and_reports(tables, out, halt_on_failure=True, expected_rows=(6, 6, 8))
    assert len(result.findings) == 17
    assert {r.report: r.rows for r in report_line_counts(spark, out).collect()} == EXPECTED_LINES


def test_a_large_report_can_be_written_in_parallel_parts(spark, tmp_path):
    paths = write_inputs(spark, str(tmp_path / "in"))
    out = str(tmp_path / "out")
    run_report_job(spark, *paths, out, parallel_reports=["marketing_address_info"])
    folder = os.path.join(out, "marketing_address_info")
    assert [f for f in os.listdir(folder) if f.startswith("version=")] and not os.path.exists(
        os.path.join(folder, "marketing_address_info.csv")
    )
    assert {r.report: r.rows for r in report_line_counts(spark, out).collect()} == EXPECTED_LINES

"""The gated batch job: load the three datasets, check them, export six reports.

Steps:

1. Read the three CSV files with declared schemas (no inference pass) and
   land them once as Parquet in the shared checkpoint folder, so every later
   step reads only the columns it needs and a lost executor recomputes from
   the landed files rather than from the CSV text.
2. Evaluate the data-quality assertions with one action: one aggregate per
   table plus one anti-join. Each failure is logged as a warning; in halt
   mode the failure with the lowest seq raises ``DataQualityError`` before
   any report is written, so earlier outputs stay untouched. In warn mode
   nothing waits for the checks, so they run alongside the exports.
3. Build the staff join once, keep it persisted while the four staff
   reports are written, and export each report as one CSV file
   ``<root>/<folder>/<folder>.csv`` in its report order. The six exports
   are independent Spark jobs submitted together, so their single-task
   write stages overlap instead of running one after another.

Failed assertions remove no rows: the reports run on the data as delivered.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from telesight.plans import reports
from telesight.quality.suites import DEFAULT_EXPECTED_ROWS, DataQualityError, enforce, suite_findings
from telesight.sources import files
from telesight.sources.csv_files import (
    count_csv_rows,
    latest_csv_version,
    read_csv,
    report_file,
    write_csv_version,
    write_single_csv,
)
from telesight.sources.scratch import new_scratch_dir, remove_own_scratch
from telesight.sources.tables import SCHEMAS

log = logging.getLogger("telesight.job")


@dataclass(frozen=True)
class Inputs:
    staff_calls: DataFrame
    staff_profile: DataFrame
    telesales: DataFrame
    staff: DataFrame


@dataclass(frozen=True)
class ReportSpec:
    """A report: its output folder, how to build it, and the order of its file."""

    folder: str
    build: Callable[[Inputs], DataFrame]
    order: Callable[[], Sequence[Column]]


REPORTS: tuple[ReportSpec, ...] = (
    ReportSpec("it_data", lambda i: reports.top_sellers(i.staff), reports.top_sellers_order),
    ReportSpec("marketing_address_info", lambda i: reports.mailing_list(i.staff), list),
    ReportSpec("department_breakdown", lambda i: reports.department_summary(i.staff), reports.area_order),
    ReportSpec("top_3", lambda i: reports.top_performers(i.staff), reports.area_rank_order),
    ReportSpec(
        "top_3_most_sold_per_department_netherlands",
        lambda i: reports.top_products(i.telesales, i.staff_calls),
        reports.area_rank_order,
    ),
    ReportSpec(
        "best_salesperson",
        lambda i: reports.country_leaders(i.telesales, i.staff_profile),
        reports.country_order,
    ),
)


@dataclass(frozen=True)
class JobResult:
    findings: list[Row]
    files: dict[str, str]


def run_together(tasks: Mapping[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions as concurrent jobs and return their results by name.

    Each action ends in its own small or single-task stage; submitting them
    together lets the cluster work on all of them instead of idling.
    """
    # The jobs keep the caller's job tags, so cancelling a tag stops them all.
    session = SparkSession.active()
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(inheritable_thread_target(session)(task)) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def land_tables(
    spark: SparkSession, paths: Mapping[str, str], folder: str, multi_line: bool = False
) -> dict[str, DataFrame]:
    """Parse each CSV once with its declared schema and keep it as Parquet under ``folder``."""

    def land(name: str, path: str) -> Callable[[], DataFrame]:
        def task() -> DataFrame:
            target = f"{folder}/{name}"
            read_csv(spark, path, SCHEMAS[name], multi_line).write.mode("errorifexists").parquet(target)
            return spark.read.parquet(target)

        return task

    return run_together({name: land(name, path) for name, path in paths.items()})


def run_report_job(
    spark: SparkSession,
    staff_calls_path: str,
    staff_profile_path: str,
    telesales_path: str,
    output_root: str,
    halt_on_failure: bool = False,
    skip_intermediate: bool = False,
    expected_rows: Sequence[int] = DEFAULT_EXPECTED_ROWS,
    parallel_reports: Collection[str] = (),
    multi_line: bool = False,
) -> JobResult:
    """Run the whole job and return the findings rows and the written report files.

    Reports named in ``parallel_reports`` (by folder) are written as parallel
    part files in a new version folder instead of one file, for reports that
    grow with the data. ``multi_line`` allows line breaks inside quoted values;
    each input file is then parsed by one task.
    """
    paths = {
        "staff_calls": staff_calls_path,
        "staff_profile": staff_profile_path,
        "telesales": telesales_path,
    }
    landing = new_scratch_dir(spark, "landed")
    try:
        tables = land_tables(spark, paths, landing, multi_line)
        return run_checks_and_reports(
            tables, output_root, halt_on_failure, skip_intermediate, expected_rows, parallel_reports
        )
    finally:
        remove_own_scratch(spark, landing)


def run_checks_and_reports(
    tables: Mapping[str, DataFrame],
    output_root: str,
    halt_on_failure: bool = False,
    skip_intermediate: bool = False,
    expected_rows: Sequence[int] = DEFAULT_EXPECTED_ROWS,
    parallel_reports: Collection[str] = (),
) -> JobResult:
    """The job's checks and exports on tables already at hand, such as Parquet scans.

    ``tables`` maps ``staff_calls``, ``staff_profile`` and ``telesales`` to
    DataFrames with (at least) their declared columns.
    """
    checks = suite_findings(tables, intermediate=not skip_intermediate, expected_rows=expected_rows)
    if halt_on_failure:
        findings_rows = enforce(checks, True, log)
        return JobResult(findings_rows, write_reports(tables, output_root, parallel_reports))
    done = run_together(
        {
            "checks": partial(enforce, checks, False, log),
            "reports": partial(write_reports, tables, output_root, parallel_reports),
        }
    )
    return JobResult(done["checks"], done["reports"])


def write_reports(
    tables: Mapping[str, DataFrame], output_root: str, parallel_reports: Collection[str] = ()
) -> dict[str, str]:
    """Export the six reports; the staff join is computed once for the four that use it."""
    staff = reports.staff_rows(tables["staff_calls"], tables["staff_profile"])
    staff = staff.persist(StorageLevel.MEMORY_AND_DISK)
    inputs = Inputs(tables["staff_calls"], tables["staff_profile"], tables["telesales"], staff)
    try:
        staff.count()
        tasks = {
            spec.folder: partial(
                write_csv_version if spec.folder in parallel_reports else write_single_csv,
                spec.build(inputs),
                f"{output_root.rstrip('/')}/{spec.folder}",
                spec.order(),
            )
            for spec in REPORTS
        }
        return run_together(tasks)
    finally:
        staff.unpersist()


def report_line_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """Per report folder: ``report`` (the folder name) and ``rows``, the records of its file.

    For a report written in parallel parts, those of its current version.
    """
    parts = []
    for spec in REPORTS:
        folder = f"{output_root.rstrip('/')}/{spec.folder}"
        single = report_file(folder)
        written = single if files.exists(spark, single) else latest_csv_version(spark, folder)
        if written is None:
            raise FileNotFoundError(f"no report file or completed version in {folder}")
        parts.append(count_csv_rows(spark, written).select(F.lit(spec.folder).alias("report"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job from the command line, for example with ``spark-submit``.

    Returns 0 when the reports were written and 1 when halt mode stopped the
    run on a failed assertion.
    """
    parser = argparse.ArgumentParser(description="Check the telesales datasets and export the six reports.")
    parser.add_argument("--staff-calls", required=True, help="CSV file of call counts per employee")
    parser.add_argument("--staff-profile", required=True, help="CSV file of employee profiles")
    parser.add_argument("--telesales", required=True, help="CSV file of sales")
    parser.add_argument("--output", required=True, help="root folder of the report folders")
    parser.add_argument("--halt-on-failure", action="store_true", help="stop before writing reports if a check fails")
    parser.add_argument("--skip-intermediate", action="store_true", help="run only the basic checks")
    parser.add_argument(
        "--expected-rows", nargs=3, type=int, default=list(DEFAULT_EXPECTED_ROWS), metavar=("CALLS", "PROFILES", "SALES"),
        help="expected row counts of the three datasets",
    )
    parser.add_argument(
        "--parallel-report", action="append", default=[], choices=[spec.folder for spec in REPORTS],
        help="write this report as parallel part files in a new version folder (repeatable)",
    )
    parser.add_argument("--multi-line", action="store_true", help="quoted values may hold line breaks; one task per file")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName("telesight-report-job").getOrCreate()
    try:
        result = run_report_job(
            spark,
            args.staff_calls,
            args.staff_profile,
            args.telesales,
            args.output,
            halt_on_failure=args.halt_on_failure,
            skip_intermediate=args.skip_intermediate,
            expected_rows=args.expected_rows,
            parallel_reports=args.parallel_report,
            multi_line=args.multi_line,
        )
    except DataQualityError as error:
        log.error("run stopped: %s", error)
        return 1
    for folder, path in result.files.items():
        log.info("report %s: %s", folder, path)
    return 0


if __name__ == "__main__":
    sys.exit(main())

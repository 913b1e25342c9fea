"""Command: merge two delivered CSV files and write the merged table and both reports.

    spark-submit --py-files lodgeflow.zip lodgeflow/run_files.py HOTEL_CSV RESERVATIONS_CSV OUTPUT_PREFIX

The outputs are OUTPUT_PREFIX followed by ``Merged``, ``Price`` and ``MarketSegment``. With
``--merged MERGED_CSV OUTPUT_PREFIX`` the reports start from merged CSV files that already exist.
Any failure, an existing report included, ends the command with an error status.
"""

from __future__ import annotations

import argparse

from lodgeflow.plans.full_run import report_merged_files, run_merge_and_reports
from lodgeflow.session import build_session
from lodgeflow.sources.csv_files import read_feed_csv


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--merged", action="store_true", help="the one input is a merged CSV file or folder")
    parser.add_argument("inputs", nargs="+", help="hotel CSV and reservation CSV, or the merged CSV")
    parser.add_argument("prefix", help="put before the names of all outputs")
    given = parser.parse_args(arguments)
    if len(given.inputs) != (1 if given.merged else 2):
        parser.error("two feed files are needed, or one merged table with --merged")
    spark = build_session("lodgeflow-files")
    if given.merged:
        report_merged_files(spark, given.inputs[0], given.prefix)
    else:
        hotel, reservations = (read_feed_csv(spark, path) for path in given.inputs)
        run_merge_and_reports(spark, hotel, reservations, given.prefix, f"{given.prefix}Merged")


if __name__ == "__main__":
    main()

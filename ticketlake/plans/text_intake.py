"""Ingestion of requests submitted as JSON or CSV files."""

from pyspark.sql import DataFrame

from ticketlake.lakehouse import Lakehouse
from ticketlake.sources.landing import land_files
from ticketlake.sources.tables import Table
from ticketlake.sources.text_files import (
    parse_csv_requests,
    parse_json_requests,
    find_unreadable_files,
)


def skipped_files_table(lake: Lakehouse) -> Table:
    """Return the table of files that were skipped as rejected or unsupported."""
    return lake.table("bronze", "set_aside_files")


def land_text_files(lake: Lakehouse, files_df: DataFrame) -> None:
    """Record unreadable files and write the parsed requests to the landing zone for the next bronze run."""
    skipped_files_table(lake).append(find_unreadable_files(files_df))
    land_files(
        parse_json_requests(files_df).unionByName(parse_csv_requests(files_df)),
        lake.landing,
    )

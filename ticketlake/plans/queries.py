"""Queries that run each batch job in a sandbox on a data directory's extracts and return its output."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.times import day_of, time_literal
from ticketlake.operators.cleaning import (
    clean_updates,
    distinct_updates,
    get_latest_updates,
)
from ticketlake.operators.recorded import get_history_before, compute_net_changes
from ticketlake.operators.scd2 import (
    END,
    IS_CURRENT,
    START,
    Scd2Config,
    build_change_set,
)
from ticketlake.plans import silver
from ticketlake.plans.bronze import run_bronze
from ticketlake.plans.consistency import check_layers
from ticketlake.plans.erasure import erase_deleted, erased_requests_table
from ticketlake.plans.export import (
    landing_table_name,
    resend_updates,
    run_export,
    set_watermark,
)
from ticketlake.plans.gold import GOLD_TABLES, publish_cube, read_gold, run_gold
from ticketlake.plans.gold_changes import rebuild_locations, update_locations
from ticketlake.plans.history import merge_into_catalog_table, merge_latest
from ticketlake.plans.latest_state import update_latest_state
from ticketlake.plans.maintenance import (
    archive_superseded,
    compact_bronze,
    count_files_per_month,
)
from ticketlake.plans.medallion import run_medallion
from ticketlake.plans.quarantine import (
    validate_and_append,
    quarantine_table,
    release_repaired,
)
from ticketlake.plans.setup import describe_environment, set_up
from ticketlake.plans.star import publish_star_schema, read_star_schema
from ticketlake.plans.text_intake import skipped_files_table
from ticketlake.quality.bronze import summarize_monthly_ingest
from ticketlake.quality.gold import audit_gold
from ticketlake.quality.queries import export_missed_updates
from ticketlake.sandbox import (
    FIRST_RUN,
    SECOND_RUN,
    THIRD_RUN,
    create_empty_lakehouse,
    sandbox,
)
from ticketlake.session import map_in_parallel
from ticketlake.sources.datasets import dataset_path, read_dataset, read_watermark
from ticketlake.sources.landing import land_exports, with_source_file
from ticketlake.sources.scratch import create_scratch_folder
from ticketlake.sources.storage import TemporaryPath
from ticketlake.sources.tables import sql_string_literal
from ticketlake.sources.text_files import (
    parse_csv_requests,
    parse_json_requests,
    find_unreadable_files,
    find_unsupported_files,
)

SQL_NULL_RULE = replace(silver.STATUS_HISTORY, null_safe=False)
ADJOINING_RULE = replace(silver.STATUS_HISTORY, end_from="event")
ASSIGNMENT_RULE = replace(
    silver.STATUS_HISTORY,
    tracked=("current_status", "owner_email", "department", "location"),
)
OWNER_RULE = replace(silver.STATUS_HISTORY, tracked=("owner_email",))
EVENT_TYPE_RULE = Scd2Config(key="user_id", tracked=("event_type",), start="ts")

# Cutoffs that split the extracts into batches for incremental runs.
SECOND_DELIVERY_FROM = date(2025, 9, 1)
SECOND_INGEST_FROM = datetime(2025, 6, 1)
EARLIER_GOLD_RUN = datetime(2025, 2, 15)
LAST_LOCATION_REFRESH = datetime(2025, 3, 25)
ROLLBACK_POINT = datetime(2025, 3, 15)
FEED_PERIOD = (datetime(2025, 3, 1), datetime(2025, 4, 1))
RETENTION_START = datetime(2025, 7, 1)
EVENT_LOADS = (
    (datetime(2024, 1, 11), FIRST_RUN),
    (datetime(2024, 1, 21), SECOND_RUN),
    (None, THIRD_RUN),
)


def split_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split the landed rows into those exported before `SECOND_DELIVERY_FROM` and those exported on or after it."""
    landed_df = read_dataset(spark, data_dir, "landed_requests")
    is_first_batch = F.col("export_date") < SECOND_DELIVERY_FROM
    return landed_df.filter(is_first_batch), landed_df.filter(~is_first_batch)


def setup_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one batch into dev and prod and a second into dev only, then summarize the layers of both."""
    dev = create_empty_lakehouse(spark)
    prod = replace(dev, env="prod")
    for batch_df, target_lakes in zip(
        split_deliveries(spark, data_dir), ([dev, prod], [dev])
    ):
        land_exports(batch_df, dev.landing)
        set_up(dev)
        set_up(prod)
        map_in_parallel(spark, lambda lake: run_bronze(lake, FIRST_RUN), target_lakes)
    return describe_environment(dev).unionByName(describe_environment(prod))


def export_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rows changed since prod's saved watermark and return the landing table."""
    lake = create_empty_lakehouse(spark, "prod")
    set_watermark(lake, read_watermark(spark, data_dir, lake.env))
    run_export(lake, read_dataset(spark, data_dir, "request_tracking"))
    return spark.table(landing_table_name(lake))


def export_resend_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-export and return the source rows whose updates are behind the watermark but were never delivered."""
    lake = create_empty_lakehouse(spark, "prod")
    resend_updates(
        lake,
        read_dataset(spark, data_dir, "request_tracking"),
        export_missed_updates(spark, data_dir),
    )
    return spark.table(landing_table_name(lake))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed rows from nested directories into bronze and return the table."""
    lake = sandbox(spark)
    land_exports(read_dataset(spark, data_dir, "landed_requests"), lake.landing)
    run_bronze(lake, FIRST_RUN)
    return lake.bronze().read()


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed rows and return the quarantined ones with the rules they violate."""
    lake = sandbox(spark)
    validate_and_append(
        lake,
        with_source_file(read_dataset(spark, data_dir, "landed_requests")),
        FIRST_RUN,
    )
    return quarantine_table(lake).read().drop("_source_file")


def landing_quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined rows released to bronze because only their timestamp format was invalid."""
    lake = sandbox(spark)
    validate_and_append(
        lake,
        with_source_file(read_dataset(spark, data_dir, "landed_requests")),
        FIRST_RUN,
    )
    release_repaired(lake, SECOND_RUN)
    return (
        lake.bronze()
        .read()
        .filter(F.col("_ingested_at") == time_literal(SECOND_RUN))
        .drop("_source_file")
    )


def load_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse requests from JSON files, recording malformed and unsupported files in the skipped files table."""
    files_df = read_dataset(spark, data_dir, "request_files")
    skipped_files_table(sandbox(spark)).append(find_unreadable_files(files_df))
    return parse_json_requests(files_df)


def load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse requests from CSV files, recording unsupported files in the skipped files table."""
    files_df = read_dataset(spark, data_dir, "request_files")
    skipped_files_table(sandbox(spark)).append(find_unsupported_files(files_df))
    return parse_csv_requests(files_df)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a bronze table of daily files and return a monthly summary with file counts before and after."""
    lake = sandbox(spark)
    lake.bronze().append(
        read_dataset(spark, data_dir, "raw_requests"), part=day_of("_ingested_at")
    )
    file_counts = {"files_before": count_files_per_month(lake.bronze())}
    compact_bronze(lake)
    file_counts["files_after"] = count_files_per_month(lake.bronze())

    def lookup_count(counts: Mapping[date, int]) -> Column:
        counts_by_month = F.create_map(
            *(F.lit(value) for entry in counts.items() for value in entry)
        )
        return counts_by_month.cast("map<date,bigint>")[F.col("ingest_month")]

    return summarize_monthly_ingest(lake.bronze().read()).withColumns(
        {name: lookup_count(file_counts[name]) for name in file_counts}
    )


def bronze_retention_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive superseded rows ingested before `RETENTION_START` and return the remaining bronze rows."""
    lake = sandbox(spark, bronze_from=data_dir)
    archive_superseded(lake, RETENTION_START)
    return lake.bronze().read()


def silver_clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and deduplicated bronze updates."""
    return distinct_updates(read_dataset(spark, data_dir, "raw_requests"), FIRST_RUN)


def silver_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial silver load and return the latest state of each request."""
    lake = sandbox(spark, bronze_from=data_dir)
    silver.run_silver(lake, FIRST_RUN)
    return lake.silver().read()


def _run_silver_merges(
    spark: SparkSession, data_dir: str, rule: Scd2Config, runs: int = 1
) -> DataFrame:
    lake = sandbox(spark, bronze_from=data_dir, silver_from=data_dir)
    for _ in range(runs):
        silver.run_silver(lake, FIRST_RUN, rule)
    return lake.silver().read()


def silver_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after an SCD2 merge with SQL null semantics: a null status neither matches nor closes a version."""
    return _run_silver_merges(spark, data_dir, SQL_NULL_RULE)


def silver_scd2_merge_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after running the null-safe SCD2 merge twice; the second run is a no-op."""
    return _run_silver_merges(spark, data_dir, silver.STATUS_HISTORY, runs=2)


def silver_scd2_merge_adjoining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after a merge that closes versions at their successor's start. Earlier history is unchanged."""
    return _run_silver_merges(spark, data_dir, ADJOINING_RULE)


def silver_scd2_multi_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after an SCD2 merge that tracks owner, department and location as well as status."""
    return _run_silver_merges(spark, data_dir, ASSIGNMENT_RULE)


def scd2_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an SCD2 merge with SQL null semantics and return what it would close and insert per request."""
    incoming_df = get_latest_updates(read_dataset(spark, data_dir, "raw_requests"))
    return build_change_set(
        read_dataset(spark, data_dir, "requests_scd"), incoming_df, SQL_NULL_RULE
    ).select(
        "request_id",
        F.col("incoming").isNotNull().alias("in_bronze"),
        F.col("incoming.current_status").alias("incoming_status"),
        "current_rows",
        "rows_to_close",
        "adds_row",
    )


def scd2_generic_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the SCD2 merge to the events dataset and return each user's event type history over three loads."""
    table = sandbox(spark).table("silver", "user_event_types")
    events_df = read_dataset(spark, data_dir, "events").dropna(subset=["user_id", "ts"])
    for load_no, (cutoff, run_time) in enumerate(EVENT_LOADS, start=1):
        batch_df = (
            events_df.filter(F.col("ts") < time_literal(cutoff))
            if cutoff
            else events_df
        )
        merge_latest(
            table,
            batch_df.withColumn("load_no", F.lit(load_no)),
            EVENT_TYPE_RULE,
            run_time,
        )
    return table.read().select(
        "user_id", "load_no", "event_type", "event_id", START, END, IS_CURRENT
    )


def scd2_merge_by_table_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into a plain catalog table, referenced only by name, and return the request ownership history."""
    scratch_dir = create_scratch_folder(spark)
    spark.sql(
        f"CREATE SCHEMA {scratch_dir.name} LOCATION {sql_string_literal(str(scratch_dir))}"
    )
    table_name = f"{scratch_dir.name}.request_owners"
    columns = ["request_id", "owner_email", "_cleaned_at", START, END, IS_CURRENT]
    read_dataset(spark, data_dir, "requests_scd").select(*columns).write.saveAsTable(
        table_name
    )
    updates_df = clean_updates(
        read_dataset(spark, data_dir, "raw_requests"), "last_updated_at", "owner_email"
    )
    merge_into_catalog_table(table_name, updates_df, OWNER_RULE, FIRST_RUN)
    return spark.table(table_name)


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver versions after two incremental merges and a third run with no newly ingested rows."""
    lake = sandbox(spark, silver_from=data_dir)
    raw_df = read_dataset(spark, data_dir, "raw_requests")
    is_first_batch = F.col("_ingested_at") < time_literal(SECOND_INGEST_FROM)
    for batch_filter, run_time in (
        (is_first_batch, FIRST_RUN),
        (~is_first_batch, SECOND_RUN),
    ):
        lake.bronze().append(raw_df.filter(batch_filter))
        silver.merge_new_files(lake, run_time)
    silver.merge_new_files(lake, THIRD_RUN)
    return (
        lake.silver()
        .read()
        .select("request_id", "_cleaned_at", "current_status", START, END, IS_CURRENT)
    )


def silver_backfill_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the history as if a merge had run after every daily ingest."""
    return silver.backfill_history(sandbox(spark, bronze_from=data_dir)).read()


def silver_event_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's event-time status history, including intermediate statuses between merges."""
    return silver.build_event_time_history(sandbox(spark, bronze_from=data_dir)).read()


def silver_repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after repair: no redundant versions, contiguous intervals and one current row per request."""
    lake = sandbox(spark, silver_from=data_dir)
    silver.repair_silver(lake, FIRST_RUN)
    return lake.silver().read()


def silver_close_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after closing the current versions of requests deleted from the source store."""
    lake = sandbox(spark, silver_from=data_dir)
    silver.close_deleted(
        lake, read_dataset(spark, data_dir, "request_tracking"), FIRST_RUN
    )
    return lake.silver().read()


def silver_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after rolling back all runs at or after `ROLLBACK_POINT`."""
    lake = sandbox(spark, silver_from=data_dir)
    silver.roll_back_silver(lake, ROLLBACK_POINT)
    return lake.silver().read()


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net change to each request from the runs in `FEED_PERIOD`."""
    return compute_net_changes(
        read_dataset(spark, data_dir, "requests_scd"), *FEED_PERIOD
    )


def latest_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request, seeded from silver and upserted with newer bronze updates."""
    return update_latest_state(
        sandbox(spark, bronze_from=data_dir, silver_from=data_dir)
    ).read()


def _publish_and_read_gold(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lake = sandbox(spark, silver_from=data_dir)
    run_gold(lake, FIRST_RUN, [name])
    return read_gold(lake, name)


def gold_requests_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return current request counts per status."""
    return _publish_and_read_gold(spark, data_dir, "requests_by_status")


def gold_requests_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return current request counts per department and status."""
    return _publish_and_read_gold(spark, data_dir, "requests_by_department")


def gold_requests_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return current request counts per location and status."""
    return _publish_and_read_gold(spark, data_dir, "requests_by_location")


def gold_owner_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each owner's workload per department."""
    return _publish_and_read_gold(spark, data_dir, "owner_workload")


def gold_requests_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the cube of request counts by department, location and status, including subtotals."""
    return publish_cube(sandbox(spark, silver_from=data_dir)).read()


def gold_refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four gold tables from the early silver rows, refresh them from all rows and return their audit."""
    lake = sandbox(spark)
    history_df = read_dataset(spark, data_dir, "requests_scd")
    lake.silver().overwrite(
        history_df.filter(F.col("_cleaned_at") < time_literal(EARLIER_GOLD_RUN))
    )
    run_gold(lake, FIRST_RUN)
    lake.silver().adopt(dataset_path(data_dir, "requests_scd"), history_df.schema)
    run_gold(lake, SECOND_RUN)
    return audit_gold(
        {name: spark.table(lake.table("gold", name).name) for name in GOLD_TABLES},
        SECOND_RUN,
    )


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location table after applying the versions added or closed since `LAST_LOCATION_REFRESH`."""
    lake = sandbox(spark, silver_from=data_dir)
    rebuild_locations(lake, LAST_LOCATION_REFRESH)
    update_locations(lake, FIRST_RUN)
    return read_gold(lake, "requests_by_location")


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts joined to their dimensions after loading the early silver rows and then all rows."""
    lake = sandbox(spark)
    history_df = read_dataset(spark, data_dir, "requests_scd")
    lake.silver().overwrite(
        history_df.filter(F.col("_cleaned_at") < time_literal(EARLIER_GOLD_RUN))
    )
    publish_star_schema(lake)
    lake.silver().adopt(dataset_path(data_dir, "requests_scd"), history_df.schema)
    publish_star_schema(lake)
    return read_star_schema(lake)


def medallion_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the landed rows in an empty lakehouse and return the department table."""
    lake = create_empty_lakehouse(spark)
    land_exports(read_dataset(spark, data_dir, "landed_requests"), lake.landing)
    run_medallion(lake, FIRST_RUN)
    return read_gold(lake, "requests_by_department")


def medallion_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workload table after the pipeline loads the landed rows into existing bronze and silver tables."""
    lake = sandbox(spark, bronze_from=data_dir, silver_from=data_dir)
    land_exports(read_dataset(spark, data_dir, "landed_requests"), lake.landing)
    run_medallion(lake, FIRST_RUN, SQL_NULL_RULE)
    return read_gold(lake, "owner_workload")


def medallion_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts per stage for a pipeline run that loads the landed rows into existing tables."""
    lake = sandbox(spark, bronze_from=data_dir, silver_from=data_dir)
    land_exports(read_dataset(spark, data_dir, "landed_requests"), lake.landing)
    counts = run_medallion(lake, FIRST_RUN, SQL_NULL_RULE).row_counts()
    return spark.range(1).select(
        *(
            F.lit(row_count).cast("long").alias(name)
            for name, row_count in counts.items()
        )
    )


def medallion_erase_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted requests, ingest more rows and return removed, withheld and remaining row counts per request."""
    lake = sandbox(spark)
    raw_df, history_df, landed_df = (
        read_dataset(spark, data_dir, name)
        for name in ("raw_requests", "requests_scd", "landed_requests")
    )
    copy_paths = []
    for table, df in ((lake.bronze(), raw_df), (lake.silver(), history_df)):
        copy_paths.append(copy_path := TemporaryPath(table.path, "copy-"))
        df.write.parquet(str(copy_path))
        table.adopt(str(copy_path), df.schema)
    replaced_paths = erase_deleted(
        lake, read_dataset(spark, data_dir, "request_tracking"), FIRST_RUN
    )
    # This run created the copies, so it is responsible for deleting the ones that were replaced.
    for copy_path in copy_paths:
        if str(copy_path) in replaced_paths:
            copy_path.remove()

    bronze_after_erasure = lake.bronze()
    land_exports(landed_df, lake.landing)
    run_bronze(lake, SECOND_RUN)
    # Ingestion only appends directories to bronze, so each directory only needs to be counted once.
    bronze = lake.bronze()
    counts_df = _count_rows_per_request(
        listed=[erased_requests_table(lake).read()],
        before=[raw_df, history_df],
        spared=[bronze_after_erasure.read()],
        landed=[landed_df],
        ingested=[bronze.read(bronze.folders_after(bronze_after_erasure.version))],
        silver_rows=[lake.silver().read()],
    )
    return counts_df.selectExpr(
        "request_id",
        "listed > 0 AS erased",
        "before - spared - silver_rows AS removed_rows",
        "landed - ingested AS withheld_rows",
        "spared + ingested AS bronze_rows",
        "silver_rows",
    )


def _count_rows_per_request(**sources: list[DataFrame]) -> DataFrame:
    """Count rows per cleaned request ID, with one count column for each named list of DataFrames."""
    id_dfs = [
        clean_updates(df).withColumn("origin", F.lit(name))
        for name in sources
        for df in sources[name]
    ]
    count_exprs = [F.count_if(F.col("origin") == name).alias(name) for name in sources]
    return reduce(DataFrame.union, id_dfs).groupBy("request_id").agg(*count_exprs)


def medallion_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check consistency across bronze, silver and gold, with gold last refreshed as of `LAST_LOCATION_REFRESH`."""
    lake = sandbox(spark, bronze_from=data_dir)
    history_df = read_dataset(spark, data_dir, "requests_scd")
    lake.silver().overwrite(get_history_before(history_df, LAST_LOCATION_REFRESH))
    run_gold(lake, FIRST_RUN)
    lake.silver().adopt(dataset_path(data_dir, "requests_scd"), history_df.schema)
    return check_layers(lake)


def source_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full export and the pipeline in a new prod environment and return the location table."""
    lake = create_empty_lakehouse(spark, "prod")
    run_export(lake, read_dataset(spark, data_dir, "request_tracking"))
    run_medallion(lake, FIRST_RUN)
    return read_gold(lake, "requests_by_location")

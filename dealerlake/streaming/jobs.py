"""The seven streaming jobs, each configured with a static data directory and a lake base path.

Use a separate base path for each stream. Only the history may be shared with batch loads.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from dealerlake.layers import silver
from dealerlake.plans.lake import CURATED, HISTORY, Lake
from dealerlake.sources.inputs import SCHEMAS, read_input
from dealerlake.storage.tables import empty_dataframe
from dealerlake.streaming import claims, landing, matching, report
from dealerlake.streaming.runner import StreamJob


def report_history(data_dir: str, lake: Lake) -> StreamJob:
    """Build the job that appends incoming report rows to the Bronze history."""
    loads = read_input(lake.spark, data_dir, "report_loads")
    build_writer = partial(report.append_history, report_loads=loads, lake=lake)
    return StreamJob(("report_rows",), build_writer, lake.table(HISTORY).read)


def report_quality(data_dir: str, lake: Lake) -> StreamJob:
    """Build the job that maintains running data quality counts for each load."""
    loads = read_input(lake.spark, data_dir, "report_loads")
    quality_table = report.quality_table(lake.spark, f"{lake.silver}/load_quality")

    def build_writer(report_rows: DataFrame) -> DataStreamWriter:
        return report.monitor_quality(
            report.bronze_stream(report_rows, loads), quality_table
        )

    return StreamJob(("report_rows",), build_writer, quality_table.read)


def star_refresh(data_dir: str, lake: Lake) -> StreamJob:
    """Build the job that refreshes a period's Silver rows, star schema and KPIs on a new load."""
    report_rows = read_input(lake.spark, data_dir, "report_rows")
    build_writer = partial(report.refresh_star, report_rows=report_rows, lake=lake)
    return StreamJob(("report_loads",), build_writer, report.kpi_table(lake).read)


def office_files(data_dir: str, lake: Lake) -> StreamJob:
    """Build the job that validates incoming files and tracks each office's latest accepted file."""
    build_writer = partial(landing.track_files, base=lake.bronze)
    return StreamJob(
        ("landing_files",),
        build_writer,
        landing.status_table(lake.spark, lake.bronze).read,
    )


def curated_claims(data_dir: str, lake: Lake) -> StreamJob:
    """Build the job that upserts incoming claims into the curated table."""
    schema = claims.clean_claims(
        empty_dataframe(lake.spark, SCHEMAS["claim_rows"])
    ).schema
    curated = lake.table(CURATED).declaring(schema)

    def build_writer(claim_rows: DataFrame) -> DataStreamWriter:
        return claims.upsert_curated(claims.clean_claims(claim_rows), curated)

    return StreamJob(("claim_rows",), build_writer, curated.read)


def claim_totals(data_dir: str, lake: Lake) -> StreamJob:
    """Build the job that aggregates deduplicated claims by day and dealer."""
    totals = claims.totals_table(lake.spark, f"{lake.gold}/claim_totals")

    def build_writer(claim_rows: DataFrame) -> DataStreamWriter:
        return claims.upsert_daily_totals(claims.clean_claims(claim_rows), totals)

    return StreamJob(("claim_rows",), build_writer, totals.read)


def claim_matches(data_dir: str, lake: Lake) -> StreamJob:
    """Build the job that matches claims to report rows by phone and time, in any arrival order."""
    loads = read_input(lake.spark, data_dir, "report_loads")

    def build_writer(claim_rows: DataFrame, report_rows: DataFrame) -> DataStreamWriter:
        report_df = silver.clean(report.bronze_stream(report_rows, loads))
        return matching.append_matches(
            claims.clean_claims(claim_rows), report_df, lake.silver
        )

    read_matches = matching.match_table(lake.spark, lake.silver).read
    return StreamJob(("claim_rows", "report_rows"), build_writer, read_matches)


STREAMS = {
    "report-history": report_history,
    "report-quality": report_quality,
    "star-refresh": star_refresh,
    "office-files": office_files,
    "curated-claims": curated_claims,
    "claim-totals": claim_totals,
    "claim-matches": claim_matches,
}

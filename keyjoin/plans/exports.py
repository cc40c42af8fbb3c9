"""Export jobs: trips and complaint records written as text files and read back.

Each job writes into a fresh folder under the session's shared checkpoint
folder and returns what a consumer reads back from it, so the result shows
exactly what the files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyjoin.functions.render import bracketed, csv_record, utc_text
from keyjoin.plans.common import TRIP_COLUMNS, manifests, trips
from keyjoin.plans.complaints import latest_status_join
from keyjoin.plans.trips import matched_trips
from keyjoin.session import shared_dir
from keyjoin.sinks.text import export_lines, export_lines_by, value_of_folder
from keyjoin.sources.csv import read_csv, write_csv
from keyjoin.sources.tables import read_query, register_tables

TRIP_QUERY = "SELECT trip_id, shipper_id, start_station_id, start_station_name FROM shipping_trips"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text files under ``path`` as column ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def trip_query_text_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the trip query as a bracketed line, written to text files and read back."""
    register_tables(spark, base_dir, ["shipping_trips"])
    out = shared_dir(spark, "trip_lines")
    export_lines(read_query(spark, TRIP_QUERY), bracketed(TRIP_COLUMNS).alias("line"), out)
    return read_lines(spark, out)


def matched_trips_text_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The matched trips as bracketed lines, written to text files and read back."""
    out = shared_dir(spark, "matched_lines")
    export_lines(matched_trips(trips(spark, base_dir), manifests(spark, base_dir)), bracketed(TRIP_COLUMNS).alias("line"), out)
    return read_lines(spark, out)


def trip_text_export_by_shipper(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bracketed trip lines in one folder per shipper, read back with each folder's shipper."""
    out = shared_dir(spark, "lines_by_shipper")
    export_lines_by(trips(spark, base_dir), bracketed(TRIP_COLUMNS).alias("line"), "shipper_id", out)
    return read_lines_by(spark, out, "shipper_id")


def read_lines_by(spark: SparkSession, path: str, by: str) -> DataFrame:
    """Lines of a folder-per-value export as ``(by, line)``.

    A declared schema keeps folder values as text (no number or date
    inference). Folders are listed by at most as many tasks as the cluster has
    cores, instead of one tiny task per folder.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(spark.sparkContext.defaultParallelism))
    try:
        back = spark.read.schema(f"value string, {by} string").text(path)
    finally:
        spark.conf.set(key, previous)
    return back.select(value_of_folder(F.col(by)).alias(by), F.col("value").alias("line"))


TRIP_CSV_SCHEMA = (
    "trip_id string, shipper_id string, start_station_id string, start_station_name string, "
    "loaded_at timestamp, notes string"
)


def trip_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips written as CSV files with a header and read back with a declared schema."""
    out = shared_dir(spark, "trip_csv")
    cols = ["trip_id", "shipper_id", "start_station_id", "start_station_name", "loaded_at", "notes"]
    write_csv(trips(spark, base_dir).select(*cols), out)
    return read_csv(spark, out, TRIP_CSV_SCHEMA)


COMPLAINT_RECORD_SCHEMA = (
    "unique_key bigint, complaint_type string, complaint_description string, status string, status_change_date timestamp"
)


def complaint_text_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The complaint-status join as quoted CSV records in UTF-8 text files, read back as columns."""
    out = shared_dir(spark, "complaint_records")
    rows = latest_status_join(spark, base_dir)
    record = csv_record(
        [F.col("unique_key"), "complaint_type", "complaint_description", "status", utc_text("status_change_date")]
    )
    export_lines(rows, record.alias("line"), out)
    return read_csv(spark, out, COMPLAINT_RECORD_SCHEMA, header=False)

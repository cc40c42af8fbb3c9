"""Names shared by the trip jobs: key, output columns and survivor orderings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyjoin.sources.tables import read_table

# The two-part trip key.
TRIP_KEY = ("trip_id", "shipper_id")
# The fixed output schema of a trip load, in order.
TRIP_COLUMNS = ("trip_id", "shipper_id", "start_station_id", "start_station_name")
STATION_COLUMNS = ("start_station_id", "start_station_name")
# Survivor orderings: latest version first, then greatest station id and name.
TRIP_ORDER = ("loaded_at", "start_station_id", "start_station_name")
MANIFEST_ORDER = ("reported_at", "start_station_id", "start_station_name")


def trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``shipping_trips`` table: trips as loaded from the trip system."""
    return read_table(spark, base_dir, "shipping_trips")


def manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``trip_manifests`` table: the same trips as reported by shippers."""
    return read_table(spark, base_dir, "trip_manifests")


def target_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``trip_join_target`` table: the current contents of the load target."""
    return read_table(spark, base_dir, "trip_join_target")

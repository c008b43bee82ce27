"""Type 2 slowly changing dimension (SCD) of stations and sensors, built from each snapshot's catalogues."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lag, lead, struct

from airloom.operators.keys import deduplicate_by_load_order

SITE_KEYS = ["category", "site_id"]
TRACKED_COLUMNS = ["nombre", "longitud", "latitud", "altitud", "capable"]


def build_site_versions(catalog_entries: DataFrame) -> DataFrame:
    """Return one row per site version: a maximal run of snapshots with unchanged ``TRACKED_COLUMNS``.

    A site's absence from a snapshot does not close its version, and reverting to earlier values starts a new one.
    ``valid_from`` and ``last_seen`` are a version's first and last snapshot, and ``valid_to`` is the start of the
    next version. Entries are deduplicated to the first per site and snapshot beforehand, so each window partition
    holds at most one row per snapshot.
    """
    site_window = Window.partitionBy(*SITE_KEYS).orderBy("snapshot_ts")
    tracked_values = struct(*TRACKED_COLUMNS)
    return (
        deduplicate_by_load_order(
            catalog_entries.select(
                *SITE_KEYS, "snapshot_ts", "row_id", *TRACKED_COLUMNS
            ),
            [*SITE_KEYS, "snapshot_ts"],
        )
        .dropna(subset=["site_id", "snapshot_ts"])
        .withColumn(
            "changed", ~tracked_values.eqNullSafe(lag(tracked_values).over(site_window))
        )
        .withColumn("version_no", count_if("changed").over(site_window).cast("int"))
        .groupBy(*SITE_KEYS, "version_no", *TRACKED_COLUMNS)
        .agg(
            F.min("snapshot_ts").alias("valid_from"),
            F.max("snapshot_ts").alias("last_seen"),
        )
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy(*SITE_KEYS).orderBy("version_no")
            ),
        )
        .select(
            *SITE_KEYS,
            "version_no",
            "valid_from",
            "valid_to",
            "last_seen",
            *TRACKED_COLUMNS
        )
    )

"""Trip validation before the feature jobs: a clean table and a quarantine table.

Each trip is marked once with the first reason it cannot be used; the job stores the
unmarked trips as the clean table and the marked ones, with their reason, as the
quarantine table. Both writes replace the tables, so a rerun leaves one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.trip_quality import with_reject_reason
from rillet.store import TableStore

CLEAN_TABLE = "trips_checked.trips_clean"
QUARANTINE_TABLE = "trips_checked.trips_quarantine"


def quarantine_job(store: TableStore, trips: DataFrame) -> DataFrame:
    """Write the clean and quarantine tables; return every trip with its reason.

    Each table is written from its own filtered scan of the trips, with the rules
    evaluated in the scan's projection. Every trip is written once, to one of the two
    tables, rather than first copied whole to a staging area.
    """
    marked = with_reject_reason(trips)
    store.replace(CLEAN_TABLE, marked.where(F.col("reason").isNull()).drop("reason"),
                  "Trips fit for the feature jobs")
    store.replace(QUARANTINE_TABLE, marked.where(F.col("reason").isNotNull()),
                  "Trips held back, with the first reason each is unusable")
    clean = store.read(CLEAN_TABLE).withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(store.read(QUARANTINE_TABLE))

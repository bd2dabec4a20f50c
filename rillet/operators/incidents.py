"""Typing and summarising the incident dispatch export.

The export has 34 text columns in a fixed order. :func:`type_incidents` applies the
declared types with strict parsing; :func:`training_frame` derives the eight-column
modelling table from the typed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.calendar import duration_seconds, utc_date
from rillet.functions.parsing import (
    empty_as_null,
    strict_bool,
    strict_int,
    us_date,
    us_timestamp_12h,
)
from rillet.operators.sketches import salted_quantiles
from rillet.sources.csv import csv_declared

# The export's declared columns, in file order, with their types.
INCIDENT_SCHEMA = """CallNumber INTEGER,
UnitID STRING,
IncidentNumber INTEGER,
CallType STRING,
CallDate STRING,
WatchDate STRING,
ReceivedDtTm STRING,
EntryDtTm STRING,
DispatchDtTm STRING,
ResponseDtTm STRING,
OnSceneDtTm STRING,
TransportDtTm STRING,
HospitalDtTm STRING,
CallFinalDisposition STRING,
AvailableDtTm STRING,
Address STRING,
City STRING,
ZipcodeofIncident INTEGER,
Battalion STRING,
StationArea STRING,
Box STRING,
OriginalPriority STRING,
Priority STRING,
FinalPriority INTEGER,
ALSUnit BOOLEAN,
CallTypeGroup STRING,
NumberofAlarms INTEGER,
UnitType STRING,
Unitsequenceincalldispatch INTEGER,
FirePreventionDistrict STRING,
SupervisorDistrict STRING,
NeighborhoodDistrict STRING,
Location STRING,
RowID STRING"""

# Columns holding a date written month/day/year.
DATE_COLUMNS = ["CallDate", "WatchDate"]
# Columns holding a 12-hour month/day/year hh:mm:ss AM time.
TIMESTAMP_COLUMNS = [
    "ReceivedDtTm",
    "EntryDtTm",
    "DispatchDtTm",
    "ResponseDtTm",
    "OnSceneDtTm",
    "TransportDtTm",
    "HospitalDtTm",
    "AvailableDtTm",
]


def declared_columns() -> list[tuple[str, str]]:
    """``(name, declared type)`` of the 34 export columns, in order."""
    pairs = []
    for line in INCIDENT_SCHEMA.splitlines():
        name, kind = line.strip().rstrip(",").split()
        pairs.append((name, kind.upper()))
    return pairs


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The export's CSV files as text, columns named by position.

    Quoted fields may hold line breaks, so each file is read by one task; large exports
    should come in several files.
    """
    all_text = ", ".join(f"{name} STRING" for name, _ in declared_columns())
    return csv_declared(spark, path, all_text, multi_line=True)


def text_columns(raw: DataFrame) -> DataFrame:
    """The export as text: every column kept, empty text as null."""
    return raw.select(*[empty_as_null(F.col(c).cast("string")).alias(c) for c in raw.columns])


def type_incidents(raw: DataFrame) -> DataFrame:
    """Apply the declared types to the text export; unparseable values become null.

    Integers accept an optional sign and digits; the flag accepts true/false in any
    case; the two date columns become midnight and the eight time columns the written
    wall-clock second, both as UTC instants. Other columns stay text, empty as null.
    """
    out = []
    for name, kind in declared_columns():
        text = empty_as_null(F.col(name))
        if name in DATE_COLUMNS:
            value = us_date(text)
        elif name in TIMESTAMP_COLUMNS:
            value = us_timestamp_12h(text)
        elif kind == "INTEGER":
            value = strict_int(text)
        elif kind == "BOOLEAN":
            value = strict_bool(text)
        else:
            value = text
        out.append(value.alias(name))
    return raw.select(*out)


def training_frame(typed: DataFrame, keep_row_id: bool = False) -> DataFrame:
    """The eight-column modelling table; no row is dropped.

    ``StationArea`` becomes an integer when it is plain digits ('07' gives 7, 'A3' and
    '3.5' give null); ``response_seconds`` counts whole seconds from receipt to
    dispatch and is negative when dispatch came first; ``ALSUnit`` becomes 1/0.
    """
    cols = [
        F.col("CallType"),
        strict_int("StationArea").alias("StationArea"),
        F.col("FinalPriority"),
        F.col("NumberofAlarms").alias("NumberOfAlarms"),
        F.col("UnitType"),
        F.col("DispatchDtTm"),
        duration_seconds("DispatchDtTm", "ReceivedDtTm").alias("response_seconds"),
        F.col("ALSUnit").cast("int").alias("ALSUnit"),
    ]
    if keep_row_id:
        cols = [F.col("RowID")] + cols
    return typed.select(*cols)


def response_time_by_call_type(frame: DataFrame) -> DataFrame:
    """Per call type as written: rows, timed rows, mean and largest response seconds."""
    return frame.groupBy("CallType").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("response_seconds").alias("n_timed"),
        F.avg("response_seconds").alias("mean_response_seconds"),
        F.max("response_seconds").alias("max_response_seconds"),
    )


def response_time_quantiles(frame: DataFrame) -> DataFrame:
    """Per call type: timed rows and approximate median and 90th percentile seconds.

    Salted two-level KLL sketches, so the dominant call type is split over tasks.
    """
    timed = frame.where(F.col("response_seconds").isNotNull())
    return salted_quantiles(
        timed,
        "CallType",
        "response_seconds",
        {"p50_response_seconds": 0.5, "p90_response_seconds": 0.9},
        "n_timed",
        kind="bigint",
    )


def calls_per_type_per_day(typed: DataFrame) -> DataFrame:
    """Per call type and calendar day of receipt: dispatches and distinct calls."""
    received = typed.where(F.col("ReceivedDtTm").isNotNull()).select(
        "CallType", utc_date("ReceivedDtTm").alias("day"), "CallNumber"
    )
    return received.groupBy("CallType", "day").agg(
        F.count(F.lit(1)).alias("dispatches"),
        F.count_distinct("CallNumber").alias("calls"),
    )


def call_timeline(typed: DataFrame) -> DataFrame:
    """One row per call: its units, first dispatch and arrival, seconds until arrival.

    Rows that repeat a RowID are copies of one dispatch and count once. Dispatches are
    counted first and calls second, so rows without a call number spread over tasks.
    """
    dispatches = typed.groupBy("CallNumber", "RowID").agg(
        F.min("ReceivedDtTm").alias("received"),
        F.min("DispatchDtTm").alias("dispatched"),
        F.min("OnSceneDtTm").alias("on_scene"),
        F.max("AvailableDtTm").alias("available"),
        F.count("TransportDtTm").alias("transported"),
    )
    calls = dispatches.groupBy("CallNumber").agg(
        F.count("RowID").alias("n_units"),
        F.min("received").alias("received"),
        F.min("dispatched").alias("first_dispatch"),
        F.min("on_scene").alias("first_on_scene"),
        F.max("available").alias("last_available"),
        F.count(F.when(F.col("transported") > 0, F.col("RowID"))).alias("n_transports"),
    )
    return calls.select(
        "CallNumber",
        "n_units",
        "received",
        "first_dispatch",
        "first_on_scene",
        "last_available",
        duration_seconds("first_on_scene", "received").alias("seconds_to_arrival"),
        "n_transports",
    )


def label_rate_by_unit_type(frame: DataFrame) -> DataFrame:
    """Per unit type and final priority: rows, labelled rows and share labelled 1."""
    return frame.groupBy("UnitType", "FinalPriority").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("ALSUnit").alias("n_labelled"),
        F.avg("ALSUnit").alias("als_share"),
    )


def units_busy_per_day(typed: DataFrame) -> DataFrame:
    """Per calendar day: units out, their busy seconds, and how many were out at once at most.

    A unit is out from its dispatch until it is available again; a unit with several
    dispatches at once is out once. Copies of a RowID count once. Dispatches that lack a time,
    end before they last a second or last over a day are left out. Those that cross midnight
    count on both days, each with its own part.
    """
    day_seconds = 86_400
    start, end = F.unix_seconds("DispatchDtTm"), F.unix_seconds("AvailableDtTm")
    calls = (
        typed.select("RowID", "UnitID", start.alias("start"), end.alias("end"))
        .where(F.col("end").between(F.col("start") + 1, F.col("start") + day_seconds))
        .dropDuplicates(["RowID"])
    )
    first_day = F.floor(F.col("start") / day_seconds)
    last_day = F.floor((F.col("end") - 1) / day_seconds)
    parts = calls.withColumn("day", F.explode(F.sequence(first_day, last_day))).select(
        "UnitID",
        "day",
        F.greatest("start", F.col("day") * day_seconds).alias("start"),
        F.least("end", (F.col("day") + 1) * day_seconds).alias("end"),
    )
    # Overlapping parts of one unit on one day become one stretch.
    along = Window.partitionBy("UnitID", "day").orderBy("start", "end")
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    apart = (F.col("start") > F.coalesce(F.max("end").over(earlier), F.lit(-1 << 62))).cast("int")
    stretches = (
        parts.withColumn("apart", apart)
        .withColumn("stretch", F.sum("apart").over(along))
        .groupBy("UnitID", "day", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    sizes = (
        stretches.groupBy("day", "UnitID")
        .agg(F.sum(F.col("end") - F.col("start")).alias("seconds"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_units"), F.sum("seconds").alias("busy_seconds"))
    )
    # One row per second at which the number of units out changes: 86,401 a day at most.
    steps = F.explode(
        F.array(
            F.struct(F.col("start").alias("second"), F.lit(1).alias("change")),
            F.struct(F.col("end").alias("second"), F.lit(-1).alias("change")),
        )
    )
    changes = (
        stretches.select("day", steps.alias("step"))
        .groupBy("day", "step.second")
        .agg(F.sum("step.change").alias("change"))
    )
    out = changes.withColumn("out", F.sum("change").over(Window.partitionBy("day").orderBy("second")))
    peaks = out.groupBy("day").agg(F.max(F.struct("out", -F.col("second"))).alias("peak"))
    return sizes.join(peaks, "day").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        "n_units",
        "busy_seconds",
        F.col("peak.out").alias("peak_units"),
        F.timestamp_seconds(-F.col("peak.col2")).alias("peak_start"),
    )

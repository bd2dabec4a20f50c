"""Strict parsing of exported text."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from rillet.functions.calendar import epoch_seconds, utc_month_key
from rillet.functions.parsing import strict_bool, strict_int, us_date, us_timestamp_12h
from rillet.operators.incidents import training_frame, type_incidents

UTC = timezone.utc


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def _utc(v):
    return None if v is None else v.astimezone(UTC).replace(tzinfo=None)


def test_dates(spark):
    got = _one(spark, ["01/02/2020", "1/2/2020", "02/30/2020", "01/02/2020 junk", "", None,
                       "13/01/2020", "2019-05-04", "unknown"], us_date)
    want = [datetime(2020, 1, 2)] * 2 + [None] * 7
    assert [_utc(v) for v in got] == want


def test_timestamps(spark):
    got = _one(spark, ["01/02/2020 12:02:03 AM", "01/02/2020 12:02:03 PM",
                       "1/2/2020 1:02:03 PM", "01/02/2020 12:02:03 AM x", "N/A",
                       "2019-01-05T10:00:00", "01/02/2020 13:02:03 PM", ""], us_timestamp_12h)
    want = [datetime(2020, 1, 2, 0, 2, 3), datetime(2020, 1, 2, 12, 2, 3),
            datetime(2020, 1, 2, 13, 2, 3)] + [None] * 5
    assert [_utc(v) for v in got] == want


def test_timestamps_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = _one(spark, ["01/02/2020 12:02:03 PM"], us_timestamp_12h)
        assert _utc(got[0]) == datetime(2020, 1, 2, 12, 2, 3)
        df = spark.createDataFrame([(datetime(2016, 1, 31, 23, 45, tzinfo=UTC),)], "t timestamp")
        assert df.select(utc_month_key("t")).first()[0] == "2016-01"
        assert df.select(epoch_seconds("t")).first()[0] == 1454283900
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_integers_and_flags(spark):
    assert _one(spark, ["03", "A3", "3.5", "-7", "+2", " 3", "NA", "99999999999", None],
                strict_int) == [3, None, None, -7, 2, None, None, None, None]
    assert _one(spark, ["true", "TRUE", "False", "yes", "1", "", None], strict_bool) == [
        True, True, False, None, None, None, None]


def test_training_frame_on_odd_rows(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/fire_calls.parquet")
    frame = training_frame(type_incidents(raw))
    assert frame.count() == raw.count()
    assert frame.columns == ["CallType", "StationArea", "FinalPriority", "NumberOfAlarms",
                             "UnitType", "DispatchDtTm", "response_seconds", "ALSUnit"]
    assert dict(frame.dtypes)["response_seconds"] == "bigint"

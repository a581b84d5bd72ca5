"""Tolerant parsers on small hand-built rows, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from coverwise.config import DATE_FORMATS, INCIDENT_DATE_FORMATS, READING_TIME_FORMATS, UPDATE_TIME_FORMATS
from coverwise.functions.parsing import (
    is_json_object,
    parse_address,
    parse_date,
    parse_flag,
    parse_number,
    parse_timestamp,
    parse_whole_number,
    strict_address,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_dates_take_first_exact_layout(spark):
    values = ["2024-03-04", "03-04-2024", "03/04/2024", "2024/03/04", "25/12/2024", "2024-1-5",
              "12024-01-05", "2024-02-30", " 2024-01-05", "TBD", "1900-00-00", None, ""]
    got = one_col(spark, values, lambda c: parse_date(c, DATE_FORMATS))
    assert got == [dt.date(2024, 3, 4), dt.date(2024, 4, 3), dt.date(2024, 3, 4), dt.date(2024, 3, 4),
                   dt.date(2024, 12, 25), None, None, None, None, None, None, None, None]


def test_incident_dates_read_day_of_year_third(spark):
    values = ["01-25-2024", "02-45-2024", "03-25-2024", "02-20-2024", "03-04-2024"]
    got = one_col(spark, values, lambda c: parse_date(c, INCIDENT_DATE_FORMATS))
    assert got == [dt.date(2024, 1, 25), dt.date(2024, 2, 14), None, None, dt.date(2024, 4, 3)]


def test_update_times_and_iso_fallback(spark):
    values = ["2024-01-01 10:00:00", "2024-01-01T10:00:00.250", "05/06/2023 11:40", "2020-10-15T08:37:59Z",
              "2022-11-06T11:35:40+02:00", "2023-04-08", "last week", "2024", "0000-00-00 00:00:00", None]
    got = one_col(spark, values, lambda c: parse_timestamp(c, UPDATE_TIME_FORMATS))
    assert got == [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10, 0, 0, 250000),
                   dt.datetime(2023, 5, 6, 11, 40), dt.datetime(2020, 10, 15, 8, 37, 59),
                   dt.datetime(2022, 11, 6, 9, 35, 40), dt.datetime(2023, 4, 8), None, None, None, None]


def test_reading_times_have_no_minute_only_layouts(spark):
    got = one_col(spark, ["07/01/2021 05:57:52", "07/01/2021 05:57"], lambda c: parse_timestamp(c, READING_TIME_FORMATS))
    assert got == [dt.datetime(2021, 7, 1, 5, 57, 52), None]


def test_numbers(spark):
    values = ["917", "917.40", "$917.40", "1,144.23", "", " 12 ", "NaN", "Infinity", "1e3", "1.5d", "-0.5",
              "+3", "N/A", None]
    got = one_col(spark, values, parse_number)
    assert got == [917.0, 917.4, None, None, None, 12.0, None, None, 1000.0, None, -0.5, 3.0, None, None]


def test_whole_numbers_truncate_toward_zero(spark):
    got = one_col(spark, ["712.9", "-712.9", "99999999999", "N/A"], parse_whole_number)
    assert got == [712, -712, None, None]


def test_flags(spark):
    values = ["true", "T", "yes", "Y", "1", " 0 ", "no", "N", "False", "on", "2", None]
    got = one_col(spark, values, parse_flag)
    assert got == [True, True, True, True, True, False, False, False, False, None, None, None]


def test_permissive_and_strict_address(spark):
    values = ['{"street":"a","city":"b","state":"c","zip":80776}', "{oops", "", '{"Street":"a"}',
              '{street:"a"}', "[1,2]", None]
    loose = one_col(spark, values, parse_address)
    assert loose[0].asDict() == {"street": "a", "city": "b", "state": "c", "zip": "80776"}
    assert loose[1].asDict() == {"street": None, "city": None, "state": None, "zip": None}
    assert loose[2] is None and loose[6] is None
    strict = one_col(spark, values, strict_address)
    assert strict[0].asDict()["zip"] == "80776"
    assert strict[1] is None and strict[2] is None and strict[4] is None and strict[5] is None
    assert strict[3].asDict() == {"street": None, "city": None, "state": None, "zip": None}
    flags = one_col(spark, values, is_json_object)
    assert flags == [True, False, False, True, False, False, None]


def test_only_one_whole_json_object_is_well_formed(spark):
    from coverwise.functions.parsing import is_json_object

    texts = {'{"street":"a"}': True, ' {"street":{"b":[1,{}]}} ': True, "{}": True, '{"a":"} {"}': True,
             '{"street":"a"} x}': False, '{"street":"a"} {"city":"b"}': False, '{"street":"a"}, {"city":"b"}': False,
             '{"street":"a"': False, "[]": False, "": False, "{street:1}": False, None: None}
    rows = spark.createDataFrame([(t, e) for t, e in texts.items()], "t string, expected boolean")
    assert [r.t for r in rows.withColumn("got", is_json_object("t")).collect() if r.got != r.expected] == []

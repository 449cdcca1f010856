"""Text-to-type conversions of the typed load, on small hand-made rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from claimlens.functions.convert import parse_utc_timestamp, to_decimal, to_whole_number

UTC = datetime.timezone.utc


def _utc(*parts: int) -> datetime.datetime:
    return datetime.datetime(*parts, tzinfo=UTC)


TIMESTAMP_CASES = [
    ("2023-04-05 06:07:08", _utc(2023, 4, 5, 6, 7, 8)),
    ("2023-04-05T06:07:08", _utc(2023, 4, 5, 6, 7, 8)),
    ("2023-04-05 06:07:08.5", _utc(2023, 4, 5, 6, 7, 8, 500000)),
    ("2023-04-05 06:07:08.123456", _utc(2023, 4, 5, 6, 7, 8, 123456)),
    ("2023-04-05 06:07:08Z", _utc(2023, 4, 5, 6, 7, 8)),
    ("2023-04-05 06:07:08+05:30", _utc(2023, 4, 5, 0, 37, 8)),
    ("2023-04-05 06:07:08.25-0800", _utc(2023, 4, 5, 14, 7, 8, 250000)),
    ("2024-02-29 23:30:00-01:00", _utc(2024, 3, 1, 0, 30, 0)),
    # Forms that must not convert.
    ("2023-02-30 00:00:00", None),
    ("2023-13-01 00:00:00", None),
    ("2023-04-05 24:00:00", None),
    ("2023-04-05 06:07:08.1234567", None),
    (" 2023-04-05 06:07:08", None),
    ("2023-04-05", None),
    ("2023-04-05 06:07:08+5:30", None),
    ("", None),
    (None, None),
]


def test_parse_utc_timestamp(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TIMESTAMP_CASES)],
                               "i int, text string")
    got = {r["i"]: r["ts"] for r in
           df.select("i", parse_utc_timestamp(F.col("text")).alias("ts")).collect()}
    for i, (text, want) in enumerate(TIMESTAMP_CASES):
        value = got[i]
        if value is not None:
            value = value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        assert value == want, text


def test_whole_numbers_and_decimals(spark):
    cases = [("56", 56, 56), (" 56.0 ", 56, 56), ("2.5", 3, 3), ("-2.5", -3, -3),
             (".5", 1, 1), ("+7", 7, 7), ("1e3", None, None), ("nan", None, None),
             ("", None, None), ("12a", None, None), ("99999999999", None, None)]
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(cases)], "i int, text string")
    rows = df.select("i", to_whole_number(F.col("text")).alias("n"),
                     to_decimal(F.col("text"), 10, 0).alias("d")).collect()
    got = {r["i"]: (r["n"], None if r["d"] is None else int(r["d"])) for r in rows}
    for i, (text, n, d) in enumerate(cases):
        assert got[i] == (n, d), text

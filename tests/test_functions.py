"""Column functions: strict dates, storage keys, path parsing, month age and reply classes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.functions.body import body_class, parse_body, typed_bars
from barlake.session import prepare
from barlake.functions.layout import (
    minutes_in_month,
    month_age,
    month_local_path,
    month_object_key,
    parse_month_path,
)

VALID = ["2021-07-19", "1999-11-30", "2016-02-29", "2019-4-07", "2019-04-7", "9999-12-31", "0007-03-02"]
INVALID = [
    "19-07-2021", "2021.07.19", "20210719", "2021-00-10", "2021-04-31", "1900-02-29", "2021-07", "2021",
    "tomorrow", "", "  ", "\t2021-07-19", "2021-07-19 ", "2021-07-19Z", "2021-07-19 09:30", "0000-05-05",
    "2021-０7-19", "2021-007-19", "02021-07-19", "-2021-07-19",
]


def _one(spark, col, value, kind="string"):
    return spark.createDataFrame([(value,)], f"x {kind}").select(col.alias("y")).first()["y"]


def test_month_object_key(spark):
    df = spark.createDataFrame([("BTCUSD", "tiingo", 2024, 1)], "t string, e string, y int, m int")
    row = df.select(
        month_object_key("t", "e", "y", "m").alias("k"), month_local_path("t", "e", "y", "m").alias("p")
    ).first()
    assert row["k"] == "BTCUSD/tiingo/2024/01/BTCUSD_tiingo_202401.parquet"
    assert row["p"] == "data/BTCUSD/tiingo/2024/01/BTCUSD_tiingo_202401.parquet"


@pytest.mark.parametrize(
    "path,expected",
    [
        ("data/ABC/x/2024/01/ABC_x_202401.parquet", ("ABC", "x", 2024, 1)),
        ("data/ABC/x/2023/1/ABC_x_202301.parquet", ("ABC", "x", 2023, 1)),
        ("ABC/x/2024/13/whatever.parquet", ("ABC", "x", 2024, 13)),
        ("x/2024/01/ABC.parquet", None),
        ("data/ABC/x/20x4/01/ABC_x_202401.parquet", None),
        ("data/ABC/x/2023.0/08/f.parquet", None),
        ("data/ABC/x/latest/02/f.parquet", None),
        ("data/ticker=A/exchange=b/year=2024/month=5/part-0.parquet", None),
        ("data/ABC/x/2024/01/ABC_x_202401.parquet.tmp", None),
    ],
)
def test_parse_month_path(spark, path, expected):
    got = _one(spark, parse_month_path("x"), path)
    assert (tuple(got) if got is not None else None) == expected


def test_month_age_ignores_the_day(spark):
    df = spark.createDataFrame([(2024, 1), (2024, 12), (2025, 2)], "y int, m int")
    ages = [r[0] for r in df.select(month_age("y", "m", dt.date(2025, 1, 15))).collect()]
    assert ages == [12, 1, -1]
    one = spark.createDataFrame([(2024, 1)], "y int, m int")
    assert one.select(month_age("y", "m", dt.date(2024, 2, 1))).first()[0] == 1


def test_minutes_in_month(spark):
    df = spark.createDataFrame([(2024, 2), (2023, 2), (2024, 1), (2024, 4)], "y int, m int")
    assert [r[0] for r in df.select(minutes_in_month("y", "m")).collect()] == [
        29 * 1440, 28 * 1440, 31 * 1440, 30 * 1440
    ]


# Reply texts below are made up for the test.
REPLY = '[{"ticker": "dotx", "priceData": [{"date": "2022-08-09T10:11:00Z", "open": 7, "close": 7.5, "tradesDone": 3}]}]'


@pytest.mark.parametrize(
    "body,cls",
    [
        (REPLY, "ok"),
        (f"  {REPLY}\n", "ok"),
        (f"{REPLY} trailing", "api_error"),
        (REPLY + '{"x": 1}', "api_error"),
        (f"{REPLY},{REPLY}", "api_error"),
        ('[{"priceData": [{"date": "2022-08-09", "date": "2022-08-10"}]}]', "ok"),
        ('{"error": "not found", "status_code": 404}', "api_error"),
        ('{"error": null}', "api_error"),
        ("", "api_error"),
        ("<html><body>502 Bad Gateway</body></html>", "api_error"),
        ('[{"priceData": [{"date": "2024-01-0', "api_error"),
        ('[{"ticker": "x", "priceData": []}]', "no_price_data"),
        ('[{"ticker": "x", "priceData": null}]', "no_price_data"),
        ('[{"ticker": "x"}]', "no_price_data"),
        ('{"invalid": "format"}', "invalid_format"),
        ("[]", "invalid_format"),
        ("{}", "invalid_format"),
        ("null", "invalid_format"),
        ("[null]", "invalid_format"),
        ("[[1]]", "invalid_format"),
        ("[{'priceData': [1]}]", "api_error"),
        ('[{"priceData": ["a\tb"]}]', "api_error"),
        ('[{"priceData": [NaN]}]', "api_error"),
        ('[{"priceData": [1]}, 5, null]', "ok"),
        ('[{"priceData": []}, 5]', "no_price_data"),
        ('[{"priceData": {"a": 1}}]', "no_price_data"),
        ('[{"priceData": {"a": 1}}, 5]', "no_price_data"),
        ('[{"priceData": "none"}]', "no_price_data"),
        ('[{"priceData": 12.5}]', "no_price_data"),
        ('[{"priceData": true}]', "no_price_data"),
        ('[{"priceData": [{"date": "2024-01-01"}]}, {"error": "x"}]', "ok"),
    ],
)
def test_body_classes(spark, body, cls):
    prepare(spark)
    assert _one(spark, body_class(parse_body("x")), body) == cls


def test_a_bar_needs_a_full_date(spark):
    # Made-up bars: a bare time, a date, and an offset.
    bars = '[{"priceData": [{"date": "12:30"}, {"date": "2022-08-09"}, {"timestamp": "2022-08-09T23:30:00-05:00"}]}]'
    times = _one(spark, F.transform(typed_bars(parse_body("x")), lambda b: b["timestamp"].cast("string")), bars)
    assert times == [None, "2022-08-09 00:00:00", "2022-08-10 04:30:00"]


def test_a_reply_of_any_size_is_read(spark):
    # Made-up bars with a long note, together more than one parsed value can hold.
    prepare(spark)
    bars = F.expr("""repeat(concat('{"date": "2022-08-09", "note": "', repeat('x', 1000), '"},'), cast(150000 + id as int))""")
    replies = spark.range(1).select(F.concat(F.lit('[{"priceData": ['), bars, F.lit('{"date": "2022-08-10"}]}]')).alias("body"))
    assert replies.select(F.try_parse_json("body").isNull()).first()[0]
    parsed = replies.select("body", parse_body("body").alias("v"))
    row = parsed.select(body_class(F.col("v")), F.size(F.col("v.envelopes")[0]["priceData"])).first()
    assert tuple(row) == ("ok", 150_001)

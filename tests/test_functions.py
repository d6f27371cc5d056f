"""Column functions: UTC calendar, keys, names, labels and extract text typing."""

from __future__ import annotations

import datetime as dt


from pyspark.sql import functions as F

from viewscope import functions as vf
from viewscope.operators.calendar import add_calendar


def test_calendar_cases(spark):
    cases = [
        ("2024-01-05T23:59:59Z", 23, "Friday", False),
        ("2024-01-06T00:00:00Z", 0, "Saturday", True),
        ("2024-01-07 12:00:00+00:00", 12, "Sunday", True),
        ("2024-01-07T23:30:00-02:00", 1, "Monday", False),
        ("2024-03-01T10:00:00.123456Z", 10, "Friday", False),
        ("2024-03-01T10:00:00", 10, "Friday", False),
        ("2024-02-30T00:00:00Z", None, None, False),
        ("12:30", None, None, False),
        ("not-a-time", None, None, False),
        ("", None, None, False),
        (None, None, None, False),
        ("2024-03-01", None, None, False),
        ("yesterday", None, None, False),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "started_at string")
    got = add_calendar(df, instant_col="start_utc").collect()
    assert [(r.hour_of_day, r.weekday, r.is_weekend) for r in got] == [c[1:] for c in cases]
    assert got[3].start_utc == dt.datetime(2024, 1, 8, 1, 30)


def test_calendar_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2024-01-06T23:30:00Z",)], "started_at string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = add_calendar(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (row.hour_of_day, row.weekday, row.is_weekend) == (23, "Saturday", True)


def test_calendar_without_start_column(spark):
    row = add_calendar(spark.createDataFrame([("x",)], "id string")).first()
    assert (row.hour_of_day, row.weekday, row.is_weekend) == (None, None, False)


def test_normalize_key(spark):
    values = ["10", "10.0", "9100009.0", "", "nan", None, " 7 ", "1.05", "10.0.0"]
    df = spark.createDataFrame([(v,) for v in values], "k string")
    got = [r[0] for r in df.select(vf.normalize_key("k")).collect()]
    assert got == ["10", "10", "9100009", None, None, None, " 7 ", "1.05", "10.0"]


def test_names_and_day_types(spark):
    df = spark.createDataFrame([("Own",), ("",), (None,), ("None",)], "n string")
    assert [r[0] for r in df.select(vf.name_or_unknown("n")).collect()] == ["Own", "Unknown", "Unknown", "None"]
    flags = spark.createDataFrame([(True,), (False,), (None,)], "f boolean")
    assert [r[0] for r in flags.select(vf.day_type("f")).collect()] == ["Weekend", "Weekday", None]


def test_labels(spark):
    df = spark.createDataFrame([(1234.5, 25.0, 7), (1235.5, -11.6704, 0), (0.5, 25.05, None), (None, None, 23)],
                               "avg double, lift double, hour int")
    got = df.select(vf.count_label("avg"), vf.signed_pct_label("lift"), vf.hour_label("hour")).collect()
    assert [tuple(r) for r in got] == [("1,234", "+25.0%", "7:00"), ("1,236", "-11.7%", "0:00"),
                                       ("0", "+25.1%", None), (None, None, "23:00")]


def test_extract_text_typing(spark):
    # Made-up extract values for the test.
    rows = [("123", "True", "['English', 'FPS']"), ("123.0", "false", '["Let\'s Play"]'),
            ("12.5", "yes", "[]"), ("", "", "not a list"), ("abc", "TRUE", "['a\\'b', \"c\"]"),
            ("-4", None, "['x', ]")]
    df = spark.createDataFrame(rows, "v string, m string, t string")
    got = df.select(vf.whole_number("v"), vf.bool_text("m"), vf.python_list("t")).collect()
    assert [tuple(r) for r in got] == [
        (123, True, ["English", "FPS"]), (123, False, ["Let's Play"]), (None, None, []),
        (None, None, None), (None, True, ["a'b", "c"]), (-4, None, ["x"])]


def test_text_with_a_final_line_break_is_not_typed(spark):
    row = spark.range(1).select(
        vf.whole_number(F.lit("42\n")), vf.parse_utc(F.lit("2024-03-01T10:00:00Z\n")), vf.python_list(F.lit("['a']\n")),
        vf.normalize_key(F.lit("10.0\n")), vf.normalize_key(F.lit("nan"), nan_is_null=False)).first()
    assert tuple(row) == (None, None, None, "10.0\n", "nan")


def test_long_tag_lists(spark):
    tags = [f"tag {i}" for i in range(10_000)] + ["x" * 100_000, "it's \\ \"odd\""]
    frame = spark.createDataFrame([(repr(tags),), (repr(tags)[:-1],)], "t string")
    assert [r[0] for r in frame.select(vf.python_list("t")).collect()] == [tags, None]

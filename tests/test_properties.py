"""Properties: exact round trips of list literals and timestamps, and partition-independence."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import normalized
from viewscope import functions as vf
from viewscope.operators import game_report as gr

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Tag text as a Python extract would hold it: printable text, quotes, backslashes, line breaks.
tag_text = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="\x7f")
                   | st.sampled_from(["'", '"', "\\", "\n", "\t"]), max_size=12)


@SETTINGS
@given(st.lists(st.lists(tag_text, max_size=5), min_size=1, max_size=40))
def test_python_list_literals_round_trip(spark, lists):
    df = spark.createDataFrame([(repr(x),) for x in lists], "t string")
    got = [r[0] for r in df.select(vf.python_list("t")).collect()]
    assert got == lists


instants = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31))
offsets = st.integers(min_value=-14 * 60, max_value=14 * 60).map(lambda m: dt.timedelta(minutes=m))


def iso_text(moment: dt.datetime, offset: dt.timedelta, style: int) -> str:
    sep = "T" if style % 2 == 0 else " "
    base = moment.strftime(f"%Y-%m-%d{sep}%H:%M:%S")
    if style % 3 == 0 and moment.microsecond:
        base += f".{moment.microsecond:06d}"
    if style % 4 == 0:
        return base + "Z"
    if style % 4 == 1:
        return base
    minutes = int(offset.total_seconds() // 60)
    sign = "+" if minutes >= 0 else "-"
    return base + f"{sign}{abs(minutes) // 60:02d}:{abs(minutes) % 60:02d}"


@SETTINGS
@given(st.lists(st.tuples(instants, offsets, st.integers(0, 11)), min_size=1, max_size=40))
def test_iso_starts_agree_with_python(spark, cases):
    texts = [iso_text(m, o, s) for m, o, s in cases]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(F.unix_micros(vf.parse_utc("t")).alias("us"), vf.utc_hour(vf.parse_utc("t")).alias("h"),
                    vf.utc_weekday(vf.parse_utc("t")).alias("d")).collect()
    for text, row in zip(texts, got):
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        if parsed.tzinfo is None:
            parsed = parsed.replace(tzinfo=dt.timezone.utc)
        utc = parsed.astimezone(dt.timezone.utc)
        assert row.us == int((utc - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
        assert (row.h, row.d) == (utc.hour, utc.strftime("%A"))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "Unknown", "D"]),
                          st.one_of(st.none(), st.integers(0, 1000))), min_size=0, max_size=60),
       st.integers(1, 9))
def test_reports_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "game_name string, viewer_count long")
    one = gr.top_games(gr.game_stats(df.coalesce(1)), min_streams=2, n=3)
    many = gr.top_games(gr.game_stats(df.repartition(parts)), min_streams=2, n=3)
    assert normalized(one.collect()) == normalized(many.collect())

"""Properties that must hold whatever the data, checked on the archive and on
generated inputs."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitlane.functions import clock_seconds, whole_numeral
from pitlane.operators.laps import timed_laps
from pitlane.plans import reports
from pitlane.plans.archive import RaceArchive

NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def clock_by_hand(text):
    """The clock rule in plain Python."""
    if text is None:
        return None
    t = text.replace(",", ".")
    if not re.fullmatch(NUM + r"(:" + NUM + r"){0,2}", t):
        return None
    v = 0.0
    for p in t.split(":"):
        v = v * 60 + float(p)
    return None if v == 0 else v


def whole_by_hand(text):
    if text is None or not re.fullmatch(NUM, text):
        return None
    v = float(text)
    return int(v) if v == int(v) and abs(v) < 2**63 else None


def test_positions_are_one_to_n(spark, archive_root):
    p = reports.lap_positions(spark, archive_root)
    bad = p.groupBy("season", "circuit", "race_no", "lap_number").agg(
        F.count("*").alias("n"), F.min("position").alias("lo"), F.max("position").alias("hi"),
        F.count_distinct("position").alias("d"),
    ).filter("lo != 1 or hi != n or d != n")
    assert bad.count() == 0


def test_lap_times_sum_to_last_clock(spark, archive_root):
    timed = timed_laps(RaceArchive(spark, archive_root).positions)
    per_car = timed.groupBy("season", "circuit", "race_no", "number").agg(
        F.sum("lap_time").alias("total"),
        F.max_by("elapsed_seconds", F.struct("lap_number", "elapsed_seconds", "src_row")).alias("last"),
    )
    assert per_car.filter(F.abs(F.col("total") - F.col("last")) > 1e-6).count() == 0


def test_deviations_sum_to_zero(spark, archive_root):
    d = reports.driver_standings(spark, archive_root).groupBy("season").agg(F.sum("deviation").alias("s"))
    assert d.filter(F.abs("s") > 1e-6).count() == 0


clock_like = st.lists(
    st.one_of(
        st.from_regex(r"-?[0-9]{1,3}(:[0-9]{1,2}){0,3}([.,][0-9]{0,3})?", fullmatch=True),
        st.sampled_from(["", "0", "0.0", "0:00.000", "DNF", "NaN", "7F", "1d", "1:2:3:4", "::", "1,2,3", "+5", ".5", "5."]),
        st.text(alphabet="0123456789:.,-+ xX", max_size=10),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(values=clock_like)
def test_clock_and_numerals_match_plain_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(clock_seconds("v").alias("c"), whole_numeral("v").alias("w")).collect()
    for v, row in zip(values, got):
        expected = clock_by_hand(v)
        assert (row["c"] is None) == (expected is None), v
        if expected is not None:
            assert abs(row["c"] - expected) < 1e-9 * max(1.0, abs(expected)), v
        assert row["w"] == whole_by_hand(v), v

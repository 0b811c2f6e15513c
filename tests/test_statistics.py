"""Queries without an SQL statement, checked against brute-force versions."""

import math

import numpy as np
import pandas as pd

from pitlane.plans import reports
from pitlane.plans.archive import RaceArchive
from tests.compare import assert_same_rows


def trim_by_hand(times: list[float], z: float = 3.0):
    keep = list(times)
    passes = 0
    while len(keep) >= 3:
        a = np.array(keep)
        mean, sd = a.mean(), a.std(ddof=1)
        if not sd > 0:
            break
        out = [t for t in keep if abs(t - mean) / sd > z]
        if not out:
            break
        keep = [t for t in keep if abs(t - mean) / sd <= z]
        passes += 1
    return sorted(keep), passes


def test_outlier_trim_matches_loop(spark, archive_root):
    from pitlane.operators.laps import racing_laps

    start = racing_laps(RaceArchive(spark, archive_root).positions).toPandas()
    got = reports.iterative_lap_outlier_trim(spark, archive_root).toPandas()
    key = ["season", "circuit", "race_no", "number"]
    got_by_car = {k: g for k, g in got.groupby(key)}
    for k, g in start.groupby(key):
        keep, passes = trim_by_hand(g["lap_time"].tolist())
        mine = got_by_car.get(k)
        if not keep:
            assert mine is None
            continue
        assert sorted(mine["lap_time"].tolist()) == keep
        assert set(mine["iterations"]) == {passes}


def test_outlier_trim_drops_a_slow_lap(spark):
    # made-up lap times for one car: twenty steady laps and one very slow lap
    times = [100.0 + 0.1 * (i % 3) for i in range(20)] + [180.0]
    keep, passes = trim_by_hand(times)
    assert 180.0 not in keep and passes == 1


def test_quantiles_within_rank_error(spark, archive_root):
    clean = reports.clean_laps(spark, archive_root).toPandas()
    got = reports.circuit_lap_time_quantiles(spark, archive_root).toPandas().set_index("circuit")
    for circuit, g in clean.groupby("circuit"):
        s = np.sort(g["lap_time"].to_numpy())
        n = len(s)
        assert got.loc[circuit, "laps"] == n
        for p, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            lo = min(max(math.floor((p - 0.01) * n), 1), n)
            hi = min(max(math.ceil((p + 0.01) * n), 1), n)
            assert s[lo - 1] <= got.loc[circuit, col] <= s[hi - 1]


def test_distinct_drivers_exact(spark, archive_root):
    roster = reports.race_roster(spark, archive_root).toPandas()
    got = reports.approx_distinct_drivers(spark, archive_root).toPandas().set_index("circuit")
    for circuit, g in roster.groupby("circuit"):
        assert got.loc[circuit, "drivers_est"] == g["driver_name"].nunique()
        assert got.loc[circuit, "races"] == len(g[["season", "race_no"]].drop_duplicates())


def test_figures_by_car_equal_the_separate_reports(spark, odd_root):
    archive = RaceArchive(spark, odd_root)
    by_car = archive.by_car()
    assert_same_rows(by_car.story.toPandas(), archive.story.toPandas())
    assert_same_rows(by_car.consistency.toPandas(), archive.consistency.toPandas())
    assert_same_rows(by_car.ultimate.toPandas(), archive.ultimate.toPandas())
    assert_same_rows(by_car.execution.toPandas(), archive.execution.toPandas())


def test_commentary_rows(spark, archive_root):
    c = reports.race_commentary(spark, archive_root).toPandas()
    assert set(c["topic"]) <= {"pace", "movers", "story", "consistency", "sector"}
    assert c["text"].notna().all()
    field = c[c["number"].isna()]
    assert set(field["topic"]) <= {"pace", "movers"} and field["verdict"].isna().all()
    story = reports.race_story(spark, archive_root).count()
    assert (c["topic"] == "story").sum() == story
    assert not c.duplicated(["season", "circuit", "race_no", "topic", "number"]).any()
    assert not c["text"].str.contains("null").any()
    assert isinstance(c, pd.DataFrame)

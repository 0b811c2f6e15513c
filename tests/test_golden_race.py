"""Race reports on the hand-worked golden race."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pitlane.plans import reports
from pitlane.plans.jobs import race_report_from_files_to
from tests.golden import raw_tables, write_archive


@pytest.fixture(scope="module")
def golden(spark):
    return write_archive(spark)


def by_car(df, *cols):
    return {r["number"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_lap_positions(spark, golden):
    rows = reports.lap_positions(spark, golden).orderBy("number", "lap_number").collect()
    trace = {}
    for r in rows:
        trace.setdefault(r["number"], []).append(r["position"])
    assert trace == {7: [2, 2, 2, 1, 1], 13: [1, 1, 1, 3, 2], 21: [3, 3, 3, 2]}


def test_race_story(spark, golden):
    got = by_car(reports.race_story(spark, golden), "start_pos", "end_pos", "best_pos", "is_podium")
    assert got == {7: (2, 1, 1, True), 13: (1, 2, 1, True), 21: (3, 2, 2, False)}


def test_clean_laps_and_consistency(spark, golden):
    laps = {}
    for r in reports.clean_laps(spark, golden).orderBy("number", "lap_number").collect():
        laps.setdefault(r["number"], []).append(round(r["lap_time"], 6))
    assert laps == {7: [101, 100, 102, 103], 13: [102, 99.5, 100.5], 21: [102, 106, 110]}
    got = by_car(reports.consistency_report(spark, golden), "median_lap", "iqr", "grid_avg_iqr", "verdict", "pace_rank")
    assert {k: (round(v[0], 6), round(v[1], 6), round(v[2], 6), v[3], v[4]) for k, v in got.items()} == {
        7: (101.5, 1.5, 2.25, "High Precision", 2),
        13: (100.5, 1.25, 2.25, "High Precision", 1),
        21: (106.0, 4.0, 2.25, "Erratic", 3),
    }


def test_sectors_and_execution(spark, golden):
    best = by_car(reports.best_sectors(spark, golden), "best_s1", "best_s2", "best_s3")
    assert best[7] == (30.0, 39.5, 29.0) and best[13] == (30.0, 40.0, 29.5)
    # car 21 has a zero sector; car 55 has no usable lap; car 99 counts though it has no result
    assert 21 not in best and 55 not in best and 99 in best
    ex = by_car(reports.lap_execution(spark, golden), "theoretical_best", "gap", "execution_pct")
    assert set(ex) == {7, 13}
    assert ex[7] == pytest.approx((98.5, 1.5, 98.5)) and ex[13] == pytest.approx((99.5, 0.0, 100.0))


def test_pace_and_movers(spark, golden):
    deg = by_car(reports.pace_degradation(spark, golden), "delta", "field_avg_delta", "verdict")
    assert {k: (round(a, 6), round(b, 6), c) for k, (a, b, c) in deg.items()} == {
        7: (0.75, 1.75, "Better than Average"),
        13: (1.5, 1.75, "Better than Average"),
        21: (3.0, 1.75, "High Degradation"),
    }
    movers = by_car(reports.biggest_movers(spark, golden), "positions_gained", "verdict")
    assert movers == {7: (3, "Aggressive"), 13: (-1, "Defensive"), 21: (0, "Stable")}
    fl = reports.fastest_race_lap(spark, golden).collect()
    assert [(r["number"], r["lap_time"]) for r in fl] == [(13, 99.5)]
    top = reports.top_mover(spark, golden).collect()
    assert [(r["number"], r["positions_gained"]) for r in top] == [(7, 3)]
    evo = reports.pace_evolution(spark, golden).collect()
    sessions = {(r["number"], r["session"]): r["lap_time"] for r in evo}
    assert sessions == {
        (7, "Practice"): 101.5, (7, "Qualifying"): 99.25, (7, "Race"): 100.0,
        (13, "Qualifying"): 98.0, (13, "Race"): 99.5,
        (21, "Qualifying"): 99.0, (21, "Race"): 102.0,
        (55, "Qualifying"): 98.5,
    }


def test_reissued_race_results(spark):
    """A later issue of the race file replaces it: here car 7 gets a best lap of 98.25 instead of 100."""
    tables = raw_tables()
    race = [row for row in tables["session_results"] if row["session"] == "Race"]
    tables["result_reissues"] = [
        {**row, "loaded_at": row["loaded_at"] + timedelta(days=200), **({"fl_time": "1:38.250"} if (row["number"] or "").strip() in ("7", "07", "007", "7.0") else {})}
        for row in race
    ]
    root = write_archive(spark, tables)
    deltas = by_car(reports.pace_degradation(spark, root), "delta", "field_avg_delta")
    assert {car: (round(delta, 6), round(field, 6)) for car, (delta, field) in deltas.items()} == {7: (-1.0, 1.166667), 13: (1.5, 1.166667), 21: (3.0, 1.166667)}
    assert [(row.number, row.lap_time) for row in reports.fastest_race_lap(spark, root).collect()] == [(7, 98.25)]
    best = reports.field_theoretical_best(spark, root).first()
    assert best.fastest_lap == 98.25 and best.gap == pytest.approx(98.25 - best.field_theory)


def test_names_and_quarantine(spark, golden):
    roster = {r["number"]: r["driver_name"] for r in reports.race_roster(spark, golden).collect()}
    assert roster == {7: "Ada Stone", 13: "Ben River", 21: "Cy Vale", 55: "Di Marsh"}
    q = {(r["session"], r["src_row"]): r["reason"] for r in reports.results_quarantine(spark, golden).collect()}
    assert q == {("Race", 1): "duplicate_car", ("Race", 6): "no_number"}
    lq = [(r["src_row"], r["reason"]) for r in reports.lap_quarantine(spark, golden).collect()]
    assert lq == [(15, "elapsed")]


def test_standings(spark, golden):
    d = {r["participant"]: (r["deviation"], r["verdict"]) for r in reports.driver_standings(spark, golden).collect()}
    assert d == {"Ada Stone": (20.0, "ABOVE"), "Ben River": (0.0, "BELOW"), "Cy Vale": (-20.0, "BELOW")}
    leaders = {r["kind"]: r["participant"] for r in reports.championship_leaders(spark, golden).collect()}
    assert leaders == {"driver": "Ada Stone", "team": "North"}
    photo = {r["driver_name"]: r["photo_path"] for r in reports.driver_photo_match(spark, golden).collect()}
    assert photo["Ada Stone"] == "www/ada_stone.jpg" and photo["Ben River"] is None


def test_weather(spark, golden):
    w = sorted((r["time"].isoformat(), r["track_temp"]) for r in reports.standardize_weather(spark, golden).collect())
    assert w == [("2025-04-27T18:05:09", 38.0), ("2025-04-27T18:06:09", None)]


def test_result_sheet_from_files_with_other_names(spark, golden, tmp_path):
    """One run from renamed files gives every car's results, and says which files it lacks."""
    files = spark.read.parquet(f"{golden}/timing_files.parquet").filter("path NOT LIKE '%Practice%'")
    files = files.withColumn("path", F.replace("path", F.lit("03_Results Race"), F.lit("03_GT Trophy Race")))
    patterns = {"race_results": r"^03_GT Trophy Race ([0-9]+) Official\.csv$"}
    sheet = race_report_from_files_to(spark, files, str(tmp_path), race_no=1, patterns=patterns)
    story = by_car(reports.race_story(spark, golden), "start_pos", "end_pos", "best_pos")
    pace = by_car(reports.consistency_report(spark, golden), "median_lap", "pace_rank")
    rows = {row.number: row for row in sheet.collect()}
    assert sorted(rows) == [7, 13, 21, 55]
    for car, row in rows.items():
        assert (row.start_pos, row.end_pos, row.best_pos) == story.get(car, (None,) * 3)
        assert (row.median_lap, row.pace_rank) == pace.get(car, (None,) * 2)
    assert {car: row.positions_gained for car, row in rows.items() if row.positions_gained is not None} == {7: 3, 13: -1, 21: 0}
    status = spark.read.parquet(str(tmp_path / "status")).filter("status <> 'ok'").collect()
    assert len(status) == 1 and "practice" in status[0].kind


def test_focus_driver_filter_and_flag(spark, golden):
    only = reports.driver_career_view(spark, golden, "Ada Stone").collect()
    assert [r["number"] for r in only] == [7]
    flagged = {r["number"]: r["is_focus"] for r in reports.driver_career_view(spark, golden, "Ada Stone", flag=True).collect()}
    assert flagged == {7: True, 13: False, 21: False, 55: False}
    assert reports.driver_career_view(spark, golden).count() == 4

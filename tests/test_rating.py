"""The driver rating against a dense least-squares solution. Names and lap times are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlane.operators.rating import driver_pace_rating
from pitlane.plans import reports


def dense(rows):
    """``driver: (races, group, drivers, factor)`` of rows (season, circuit, race_no, number, driver, median)."""
    rows = [row for row in rows if row[4] != f"Car {row[3]}"]
    drivers, races = sorted({row[4] for row in rows}), sorted({row[:3] for row in rows})
    group = {driver: driver for driver in drivers}
    changed = True
    while changed:
        changed = False
        for race in races:
            field = [row[4] for row in rows if row[:3] == race]
            least = min(group[driver] for driver in field)
            changed |= any(group[driver] != least for driver in field)
            group.update(dict.fromkeys(field, least))
    design = np.zeros((len(rows), len(drivers) + len(races)))
    for i, row in enumerate(rows):
        design[i, drivers.index(row[4])] = design[i, len(drivers) + races.index(row[:3])] = 1
    effects = np.linalg.lstsq(design, np.log([row[5] for row in rows]), rcond=None)[0][: len(drivers)]
    members = {name: [i for i, driver in enumerate(drivers) if group[driver] == name] for name in set(group.values())}
    return {
        driver: (len({row[:3] for row in rows if row[4] == driver}), group[driver], len(members[group[driver]]),
                 float(np.exp(effects[i] - effects[members[group[driver]]].mean())))
        for i, driver in enumerate(drivers)
    }


def check(rating, rows):
    expected = dense(rows)
    found = {row.driver_name: row for row in rating.collect()}
    assert set(found) == set(expected)
    for driver, (races, group, members, factor) in expected.items():
        row = found[driver]
        assert (row.races, row.group_name, row.group_drivers) == (races, group, members)
        assert row.pace_factor == pytest.approx(factor, rel=1e-5)


def test_equals_dense_solution(spark, small_root):
    columns = ["season", "circuit", "race_no", "number", "driver_name", "median_lap"]
    consistency = reports.consistency_report(spark, small_root).select(*columns).cache()
    check(reports.driver_pace_rating(spark, small_root), [tuple(row) for row in consistency.collect()])


def test_groups_chains_and_slower_races(spark):
    """A chain of races, a driver alone, a stand-in name, and two cars of one name in a race."""
    rows = [("s", f"c{i}", 1, car, f"D{i + car}", 90.0 + 3 * i + car * (1 + i % 3)) for i in range(12) for car in (0, 1)]
    rows += [("s", "x", 1, 5, "Lone", 70.0), ("s", "x", 1, 6, "Car 6", 71.0), ("t", "c", 1, 1, "Twin", 80.0), ("t", "c", 1, 2, "Twin", 82.0), ("t", "c", 1, 3, "Ace", 79.0)]
    table = spark.createDataFrame(rows, "season string, circuit string, race_no long, number long, driver_name string, median_lap double")
    check(driver_pace_rating(table), rows)
    slower = table.withColumn("median_lap", F.when(F.col("circuit") == "c3", F.col("median_lap") * 7).otherwise(F.col("median_lap")))
    before = {row.driver_name: row.pace_factor for row in driver_pace_rating(table).collect()}
    after = {row.driver_name: row.pace_factor for row in driver_pace_rating(slower).collect()}
    assert before["Lone"] == 1 and after == pytest.approx(before, rel=1e-6)
    assert driver_pace_rating(table.limit(0)).count() == 0

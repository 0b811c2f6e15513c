"""Refreshed race reports equal reports over everything, whatever the deliveries were split into."""

import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pitlane import RACE_KEY
from pitlane.plans.archive import ArchivePortion
from pitlane.plans.jobs import REPORT_TABLES, report_tables
from pitlane.plans.refresh import current_report, refresh_race_reports_to
from pitlane.sources.archive import read_table
from tests.compare import assert_same_rows


@pytest.mark.parametrize("cuts", [[0.5], [0.2, 0.8]])
def test_any_split_gives_the_full_reports(spark, small_root, cuts):
    first, last = read_table(spark, small_root, "lap_rows").agg(F.min("loaded_at"), F.max("loaded_at")).first()
    out = tempfile.mkdtemp(prefix="refresh-")
    times = [first + (last - first) * cut for cut in cuts]
    for until in times:
        refresh_race_reports_to(spark, small_root, out, until)
    before = {name: current_report(spark, out, name).toPandas() for name in REPORT_TABLES}
    changes = refresh_race_reports_to(spark, small_root, out).toPandas()
    full = {name: table.toPandas() for name, table in report_tables(ArchivePortion(spark, small_root)).items()}
    for name in REPORT_TABLES:
        assert_same_rows(current_report(spark, out, name).select(*full[name].columns).toPandas(), full[name])
        own = changes[changes.table_name == name].set_index(RACE_KEY)
        for column, table in (("rows_before", before[name]), ("rows_after", full[name])):
            counts = table.groupby(RACE_KEY).size().reindex(own.index, fill_value=0)
            assert (own[column] == counts).all()
        races = set(map(tuple, full[name][RACE_KEY].drop_duplicates().to_numpy())) | set(map(tuple, before[name][RACE_KEY].drop_duplicates().to_numpy()))
        for race in races:
            pick = lambda table: table[(table[RACE_KEY] == list(race)).all(axis=1)][sorted(table.columns)]
            same = sorted(pick(before[name]).round(6).astype(str).to_numpy().tolist()) == sorted(pick(full[name]).round(6).astype(str).to_numpy().tolist())
            assert same != bool(race in own.index and own.loc[race, "changed"])
    assert refresh_race_reports_to(spark, small_root, out).count() == 0
    assert refresh_race_reports_to(spark, small_root, out, last - timedelta(days=1)).count() == 0

"""Lazy plan fragments over one archive folder.

A ``RaceArchive`` reads each raw table once and builds each canonical table and report at
most once, so a job that needs several reports shares their common inputs. Every report
reads the folder as it is when the report runs. A job that runs several reports one after
the other opens its archive with ``shared=True`` in a ``with`` block: the tables that most
reports start from are then persisted until the block ends.
"""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from datetime import datetime
from functools import cached_property

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane import RACE_KEY
from pitlane.operators import laps as L
from pitlane.operators import pace as P
from pitlane.operators import positions as POS
from pitlane.operators import sectors as S
from pitlane.operators import standardize as STD
from pitlane.operators import summary as SUM
from pitlane.operators import weather as W
from pitlane.sources.archive import read_table

K = RACE_KEY


class RaceArchive:
    """Canonical tables and reports over the loaded raw tables at ``root``.

    ``circuit`` and ``race_no`` restrict race tables before any work, so the filter reaches
    the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str, circuit: str | None = None, race_no: int | None = None, shared: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.chosen = {"circuit": circuit, "race_no": race_no}
        self.shared = shared
        self._persisted: list[DataFrame] = []

    def __enter__(self) -> RaceArchive:
        return self

    def __exit__(self, *_: object) -> None:
        while self._persisted:
            self._persisted.pop().unpersist()

    def _shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if not self.shared:
            return build()
        self._persisted.append(build().persist(StorageLevel.MEMORY_AND_DISK))
        return self._persisted[-1]

    def _restricted(self, table: DataFrame) -> DataFrame:
        for name, value in self.chosen.items():
            if value is not None and name in table.columns:
                table = table.filter(F.col(name) == F.lit(value))
        return table

    def raw(self, name: str) -> DataFrame:
        return self._restricted(read_table(self.spark, self.root, name))

    @cached_property
    def parts(self) -> int:
        """Into how many parts every table is distributed by race, so that they join in place."""
        try:
            return STD.race_parts(self.raw("lap_rows"))
        except AnalysisException:  # results alone, without laps
            return 0

    # canonical tables
    @cached_property
    def laps(self) -> DataFrame:
        return self._shared("laps", lambda: STD.standardize_laps(self.raw("lap_rows"), self.parts))

    @cached_property
    def results(self) -> DataFrame:
        return self._shared("results", lambda: STD.standardize_results(self.raw("session_results"), self.parts))

    @cached_property
    def weather(self) -> DataFrame:
        return self._shared("weather", lambda: STD.standardize_weather(self.raw("weather_readings")))

    @cached_property
    def standings(self) -> DataFrame:
        return self._shared("standings", lambda: STD.standardize_standings(self.raw("championship_points")))

    @cached_property
    def reissued(self) -> DataFrame:
        """Canonical results with the race results that were issued again months later,
        which count as later deliveries of the same files."""
        rows = self.raw("session_results")
        again = self.raw("result_reissues").select(*rows.columns)
        return self._shared("reissued", lambda: STD.standardize_results(rows.unionByName(again), self.parts))

    @cached_property
    def roster(self) -> DataFrame:
        return STD.race_roster(self.results)

    # pace and movers
    @cached_property
    def degradation(self) -> DataFrame:
        return P.pace_degradation(self.results)

    @cached_property
    def movers(self) -> DataFrame:
        return P.biggest_movers(self.results)

    @cached_property
    def fastest(self) -> DataFrame:
        return P.fastest_race_lap(self.results)

    # running order and laps
    @cached_property
    def running(self) -> DataFrame:
        """The running order with everything known of each lap."""
        return POS.running_order(self.laps, self.roster)

    def by_car(self) -> RaceArchive:
        """Go through the laps now and keep one row per car; the archive returned takes the race
        story, the consistency report and the best sectors from these rows.

        For reports that combine several of these: each would parse and order all laps for
        itself. The rows are kept with the results in Spark's storage for as long as a
        report refers to them. Best sectors then cover the classified cars only.
        """
        a = copy(self)
        a.results = self.results.localCheckpoint()
        a.roster = STD.race_roster(a.results)
        cars = SUM.car_figures(POS.running_order(self.laps, a.roster)).localCheckpoint()
        car = [*K, "number", "driver_name"]
        a.story = cars.select(*car, "start_pos", "end_pos", "best_pos", "is_podium")
        a.consistency = L.ranked_consistency(cars.select(*car, "median_lap", "iqr").filter(F.col("median_lap").isNotNull()))
        a.best_sectors = S.with_valid_sectors(cars.select(*K, "number", "best_s1", "best_s2", "best_s3"))
        return a

    @cached_property
    def positions(self) -> DataFrame:
        return self._shared("positions", lambda: POS.lap_positions(self.laps, self.roster))

    @cached_property
    def story(self) -> DataFrame:
        return POS.race_story(self.positions)

    @cached_property
    def clean(self) -> DataFrame:
        return self._shared("clean", lambda: L.clean_laps(self.positions))

    @cached_property
    def consistency(self) -> DataFrame:
        return L.consistency_report(self.clean)

    # sectors
    @cached_property
    def best_sectors(self) -> DataFrame:
        return S.best_sectors(self.laps)

    @cached_property
    def best_with_actual(self) -> DataFrame:
        return S.sectors_with_actual(self.best_sectors, self.results)

    @cached_property
    def ultimate(self) -> DataFrame:
        return S.ultimate_lap(self.best_with_actual)

    @cached_property
    def execution(self) -> DataFrame:
        return S.lap_execution(self.best_with_actual)

    # conditions
    @cached_property
    def conditions(self) -> DataFrame:
        return W.race_conditions_pace(self.clean, self.weather)


class ArchivePortion(RaceArchive):
    """The archive as it was at the time ``until``, only with the given ``races`` (each optional)."""

    def __init__(self, spark: SparkSession, root: str, until: datetime | None = None, races: DataFrame | None = None, shared: bool = False):
        super().__init__(spark, root, shared=shared)
        self.until, self.races = until, races

    def raw(self, name: str) -> DataFrame:
        table = super().raw(name)
        if self.until is not None and "loaded_at" in table.columns:
            table = table.filter(F.col("loaded_at") <= F.lit(self.until))
        return table.join(self.races, K, "left_semi") if self.races is not None and "race_no" in table.columns else table


_RACE = "season string, circuit string, race_no bigint"

# Folder and schema of each written table; a table without rows has no files to tell its schema.
CANONICAL_TABLES = {
    "laps": (
        "standardize_lap_rows",
        f"{_RACE}, number bigint, lap_number bigint, elapsed_seconds double, pit_time double, s1 double, s2 double, s3 double, "
        "original_name string, src_row bigint",
    ),
    "results": (
        "standardize_session_results",
        f"{_RACE}, session string, number bigint, driver_name string, time_sec double, pos_num bigint, src_row bigint",
    ),
    "weather": ("standardize_weather", f"{_RACE}, time timestamp, air_temp double, track_temp double, src_row bigint"),
    "standings": ("standardize_standings", "season string, kind string, participant string, points double, src_row bigint"),
}


class CanonicalArchive(RaceArchive):
    """Reports over canonical tables already written by the standardization job or the
    timing-file loader, partitioned by season.

    Standardizing once and reporting many times is the production path for a large
    archive: each report reads the written tables and prunes seasons it does not need.
    Reports on raw rows (quarantines, unit audit, deliveries) need the raw tables instead.
    """

    def _written(self, name: str) -> DataFrame:
        folder, schema = CANONICAL_TABLES[name]
        table = self.spark.read.schema(schema).parquet(f"{self.root}/{folder}")
        return self._restricted(table.select(*(column.split()[0] for column in schema.split(", "))))

    def _canonical(self, name: str) -> DataFrame:
        table = self._written(name)
        return STD.by_race(table, self.parts) if "race_no" in table.columns else table

    @cached_property
    def parts(self) -> int:
        return STD.race_parts(self._written("laps"))

    @cached_property
    def laps(self) -> DataFrame:
        return self._shared("laps", lambda: self._canonical("laps"))

    @cached_property
    def results(self) -> DataFrame:
        return self._shared("results", lambda: self._canonical("results"))

    @property
    def reissued(self) -> DataFrame:
        """The written results: they hold whatever was delivered when they were standardized."""
        return self.results

    @cached_property
    def weather(self) -> DataFrame:
        return self._shared("weather", lambda: self._canonical("weather"))

    @cached_property
    def standings(self) -> DataFrame:
        return self._shared("standings", lambda: self._canonical("standings"))


def open_archive(spark: SparkSession, root: str | RaceArchive) -> RaceArchive:
    """The loaded raw tables at ``root``, or an archive that is already open, such as a
    ``CanonicalArchive``: every report takes either."""
    return root if isinstance(root, RaceArchive) else RaceArchive(spark, root)

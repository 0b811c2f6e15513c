"""A small hand-worked race: raw rows as the loader delivers them, and the same race
as raw timing files. Every value is made up for the tests; the expected results were
worked out by hand from the rules."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

SEASON = "2025_season_TEST_SERIES"
CIRCUIT = "test-ring"
LOADED = dt.datetime(2025, 4, 28, 9, 0, 0)

RACE_CSV = """POSITION;NUMBER;DRIVER_FIRSTNAME;DRIVER_SECONDNAME;FL_TIME
NC;7;Dup;Row;1:30.000
1;7;ADA;stone;1:40.000
2;13;ben;RIVER;1:39.500
3;21;Cy;Vale;1:42.000
NC;55;Di;Marsh;0
4;X;No;Number;1:45.000
"""

QUALI_CSV = """Pos,No.,Name,Best Time
1,13,"Ben River",1:38.000
2,55,Di Marsh,1:38.500
3,21,Cy Vale,1:39.000
4,7,Ada Stone,1:39.250
"""

PRACTICE_CSV = """POS;#;BestLap
1;7;101,5
2;13;0.0
"""

LAPS_CSV = """NUMBER; LAP_NUMBER; ELAPSED;PIT_TIME;S1_SECONDS;S2_SECONDS;S3_SECONDS
13;1;1:44.000;;34;40;30
13;2;3:26.000;;31;41;30
13;3;5:05.500;;30;40;29,5
13;4;7:15.500;30;30.5;40;59.5
13;5;8:56.000;;30.5;40;30
7;1;1:45.000;;35;40;30
7;2;3:26.000;;31;40;30
7;3;5:06.000;;30;41;29
7;4;6:48.000;;32;39.5;30.5
7;5;0:08:31.000;;31;41;31
21;1;1:46.000;;35;41;30
21;2;3:28.000;;0;41;30
21;3;5:14.000;;33;42;31
21;4;7:04.000;;34;44;32
55;1;;;36;42;31
99;1;1:43.000;;33;40;30
"""

WEATHER_CSV = """TIME_UTC_STR;AIR_TEMP;TRACK_TEMP
4/27/2025 6:05:09 PM;24.5;38.0
04/27/2025 18:06:09;24.6;n/a
"""

DRIVERS_CSV = """Participant;Points
Ada Stone;50
Ben River;30
Cy Vale;10
Di Marsh;0
"""

TEAMS_CSV = """Participant;Points
North;45
East;45
West;0
"""

FILES = {
    f"{SEASON}/{CIRCUIT}/03_Results Race 1 Official.csv": RACE_CSV,
    f"{SEASON}/{CIRCUIT}/03_Results_Qualify 1.csv": QUALI_CSV,
    f"{SEASON}/{CIRCUIT}/03_Results_Practice 1.csv": PRACTICE_CSV,
    f"{SEASON}/{CIRCUIT}/23_AnalysisEnduranceWithSections_Race 1.csv": LAPS_CSV,
    f"{SEASON}/{CIRCUIT}/26_Weather_Race 1.csv": WEATHER_CSV,
    f"{SEASON}/Drivers Championship.csv": DRIVERS_CSV,
    f"{SEASON}/Teams Championship.csv": TEAMS_CSV,
}


def _rows(text: str, sep: str) -> list[list[str | None]]:
    import csv
    import io

    lines = [line for line in text.splitlines() if line]
    out = []
    for rec in csv.reader(io.StringIO("\n".join(lines[1:])), delimiter=sep):
        out.append([c if c != "" else None for c in rec])
    return out


def raw_tables() -> dict[str, list[dict]]:
    """The race as loaded raw rows (one per file line), keyed by table name."""
    k = {"season": SEASON, "circuit": CIRCUIT, "race_no": 1}
    laps = []
    for i, r in enumerate(_rows(LAPS_CSV, ";"), 1):
        laps.append(
            {**k, "source_file": f"{SEASON}/{CIRCUIT}/23_AnalysisEnduranceWithSections_Race 1.csv", "src_row": i,
             "loaded_at": LOADED, "number": r[0], "lap_number": r[1], "elapsed": r[2], "pit_time": r[3],
             "s1_seconds": r[4], "s2_seconds": r[5], "s3_seconds": r[6], "driver_name": None}
        )
    results = []

    def add(session, path, recs, build):
        for i, r in enumerate(recs, 1):
            results.append({**k, "session": session, "source_file": path, "src_row": i, "loaded_at": LOADED, **build(r)})

    empty = {"position": None, "number": None, "driver_firstname": None, "driver_secondname": None, "driver_name": None, "fl_time": None}
    add("Race", f"{SEASON}/{CIRCUIT}/03_Results Race 1 Official.csv", _rows(RACE_CSV, ";"),
        lambda r: {**empty, "position": r[0], "number": r[1], "driver_firstname": r[2], "driver_secondname": r[3], "fl_time": r[4]})
    add("Qualifying", f"{SEASON}/{CIRCUIT}/03_Results_Qualify 1.csv", _rows(QUALI_CSV, ","),
        lambda r: {**empty, "position": r[0], "number": r[1], "driver_name": r[2], "fl_time": r[3]})
    add("Practice", f"{SEASON}/{CIRCUIT}/03_Results_Practice 1.csv", _rows(PRACTICE_CSV, ";"),
        lambda r: {**empty, "position": r[0], "number": r[1], "fl_time": r[2]})
    weather = [
        {**k, "source_file": f"{SEASON}/{CIRCUIT}/26_Weather_Race 1.csv", "src_row": i, "loaded_at": LOADED,
         "time_utc_str": r[0], "air_temp": r[1], "track_temp": r[2], "humidity": None, "pressure": None,
         "wind_speed": None, "wind_direction": None, "rain": None}
        for i, r in enumerate(_rows(WEATHER_CSV, ";"), 1)
    ]
    points = []
    for kind, text, name in (("driver", DRIVERS_CSV, "Drivers"), ("team", TEAMS_CSV, "Teams")):
        for i, r in enumerate(_rows(text, ";"), 1):
            points.append({"season": SEASON, "kind": kind, "source_file": f"{SEASON}/{name} Championship.csv",
                           "src_row": i, "loaded_at": LOADED, "participant": r[0], "points": r[1]})
    files = [
        {"file_id": i, "path": p, "received_at": LOADED, "size_bytes": len(b.encode()), "body": b}
        for i, (p, b) in enumerate(FILES.items(), 1)
    ]
    circuits = [{"circuit_id": 1, "slug": CIRCUIT, "name": "Test Ring", "country": "Nowhere", "timezone": "UTC",
                 "length_km": 4.2, "turns": 12}]
    photos = [
        {"photo_id": 1, "path": "www/ada_stone.png", "file_name": "ada_stone.png", "size_bytes": 10, "modified_at": LOADED},
        {"photo_id": 2, "path": "www/ada_stone.jpg", "file_name": "ada_stone.jpg", "size_bytes": 10, "modified_at": LOADED},
        {"photo_id": 3, "path": "www/notes.txt", "file_name": "notes.txt", "size_bytes": 10, "modified_at": LOADED},
    ]
    return {"lap_rows": laps, "session_results": results, "result_reissues": [], "weather_readings": weather,
            "championship_points": points, "timing_files": files, "circuits": circuits, "driver_photos": photos}


SCHEMAS = {
    "lap_rows": "season string, circuit string, race_no bigint, source_file string, src_row bigint, loaded_at timestamp, "
    "number string, lap_number string, elapsed string, pit_time string, s1_seconds string, s2_seconds string, "
    "s3_seconds string, driver_name string",
    "session_results": "season string, circuit string, race_no bigint, session string, source_file string, src_row bigint, "
    "loaded_at timestamp, position string, number string, driver_firstname string, driver_secondname string, "
    "driver_name string, fl_time string",
    "weather_readings": "season string, circuit string, race_no bigint, source_file string, src_row bigint, "
    "loaded_at timestamp, time_utc_str string, air_temp string, track_temp string, humidity string, pressure string, "
    "wind_speed string, wind_direction string, rain string",
    "championship_points": "season string, kind string, source_file string, src_row bigint, loaded_at timestamp, "
    "participant string, points string",
    "timing_files": "file_id bigint, path string, received_at timestamp, size_bytes bigint, body string",
    "circuits": "circuit_id bigint, slug string, name string, country string, timezone string, length_km double, turns bigint",
    "driver_photos": "photo_id bigint, path string, file_name string, size_bytes bigint, modified_at timestamp",
}


SCHEMAS["result_reissues"] = SCHEMAS["session_results"]


def write_archive(spark, tables: dict[str, list[dict]] | None = None) -> str:
    """Write the tables as an archive folder (one Parquet file per table) and return it."""
    tables = tables or raw_tables()
    root = tempfile.mkdtemp(prefix="golden-race-")
    for name, recs in tables.items():
        cols = [c.split()[0] for c in SCHEMAS[name].split(", ")]
        df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in recs], SCHEMAS[name])
        df.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root

"""A plain-Python reader of raw timing files, written for the tests only.

It reads each current file with the ``csv`` module, resolves header roles the same
documented way, and emits rows shaped like the loaded raw tables, which the DuckDB
statements then parse. It is slow and single-process on purpose: it is the baseline
the Spark readers are compared with.
"""

from __future__ import annotations

import csv
import re

import pandas as pd

RACE_PATTERNS = {
    "race_results": r"03_Results Race ([0-9]+) Official\.csv",
    "practice": r"03_Results_Practice ([0-9]+)\.csv",
    "qualifying": r"03_Results_Qualify ([0-9]+)\.csv",
    "laps": r"23_AnalysisEnduranceWithSections_Race ([0-9]+)\.csv",
    "weather": r"26_Weather_Race ([0-9]+)\.csv",
}
SESSION = {"practice": "Practice", "qualifying": "Qualifying", "race_results": "Race"}


def classify(path: str):
    seg = path.split("/")
    last = seg[-1]
    if len(seg) == 3:
        for kind, pat in RACE_PATTERNS.items():
            m = re.fullmatch(pat, last)
            if m:
                return kind, seg[0], seg[1], int(m.group(1))
    if len(seg) == 2 and last == "Drivers Championship.csv":
        return "driver_standings", seg[0], None, None
    if len(seg) == 2 and last == "Teams Championship.csv":
        return "team_standings", seg[0], None, None
    return "unknown", None, None, None


def current(files: pd.DataFrame) -> pd.DataFrame:
    files = files.sort_values(["path", "received_at", "file_id"])
    return files.groupby("path", as_index=False).tail(1)


def lines_of(body: str):
    bom = body.startswith("﻿")
    if bom:
        body = body[1:]
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in body.split("\n")]
    return bom, [ln for ln in lines if ln != ""]


def fields(line: str, delim: str) -> list[str]:
    return next(csv.reader([line], delimiter=delim))


def clean(v: str) -> str:
    return v.replace('"', "").strip()


def dialect(header_line: str | None):
    if header_line is None:
        return None, []
    for d in (";", ","):
        f = fields(header_line, d)
        if len(f) >= 2:
            return d, [clean(x) for x in f]
    return None, [clean(header_line)]


def first(header: list[str], names: list[str]):
    for n in names:
        if n in header:
            return header.index(n)
    return None


def cell(row: list[str], i):
    return row[i] if i is not None and i < len(row) else None


def _clock(text: str | None):
    if text is None:
        return None
    t = clean(text).replace(",", ".")
    num = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
    if not re.fullmatch(num + r"(:" + num + r"){0,2}", t):
        return None
    parts = [float(p) for p in t.split(":")]
    v = 0.0
    for p in parts:
        v = v * 60 + p
    return None if v == 0 else repr(v)


def raw_rows(files: pd.DataFrame) -> dict[str, pd.DataFrame]:
    res, laps, weather, points = [], [], [], []
    for f in current(files).itertuples(index=False):
        kind, season, circuit, race_no = classify(f.path)
        if kind == "unknown":
            continue
        _, lines = lines_of(f.body)
        header_line = lines[0] if lines else None
        data = lines[1:]
        k = {"season": season, "circuit": circuit, "race_no": race_no}
        base = {"source_file": f.path, "loaded_at": f.received_at}
        if kind in SESSION or kind == "laps":
            delim, header = dialect(header_line)
            if delim is None:
                continue
            rows = [fields(ln, delim) for ln in data]
            if kind in SESSION:
                num = first(header, ["NUMBER", "No.", "#"])
                pos = first(header, ["POSITION", "POS", "Pos"])
                tim = first(header, ["FL_TIME", "TIME", "BestLap", "Best Time"])
                pair = None
                for a, b in (("DRIVER_FIRSTNAME", "DRIVER_SECONDNAME"), ("First Name", "Last Name")):
                    if a in header or b in header:
                        pair = (first(header, [a]), first(header, [b]))
                        break
                single = first(header, ["DRIVER_NAME", "Driver1", "Name"])
                for i, r in enumerate(rows, 1):
                    res.append({**k, "session": SESSION[kind], **base, "src_row": i, "position": cell(r, pos),
                                "number": cell(r, num),
                                "driver_firstname": cell(r, pair[0]) if pair else None,
                                "driver_secondname": cell(r, pair[1]) if pair else None,
                                "driver_name": None if pair else cell(r, single), "fl_time": cell(r, tim)})
            else:
                num = first(header, ["NUMBER", "No.", "#"])
                lap = first(header, ["LAP_NUMBER", "Laps"])
                ela = first(header, ["ELAPSED", "Elapsed Time"])
                if num is None or lap is None or ela is None:
                    continue
                name = first(header, ["DRIVER_NAME", "Name"])
                pit = first(header, ["PIT_TIME"])
                sec = []
                for s in (1, 2, 3):
                    a, b = first(header, [f"S{s}_SECONDS"]), first(header, [f"S{s}"])
                    sec.append((a, False) if a is not None else (b, b is not None))
                for i, r in enumerate(rows, 1):
                    vals = {}
                    for s, (idx, is_clock) in zip((1, 2, 3), sec):
                        v = cell(r, idx)
                        vals[f"s{s}_seconds"] = _clock(v) if is_clock else v
                    laps.append({**k, **base, "src_row": i, "number": cell(r, num), "lap_number": cell(r, lap),
                                 "elapsed": cell(r, ela), "pit_time": cell(r, pit), **vals, "driver_name": cell(r, name)})
        else:
            if header_line is None or len(fields(header_line, ";")) < 2:
                continue
            header = [clean(x) for x in fields(header_line, ";")]
            rows = [fields(ln, ";") for ln in data]
            if kind == "weather":
                if not all(h in header for h in ("TIME_UTC_STR", "AIR_TEMP", "TRACK_TEMP")):
                    continue
                for i, r in enumerate(rows, 1):
                    weather.append({**k, **base, "src_row": i, **{h.lower(): cell(r, header.index(h))
                                                                   for h in ("TIME_UTC_STR", "AIR_TEMP", "TRACK_TEMP")}})
            else:
                if "Participant" not in header or "Points" not in header:
                    continue
                for i, r in enumerate(rows, 1):
                    points.append({"season": season, "kind": "driver" if kind == "driver_standings" else "team", **base,
                                   "src_row": i, "participant": cell(r, header.index("Participant")),
                                   "points": cell(r, header.index("Points"))})
    return {
        "session_results": pd.DataFrame(res),
        "lap_rows": pd.DataFrame(laps),
        "weather_readings": pd.DataFrame(weather),
        "championship_points": pd.DataFrame(points),
    }


def dialect_profile(files: pd.DataFrame) -> pd.DataFrame:
    out = []
    for f in current(files).itertuples(index=False):
        bom, lines = lines_of(f.body)
        d, header = dialect(lines[0] if lines else None)
        out.append({"path": f.path, "file_id": f.file_id, "delimiter": d, "header": header,
                    "n_fields": len(header), "has_bom": bom, "data_lines": max(len(lines) - 1, 0)})
    return pd.DataFrame(out)


def status_report(files: pd.DataFrame) -> pd.DataFrame:
    cur = current(files)
    found, races, seasons = {}, set(), set()
    for f in cur.itertuples(index=False):
        kind, season, circuit, race_no = classify(f.path)
        if kind == "unknown":
            continue
        seasons.add(season)
        if circuit is not None:
            races.add((season, circuit, race_no))
        _, lines = lines_of(f.body)
        header_line = lines[0] if lines else None
        if kind in ("weather", "driver_standings", "team_standings"):
            semi = [clean(x) for x in fields(header_line, ";")] if header_line is not None else []
            need = ["TIME_UTC_STR", "AIR_TEMP", "TRACK_TEMP"] if kind == "weather" else ["Participant", "Points"]
            status = "undelimited" if len(semi) < 2 else ("ok" if all(h in semi for h in need) else "missing_column")
        else:
            d, header = dialect(header_line)
            if d is None:
                status = "undelimited"
            else:
                has_num = first(header, ["NUMBER", "No.", "#"]) is not None
                ok = has_num and (kind != "laps" or (first(header, ["LAP_NUMBER", "Laps"]) is not None
                                                      and first(header, ["ELAPSED", "Elapsed Time"]) is not None))
                status = "ok" if ok else "missing_column"
        found[(season, circuit, race_no, kind)] = (f.path, status)
    out = []
    for s, c, r in races:
        for kind in ("race_results", "practice", "qualifying", "laps", "weather"):
            path, status = found.get((s, c, r, kind), (None, "missing"))
            out.append({"season": s, "circuit": c, "race_no": r, "kind": kind, "path": path, "status": status})
    for s in seasons:
        for kind in ("driver_standings", "team_standings"):
            path, status = found.get((s, None, None, kind), (None, "missing"))
            out.append({"season": s, "circuit": None, "race_no": None, "kind": kind, "path": path, "status": status})
    return pd.DataFrame(out, columns=["season", "circuit", "race_no", "kind", "path", "status"])

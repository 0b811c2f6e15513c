"""pitlane: Spark-native analytics over motor-racing timing archives.

The package turns raw, inconsistently formatted timing deliveries (results, lap
analyses, weather and championship files) into canonical tables and computes the
race reports on them for every race of every season in one job:

* ``pitlane.functions``  column-expression normalizers (clocks, numerals, names, labels)
* ``pitlane.sources``    readers for the loaded raw tables and for raw timing files
* ``pitlane.operators``  DataFrame -> DataFrame building blocks and reports
* ``pitlane.plans``      whole jobs that read an archive folder and write tables
* ``pitlane.streaming``  Structured Streaming versions of the live views
"""

RACE_KEY = ["season", "circuit", "race_no"]

__all__ = ["RACE_KEY"]

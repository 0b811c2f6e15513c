"""DataFrame-to-DataFrame operators over the canonical race tables.

Every race-level operator keeps the race key ``(season, circuit, race_no)`` and all
windows and groupings include it, so the archive is processed in one job with each
race independent of the others.
"""

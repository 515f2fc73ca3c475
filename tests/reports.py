"""Building small report tables in tests: every column of a layout, NULL unless given."""

from __future__ import annotations

from reportfold.layouts import LAYOUTS


def table(spark, name: str, rows: list[dict]):
    cols = LAYOUTS[name].columns
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], LAYOUTS[name].schema)


def countries(spark, pairs):
    return spark.createDataFrame(pairs, "country_name string, country_code string")


def lines_frame(spark, files: dict[tuple[str, str], str], landed_at="2025-01-01 00:00:00"):
    """Archive lines from {(archive, member): text}; the text is split on '\\n' only."""
    import datetime

    ts = datetime.datetime.fromisoformat(landed_at)
    rows = []
    for (archive, member), text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((archive, member, i, line, ts))
    return spark.createDataFrame(rows, "archive string, member string, line_no bigint, line string, landed_at timestamp")

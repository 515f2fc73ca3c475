"""The Spark parsers against a plain-Python parser of the same rules, over the odd tables."""

import pytest

from reportfold.layouts import CURRENT, ENTITIES, LEGACY, PRODUCT_FILES, layout
from reportfold.sources import parse


def split(line: str) -> list[str]:
    fields, i = [], 0
    while True:
        if line.startswith('"', i):
            j = i + 1
            close = -1
            while True:
                k = line.find('"', j)
                if k < 0:
                    break
                if k + 1 == len(line) or line[k + 1] == "$":
                    close = k
                    break
                j = k + 1
            if close < 0:
                fields.append(line[i:])
                return fields
            fields.append(line[i + 1:close])
            i = close + 1
        else:
            k = line.find("$", i)
            if k < 0:
                fields.append(line[i:])
                return fields
            fields.append(line[i:k])
            i = k
        if i >= len(line):
            return fields
        i += 1  # skip the '$'
        if i == len(line):
            fields.append("")
            return fields


def routes(lines):
    names = {(a, m) for a, m, _, _ in lines}
    product = {a for a, m in names if m.rsplit("/", 1)[-1] in PRODUCT_FILES}
    out = {}
    for a, m in names:
        if a in product or not (m[:1].lower() == "a" and "/" in m and m.lower().endswith(".txt")):
            continue
        fname = m.rsplit("/", 1)[-1]
        stem = fname.rsplit(".", 1)[0] if "." in fname else fname
        rel = stem[-4:].upper()
        era = LEGACY if (len(rel) == 4 and rel[:2].isdigit() and rel[2] == "Q" and rel[3].isdigit()
                         and rel <= "12Q3") else CURRENT
        if fname[:4].lower() in ENTITIES:
            out[(a, m)] = (era, fname[:4].lower())
    return out


def brute_parse(lines, era, entity):
    lay = layout(era, entity)
    distinct = {}
    for a, m, n, text in lines:
        distinct[(a, m, n)] = text
    r = routes(lines)
    headers = {}
    for (a, m, n), text in distinct.items():
        if n == 1:
            headers[(a, m)] = text[:-1] if text.endswith("\r") else text
    rows = []
    for (a, m, n), text in distinct.items():
        if r.get((a, m)) != (era, entity):
            continue
        text = text[:-1] if text.endswith("\r") else text
        if text == "" or (era == CURRENT and n == 1):
            continue
        f = split(text)
        if era == LEGACY:
            if f[0].lower() == "isr":
                continue
            vals = [f[i] if i < len(f) else None for i in range(len(lay.columns))]
        else:
            names = [h.lstrip("﻿").strip(" ").lower() for h in split(headers[(a, m)])]
            def at(name):
                if name not in names:
                    return None
                i = names.index(name)
                return f[i] if i < len(f) else None
            vals = []
            for c in lay.columns:
                v = at(c) or None
                if not v and c in lay.aliases:
                    v = at(lay.aliases[c]) or None
                vals.append(v)
        rows.append((a, m, n, *[v if v else None for v in vals]))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def odd_lines(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/odd/archive_lines.parquet")
    return df, [(r.archive, r.member, r.line_no, r.line) for r in df.collect()]


@pytest.mark.parametrize("era", [CURRENT, LEGACY])
@pytest.mark.parametrize("entity", ENTITIES)
def test_parser_matches_plain_python(odd_lines, era, entity):
    df, rows = odd_lines
    got = sorted((tuple(r) for r in parse.parse(df, era, entity).collect()), key=str)
    assert got == brute_parse(rows, era, entity)


def test_split_matches_plain_python(spark):
    from pyspark.sql import functions as F

    from reportfold.functions.text import split_fields

    samples = ['a$"b$c"$d', "a$b$", "$$", '"', 'a$"$b', '"x"y"$z', "", '""', '"a""b"', 'x$"y', '1$"2"$"3']
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    got = {r.line: r.f for r in df.select("line", split_fields(F.col("line")).alias("f")).collect()}
    assert got == {s: split(s) for s in samples}


def brute_audit(lines):
    distinct = {(a, m, n): t for a, m, n, t in lines}
    out = {}
    for (a, m), (era, entity) in routes(lines).items():
        header = distinct.get((a, m, 1), "")
        header = header[:-1] if header.endswith("\r") else header
        read = written = bad = 0
        for (a2, m2, n), text in distinct.items():
            if (a2, m2) != (a, m):
                continue
            text = text[:-1] if text.endswith("\r") else text
            if text == "" or (era == CURRENT and n == 1):
                continue
            read += 1
            f = split(text)
            if era == LEGACY and f[0].lower() == "isr":
                continue
            written += 1
            if era == CURRENT:
                bad += len(f) != len(split(header))
            else:
                bad += (len(f) - (1 if text.endswith("$") and f[-1] == "" else 0)) != len(layout(LEGACY, entity).columns)
        out[(a, m)] = (read, written, bad)
    return out


def test_audit_and_ingest_summary_match_plain_python(spark, odd_lines, scratch):
    from reportfold.plans import ingest

    df, rows = odd_lines
    members = ingest.member_table(df)
    audit = ingest.ingest_audit(ingest.stage_lines(df, members), members)
    want = brute_audit(rows)
    assert {(r.archive, r.member): (r.rows_read, r.rows_written, r.rows_malformed) for r in audit.collect()} == want
    summary = {(r.era, r.entity): (r.members, r.rows) for r in ingest.ingest_releases(df, f"{scratch}/out").collect()}
    per_table = {}
    for key, (era, entity) in routes(rows).items():
        m, n = per_table.get((era, entity), (0, 0))
        per_table[(era, entity)] = (m + 1, n + want[key][1])
    assert summary == per_table

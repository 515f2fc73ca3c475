"""Reference SQL (DuckDB dialect) for country standardization and the data-quality measures."""

from reportfold.layouts import LAYOUTS

_LEGACY_DEMO = "SELECT * FROM demo_legacy WHERE isr IS NULL OR lower(isr) <> 'isr'"

STANDARDIZE_LEGACY_COUNTRY_SQL = f"""
SELECT d.reporter_country, c.country_code
FROM (SELECT DISTINCT reporter_country FROM ({_LEGACY_DEMO}) WHERE reporter_country IS NOT NULL) d
LEFT JOIN country_code c ON upper(d.reporter_country) = upper(c.country_name)"""

UNMATCHED_COUNTRY_NAMES_SQL = f"""
SELECT d.reporter_country, count(*) AS reports
FROM ({_LEGACY_DEMO}) d
WHERE d.reporter_country IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM country_code c WHERE upper(c.country_name) = upper(d.reporter_country))
GROUP BY d.reporter_country"""


def _duplicates(name: str) -> str:
    first = LAYOUTS[name].columns[0]
    return (f"SELECT '{name}' AS table_name, count(*) AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
            f"count(*) FILTER (WHERE lower({first}) = '{first}') AS header_rows FROM {name}")


DUPLICATE_REPORT_ROWS_SQL = "\nUNION ALL\n".join(
    _duplicates(n) for n in ("demo", "drug", "reac", "outc", "demo_legacy", "drug_legacy", "reac_legacy",
                             "outc_legacy"))


def _orphans(child: str, parent: str, key: str) -> str:
    head = f" AND lower({key}) <> 'isr'" if key == "isr" else ""
    return (f"SELECT '{child}' AS table_name, count(*) AS orphan_rows, count(DISTINCT {key}) AS orphan_keys "
            f"FROM {child} WHERE {key} IS NOT NULL{head} "
            f"AND {key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL{head})")


ORPHAN_CHILD_ROWS_SQL = "\nUNION ALL\n".join(
    _orphans(c, p, k) for c, p, k in (
        ("drug", "demo", "primaryid"), ("reac", "demo", "primaryid"), ("outc", "demo", "primaryid"),
        ("drug_legacy", "demo_legacy", "isr"), ("reac_legacy", "demo_legacy", "isr"),
        ("outc_legacy", "demo_legacy", "isr")))

"""Reference SQL (DuckDB dialect) for the de-duplication chain, used to test the DataFrame plan.

Written in grouped-join form, independently of the window plan: donors are a GROUP BY joined back
on equal keys, NULL placement is spelled out in every ORDER BY, and views are named after the
tables (demo, drug, reac, demo_legacy, drug_legacy, reac_legacy, country_code).
"""

_ORDER = ("primaryid DESC NULLS FIRST, database DESC NULLS FIRST, fda_dt DESC NULLS FIRST, "
          "i_f_code ASC NULLS LAST, isr DESC NULLS FIRST")
_TIES = ("event_dt ASC NULLS LAST, age ASC NULLS LAST, sex ASC NULLS LAST, reporter_country ASC NULLS LAST, "
         "drugname_list ASC NULLS LAST, reac_pt_list ASC NULLS LAST, caseversion ASC NULLS LAST")
_PROFILE = ("database, caseid, isr, caseversion, i_f_code, event_dt, age, sex, reporter_country, primaryid, "
            "drugname_list, reac_pt_list, fda_dt")
_FP_SET = ("caseid IS NOT NULL AND event_dt IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND "
           "reporter_country IS NOT NULL AND drugname_list IS NOT NULL AND reac_pt_list IS NOT NULL")
_COMPLETE = ("caseid IS NOT NULL AND event_dt IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND "
             "reporter_country IS NOT NULL")


def _donor(field: str) -> str:
    others = [f for f in ("event_dt", "age", "sex", "reporter_country") if f != field]
    cols = ", ".join(f"CAST(NULL AS VARCHAR) AS {f}" if f == field else f
                     for f in ("event_dt", "age", "sex", "reporter_country"))
    return (f"SELECT '{field}' AS field, caseid, {cols}, max({field}) AS default_value FROM merged "
            f"WHERE {_COMPLETE} GROUP BY caseid, {', '.join(others)}")


def _donor_join(field: str, alias: str) -> str:
    others = [f for f in ("event_dt", "age", "sex", "reporter_country") if f != field]
    conds = " AND ".join(f"{alias}.{f} = m.{f}" for f in others)
    return (f"LEFT JOIN donors {alias} ON {alias}.field = '{field}' AND m.nnull = 1 AND m.{field} IS NULL "
            f"AND {alias}.caseid = m.caseid AND {conds}")


DEDUP_CTES = f"""
WITH
drug_lists AS (
  SELECT primaryid, upper(string_agg(drugname, '|' ORDER BY drugname)) AS drugname_list
  FROM drug WHERE primaryid IS NOT NULL GROUP BY primaryid),
reaction_lists AS (
  SELECT primaryid, upper(string_agg(pt, '|' ORDER BY pt)) AS reac_pt_list
  FROM reac WHERE primaryid IS NOT NULL GROUP BY primaryid),
current_profiles AS (
  SELECT d.caseid, d.caseversion, d.i_f_code, d.event_dt, d.age, d.sex, d.reporter_country, d.primaryid,
         dl.drugname_list, rl.reac_pt_list, d.fda_dt
  FROM demo d
  LEFT JOIN drug_lists dl ON d.primaryid = dl.primaryid
  LEFT JOIN reaction_lists rl ON d.primaryid = rl.primaryid),
drug_lists_legacy AS (
  SELECT isr, upper(string_agg(drugname, '|' ORDER BY drugname)) AS drugname_list
  FROM drug_legacy WHERE isr IS NOT NULL AND lower(isr) <> 'isr' GROUP BY isr),
reaction_lists_legacy AS (
  SELECT isr, upper(string_agg(pt, '|' ORDER BY pt)) AS reac_pt_list
  FROM reac_legacy WHERE isr IS NOT NULL AND lower(isr) <> 'isr' GROUP BY isr),
legacy_profiles AS (
  SELECT d."case", d.i_f_cod, d.event_dt, d.age, d.gndr_cod, d.reporter_country, d.isr,
         dl.drugname_list, rl.reac_pt_list, d.fda_dt
  FROM demo_legacy d
  LEFT JOIN drug_lists_legacy dl ON d.isr = dl.isr
  LEFT JOIN reaction_lists_legacy rl ON d.isr = rl.isr
  WHERE d.isr IS NULL OR lower(d.isr) <> 'isr'),
merged AS (
  SELECT DISTINCT * FROM (
    SELECT 'FAERS' AS database, caseid, CAST(NULL AS VARCHAR) AS isr, caseversion, i_f_code, event_dt, age, sex,
           reporter_country, primaryid, drugname_list, reac_pt_list, fda_dt,
           CAST(NULL AS VARCHAR) AS imputed_field_name
    FROM current_profiles
    UNION ALL
    SELECT 'LAERS', l."case", l.isr, '0', l.i_f_cod, l.event_dt, l.age, l.gndr_cod, c.country_code,
           l."case" || '0', l.drugname_list, l.reac_pt_list, l.fda_dt, CAST(NULL AS VARCHAR)
    FROM legacy_profiles l
    LEFT JOIN country_code c ON upper(l.reporter_country) = upper(c.country_name))),
donors AS (
  {_donor('event_dt')}
  UNION ALL {_donor('age')}
  UNION ALL {_donor('sex')}
  UNION ALL {_donor('reporter_country')}),
imputed AS (
  SELECT m.database, m.caseid, m.isr, m.caseversion, m.i_f_code,
         coalesce(m.event_dt, de.default_value) AS event_dt, coalesce(m.age, da.default_value) AS age,
         coalesce(m.sex, ds.default_value) AS sex, coalesce(m.reporter_country, dc.default_value) AS reporter_country,
         m.primaryid, m.drugname_list, m.reac_pt_list, m.fda_dt,
         CASE WHEN de.default_value IS NOT NULL THEN 'event_dt' WHEN da.default_value IS NOT NULL THEN 'age'
              WHEN ds.default_value IS NOT NULL THEN 'sex' WHEN dc.default_value IS NOT NULL THEN 'reporter_country'
         END AS imputed_field_name
  FROM (SELECT *, CAST(event_dt IS NULL AS INT) + CAST(age IS NULL AS INT) + CAST(sex IS NULL AS INT)
                  + CAST(reporter_country IS NULL AS INT) AS nnull FROM merged) m
  {_donor_join('event_dt', 'de')}
  {_donor_join('age', 'da')}
  {_donor_join('sex', 'ds')}
  {_donor_join('reporter_country', 'dc')}),
latest AS (
  SELECT {_PROFILE} FROM (
    SELECT *, row_number() OVER (PARTITION BY caseid ORDER BY {_ORDER}, {_TIES}) AS rn FROM imputed)
  WHERE rn = 1),
kept AS (
  SELECT {_PROFILE} FROM (
    SELECT *, row_number() OVER (PARTITION BY event_dt, age, sex, reporter_country, drugname_list, reac_pt_list
                                 ORDER BY {_ORDER}, caseid ASC) AS rn
    FROM latest WHERE {_FP_SET})
  WHERE rn = 1),
incomplete AS (SELECT * FROM latest WHERE NOT ({_FP_SET})),
unique_cases AS (
  SELECT caseid, CASE WHEN isr IS NULL THEN primaryid END AS primaryid, isr FROM kept
  UNION ALL
  SELECT caseid, CASE WHEN isr IS NULL THEN primaryid END AS primaryid, isr FROM incomplete)
"""

DRUG_LISTS_SQL = DEDUP_CTES + "SELECT * FROM drug_lists"
REACTION_LISTS_SQL = DEDUP_CTES + "SELECT * FROM reaction_lists"
DRUG_LISTS_LEGACY_SQL = DEDUP_CTES + "SELECT * FROM drug_lists_legacy"
REACTION_LISTS_LEGACY_SQL = DEDUP_CTES + "SELECT * FROM reaction_lists_legacy"
CURRENT_PROFILES_SQL = DEDUP_CTES + "SELECT * FROM current_profiles"
LEGACY_PROFILES_SQL = DEDUP_CTES + "SELECT * FROM legacy_profiles"
MERGED_PROFILES_SQL = DEDUP_CTES + "SELECT * FROM merged"
IMPUTATION_DONORS_SQL = DEDUP_CTES + "SELECT * FROM donors"
IMPUTE_DEMOGRAPHICS_SQL = DEDUP_CTES + "SELECT * FROM imputed"
IMPUTE_UNTIL_STABLE_SQL = IMPUTE_DEMOGRAPHICS_SQL


def impute_one_field_sql(field: str) -> str:
    """Rows of merged profiles with only ``field`` filled."""
    cols = []
    for c in ("database", "caseid", "isr", "caseversion", "i_f_code", "event_dt", "age", "sex",
              "reporter_country", "primaryid", "drugname_list", "reac_pt_list", "fda_dt"):
        cols.append(f"coalesce(m.{c}, d.default_value) AS {c}" if c == field else f"m.{c}")
    return (DEDUP_CTES + f"SELECT {', '.join(cols)}, "
            f"CASE WHEN d.default_value IS NOT NULL THEN '{field}' END AS imputed_field_name "
            f"FROM (SELECT *, CAST(event_dt IS NULL AS INT) + CAST(age IS NULL AS INT) + CAST(sex IS NULL AS INT) "
            f"+ CAST(reporter_country IS NULL AS INT) AS nnull FROM merged) m {_donor_join(field, 'd')}")


IMPUTE_EVENT_DT_SQL = impute_one_field_sql("event_dt")
IMPUTE_AGE_SQL = impute_one_field_sql("age")
IMPUTE_SEX_SQL = impute_one_field_sql("sex")
IMPUTE_COUNTRY_SQL = impute_one_field_sql("reporter_country")
LATEST_REPORT_PER_CASE_SQL = DEDUP_CTES + "SELECT * FROM latest"
COLLAPSE_FINGERPRINTS_SQL = DEDUP_CTES + "SELECT * FROM kept"
INCOMPLETE_CASES_SQL = DEDUP_CTES + (
    "SELECT caseid, CASE WHEN isr IS NULL THEN primaryid END AS primaryid, isr FROM incomplete")
FINGERPRINT_DUPLICATE_CASES_SQL = DEDUP_CTES + """
SELECT l.caseid, k.caseid AS kept_caseid
FROM latest l JOIN kept k
  ON l.event_dt = k.event_dt AND l.age = k.age AND l.sex = k.sex AND l.reporter_country = k.reporter_country
 AND l.drugname_list = k.drugname_list AND l.reac_pt_list = k.reac_pt_list
WHERE l.caseid IS NOT NULL AND l.caseid <> k.caseid"""
DEDUPLICATE_CASES_SQL = DEDUP_CTES + "SELECT * FROM unique_cases"
SURVIVING_PROFILES_SQL = DEDUP_CTES + "SELECT * FROM kept UNION ALL SELECT * FROM incomplete"
DEDUP_SUMMARY_SQL = DEDUP_CTES + """
SELECT
  (SELECT count(*) FROM merged) AS reports,
  (SELECT count(*) FROM merged WHERE database = 'LAERS') AS legacy_reports,
  (SELECT count(*) FROM imputed WHERE imputed_field_name = 'event_dt') AS imputed_event_dt,
  (SELECT count(*) FROM imputed WHERE imputed_field_name = 'age') AS imputed_age,
  (SELECT count(*) FROM imputed WHERE imputed_field_name = 'sex') AS imputed_sex,
  (SELECT count(*) FROM imputed WHERE imputed_field_name = 'reporter_country') AS imputed_country,
  (SELECT count(*) FROM latest) AS cases,
  (SELECT count(*) FROM incomplete) AS incomplete,
  (SELECT count(*) FROM latest) - (SELECT count(*) FROM unique_cases) AS dropped,
  (SELECT count(*) FROM unique_cases) AS unique_cases,
  (SELECT count(*) FROM unique_cases WHERE isr IS NOT NULL) AS unique_legacy"""


def _surviving(table_sql: str) -> str:
    return DEDUP_CTES + f""", rows AS ({table_sql})
SELECT DISTINCT * FROM rows r
WHERE (r.isr IS NULL AND r.primaryid IN (SELECT primaryid FROM unique_cases WHERE primaryid IS NOT NULL))
   OR (r.isr IS NOT NULL AND r.isr IN (SELECT isr FROM unique_cases WHERE isr IS NOT NULL))"""


ALL_DRUG_SQL = """
SELECT DISTINCT * FROM (
  SELECT primaryid, caseid, drug_seq, role_cod, drugname, prod_ai, val_vbm, route, dose_vbm, cum_dose_chr,
         cum_dose_unit, dechal, rechal, lot_num, exp_dt, nda_num, dose_amt, dose_unit, dose_form, dose_freq,
         CAST(NULL AS VARCHAR) AS isr FROM drug
  UNION ALL
  SELECT NULL, NULL, drug_seq, role_cod, drugname, NULL, val_vbm, route, dose_vbm, NULL, NULL, dechal, rechal,
         lot_num, exp_dt, nda_num, NULL, NULL, NULL, NULL, isr
  FROM drug_legacy WHERE isr IS NULL OR lower(isr) <> 'isr')"""
ALL_OUTC_SQL = """
SELECT DISTINCT * FROM (
  SELECT primaryid, caseid, outc_cod, CAST(NULL AS VARCHAR) AS isr FROM outc
  UNION ALL
  SELECT NULL, NULL, outc_cod, isr FROM outc_legacy WHERE isr IS NULL OR lower(isr) <> 'isr')"""
ALL_REAC_SQL = """
  SELECT primaryid, caseid, pt, drug_rec_act, CAST(NULL AS VARCHAR) AS isr FROM reac
  UNION ALL
  SELECT NULL, NULL, pt, NULL, isr FROM reac_legacy WHERE isr IS NULL OR lower(isr) <> 'isr'"""

SURVIVING_DRUGS_SQL = _surviving(ALL_DRUG_SQL)
SURVIVING_OUTCOMES_SQL = _surviving(ALL_OUTC_SQL)
SURVIVING_REACTIONS_SQL = _surviving(ALL_REAC_SQL)

"""Each job against its reference SQL run by DuckDB over the same tables."""

import pytest
from oracle import assert_same_rows

from reportfold import jobs
from reportfold.operators import quality_sql
from reportfold.plans import dedup_sql
from reportfold.sources import archive_sql

CASES = [
    ("all_drug", dedup_sql.ALL_DRUG_SQL),
    ("all_outc", dedup_sql.ALL_OUTC_SQL),
    ("drug_lists", dedup_sql.DRUG_LISTS_SQL),
    ("reaction_lists", dedup_sql.REACTION_LISTS_SQL),
    ("drug_lists_legacy", dedup_sql.DRUG_LISTS_LEGACY_SQL),
    ("reaction_lists_legacy", dedup_sql.REACTION_LISTS_LEGACY_SQL),
    ("current_profiles", dedup_sql.CURRENT_PROFILES_SQL),
    ("legacy_profiles", dedup_sql.LEGACY_PROFILES_SQL),
    ("merged_profiles", dedup_sql.MERGED_PROFILES_SQL),
    ("imputation_donors", dedup_sql.IMPUTATION_DONORS_SQL),
    ("impute_event_dt", dedup_sql.IMPUTE_EVENT_DT_SQL),
    ("impute_age", dedup_sql.IMPUTE_AGE_SQL),
    ("impute_sex", dedup_sql.IMPUTE_SEX_SQL),
    ("impute_country", dedup_sql.IMPUTE_COUNTRY_SQL),
    ("impute_demographics", dedup_sql.IMPUTE_DEMOGRAPHICS_SQL),
    ("latest_report_per_case", dedup_sql.LATEST_REPORT_PER_CASE_SQL),
    ("collapse_fingerprints", dedup_sql.COLLAPSE_FINGERPRINTS_SQL),
    ("incomplete_cases", dedup_sql.INCOMPLETE_CASES_SQL),
    ("fingerprint_duplicate_cases", dedup_sql.FINGERPRINT_DUPLICATE_CASES_SQL),
    ("deduplicate_cases", dedup_sql.DEDUPLICATE_CASES_SQL),
    ("surviving_profiles", dedup_sql.SURVIVING_PROFILES_SQL),
    ("dedup_summary", dedup_sql.DEDUP_SUMMARY_SQL),
    ("surviving_drugs", dedup_sql.SURVIVING_DRUGS_SQL),
    ("surviving_reactions", dedup_sql.SURVIVING_REACTIONS_SQL),
    ("surviving_outcomes", dedup_sql.SURVIVING_OUTCOMES_SQL),
    ("standardize_legacy_country", quality_sql.STANDARDIZE_LEGACY_COUNTRY_SQL),
    ("unmatched_country_names", quality_sql.UNMATCHED_COUNTRY_NAMES_SQL),
    ("duplicate_report_rows", quality_sql.DUPLICATE_REPORT_ROWS_SQL),
    ("orphan_child_rows", quality_sql.ORPHAN_CHILD_ROWS_SQL),
    ("archive_members", archive_sql.ARCHIVE_MEMBERS_SQL),
    ("missing_product_members", archive_sql.MISSING_PRODUCT_MEMBERS_SQL),
    ("route_members", archive_sql.ROUTE_MEMBERS_SQL),
    ("header_layouts", archive_sql.HEADER_LAYOUTS_SQL),
    ("parse_products", archive_sql.PARSE_PRODUCTS_SQL),
    ("product_form_route", archive_sql.PRODUCT_FORM_ROUTE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, root), root, sql)


def test_impute_until_stable_equals_single_pass(spark, data_dir):
    root = f"{data_dir}/odd"
    assert_same_rows(jobs.impute_until_stable(spark, root), root, dedup_sql.IMPUTE_UNTIL_STABLE_SQL)

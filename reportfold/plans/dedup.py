"""De-duplication of cases, from loaded report tables of both eras to the unique-case table.

Plan, as Spark runs it:

    demo, drug, reac ---- lists aggregated by primaryid, joined on primaryid --+
    legacy tables ------- lists aggregated by isr, joined on isr, broadcast  --+-- union
                          country lookup                                       |
    donors (complete rows, grouped) <---- rows missing one field join donors --+
    latest report per case (map-side top-1, shuffle on caseid)
    one case per complete fingerprint (map-side top-1, shuffle on the fingerprint)

No step gathers a whole case or fingerprint in one task before reducing it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reportfold.operators import impute as imp
from reportfold.operators import profiles, survivors
from reportfold.session import store


@dataclass
class DedupRun:
    """The intermediate tables of one de-duplication, all lazy."""

    merged: DataFrame
    imputed: DataFrame
    latest: DataFrame

    @property
    def kept(self) -> DataFrame:
        return survivors.collapse_fingerprints(self.latest)

    @property
    def incomplete(self) -> DataFrame:
        return survivors.incomplete_cases(self.latest)

    @property
    def dropped(self) -> DataFrame:
        return survivors.fingerprint_duplicate_cases(self.latest)

    @property
    def surviving_profiles(self) -> DataFrame:
        return survivors.surviving_profiles(self.latest)

    @property
    def unique_cases(self) -> DataFrame:
        return survivors.unique_cases(self.latest)


def run(tables: dict[str, DataFrame], distinct_reports: bool = True, materialize: bool = True) -> DedupRun:
    """Build the de-duplication plan over ``tables`` (demo, drug, reac, their legacy twins and
    country_code). With ``distinct_reports=False`` rows published twice are not removed first; the
    survivors are the same, one shuffle fewer.

    With ``materialize`` the two tables read by several later steps -- the merged profiles (read by
    the donors, the rows to fill and the rows passed through) and the latest report per case (read
    by the fingerprint step and the incomplete cases) -- are written once as Parquet
    below the session's shared folder instead of being recomputed by each reader. This also keeps
    each plan short.
    """
    merged = profiles.merged_profiles(tables, distinct=distinct_reports)
    if materialize:
        merged = store(merged)
    imputed = imp.impute_demographics(merged)
    latest = survivors.latest_report_per_case(imputed)
    if materialize:
        latest = store(latest)
    return DedupRun(merged, imputed, latest)

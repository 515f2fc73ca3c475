"""Column layouts of the report tables, the product list and the country lookup.

Every column of every table is nullable text: dirty published values must never fail a load.
A layout is the ordered column list of one table plus, for current-era files whose headers drift,
the old column names that may stand in for a column.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

CURRENT = "current"
LEGACY = "legacy"

ENTITIES = ("demo", "drug", "indi", "outc", "reac", "rpsr", "ther")


@dataclass(frozen=True)
class Layout:
    """Ordered columns of one table; ``aliases`` maps a column to an older name used for it, and
    ``transform`` changes the values of parsed rows before they are stored."""

    name: str
    era: str
    entity: str
    columns: tuple[str, ...]
    aliases: dict[str, str] = field(default_factory=dict)
    transform: Callable[[DataFrame], DataFrame] | None = None

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, StringType(), True) for c in self.columns])


# Current-era column lists, in the published order.
_CURRENT = {
    "demo": ("primaryid", "caseid", "caseversion", "i_f_code", "event_dt", "mfr_dt", "init_fda_dt", "fda_dt",
             "rept_cod", "auth_num", "mfr_num", "mfr_sndr", "lit_ref", "age", "age_cod", "age_grp", "sex",
             "e_sub", "wt", "wt_cod", "rept_dt", "to_mfr", "occp_cod", "reporter_country", "occr_country"),
    "drug": ("primaryid", "caseid", "drug_seq", "role_cod", "drugname", "prod_ai", "val_vbm", "route",
             "dose_vbm", "cum_dose_chr", "cum_dose_unit", "dechal", "rechal", "lot_num", "exp_dt", "nda_num",
             "dose_amt", "dose_unit", "dose_form", "dose_freq"),
    "indi": ("primaryid", "caseid", "indi_drug_seq", "indi_pt"),
    "outc": ("primaryid", "caseid", "outc_cod"),
    "reac": ("primaryid", "caseid", "pt", "drug_rec_act"),
    "rpsr": ("primaryid", "caseid", "rpsr_cod"),
    "ther": ("primaryid", "caseid", "dsg_drug_seq", "start_dt", "end_dt", "dur", "dur_cod"),
}

# Older header names still found in current-era files: sex was published as gndr_cod,
# lot_num as lot_nbr.
_CURRENT_ALIASES = {"demo": {"sex": "gndr_cod"}, "drug": {"lot_num": "lot_nbr"}}

# Legacy-era column lists, bound by position (the files carry an upper-case header line).
_LEGACY = {
    "demo": ("isr", "case", "i_f_cod", "foll_seq", "image", "event_dt", "mfr_dt", "fda_dt", "rept_cod",
             "mfr_num", "mfr_sndr", "age", "age_cod", "gndr_cod", "e_sub", "wt", "wt_cod", "rept_dt", "occp_cod",
             "death_dt", "to_mfr", "confid", "reporter_country"),
    "drug": ("isr", "drug_seq", "role_cod", "drugname", "val_vbm", "route", "dose_vbm", "dechal", "rechal",
             "lot_num", "exp_dt", "nda_num"),
    "indi": ("isr", "drug_seq", "indi_pt"),
    "outc": ("isr", "outc_cod"),
    "reac": ("isr", "pt"),
    "rpsr": ("isr", "rpsr_cod"),
    "ther": ("isr", "drug_seq", "start_dt", "end_dt", "dur", "dur_cod"),
}

LAYOUTS: dict[str, Layout] = {}
for _entity in ENTITIES:
    LAYOUTS[_entity] = Layout(_entity, CURRENT, _entity, _CURRENT[_entity],
                              dict(_CURRENT_ALIASES.get(_entity, {})))
    LAYOUTS[f"{_entity}_legacy"] = Layout(f"{_entity}_legacy", LEGACY, _entity, _LEGACY[_entity])


def with_rules(rules: dict[str, Callable[[DataFrame], DataFrame]]) -> dict[str, Layout]:
    """The registry with a cleaning rule attached to some layouts. A rule gets the parsed rows of its table
    and returns as many, with the same columns."""
    return {name: replace(lay, transform=rules.get(name)) for name, lay in LAYOUTS.items()}


def layout(era: str, entity: str) -> Layout:
    return LAYOUTS[entity if era == CURRENT else f"{entity}_legacy"]


# Product list ('~'-delimited products.txt), bound by position.
PRODUCT_COLUMNS = ("ingredient", "dfroute", "trade_name", "applicant", "strength", "appl_type", "appl_no",
                   "product_no", "te_code", "approval_date", "rld", "rs", "type", "applicant_full_name")
# The three files a complete product archive holds.
PRODUCT_FILES = ("products.txt", "patent.txt", "exclusivity.txt")

COUNTRY_COLUMNS = ("country_name", "country_code")

# The 13 columns of a merged report profile, then the imputation provenance column.
PROFILE_COLUMNS = (
    "database", "caseid", "isr", "caseversion", "i_f_code", "event_dt", "age", "sex",
    "reporter_country", "primaryid", "drugname_list", "reac_pt_list", "fda_dt",
)
MERGED_COLUMNS = PROFILE_COLUMNS + ("imputed_field_name",)

# Demographic fields that imputation may fill, in the order they are filled.
DEMOGRAPHIC_FIELDS = ("event_dt", "age", "sex", "reporter_country")

# A report's fingerprint: two reports with equal complete fingerprints describe one event.
FINGERPRINT_COLUMNS = DEMOGRAPHIC_FIELDS + ("drugname_list", "reac_pt_list")

# Report tables loaded from earlier releases.
REPORT_TABLES = ("demo", "drug", "reac", "outc", "demo_legacy", "drug_legacy", "reac_legacy", "outc_legacy")

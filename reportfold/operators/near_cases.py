"""Cases that probably describe one event, though their fingerprints are not equal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportfold.layouts import FINGERPRINT_COLUMNS


def probable_duplicate_cases(profiles: DataFrame) -> DataFrame:
    """Pairs of cases that agree in all fingerprint fields but one: the smaller caseid, the larger, the name
    of that field and its two values, which differ or of which at least one is NULL.

    ``profiles`` has one row per case; rows without a caseid take no part. NULL agrees with nothing. Each
    case is looked up once per field it may differ in, under a digest of the other five, so only cases that
    share five values ever meet; long lists do not move with the key.
    """
    def without(field: str):
        others = [F.col(c) for c in FINGERPRINT_COLUMNS if c != field]
        # JSON keeps the values apart, whatever characters they hold; a NULL among them gives no key.
        key = F.when(F.concat(*others).isNotNull(), F.unhex(F.sha2(F.to_json(F.array(*others)), 256)))
        return F.struct(F.lit(field).alias("field"), key.alias("rest"), F.col(field).alias("value"))

    keys = (profiles.where("caseid is not null").select("caseid", F.explode(F.array(*map(without, FINGERPRINT_COLUMNS))).alias("k"))
            .select("caseid", "k.*").where("rest is not null"))
    others = keys.select("field", "rest", F.col("caseid").alias("other_caseid"), F.col("value").alias("other_value"))
    agree = F.coalesce(F.col("value") == F.col("other_value"), F.lit(False))
    return (keys.join(others, ["field", "rest"]).where((F.col("caseid") < F.col("other_caseid")) & ~agree)
            .select("caseid", "other_caseid", "field", "value", "other_value"))

"""Hashed contact lists for the ad platform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.config import ReportConfig
from leadlens.functions.columns import email_strict, phone_strict

# Put before ten-digit phones, as the platform hashes numbers with their country code.
COUNTRY_CODE = "91"


def customer_exclusion_audience(crm: DataFrame, cfg: ReportConfig) -> DataFrame:
    """SHA-256 of every email and phone that any CRM row gives for an enrolled prospect.

    Values are cleaned before hashing, so spellings of one contact give one row; what is no email with
    one ``@`` or no ten-digit phone is left out. Contacts are made distinct before customers are picked:
    a prospect with very many rows brings few of them to the join.
    """
    def contact(kind, value):
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    contacts = (crm.where(F.col("prospect_id").isNotNull())
                .select("prospect_id", F.explode(F.array(
                    contact("email", email_strict("email")), contact("email", email_strict("alt_email")),
                    contact("phone", phone_strict("phone")))).alias("_c"))
                .select("prospect_id", "_c.kind", "_c.value"))
    valid = F.when(F.col("kind") == "email", F.col("value").rlike(r"\A[^@]+@[^@]+\z")).otherwise(F.length("value") == 10)
    customers = crm.where(F.col("enrolled_on").isNotNull() & F.col("course_enrolled").isin(*cfg.track_courses)) \
        .select("prospect_id").distinct()
    sent = F.when(F.col("kind") == "phone", F.concat(F.lit(COUNTRY_CODE), F.col("value"))).otherwise(F.col("value"))
    return (contacts.where(valid).distinct().join(customers, "prospect_id", "left_semi")
            .select("kind", F.sha2(sent, 256).alias("sha256")).distinct())

"""Reports on invalid contact details and possible fixes. Values are validated without trimming."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.functions.contacts import (
    is_valid_email,
    is_valid_mobile,
    phone_number_at,
    split_phone_numbers,
    recovered_email,
    recovered_mobile,
    valid_phone_or_null,
)
from subferry.functions.numbers import zero_if_null
from subferry.operators.totals import roll_up
from subferry.plans.accounts import ACCOUNT_KEY, account_rows
from subferry.sources.inputs import LEGACY_CLIENT
from subferry.sources.tables import Table, read_table
from subferry.sources.target import Target

_AUDIT_SCHEMA = "ord bigint, account_number, account_name, client_name, facebook, contact_number, email"
NO_EMAILS = Table("No_emails", _AUDIT_SCHEMA)
NO_PHONE = Table("No_phone", _AUDIT_SCHEMA)


def audit_failure_conditions() -> dict[str, Column]:
    """Map each audit report name to the condition that selects its client rows. Nulls fail both checks."""
    return {
        NO_EMAILS.name: ~is_valid_email(F.col("email")),
        NO_PHONE.name: ~is_valid_mobile(F.col("contact_number")),
    }


def contact_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write two follow-up reports: client rows with no valid email address, and with no valid mobile number.

    The entire contact field must be a single mobile number, so a plus sign, hyphen or second number fails
    validation. Both reports are built in one scan and returned as a union, labelled by ``report``.
    """
    failed_checks = F.array_compact(
        F.array(
            *(
                F.when(condition, report)
                for report, condition in audit_failure_conditions().items()
            )
        )
    )
    failures = read_table(spark, source, LEGACY_CLIENT).select(
        *NO_EMAILS.columns, F.explode(failed_checks).alias("report")
    )
    with Target(spark, target).publishing() as draft:
        draft.split([NO_EMAILS, NO_PHONE], failures, by="report")
    email_failures = draft.read(NO_EMAILS).select(
        F.lit(NO_EMAILS.name).alias("report"), "*"
    )
    return email_failures.union(draft.read(NO_PHONE).select(F.lit(NO_PHONE.name), "*"))


def contact_quality_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up contact audit counts by group, by server location and overall, to prioritize follow-up."""
    no_email, no_phone = audit_failure_conditions().values()
    conditions = {
        "client_rows": F.lit(True),
        "no_email": no_email,
        "no_phone": no_phone,
        "neither": no_email & no_phone,
    }
    levels = {"group": ["server_location", "group_name"], "server": ["server_location"]}
    clients = read_table(spark, source, LEGACY_CLIENT)
    group_counts = clients.groupBy(*levels["group"]).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    totals = roll_up(
        group_counts,
        levels,
        *(zero_if_null(F.sum(name)).alias(name) for name in conditions)
    )
    return totals.withColumn(
        "reachable_share",
        F.try_divide(F.col("client_rows") - F.col("neither"), "client_rows"),
    )


def unreachable_accounts(spark: SparkSession, source: str) -> DataFrame:
    """List accounts that need a field visit because none of their rows has a valid email or mobile number.

    Unlike the audit, this accepts a valid number in any part of the split contact field. The name and
    location details come from the account's last row.
    """
    visit_details = F.struct("client_name", "server_location", "address", "facebook")
    phone_parts = split_phone_numbers(F.coalesce("contact_number", F.lit("")))
    is_reachable = is_valid_email(F.col("email")) | F.exists(
        phone_parts, is_valid_mobile
    )
    # Any reachable row excludes its account, so null out the details of those rows to reduce shuffle size.
    rows = account_rows(read_table(spark, source, LEGACY_CLIENT)).select(
        *ACCOUNT_KEY, "ord", F.when(~is_reachable, visit_details).alias("unreached")
    )
    accounts = rows.groupBy(*ACCOUNT_KEY).agg(
        F.max_by("unreached", "ord").alias("last"),
        F.count("*").alias("row_count"),
        F.count("unreached").alias("failed"),
    )
    return accounts.filter(F.col("failed") == F.col("row_count")).select(
        *ACCOUNT_KEY, "last.*", "row_count"
    )


def contact_number_parts(spark: SparkSession, source: str) -> DataFrame:
    """Split each contact field as the migration does, and report the outcome for each part.

    The first two parts are stored as ``mobile`` and ``mobile_alt``, or ``refused`` if their length is invalid.
    Any further part is ``dropped`` without an entry in the import log.
    """
    phone_parts = read_table(spark, source, LEGACY_CLIENT).select(
        "ord",
        "account_number",
        F.posexplode(split_phone_numbers(F.col("contact_number"))).alias(
            "index", "piece"
        ),
    )
    position = F.col("index") + 1
    outcome = (
        F.when(position > 2, "dropped")
        .when(valid_phone_or_null(F.col("piece")).isNull(), "refused")
        .when(position == 1, "mobile")
        .otherwise("mobile_alt")
    )
    return phone_parts.select(
        "ord",
        position.alias("pos"),
        "account_number",
        "piece",
        outcome.alias("outcome"),
    )


def phone_rule_disagreement(spark: SparkSession, source: str) -> DataFrame:
    """List rows that fail the phone audit but for which the migration still stores a mobile number.

    ``verdict`` is ``false_alarm`` if the stored part is a valid number on its own, otherwise ``doubtful``.
    """
    contact = F.col("contact_number")
    stored_mobile = F.col("stored_mobile")
    audit_failures = read_table(spark, source, LEGACY_CLIENT).filter(
        ~is_valid_mobile(contact)
    )
    rows = audit_failures.select(
        "ord",
        "account_number",
        contact,
        valid_phone_or_null(phone_number_at(contact, 1)).alias("stored_mobile"),
    )
    verdict = F.when(is_valid_mobile(stored_mobile), "false_alarm").otherwise(
        "doubtful"
    )
    return rows.filter(stored_mobile.isNotNull()).withColumn("verdict", verdict)


def contact_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Extract a usable email or mobile number from values that fail the audit, such as lists or ``+63`` formats."""
    recovery_rules = {
        "email": (is_valid_email, recovered_email),
        "contact_number": (is_valid_mobile, recovered_mobile),
    }
    recovery_exprs = (
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("original"),
            F.when(~is_valid(F.col(field)), recover(F.col(field))).alias("recovered"),
        )
        for field, (is_valid, recover) in recovery_rules.items()
    )
    results = read_table(spark, source, LEGACY_CLIENT).select(
        "ord", F.inline(F.array(*recovery_exprs))
    )
    return results.filter(F.col("recovered").isNotNull())

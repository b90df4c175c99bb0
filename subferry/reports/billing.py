"""Reports that check printed bills against their accounts and plans. All amounts are in cents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.functions.dates import utc_month
from subferry.functions.numbers import zero_if_null
from subferry.functions.text import normalize_text, null_if_empty
from subferry.operators.joins import SaltedJoin
from subferry.operators.ordering import SlicedWindow, last_non_null
from subferry.operators.picking import last_per_key
from subferry.plans.accounts import ACCOUNT_KEY, account_rows
from subferry.plans.bills import (
    PRINT_ORDER,
    billing_aggregates,
    parse_documents,
    documents,
    is_bill,
    deduplicate_by_ord,
)
from subferry.plans.lookups import with_plan
from subferry.sources.inputs import LEGACY_CLIENT, LEGACY_PRINT
from subferry.sources.outputs import PLAN, SUBSCRIPTION
from subferry.sources.scratch import materialize
from subferry.sources.tables import read_table, read_tables
from subferry.sources.target import Target

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def with_plan_at_printing(prints: DataFrame, clients: DataFrame) -> DataFrame:
    """Return each dated document with its account's latest saved ``plan_name`` as of the print time.

    This as-of join unions client updates and documents into one sorted timeline per account, to avoid
    joining each document to every update of its account.
    """
    prints = prints.filter(F.col("printed_at").isNotNull())
    plan_history = (
        account_rows(clients)
        .filter(F.col("saved_at").isNotNull())
        .select(
            *ACCOUNT_KEY,
            F.col("saved_at").alias("printed_at"),
            "ord",
            # Unlike null, an empty string stops the previous plan from being forward-filled.
            F.coalesce("net_plan", F.lit("")).alias("saved_plan"),
        )
    )

    def build_timeline(print_rows: DataFrame) -> DataFrame:
        events = print_rows.unionByName(plan_history, allowMissingColumns=True)
        return events.withColumn("is_document", F.col("saved_plan").isNull())

    timeline_window = SlicedWindow(
        build_timeline(prints),
        ACCOUNT_KEY,
        ["printed_at", "is_document", "ord"],
        drop_copies=True,
    )
    filled = timeline_window.with_columns(
        build_timeline(parse_documents(prints)),
        plan_name=last_non_null(F.col("saved_plan")),
    )
    return filled.filter("is_document").withColumn(
        "plan_name", null_if_empty(normalize_text(F.col("plan_name")))
    )


def monthly_billing_by_plan(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate bills and receipts by month and by the account's plan at print time.

    Plan names are compared ignoring case and surrounding spaces. Documents with no known plan are grouped under null.
    """
    documents_with_plan = with_plan_at_printing(
        *read_tables(spark, source, LEGACY_PRINT, LEGACY_CLIENT)
    )
    return documents_with_plan.groupBy(
        utc_month(F.col("printed_at")).alias("bill_month"), "plan_name"
    ).agg(
        F.count("*").alias("documents"),
        F.count_distinct(*ACCOUNT_KEY).alias("accounts"),
        *billing_aggregates(),
    )


def billing_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps of one or more unbilled months between an account's billed months."""
    bills = account_rows(read_table(spark, source, LEGACY_PRINT)).filter(
        is_bill() & F.col("printed_at").isNotNull()
    )
    # The collected set stays small: one entry per calendar month, regardless of the account's bill count.
    accounts = bills.groupBy(*ACCOUNT_KEY).agg(
        F.sort_array(F.collect_set(utc_month(F.col("printed_at")))).alias("months")
    )
    billed_months = accounts.select("*", F.posexplode("months").alias("index", "month"))
    month = F.col("month")
    next_billed_month = F.get("months", F.col("index") + 1)
    gaps = billed_months.select(
        *ACCOUNT_KEY,
        F.add_months(month, 1).alias("first_month"),
        F.add_months(next_billed_month, -1).alias("last_month"),
        (F.months_between(next_billed_month, month).cast("int") - 1).alias(
            "missed_months"
        ),
    )
    return gaps.filter(F.col("missed_months") > 0)


def plan_price_check(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compare each subscription's latest legacy bill with its plan price to find charges that would change.

    ``state`` describes the plan price relative to the bill: ``dearer``, ``same``, ``cheaper`` or ``no_price``.
    """
    bills = account_rows(read_table(spark, source, LEGACY_PRINT)).filter(
        is_bill() & F.col("printed_at").isNotNull()
    )
    latest_bills = last_per_key(
        parse_documents(bills).drop("doc_type"), ACCOUNT_KEY, F.struct(*PRINT_ORDER)
    )
    latest_bills = latest_bills.select("account_number", "ord", "amount_cents").toDF(
        "id", "bill_ord", "bill_cents"
    )
    release = Target(spark, target, source).latest()
    difference = F.col("plan_price") - F.col("bill_cents")
    state = (
        F.when(difference.isNull(), "no_price")
        .when(difference > 0, "dearer")
        .when(difference < 0, "cheaper")
        .otherwise("same")
    )
    billed_subscriptions = with_plan(
        release.read(SUBSCRIPTION), release.read(PLAN)
    ).join(latest_bills, "id")
    return billed_subscriptions.select(
        "id",
        "plan_id",
        "bill_ord",
        "bill_cents",
        "plan_price",
        difference.alias("difference"),
        state.alias("state"),
    )


def orphan_bill_relink(spark: SparkSession, source: str) -> DataFrame:
    """Find print rows whose account number matches no client, and suggest an account by login name.

    Names are compared ignoring case and surrounding spaces. A row is relinked only if it has exactly one candidate.
    """
    prints, clients = read_tables(spark, source, LEGACY_PRINT, LEGACY_CLIENT)
    output_cols = ["ord", *ACCOUNT_KEY, "account_name"]
    clients = account_rows(clients)
    login = null_if_empty(normalize_text(F.col("account_name")))
    # Duplicate rows share the same ord, so salt on the row index within the file instead.
    prints = prints.select(*output_cols, "_metadata.row_index")
    unmatched = SaltedJoin(prints, ACCOUNT_KEY).join(
        prints, clients.select(*ACCOUNT_KEY).distinct(), "row_index", "left_anti"
    )
    orphans = materialize(
        deduplicate_by_ord(unmatched.select(output_cols)).withColumn("login", login)
    )

    account_logins = clients.select(login.alias("login"), *ACCOUNT_KEY).distinct()
    login_lookup = account_logins.groupBy("login").agg(
        F.count("*").alias("candidates"), F.min("account_number").alias("holder")
    )
    candidate_count = F.col("candidates")
    return (
        SaltedJoin(orphans, ["login"])
        .join(orphans, login_lookup, "ord")
        .select(
            *output_cols,
            zero_if_null(candidate_count).alias("candidates"),
            F.when(candidate_count == 1, F.col("holder")).alias("relinked_account"),
        )
    )


def approx_bill_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate amount quantiles per month and document type, to use as thresholds for migrated bills."""
    dated_documents = documents(
        read_table(spark, source, LEGACY_PRINT).filter(F.col("printed_at").isNotNull())
    )
    quantiles = F.percentile_approx(
        "amount_cents", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return dated_documents.groupBy(
        utc_month(F.col("printed_at")).alias("bill_month"), "doc_type"
    ).agg(
        F.count("*").alias("documents"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )

"""Load clients into the normalised model: one subscription and three child rows per new account.

The load is insert-only and keeps the first valid row per account. Accounts that already exist in
the target are left unchanged, as are their child rows.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from subferry.functions.contacts import (
    email_or_unknown,
    email_validation_result,
    split_phone_numbers,
    phone_validation_result,
    valid_phone_or_null,
)
from subferry.functions.text import has_enye
from subferry.operators.loads import first_row_per_new_key, semi_join_batch
from subferry.operators.rejects import accepted_rows, violates_any_rule
from subferry.plans.catalog import flag_inserted, inserted_by
from subferry.plans.lookups import CODE_LIST_OF_FIELD, CodeLists, with_plan_id
from subferry.plans.screening import client_rules, quarantined_clients
from subferry.plans.summary import Load, observe_source_counts
from subferry.sources.inputs import LEGACY_CLIENT
from subferry.sources.outputs import (
    CLIENT_REJECTS,
    CODE,
    DETAIL,
    IMPORT_LOG,
    INSTALLATION,
    PLAN,
    PROFILE,
    SUBSCRIPTION,
)
from subferry.sources.scratch import materialize
from subferry.sources.tables import Table, read_table
from subferry.sources.target import Draft, Release, Target

# Fallback ids for subscriptions whose lookups find no match. No plan has id 0.
DEFAULT_CODE_ID = 1
DEFAULT_PLAN_ID = 0

# Key in a release's progress metadata that lists the waves of a staged cutover.
WAVES_PROGRESS_KEY = "waves"

# Client columns needed to build the subscription table and its three child tables.
_MIGRATED_COLUMNS = (
    *(
        "ord",
        "client_name",
        "server_location",
        "note",
        "date_entry",
        "profile",
        *CODE_LIST_OF_FIELD,
    ),
    *(
        "email",
        "contact_number",
        "facebook",
        "address",
        "authentication_mode",
        "account_name",
        "password",
    ),
)


def is_selected(servers: Sequence[str]) -> Column:
    """Return a predicate for client locations on the allow-list (exact match). An empty list selects every row."""
    if isinstance(servers, str):
        raise TypeError("servers must be a list of locations, not one text")
    location = F.col("server_location")
    return location.isNotNull() & location.isin(*servers) if servers else F.lit(True)


def build_client_load(
    clients: DataFrame,
    existing: DataFrame,
    servers: Sequence[str] = (),
    columns: Sequence[str] = _MIGRATED_COLUMNS,
) -> Load:
    """Build a load with ``id`` and ``columns`` from the first valid row per new account on the selected servers.

    This is the only shuffle of the client data. The result is materialized because several tables derive from it.
    """
    selected = is_selected(servers)
    accepted = accepted_rows(clients.filter(selected), client_rules())
    inserts = first_row_per_new_key(
        accepted.select(F.col("account_number").alias("id"), *columns), existing, ["id"]
    )
    rejected = selected & violates_any_rule(client_rules())
    return Load(
        SUBSCRIPTION,
        clients,
        existing,
        materialize(inserts),
        filtered=~selected,
        rejected=rejected,
    )


def with_matched_plans(load: Load, plans: DataFrame) -> Load:
    """Add ``plan_id`` to a client load's changes, or null where no plan matches."""
    return replace(
        load,
        changes=with_plan_id(load.changes, plans),
        planless=F.col("plan_id").isNull(),
    )


def subscription_rows(accounts: DataFrame, codes: CodeLists) -> DataFrame:
    """Build subscription rows from accounts after plan matching. Dates are stored unparsed."""
    return codes.with_ids(accounts, CODE_LIST_OF_FIELD, DEFAULT_CODE_ID).withColumns(
        {
            "plan_id": F.coalesce("plan_id", F.lit(DEFAULT_PLAN_ID)),
            "name": F.col("client_name"),
            "server_name": F.col("server_location"),
            "registration_date": F.col("date_entry"),
            "activation_date": F.col("date_entry"),
            "source_ord": F.col("ord"),
        }
    )


def _with_mobile_numbers(clients: DataFrame) -> DataFrame:
    """Split ``contact_number`` and add the first two values, unvalidated, as ``mobile`` and ``mobile_alt``."""
    split_df = clients.withColumn(
        "pieces", split_phone_numbers(F.col("contact_number"))
    )
    return split_df.withColumns(
        {"mobile": F.get("pieces", 0), "mobile_alt": F.get("pieces", 1)}
    )


def detail_rows(accounts: DataFrame) -> DataFrame:
    """Build contact details with a valid email address or a placeholder, and up to two valid phone numbers."""
    return _with_mobile_numbers(accounts).withColumns(
        {
            "email": email_or_unknown(F.col("email")),
            "mobile": valid_phone_or_null(F.col("mobile")),
            "mobile_alt": valid_phone_or_null(F.col("mobile_alt")),
            "facebook_url": F.col("facebook"),
        }
    )


def log_rows(clients: DataFrame) -> DataFrame:
    """Build one log row per valid client row, including duplicates and existing accounts."""
    return _with_mobile_numbers(accepted_rows(clients, client_rules())).select(
        "ord",
        "account_number",
        "account_name",
        "client_name",
        has_enye(F.col("client_name")).alias("with_enye"),
        phone_validation_result(F.col("mobile")).alias("valid_mobile"),
        phone_validation_result(F.col("mobile_alt")).alias("valid_mobile_alt"),
        email_validation_result(F.col("email")).alias("valid_email"),
    )


def _write_audit_rows(
    draft: Draft, table: Table, df: DataFrame, is_partial: bool
) -> None:
    """Write a log or quarantine table: overwrite for a full extract, append for a partial extract or a wave."""
    (
        draft.append
        if is_partial or WAVES_PROGRESS_KEY in draft.progress
        else draft.replace
    )(table, df)


def add_import_log(
    draft: Draft,
    clients: DataFrame,
    servers: Sequence[str] = (),
    continued: bool = False,
) -> None:
    """Add the import log to a draft."""
    _write_audit_rows(
        draft,
        IMPORT_LOG,
        log_rows(clients.filter(is_selected(servers))),
        continued or bool(servers),
    )


def add_children(
    draft: Draft,
    clients: DataFrame,
    servers: Sequence[str] = (),
    continued: bool = False,
) -> Load:
    """Find new accounts and write child and quarantine rows. This step of ``add_clients`` needs no plans."""
    existing = draft.read(SUBSCRIPTION)
    selected = is_selected(servers)
    counts = Observation()
    if continued:
        existing = semi_join_batch(
            existing,
            clients.filter(selected).select(F.col("account_number").alias("id")),
            ["id"],
        )
    observed = observe_source_counts(
        clients, counts, ~selected, selected & violates_any_rule(client_rules())
    ).filter(selected)
    _write_audit_rows(
        draft,
        CLIENT_REJECTS,
        quarantined_clients(observed, client_rules()),
        continued or bool(servers),
    )

    load = build_client_load(clients, existing, servers)
    accounts = load.changes
    # Upsert to replace any orphaned detail row left by a deleted subscription.
    draft.upsert(DETAIL, detail_rows(accounts))
    draft.append(
        PROFILE,
        accounts.withColumnsRenamed(
            {"authentication_mode": "mode", "account_name": "username"}
        ),
    )
    draft.append(INSTALLATION, accounts.withColumnRenamed("date_entry", "date"))
    return replace(load, counts=counts)


def add_subscriptions(draft: Draft, load: Load, codes: CodeLists) -> Load:
    """Match accounts to the draft's current plans and append their subscriptions, completing ``add_clients``."""
    load = with_matched_plans(load, draft.read(PLAN))
    draft.append(
        SUBSCRIPTION,
        subscription_rows(load.changes, codes).withColumn(
            "release", F.lit(draft.number)
        ),
    )
    # Wait for the quarantine write, which populates the load's observed counts.
    draft.finish_writing(CLIENT_REJECTS)
    return load


def add_clients(
    draft: Draft,
    clients: DataFrame,
    servers: Sequence[str] = (),
    continued: bool = False,
) -> Load:
    """Add new subscriptions, their child rows and quarantined rows to a draft.

    Set ``continued`` when ``clients`` is a subsequent batch of the same extract.
    """
    codes = CodeLists(draft.read(CODE))
    return add_subscriptions(
        draft, add_children(draft, clients, servers, continued), codes
    )


def with_children(subscriptions: DataFrame, release: Release) -> DataFrame:
    """Left join subscriptions to their detail, profile and installation rows, excluding the password."""
    installations = release.read(INSTALLATION).toDF(
        "id", "installation_date", "installation_address"
    )
    for child in (
        release.read(DETAIL),
        release.read(PROFILE).drop("password"),
        installations,
    ):
        subscriptions = subscriptions.join(child, "id", "left")
    return subscriptions


def import_clients(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load clients using the existing plans and return all subscriptions with an ``inserted`` flag."""
    with Target(spark, target, source).publishing() as draft:
        add_clients(draft, read_table(spark, source, LEGACY_CLIENT))
    return flag_inserted(draft.read(SUBSCRIPTION), draft)


def import_client_children(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load clients and return the detail, profile and installation of each inserted subscription."""
    with Target(spark, target, source).publishing() as draft:
        add_clients(draft, read_table(spark, source, LEGACY_CLIENT))
    return with_children(
        draft.read(SUBSCRIPTION).filter(inserted_by(draft)).select("id"), draft
    )


def import_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write only the import log, which staff use to review invalid phones and emails, and names containing ñ."""
    return Target(spark, target).store(
        IMPORT_LOG, log_rows(read_table(spark, source, LEGACY_CLIENT))
    )

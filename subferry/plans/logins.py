"""Provision web logins: a user, a subscription link and the subscriber role for each subscriber."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.functions.contacts import is_valid_email
from subferry.functions.text import is_non_empty
from subferry.operators.loads import anti_join, get_max_id
from subferry.operators.numbering import assign_ids
from subferry.operators.passwords import BCRYPT_COST, with_password_hash
from subferry.plans.catalog import inserted_by
from subferry.plans.clients import add_clients
from subferry.sources.inputs import LEGACY_CLIENT
from subferry.sources.outputs import (
    DETAIL,
    SUBSCRIPTION,
    USER,
    USER_ROLE,
    USER_SUBSCRIPTION,
)
from subferry.sources.scratch import materialize
from subferry.sources.tables import Table, read_table
from subferry.sources.target import Draft, Release, Target

SUBSCRIBER_ROLE_ID = 3
# Keys in a release's progress metadata for the snapshot's maximum login id and the last id assigned since.
SNAPSHOT_LOGIN_ID = "snapshot_login_id"
LAST_LOGIN_ID = "last_login_id"

INITIAL_PASSWORD = Table("initial_password", "username, password_hash")
# Logins updated by the most recent contact sync.
SYNCED_LOGINS = Table("synced_logins", "id bigint")


def find_missing_logins(details: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``username``, ``email`` and ``phone`` for subscribers whose account number is not yet a username."""
    candidates = details.select(
        F.col("id").alias("username"), "email", F.col("mobile").alias("phone")
    )
    return anti_join(candidates, users, ["username"])


def add_logins(draft: Draft, logins: DataFrame, initial_passwords: bool = False) -> int:
    """Append logins from ``find_missing_logins`` to a draft, with subscription links and roles for those logins only.

    Ids are assigned in username order, starting after the maximum existing id. Returns that previous maximum.
    """
    if SNAPSHOT_LOGIN_ID not in draft.progress:
        draft.progress[SNAPSHOT_LOGIN_ID] = draft.progress[LAST_LOGIN_ID] = get_max_id(
            draft.read(USER)
        )
    last_id = draft.progress[LAST_LOGIN_ID]
    new_logins = assign_ids(logins, after=last_id, order="username")
    users = new_logins.withColumns({"password": F.lit(None), "verified": F.lit(True)})
    draft.append(
        USER,
        (
            with_password_hash(users, "username", "password")
            if initial_passwords
            else users
        ),
    )

    # Existing links and roles cannot reference the new ids, so no conflict check is needed.
    links = new_logins.select(
        F.col("id").alias("user_id"), F.col("username").alias("subscription_id")
    )
    draft.append(USER_SUBSCRIPTION, links)
    draft.append(USER_ROLE, links.withColumn("role_id", F.lit(SUBSCRIBER_ROLE_ID)))
    draft.progress[LAST_LOGIN_ID] += new_logins.count()
    return last_id


def provisioned_logins(release: Release) -> DataFrame:
    """Return provisioned logins joined to their subscription link and role, excluding passwords."""
    users = release.read(USER).select(
        "username",
        F.col("id").alias("user_id"),
        "email",
        "phone",
        "verified",
        F.col("password").isNull().alias("needs_credential"),
    )
    joined = users.join(release.read(USER_SUBSCRIPTION), "user_id").join(
        release.read(USER_ROLE), "user_id"
    )
    return joined.select(*users.columns, "subscription_id", "role_id")


def provision_web_users(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    initial_passwords: bool = False,
) -> DataFrame:
    """Create a login for each subscriber without one, publishing logins, links and roles in a single release.

    Returns the new logins; a rerun creates none. By default they have no password and ``needs_credential`` is true.
    With ``initial_passwords``, the password is the account number, stored as a hash, so anyone who knows
    the account number can guess it.
    """
    with Target(spark, target, source).publishing() as draft:
        last_id = add_logins(
            draft,
            find_missing_logins(draft.read(DETAIL), draft.read(USER)),
            initial_passwords,
        )
    return provisioned_logins(draft).filter(F.col("user_id") > last_id)


def initial_password_hashes(
    spark: SparkSession, source: str, target: str | None = None, cost: int = BCRYPT_COST
) -> DataFrame:
    """Hash the initial password (the account number) for each login not yet provisioned.

    Salts are random, so the hashes are written and read back to give every consumer the same values.
    """
    target_store = Target(spark, target, source)
    release = target_store.latest()
    usernames = find_missing_logins(release.read(DETAIL), release.read(USER)).select(
        "username"
    )
    return target_store.store(
        INITIAL_PASSWORD,
        with_password_hash(usernames, "username", "password_hash", cost),
    )


def migrate_then_provision(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cut over in a single run: publish clients, then provision missing logins for new and existing subscribers.

    ``migrated_now`` flags subscribers migrated by this run.
    """
    with Target(spark, target, source).publishing() as draft:
        add_clients(draft, read_table(spark, source, LEGACY_CLIENT))
    logins = provision_web_users(spark, source, draft.target.folder)

    migrated = draft.read(SUBSCRIPTION).filter(inserted_by(draft))
    flags = migrated.select(
        F.col("id").alias("username"), F.lit(True).alias("migrated_now")
    )
    flagged = logins.join(flags, "username", "left").fillna({"migrated_now": False})
    return flagged.select(
        "username", "user_id", "email", "phone", "role_id", "migrated_now"
    )


def build_login_updates(users: DataFrame, details: DataFrame) -> DataFrame:
    """Return updated rows for logins whose detail row has a different valid email or non-empty mobile number."""
    contacts = details.select(
        F.col("id").alias("username"),
        F.when(is_valid_email(F.col("email")), F.col("email")).alias("new_email"),
        F.when(is_non_empty(F.col("mobile")), F.col("mobile")).alias("new_phone"),
    )
    email = F.coalesce("new_email", "email")
    phone = F.coalesce("new_phone", "phone")
    is_current = email.eqNullSafe(F.col("email")) & phone.eqNullSafe(F.col("phone"))
    stale_users = users.join(contacts, "username").filter(~is_current)
    return stale_users.withColumns({"email": email, "phone": phone}).select(
        USER.columns
    )


def login_contact_sync(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Sync contact data for existing logins, which provisioning never updates, and return all logins.

    Unknown email addresses and empty phone numbers never overwrite existing values. The sync is idempotent.
    """
    with Target(spark, target, source).publishing() as draft:
        changes = materialize(build_login_updates(draft.read(USER), draft.read(DETAIL)))
        draft.upsert(USER, changes)
        draft.replace(SYNCED_LOGINS, changes)
    flagged = draft.read(USER).join(
        draft.read(SYNCED_LOGINS).withColumn("updated", F.lit(True)), "id", "left"
    )
    return flagged.select(
        "id",
        "username",
        "email",
        "phone",
        F.col("updated").isNotNull().alias("updated"),
    )

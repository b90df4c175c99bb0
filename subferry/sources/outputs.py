"""Table definitions for the new system, as published to the target directory by the migrations.

The lineage columns ``source_ord`` and ``release`` identify a row's source extract row and the run that
inserted it. Both are null for rows that already existed in the new system.
"""

from subferry.sources import inputs
from subferry.sources.tables import Table

# The natural key of a plan in both models.
PLAN_KEY = ("name", "speed", "unit")
_ID_KEY = ("id",)


def _table_from_baseline(
    baseline: Table, name: str, *lineage_columns: str, **options
) -> Table:
    """Define a table seeded from a snapshot table, extending its schema with lineage columns."""
    schema_spec = ", ".join(
        [baseline.layout, *(f"{column} bigint" for column in lineage_columns)]
    )
    return Table(name, schema_spec, baseline=baseline, **options)


CODE = _table_from_baseline(inputs.TARGET_CODE, "code")

# The normalised model.
SERVER = _table_from_baseline(inputs.TARGET_SERVER, "server", "source_ord")
PLAN = _table_from_baseline(inputs.TARGET_PLAN, "plan", "source_ord", "release")
GROUPING = _table_from_baseline(inputs.TARGET_GROUPING, "grouping", "source_ord")
SUBSCRIPTION = _table_from_baseline(
    inputs.TARGET_SUBSCRIPTION,
    "subscription",
    "source_ord",
    "release",
    key=_ID_KEY,
    sorted_by=_ID_KEY,
)
DETAIL = _table_from_baseline(inputs.TARGET_DETAIL, "subscriber_detail", key=_ID_KEY)
PROFILE = Table("subscription_profile", "id, mode, username, password")
INSTALLATION = Table("subscription_installation", "id, date, address")

# Web logins.
USER = _table_from_baseline(
    inputs.TARGET_USER, "user", key=_ID_KEY, sorted_by=("username",)
)
USER_SUBSCRIPTION = Table("user_subscription", inputs.LIVE_LINK.layout)
USER_ROLE = Table("user_role", inputs.LIVE_ROLE.layout)

# The earlier, wide model.
WIDE_PLAN = _table_from_baseline(inputs.TARGET_WIDE_PLAN, "wide_plan", "release")
WIDE_GROUPING = _table_from_baseline(
    inputs.TARGET_WIDE_GROUPING, "wide_grouping", "release", sorted_by=("name",)
)
WIDE_SERVER = _table_from_baseline(
    inputs.TARGET_WIDE_SERVER, "wide_server", "release", sorted_by=("location",)
)
WIDE_SUBSCRIPTION = _table_from_baseline(
    inputs.TARGET_WIDE,
    "wide_subscription",
    "source_ord",
    key=_ID_KEY,
    sorted_by=_ID_KEY,
)

# Audit tables for a run. None of these has a password column.
IMPORT_LOG = Table(
    "import_log",
    "ord bigint, account_number, account_name, client_name, with_enye boolean, valid_mobile, "
    "valid_mobile_alt, valid_email",
)
CLIENT_REJECTS = Table(
    "client_rejects",
    "ord bigint, account_number, account_name, reasons, stops_wide boolean",
)
PLAN_REJECTS = Table(
    "plan_rejects", "ord bigint, name, price, reasons, stops_wide boolean"
)
LOAD_SUMMARY = Table(
    "load_summary",
    "target, rows_read bigint, filtered bigint, rejected bigint, inserted bigint, updated bigint, "
    "skipped_existing bigint, skipped_repeat bigint, rows_after bigint, default_plans bigint, run_time timestamp",
)

# The wide migration has separate audit tables so both migrations can share a target directory.
WIDE_CLIENT_REJECTS = Table("wide_client_rejects", CLIENT_REJECTS.layout)
WIDE_PLAN_REJECTS = Table("wide_plan_rejects", PLAN_REJECTS.layout)
WIDE_LOAD_SUMMARY = Table("wide_load_summary", LOAD_SUMMARY.layout)

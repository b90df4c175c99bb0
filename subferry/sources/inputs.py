"""Table definitions for the source directory: legacy system extracts and a snapshot of the new system.

``ord`` is a row's position in its extract. It defines row order, has gaps and is not chronological.
It is unique, except that the print extract may contain exact duplicate rows.
"""

from subferry.sources.tables import Table

LEGACY_CLIENT = Table(
    "legacy_client",
    "ord bigint, account_name, client_name, server_location, address, facebook, contact_number, email, "
    "date_entry, net_plan, amount_due, due_date, latest_receipt, status, payment_status, note, "
    "latest_billing, subscription_cover, ip_address, balance, password, group_name, connection_type, "
    "account_number, profile, disconnection_mode, subscription_mode, authentication_mode, saved_at timestamp",
)
LEGACY_PRINT = Table(
    "legacy_print",
    "ord bigint, account_number, account_name, doc_type, amount_due, printed_at timestamp",
)
LEGACY_PLAN = Table("legacy_netplan", "ord bigint, name, speed, price, tx, rx")
LEGACY_SERVER = Table(
    "legacy_server", "ord bigint, location, address, port, username, password"
)
LEGACY_GROUP = Table("legacy_group", "ord bigint, group_code, name")

LEGACY_TABLES = (LEGACY_CLIENT, LEGACY_PRINT, LEGACY_PLAN, LEGACY_SERVER, LEGACY_GROUP)

TARGET_CODE = Table("target_code", "list_name, id bigint, name")
TARGET_PLAN = Table(
    "target_plan",
    "id bigint, name, description, speed bigint, unit, price bigint, tx, rx",
)
TARGET_SERVER = Table("target_server", "name, location, host, port, username, password")
TARGET_SUBSCRIPTION = Table(
    "target_subscription",
    "id, status_id bigint, plan_id bigint, connection_type_id bigint, subscription_mode_id bigint, "
    "disconnection_mode_id bigint, name, note, server_name, registration_date, activation_date",
)
TARGET_DETAIL = Table(
    "target_detail", "id, email, mobile, mobile_alt, facebook_url, address"
)
TARGET_USER = Table(
    "target_user", "id bigint, username, password, email, phone, verified boolean"
)
TARGET_WIDE = Table(
    "wide_subscription",
    "id, email, billing_address, fb_link, cpnum_1, status_id bigint, date_created timestamp, "
    "date_updated timestamp, reg_date timestamp, installation_address, plan_id bigint, server_id bigint, "
    "grouping_id bigint, name, sub_mode, dc_mode, conn_type, password, note, acc_name, cpnum_2",
)

LIVE_LINK = Table("live_user_subscription", "user_id bigint, subscription_id")
LIVE_ROLE = Table("live_user_role", "user_id bigint, role_id bigint")

SNAPSHOT_TABLES = (
    TARGET_CODE,
    TARGET_PLAN,
    TARGET_SERVER,
    TARGET_SUBSCRIPTION,
    TARGET_DETAIL,
    TARGET_USER,
    TARGET_WIDE,
    LIVE_LINK,
    LIVE_ROLE,
)

# Optional lookup tables, which default to empty if missing from the snapshot.
TARGET_GROUPING = Table("target_grouping", "name", optional=True)
TARGET_WIDE_PLAN = Table(
    "target_wide_plan",
    "id bigint, name, description, speed bigint, unit, price bigint, tag, tx, rx",
    optional=True,
)
TARGET_WIDE_GROUPING = Table("target_wide_grouping", "id bigint, name", optional=True)
TARGET_WIDE_SERVER = Table(
    "target_wide_server",
    "id bigint, location, host_addr, port, username, password",
    optional=True,
)

"""Test the account and target system reports against hand-calculated results for five client rows."""

from collections import Counter
from datetime import date

import pytest

from subferry.jobs import JOBS
from tests.support import client, day, collect_row_counts, write_source

EAST = {"server_location": "EAST"}
WEST = {"server_location": "WEST"}
MODES = ("subscription_mode", "disconnection_mode", "connection_type")
TWO_PHONE_NUMBERS = "09171234567/09181234567"


def subscription(account: str, **overrides) -> dict:
    codes = {f"{field}_id": 1 for field in ("status", *MODES)}
    return {
        "id": account,
        "plan_id": 1,
        "server_name": "EAST",
        "registration_date": "1/5/2020",
        **codes,
        **overrides,
    }


# The passwords are dummy test values.
TABLES = {
    "legacy_client": [
        client(
            2,
            "07",
            **EAST,
            saved_at=day(1),
            profile="home",
            status="Active",
            address="1 Main St",
        ),
        client(
            4,
            "7",
            **EAST,
            account_name="ana",
            password="ana",
            email="x, A@B.example",
            contact_number="555-0100",
        ),
        client(
            6,
            "07",
            **EAST,
            saved_at=day(300),
            profile="H%",
            account_name="ana",
            password="made-up",
            address=" ",
        ),
        client(7, None, profile="Hone", status="active "),
        client(
            9,
            "B",
            **WEST,
            saved_at=day(273),
            profile="Hone",
            email=None,
            contact_number=TWO_PHONE_NUMBERS,
        ),
    ],
    "legacy_netplan": [{"ord": 1, "name": "Home"}, {"ord": 2, "name": "Hole"}],
    "legacy_server": [{"ord": 1, "location": "EAST"}, {"ord": 2, "location": "west"}],
    "target_code": [
        {"list_name": name, "id": 1, "name": "Active"}
        for name in ("subscription_status", *MODES)
    ],
    "target_plan": [
        {"id": 1, "name": "Home", "price": 500},
        {"id": 2, "name": "Hotel", "price": 900},
    ],
    "target_server": [{"location": "EAST"}] * 2,
    "target_subscription": [
        subscription("07", name="Ana Cruz", note="edited"),
        subscription("X", registration_date="3-1-20"),
        subscription("Y", plan_id=2, registration_date="2/30/2020"),
        subscription("Z", plan_id=0, status_id=None, server_name="east"),
    ],
    "target_detail": [{"id": account} for account in ("07", "X", "Y", "left over")],
}

EXPECTED = {
    "account_surrogate_ids": [("07", 2, 1, 1), ("7", 4, 2, 2), ("B", 9, 4, 3)],
    "first_last_conflicts": [
        ("07", "address", "1 Main St", " ", 2, 6, 2),
        ("07", "status", "Active", None, 2, 6, 2),
        ("07", "profile", "home", "H%", 2, 6, 2),
    ],
    "golden_account_record": [
        (
            "07",
            "Ana Cruz",
            "EAST",
            "1 Main St",
            None,
            "09171234567",
            "a@b.example",
            "Active",
            "H%",
            2,
        ),
        ("7", "Ana Cruz", "EAST", None, None, "555-0100", None, None, None, 1),
        ("B", "Ana Cruz", "WEST", None, None, TWO_PHONE_NUMBERS, None, None, "Hone", 1),
    ],
    "account_number_variants": [("07", "7", 2, "07"), ("7", "7", 1, "07")],
    "network_identity_conflicts": [("EAST", "account_name", "ana", 2, "07", "7")],
    "weak_password_counts": [("EAST", 2, 0, 1, 0, 1), ("WEST", 1, 1, 0, 0, 0)],
    "unreachable_accounts": [("7", "Ana Cruz", "EAST", None, None, 1)],
    "phone_rule_disagreement": [
        (4, "7", "555-0100", "555-0100", "doubtful"),
        (9, "B", TWO_PHONE_NUMBERS, "09171234567", "false_alarm"),
    ],
    "contact_recovery": [
        (4, "email", "x, A@B.example", "a@b.example"),
        (9, "contact_number", TWO_PHONE_NUMBERS, "09171234567"),
    ],
    "contact_quality_rollup": [
        *((level, "EAST", None, 3, 1, 1, 1, 2 / 3) for level in ("group", "server")),
        *((level, "WEST", None, 1, 1, 1, 1, 0.0) for level in ("group", "server")),
        *((level, None, None, 1, 0, 0, 0, 1.0) for level in ("group", "server")),
        ("total", None, None, 5, 2, 2, 2, 0.6),
    ],
    "lookup_default_report": [
        *((field, None, 5, 3, None) for field in (*MODES, "group_name")),
        ("status", None, 3, 3, None),
        ("status", "active ", 1, 0, "Active"),
        ("server_location", None, 1, 0, None),
        ("server_location", "WEST", 1, 1, "west"),
    ],
    "profile_plan_matches": [
        ("home", 1, 1, 1, "unique"),
        ("H%", 1, 2, 1, "ambiguous"),
        ("Hone", 2, 0, 0, "none"),
    ],
    "profile_plan_suggestions": [("Hone", 2, "Hole", 1)],
    "migration_waves": [("EAST", 1, 0, 1), ("WEST", 1, 1, 6)],
    "migration_reconciliation": [
        ("07", "differs", "note", 2),
        ("7", "missing", None, 1),
        ("B", "rejected", None, 1),
        *((account, "target_only", None, 0) for account in "XYZ"),
    ],
    "changes_since_cutover": [
        ("07", "changed", "address,status,profile", 2, 6),
        ("B", "new", None, None, 9),
    ],
    "target_integrity_check": [
        ("plan_id", "Z", "0"),
        ("status_id", "Z", None),
        ("server_name", "Z", "east"),
        ("no_detail", "Z", None),
        ("no_subscription", "left over", None),
    ],
    "monthly_signups": [
        (0, date(2020, 1, 1), 1, 1),
        (1, date(2020, 1, 1), 1, 1),
        (1, date(2020, 3, 1), 1, 2),
        (2, None, 1, None),
    ],
    "top_plans_by_server": [
        ("EAST", 1, 1, "Home", 2, 1000, 1900),
        ("EAST", 2, 2, "Hotel", 1, 900, 1900),
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_report_returns_expected_rows(spark, source, job):
    assert collect_row_counts(JOBS[job](spark, source)) == Counter(EXPECTED[job])

"""Test jobs on small datasets against hand-calculated results, independent of any SQL."""

from collections import Counter
from datetime import date, datetime

import pytest

from subferry.jobs import JOBS
from subferry.plans.billing_history import (
    DOCUMENT_QUARANTINE,
    OPENING_BALANCE,
    LoadReconciliationError,
    migrate_bills,
    validate_stored_exactly_once,
)
from subferry.sources.target import Target
from tests.support import (
    collect_as_dict,
    client,
    day,
    print_log_row,
    collect_row_counts,
    write_source,
)


def plan(ordinal: int, name: str | None, speed: str, price: str) -> dict:
    return {
        "ord": ordinal,
        "name": name,
        "speed": speed,
        "price": price,
        "tx": "1M",
        "rx": "fast",
    }


def at(day_offset: float) -> datetime:
    return day(day_offset).replace(tzinfo=None)


TABLES = {
    "legacy_client": [
        client(
            1,
            "A",
            account_name="ana",
            status="Active",
            net_plan=" Home",
            saved_at=day(0),
            balance="5",
        ),
        client(2, "A", status="Cut", net_plan="Plus", saved_at=day(50)),
        client(3, "A", status="Active", net_plan="HOME", saved_at=day(20)),
        client(
            4,
            "A",
            status="Active",
            net_plan="Max",
            saved_at=day(50),
            balance="1,050.50",
        ),
        client(5, "B", balance="nothing", email=None),
    ],
    "legacy_print": [
        print_log_row(1, "A", "BILL", day(0), "100"),
        print_log_row(1, "A", "BILL", day(0), "100"),
        print_log_row(2, "A", "BILL", day(95), "1,000.5"),
        print_log_row(3, "A", "RECEIPT", day(10), "130"),
        print_log_row(4, "A", "BILL", day(0), "100"),
        print_log_row(5, "A", "BILL", day(96), "-20"),
        print_log_row(6, "A", "NOTICE", day(40), "7"),
        print_log_row(7, "A", "BILL", day(160), "ten"),
        print_log_row(8, "B", "BILL", None, "40"),
        print_log_row(9, "B", "BILL", day(364.5), "60"),
        print_log_row(10, "0A", "RECEIPT", day(1), "0.5") | {"account_name": "ANA "},
    ],
    "legacy_netplan": [
        plan(1, "Home", "10Mbps", "7"),
        plan(2, "Home", "up to 20 mbps/5", " 8 "),
        plan(3, "Home", "20 mbps/", "9"),
        plan(4, "Odd", "5M", "1.50"),
        plan(5, None, "fast", "1"),
        plan(6, "UNKNOWN", "0Mbps", "2"),
    ],
    "legacy_server": [
        {"ord": ordinal, "location": location, "address": f"host{ordinal}"}
        for ordinal, location in zip(
            (9, 1, 3, 5, 7, 8), ("EAST", "EAST", None, "UNKNOWN", "east", None)
        )
    ],
    "legacy_group": [
        {"ord": ordinal, "name": name}
        for ordinal, name in enumerate(["UNKNOWN", "", None, "", "g"])
    ],
    "target_plan": [
        {"id": 30, "name": "Home", "speed": 10, "unit": "Mbps", "price": 500}
    ],
    "target_subscription": [{"id": "A", "plan_id": 30}],
}

EXPECTED = {
    "balance_reconciliation": [
        ("A", 118050, 13000, 105050, 0, "equal"),
        ("B", 10000, 0, None, None, "no_balance"),
        ("0A", 0, 50, None, None, "no_client"),
    ],
    "account_statement": [
        (1, "A", at(0), "BILL", 1, 10000, 10000),
        (4, "A", at(0), "BILL", 2, 10000, 20000),
        (3, "A", at(10), "RECEIPT", 3, -13000, 7000),
        (2, "A", at(95), "BILL", 4, 100050, 107050),
        (5, "A", at(96), "BILL", 5, -2000, 105050),
        (9, "B", at(364.5), "BILL", 1, 6000, 6000),
        (10, "0A", at(1), "RECEIPT", 1, -50, -50),
    ],
    "receivables_aging": [
        (4, "A", 10000, 5000, 365),
        (2, "A", 100050, 100050, 270),
        (9, "B", 6000, 6000, 1),
    ],
    "billing_gaps": [
        ("A", date(2023, 2, 1), date(2023, 3, 1), 2),
        ("A", date(2023, 5, 1), date(2023, 5, 1), 1),
    ],
    "monthly_billing_by_plan": [
        (date(2023, 1, 1), "home", 3, 1, 20000, 13000),
        (date(2023, 1, 1), None, 1, 1, 0, 50),
        (date(2023, 4, 1), "max", 2, 1, 98050, 0),
        (date(2023, 12, 1), None, 1, 1, 6000, 0),
    ],
    "plan_price_check": [("A", 30, 5, -2000, 500, 2500, "dearer")],
    "orphan_bill_relink": [(10, "0A", "ANA ", 1, "A")],
    "account_history": [
        ("A", 1, "Active", None, None, at(0), at(50), 2),
        ("A", 2, "Cut", None, None, at(50), at(50), 1),
        ("A", 3, "Active", None, None, at(50), None, 1),
    ],
    "import_plans": [
        (30, "Home", None, 10, "Mbps", 500, None, None, False),
        (32, "Home", "Home 20  mbps/", 20, " mbps/", 800, "1M", "fast", True),
        (34, "UNKNOWN", "UNKNOWN 0 Mbps", 0, "Mbps", 200, "1M", "fast", True),
    ],
    "seeded_plan_load": [
        (1, "UNKNOWN", "UNKNOWN", 0, "Mbps", 0, "UNKNOWN", "0", "0"),
        (2, "Home", "Home", 10, "Mbps", 700, "Home", "1M", "fast"),
        (3, "Home", "Home", 20, " mbps/", 800, "Home", "1M", "fast"),
        (5, None, None, 0, "", 100, None, "1M", "fast"),
    ],
    "seeded_server_load": [
        (1, *["UNKNOWN"] * 4),
        (2, "EAST", "host1", None, None),
        (3, None, "host3", None, None),
        (5, "east", "host7", None, None),
        (6, None, "host8", None, None),
    ],
    "seeded_grouping_load": [(1, "UNKNOWN"), (3, ""), (4, None), (6, "g")],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, source, job):
    assert collect_row_counts(JOBS[job](spark, source)) == Counter(EXPECTED[job])


def test_billing_history_is_migrated_exactly_once(spark, source, target):
    opening_balance = 10000 + 100050 - 2000 - 13000 - 50
    expected = [
        (1, "BILL", 10000, "A", False, "loaded", opening_balance),
        (2, "BILL", 100050, "A", False, "loaded", opening_balance),
        (3, "RECEIPT", 13000, "A", False, "loaded", opening_balance),
        (4, "BILL", 10000, "A", False, "reprint", None),
        (5, "BILL", -2000, "A", False, "loaded", opening_balance),
        (6, "NOTICE", 700, "A", False, "other_type", None),
        (7, "BILL", None, "A", False, "bad_amount", None),
        (8, "BILL", 4000, None, False, "no_date", None),
        (9, "BILL", 6000, None, False, "no_subscription", None),
        (10, "RECEIPT", 50, "A", True, "loaded", opening_balance),
    ]
    for _ in range(2):
        assert collect_row_counts(migrate_bills(spark, source, target)) == Counter(
            expected
        )
    release = Target(spark, target).latest()
    assert collect_row_counts(release.read(OPENING_BALANCE)) == Counter(
        [("A", opening_balance)]
    )
    assert (
        collect_as_dict(release.read(DOCUMENT_QUARANTINE), "ord", "amount_due")[7]
        == "ten"
    )
    with pytest.raises(LoadReconciliationError, match="row 11 is stored 0 times"):
        validate_stored_exactly_once(spark.range(1, 12).toDF("ord"), release)

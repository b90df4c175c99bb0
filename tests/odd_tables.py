"""Small tables randomly sampled from edge-case values, skewed so one account appears in a third of the rows.

All data is synthetic, including the passwords and the deliberately mis-encoded names.
"""

import random

from tests.support import day

BLANKS = [None, "", " "]
ACCOUNTS = [None, "", "0", "TEMP", "temp", "7", "007", " 7", "0007 ", "ñ1", "𝒜", "ｚ"]
ACCOUNTS += [f"{n:010d}" for n in range(2, 90)]
HOT_ACCOUNT = "0000000001"
NAMES = [
    *BLANKS,
    *(
        "Ana Peña",
        "ANA  PEÑA ",
        "Ana Peña",
        "Ana PeÃ±a",
        "ANA PEÃ‘A",
        "Ana Pe�a",
        "Anna Pena",
        "Al",
    ),
    *(
        "Bo",
        "Ben Cruz",
        "Ben Crus",
        "Benn Cruzz",
        'Jo "J" O\'Neil',
        "Kiosk 📶",
        "Kiosk 📡",
        "true",
    ),
]
LOCATIONS = [
    *BLANKS,
    "TALVERO CENTRAL",
    "talvero central",
    "KESTOÑA BAY",
    "UNKNOWN",
    " unknown",
]
LOCATIONS += ["EAST", "WEST", "East "]
GROUPS = [*BLANKS, "UNKNOWN", "Route 1", "route 1", "Route 1 ", "Zone Ñ", "zone ñ"]
ADDRESSES = [
    *BLANKS,
    "1 Main St",
    "1  MAIN st ",
    "behind the mill\nsecond gate",
    "2 Side Rd, Old Town",
]
NUMBERS = [
    *BLANKS,
    *(
        "09171234567",
        "0917 123 4567",
        "+639171234567",
        "639171234567",
        "0917-123-4567",
        "09171234567\n",
    ),
    *("12345", "123456"),
    *(
        "09181112222/09193334444",
        "12345; 09181112222",
        "09171234567, 123, 09195556666",
        "09171234567,09181112222",
        "/",
    ),
    *(
        "0917 123 4567",
        "٠٩١٧١٢٣٤٥٦٧٨",
        "1234567890123456",
        ",; , /",
        *(f"0920000{n:04d}" for n in range(40)),
    ),
]
EMAILS = [
    *BLANKS,
    *(
        "N/A",
        "a@b.co",
        "A@B.CO",
        ".a@b.com",
        "a@b.c|o",
        "a@b.com\n",
        " a@b.com",
        "x; C@d.org,e@f.org",
    ),
    *("ñ@b.com", "true"),
    *(["none@none.example"] * 6),
    *(f"u{n}@mail.example" for n in range(25)),
]
DATES = [
    *BLANKS,
    *(
        "1/5/2024",
        "01-05-24",
        "1/ 5/2024",
        "12/31/99",
        "1/5/68",
        "1-5-69",
        "02/29/24",
        "02/29/23",
    ),
    *("13/1/2024", "3-7-2019"),
    *(
        "1/5-2024",
        "1/5/0000",
        "1/5/00",
        "2024-01-05",
        "1/5/2024 ",
        "12/31/9999",
        "10/10/1582",
        "1/2/0001",
        "9/3/2023",
    ),
]
AMOUNTS = [
    *BLANKS,
    "0",
    "1299",
    "1,299.00",
    "12.5",
    "-300",
    "-0.01",
    "1.005",
    "999999999.99",
]
AMOUNTS += ["1000000000", "free", "5 "]
PLANS = [
    *BLANKS,
    "Home 10",
    "HOME 10",
    "Home 100",
    "Home_5",
    "Home 10% Off",
    "A\\B",
    "Señal 5",
]
PLANS += ["UNKNOWN", "a.c", "E\nQ"]
PROFILES = [
    *PLANS,
    *(
        "home%",
        "%",
        "_",
        "%10%",
        "home\\_5",
        "%\\%%",
        "a\\\\b",
        "home\\",
        "x\\\\\\",
        "SEÑAL _",
        "se_al 5",
        "\\Home 10",
    ),
    *("Hmoe 10", "Home 1", "abc", "e_q", "nothing like it", "%o%e%0"),
]
CODES = {
    "subscription_status": {
        1: "Pending",
        2: "Active",
        11: "Active",
        4: "Disconnected",
        12: None,
    },
    "connection_type": {1: "Wireless", 7: "Fiber", 2: "Fiber"},
    "subscription_mode": {1: "Postpaid", 2: "Prepaid", 5: "PREPAID"},
    "disconnection_mode": {1: "Manual", 3: ""},
}
CODE_VALUES = [
    *BLANKS,
    "Active",
    "active ",
    "Disconnected",
    "Fiber",
    "Wireless",
    "Prepaid",
    "prepaid",
    "Manual",
]
TIMESTAMPS = [
    None,
    day(-20_000.5),
    day(0),
    day(30),
    day(30.00001),
    day(59.99),
    day(245.1),
    day(273),
    day(335),
    day(365),
]
LOGINS = [*BLANKS, "ana", "ANA ", "ben", "7", *(f"user{n}" for n in range(150))]
PASSWORDS = [*BLANKS, "made-up-secret-1", "made-up-secret-2", "ana", "7"]
NOTES = [*BLANKS, 'said "no", twice\r\nthen \\ left', "x" * 40_000, "\\N", '""']
IDS = [None, 0, 1, 2, 3, 7, 11, 12, 99]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return deterministic rows for every source table, keyed by table name."""
    rng = random.Random(7)

    def generate_rows(key_column: str, keys: list, **pools: list) -> list[dict]:
        return [
            {
                key_column: key,
                **{column: rng.choice(pool) for column, pool in pools.items()},
            }
            for key in keys
        ]

    def sample_ordinals(count: int) -> list[int]:
        return rng.sample([*range(-5, 2 * count), *range(2**33, 2**33 + count)], count)

    def sample_account_ids(count: int) -> list[str]:
        return rng.sample([*ACCOUNTS[1:], "new-1", "new-2"], count)

    accounts = ACCOUNTS + [HOT_ACCOUNT] * (len(ACCOUNTS) // 2)
    integers = [
        None,
        "",
        "10",
        "10",
        " +25 ",
        "-3",
        "999",
        "999",
        "999.00",
        "1,299",
        "9" * 16,
        "9" * 17,
    ]
    speeds = [None, "", "10Mbps", "10 Mbps", "1.5Mbps", "0Mbps", "up to 25 mbps"]
    speeds += ["99999999999Mbps", "9" * 20 + "k", "fast"]
    doc_types = [None, "bill", "NOTICE", *["BILL", "RECEIPT"] * 5]
    code_pools = dict.fromkeys(
        ("status", "connection_type", "subscription_mode", "disconnection_mode"),
        CODE_VALUES,
    )
    print_rows = generate_rows(
        "ord",
        sample_ordinals(900),
        account_number=[*accounts, "gone", "lost"],
        account_name=LOGINS,
        doc_type=doc_types,
        amount_due=AMOUNTS,
        printed_at=TIMESTAMPS,
    )
    return {
        "legacy_client": generate_rows(
            "ord",
            sample_ordinals(450),
            account_number=accounts,
            account_name=LOGINS,
            client_name=NAMES,
            server_location=LOCATIONS,
            group_name=GROUPS,
            address=ADDRESSES,
            facebook=LOGINS[:8],
            contact_number=NUMBERS,
            email=EMAILS,
            date_entry=DATES,
            due_date=DATES,
            net_plan=PLANS,
            profile=PROFILES,
            amount_due=AMOUNTS,
            balance=AMOUNTS,
            note=NOTES,
            password=PASSWORDS,
            ip_address=[
                *BLANKS,
                "0.0.0.0",
                "10.0.0.1",
                "10.0.0.2",
                "10.0.0.1 ",
                "1.2.3",
            ],
            authentication_mode=[*BLANKS, "PPPoE"],
            saved_at=TIMESTAMPS,
            **code_pools,
        ),
        "legacy_print": [
            *print_rows,
            *print_rows[:40],
            *({**row, "ord": -10 - n} for n, row in enumerate(print_rows[30:70])),
        ],
        "legacy_netplan": generate_rows(
            "ord",
            sample_ordinals(150),
            name=PLANS,
            speed=speeds,
            price=integers,
            tx=integers,
            rx=integers,
        ),
        "legacy_server": generate_rows(
            "ord",
            sample_ordinals(20),
            location=LOCATIONS,
            address=ADDRESSES,
            port=integers,
            password=PASSWORDS,
        ),
        "legacy_group": generate_rows(
            "ord", sample_ordinals(20), name=GROUPS[:-2], group_code=integers
        ),
        "target_code": [
            {"list_name": list_name, "id": code, "name": name}
            for list_name, entries in CODES.items()
            for code, name in entries.items()
        ],
        "target_plan": generate_rows(
            "id",
            [1, 2, 3, 7, 11, 20, 21, 40],
            name=PLANS,
            speed=[None, 0, 10, 10],
            unit=["Mbps", ""],
            price=[None, 0, 129900],
        ),
        "target_server": generate_rows(
            "location",
            [None, None, "EAST", "EAST", ""],
            name=LOCATIONS,
            password=PASSWORDS,
        ),
        "target_subscription": generate_rows(
            "id",
            sample_account_ids(40),
            name=NAMES,
            note=NOTES,
            server_name=LOCATIONS,
            registration_date=DATES,
            plan_id=IDS,
            **{f"{field}_id": IDS for field in code_pools},
        ),
        "target_detail": generate_rows(
            "id",
            sample_account_ids(50),
            email=EMAILS[:16],
            mobile=NUMBERS[:8],
            address=ADDRESSES,
        ),
        "target_user": [
            {**row, "id": 3 * n + 2}
            for n, row in enumerate(
                generate_rows(
                    "username",
                    sample_account_ids(40),
                    email=EMAILS,
                    phone=NUMBERS,
                    password=PASSWORDS,
                )
            )
        ],
        "wide_subscription": generate_rows(
            "id",
            sample_account_ids(40),
            name=NAMES,
            email=EMAILS,
            cpnum_1=NUMBERS[:20],
            cpnum_2=NUMBERS[:20],
            billing_address=ADDRESSES,
            installation_address=ADDRESSES,
            status_id=IDS,
            reg_date=TIMESTAMPS,
            password=PASSWORDS,
            **dict.fromkeys(("conn_type", "sub_mode", "dc_mode"), CODE_VALUES),
        ),
        "live_user_subscription": [
            {"user_id": user_id, "subscription_id": account}
            for user_id in range(2, 140, 2)
            for account in sample_account_ids(40 if user_id == 8 else user_id % 5)
        ],
        "live_user_role": [
            {"user_id": n, "role_id": role}
            for role in (2, 3, 10)
            for n in range(0, 140, role + 2)
        ],
    }

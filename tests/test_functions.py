"""Tests for column expressions, checked against examples and Python's standard library parsers."""

import re
from datetime import date, datetime
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from subferry.functions import contacts, dates, numbers, patterns, text
from subferry.session import changed_settings
from tests.support import NON_DEFAULT_SESSION_CONF, collect_row_counts


@pytest.fixture
def check(spark):
    """Return a helper asserting that a function of one string column maps each key of ``expected`` to its value."""

    def assert_maps(column_fn, expected: dict) -> None:
        input_df = spark.createDataFrame(
            pa.table({"text": pa.array(expected.keys(), pa.string())})
        )
        assert (
            dict(
                collect_row_counts(
                    input_df.select("text", column_fn(F.col("text")))
                ).keys()
            )
            == expected
        )

    return assert_maps


def test_email_validation(check):
    valid = ["a@b.co", "A.b+c@x-y.org", "_a@b.com", "a@b..com", "a@b.c|o"]
    invalid = [
        ".a@b.com",
        "+a@b.com",
        "a@b.c",
        "a@b.abcdefgh",
        "a@b.co|",
        "a@b.com\n",
        " a@b.com",
        "a@b.com ",
    ]
    invalid += ["a@b@c.com", "ñ@b.com", "a@b.com;c@d.com", "", "N/A", None]
    check(
        contacts.is_valid_email,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )
    check(contacts.email_or_unknown, {"a@b.co": "a@b.co", "a@b": "N/A", None: "N/A"})


def test_mobile_validation(check):
    valid = [
        "639171234567",
        "09171234567",
        "0917 123 4567",
        "63 917 123 4567",
        "0917\t123\t4567",
        "0917 123 4567",
    ]
    valid += ["091712345678", "٦٣٩١٧١٢٣٤٥٦٧"]
    invalid = [
        "+639171234567",
        "9171234567",
        "0917-123-4567",
        "63  9171234567",
        "09171234567\n",
        "",
        None,
    ]
    check(
        contacts.is_valid_mobile,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_split_phone_numbers_matches_re_split(check):
    inputs = [
        "".join(characters)
        for length in range(6)
        for characters in product("1;, /", repeat=length)
    ]
    expected = {contact: "|".join(re.split("; |, |/", contact)) for contact in inputs}
    check(
        lambda contact: F.array_join(contacts.split_phone_numbers(contact), "|"),
        expected,
    )


@pytest.mark.parametrize(
    ("position", "verdicts"),
    [
        (
            1,
            {
                "123456": "true",
                "12345": "12345",
                "": "",
                "1" * 15: "true",
                "1" * 16: "1" * 16,
                "📶" * 6: "true",
            },
        ),
        (
            2,
            {
                "123456": "false",
                "1/123456": "true",
                "123456, 123, 123456": "123",
                "/": "",
                "123456,123456": "false",
            },
        ),
    ],
)
def test_phone_validation_result(check, position, verdicts):
    check(
        lambda contact: contacts.phone_validation_result(
            contacts.phone_number_at(contact, position)
        ),
        verdicts,
    )


def test_recovers_email_and_mobile_from_malformed_input(check):
    check(
        contacts.recovered_email,
        {
            "no; A@B.org,c@d.org": "a@b.org",
            " a@b.co\n": "a@b.co",
            "none": None,
            None: None,
        },
    )
    check(
        contacts.recovered_mobile,
        {"12/+63 917-123-4567": "09171234567", "1" * 13: None, "": None, None: None},
    )


def _strptime(date_str: str) -> datetime | None:
    for date_format in ("%m/%d/%Y", "%m/%d/%y", "%m-%d-%Y", "%m-%d-%y"):
        try:
            return datetime.strptime(date_str, date_format)
        except ValueError:
            continue
    return None


def test_parse_date_matches_strptime_with_non_default_session_conf(spark, check):
    months = ["0", "1", "02", "9", "12", "13", "001"]
    days = ["0", "3", " 5", "05", "29", "31", "32", "005"]
    years = [
        "0000",
        "0001",
        "00",
        "68",
        "69",
        "024",
        "1582",
        "2023",
        "2024",
        "20245",
        "2024 ",
    ]
    inputs = ["".join(parts) for parts in product(months, "/-", days, "/-", years)] + [
        "",
        "2024-01-05",
        "1/5/2024\n",
    ]
    with changed_settings(spark, NON_DEFAULT_SESSION_CONF):
        check(
            dates.parse_date,
            {date_str: _strptime(date_str) for date_str in inputs} | {None: None},
        )


def test_timestamp_parsing_and_utc_truncation(spark, check):
    timestamps = {
        "2023-09-03 00:30:00.000001": datetime(2023, 9, 3, 0, 30, 0, 1),
        "2023-01-01T01:00:00+02:00": datetime(2022, 12, 31, 23),
        "2023-03-01 00:15": datetime(2023, 3, 1, 0, 15),
        "2023-03-01T00:15-01:00": datetime(2023, 3, 1, 1, 15),
        "2023-03-01": datetime(2023, 3, 1),
        "1969-12-31 23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500_000),
    }
    with changed_settings(spark, NON_DEFAULT_SESSION_CONF):
        check(dates.parse_instant, timestamps | {"soon": None, None: None})
        check(
            lambda column: dates.utc_date(dates.parse_instant(column)),
            {k: v.date() for k, v in timestamps.items()},
        )
        check(
            lambda column: dates.utc_month(dates.parse_instant(column)),
            {"2023-03-01 00:00:00": date(2023, 3, 1)},
        )


def test_speed_parsing(check):
    speeds = {
        "10Mbps": (10, "Mbps"),
        "10 Mbps": (10, " Mbps"),
        "1.5Mbps": (1, "."),
        "up to 25 mbps": (25, " mbps"),
        "100M/50M": (100, "M/"),
        "fast": (0, ""),
        "99999999999Mbps": (99999999999, "Mbps"),
        f"{2**63}k": (0, "k"),
        None: (None, None),
    }
    check(numbers.speed_value, {raw: value for raw, (value, _) in speeds.items()})
    check(numbers.speed_unit, {raw: unit for raw, (_, unit) in speeds.items()})


def test_integer_and_money_parsing(check):
    check(
        numbers.price_cents,
        {
            "999": 99900,
            " +5\n": 500,
            "-1": -100,
            "9" * 16: 10**18 - 100,
            "9" * 17: None,
        },
    )
    check(numbers.rate_limit, {"10": 10, "10M": 0, "999.00": 0, "": 0, None: None})
    valid = {
        "1,299.00": 129900,
        "-0.5": -50,
        "999999999.99": 99999999999,
        ",1,": 100,
        "0.29": 29,
    }
    check(
        numbers.money_cents,
        valid
        | dict.fromkeys(["1.005", "1.", ".5", " 1", "+1", "1e3", "1" * 10, "", None]),
    )


def test_detects_dangling_escapes(check):
    check(
        patterns.has_dangling_escape,
        {"a\\": True, "a\\\\": False, "\\\\\\": True, "\\\n": False, None: False},
    )


def test_enye_detection_and_repair(check):
    check(text.has_enye, {"Peña": True, "PEÑA": False, "Peña": False})
    # The mojibake in these names is intentional test data.
    repairs = {
        "PeÃ±a": "Peña",
        "PEÃ‘A": "PEÑA",
        "Peña": "Peña",
        "Ñ": "Ñ",
        "Ã": "Ã",
        "Peña": "Peña",
    }
    check(text.repair_enye, repairs)


def test_text_normalization(check):
    check(text.shape, {"3/07/2019 AM": "9/99/9999 a", "": "", "Peña ٣": "aña ٣"})
    check(text.squeezed, {"  ANA   Ñ\tb ": "ana ñ\tb", "  ": None, None: None})

"""Test record linkage of accounts that belong to the same person or household."""

import random
from collections import Counter
from itertools import combinations, product
from math import prod
from string import ascii_lowercase

import duckdb
import pytest
from pyspark.sql import functions as F

from subferry.matching.duplicates import (
    HALF_WEIGHT_FREQUENCY,
    DuplicateModel,
    normalize_accounts,
    duplicate_match_model,
    duplicate_match_weights,
    duplicate_merge_plan,
)
from subferry.matching.links import MAX_ACCOUNTS_PER_CONTACT, linked_account_groups
from subferry.matching.mixture import BOTH_NAMES, CONTACT_FIELDS, FIELD_BITS, NEAR_NAME
from subferry.matching.names import similar_subscriber_pairs
from subferry.session import changed_settings
from subferry.sources.inputs import LEGACY_CLIENT
from subferry.sources.tables import read_table
from subferry.specs import load_specification
from tests.support import (
    NO_BROADCAST_CONF,
    collect_as_dict,
    assert_matches_sql,
    client,
    collect_row_counts,
    write_source,
)

PLACEHOLDER_EMAIL = "none@none.example"


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    """Write synthetic clients, where ``pN`` has a duplicate account ``pN-again``, a relative ``pN-home``, or neither.

    Every fifth duplicate account has a typo in its name.
    """
    rng = random.Random(6)
    given_names, family_names = (
        ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(count)]
        for count in (100, 150)
    )

    def make_person() -> dict:
        number = rng.randrange(10**9)
        return {
            "client_name": f"{rng.choice(given_names)} {rng.choice(family_names)}",
            "address": f"{rng.randrange(20_000)} Main St",
            "email": rng.choice(
                [PLACEHOLDER_EMAIL, f"{number}@b.example", f"{number}@b.example"]
            ),
            "contact_number": f"09{number:09d}",
        }

    def make_partial_copy(original: dict, **copy_probs: float) -> dict:
        return make_person() | {
            field: original[field]
            for field, prob in copy_probs.items()
            if rng.random() < prob
        }

    people = {f"p{n}": make_person() for n in range(1500)}
    for n in range(150):
        original = people[f"p{n}"]
        people[f"p{n}-again"] = make_partial_copy(
            original, client_name=1, address=0.85, email=0.5, contact_number=0.6
        )
        if n % 5 == 0:
            name = original["client_name"]
            typo_index = rng.randrange(13)
            people[f"p{n}-again"]["client_name"] = (
                name[:typo_index] + rng.choice(["", "ñ"]) + name[typo_index + 1 :]
            )
    for n in range(150, 300):
        relative = people[f"p{n}"]
        name = f"{rng.choice(given_names)} {relative['client_name'].split()[1]}"
        people[f"p{n}-home"] = make_partial_copy(
            relative, address=1, contact_number=0.5
        ) | {"client_name": name}
    clients = [
        client(n, account, **fields)
        for n, (account, fields) in enumerate(people.items())
    ]
    return write_source(tmp_path_factory.mktemp("town"), legacy_client=clients)


def test_matches_duplicates_but_not_relatives_or_namesakes(spark, town):
    predicted_pairs = set(
        collect_row_counts(duplicate_match_model(spark, town), "account_a", "account_b")
    )
    true_pairs = {(f"p{n}", f"p{n}-again") for n in range(150)}
    assert len(predicted_pairs & true_pairs) >= 0.9 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(predicted_pairs)
    assert (
        len(predicted_pairs & {(f"p{n}", f"p{n}-again") for n in range(0, 150, 5)})
        >= 0.9 * 30
    )


def test_survivorship_prefers_existing_then_well_formed_then_smallest_account(
    spark, make_source
):
    def make_client(ordinal: int, account: str, person_id: int) -> dict:
        contacts = {
            "email": f"{person_id}@b.example",
            "contact_number": f"09{person_id:09d}",
            "address": f"{person_id} Main St",
        }
        return client(
            ordinal,
            account,
            client_name=f"given{person_id} family{person_id}",
            **contacts,
        )

    duplicate_accounts = {
        "z": 7,
        "": 7,
        None: 8,
        "9000000009": 9,
        "1": 9,
        "0000000010": 10,
        "stored": 10,
        "too": 10,
    }
    clients = [
        make_client(n, *account_person)
        for n, account_person in enumerate(
            [*((f"p{n}", n) for n in range(50)), *duplicate_accounts.items()]
        )
    ]
    source = make_source(
        legacy_client=clients,
        target_subscription=[{"id": ""}, {"id": "stored"}, {"id": "too"}],
    )
    assert collect_row_counts(duplicate_merge_plan(spark, source)) == Counter(
        [
            *[("", "p7", 3, True), ("z", "p7", 3, False)],
            *[("p9", "9000000009", 3, False), ("1", "9000000009", 3, False)],
            *[
                ("p10", "stored", 4, False),
                ("0000000010", "stored", 4, False),
                ("too", "stored", 4, True),
            ],
        ]
    )


def test_match_weights_cover_all_pairs_and_increase_with_agreement(spark, town):
    weights_df = duplicate_match_weights(spark, town)
    weights = collect_as_dict(weights_df, "agreeing", "match_weight")
    assert sum(
        collect_as_dict(weights_df, "agreeing", "pairs").values()
    ) == pytest.approx(1800 * 1799 / 2, abs=1e-3)
    assert (
        weights["none"]
        < weights["given_name,family_name"]
        < 0
        < weights["given_name,family_name,address"]
    )
    assert (
        weights["family_name,address,phone"]
        < 0
        < weights["near_name,family_name,address"]
    )


def brute_force_agreement_patterns(accounts: list) -> dict[tuple[str, str], Counter]:
    """Return each account pair's fractional count for each exact agreement pattern."""
    distinct_records = {account[1:]: account for account in accounts}.values()
    frequencies = Counter(
        (field, record[field])
        for record in distinct_records
        for field in CONTACT_FIELDS
    )
    names = list({account.name for account in accounts} - {None})
    near_matches = "FROM unnest($1) AS a (one), unnest($1) AS b (other) WHERE editdist3(one, other) = 1"
    ascii_map = {
        code_point: 33 + i for i, code_point in enumerate(set(map(ord, "".join(names))))
    }
    near_matches = set(
        duckdb.execute(
            near_matches, [[name.translate(ascii_map) for name in names]]
        ).fetchall()
    )
    patterns_by_pair = {}
    for left, right in combinations(
        sorted(accounts, key=lambda account: account.account_number), 2
    ):
        matching_fields = [
            field
            for field in FIELD_BITS
            if left[field] is not None and left[field] == right[field]
        ]
        pattern = sum(map(FIELD_BITS.get, matching_fields)) & BOTH_NAMES
        encoded_names = tuple(
            (account.name or "").translate(ascii_map) for account in (left, right)
        )
        if pattern != BOTH_NAMES and encoded_names in near_matches:
            pattern += NEAR_NAME
        contact_fields = [field for field in matching_fields if field in CONTACT_FIELDS]
        weights = [
            1
            / (1 + ((frequencies[field, left[field]] - 1) / HALF_WEIGHT_FREQUENCY) ** 2)
            for field in contact_fields
        ]
        outcomes = product(
            *(
                [(FIELD_BITS[field], weight), (0, 1 - weight)]
                for field, weight in zip(contact_fields, weights)
            )
        )
        patterns_by_pair[left.account_number, right.account_number] = Counter(
            {
                pattern
                + sum(bit for bit, _ in outcome): prod(
                    fraction for _, fraction in outcome
                )
                for outcome in outcomes
            }
        )
    return patterns_by_pair


def test_pattern_counts_and_likely_pairs_match_brute_force(spark, odd_source):
    clients_df = read_table(spark, odd_source, LEGACY_CLIENT)
    for suffix in "ab":
        copies_df = clients_df.filter("crc32(account_number) % 4 = 0")
        clients_df = clients_df.union(
            copies_df.withColumn(
                "account_number", F.concat("account_number", F.lit(suffix))
            )
        )
    patterns_by_pair = brute_force_agreement_patterns(
        normalize_accounts(clients_df).collect()
    )
    model = DuplicateModel.fit(clients_df)
    expected_counts = [
        sum(fractions[pattern] for fractions in patterns_by_pair.values())
        for pattern in range(2 * NEAR_NAME)
    ]
    assert model.mixture.pairs == pytest.approx(expected_counts, abs=1e-6)

    weights = {
        pair: sum(
            model.mixture.log_odds[pattern] * fraction
            for pattern, fraction in fractions.items()
        )
        for pair, fractions in patterns_by_pair.items()
    }
    for min_weight, min_probability in ((0, 0.5), (-6, 1 / 65)):
        pair_rows = model.likely_pairs(min_probability).collect()
        canonical_accounts = {
            row.account_b: row.account_a for row in pair_rows if row.is_copy
        }
        scores = {
            (
                row.account_a,
                row.account_a if row.is_copy else row.account_b,
            ): row.match_weight
            for row in pair_rows
        }
        actual = {
            pair: scores.get(
                tuple(
                    sorted(canonical_accounts.get(account, account) for account in pair)
                ),
                -99,
            )
            for pair in weights
        }
        expected = {
            pair: weight
            for pair, weight in weights.items()
            if weight >= min_weight and set(patterns_by_pair[pair]) != {0}
        }
        assert {
            pair: weight for pair, weight in actual.items() if weight >= min_weight
        } == pytest.approx(expected)
        assert canonical_accounts and len(pair_rows) == len(
            {row[:2] for row in pair_rows}
        )


def test_match_weight_decays_smoothly_with_value_frequency(spark, make_source):
    group_members = [
        (group_size, n) for group_size in range(18, 24) for n in range(group_size)
    ]
    clients = [
        client(
            ordinal,
            f"{group_size}-{n}",
            client_name=f"{name} {name}",
            email=f"{group_size}@b.example",
            contact_number="",
        )
        for ordinal, (group_size, n) in enumerate(group_members)
        for name in [f"n{group_size}x{max(n, 1)}"]
    ]
    pairs_df = duplicate_match_model(
        spark, make_source(legacy_client=clients), min_probability=0
    ).filter("is_copy")
    weights = [
        weight
        for _, weight in sorted(
            collect_as_dict(pairs_df, "account_a", "match_weight").items()
        )
    ]
    deltas = [
        abs(previous - current) for previous, current in zip(weights, weights[1:])
    ]
    assert len(deltas) == 5 and 0 < max(deltas) < 2 * min(deltas)


def test_shared_contact_links_accounts_only_within_frequency_limit(spark, make_source):
    def make_shared_email_rows(prefix: str, count: int) -> list[tuple[str, str]]:
        return [(f"{prefix}{n:02d}", f"{prefix}@b.example") for n in range(count)] * 2

    rows = make_shared_email_rows(
        "few", MAX_ACCOUNTS_PER_CONTACT
    ) + make_shared_email_rows("many", MAX_ACCOUNTS_PER_CONTACT + 1)
    clients = [
        client(n, account, email=email, contact_number=None)
        for n, (account, email) in enumerate(rows)
    ]
    groups = collect_row_counts(
        linked_account_groups(spark, make_source(legacy_client=clients)),
        "group_id",
        "group_size",
    )
    assert groups.pop(("few00", MAX_ACCOUNTS_PER_CONTACT)) == MAX_ACCOUNTS_PER_CONTACT
    assert groups == Counter(
        (f"many{n:02d}", 1) for n in range(MAX_ACCOUNTS_PER_CONTACT + 1)
    )


def test_finds_all_similar_pairs_with_skewed_address(spark, make_source):
    rng = random.Random(8)
    names = [
        "".join(rng.choices("abñ ", k=rng.randrange(6, 12))) for _ in range(1100)
    ] + ["walk in"] * 300
    clients = [
        client(n, str(n), client_name=name, address="Market")
        for n, name in enumerate([*names, "walkin"])
    ]
    source = make_source(legacy_client=clients)
    with changed_settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(
            similar_subscriber_pairs(spark, source),
            source,
            load_specification("similar_subscriber_pairs"),
        )

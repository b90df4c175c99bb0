"""Tests for login provisioning and initial password hashing."""

from collections import Counter

import pytest

from subferry.operators.passwords import load_bcrypt, with_password_hash
from subferry.plans.access import BROKEN_ACCESS, login_access_repair
from subferry.plans.logins import (
    initial_password_hashes,
    login_contact_sync,
    migrate_then_provision,
    provision_web_users,
)
from subferry.session import changed_settings
from subferry.sources.outputs import SUBSCRIPTION, USER, USER_ROLE, USER_SUBSCRIPTION
from subferry.sources.target import Target
from tests.support import NO_BROADCAST_CONF, collect_as_dict, collect_row_counts


@pytest.mark.parametrize("job", [provision_web_users, migrate_then_provision])
def test_provisioning_is_idempotent_and_preserves_ids(spark, odd_source, target, job):
    created_count = job(spark, odd_source, target).count()
    target_store = Target(spark, target, odd_source)
    first_release = target_store.latest()
    assert (
        first_release.read(USER_SUBSCRIPTION).count()
        == first_release.read(USER_ROLE).count()
        == created_count
        > 0
    )
    assert collect_row_counts(
        Target(spark, baseline=odd_source).read(USER)
    ) <= collect_row_counts(first_release.read(USER))

    assert job(spark, odd_source, target).isEmpty()
    for table in (SUBSCRIPTION, USER, USER_SUBSCRIPTION, USER_ROLE):
        assert collect_row_counts(target_store.read(table)) == collect_row_counts(
            first_release.read(table)
        )


def test_contact_sync_is_idempotent(spark, odd_source, target):
    first_run_df, second_run_df = (
        login_contact_sync(spark, odd_source, target) for _ in range(2)
    )
    assert (
        not first_run_df.filter("updated").isEmpty()
        and second_run_df.filter("updated").isEmpty()
    )
    before_df, after_df = (
        Target(spark, path, odd_source).read(USER).drop("email", "phone")
        for path in (None, target)
    )
    assert collect_row_counts(after_df) == collect_row_counts(before_df)


def test_bcrypt_matches_known_test_vector():
    expected_hash = b"$2a$05$CCCCCCCCCCCCCCCCCCCCC.E5YPO9kmyuRGyh0XouQYb4YMJKvyOeW"
    assert load_bcrypt()(b"U*U", expected_hash[:29]) == expected_hash


def test_bcrypt_rejects_password_with_nul_byte():
    with pytest.raises(ValueError, match="NUL"):
        load_bcrypt()(b"12\x0034", b"$2a$05$CCCCCCCCCCCCCCCCCCCCC.")


def test_access_repair_is_idempotent_and_quarantines_orphaned_rows(
    spark, make_source, target
):
    users = [
        (1, "A", True),
        (2, "B", False),
        (3, "staff", True),
        (4, "C", True),
        (5, "gone", None),
    ]
    user_subscriptions = [
        (3, "A"),
        (3, "B"),
        (3, "gone"),
        (4, "C"),
        (9, "A"),
        (9, "gone"),
    ]
    source = make_source(
        target_subscription=[{"id": account} for account in "ABC"],
        target_user=[dict(zip(("id", "username", "verified"), user)) for user in users],
        live_user_subscription=[
            dict(zip(USER_SUBSCRIPTION.columns, row)) for row in user_subscriptions
        ],
        live_user_role=[
            dict(zip(USER_ROLE.columns, role)) for role in [(1, 10), (4, 3), (9, 1)]
        ],
    )
    final_logins = [
        (1, "A", 1, "3,10"),
        (2, "B", 0, None),
        (3, "staff", 2, None),
        (4, "C", 1, "3"),
        (5, "gone", 0, None),
    ]
    for changes in ({1: (True, True, 0), 3: (False, False, 1)}, {}):
        expected = (
            (*login[:2], *changes.get(login[0], (False, False, 0)), *login[2:])
            for login in final_logins
        )
        assert collect_row_counts(
            login_access_repair(spark, source, target)
        ) == Counter(expected)
    assert collect_row_counts(
        Target(spark, target).read(BROKEN_ACCESS).drop("release")
    ) == Counter(
        [
            (3, "gone", None, "no_subscription"),
            (9, "A", None, "no_login"),
            (9, "gone", None, "no_login,no_subscription"),
            (9, None, 1, "no_login"),
        ]
    )


def test_new_login_with_reused_id_does_not_inherit_orphaned_roles(
    spark, make_source, target
):
    orphaned_roles = [{"user_id": 1, "role_id": 1}]
    source = make_source(
        target_subscription=[{"id": "A"}],
        target_detail=[{"id": "A"}],
        live_user_role=orphaned_roles,
    )
    provision_web_users(spark, source, target)
    assert collect_row_counts(login_access_repair(spark, source, target)) == Counter(
        [(1, "A", False, False, 0, 1, "3")]
    )


def test_new_logins_get_uniquely_salted_username_hashes(spark, make_source):
    usernames = ["", " 7", "0000000007", "ñ" * 50, "x" * 71 + "📶"]
    details = [{"id": username} for username in [*usernames, "known"]]
    source = make_source(
        target_detail=details, target_user=[{"id": 1, "username": "known"}]
    )
    result_df = initial_password_hashes(spark, source)
    hashes = collect_as_dict(result_df, "username", "password_hash")
    assert hashes.keys() == set(usernames)
    assert hashes == collect_as_dict(result_df, "username", "password_hash")
    assert len({password_hash[:29] for password_hash in hashes.values()}) == len(
        usernames
    )
    for username, password_hash in hashes.items():
        assert password_hash.startswith("$2a$06$") and len(password_hash) == 60
        assert (
            load_bcrypt()(username.encode(), password_hash.encode())
            == password_hash.encode()
        )


def test_hashing_rounds_partition_count_up_to_multiple_of_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    users_df = spark.range(200).selectExpr("string(id) AS username")
    with changed_settings(spark, {"spark.sql.shuffle.partitions": str(num_cores + 1)}):
        hashed_df = with_password_hash(users_df, "username", "hash", cost=4)
        assert hashed_df.rdd.getNumPartitions() == 2 * num_cores
        hashes = {
            name.encode(): value.encode()
            for name, value in collect_as_dict(hashed_df, "username", "hash").items()
        }
    assert len({value[:29] for value in hashes.values()}) == 200
    assert all(load_bcrypt()(name, value) == value for name, value in hashes.items())


def test_hashing_preserves_parallelism_after_shuffle_join(spark, make_source):
    num_cores = spark.sparkContext.defaultParallelism
    usernames = [*map(str, range(40 * num_cores)), "", "twice", "twice"]
    source = make_source(
        target_detail=[{"id": username} for username in (*usernames, "known")],
        target_user=[{"id": 1, "username": "known"}, {"id": 2, "username": None}],
    )
    with changed_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": str(2 * num_cores)}
    ):
        result_df = initial_password_hashes(spark, source, cost=4)
    assert collect_row_counts(result_df, "username") == Counter(
        (username,) for username in usernames
    )
    assert len(collect_row_counts(result_df, "password_hash")) == len(usernames)
    assert len(result_df.inputFiles()) == 2 * num_cores


def test_provisions_logins_with_initial_passwords(spark, make_source, target):
    logins_df = provision_web_users(
        spark, make_source(target_detail=[{"id": "7"}]), target, initial_passwords=True
    )
    assert collect_as_dict(logins_df, "user_id", "needs_credential") == {1: False}
    password_hash = Target(spark, target).read(USER).first().password.encode()
    assert load_bcrypt()(b"7", password_hash) == password_hash

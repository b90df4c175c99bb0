"""Tests for live database reads and writes, using a SQLite file as the test database."""

from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from subferry.plans.catalog import import_groupings
from subferry.plans.go_live import publish_to_database
from subferry.plans.live_repairs import prepare_repairs, publish_repairs
from subferry.plans.live_wide import WIDE_MODEL_NAMES, migrate_wide_database
from subferry.plans.logins import provision_web_users
from subferry.plans.migration import migrate_subscribers
from subferry.plans.wide import migrate_wide
from subferry.session import changed_settings
from subferry.sources import database as database_module
from subferry.sources.database import Database, create_tables
from subferry.sources.inputs import LEGACY_TABLES, SNAPSHOT_TABLES
from subferry.sources.live import LIVE_TABLES, snapshot_database
from subferry.sources.tables import read_table
from subferry.sources.target import published_table
from tests.odd_tables import build_edge_case_tables
from tests.support import (
    NON_DEFAULT_SESSION_CONF,
    collect_as_dict,
    client,
    collect_row_counts,
    count_rows_read,
    write_source,
    write_table,
)

NUM_ACCOUNTS = 2500
LOOKUP_VALUES = {"profile": "Home", "server_location": "EAST", "group_name": "Route"}
LOOKUP_TABLES = {
    "legacy_server": [{"ord": 1}, {"ord": 2}, {"ord": 3, "location": "EAST"}],
    "legacy_group": [{"ord": 1, "name": "Route"}],
    "legacy_netplan": [
        {"ord": 1, "name": "Home", "speed": "10Mbps", "price": "5", "tx": "", "rx": ""}
    ],
}


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> str:
    clients = [
        client(i, str(i), note='it\'s 100% "odd"?', **LOOKUP_VALUES)
        for i in range(NUM_ACCOUNTS)
    ]
    source = write_source(
        tmp_path_factory.mktemp("source"), legacy_client=clients, **LOOKUP_TABLES
    )
    target = str(tmp_path_factory.mktemp("finished"))
    for job in (
        migrate_subscribers,
        import_groupings,
        provision_web_users,
        migrate_wide,
    ):
        job(spark, source, target)
    return target


@pytest.fixture
def database(tmp_path) -> Database:
    database = Database(
        "sqlite3", f"{tmp_path}/live.db", {"timeout": 60}, connections=2
    )
    create_tables(database, list(LIVE_TABLES.values()))
    return database


def execute(database: Database, statement: str) -> list[tuple]:
    with database.connect() as connection, connection:
        return connection.execute(statement).fetchall()


def read_live_tables(database: Database) -> dict[str, Counter]:
    return {
        table.name: Counter(execute(database, f'SELECT * FROM "{table.name}"'))
        for table in LIVE_TABLES
    }


def test_publish_writes_all_rows_and_is_idempotent(spark, finished, database):
    written_counts = collect_as_dict(
        publish_to_database(spark, finished, database), "table_name", "written"
    )
    first_run_tables = read_live_tables(database)
    assert written_counts == {
        name: rows.total() for name, rows in first_run_tables.items() if rows
    }
    assert [
        written_counts[name] for name in ("server", "plan", "subscription", "user_role")
    ] == [3, 1, NUM_ACCOUNTS, NUM_ACCOUNTS]
    assert execute(
        database, "SELECT DISTINCT note, reg_date FROM wide_subscription"
    ) == [('it\'s 100% "odd"?', "2020-01-05T00:00:00+00:00")]
    assert not execute(database, "PRAGMA foreign_key_check")

    rerun_df = publish_to_database(spark, finished, database)
    assert collect_row_counts(rerun_df) == Counter(
        (name, count, 0) for name, count in written_counts.items()
    )
    assert read_live_tables(database) == first_run_tables


def test_publish_preserves_existing_rows_except_wide_rows_and_orphaned_details(
    spark, finished, database
):
    execute(database, "INSERT INTO subscription (id, name) VALUES ('1', 'Opened live')")
    execute(
        database,
        "INSERT INTO subscriber_detail (id, email) VALUES ('1', 'live'), ('2', 'leftover')",
    )
    execute(
        database,
        "INSERT INTO wide_subscription (id, name, cpnum_2) VALUES ('1', 'Stale', '555')",
    )
    publish_to_database(spark, finished, database)
    assert execute(database, "SELECT name FROM subscription WHERE id = '1'") == [
        ("Opened live",)
    ]
    assert not execute(database, "SELECT * FROM subscription_profile WHERE id = '1'")
    details = execute(
        database,
        "SELECT email FROM subscriber_detail WHERE id IN ('1', '2') ORDER BY id",
    )
    assert details == [("live",), ("a@b.example",)]
    assert execute(
        database, "SELECT name, cpnum_2 FROM wide_subscription WHERE id = '1'"
    ) == [("Ana Cruz", "555")]


@pytest.mark.parametrize("has_the_plan", [False, True])
def test_lookups_and_logins_match_by_name_despite_id_collisions(
    spark, finished, database, has_the_plan
):
    for plan_table, existing_id in (("plan", 1), ("wide_plan", 2)):
        rows = [
            (existing_id, "Business", 50, "Mbps", 999900),
            *[(9, "Home", 10, "Mbps", 500)] * has_the_plan,
        ]
        execute(
            database,
            f"INSERT INTO {plan_table} (id, name, speed, unit, price) VALUES {', '.join(map(str, rows))}",
        )
    execute(
        database,
        "INSERT INTO server (location, host) VALUES ('EAST', 'live'), (NULL, NULL)",
    )
    execute(
        database,
        "INSERT INTO wide_server (id, location) VALUES (2, 'EAST'), (4, 'WEST')",
    )
    execute(database, "INSERT INTO grouping VALUES ('Route')")
    execute(database, "INSERT INTO user (id, username) VALUES (1, 'staff'), (2, '7')")
    publish_to_database(spark, finished, database)
    first_run_tables = read_live_tables(database)

    plan_query = "SELECT listed.name, price, count(*) FROM {0}subscription JOIN {0}plan AS listed ON listed.id = plan_id"
    assert [
        execute(database, plan_query.format(prefix)) for prefix in ("", "wide_")
    ] == [[("Home", 500, NUM_ACCOUNTS)]] * 2
    assert execute(database, "SELECT DISTINCT server_id FROM wide_subscription") == [
        (2,)
    ]
    assert execute(database, "SELECT location, host FROM server ORDER BY 1") == [
        *[(None, None)] * 3,
        ("EAST", "live"),
    ]
    assert [
        first_run_tables[name].total()
        for name in ("plan", "grouping", "wide_server", "user")
    ] == [2, 1, 5, NUM_ACCOUNTS + 1]
    join_clause = "user JOIN user_subscription ON id = user_id AND username = subscription_id JOIN user_role USING (user_id)"
    assert execute(database, f"SELECT count(*), min(id) > 2 FROM {join_clause}") == [
        (NUM_ACCOUNTS - 1, True)
    ]

    assert set(
        collect_as_dict(
            publish_to_database(spark, finished, database), "table_name", "written"
        ).values()
    ) == {0}
    assert read_live_tables(database) == first_run_tables


def test_rerun_from_new_snapshot_does_not_duplicate_named_rows(
    spark, database, tmp_path_factory
):
    for _ in range(2):
        source = tmp_path_factory.mktemp("source")
        target = str(tmp_path_factory.mktemp("target"))
        for table in LEGACY_TABLES:
            write_table(table.path_in(source), table, LOOKUP_TABLES.get(table.name, []))
        snapshot_database(spark, database, str(source))
        assert import_groupings(spark, str(source), target).count() == 1
        migrate_wide(spark, str(source), target)
        input_counts = collect_as_dict(
            publish_to_database(spark, target, database), "table_name", "offered"
        )
    assert {name for name, count in input_counts.items() if count} == {"wide_server"}
    locations = Counter(execute(database, "SELECT location FROM wide_server"))
    assert locations == Counter({(None,): 4, ("UNKNOWN",): 1, ("EAST",): 1})


def test_wide_migration_uses_existing_database_tables(
    spark, make_source, tmp_path, target
):
    database = Database(
        "sqlite3",
        f"{tmp_path}/wide.db",
        {"timeout": 60},
        connections=2,
        names=WIDE_MODEL_NAMES,
    )
    create_tables(
        database,
        [table for table in LIVE_TABLES.values() if table.name in WIDE_MODEL_NAMES],
    )
    execute(database, "INSERT INTO grouping VALUES (1, 'Not the default')")
    server_values = "(6, 'EAST', 'b', ''), (5, 'EAST', 'a', '')"
    subscription_values = "('A', '5', 1, 1), ('C', '', 2, 3)"
    execute(
        database,
        f"INSERT INTO server (id, location, host_addr, user) VALUES {server_values}",
    )
    execute(
        database,
        f"INSERT INTO subscription (id, cpnum_2, plan_id, grouping_id) VALUES {subscription_values}",
    )
    clients = [
        client(1, "A", **LOOKUP_VALUES),
        client(2, "B", date_entry="soon"),
        client(3, None),
    ]
    source = make_source(legacy_client=clients, **LOOKUP_TABLES)
    run_time = datetime(2030, 1, 1)
    for lookup_row_count in (10, 12):
        assert collect_row_counts(
            migrate_wide_database(spark, source, database, run_time=run_time)
        ) == Counter(
            [
                (
                    "A",
                    "Ana Cruz",
                    8,
                    datetime(2020, 1, 5),
                    "5",
                    "Home",
                    500,
                    "EAST",
                    "a",
                    "Route",
                    lookup_row_count,
                ),
                (
                    "B",
                    "Ana Cruz",
                    8,
                    run_time,
                    None,
                    "UNKNOWN",
                    0,
                    "UNKNOWN",
                    "UNKNOWN",
                    "UNKNOWN",
                    lookup_row_count,
                ),
                ("C", None, None, None, "", *[None] * 5, lookup_row_count),
            ]
        )
    assert execute(database, "SELECT id, name FROM plan ORDER BY id") == [
        (1, "UNKNOWN"),
        (3, "Home"),
    ]
    assert execute(
        database,
        "SELECT id FROM grouping WHERE name IN ('UNKNOWN', 'Route') ORDER BY name",
    ) == [(5,), (4,)]

    reg_dates = collect_as_dict(
        migrate_wide_database(spark, source, database, target), "id", "reg_date"
    )
    assert abs(reg_dates["B"].astimezone(UTC) - datetime.now(UTC)).days == 0
    quarantined_df = published_table(spark, target, "wide_client_rejects")
    assert collect_as_dict(quarantined_df, "ord", "reasons") == {
        3: "null_account_number"
    }


def test_wide_migration_rerun_limits_account_scans(
    spark, make_source, database, tmp_path
):
    account_count = 4 * NUM_ACCOUNTS
    source = make_source(
        legacy_client=[
            client(i, str(i), **LOOKUP_VALUES) for i in range(account_count)
        ],
        **LOOKUP_TABLES,
    )
    subscription_values = ", ".join(f"('{i}')" for i in range(account_count))
    execute(
        database, f"INSERT INTO wide_subscription (id) VALUES {subscription_values}"
    )
    with changed_settings(spark, NON_DEFAULT_SESSION_CONF):
        assert (
            count_rows_read(
                spark, tmp_path, lambda: migrate_wide_database(spark, source, database)
            )
            < 14 * account_count
        )


def test_wide_load_summary_counts_null_and_duplicate_keys(
    spark, make_source, empty_source, database, target
):
    def migrate_and_get_summary(source: str) -> dict[str, tuple]:
        migrate_wide_database(spark, source, database, target)
        count_columns = (
            "rows_read",
            "rejected",
            "inserted",
            "updated",
            "skipped_existing",
            "skipped_repeat",
            "rows_after",
        )
        rows = collect_row_counts(
            published_table(spark, target, "wide_load_summary"),
            "target",
            *count_columns,
        )
        return {row[0]: row[1:] for row in rows}

    assert (
        list(migrate_and_get_summary(empty_source).values()).count(
            (0, 0, 0, 0, 0, 0, 1)
        )
        == 3
    )
    execute(
        database,
        "INSERT INTO wide_grouping VALUES (NULL, 'Route'), (7, 'Route'), (8, NULL)",
    )
    execute(
        database,
        "INSERT INTO wide_subscription (id, server_id) VALUES ('A', NULL), ('C', 40), (NULL, NULL)",
    )
    clients = [
        client(i, account) for i, account in enumerate(["A", "A", "B", "B", "", None])
    ]
    groups = [
        {"ord": i, "name": name}
        for i, name in enumerate(["Route", "New", "New", None, ""])
    ]
    assert migrate_and_get_summary(
        make_source(
            **LOOKUP_TABLES | {"legacy_client": clients, "legacy_group": groups}
        )
    ) == {
        "wide_plan": (1, 0, 1, 0, 0, 0, 2),
        "wide_grouping": (5, 0, 3, 0, 1, 1, 7),
        "wide_server": (3, 0, 3, 0, 0, 0, 4),
        "wide_subscription": (6, 1, 2, 1, 1, 1, 5),
    }
    assert execute(database, "SELECT id FROM wide_server ORDER BY id") == [
        (1,),
        (41,),
        (42,),
        (43,),
    ]
    assert execute(database, "SELECT id FROM wide_grouping WHERE name = 'New'") == [
        (10,)
    ]


def test_repairs_update_live_rows_without_overwriting_concurrent_edits(
    spark, make_source, database, target
):
    execute(database, "ALTER TABLE subscriber_detail RENAME TO detail")
    database = replace(database, names={"subscriber_detail": "detail"})
    subscriptions_without_plan = "('A', 0, NULL), ('B', 0, 'Kept'), ('C', 0, 'X')"
    execute(
        database,
        f"INSERT INTO subscription (id, plan_id, name) VALUES {subscriptions_without_plan}",
    )
    execute(
        database, "INSERT INTO detail (id, email, mobile) VALUES ('A', 'N/A', NULL)"
    )
    execute(
        database,
        "INSERT INTO user (id, username, phone) VALUES (4, 'A', '09171234567')",
    )
    clients = [client(i, account, profile="Home") for i, account in enumerate("ABC")]
    source = make_source(legacy_client=clients, **LOOKUP_TABLES)
    assert prepare_repairs(spark, source, target, database).count() == 7

    execute(database, "INSERT INTO plan (id, name) VALUES (1, 'Opened meanwhile')")
    execute(database, "UPDATE subscription SET plan_id = 1 WHERE id = 'B'")
    execute(database, "DELETE FROM subscription WHERE id = 'C'")
    execute(database, "UPDATE detail SET email = NULL")
    for _ in range(2):
        assert collect_row_counts(
            publish_repairs(spark, source, target, database)
        ) == Counter(
            [
                ("subscription", "A", "name", None, "Ana Cruz", "Ana Cruz", "applied"),
                ("subscription", "A", "plan_id", "0", "2", "2", "applied"),
                ("subscription", "B", "plan_id", "0", "2", "1", "conflict"),
                ("subscription", "C", "plan_id", "0", "2", None, "gone"),
                ("detail", "A", "email", "N/A", "a@b.example", None, "conflict"),
                (
                    "detail",
                    "A",
                    "mobile",
                    None,
                    "09171234567",
                    "09171234567",
                    "applied",
                ),
                ("user", "4", "email", None, "a@b.example", "a@b.example", "applied"),
            ]
        )
        assert execute(database, "SELECT id, name FROM plan") == [
            (1, "Opened meanwhile"),
            (2, "Home"),
        ]
        subscriptions = execute(database, "SELECT id, plan_id, name FROM subscription")
        assert subscriptions == [("A", 2, "Ana Cruz"), ("B", 1, "Kept")]


def test_prepare_repairs_rejects_existing_migration_target(
    spark, empty_source, finished, database
):
    with pytest.raises(ValueError, match="folder of its own"):
        prepare_repairs(spark, empty_source, finished, database)


def test_failed_publish_leaves_no_partial_subscriptions_and_retry_completes(
    spark, finished, database
):
    failure_trigger = "BEFORE INSERT ON subscription_installation WHEN new.id = '999' BEGIN SELECT raise(ABORT, 'outage'); END"
    execute(database, f"CREATE TRIGGER outage {failure_trigger}")
    with pytest.raises(Exception, match="outage"):
        publish_to_database(spark, finished, database)
    count_query = "SELECT (SELECT count(*) FROM subscription), (SELECT count(*) FROM subscription_installation)"
    ((parent_count, child_count),) = execute(database, count_query)
    assert 0 < parent_count == child_count < NUM_ACCOUNTS

    execute(database, "DROP TRIGGER outage")
    publish_to_database(spark, finished, database)
    assert execute(database, count_query) == [(NUM_ACCOUNTS, NUM_ACCOUNTS)]


def test_snapshot_matches_database(spark, odd_source, database, tmp_path, monkeypatch):
    monkeypatch.setattr(database_module, "ROWS_PER_QUERY", 7)
    tables = build_edge_case_tables()
    with database.connect() as connection, connection:
        for code in tables["target_code"]:
            connection.execute(
                f"INSERT INTO {code['list_name']} VALUES (:id, :name)", code
            )
        for table in LIVE_TABLES:
            for row in tables.get(
                table.baseline.name if table.baseline else f"live_{table.name}", ()
            ):
                values = [
                    value.isoformat() if isinstance(value, datetime) else value
                    for value in row.values()
                ]
                placeholders = ", ".join("?" * len(row))
                connection.execute(
                    f"INSERT INTO {table.name} ({', '.join(row)}) VALUES ({placeholders})",
                    values,
                )
    with changed_settings(spark, NON_DEFAULT_SESSION_CONF):
        snapshot_database(spark, database, f"{tmp_path}/landing")
    for table in SNAPSHOT_TABLES:
        assert collect_row_counts(
            read_table(spark, f"{tmp_path}/landing", table)
        ) == collect_row_counts(read_table(spark, odd_source, table))


def test_database_repr_omits_credentials():
    # This is a dummy password used only for the test.
    assert "made-up" not in repr(
        Database("psycopg2", "password=made-up", {"password": "made-up"})
    )

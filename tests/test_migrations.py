"""Tests for migration outputs, including reruns, partial loads and failure recovery."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from subferry.plans import lookups, resume
from subferry.plans.catalog import import_groupings
from subferry.plans.clients import build_client_load, log_rows
from subferry.plans.migration import migrate_subscribers
from subferry.plans.repairs import (
    default_plan_repair,
    detail_contact_backfill,
    subscription_catch_up,
)
from subferry.plans.waves import migrate_selected_servers
from subferry.plans.wide import migrate_wide, wide_upsert_changes
from subferry.reports.cutover import migration_reconciliation
from subferry.reports.subscriptions import subscription_overview
from subferry.sources import outputs
from subferry.sources.inputs import LEGACY_CLIENT, TARGET_CODE
from subferry.sources.tables import read_table
from subferry.sources.target import Release, Target
from subferry.specs import load_specification
from tests.support import (
    SOURCE_TABLES,
    collect_as_dict,
    assert_matches_sql,
    client,
    get_query_plan,
    collect_row_counts,
    write_table,
)

CLIENT_TABLES = (
    outputs.DETAIL,
    outputs.PROFILE,
    outputs.INSTALLATION,
    outputs.IMPORT_LOG,
    outputs.CLIENT_REJECTS,
)


@pytest.fixture(scope="module")
def migrated(spark, odd_source, tmp_path_factory) -> Release:
    target_dir = str(tmp_path_factory.mktemp("migrated"))
    migrate_subscribers(spark, odd_source, target_dir)
    return Target(spark, target_dir, odd_source).latest()


def test_summary_log_and_reject_tables_match_specifications(migrated, odd_source):
    summary_df = migrated.read(outputs.LOAD_SUMMARY).drop(
        "filtered", "updated", "run_time"
    )
    assert_matches_sql(summary_df, odd_source, load_specification("migration_summary"))
    for table in (outputs.IMPORT_LOG, outputs.CLIENT_REJECTS, outputs.PLAN_REJECTS):
        assert_matches_sql(
            migrated.read(table), odd_source, load_specification(table.name)
        )


def test_passwords_are_stored_only_in_server_and_profile_tables(migrated):
    files = Path(migrated.target.folder).glob("tables/*/*/*.parquet")
    tables_with_passwords = {
        file.parts[-3]
        for file in files
        if "made-up-secret" in str(pq.read_table(file).to_pylist())
    }
    assert tables_with_passwords == {outputs.SERVER.name, outputs.PROFILE.name}


def test_rerun_adds_only_servers_with_null_location(spark, migrated, odd_source):
    assert migrate_subscribers(spark, odd_source, migrated.target.folder).isEmpty()
    rerun_release = migrated.target.latest()
    for table in (outputs.PLAN, outputs.SUBSCRIPTION, *CLIENT_TABLES):
        assert collect_row_counts(rerun_release.read(table)) == collect_row_counts(
            migrated.read(table)
        )
    added_locations = collect_row_counts(
        rerun_release.read(outputs.SERVER), "location"
    ) - collect_row_counts(migrated.read(outputs.SERVER), "location")
    assert set(added_locations) == {(None,)}


def test_reconciliation_finds_no_missing_accounts(spark, migrated, odd_source):
    state_counts = collect_row_counts(
        migration_reconciliation(spark, odd_source, migrated.target.folder), "state"
    )
    assert state_counts[("equal",)] and not state_counts[("missing",)]


def test_missing_lookup_table_fails_without_publishing(spark, tmp_path, target):
    for table in set(SOURCE_TABLES) - {TARGET_CODE}:
        write_table(table.path_in(tmp_path), table, [])
    with pytest.raises(AnalysisException, match=TARGET_CODE.name):
        migrate_subscribers(spark, str(tmp_path), target)
    assert Target(spark, target).latest_number() == 0


@pytest.mark.parametrize(
    ("servers", "outcomes"),
    [
        (
            ["EAST"],
            ["filtered", "filtered", "rejected", "inserted", "repeat", "existing"],
        ),
        ([], ["inserted", "repeat", "rejected", "repeat", "repeat", "existing"]),
    ],
)
def test_server_allowlist_is_applied_before_other_rules(
    spark, make_source, target, servers, outcomes
):
    clients = [
        client(0, "A"),
        client(1, "A", server_location="east"),
        client(2, "A", server_location="EAST", email=None),
        client(3, "A", server_location="EAST"),
        client(4, "A", server_location="EAST"),
        client(5, "B", server_location="EAST"),
    ]
    source = make_source(legacy_client=clients, target_subscription=[{"id": "B"}])
    result_df = migrate_selected_servers(spark, source, target, servers)
    assert collect_as_dict(result_df, "ord", "outcome") == dict(enumerate(outcomes))
    expected_log_rows = [
        (ordinal,)
        for ordinal, outcome in enumerate(outcomes)
        if outcome not in ("filtered", "rejected")
    ]
    assert collect_row_counts(
        Target(spark, target).read(outputs.IMPORT_LOG), "ord"
    ) == Counter(expected_log_rows)


def test_server_allowlist_rejects_bare_string(spark, odd_source):
    clients_df = read_table(spark, odd_source, LEGACY_CLIENT)
    with pytest.raises(TypeError):
        build_client_load(clients_df, clients_df, servers="EAST")


def test_log_scan_uses_column_pruning_and_predicate_pushdown(spark, odd_source):
    plan = get_query_plan(log_rows(read_table(spark, odd_source, LEGACY_CLIENT)))
    assert "IsNotNull(account_number)" in plan
    assert "note" not in plan and "password" not in plan and "Exchange" not in plan


def test_load_resumes_after_crash_without_reprocessing_or_duplicates(
    spark, migrated, odd_source, target, monkeypatch
):
    loaded_releases = []
    original_add_clients = resume.add_clients

    def crash_once(draft, *args, **kwargs):
        original_add_clients(draft, *args, **kwargs)
        loaded_releases.append(draft.number)
        if loaded_releases == [1, 2]:
            raise OSError("machine lost")

    monkeypatch.setattr(resume, "add_clients", crash_once)
    with pytest.raises(OSError, match="machine lost"):
        resume.migrate_in_batches(spark, odd_source, target, batches=2)
    resume.migrate_in_batches(spark, odd_source, target, batches=7)
    assert loaded_releases == [1, 2, 2]
    for table in CLIENT_TABLES:
        assert collect_row_counts(
            Target(spark, target).read(table)
        ) == collect_row_counts(migrated.read(table))


def test_join_fallback_for_large_code_table_matches_specifications(
    spark, odd_source, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_INLINE_CODES", 3)
    for job in (migrate_subscribers, subscription_overview):
        assert_matches_sql(
            job(spark, odd_source), odd_source, load_specification(job.__name__)
        )


def test_grouping_rerun_adds_only_rows_with_null_name(spark, make_source, target):
    source = make_source(
        legacy_group=[{"ord": 1, "name": "a"}, {"ord": 2, "name": "a"}, {"ord": 3}]
    )
    import_groupings(spark, source, target)
    assert collect_row_counts(import_groupings(spark, source, target)) == Counter(
        [(1, "a"), (3, None), (3, None)]
    )


def test_wide_upsert_preserves_secondary_phone_and_is_idempotent(
    spark, make_source, target
):
    source = make_source(
        legacy_client=[
            client(1, "A", client_name="First"),
            # Dummy password for testing.
            client(
                2,
                "A",
                client_name="Last",
                date_entry="soon",
                group_name="g",
                password="made-up-secret",
            ),
            client(3, "A", client_name="Rejected", date_entry=None),
            client(4, "B", client_name=None),
        ],
        legacy_group=[{"ord": 1, "name": "UNKNOWN"}, {"ord": 2, "name": "g"}],
        wide_subscription=[
            {"id": "A", "name": "Stale", "cpnum_2": "555"},
            {"id": "C", "name": "Untouched"},
        ],
    )
    run_time = datetime(2030, 6, 1)
    first_run_df = migrate_wide(spark, source, target, run_time)
    assert collect_row_counts(
        first_run_df, "id", "name", "cpnum_2", "reg_date", "grouping_id"
    ) == Counter(
        [
            ("A", "Last", "555", run_time, 3),
            ("B", None, None, datetime(2020, 1, 5), 1),
            ("C", "Untouched", *[None] * 3),
        ]
    )
    release = Target(spark, target).latest()
    assert (
        collect_as_dict(release.read(outputs.WIDE_SUBSCRIPTION), "id", "password")["A"]
        == "made-up-secret"
    )
    summary = collect_row_counts(
        release.read(outputs.WIDE_LOAD_SUMMARY),
        "target",
        "rows_read",
        "rejected",
        "inserted",
        "updated",
    )
    assert ("wide_subscription", 4, 1, 1, 1) in summary

    assert collect_row_counts(
        migrate_wide(spark, source, target, run_time)
    ) == collect_row_counts(first_run_df)
    assert collect_row_counts(
        Target(spark, target).read(outputs.WIDE_GROUPING)
    ) == Counter([(1, "UNKNOWN", 1), (3, "g", 1)])
    actions = collect_as_dict(
        wide_upsert_changes(spark, source, target), "id", "action"
    )
    assert actions == {"A": "same", "B": "same", "C": "untouched"}


def test_plan_repair_updates_only_plan_ids(spark, odd_source, target):
    repaired_plan_ids = collect_as_dict(
        default_plan_repair(spark, odd_source, target), "id", "plan_id"
    )
    before_df, after_df = (
        Target(spark, target_dir, odd_source).read(outputs.SUBSCRIPTION)
        for target_dir in (None, target)
    )
    assert collect_row_counts(after_df.drop("plan_id")) == collect_row_counts(
        before_df.drop("plan_id")
    )
    assert (
        collect_as_dict(after_df, "id", "plan_id")
        == collect_as_dict(before_df, "id", "plan_id") | repaired_plan_ids
    )


def test_contact_backfill_is_idempotent(spark, odd_source, target):
    first_run_df, second_run_df = (
        detail_contact_backfill(spark, odd_source, target) for _ in range(2)
    )
    assert not first_run_df.filter("email_filled").isEmpty()
    assert second_run_df.filter("email_filled OR mobile_filled").isEmpty()
    assert collect_row_counts(
        second_run_df, "id", "email", "mobile"
    ) == collect_row_counts(first_run_df, "id", "email", "mobile")
    before_df, after_df = (
        Target(spark, target_dir, odd_source).read(outputs.DETAIL)
        for target_dir in (None, target)
    )
    assert collect_row_counts(after_df.drop("email", "mobile")) == collect_row_counts(
        before_df.drop("email", "mobile")
    )


def test_catch_up_applies_legacy_updates_and_preserves_target_edits(
    spark, make_source, target
):
    source = make_source(
        legacy_client=[
            client(1, "A", client_name="Old", server_location="EAST"),
            client(2, "A", client_name="New", server_location="WEST"),
            client(3, "A", client_name=" "),
        ],
        target_subscription=[
            {"id": "A", "name": "Old", "server_name": "NORTH", "note": "kept"}
        ],
    )
    assert collect_as_dict(
        subscription_catch_up(spark, source, target), "field", "outcome"
    ) == {
        "name": "updated",
        "server_name": "conflict",
    }
    assert collect_as_dict(
        subscription_catch_up(spark, source, target), "field", "outcome"
    ) == {"server_name": "conflict"}
    stored_df = Target(spark, target).read(outputs.SUBSCRIPTION)
    assert collect_row_counts(stored_df, "name", "server_name", "note") == Counter(
        [("New", "NORTH", "kept")]
    )

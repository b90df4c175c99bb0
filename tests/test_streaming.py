"""Tests for streaming jobs across micro-batch boundaries, restarts and replays."""

from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from subferry.operators.loads import (
    MAX_FILTER_VALUES,
    prune_by_batch_keys,
    semi_join_batch,
)
from subferry.plans.logins import provisioned_logins
from subferry.plans.wide_catalog import seeded_server_load
from subferry.session import changed_settings
from subferry.sources import outputs
from subferry.sources.inputs import LEGACY_CLIENT, LEGACY_PRINT, TARGET_DETAIL
from subferry.sources.tables import MissingColumnsError
from subferry.sources.target import Draft, Target
from subferry.streaming.contact_events import CONTACT_EVENTS, audit_arriving_contacts
from subferry.streaming.daily_billing import DAILY_BILLING, total_arriving_documents
from subferry.streaming.feed import FileStreamSource
from subferry.streaming.loads import (
    insert_arriving_clients,
    provision_arriving_details,
    upsert_arriving_clients,
)
from subferry.streaming.monitor import (
    LOAD_WINDOWS,
    STATE_PARTITIONS,
    monitor_arriving_clients,
)
from subferry.streaming.unpaid_bills import track_arriving_bills, unpaid_bills
from tests.support import (
    NON_DEFAULT_SESSION_CONF,
    collect_as_dict,
    client,
    day,
    print_log_row,
    collect_row_counts,
    count_rows_read,
    write_table,
)


@pytest.fixture
def feed(tmp_path) -> FileStreamSource:
    (tmp_path / "feed").mkdir()
    return FileStreamSource(f"{tmp_path}/feed")


@pytest.fixture
def tables(spark, make_source, target) -> Target:
    source = make_source(
        target_subscription=[{"id": "known"}],
        target_user=[{"id": 40, "username": "known"}],
        wide_subscription=[
            {
                "id": "known",
                "name": "Stale",
                "cpnum_2": "555",
                "plan_id": 7,
                "server_id": 8,
            }
        ],
    )
    return Target(spark, target, source)


@pytest.fixture
def deliver(feed, tables):
    """Return a helper that adds a file to the feed, runs a job to completion and returns the latest release."""

    def run_batch(job, table, rows):
        feed_dir = Path(feed.folder)
        write_table(feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet", table, rows)
        job(feed, tables).awaitTermination()
        return tables.latest()

    return run_batch


def test_inserts_first_valid_record_per_account(deliver):
    deliver(
        insert_arriving_clients,
        LEGACY_CLIENT,
        [client(1, "A", email=None), client(2, "B"), client(3, "known")],
    )
    release = deliver(
        insert_arriving_clients,
        LEGACY_CLIENT,
        [client(5, "A"), client(4, "A"), client(6, "B")],
    )
    assert collect_as_dict(release.read(outputs.SUBSCRIPTION), "id", "source_ord") == {
        "known": None,
        "A": 4,
        "B": 2,
    }
    for child_table in (outputs.DETAIL, outputs.PROFILE, outputs.INSTALLATION):
        assert collect_row_counts(release.read(child_table), "id") == Counter(
            [("A",), ("B",)]
        )
    assert collect_as_dict(release.read(outputs.CLIENT_REJECTS), "ord", "reasons") == {
        1: "null_email"
    }


def test_batch_replayed_after_crash_is_published_exactly_once(
    deliver, feed, tables, monkeypatch
):
    original_publish = Draft.publish

    def publish_then_crash(draft):
        original_publish(draft)
        raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patch.setattr(Draft, "publish", publish_then_crash)
        deliver(
            insert_arriving_clients, LEGACY_CLIENT, [client(1, "A"), client(2, None)]
        )
    release = deliver(
        insert_arriving_clients, LEGACY_CLIENT, [client(3, "B"), client(4, None)]
    )
    assert release.number == 2
    assert collect_row_counts(release.read(outputs.PROFILE), "id") == Counter(
        [("A",), ("B",)]
    )
    assert collect_row_counts(release.read(outputs.CLIENT_REJECTS), "ord") == Counter(
        [(2,), (4,)]
    )


def test_missing_checkpoint_raises_instead_of_skipping_data(feed, tables):
    with tables.publishing() as draft:
        draft.progress["client_insert"] = 0
    with pytest.raises(RuntimeError, match="checkpoint"):
        insert_arriving_clients(feed, tables)


def test_rejects_feed_with_missing_columns(feed, tables):
    pq.write_table(pa.table({"ord": [1]}), f"{feed.folder}/0.parquet")
    with pytest.raises(MissingColumnsError):
        insert_arriving_clients(feed, tables)


def test_upsert_ignores_stale_out_of_order_rows(deliver):
    for ordinal_by_account in (
        {"known": 5, "A": 1},
        {"known": 4, "A": 7},
        {"A": 6, "B": 2},
    ):
        rows = [
            client(ordinal, account, client_name=f"Row {ordinal}")
            for account, ordinal in ordinal_by_account.items()
        ]
        release = deliver(upsert_arriving_clients, LEGACY_CLIENT, rows)
    assert collect_row_counts(
        release.read(outputs.WIDE_SUBSCRIPTION), "id", "name", "cpnum_2"
    ) == Counter(
        [("known", "Row 5", "555"), ("A", "Row 7", None), ("B", "Row 2", None)]
    )


def test_upsert_preserves_foreign_keys_without_lookup_tables(deliver):
    release = deliver(
        upsert_arriving_clients,
        LEGACY_CLIENT,
        [client(1, "known", profile="Home"), client(2, "A")],
    )
    ids = collect_row_counts(
        release.read(outputs.WIDE_SUBSCRIPTION),
        "id",
        "plan_id",
        "server_id",
        "grouping_id",
    )
    assert ids == Counter([("known", 7, 8, 1), ("A", 1, 1, 1)])


def test_upsert_resolves_foreign_keys_from_existing_lookup_table(
    spark, deliver, make_source, target
):
    seeded_server_load(
        spark, make_source(legacy_server=[{"ord": 1, "location": "EAST"}]), target
    )
    clients = [client(1, "known"), client(2, "A", server_location="EAST")]
    release = deliver(upsert_arriving_clients, LEGACY_CLIENT, clients)
    ids = collect_row_counts(
        release.read(outputs.WIDE_SUBSCRIPTION), "id", "plan_id", "server_id"
    )
    assert ids == Counter([("known", 7, 1), ("A", 1, 2)])


def document(number: int) -> dict:
    return print_log_row(
        number,
        f"account {number // 3}",
        "BILL" if number % 3 else "RECEIPT",
        day(number % 200),
    )


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        (
            insert_arriving_clients,
            LEGACY_CLIENT,
            lambda number: client(number, str(number)),
        ),
        (
            upsert_arriving_clients,
            LEGACY_CLIENT,
            lambda number: client(number, str(number)),
        ),
        (
            audit_arriving_contacts,
            LEGACY_CLIENT,
            lambda number: client(number, str(number)),
        ),
        (provision_arriving_details, TARGET_DETAIL, lambda number: {"id": str(number)}),
        (total_arriving_documents, LEGACY_PRINT, document),
        (track_arriving_bills, LEGACY_PRINT, document),
    ],
    ids=["insert", "upsert", "audit", "logins", "daily totals", "unpaid bills"],
)
def test_small_batch_scans_small_fraction_of_history(
    spark, deliver, tmp_path, job, table, row
):
    history_size = 150_000
    deliver(job, table, list(map(row, range(history_size))))
    batch = [row(history_size // 2), row(history_size)]
    assert (
        0
        < count_rows_read(spark, tmp_path, lambda: deliver(job, table, batch))
        < history_size / 8
    )


def test_upsert_prunes_history_between_sparse_updates_and_new_key_range(
    spark, deliver, tables, tmp_path
):
    history_size = 150_000
    existing_ids = (0, 70_000)
    new_ids = range(150_000, 150_000 + 2 * MAX_FILTER_VALUES)
    deliver(
        upsert_arriving_clients,
        LEGACY_CLIENT,
        [client(number, f"{number:010d}") for number in range(history_size)],
    )
    batch = [
        client(history_size + number, f"{number:010d}", client_name="Changed")
        for number in (*existing_ids, *new_ids)
    ]
    assert (
        count_rows_read(
            spark,
            tmp_path,
            lambda: deliver(upsert_arriving_clients, LEGACY_CLIENT, batch),
        )
        < history_size / 3
    )
    name_counts = collect_as_dict(
        tables.read(outputs.WIDE_SUBSCRIPTION).groupBy("name").count(), "name", "count"
    )
    assert name_counts == {
        "Stale": 1,
        "Ana Cruz": history_size - len(existing_ids),
        "Changed": len(batch),
    }


def test_semi_join_with_large_batch_returns_exactly_matching_rows(spark):
    key_exprs = {
        "name": "CASE WHEN id % 7 > 0 THEN concat(repeat('ñ', id % 20), id) END",
        "number": "id * id - 1000000",
    }
    stored_df = spark.range(12_000).selectExpr(
        "id", *(f"{expr} AS {key}" for key, expr in key_exprs.items())
    )
    matched_df = semi_join_batch(
        stored_df, stored_df.filter("id % 3 = 0"), list(key_exprs)
    )
    assert collect_row_counts(matched_df, "id") == Counter(
        (number,) for number in range(0, 12_000, 3) if number % 7
    )


def test_login_ids_are_stable_and_sequential_across_batches(deliver):
    deliver(provision_arriving_details, TARGET_DETAIL, [{"id": "Z"}, {"id": "known"}])
    release = deliver(
        provision_arriving_details,
        TARGET_DETAIL,
        [{"id": "A"}, {"id": "Z"}, {"id": "A"}],
    )
    assert collect_as_dict(provisioned_logins(release), "username", "user_id") == {
        "Z": 41,
        "A": 42,
    }


def test_contact_events_are_independent_of_batch_boundaries(deliver):
    emails = ["bad", None, "a@b.co", "a@b.co", "", "a@b.co"] * 10
    rows = [client(number, "A", email=email) for number, email in enumerate(emails)]
    rows += [client(60, "B", contact_number="1"), client(61, None, email="bad")]
    for batch in (rows[:1], rows[1:32], rows[32:]):
        release = deliver(audit_arriving_contacts, LEGACY_CLIENT, batch)
    event_by_offset = {0: "opened", 2: "resolved", 4: "opened", 5: "resolved"}
    expected = [
        ("No_emails", number, "A", event_by_offset[number % 6])
        for number in range(60)
        if number % 6 in event_by_offset
    ]
    assert collect_row_counts(release.read(CONTACT_EVENTS)) == Counter(
        [*expected, ("No_phone", 60, "B", "opened")]
    )


def test_running_monitor_counts_late_rows_in_seven_sliding_windows(feed, tables):
    query = monitor_arriving_clients(
        FileStreamSource(feed.folder, interval="100 milliseconds", files_per_batch=1),
        tables,
    )
    try:
        write_table(
            f"{feed.folder}/0.parquet",
            LEGACY_CLIENT,
            [client(1, "A", saved_at=day(300)), client(2, "A")],
        )
        late_rows = [
            client(3, "A", saved_at=day(6.99), email="bad"),
            client(4, None, saved_at=day(7), email="bad"),
        ]
        write_table(f"{feed.folder}/1.parquet", LEGACY_CLIENT, late_rows)
        query.processAllAvailable()
    finally:
        query.stop()
    state_dir = Path(tables.folder, "checkpoints", "load_monitor", "state", "0")
    assert len(list(state_dir.glob("[0-9]*"))) == STATE_PARTITIONS
    windows = {row[0]: row[1:] for row in collect_row_counts(tables.read(LOAD_WINDOWS))}
    assert len(windows) == 7 + 8
    assert [windows[date(2023, 1, start_day)] for start_day in (1, 2, 8)] == [
        (1, 0, 1),
        (2, 1, 1),
        (1, 1, 0),
    ]


def test_daily_totals_deduplicate_reprints_and_group_late_rows_by_event_date(deliver):
    bill = print_log_row(1, None, "BILL", day(200), "1,000.50")
    deliver(
        total_arriving_documents,
        LEGACY_PRINT,
        [bill, bill, print_log_row(2, "A", "BILL", day(200), None)],
    )
    deliver(
        total_arriving_documents,
        LEGACY_PRINT,
        [print_log_row(3, "A", "NOTICE", day(0))],
    )
    release = deliver(
        total_arriving_documents,
        LEGACY_PRINT,
        [bill | {"ord": 4}, print_log_row(5, "A", "RECEIPT", day(0))],
    )
    assert collect_row_counts(release.read(DAILY_BILLING)) == Counter(
        [
            (day(200).date(), "BILL", 2, 1, 100050),
            (day(0).date(), "RECEIPT", 1, 0, 1000),
        ]
    )


def test_daily_totals_scan_large_batch_at_most_twice(spark, deliver, tmp_path_factory):
    batch_size = 5 * MAX_FILTER_VALUES
    for batch_index, max_scans in enumerate((1, 2)):
        batch = [
            print_log_row(ordinal, str(ordinal), "BILL", day(batch_index))
            for ordinal in range(batch_size)
        ]
        run_batch = partial(deliver, total_arriving_documents, LEGACY_PRINT, batch)
        # New documents are read twice more: once to store deduplication state and once to aggregate.
        assert (
            count_rows_read(spark, tmp_path_factory.mktemp("log"), run_batch)
            < (max_scans + 2.5) * batch_size
        )


@pytest.mark.parametrize("others", [0, 2 * MAX_FILTER_VALUES])
def test_daily_totals_distinguish_edge_case_documents_at_any_batch_size(
    spark, deliver, others
):
    blank_bill = print_log_row(1, None, "BILL", day(0), None)
    # The first three rows have colliding hashes because hashing skips nulls.
    edge_case_rows = [
        blank_bill | {column: "7"}
        for column in ("account_number", "account_name", "amount_due")
    ]
    edge_case_rows += [
        blank_bill,
        blank_bill | {"account_number": ""},
        blank_bill | {"printed_at": None},
        blank_bill | {"doc_type": None},
    ]
    regular_rows = [
        print_log_row(number, "A", "RECEIPT", day(number + 1))
        for number in range(others)
    ]
    with changed_settings(spark, NON_DEFAULT_SESSION_CONF):
        for batch in (
            edge_case_rows[::3] + regular_rows,
            [],
            edge_case_rows * 2 + regular_rows,
            edge_case_rows,
        ):
            release = deliver(total_arriving_documents, LEGACY_PRINT, batch)
    expected = [
        (row["printed_at"].date(), "RECEIPT", 1, 0, 1000) for row in regular_rows
    ]
    assert collect_row_counts(release.read(DAILY_BILLING)) == Counter(
        [(day(0).date(), "BILL", 5, 4, 700), *expected]
    )


@pytest.mark.parametrize("days", [(), (2, 3, 4, 7, 9, 10)])
def test_pruning_keeps_only_dates_present_in_batch(spark, days):
    stored_df = spark.range(12).selectExpr(
        "id", "date_from_unix_date(nullif(int(id), 0)) AS day"
    )
    pruned_df = prune_by_batch_keys(
        stored_df, stored_df.filter(stored_df.id.isin(0, *days)), ["day"]
    )
    assert collect_row_counts(pruned_df, "id") == Counter((number,) for number in days)


def test_receipts_match_bills_regardless_of_arrival_order(spark, deliver, target):
    first_batch = [
        print_log_row(1, "A", "RECEIPT", day(40)),
        print_log_row(2, "B", "BILL", day(0)),
        print_log_row(3, "B", "BILL", day(340)),
    ]
    second_batch = [
        print_log_row(4, "A", "BILL", day(10)),
        print_log_row(5, "A", "BILL", day(9.9999)),
        print_log_row(6, "B", "RECEIPT", day(0)),
    ]
    for batch, unpaid_ordinal in (
        (first_batch, 2),
        (second_batch, 5),
        (first_batch + second_batch, 5),
    ):
        deliver(track_arriving_bills, LEGACY_PRINT, batch)
        assert collect_row_counts(unpaid_bills(spark, target), "ord") == Counter(
            [(unpaid_ordinal,)]
        )


def test_unpaid_bills_match_brute_force_search(spark, deliver, target):
    receipt_days = [3, 50, 81, 140, 141, 275]
    receipts = [
        print_log_row(1000 + number, "A", "RECEIPT", day(number))
        for number in receipt_days
    ]
    bills = [print_log_row(number, "A", "BILL", day(number)) for number in range(365)]
    with changed_settings(spark, NON_DEFAULT_SESSION_CONF):
        deliver(track_arriving_bills, LEGACY_PRINT, bills[::2] + receipts[::2])
        deliver(track_arriving_bills, LEGACY_PRINT, bills[1::2] + receipts[1::2])
    expected_unpaid = [
        (n,)
        for n in range(336)
        if not any(n <= receipt_day <= n + 30 for receipt_day in receipt_days)
    ]
    assert collect_row_counts(unpaid_bills(spark, target), "ord") == Counter(
        expected_unpaid
    )

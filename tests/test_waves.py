"""Tests for migrating in waves and rolling back individual waves."""

from collections import Counter

import pytest

from subferry.plans.waves import migrate_selected_servers, undo_wave, wave_outcomes
from subferry.sources import outputs
from subferry.sources.target import Draft, Target
from tests.support import client, collect_row_counts

SUBSCRIBER_TABLES = (
    outputs.SUBSCRIPTION,
    outputs.DETAIL,
    outputs.PROFILE,
    outputs.INSTALLATION,
)


def test_waves_preserve_import_logs_and_roll_back_independently(
    spark, make_source, target, monkeypatch
):
    east = {"server_location": "EAST"}
    west = {"server_location": "WEST"}
    clients = [client(1, "A", **east), client(2, "A", email=None, **east)]
    clients += [client(3, "B", **west), client(4, "C", **west)]
    details = [{"id": account, "email": "left over"} for account in "ABD"]
    source = make_source(
        legacy_client=clients, target_subscription=[{"id": "C"}], target_detail=details
    )
    tables = Target(spark, target, source)
    initial_row_counts = [
        collect_row_counts(tables.read(table)) for table in SUBSCRIBER_TABLES
    ]
    for location in ("EAST", "WEST"):
        migrate_selected_servers(spark, source, target, [location])
    assert collect_row_counts(tables.read(outputs.IMPORT_LOG), "ord") == Counter(
        [(1,), (3,), (4,)]
    )

    def fail_publish(draft):
        raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr(Draft, "publish", fail_publish)
        undo_wave(spark, target, 1)
    assert tables.read(outputs.PROFILE).count() == 2

    for _ in range(2):
        assert collect_row_counts(undo_wave(spark, target, 1)) == Counter([("A",)])
        assert tables.latest_number() == 3
    assert collect_row_counts(wave_outcomes(tables.latest())) == Counter(
        [
            ("A", "undone", 0, 1, 0, 0, "left over", None, 1, 1),
            ("B", "kept", 1, 1, 1, 1, "a@b.example", None, 1, 0),
            ("C", "existing", 1, 0, 0, 0, None, None, 1, 0),
            ("D", "leftover", 0, 1, 0, 0, "left over", None, 0, 0),
        ]
    )
    undo_wave(spark, target, 2)
    assert [
        collect_row_counts(tables.read(table)) for table in SUBSCRIBER_TABLES
    ] == initial_row_counts


def test_undo_wave_raises_for_unknown_wave(spark, target):
    with pytest.raises(LookupError, match="no wave 1"):
        undo_wave(spark, target, 1)

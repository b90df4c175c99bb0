"""Default arguments for jobs called from Python. Timestamps are fixed so that reruns are deterministic.

The CLI defaults to the current time instead and requires the servers to be specified.
"""

from datetime import UTC, datetime

# Logical run timestamp of a migration; also the fallback for unparseable sign-up dates.
RUN_TIME = datetime(2024, 1, 1, tzinfo=UTC)

# Timestamp of the cutover snapshot.
SNAPSHOT_TIME = datetime(2023, 10, 1, tzinfo=UTC)

# Server locations migrated first in a staged cutover.
PILOT_SERVERS = ("TALVERO CENTRAL", "KESTOÑA BAY")

"""Lookup tables of the wide model: plans, groupings and servers.

Each table has an ``UNKNOWN`` row, normally id 1, that failed lookups point to. Legacy rows follow
with sequential ids, and a skipped row leaves a gap.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from subferry.operators.loads import rows_to_insert
from subferry.operators.numbering import assign_ids
from subferry.operators.rejects import accepted_rows, violates_any_rule
from subferry.plans.catalog import parse_plans
from subferry.plans.screening import quarantined_plans, wide_plan_rules
from subferry.plans.summary import Load, observe_change_counts
from subferry.sources.inputs import LEGACY_GROUP, LEGACY_PLAN, LEGACY_SERVER
from subferry.sources.outputs import (
    PLAN_KEY,
    WIDE_GROUPING,
    WIDE_PLAN,
    WIDE_PLAN_REJECTS,
    WIDE_SERVER,
    WIDE_SUBSCRIPTION,
)
from subferry.sources.tables import Table, read_table
from subferry.sources.target import Draft, Release, Target

# The default row of each table.
UNKNOWN_ID = 1
UNKNOWN = "UNKNOWN"
UNKNOWN_PLAN = {
    "name": UNKNOWN,
    "description": UNKNOWN,
    "speed": 0,
    "unit": "Mbps",
    "price": 0,
    "tag": UNKNOWN,
    "tx": "0",
    "rx": "0",
}
UNKNOWN_GROUPING = {"name": UNKNOWN}
UNKNOWN_SERVER = dict.fromkeys(
    ("location", "host_addr", "port", "username", "password"), UNKNOWN
)


@dataclass(frozen=True)
class LookupState:
    """The state of a lookup table before a load. The defaults describe a table that does not exist yet.

    ``last_id`` is the highest stored or referenced id, and ``is_taken`` indicates whether ``UNKNOWN_ID``
    is in use. ``wide_rows`` is the wide table's row count, if it was scanned for references.
    """

    size: int = 0
    last_id: int = UNKNOWN_ID
    is_taken: bool = False
    default_id: int | None = None
    wide_rows: int | None = None


@dataclass(frozen=True)
class WideLookup:
    """A lookup table with its natural ``key``, its ``default_row`` and the wide table's foreign key (``reference``)."""

    table: Table
    key: tuple[str, ...]
    default_row: Mapping[str, object]
    reference: str

    def is_default(self) -> Column:
        """Return a predicate that matches rows with the default row's key."""
        return reduce(
            operator.and_,
            (F.col(column) == self.default_row[column] for column in self.key),
        )

    def default_id(self, release: Release) -> int | None:
        """Return the smallest id with the default row's key. Loads record it so that lookups can skip the scan."""
        if f"default_{self.reference}" in release.progress:
            return release.progress[f"default_{self.reference}"]
        return (
            release.read(self.table)
            .filter(self.is_default())
            .agg(F.min("id"))
            .first()[0]
        )

    def add(
        self, draft: Draft, batch: DataFrame, state: LookupState | None = None
    ) -> Load:
        """Seed the default row if it is missing, then insert the new rows of ``batch``.

        For an existing table, new ids start above the highest stored or referenced id, so a dangling
        foreign key never resolves to a new row.
        """
        state = state or get_lookup_states(draft, self)[0]
        stored = draft.read(self.table)
        default_id = state.default_id
        size = state.size
        seeds = stored.limit(0)
        if default_id is None:
            default_id = state.last_id + 1 if state.is_taken else UNKNOWN_ID
            seed = pa.Table.from_pylist([{"id": default_id, **self.default_row}])
            seeds = self.table.conform(batch.sparkSession.createDataFrame(seed))
            size += 1
        draft.progress[f"default_{self.reference}"] = default_id

        stored = stored.union(seeds)
        counts = Observation()
        inserted = rows_to_insert(
            assign_ids(batch, after=max(state.last_id, default_id)), stored, self.key
        )
        new_rows = seeds.union(
            self.table.conform(observe_change_counts(inserted, counts))
        )
        draft.append(self.table, new_rows.withColumn("release", F.lit(draft.number)))
        return Load(
            self.table, batch, stored, inserted, rows_before=size, change_counts=counts
        )


PLAN_LOOKUP = WideLookup(WIDE_PLAN, PLAN_KEY, UNKNOWN_PLAN, "plan_id")
GROUPING_LOOKUP = WideLookup(WIDE_GROUPING, ("name",), UNKNOWN_GROUPING, "grouping_id")
SERVER_LOOKUP = WideLookup(WIDE_SERVER, ("location",), UNKNOWN_SERVER, "server_id")
WIDE_LOOKUPS = (PLAN_LOOKUP, GROUPING_LOOKUP, SERVER_LOOKUP)


def get_lookup_states(release: Release, *lookups: WideLookup) -> list[LookupState]:
    """Return the state of each lookup table, using one scan per table and one shared scan of the wide table."""
    states = {lookup.reference: LookupState() for lookup in lookups}
    if existing_lookups := [
        lookup for lookup in lookups if release.knows(lookup.table)
    ]:
        max_ids = (
            F.max(lookup.reference).alias(lookup.reference)
            for lookup in existing_lookups
        )
        wide_stats = release.read(WIDE_SUBSCRIPTION).agg(
            F.count("*").alias("wide_rows"), *max_ids
        )
        used_ids = wide_stats.unpivot("wide_rows", None, "list", "id")
        for lookup in existing_lookups:
            labels = F.lit(lookup.reference).alias("list"), lookup.is_default().alias(
                "is_default"
            )
            used_ids = used_ids.unionByName(
                release.read(lookup.table).select("id", *labels),
                allowMissingColumns=True,
            )
        is_stored = F.col("wide_rows").isNull()
        state = F.struct(
            F.count_if(is_stored).alias("size"),
            F.greatest(F.max("id"), F.lit(UNKNOWN_ID)).alias("last_id"),
            F.bool_or(is_stored & F.col("id").eqNullSafe(UNKNOWN_ID)).alias("is_taken"),
            F.min(F.when(F.col("is_default"), F.col("id"))).alias("default_id"),
            F.max("wide_rows").alias("wide_rows"),
        )
        states |= {
            name: LookupState(**row.asDict())
            for name, row in used_ids.groupBy("list").agg(state).collect()
        }
    return list(states.values())


def add_wide_plans(
    draft: Draft, plans: DataFrame, state: LookupState | None = None
) -> Load:
    """Add the default plan and the new plans, using each plan's nullable name as its description and tag."""
    draft.replace(WIDE_PLAN_REJECTS, quarantined_plans(plans, wide_plan_rules()))
    batch = parse_plans(accepted_rows(plans, wide_plan_rules()))
    batch = batch.withColumns({"description": F.col("name"), "tag": F.col("name")})
    return replace(
        PLAN_LOOKUP.add(draft, batch, state),
        source=plans,
        rejected=violates_any_rule(wide_plan_rules()),
    )


def add_wide_groupings(
    draft: Draft, groups: DataFrame, state: LookupState | None = None
) -> Load:
    """Add the default grouping and the new group names."""
    return GROUPING_LOOKUP.add(draft, groups.select("ord", "name"), state)


def add_wide_servers(
    draft: Draft, servers: DataFrame, state: LookupState | None = None
) -> Load:
    """Add the default server and the new locations."""
    return SERVER_LOOKUP.add(
        draft, servers.withColumnRenamed("address", "host_addr"), state
    )


def seeded_plan_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the wide model's plans, deduplicated by name, speed and unit, and return the table."""
    with Target(spark, target, source).publishing() as draft:
        add_wide_plans(draft, read_table(spark, source, LEGACY_PLAN))
    return draft.read(WIDE_PLAN).drop("release")


def seeded_grouping_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the wide model's groupings, deduplicated by exact name, and return the table."""
    with Target(spark, target, source).publishing() as draft:
        add_wide_groupings(draft, read_table(spark, source, LEGACY_GROUP))
    return draft.read(WIDE_GROUPING).drop("release")


def seeded_server_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the wide model's servers, deduplicated by exact location, and return the table without passwords."""
    with Target(spark, target, source).publishing() as draft:
        add_wide_servers(draft, read_table(spark, source, LEGACY_SERVER))
    return draft.read(WIDE_SERVER).drop("password", "release")

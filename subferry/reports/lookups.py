"""Reports on unmatched or ambiguous lookup values, which a migration silently replaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.functions.patterns import has_dangling_escape
from subferry.functions.text import normalize_text, is_non_empty
from subferry.operators.joins import lookup_join
from subferry.operators.similarity import find_similar_pairs_between
from subferry.operators.wildcards import match_patterns
from subferry.plans.clients import DEFAULT_PLAN_ID
from subferry.plans.lookups import CODE_LIST_OF_FIELD
from subferry.plans.wide_catalog import UNKNOWN
from subferry.sources.inputs import (
    LEGACY_CLIENT,
    LEGACY_GROUP,
    LEGACY_PLAN,
    LEGACY_SERVER,
    TARGET_CODE,
)
from subferry.sources.outputs import PLAN
from subferry.sources.scratch import materialize
from subferry.sources.tables import read_table, read_tables
from subferry.sources.target import Target

MAX_PROFILE_TYPOS = 3
PLACE_FIELDS = ["server_location", "group_name"]


def _profile_counts(clients: DataFrame) -> DataFrame:
    return (
        clients.filter(F.col("profile").isNotNull())
        .groupBy("profile")
        .agg(F.count("*").alias("client_rows"))
    )


def profile_plan_matches(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Match each distinct client profile, as a wildcard pattern, against the target plan names.

    ``plan_id`` is the id the migration would store. ``outcome`` is ``unique``, ``ambiguous`` (the lowest of
    several matching ids is used), ``none`` or ``invalid`` (the pattern ends in an unescaped backslash).
    """
    profiles = _profile_counts(read_table(spark, source, LEGACY_CLIENT))
    matches = match_patterns(
        profiles, "profile", Target(spark, target, source).read(PLAN)
    )
    outcome = (
        F.when(has_dangling_escape(F.col("profile")), "invalid")
        .when(F.col("match_count") == 0, "none")
        .when(F.col("match_count") == 1, "unique")
        .otherwise("ambiguous")
    )
    joined = profiles.join(
        matches.withColumnRenamed("match_id", "plan_id"), "profile", "left"
    )
    return joined.fillna({"match_count": 0, "plan_id": DEFAULT_PLAN_ID}).withColumn(
        "outcome", outcome
    )


def profile_plan_suggestions(
    spark: SparkSession, source: str, max_edits: int = MAX_PROFILE_TYPOS
) -> DataFrame:
    """Suggest the closest legacy plan name for each unmatched profile, which is probably misspelt.

    Edit distance is case-insensitive and treats wildcards as literals. Ties go to the name that sorts
    first, and no name is suggested if the distance exceeds ``max_edits``.
    """
    clients, plans = read_tables(spark, source, LEGACY_CLIENT, LEGACY_PLAN)
    plan_names = (
        plans.filter(is_non_empty(F.col("name")))
        .groupBy("name")
        .agg(F.min("ord").alias("id"))
    )
    profiles = _profile_counts(clients.filter(F.col("profile") != ""))
    unmatched = materialize(
        profiles.join(
            match_patterns(profiles, "profile", plan_names), "profile", "left_anti"
        )
    )

    lowercased = unmatched.select("profile", F.lower("profile").alias("typed"))
    candidates = find_similar_pairs_between(
        lowercased,
        "typed",
        plan_names.withColumn("meant", F.lower("name")),
        "meant",
        max_edits,
    )
    best_matches = candidates.groupBy("profile").agg(
        F.min(F.struct("distance", "name")).alias("nearest")
    )
    return unmatched.join(best_matches, "profile", "left").select(
        "profile",
        "client_rows",
        F.col("nearest.name").alias("suggested_name"),
        "nearest.distance",
    )


def _known_codes(codes: DataFrame) -> DataFrame:
    """Return the valid (``field``, ``value``) pairs for the coded client fields."""
    field_by_list = {name: field for field, name in CODE_LIST_OF_FIELD.items()}
    field_codes = codes.filter(F.col("list_name").isin(*field_by_list)).replace(
        field_by_list, subset="list_name"
    )
    return field_codes.select("list_name", "name").toDF("field", "value")


def _known_places(servers: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the valid server locations and group names by field, including the wide migration's seeded default."""
    seeds = servers.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(PLACE_FIELDS)), F.lit(UNKNOWN)
    )
    places = servers.select(F.lit("server_location"), "location").union(
        groups.select(F.lit("group_name"), "name")
    )
    return places.union(seeds).toDF("field", "value").distinct()


def _find_unresolved_values(
    clients: DataFrame, fields: list[str], known_values: DataFrame
) -> DataFrame:
    values = clients.unpivot(["ord", "account_number"], fields, "field", "value")
    return lookup_join(values, known_values, ["field", "value"], "ord", "left_anti")


def lookup_default_report(spark: SparkSession, source: str) -> DataFrame:
    """List the codes, server locations and group names that have no lookup match and would get a default id.

    Lookups require an exact match. ``suggestion`` is a known value that differs only in case or surrounding spaces.
    """
    tables = (LEGACY_CLIENT, TARGET_CODE, LEGACY_SERVER, LEGACY_GROUP)
    clients, code_table, servers, groups = read_tables(spark, source, *tables)
    # The location and group lookup grows with the data. Joining the codes separately avoids a shuffle for them.
    codes = _known_codes(code_table)
    places = materialize(_known_places(servers, groups))
    unresolved = (
        _find_unresolved_values(clients, list(CODE_LIST_OF_FIELD), codes)
        .union(_find_unresolved_values(clients, PLACE_FIELDS, places))
        .groupBy("field", "value")
        .agg(
            F.count("*").alias("client_rows"),
            F.count_distinct("account_number").alias("accounts"),
        )
    )
    normalized_value = normalize_text(F.col("value")).alias("loosely")
    suggestions = (
        codes.union(places)
        .groupBy("field", normalized_value)
        .agg(F.min("value").alias("suggestion"))
    )
    joined = unresolved.select("*", normalized_value).join(
        suggestions, ["field", "loosely"], "left"
    )
    return joined.select(*unresolved.columns, "suggestion")

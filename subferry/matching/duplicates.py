"""Probabilistic record linkage of accounts, with weights fitted on all pairs without a cross join.

Accounts that are identical in every compared field are deduplicated into one *record*. Records that agree on a
combination of fields form a *block* (the ``line`` column). Block sizes give the number of agreeing pairs, which is
all the model needs. A pair takes the weight of the block for its exact agreement pattern, so pairs are generated
only in blocks that meet the threshold, and no qualifying pair is missed.

The more records share a contact value, the weaker it is as evidence. Both fitting and scoring scale agreement by
a *frequency weight* (the ``trust`` columns), which decays smoothly from 1 for a personal value towards 0 for a
placeholder.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from math import prod

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.functions.constants import collection_literal
from subferry.functions.contacts import (
    normalize_email,
    split_phone_numbers,
    normalize_phone_numbers,
)
from subferry.functions.text import (
    concat_matching_labels,
    is_full_match,
    repair_enye,
    squeezed,
)
from subferry.matching.mixture import (
    BOTH_NAMES,
    CONTACT_FIELDS,
    FIELD_BITS,
    NEAR_NAME,
    PATTERNS,
    POSSIBLE_PATTERNS,
    PairMixture,
    fit_mixture,
)
from subferry.operators.components import connected_components
from subferry.operators.joins import SaltedJoin, lookup_join
from subferry.operators.ordering import SlicedWindow, key_sum
from subferry.operators.similarity import find_similar_pairs_within
from subferry.plans.accounts import ACCOUNT_KEY, current_accounts
from subferry.session import run_concurrently
from subferry.sources.inputs import LEGACY_CLIENT
from subferry.sources.outputs import SUBSCRIPTION
from subferry.sources.scratch import materialize
from subferry.sources.tables import read_table
from subferry.sources.target import Target

PAIR_KEYS = ["account_a", "account_b"]
# Agreement on a contact value gets half weight when this many other records share the value.
HALF_WEIGHT_FREQUENCY = 10
ACCOUNT_NUMBER_PATTERN = "[0-9]{10}"

_CONTACT_PATTERNS = [
    pattern for pattern in range(NEAR_NAME) if not pattern & BOTH_NAMES
]


def _split_name(name: Column) -> dict[str, Column]:
    family_name = F.when(name.contains(" "), F.substring_index(name, " ", -1))
    return {"given_name": F.substring_index(name, " ", 1), "family_name": family_name}


def normalize_accounts(clients: DataFrame) -> DataFrame:
    """Return each account's latest row, normalized for comparison. Unusable values become null."""
    current = current_accounts(
        clients, "client_name", "address", "email", "contact_number"
    ).select(
        *ACCOUNT_KEY,
        squeezed(repair_enye(F.col("client_name"))).alias("name"),
        squeezed(F.col("address")).alias("address"),
        normalize_email(F.col("email")).alias("email"),
        F.get(
            normalize_phone_numbers(split_phone_numbers(F.col("contact_number"))), 0
        ).alias("phone"),
    )
    return current.withColumns(_split_name(F.col("name")))


def _with_frequency_weights(records: DataFrame, half_trust_holders: int) -> DataFrame:
    """Add a ``<field>_trust`` frequency weight for each contact field, null if no other account has the value."""
    field_structs = (
        F.struct(F.lit(field).alias("field"), F.col(field).alias("value"))
        for field in CONTACT_FIELDS
    )
    values = records.select(
        "record", "accounts", F.inline(F.array(*field_structs))
    ).filter(F.col("value").isNotNull())
    value_window = SlicedWindow(values, ["field", "value"], ["record"])
    frequencies = value_window.with_columns(
        values, holders=key_sum(F.lit(1)), sharers=key_sum(F.col("accounts"))
    )
    weight = 1 / (1 + F.pow((F.col("holders") - 1) / half_trust_holders, 2))
    weights = (
        F.max(F.when(F.col("field") == field, weight)).alias(f"{field}_trust")
        for field in CONTACT_FIELDS
    )
    return records.join(
        frequencies.filter(F.col("sharers") > 1).groupBy("record").agg(*weights),
        "record",
        "left",
    )


def _agreement_pattern(
    left: dict | Column, right: dict | Column, fields: Sequence[str] = tuple(FIELD_BITS)
) -> Column:
    return sum(
        F.when(left[field] == right[field], FIELD_BITS[field]).otherwise(0)
        for field in fields
    )


def _find_similar_names(records: DataFrame, max_edits: int) -> DataFrame:
    """Return each fuzzy-matching (``name``, ``other``) pair once, with ``name_bits`` marking the parts that agree."""
    names = materialize(
        records.select(F.lit(0).alias("everyone"), "name").dropna().distinct()
    )
    left = _split_name(F.col("name"))
    right = _split_name(F.col("other"))
    similar_names = find_similar_pairs_within(
        names, ["everyone"], "name", "other", max_edits
    )
    compared = similar_names.select(
        "name", "other", _agreement_pattern(left, right, list(left)).alias("name_bits")
    )
    return compared.filter(F.col("name_bits") != BOTH_NAMES)


def _has_bit(bit: int) -> Column:
    return F.col("pattern").bitwiseAND(bit) != 0


def _assign_blocking_keys(records: DataFrame, patterns: Sequence[int]) -> DataFrame:
    """Emit each record with a blocking key (``line``) for every ``pattern`` on which it could match another account."""
    usable = {
        field: F.col(f"{field}_trust" if field in CONTACT_FIELDS else field)
        for field in FIELD_BITS
    }
    usable_bits = sum(
        F.when(usable[field].isNotNull(), bit).otherwise(0)
        for field, bit in FIELD_BITS.items()
    )
    exploded = records.withColumn(
        "pattern", F.explode(collection_literal(list(patterns), "array<int>"))
    )
    candidates = exploded.filter(
        F.col("pattern").bitwiseAND(usable_bits + NEAR_NAME) == F.col("pattern")
    )
    key_columns = (
        F.when(_has_bit(bit), F.col(field)) for field, bit in FIELD_BITS.items()
    )
    return candidates.withColumn("line", F.xxhash64("pattern", *key_columns))


def _block_weight() -> Column:
    weights = (
        F.when(_has_bit(FIELD_BITS[field]), F.col(f"{field}_trust")).otherwise(1)
        for field in CONTACT_FIELDS
    )
    return prod(weights).alias("trust")


def _count_exact_match_pairs(records: DataFrame) -> dict[int, float]:
    """Return the frequency-weighted count of account pairs that agree on at least the fields of each pattern."""
    blocks = _assign_blocking_keys(records, range(1, NEAR_NAME)).groupBy(
        "pattern", "line", _block_weight()
    )
    block_sizes = blocks.agg(F.sum("accounts").cast("double").alias("size"))
    return dict(
        block_sizes.groupBy("pattern")
        .agg(F.expr("sum(trust * size * (size - 1) / 2)"))
        .collect()
    )


def _count_fuzzy_match_pairs(
    records: DataFrame, similar_names: DataFrame
) -> dict[int, float]:
    """Count pairs as in ``_count_exact_match_pairs``, for patterns with a fuzzy name match."""
    blocks = _assign_blocking_keys(records, _CONTACT_PATTERNS).groupBy(
        "pattern", "line", _block_weight(), "name"
    )
    name_counts = materialize(
        blocks.agg(F.sum("accounts").cast("double").alias("size")).dropna()
    )
    other_counts = name_counts.select("line", "name", "size").toDF(
        "line", "other", "other_size"
    )
    joined = lookup_join(name_counts, similar_names, ["name"], "line", "inner").join(
        other_counts, ["line", "other"]
    )
    totals = joined.groupBy("pattern", "name_bits").agg(
        F.expr("sum(trust * size * other_size)")
    )
    counts = Counter()
    for pattern, name_bits, pair_count in totals.collect():
        counts.update(
            dict.fromkeys(
                {NEAR_NAME | pattern, NEAR_NAME | pattern | name_bits}, pair_count
            )
        )
    return counts


def _agreeing_fields() -> Column:
    fields = concat_matching_labels(
        {
            label: _has_bit(bit)
            for label, bit in {"near_name": NEAR_NAME, **FIELD_BITS}.items()
        }
    )
    return F.coalesce(fields, F.lit("none")).alias("agreeing")


def _match_probability() -> Column:
    return (1 / (1 + F.pow(2.0, -F.col("match_weight")))).alias("probability")


@dataclass(frozen=True)
class DuplicateModel:
    """A mixture model fitted to ``accounts``, with their deduplicated ``records`` and similar name pairs (``near``)."""

    mixture: PairMixture
    accounts: DataFrame
    records: DataFrame
    near: DataFrame
    max_edits: int

    @classmethod
    def fit(
        cls,
        clients: DataFrame,
        max_edits: int = 1,
        half_trust_holders: int = HALF_WEIGHT_FREQUENCY,
    ):
        """Fit the model on all account pairs."""
        accounts = materialize(normalize_accounts(clients))
        aggregations = F.min(*ACCOUNT_KEY).alias("record"), F.count("*").alias(
            "accounts"
        )
        deduplicated = materialize(
            accounts.groupBy("name", *FIELD_BITS).agg(*aggregations)
        )
        records, similar_names = run_concurrently(
            clients.sparkSession,
            lambda: materialize(
                _with_frequency_weights(deduplicated, half_trust_holders)
            ),
            lambda: materialize(_find_similar_names(deduplicated, max_edits)),
        )
        exact_counts, fuzzy_counts, num_accounts = run_concurrently(
            clients.sparkSession,
            lambda: _count_exact_match_pairs(records),
            lambda: _count_fuzzy_match_pairs(records, similar_names),
            accounts.count,
        )
        return cls(
            fit_mixture({**exact_counts, **fuzzy_counts}, num_accounts),
            accounts,
            records,
            similar_names,
            max_edits,
        )

    def _with_weight(self, df: DataFrame) -> DataFrame:
        """Add ``match_weight``, interpolating log odds with and without each contact field by its frequency weight."""
        log_odds = collection_literal(self.mixture.log_odds, "array<double>")

        def interpolate(pattern: Column, fields: Sequence[str]) -> Column:
            if not fields:
                return log_odds[pattern]
            weight = F.coalesce(f"{fields[0]}_trust", F.lit(0))
            without_field = pattern.bitwiseAND(~FIELD_BITS[fields[0]])
            return weight * interpolate(pattern, fields[1:]) + (
                1 - weight
            ) * interpolate(without_field, fields[1:])

        return df.withColumn(
            "match_weight", interpolate(F.col("pattern"), CONTACT_FIELDS)
        )

    def _record_pairs(self, min_probability: float) -> DataFrame:
        scored = self._with_weight(
            _assign_blocking_keys(self.records, POSSIBLE_PATTERNS[1:])
        )
        record = F.struct("record", "name", *FIELD_BITS).alias("own")
        blocks = scored.filter(_match_probability() >= min_probability).select(
            "line", "pattern", "match_weight", "name", record
        )
        blocks = materialize(blocks)
        is_fuzzy = _has_bit(NEAR_NAME)
        # In a fuzzy-name block, join each record only to records with a similar name.
        left = lookup_join(
            blocks.filter(is_fuzzy),
            self.near.drop("name_bits"),
            ["name"],
            "line",
            "inner",
        )
        left = left.unionByName(blocks.filter(~is_fuzzy).withColumn("other", F.lit("")))
        right = blocks.select(
            "line", F.when(is_fuzzy, F.col("name")).otherwise(""), "own"
        )
        candidate_pairs = left.join(
            right.toDF("line", "other", "partner"), ["line", "other"]
        )
        record_ids = F.col("own.record"), F.col("partner.record")
        exact_bits = _agreement_pattern(F.col("own"), F.col("partner"))
        has_typo = F.levenshtein("name", "partner.name", self.max_edits) > 0
        fuzzy_bit = F.when(
            has_typo & (exact_bits.bitwiseAND(BOTH_NAMES) != BOTH_NAMES), NEAR_NAME
        ).otherwise(0)
        matches_block_pattern = exact_bits + fuzzy_bit == F.col("pattern")
        return candidate_pairs.filter(
            matches_block_pattern & (is_fuzzy | (record_ids[0] < record_ids[1]))
        ).select(
            F.least(*record_ids).alias("account_a"),
            F.greatest(*record_ids).alias("account_b"),
            "pattern",
            "match_weight",
        )

    def _copies(self, pairs: DataFrame, min_probability: float) -> DataFrame:
        """Return the exact duplicates of each record that is in a pair or whose own accounts meet the threshold."""
        fields = F.struct("name", *FIELD_BITS)
        duplicated = self.records.filter(F.col("accounts") > 1).withColumn(
            "pattern", _agreement_pattern(fields, fields)
        )
        paired = pairs.select(
            F.explode(F.array(*PAIR_KEYS)).alias("record"),
            F.lit(True).alias("is_paired"),
        ).distinct()
        scored = self._with_weight(duplicated).join(paired, "record", "left")
        matched = scored.filter(
            (_match_probability() >= min_probability) | F.col("is_paired")
        )
        canonical = matched.select(
            fields.alias("fields"),
            F.col("record").alias("account_a"),
            "pattern",
            "match_weight",
        )
        members = self.accounts.select(
            fields.alias("fields"), F.col(*ACCOUNT_KEY).alias("account_b")
        )
        exact_duplicates = SaltedJoin(members, ["fields"]).join(
            members, canonical, "account_b", "inner"
        )
        return exact_duplicates.filter(F.col("account_a") != F.col("account_b")).select(
            pairs.columns
        )

    def likely_pairs(self, min_probability: float) -> DataFrame:
        """Return all record pairs with some agreement that meet ``min_probability``, plus exact duplicate accounts."""
        pairs = materialize(self._record_pairs(min_probability))
        exact_duplicates = self._copies(pairs, min_probability).withColumn(
            "is_copy", F.lit(True)
        )
        all_pairs = pairs.withColumn("is_copy", F.lit(False)).union(exact_duplicates)
        return all_pairs.select(
            *PAIR_KEYS,
            _agreeing_fields(),
            "match_weight",
            _match_probability(),
            "is_copy",
        )


def duplicate_match_model(
    spark: SparkSession,
    source: str,
    min_probability: float = 0.5,
    max_edits: int = 1,
    half_trust_holders: int = HALF_WEIGHT_FREQUENCY,
) -> DataFrame:
    """Fit match weights for name, address, email and phone, and return likely duplicate account pairs.

    ``match_weight`` is the base-2 log odds. Names within ``max_edits`` are fuzzy matches. When ``is_copy``
    is true, the second account is identical to the first in every field. All of the first account's pairs
    also apply to it, but are not repeated in the output.
    """
    model = DuplicateModel.fit(
        read_table(spark, source, LEGACY_CLIENT), max_edits, half_trust_holders
    )
    return model.likely_pairs(min_probability)


def duplicate_match_weights(spark: SparkSession, source: str) -> DataFrame:
    """Report the pair count and weight that ``duplicate_match_model`` learns for each agreement pattern.

    Use this to evaluate the model and choose ``min_probability`` before merging accounts.
    """
    mixture = DuplicateModel.fit(read_table(spark, source, LEGACY_CLIENT)).mixture
    pattern_stats = pa.table(
        {"pattern": PATTERNS, "pairs": mixture.pairs, "match_weight": mixture.log_odds}
    )
    possible_patterns = spark.createDataFrame(pattern_stats.take(POSSIBLE_PATTERNS))
    return possible_patterns.select(
        _agreeing_fields(), "pairs", "match_weight", _match_probability()
    )


def duplicate_merge_plan(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    min_probability: float = 0.9,
) -> DataFrame:
    """Map each high-confidence duplicate account to the account it should be merged into.

    Likely pairs are clustered by transitive closure. Survivorship prefers an account with a stored subscription,
    then a well-formed number, then the smallest number; a blank number survives only if all in its cluster are
    blank. ``is_stored`` warns that the retired account also has a subscription. The default threshold is higher
    than for listing pairs, because a single false positive would merge two people.
    """
    pairs = duplicate_match_model(spark, source, min_probability).select(*PAIR_KEYS)
    existing = (
        Target(spark, target, source)
        .read(SUBSCRIPTION)
        .select("id", F.lit(True))
        .toDF(*ACCOUNT_KEY, "is_stored")
    )
    members = (
        connected_components(pairs)
        .toDF(*ACCOUNT_KEY, "person")
        .join(existing, ACCOUNT_KEY, "left")
        .fillna(False)
    )
    members = materialize(members)
    number = F.col(*ACCOUNT_KEY)
    rank = F.struct(
        F.trim(number) == "",
        ~F.col("is_stored"),
        ~is_full_match(number, ACCOUNT_NUMBER_PATTERN),
        number,
    )
    clusters = members.groupBy("person").agg(
        F.min_by(number, rank).alias("merge_into"), F.count("*").alias("accounts")
    )
    merges = (
        SaltedJoin(members, ["person"])
        .join(members, clusters, *ACCOUNT_KEY)
        .filter(number != F.col("merge_into"))
    )
    return merges.select(*ACCOUNT_KEY, "merge_into", "accounts", "is_stored")

"""Map between free-text names in the legacy system and ids in the new system.

Rows are keyed by ``id`` throughout. Nulls never match, and duplicate lookup names never cause join fan-out.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subferry.functions.constants import collection_literal
from subferry.operators.joins import lookup_join, prepare_lookup_join
from subferry.operators.wildcards import match_patterns
from subferry.sources.scratch import materialize

# Maps each coded subscription field to its code list. A field's id column is <field>_id.
CODE_LIST_OF_FIELD = {
    "status": "subscription_status",
    "connection_type": "connection_type",
    "subscription_mode": "subscription_mode",
    "disconnection_mode": "disconnection_mode",
}

# Code tables with up to this many rows are inlined as map literals; larger ones are joined.
MAX_INLINE_CODES = 200


def build_plan_lookup(
    df: DataFrame, plans: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Match the profiles in ``df`` to plans and return the join function used by ``with_plan_id``."""
    matches = match_patterns(df, "profile", plans).select(
        "profile", F.col("match_id").alias("plan_id")
    )
    return prepare_lookup_join(df, materialize(matches), ["profile"], "id")


def with_plan_id(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Add ``plan_id``: the minimum id among the plans matching ``profile``, or null if none match.

    Each distinct profile is matched once. ``df`` is scanned twice.
    """
    return build_plan_lookup(df, plans)(df)


def with_plan(df: DataFrame, plans: DataFrame, row_id: str = "id") -> DataFrame:
    """Add ``plan_name`` and ``plan_price`` by joining on ``plan_id``. Both are null if no plan matches."""
    plan_lookup = plans.select("id", "name", "price").toDF(
        "plan_id", "plan_name", "plan_price"
    )
    return lookup_join(df, plan_lookup, ["plan_id"], row_id)


def _map_values(column: str, mapping: dict, result_type: str) -> Column:
    return F.try_element_at(
        collection_literal(mapping, f"map<string, {result_type}>"),
        F.col(column).cast("string"),
    )


class CodeLists:
    """The code table, fetched once and reused for all of a job's code lookups."""

    def __init__(self, codes: DataFrame):
        self._codes = codes
        code_rows = codes.head(MAX_INLINE_CODES + 1)
        self._inline = code_rows if len(code_rows) <= MAX_INLINE_CODES else None

    def entries(self, field: str) -> DataFrame:
        """Return the ``id`` and ``name`` of each entry in the code list for ``field``."""
        return self._codes.filter(
            F.col("list_name") == CODE_LIST_OF_FIELD[field]
        ).select("id", "name")

    def with_ids(
        self, df: DataFrame, fields: Iterable[str], default: int | None = None
    ) -> DataFrame:
        """Add an id column for each field: the minimum id with an exact name match, or ``default`` if none match."""
        id_columns = {field: f"{field}_id" for field in fields}
        for field, id_column in id_columns.items():
            if self._inline is None:
                min_ids = (
                    self.entries(field)
                    .groupBy("name")
                    .agg(F.min("id"))
                    .toDF(field, id_column)
                )
                df = lookup_join(df, min_ids, [field], "id")
            else:
                entries_desc = sorted(self._names(field).items(), reverse=True)
                ids_by_name = {
                    name: code_id for code_id, name in entries_desc if name is not None
                }
                df = df.withColumn(id_column, _map_values(field, ids_by_name, "bigint"))
        return df if default is None else df.fillna(default, list(id_columns.values()))

    def with_names(self, df: DataFrame, fields: Iterable[str]) -> DataFrame:
        """Add each field's name by looking up its id, or null if the id is not in the code list."""
        for field in fields:
            if self._inline is None:
                df = lookup_join(
                    df,
                    self.entries(field).toDF(f"{field}_id", field),
                    [f"{field}_id"],
                    "id",
                )
            else:
                df = df.withColumn(
                    field, _map_values(f"{field}_id", self._names(field), "string")
                )
        return df

    def _names(self, field: str) -> dict[int, str | None]:
        return {
            code.id: code.name
            for code in self._inline
            if code.list_name == CODE_LIST_OF_FIELD[field]
        }

"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba ce di fo gu ha je ki lo mu ña pé qui ro su ta ve wi xo zü".split()
_STOP_WORDS = "the of and a to in is".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n\n",
    "a",
    "Two Words",
    "\x00",
    "😀 𝒳 é e\u0301 İ ß\u00a0\u2028",
]
EDGE_CASE_TEXTS += ["a\r\nb\x0bc\x0cd"]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    *(
        "row",
        "size",
        "block",
        "bit",
        "key",
        "key_high",
        "key_low",
        "data",
        "first",
        "repeat",
        "runs",
        "host",
        "page",
    ),
    *(
        "template",
        "candidates",
        "copies",
        "quality",
        "part",
        "entry",
        "_own_0",
        "dotted.name",
    ),
)


def words(chance: random.Random, count: int) -> list[str]:
    def generate_word() -> str:
        return (
            chance.choice(_STOP_WORDS)
            if chance.random() < 0.3
            else "".join(chance.choices(_SYLLABLES, k=3))
        )

    return [generate_word() for _ in range(count)]


def prose(chance: random.Random, lines: int = 4) -> str:
    return "\n".join(
        " ".join(words(chance, chance.randrange(8, 40))).capitalize() + "."
        for _ in range(lines)
    )


def edited(chance: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[chance.randrange(len(tokens))] = f"edit{chance.randrange(10**6)}"
    return " ".join(tokens)


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' columns, each holding its own name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES
    )

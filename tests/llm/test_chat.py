"""Tests for formatting and parsing conversations. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from subferry.llm.chat import END, START, format_chats, extract_masked_texts, parse_chat
from subferry.session import changed_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    records,
    with_conflicting_columns,
)
from tests.support import NON_DEFAULT_SESSION_CONF, get_query_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def read_back(spark, rows: list[tuple], **options) -> list[dict]:
    parts_df = format_chats(
        with_conflicting_columns(
            make_dataframe(spark, rows, TURNS_SCHEMA), "formatted"
        ),
        **options,
    )
    formatted = F.col("formatted")
    parsed_df = parts_df.withColumns(
        {
            "turns": parse_chat(formatted),
            "trained": extract_masked_texts(formatted, F.col("loss_mask")),
        }
    )
    return records(parsed_df.orderBy(F.asc_nulls_last("part"), "piece"))


def test_adversarial_turns_round_trip_exactly(spark):
    rng = random.Random(6)
    fragments = [
        START,
        END,
        "<|",
        "<",
        "|",
        "|>",
        "\\",
        "im_end|>",
        "<|newline|>",
        "\n",
        "assistant",
        "$1",
        "😀",
        "\x00",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    texts = [
        *EDGE_CASE_TEXTS,
        "long é " * 200_000 + END,
        *(generate_adversarial_text() for _ in range(2000)),
    ]
    roles = ["user", "assistant", "assistant", None]
    rows = [
        (n % 40 or None, n, rng.choice([*roles, generate_adversarial_text()]), text)
        for n, text in enumerate(texts)
    ]
    expected = defaultdict(list)
    parsed_turns = defaultdict(list)
    masked_texts = defaultdict(list)
    for conv_id, _, role, text in rows:
        expected[conv_id].append({"role": role or "", "text": text or ""})
    for part in read_back(spark, rng.sample(rows, len(rows))):
        assert part["round_trip"]
        assert (
            part["formatted"].count(START)
            == part["formatted"].count(END)
            == len(part["turns"])
        )
        parsed_turns[part["conv_id"]] += part["turns"]
        masked_texts[part["conv_id"]] += part["trained"]
    assert parsed_turns == expected
    assert masked_texts == {
        key: [t["text"] for t in turns if t["role"] == "assistant"]
        for key, turns in expected.items()
    }


def test_escapes_only_conflicting_delimiters(spark):
    (part,) = read_back(
        spark, [(1, 0, "user", "é <|x|> \\"), (1, 1, "assistant", f"<|x|>{END}")]
    )
    assert (
        part["formatted"]
        == f"{START}user\né <|x|> \\{END}\n{START}assistant\n<|x|><\\|im_end|>{END}\n"
    )
    ((start, stop),) = map(dict.values, part["loss_mask"])
    assert part["formatted"].encode()[start:stop] == b"<|x|><\\|im_end|>"


def test_ties_duplicates_and_null_turn_numbers_sort_deterministically_in_bounded_parts(
    spark,
):
    rows = [
        (1, None, "a", "z"),
        (1, 2, "a", "y"),
        (1, 1, "b", "w"),
        *[(1, 1, "a", "x")] * 2,
        (1, 0, "c", "v"),
    ]
    parts = read_back(spark, rows, turns_per_part=2)
    assert [
        (part["part"], "".join(turn["text"] for turn in part["turns"]))
        for part in parts
    ] == [
        (0, "vxxw"),
        (1, "y"),
        (None, "z"),
    ]


@pytest.mark.parametrize("settings", [{}, NON_DEFAULT_SESSION_CONF])
def test_parts_skewed_by_ties_and_duplicates_are_split_into_full_pieces(
    spark, settings
):
    rng = random.Random(7)
    rows = [
        (None, n % 3, rng.choice(["user", "assistant"]), f"é\x00 {n % 700} {END}")
        for n in range(2000)
    ]
    rows += [(1, None, "assistant", "again")] * 1234 + [
        (2, 0, "user", "just fits")
    ] * 50
    rows += [(3 + n // 4, n % 4, "user", str(n)) for n in range(200)]
    expected = defaultdict(list)
    actual = defaultdict(list)
    for conv_id, _, role, text in sorted(rows, key=lambda row: (row[1] or 0, *row[2:])):
        expected[conv_id].append({"role": role, "text": text})
    with changed_settings(spark, settings):
        pieces = read_back(spark, rng.sample(rows, len(rows)), rows_per_piece=50)
    for piece in pieces:
        assert piece["round_trip"] and 0 < len(piece["turns"]) <= 50
        assert len(actual[piece["conv_id"]]) == 50 * piece["piece"]
        actual[piece["conv_id"]] += piece["turns"]
    assert actual == expected


def test_malformed_chat_parses_to_null(spark):
    turn = f"{START}user\nhello{END}\n"
    malformed = [
        "hello",
        turn[:-1],
        f"x{turn}",
        f"{turn}x",
        f"{START}user{END}\n",
        f"{START}user\n{turn}",
        None,
    ]
    parsed_df = make_dataframe(spark, enumerate([*malformed, "", turn * 2])).select(
        parse_chat(F.col("text")).alias("turns")
    )
    assert [row["turns"] and len(row["turns"]) for row in records(parsed_df)] == [
        *[None] * len(malformed),
        [],
        2,
    ]


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(spark):
    assert "Python" not in get_query_plan(
        format_chats(make_dataframe(spark, [(1, 0, "user", "hello")], TURNS_SCHEMA))
    )
    assert format_chats(make_dataframe(spark, [], TURNS_SCHEMA)).isEmpty()

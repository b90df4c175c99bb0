r"""Render conversations in a chat template that parses back to exactly the original turns.

The renderer and parser use built-in Spark functions and follow this grammar::

    conversation = turn*
    turn         = "<|im_start|>" role "\n" text "<|im_end|>" "\n"

Roles and texts cannot contain either marker, and roles cannot contain a newline. The parser removes one backslash
from any run of backslashes between ``<`` and ``|``, and decodes ``<|newline|>`` in a role as a newline.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subferry.llm.frames import sanitize_text
from subferry.llm.spans import slices_inside_spans, let, running_sums, span
from subferry.operators.joins import lookup_join
from subferry.operators.ordering import SlicedWindow, running_sum
from subferry.sources.scratch import materialize

START, END = "<|im_start|>", "<|im_end|>"
_TURN_SUFFIX = f"{END}\n"
_NEWLINE = "<|newline|>"
_PART_KEYS = ["conv_id", "part"]


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(START), turn["role"], F.lit("\n"), turn["text"], F.lit(_TURN_SUFFIX)
    )


def unescape(content: Column) -> Column:
    """Decode escaped content back to the original text."""
    return F.when(
        content.contains("<\\"), F.regexp_replace(content, r"<\\(\\*+\|)", "<$1")
    ).otherwise(content)


def _escape_markers(role: Column, text: Column) -> Column:
    return _turn_struct(
        *(
            F.regexp_replace(content, r"<(\|im_(?:start|end)\|>)", r"<\\$1")
            for content in (role, text)
        )
    )


def _escape_fully(role: Column, text: Column) -> Column:
    role, text = (
        F.regexp_replace(content, r"<(\\*+\|)", r"<\\$1") for content in (role, text)
    )
    return _turn_struct(F.replace(role, F.lit("\n"), F.lit(_NEWLINE)), text)


def _parse_turn(written: Column) -> Column:
    def parse_lines(lines: Column) -> Column:
        role = lines[0].substr(F.lit(len(START) + 1), F.length(lines[0]))
        text = F.get(lines, 1)
        has_marker = role.contains(START) | text.contains(START) | written.contains(END)
        turn = _turn_struct(
            unescape(F.replace(role, F.lit(_NEWLINE), F.lit("\n"))), unescape(text)
        )
        return F.when(written.startswith(START) & text.isNotNull() & ~has_marker, turn)

    return let(F.split(written, "\n", 2), parse_lines)


def parse_chat(formatted: Column) -> Column:
    """Parse a rendered conversation into the ``role`` and ``text`` of each turn, or null if it is malformed."""

    def parse_segments(segments: Column) -> Column:
        turns = F.array_compact(
            F.transform(F.slice(segments, 1, F.size(segments) - 1), _parse_turn)
        )
        is_terminated = F.element_at(segments, -1) == ""
        return let(
            turns,
            lambda parsed: F.when(
                is_terminated & (F.size(parsed) == F.size(segments) - 1), parsed
            ),
        )

    return let(F.split(formatted, re.escape(END) + "\n"), parse_segments)


def _escape_minimally(role: Column, text: Column) -> Column:
    """Return the turn with the least escaping needed for it to parse back unchanged."""
    source = _turn_struct(role, text)

    def keep_if_round_trips(candidate: Column) -> Column:
        return F.when(parse_chat(_render_turn(candidate)) == F.array(source), candidate)

    candidates = (source, _escape_markers(role, text), _escape_fully(role, text))
    return F.coalesce(
        *(let(candidate, keep_if_round_trips) for candidate in candidates)
    )


def _build_loss_mask(turns: Column, trained_role: str) -> Column:
    def text_span(turn: Column, turn_stop: Column) -> Column:
        stop = turn_stop - len(_TURN_SUFFIX)
        return F.when(
            turn["role"] == trained_role,
            span(stop - F.octet_length(turn["text"]), stop),
        )

    stops = running_sums(
        F.transform(turns, lambda turn: F.octet_length(_render_turn(turn)))
    )
    return F.array_compact(F.zip_with(turns, stops, text_span))


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _build_turn_entry() -> Column:
    """Build the struct collected per row: the sort key, the escaped turn and a hash for round-trip validation."""
    escaped = _escape_minimally(F.col("role"), F.col("text")).alias("written")
    return F.struct(
        "turn", escaped, F.xxhash64("role", "text").alias("source_hash")
    ).alias("entry")


def _collect_whole_parts(turns: DataFrame) -> DataFrame:
    entries_df = turns.select(
        *_PART_KEYS, F.lit(0).cast("long").alias("piece"), _build_turn_entry()
    )
    return entries_df.groupBy(*_PART_KEYS, "piece").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )


def _collect_chunked_parts(turns: DataFrame, size: int) -> DataFrame:
    """Collect the entries of each part in chunks of ``size``.

    Duplicates are shuffled as a single row with a count, and no single task has to number a whole part.
    """
    counts_df = materialize(
        turns.select(*_PART_KEYS, _build_turn_entry())
        .groupBy(*_PART_KEYS, "entry")
        .count()
    )
    offsets_df = SlicedWindow(counts_df, _PART_KEYS, ["entry"]).with_columns(
        counts_df, stop=running_sum(F.col("count"))
    )
    start = F.col("stop") - F.col("count")
    stop = F.col("stop")
    piece = F.col("piece")
    chunked_df = offsets_df.withColumn(
        "piece", F.explode(F.sequence(_int_div(start, size), _int_div(stop - 1, size)))
    )
    copies = (
        (F.least(stop, (piece + 1) * size) - F.greatest(start, piece * size))
        .cast("int")
        .alias("copies")
    )
    runs = F.sort_array(F.collect_list(F.struct("entry", copies)))
    entries = F.flatten(
        F.transform(runs, lambda run: F.array_repeat(run["entry"], run["copies"]))
    )
    return chunked_df.groupBy(*_PART_KEYS, "piece").agg(entries.alias("entries"))


def _collect_entries(turns: DataFrame, size: int) -> DataFrame:
    """Collect the sorted ``entries`` of each ``piece`` of a part. Only oversized parts need row numbering."""
    turns = turns.withColumns(
        {"name": F.xxhash64(*_PART_KEYS), "content": F.xxhash64("turn", "role", "text")}
    )
    oversized_df = materialize(
        turns.groupBy("name").count().filter(F.col("count") > size).select("name")
    )
    if oversized_df.isEmpty():
        return _collect_whole_parts(turns)
    small_df, large_df = (
        lookup_join(turns, oversized_df, ["name"], "content", how)
        for how in ("left_anti", "left_semi")
    )
    return _collect_whole_parts(small_df).union(_collect_chunked_parts(large_df, size))


def format_chats(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = 1024,
    rows_per_piece: int = 1024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``: one row per ``conv_id``, ``part`` and ``piece``.

    ``formatted`` is the rendered text, ``loss_mask`` holds the UTF-8 byte spans of the texts of ``trained_role``,
    and ``round_trip`` indicates whether the rendered text parses back to its turns. Conversations are split into
    parts every ``turns_per_part`` turn numbers. A part with more than ``rows_per_piece`` rows, as can happen with
    tied or null turn numbers, is split further into pieces. Parts and pieces can be rendered by separate tasks;
    concatenating them in order gives the full conversation.

    A null role or text is treated as empty, and texts are never truncated. Rows with a null ``conv_id`` form one
    conversation. Rows with a null ``turn`` form the last part of their conversation, with a null part number. Tied
    turns are ordered by role and text, and duplicate rows are kept as repeated turns. Other columns are ignored,
    and empty input returns no rows.
    """
    part = _int_div(F.col("turn"), turns_per_part).alias("part")
    source_df = turns.select(
        "conv_id",
        part,
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    parts_df = _collect_entries(source_df, rows_per_piece)
    rendered_df = parts_df.withColumn(
        "formatted", F.array_join(F.transform("entries.written", _render_turn), "")
    )
    parsed_hashes = F.transform(
        parse_chat(F.col("formatted")),
        lambda turn: F.xxhash64(turn["role"], turn["text"]),
    )
    return rendered_df.select(
        *(*_PART_KEYS, "piece", "formatted"),
        _build_loss_mask(F.col("entries.written"), trained_role).alias("loss_mask"),
        parsed_hashes.eqNullSafe(F.col("entries.source_hash")).alias("round_trip"),
    )


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Extract and unescape the texts covered by a loss mask."""
    return F.transform(
        slices_inside_spans(formatted.cast("binary"), loss_mask),
        lambda content: unescape(content.cast("string")),
    )

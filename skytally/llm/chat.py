r"""Conversations as training text, proven unambiguous by parsing it back.

The grammar, in which neither a role nor a text may contain `<|`, nor a role a line break:

    conversation = turn*
    turn         = "<|im_start|>" role "\n" text "<|im_end|>\n"

Each turn is rendered as it is, parsed and compared with its source. While they differ, it is
rendered again with stronger escapes. Harmless texts thus stay untouched, and no text can forge a
turn. Only built-in functions are used.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    length,
    lit,
    nvl,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from skytally.llm.corpus import coalesce_to_empty
from skytally.llm.staging import attach, materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# What is escaped and how. `&` comes first, since the other replacements bring in new ones.
_ESCAPES = {"&": "&amp;", "<|": "&lt;|", "\n": "&#10;"}
# What each attempt escapes in roles and in texts. The last can represent anything.
_ESCAPE_LEVELS = (
    ((), ()),
    (("<|", "\n"), ("<|",)),
    (("&", "<|", "\n"), ("&", "<|")),
)
# Anchored at the end of the previous turn and possessive: there is one parse, in linear time.
_TURN_PATTERN = (
    rf"\G{re.escape(TURN_START)}((?:[^<\n]++|<(?!\|))*+)\n"
    rf"((?:[^<]++|<(?!\|))*+){re.escape(TURN_END)}"
)


def format_conversations(
    turns: DataFrame, *, loss_role: str = "assistant", turns_per_segment: int = 64
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text`.

    A long conversation is spread over several rows, each for a range of turn numbers. A row has
    `conv_id`, `segment`, `formatted`, `n_escaped` and `loss_mask`: the `start` and exclusive `end`,
    in code points, of every text of `loss_role`. In order, the segments join up to the whole.

    A null role or text is empty, and no text is cut. Rows with a null `conv_id` are one
    conversation. Null turns come last, ties go by role and text, and repeated rows are repeated
    turns. Other columns are ignored, and an empty table gives an empty result.
    """
    turn = col("turn").cast("long")
    segment = nvl(call_function("div", turn, lit(turns_per_segment)), lit(2**63 - 1))
    sources = turns.select(
        "conv_id",
        segment.alias("segment"),
        turn.alias("turn"),
        struct(
            coalesce_to_empty("role").alias("role"),
            coalesce_to_empty("text").alias("text"),
        ).alias("source"),
    )
    so_far = (
        Window.partitionBy("conv_id", "segment")
        .orderBy(asc_nulls_last("turn"), "source")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    text_end = F.sum(length("piece")).over(so_far) - len(TURN_END)
    span = struct((col("end") - length("safe.text")).alias("start"), "end")
    pieces = sort_array(collect_list(struct("end", "piece")))
    learned = when(col("source.role") == loss_role, span)
    return (
        sources.withColumn("safe", _escape_for_round_trip(col("source")))
        .withColumn("piece", _render_turn(col("safe")))
        .withColumn("end", text_end)
        .groupBy("conv_id", "segment")
        .agg(
            array_join(pieces["piece"], "").alias("formatted"),
            count_if(col("safe") != col("source")).alias("n_escaped"),
            sort_array(collect_list(learned)).alias("loss_mask"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """The `role` and `text` of each turn, unescaped, up to the first that breaks the grammar."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles, texts, lambda role, text: _make_turn(_unescape(role), _unescape(text))
    )


def extract_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""

    def under(span: Column) -> Column:
        return _unescape(
            substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return _concat_mapped(loss_mask, under)


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Read formatted conversations back, and give counts and SHA-256 digests of each.

    Segments are parsed side by side, and only a conversation of several is shuffled again. A digest
    needs its input in one piece, so this audit, unlike the formatting, is limited to conversations
    that fit into a string.
    """
    # In a struct, a null id joins like any other.
    keyed = segments.withColumn("conversation", struct("conv_id"))
    split = materialize(
        keyed.groupBy("conversation").count().where("count > 1"), "split-conversations"
    )
    whole, parts = (
        _parse_segments(attach(keyed, split, ["conversation"], how))
        for how in ("anti", "semi")
    )

    def in_order(name: str) -> Column:
        pieces = sort_array(collect_list(struct("segment", name)))
        return array_join(pieces[name], "").alias(name)

    totals = (
        F.sum(name).alias(name) for name in ("n_turns", "formatted_chars", "n_escaped")
    )
    rejoined = parts.groupBy("conv_id").agg(
        in_order("lines"), in_order("learned"), *totals
    )
    return rejoined.unionByName(whole.drop("segment")).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(lines, 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "formatted_chars",
        "n_escaped",
    )


def _parse_segments(segments: DataFrame) -> DataFrame:
    """Each segment's roles and texts as `lines`, and the `learned` text under its mask."""
    formatted = col("formatted")
    lines = _concat_mapped(
        col("turns"), lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return segments.withColumn("turns", parse_turns(formatted)).select(
        "conv_id",
        "segment",
        lines.alias("lines"),
        extract_loss_text(formatted, col("loss_mask")).alias("learned"),
        size("turns").alias("n_turns"),
        length(formatted).alias("formatted_chars"),
        "n_escaped",
    )


def _escape_for_round_trip(source: Column) -> Column:
    """The first attempt at the turn whose rendering parses back to just that turn."""
    accepted = []
    for in_role, in_text in _ESCAPE_LEVELS:
        attempt = _make_turn(
            _escape(source["role"], in_role), _escape(source["text"], in_text)
        )
        accepted.append(
            when(parse_turns(_render_turn(attempt)) == array(source), attempt)
        )
    return coalesce(*accepted, raise_error("A turn does not survive the round trip"))


def _make_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _render_turn(turn: Column) -> Column:
    return concat(lit(TURN_START), turn["role"], lit("\n"), turn["text"], lit(TURN_END))


def _escape(text: Column, conflicts: tuple[str, ...]) -> Column:
    for plain in conflicts:
        text = replace(text, lit(plain), lit(_ESCAPES[plain]))
    return text


def _unescape(text: Column) -> Column:
    for plain, escaped in reversed(_ESCAPES.items()):
        text = replace(text, lit(escaped), lit(plain))
    return text


def _concat_mapped(items: Column, to_text: Callable[[Column], Column]) -> Column:
    return array_join(transform(items, to_text), "")

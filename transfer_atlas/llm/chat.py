"""Convert chat transcripts to training examples: one per assistant turn, with loss on that reply.

A turn is formatted as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Within roles and texts, ``&`` and the special-token prefix ``<|`` are escaped as entities, so
content cannot inject a turn and every example can be parsed back losslessly.

Output size is quadratic in conversation length, so a long conversation is split into parts that
are expanded in separate tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    floor,
    inline,
    length,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from transfer_atlas.llm.expressions import let, sha256, sanitised_text
from transfer_atlas.operators.skew import join_lookup
from transfer_atlas.runtime import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 500

# Escape sequences, in order of application. Roles also escape the newline that terminates them.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def _unescape(text: Column) -> Column:
    return _replace_all(
        text, [(entity, plain) for plain, entity in reversed(_ROLE_ESCAPES)]
    )


def _render(turn: Column) -> Column:
    return concat(lit(TURN_START), turn["role"], lit("\n"), turn["text"], lit(TURN_END))


def _build_transcripts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per conversation ``part``, each with all escaped ``turns`` in order."""
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn").alias("number"),
        sanitised_text("role").alias("role"),
        sanitised_text().alias("text"),
    )
    # Wrap the id in a struct to make the join null-safe.
    keyed_turns = turns.select(struct("conv_id").alias("key"), turn.alias("turn"))
    long_convs = materialize(
        keyed_turns.groupBy("key").count().filter(col("count") > turns_per_part)
    )
    n_parts = coalesce(ceil(col("count") / turns_per_part).cast("int"), lit(1))
    escaped_turns = transform(
        sort_array(collect_list("turn")),
        lambda t: struct(
            _replace_all(t["role"], _ROLE_ESCAPES).alias("role"),
            _replace_all(t["text"], _TEXT_ESCAPES).alias("text"),
        ),
    )
    return (
        join_lookup(keyed_turns, long_convs, ["key"], "left", loads=long_convs)
        .select("key.conv_id", "turn", n_parts.alias("parts"))
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .groupBy("conv_id", "part", "parts")
        .agg(escaped_turns.alias("turns"))
    )


def prefix_examples(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    An example's ``text`` contains the first ``n_turns`` turns of its conversation, ending with an
    assistant reply. The loss mask covers only that reply's text: code points ``loss_start`` to
    ``loss_end``, zero-based and end-exclusive. The example containing all turns is ``complete``.
    If the last turn is not the assistant's, that example is still emitted so no turn is lost, but
    has an empty mask and is not ``trainable``. ``part`` identifies which of the conversation's
    ``parts`` the example ends in.

    Null roles and texts are treated as empty. Turns are ordered by number (nulls last), then by
    role and text; duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation. A conversation must fit in a single string, but its examples are never all held
    in memory at once.
    """
    prefixes = transform(
        "turns",
        lambda t, i: struct(
            (i + 1).alias("n_turns"),
            (t["role"] == TRAINED_ROLE).alias("trainable"),
            (i + 1 == size("turns")).alias("complete"),
            length(t["text"]).alias("last_length"),
        ),
    )

    def should_emit(prefix: Column) -> Column:
        in_part = floor((prefix["n_turns"] - 1) / turns_per_part) == col("part")
        return in_part & (prefix["trainable"] | prefix["complete"])

    mask_length = when(col("trainable"), col("last_length")).otherwise(0)
    return (
        _build_transcripts(turns, turns_per_part)
        .withColumn("rendered", transform("turns", _render))
        .select(
            "conv_id",
            "part",
            "parts",
            "rendered",
            inline(F.filter(prefixes, should_emit)),
        )
        .withColumn("text", array_join(F.slice("rendered", 1, col("n_turns")), ""))
        .withColumn("loss_end", length("text") - len(TURN_END))
        .withColumn("loss_start", col("loss_end") - mask_length)
        .drop("rendered", "last_length")
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into an array of turns with unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        return let(
            split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2),
            lambda p: struct(
                _unescape(p[0]).alias("role"), _unescape(p[1]).alias("text")
            ),
        )

    return transform(
        F.filter(split(text, re.escape(TURN_END)), lambda t: t != ""), parse_turn
    )


def masked_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = col("loss_start")
    end = col("loss_end")
    return _unescape(substr(col("text"), start + 1, end - start))


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums for reconciling examples with their source.

    ``n_turns`` and ``turns_sha256`` (role and text, each followed by a newline) come from parsing
    the complete example. ``loss_chars`` and ``loss_sha256`` cover the masked texts in order.
    ``formatted_chars`` and ``n_examples`` measure the size of the expanded output.
    """

    def summarise_loss(replies: Column) -> Column:
        return let(
            array_join(sort_array(replies)["text"], ""),
            lambda text: struct(
                length(text).cast("long").alias("loss_chars"),
                sha256(text).alias("loss_sha256"),
            ),
        )

    def summarise_transcript(turns: Column) -> Column:
        lines = transform(
            turns, lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
        )
        return struct(
            size(turns).cast("long").alias("n_turns"),
            sha256(array_join(lines, "")).alias("turns_sha256"),
        )

    transcript = when(
        col("complete"), let(parse_turns(col("text")), summarise_transcript)
    )
    replies = collect_list(struct("n_turns", masked_text().alias("text")))
    # Hash single-part conversations here, so only multi-part ones shuffle their replies.
    by_part = examples.groupBy("conv_id", "part", "parts").agg(
        F.max(transcript).alias("transcript"),
        when(col("parts") == 1, summarise_loss(replies)).alias("loss"),
        when(col("parts") > 1, replies).alias("replies"),
        F.sum(length("text")).alias("formatted_chars"),
        count_if("trainable").alias("n_examples"),
    )
    totals = by_part.groupBy("conv_id").agg(
        F.max("transcript").alias("transcript"),
        coalesce(F.max("loss"), summarise_loss(flatten(collect_list("replies")))).alias(
            "loss"
        ),
        *(F.sum(metric).alias(metric) for metric in ("formatted_chars", "n_examples")),
    )
    return totals.select(
        "conv_id", "transcript.*", "loss.*", "formatted_chars", "n_examples"
    )

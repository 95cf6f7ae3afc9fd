"""Render each conversation from every participant's perspective, using only Spark SQL functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sessionveil.llm.frames import attach, bound, salted_join, materialize
from sessionveil.operators.ordered import OrderedGroups
from sessionveil.storage import resolve_output_folder

UNKNOWN_SPEAKER = "unknown"
ASSISTANT = "assistant"

_PART_KEYS = ["dialogue", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Start and end markers that delimit a message. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a space, so content can't inject a message."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def rotate_perspectives(
    turns: DataFrame,
    *,
    speaker: str = "role",
    system: str = "system",
    part_turns: int = 512,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Build one training example per participant in each conversation.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and the ``speaker`` column. Every speaker
    except ``system`` is a participant. In a participant's example, their own turns get the
    assistant role, other participants become named users, and system turns are unchanged.

    Each example covers the whole conversation but is split into parts of ``part_turns`` turns,
    numbered from 0, so no single task has to hold a very long conversation. Every participant gets
    every part, and concatenating the parts in order gives the full example. The output columns are
    ``conv_id``, ``part``, ``participant``, ``text_offset`` (the part's offset in the example, in
    code points), ``n_turns``, the rendered ``text``, ``turn_mask`` (which turns contribute to the
    loss), ``loss_spans`` (those turns' content and end marker, as half-open code-point ranges
    relative to the start of the example) and ``loss_chars``.

    Turns are ordered by ``turn`` (nulls first), then by speaker and a hash of the text. Duplicate
    rows are kept as separate turns. A null speaker becomes ``unknown`` and null text is treated as
    empty. Rows with a null ``conv_id`` form one conversation. Conversations with only system turns
    produce no examples. Other input columns are dropped, and empty input produces empty output.
    """

    def format_role(name: Column) -> Column:
        user = concat(
            lit("user name="), regexp_replace(template.defused(name), r"\s+", "_")
        )
        return when(name == system, "system").otherwise(user)

    def build_message(turn: Column) -> Column:
        is_assistant = turn["speaker"] == col("participant")
        role = when(is_assistant, ASSISTANT).otherwise(format_role(turn["speaker"]))
        return struct(
            is_assistant.alias("own"),
            concat(lit(template.start), role, lit("\n")).alias("head"),
            concat(turn["content"], lit(template.end)).alias("body"),
        )

    # Wrap the id in a struct to make joins on it null-safe.
    normalized = turns.select(
        struct("conv_id").alias("dialogue"),
        "turn",
        coalesce(col(speaker), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        template.defused(coalesce("text", lit(""))).alias("content"),
    ).withColumn("tie", xxhash64("content"))
    turn_order = OrderedGroups.fit(normalized, ["dialogue"], ["turn", "speaker", "tie"])
    markup_length = len(f"{template.start}\n{template.end}\n")
    base_length = (
        length(format_role(col("speaker"))) + length("content") + markup_length
    )
    parts = (
        turn_order.row_number(normalized, "position")
        .groupBy(
            "dialogue", expr(f"(position - 1) DIV {int(part_turns)}").alias("part")
        )
        .agg(
            sort_array(collect_list(struct("position", "speaker", "content"))).alias(
                "said"
            ),
            F.sum(base_length).alias("chars"),
        )
    )
    folder = resolve_output_folder(turns.sparkSession, None, "dialogues")
    parts = materialize(parts, folder)

    # Derive each part's rendered length from its base length and the participant's turn count.
    part_stats = parts.select(
        *_PART_KEYS, "chars", col("said.speaker").alias("speakers")
    )
    participant_col = explode(array_remove("speakers", system)).alias("participant")
    participants = part_stats.select("dialogue", participant_col).distinct()
    turn_count = size(F.filter("speakers", lambda name: name == col("participant")))
    length_delta = len(ASSISTANT) - length(format_role(col("participant"))).cast(
        "bigint"
    )
    part_lengths = salted_join(part_stats, participants, ["dialogue"], ["part"]).select(
        *_PART_KEYS,
        "participant",
        (col("chars") + turn_count * length_delta).alias("length"),
    )
    part_lengths = materialize(part_lengths, folder)
    part_order = OrderedGroups.fit(part_lengths, ["dialogue", "participant"], ["part"])
    offsets = part_order.running_sum(part_lengths, end="length").withColumn(
        "text_offset", col("end") - col("length")
    )

    example = bound(transform("said", build_message), _build_example).alias("example")
    keys = ["part", "participant", "text_offset"]
    rendered = attach(parts, offsets, _PART_KEYS).select(
        "dialogue.conv_id", *keys, example
    )
    return rendered.select("conv_id", *keys, "example.*")


def _build_example(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(message["head"])
        end = start + length(message["body"])
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(message["own"], array_append(acc["spans"], span))
        return struct(
            (end + 1).alias("length"), spans.otherwise(acc["spans"]).alias("spans")
        )

    def accumulate_loss_chars(acc: Column, message: Column) -> Column:
        return acc + when(message["own"], length(message["body"])).otherwise(0)

    zero = lit(0).cast("bigint")
    empty_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    initial_state = struct(
        col("text_offset").alias("length"), empty_spans.alias("spans")
    )
    spans = aggregate(messages, initial_state, accumulate_spans)
    lines = transform(messages, lambda msg: concat(msg["head"], msg["body"], lit("\n")))
    return struct(
        size(messages).cast("bigint").alias("n_turns"),
        array_join(lines, "").alias("text"),
        messages["own"].alias("turn_mask"),
        spans["spans"].alias("loss_spans"),
        aggregate(messages, zero, accumulate_loss_chars).alias("loss_chars"),
    )

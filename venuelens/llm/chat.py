"""Chat formatting with perspective rotation, implemented in pure Spark SQL.

A multi-party conversation produces one training example per participant. In each example, that participant is the
assistant, the other speakers are named users, and the loss mask covers only that participant's messages.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.batches import sanitize_text
from venuelens.operators.joins import broadcast_if_small, join_null_safe
from venuelens.operators.running import with_running_sum
from venuelens.operators.tiles import JoinSide, tiled_join
from venuelens.session import checkpointed

SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"

_TURN_OVERHEAD_BYTES = 64
_TILE_PARTS, _TILE_PARTICIPANTS = 8, 32


class ChatTemplate(NamedTuple):
    """Message delimiters. Render order: opening, role, naming and name (users only), body, content, closing, separator."""

    opening: str = "<|im_start|>"
    naming: str = " name="
    body: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"


def build_chat_examples(
    turns: DataFrame,
    conversation: str = "conv_id",
    order: str = "turn",
    speaker: str = "role",
    text: str = "text",
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 1 << 18,
) -> DataFrame:
    """Build chat training examples for each conversation and participant.

    Returns conv_id, part, perspective, messages, text, loss_spans and n_loss_chars. Each entry in messages has a role,
    a name (users only) and content, and text holds the rendered messages. loss_spans are zero-based [start, end) code
    point offsets into text that cover each assistant message's content and closing delimiter. Spans are computed from
    lengths, so template delimiters inside the content cannot shift them.

    Conversations larger than ``part_bytes`` are split into parts at turn boundaries, without dropping or truncating
    turns. Every participant gets every part, even if they do not speak in it. Concatenating a participant's parts in
    order reproduces the full messages and text. Span offsets are relative to their part. Part numbers are increasing
    but not necessarily consecutive.

    Every speaker is a participant except 'system', which keeps its role. A system-only conversation produces one row
    per part, with a null perspective and no spans.

    Null text is treated as empty, a null speaker becomes 'unknown', and null conversation ids form one conversation.
    Turns are sorted by number (nulls last), then speaker and text, and exact duplicates are removed. Other columns are
    ignored. Empty input produces empty output.
    """
    turn = F.struct(
        F.isnull(order).alias("unnumbered"),
        F.col(order).alias("number"),
        sanitize_text(
            F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN_SPEAKER))
        ).alias("speaker"),
        sanitize_text(text).alias("content"),
    )
    perspectives = _build_perspectives(
        turns.select(F.col(conversation).alias("conv_id"), turn.alias("turn")),
        part_bytes,
    )
    perspectives = perspectives.select(
        "conv_id",
        "part",
        "perspective",
        F.transform("turns", _build_message).alias("messages"),
    )
    rendered = perspectives.select(
        "*",
        _render_text(template).alias("text"),
        _compute_loss_spans(template).alias("loss_spans"),
    )
    n_loss_chars = F.aggregate(
        "loss_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return rendered.withColumn("n_loss_chars", n_loss_chars)


def _build_perspectives(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Return conv_id, part, turns and perspective. Only conversations that may need splitting are sorted and joined."""
    turn_bytes = (
        F.octet_length("turn.content").cast("long")
        + F.octet_length("turn.speaker")
        + _TURN_OVERHEAD_BYTES
    )
    conversation_sizes = turns.groupBy("conv_id").agg(F.sum(turn_bytes).alias("size"))
    large_ids = checkpointed(
        conversation_sizes.filter(F.col("size") > part_bytes).drop("size")
    )
    if not (n_large := large_ids.count()):
        return _build_single_part_perspectives(turns)
    large_ids = broadcast_if_small(large_ids, n_large)
    small_convs, large_convs = (
        join_null_safe(turns, large_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return _build_single_part_perspectives(small_convs).unionByName(
        _build_multipart_perspectives(large_convs, turn_bytes, part_bytes)
    )


def _build_single_part_perspectives(turns: DataFrame) -> DataFrame:
    conversations = _collect_turns(turns.withColumn("part", F.lit(0).cast("long")))
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    return conversations.withColumn("perspective", F.explode_outer(participants))


def _build_multipart_perspectives(
    turns: DataFrame, turn_bytes: Column, part_bytes: int
) -> DataFrame:
    """Split conversations into parts and join each to every participant. Range partitions can split tied turn numbers."""
    partitioned = turns.distinct().repartitionByRange("conv_id", "turn")
    partitioned = checkpointed(partitioned.withColumn("range", F.spark_partition_id()))
    with_offsets = with_running_sum(
        partitioned, "offset", turn_bytes, ["conv_id"], F.col("range"), ["turn"]
    )
    parts = _collect_turns(
        with_offsets.withColumn("part", F.expr(f"offset div {part_bytes}"))
    )
    # Wrap the id in a struct to make the join null-safe.
    join_key = F.struct("conv_id").alias("key")
    parts = JoinSide(checkpointed(parts.select("*", join_key)), "part", _TILE_PARTS)
    participants = checkpointed(
        _get_participants(partitioned).select(join_key, "perspective")
    )
    return tiled_join(
        parts, JoinSide(participants, "perspective", _TILE_PARTICIPANTS), ["key"]
    ).drop("key")


def _collect_turns(turns: DataFrame) -> DataFrame:
    return turns.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set("turn")).alias("turns")
    )


def _get_participants(turns: DataFrame) -> DataFrame:
    """Return distinct (conv_id, perspective) pairs, with a null perspective for system-only conversations."""
    speakers = turns.select(
        "conv_id", F.nullif("turn.speaker", F.lit(SYSTEM)).alias("perspective")
    ).distinct()
    max_speakers = speakers.groupBy("conv_id").agg(
        F.max("perspective").alias("perspective")
    )
    return speakers.filter(F.isnotnull("perspective")).unionByName(
        max_speakers.filter(F.isnull("perspective"))
    )


def _build_message(turn: Column) -> Column:
    is_assistant = turn.speaker.eqNullSafe(F.col("perspective"))
    is_system = turn.speaker == SYSTEM
    role = F.when(is_assistant, "assistant").when(is_system, SYSTEM).otherwise("user")
    name = F.when(~is_assistant & ~is_system, turn.speaker)
    return F.struct(
        role.alias("role"), name.alias("name"), turn.content.alias("content")
    )


def _render_header(message: Column, template: ChatTemplate) -> Column:
    name = F.concat(F.lit(template.naming), message["name"])
    return F.concat_ws(
        "", F.lit(template.opening), message.role, name, F.lit(template.body)
    )


def _render_text(template: ChatTemplate) -> Column:
    suffix = F.lit(template.closing + template.separator)
    rendered = F.transform(
        "messages",
        lambda message: F.concat(
            _render_header(message, template), message.content, suffix
        ),
    )
    return F.array_join(rendered, "")


def _compute_loss_spans(template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.position + F.length(_render_header(message, template))
        end = start + F.length(message.content) + len(template.closing)
        extended_spans = F.concat(
            acc.spans, F.array(F.struct(start.alias("start"), end.alias("end")))
        )
        spans = F.when(message.role == "assistant", extended_spans).otherwise(acc.spans)
        return F.struct(
            (end + len(template.separator)).alias("position"), spans.alias("spans")
        )

    initial_value = F.struct(F.lit(0), F.array()).cast(
        "struct<position long, spans array<struct<start long, end long>>>"
    )
    return F.aggregate(
        "messages", initial_value, accumulate_spans, lambda acc: acc.spans
    )

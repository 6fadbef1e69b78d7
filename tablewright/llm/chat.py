"""Format logged conversations as training text, dropping snapshots of unfinished conversations.

A chat service logs the full history with every reply, so most logged conversations are a prefix
of a longer one. Each turn gets a rolling hash of the conversation up to that turn. A conversation
whose final hash occurs inside another conversation is such a snapshot and is removed with an
anti-join. This step shuffles only hashes; the text is shuffled once, for rendering.

Hashing never needs a whole conversation in one task. Turns are bucketed by turn number (the
``stretch`` column), and running sums are carried over from one bucket to the next.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.runtime import stage, stage_result
from tablewright.operators.lookups import Lookup, apply_lookups
from tablewright.operators.reshape import union_by_name

_TURNS_PER_BUCKET = 4096

_TURN_COLUMNS = ["conv_id", "turn", "first_hash", "second_hash"]
_BUCKET_KEY = ["conv_id", "stretch"]
_PART_KEY = ["conv_id", "part"]
_PREFIX_KEY = ["position", "high", "low"]


class ChatTemplate(NamedTuple):
    """Delimiters placed before a role, between the role and its message, and after the message."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Render each conversation that is not a prefix of a longer one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are compared by
    128-bit hashes of their ordered roles and texts. Among duplicates, the smallest ``conv_id`` is
    kept. Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``: the zero-based
    character offset and length of each trained-role message, including its closing delimiter.

    By default each conversation is one row (part 0), regardless of how its turns are numbered. Set
    ``turns_per_row`` if a conversation may be too large for one task. A new part then starts every
    ``turns_per_row`` turns, or one turn later if that keeps a trained-role message with the
    preceding message.

    A null text is treated as empty, a null role as "unknown" and a null turn as turn 0. Ties on
    ``turn`` are broken by content hash, and duplicate rows count once. Rows with a null ``conv_id``
    are dropped. Texts are never truncated. Other columns are ignored, and empty input produces an
    empty result.
    """
    turn = F.zeroifnull(F.col("turn").cast("long"))
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    messages = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        turn.alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("first_hash"),
        F.xxhash64(F.lit(2), role, text).alias("second_hash"),
        role.alias("role"),
        text.alias("text"),
    )
    hashes = messages.select(
        *_TURN_COLUMNS, (F.col("role") == template.trained_role).alias("trained")
    )
    part_plan = stage_result(
        turns.sparkSession, lambda: _plan_conversation_parts(hashes, turns_per_row)
    )
    part_assignments = stage(part_plan.filter(F.col("turn").isNotNull()))
    with_parts = apply_lookups(
        messages, Lookup(part_assignments, _TURN_COLUMNS)
    ).fillna(0, ["part"])
    return _render_messages(
        with_parts.join(part_plan.filter(F.col("turn").isNull()), _PART_KEY, "anti"),
        template,
    )


def _add_running_sums(df: DataFrame, terms: dict[str, Column]) -> DataFrame:
    """Add a per-conversation running sum of each term, including the current turn."""
    prior_buckets_window = Window.partitionBy("conv_id").orderBy("stretch")
    prior_buckets_window = prior_buckets_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = F.struct(
        *(F.sum(name).over(prior_buckets_window).alias(name) for name in terms)
    )
    bucket_carries = (
        df.groupBy(*_BUCKET_KEY)
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .select(*_BUCKET_KEY, carry.alias("carry"))
    )
    running_window = Window.partitionBy(*_BUCKET_KEY).orderBy(
        "turn", "first_hash", "second_hash"
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        name: F.sum(term).over(running_window) + F.zeroifnull(F.col("carry")[name])
        for name, term in terms.items()
    }
    return df.join(bucket_carries, _BUCKET_KEY).withColumns(running_sums).drop("carry")


def _plan_conversation_parts(hashes: DataFrame, turns_per_row: int | None) -> DataFrame:
    """Return the ``part`` of each turn after part 0, plus a null-turn row for each part to drop.

    A part is dropped if its conversation is a prefix of a longer one or duplicates one with a
    smaller id.
    """
    bucketed = hashes.withColumn("stretch", F.floor(F.col("turn") / _TURNS_PER_BUCKET))
    adjusted_index = F.greatest(
        F.col("position") - 1 - F.col("trained").cast("int"), F.lit(0)
    )
    part = (
        F.floor(adjusted_index / turns_per_row)
        if turns_per_row
        else F.lit(0).cast("long")
    )
    with_positions = _add_running_sums(
        bucketed.repartition(*_BUCKET_KEY).distinct(), {"position": F.lit(1)}
    )
    with_parts = stage(with_positions.withColumn("part", part))
    terms = {
        name: F.xxhash64("position", hash_column).cast("decimal(20, 0)")
        for name, hash_column in (("high", "first_hash"), ("low", "second_hash"))
    }
    prefixes = stage(_add_running_sums(with_parts, terms))
    # Subtracting a turn's own term from its prefix hash gives the hash of the prefix it extends.
    proper_prefixes = prefixes.select(
        (F.col("position") - 1).alias("position"),
        *((F.col(name) - term).alias(name) for name, term in terms.items()),
    )
    maximal_conversations = (
        prefixes.groupBy("conv_id")
        .agg(F.max(F.struct(*_PREFIX_KEY)).alias("whole"))
        .select("conv_id", "whole.*")
        .groupBy(*_PREFIX_KEY)
        .agg(F.min("conv_id").alias("conv_id"))
        .join(
            proper_prefixes.filter(F.col("position") > 0).distinct(),
            _PREFIX_KEY,
            "anti",
        )
    )
    superseded_parts = (
        prefixes.select(*_PART_KEY)
        .distinct()
        .join(maximal_conversations, "conv_id", "anti")
    )
    return union_by_name(
        [
            with_parts.filter(F.col("part") > 0).select(*_TURN_COLUMNS, "part"),
            superseded_parts,
        ]
    )


def _render_messages(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    header = F.concat(F.lit(template.opening), "role", F.lit(template.separator))
    body = F.concat("text", F.lit(template.closing))
    sort_columns = ["turn", "first_hash", "second_hash"]
    part_window = Window.partitionBy(*_PART_KEY).orderBy(*sort_columns)
    is_duplicate = F.struct(*sort_columns).eqNullSafe(
        F.lag(F.struct(*sort_columns)).over(part_window)
    )
    end_offset = F.sum(F.length(header) + F.length(body)).over(part_window)
    with_spans = (
        messages.withColumn("repeated", is_duplicate)
        .filter(~F.col("repeated"))
        .withColumns(
            {
                "start": end_offset - F.length(body),
                "length": F.length(body).cast("long"),
            }
        )
    )
    rendered_messages = F.sort_array(
        F.collect_list(F.struct("start", F.concat(header, body).alias("text")))
    )
    trained_span = F.when(
        F.col("role") == template.trained_role, F.struct("start", "length")
    )
    return with_spans.groupBy(*_PART_KEY).agg(
        F.count("*").alias("n_turns"),
        F.array_join(rendered_messages["text"], "").alias("text"),
        F.sort_array(F.collect_list(trained_span)).alias("trained_spans"),
    )

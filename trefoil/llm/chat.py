"""Convert chat logs to training text, dropping conversations that are a prefix of a longer one.

A log that stores the full history with every request contains each conversation once per reply, which would
overrepresent early turns in training. A rolling hash identifies every prefix of every conversation, and an
anti-join drops conversations whose full hash matches another's prefix. Only built-in functions are used, and
the text is shuffled once, for rendering. Only conversations too long for a single task need extra shuffles,
which split them across partitions and produce the same hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    max_by,
    posexplode,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from trefoil.operators.relational import join_lookup
from trefoil.sources.scratch import materialize

TURNS_PER_PART = 1024

_PREFIX_KEY_COLUMNS = ["position", "high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: `start`, role, newline, text, `end`, newline. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_role: str = "system"
    reply_role: str = "assistant"
    missing_role: str = "unknown"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate and render the conversations in `turns_df` (`conv_id`, `turn`, `role`, `text`).

    A conversation is dropped if its roles and texts are a prefix of a longer one, regardless of turn numbering.
    Among exact duplicates the smallest `conv_id` is kept, with their count in `n_copies`. The other columns are
    `part`, its `n_turns`, its `text`, and `reply_spans`: the zero-based, end-exclusive code point ranges to
    train on, covering each reply and its end marker. A conversation is one row (part 0) unless it has more than
    `turns_per_part` turns. Markers inside a turn are escaped with a space after their first character, so they
    cannot be mistaken for the template's own.

    Turns are ordered by `turn`, nulls last. Ties are broken by role (system first, reply last), then by content
    digest. Duplicate rows count once. Null text becomes empty, a null role becomes the template's `missing_role`,
    and rows with a null `conv_id` are dropped. Other columns are ignored, and empty input gives empty output.
    """
    turns_df = turns_df.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    long_ids_df = materialize(
        turns_df.groupBy("conv_id").count().filter(col("count") > turns_per_part)
    )
    turns_df = turns_df.withColumn(
        "order", _turn_sort_key(struct("turn", "role", "text"), template)
    )
    part = expr(f"(position - 1) div {turns_per_part:d}")

    short_df = turns_df.join(long_ids_df, "conv_id", "anti")
    prefixes_df = _prefix_hashes(short_df)
    part_turns_df = short_df.withColumn("part", lit(0).cast("long"))
    if not long_ids_df.isEmpty():
        long_df = turns_df.join(long_ids_df, "conv_id", "semi").dropDuplicates(
            ["conv_id", "order"]
        )
        long_prefixes_df = materialize(
            _partitioned_prefix_hashes(long_df.select("conv_id", "order"))
        )
        part_lookup_df = long_prefixes_df.select("conv_id", "order", part.alias("part"))
        prefixes_df = prefixes_df.unionByName(
            long_prefixes_df.select(prefixes_df.columns)
        )
        part_turns_df = part_turns_df.unionByName(
            long_df.join(part_lookup_df, ["conv_id", "order"])
        )

    maximal_df = _find_maximal_conversations(materialize(prefixes_df))
    output_parts_df = maximal_df.select(
        "conv_id", explode(sequence(lit(0), part)).alias("part"), "n_copies"
    )
    return _render_parts(
        _collect_ordered_turns(part_turns_df, output_parts_df, template), template
    )


def _turn_sort_key(turn: Column, template: ChatTemplate) -> Column:
    """Build the sort key for a (`turn`, `role`, `text`) struct, ending in a 128-bit `digest` of role and text."""
    content = concat_ws(":", length(turn["role"]), turn["role"], turn["text"])
    return struct(
        isnull(turn["turn"]).alias("unnumbered"),
        turn["turn"].alias("turn"),
        (turn["role"] != template.system_role).alias("not_system"),
        (turn["role"] == template.reply_role).alias("reply"),
        unhex(substring(sha2(content, 256), 1, 32)).alias("digest"),
    )


def _turn_hashes() -> dict[str, Column]:
    """Hash a turn's content and position into two 64-bit halves. Their running XOR over turns identifies a prefix."""
    return {
        half: xxhash64(lit(half), "position", "order.digest")
        for half in ("high", "low")
    }


def _prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Return each distinct turn's one-based `position` and the rolling hash (`high`, `low`) of the prefix it ends."""
    grouped_df = turns_df.groupBy("conv_id").agg(
        sort_array(collect_set("order")).alias("orders")
    )
    indexed_df = grouped_df.select(
        "conv_id", posexplode("orders").alias("position", "order")
    )
    indexed_df = indexed_df.withColumn("position", col("position").cast("long") + 1)
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    hash_cols = (
        bit_xor(value).over(running_window).alias(half)
        for half, value in _turn_hashes().items()
    )
    return indexed_df.select("conv_id", "position", *hash_cols)


def _partitioned_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Compute `_prefix_hashes` for distinct turns, range-partitioned so a long conversation cannot overload one task."""
    partitioned_df = materialize(
        turns_df.repartitionByRange("conv_id", "order").withColumn(
            "slice", spark_partition_id()
        )
    )
    indexed_df = _with_running_aggregates(
        partitioned_df, F.sum, lambda left, right: left + right, position=lit(1)
    )
    return _with_running_aggregates(
        indexed_df,
        bit_xor,
        lambda left, right: left.bitwiseXOR(right),
        **_turn_hashes(),
    )


def _with_running_aggregates(
    turns_df: DataFrame,
    total: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    **values: Column,
) -> DataFrame:
    """Add each value's running aggregate, combining the one within its partition (`slice`) with earlier partitions."""
    subtotals_df = turns_df.groupBy("conv_id", "slice").agg(
        *(total(value).alias(name) for name, value in values.items())
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = subtotals_df.select(
        "conv_id",
        "slice",
        count("*").over(preceding_window).alias("slices_before"),
        struct(
            *(total(col(name)).over(preceding_window).alias(name) for name in values)
        ).alias("carried"),
    )
    turns_df = join_lookup(
        turns_df,
        offsets_df.filter("slices_before > 0").drop("slices_before"),
        ["conv_id", "slice"],
    )
    running_window = (
        Window.partitionBy("conv_id", "slice")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: combine(
            total(value).over(running_window), coalesce(f"carried.{name}", lit(0))
        )
        for name, value in values.items()
    }
    return turns_df.withColumns(running_totals).drop("carried")


def _find_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Return one `conv_id` and the last `position` of each distinct conversation that is not a prefix of another."""
    full_hashes_df = prefixes_df.groupBy("conv_id").agg(
        *(max_by(name, "position").alias(name) for name in _PREFIX_KEY_COLUMNS)
    )
    deduped_df = full_hashes_df.groupBy(*_PREFIX_KEY_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    # If more conversations share a prefix than end at it, at least one of them is longer.
    shared_df = (
        prefixes_df.groupBy(*_PREFIX_KEY_COLUMNS)
        .agg(count("*").alias("passing"))
        .filter("passing > 1")
    )
    shared_df = shared_df.withColumnsRenamed(
        {name: f"shared_{name}" for name in _PREFIX_KEY_COLUMNS}
    )
    same_prefix = [col(name) == col(f"shared_{name}") for name in _PREFIX_KEY_COLUMNS]
    return deduped_df.join(
        shared_df, [*same_prefix, col("passing") > col("n_copies")], "anti"
    )


def _collect_ordered_turns(
    turns_df: DataFrame, output_parts_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Collect the sorted `turns` of each output `part`. Recomputing the sort key is cheaper than shuffling it."""
    by_part = turns_df.join(output_parts_df, ["conv_id", "part"]).groupBy(
        "conv_id", "part", "n_copies"
    )
    parts_df = by_part.agg(collect_set(struct("turn", "role", "text")).alias("turns"))

    def with_sort_key(turn: Column) -> Column:
        return struct(
            _turn_sort_key(turn, template).alias("order"),
            turn["role"].alias("role"),
            turn["text"].alias("text"),
        )

    return parts_df.withColumn("turns", sort_array(transform("turns", with_sort_key)))


def _render_parts(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def escape_markers(text: Column) -> Column:
        for marker in filter(None, (template.start, template.end)):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def render_turn(turn: Column) -> Column:
        header = concat(lit(template.start), escape_markers(turn["role"]), lit("\n"))
        line = concat(header, escape_markers(turn["text"]), lit(f"{template.end}\n"))
        return struct(
            line.alias("line"),
            length(header).alias("head"),
            turn["order"]["reply"].alias("reply"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["end"] + length(turn["line"])
        span = struct(
            (acc["end"] + turn["head"]).alias("start"), (end - 1).alias("end")
        )
        spans = when(turn["reply"], concat(acc["spans"], array(span))).otherwise(
            acc["spans"]
        )
        return struct(end.alias("end"), spans.alias("spans"))

    initial_acc = struct(lit(0), array()).cast(
        "struct<end: long, spans: array<struct<start: long, end: long>>>"
    )
    return parts_df.withColumn("turns", transform("turns", render_turn)).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        "n_copies",
        array_join("turns.line", "").alias("text"),
        aggregate("turns", initial_acc, accumulate_spans)["spans"].alias("reply_spans"),
    )

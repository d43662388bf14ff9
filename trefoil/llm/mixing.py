"""Mix sources to target weights using balanced sampling.

At a sampling rate of 2.3, each document is included twice, and a third time with probability 0.3. With independent
draws, long documents would add substantial variance to the sampled word count. The cube method (Deville and
Tillé, 2004) instead runs a random walk on the inclusion probabilities until each is 0 or 1, preserving the
expected word and document counts. This flight phase needs only three documents at a time, so blocks of a source
are processed independently and their undecided documents are merged for the next round. The landing phase
resolves the last few documents of each source by exhaustive search.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from trefoil.functions import ColumnOrName
from trefoil.llm import rows
from trefoil.llm.words import WHITESPACE_TABLE, TokenizedTexts, block_ranges
from trefoil.operators.relational import join_lookup, union_all
from trefoil.sources.scratch import materialize

MAX_REPEATS = 3
DOCUMENTS_PER_BLOCK = 4096
# Maximum number of undecided documents left after a flight phase.
LANDING_PHASE_SIZE = 12
# Landing phase penalty per unit of document count error, as a fraction of the mean document size in words.
DOCUMENT_WEIGHT = 0.05

# A mapping from source to weight (unlisted sources get 0), or a function from the source column to a weight.
Weights = Mapping[str | None, float] | Callable[[Column], Column]

_CONTENT_COLUMNS = ("source", "text")
_PROBABILITY_TOLERANCE = 1e-12


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources in code point order, with the null source last."""

    def assign_weight(source: Column) -> Column:
        source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return array(*(lit(float(weight)) for weight in weights))[
            source_index % len(weights)
        ]

    return assign_weight


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    TokenizedTexts(texts[block], WHITESPACE_TABLE).counts
                    for block in block_ranges(texts)
                ]
            )
        )

    return arrow_udf(count_words, LongType())(text)


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    documents_per_block: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Compute how many copies of each row of `documents` (`doc_id`, `source`, `text`) to include in the mix.

    Returns `doc_id`, `source`, `size` in words, `source_size`, the source's `target` and `copies`. Targets allocate
    `fraction` of the total word count by weight. Each is capped at `max_repeats` times the source size, and any
    excess is redistributed by weight to the other sources, up to their caps. A source's sampled word count differs
    from its target by less than one document, usually much less. The result is deterministic given the rows and `seed`.

    A null source is treated as a separate source. Null and blank texts have size 0, and a source with only such
    texts gets target 0 and no copies. Duplicate rows and rows with null or duplicate ids are sampled individually.
    Other columns are ignored, and empty input gives empty output.
    """
    plan = _build_sampling_plan(
        documents, weights, fraction, max_repeats, seed, documents_per_block
    )
    return plan.select(
        "key.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Resample `documents` using the copy counts from `plan_mix`, preserving all columns.

    Most copy counts equal the source's rounded sampling rate, so only the exceptions are joined by document key.
    """
    plan = _build_sampling_plan(
        documents, weights, fraction, max_repeats, seed, DOCUMENTS_PER_BLOCK
    )
    copies_by_key = plan.groupBy("key", "usual").agg(F.sum("copies").alias("copies"))
    deduplicated = (
        rows.deduplicate_documents(documents, *_CONTENT_COLUMNS)
        if rows.has_duplicate_keys(plan)
        else documents
    )
    keyed_rows = rows.to_keyed_rows(deduplicated, *_CONTENT_COLUMNS).withColumn(
        "source", col("row.source")
    )
    keyed_rows = join_lookup(
        keyed_rows,
        plan.select("source", "usual").distinct(),
        ["source"],
        match_nulls=True,
    )
    with_overrides = rows.join_decisions(
        keyed_rows, copies_by_key.filter("copies != usual").drop("usual")
    )
    copies = coalesce("copies", "usual").cast("int")
    return with_overrides.select("row", explode(array_repeat(lit(0), copies))).select(
        "row.*"
    )


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most `LANDING_PHASE_SIZE` probabilities, preserving expectations, sum and size-weighted sum."""
    probabilities = probabilities.copy()
    undecided = rng.permutation(len(probabilities))
    while (
        len(
            undecided := undecided[
                (probabilities[undecided] > 0) & (probabilities[undecided] < 1)
            ]
        )
        > LANDING_PHASE_SIZE
    ):
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
        # Move in the null space of the two constraints. For three equal sizes it is a plane; any direction in it works.
        directions = np.cross(sizes[triples], np.ones(3))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        current = probabilities[triples]
        max_forward = _max_step_size(current, directions)
        max_backward = _max_step_size(current, -directions)
        step = np.where(
            rng.random(len(triples)) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * directions
        probabilities[triples] = np.where(
            np.abs(updated - updated.round()) < _PROBABILITY_TOLERANCE,
            updated.round(),
            updated,
        )
    return probabilities


def run_landing_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining probabilities to minimise word and document count error, breaking ties randomly."""
    undecided = np.flatnonzero((probabilities > 0) & (probabilities < 1))
    assignments = (
        rng.permutation(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    )
    deviations = assignments - probabilities[undecided]
    mean_size = (sizes[undecided].sum() + 1) / max(len(undecided), 1)
    best_index = np.argmin(
        np.abs(deviations @ sizes[undecided])
        + DOCUMENT_WEIGHT * mean_size * np.abs(deviations.sum(axis=1))
    )
    rounded = probabilities.copy()
    rounded[undecided] = assignments[best_index]
    return rounded


def _max_step_size(probabilities: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return the largest step along each triple's direction that keeps its probabilities within [0, 1]."""
    return np.divide(
        (directions > 0) - probabilities,
        directions,
        out=np.full(directions.shape, np.inf),
        where=directions != 0,
    ).min(axis=1)


def _build_sampling_plan(
    documents: DataFrame,
    weights: Weights,
    fraction: float,
    max_repeats: int,
    seed: int,
    documents_per_block: int,
) -> DataFrame:
    if fraction < 0 or max_repeats < 1 or documents_per_block < 2 * LANDING_PHASE_SIZE:
        raise ValueError(
            f"expected share >= 0, max_repeats >= 1 and documents_per_block >= {2 * LANDING_PHASE_SIZE}"
        )
    sampling_units = materialize(
        documents.select(
            rows.row_key(*_CONTENT_COLUMNS), "source", word_count("text").alias("size")
        )
    )
    source_totals = sampling_units.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("undecided")
    )
    source_targets = _with_targets(
        materialize(source_totals.withColumn("weight", _weight(weights))),
        fraction,
        max_repeats,
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    sampling_units = join_lookup(
        sampling_units, source_targets.drop("weight"), ["source"], match_nulls=True
    )
    sampling_units = sampling_units.withColumns(
        {
            "whole": floor(sampling_rate),
            "chance": sampling_rate - floor(sampling_rate),
            "usual": floor(sampling_rate + 0.5),
        }
    )

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("lot", "ascending"), ("chance", "ascending")])
        rng = np.random.default_rng(block["lot"][0].as_py() % 2**64)
        sizes = block["size"].to_numpy().astype(np.float64)
        probabilities = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
        if block["blocks"][0].as_py() == 1:
            probabilities = run_landing_phase(probabilities, sizes, rng)
        return block.set_column(
            block.schema.get_field_index("chance"), "chance", pa.array(probabilities)
        )

    round_results = []
    while not round_results or not sampling_units.isEmpty():
        seeded_hash = xxhash64(lit(seed), lit(len(round_results)), "key")
        with_blocks = sampling_units.withColumns(
            {"lot": seeded_hash, "blocks": ceil(col("undecided") / documents_per_block)}
        )
        with_blocks = with_blocks.withColumn("block", pmod("lot", "blocks"))
        sampled = materialize(
            with_blocks.groupBy("source", "block").applyInArrow(
                sample_block, with_blocks.schema
            )
        )
        round_results.append(sampled.filter("chance IN (0, 1)"))
        sampling_units = sampled.filter("chance NOT IN (0, 1)").withColumn(
            "undecided", col("blocks") * LANDING_PHASE_SIZE
        )
    return union_all(*round_results).withColumn(
        "copies", col("whole") + col("chance").cast("long")
    )


def _weight(weights: Weights) -> Column:
    if callable(weights):
        return coalesce(weights(col("source")).cast("double"), lit(0.0))
    if any(not weight >= 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    weight_cases = (
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return coalesce(*weight_cases, lit(0.0))


def _with_targets(sources: DataFrame, fraction: float, max_repeats: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    max_words = (col("source_size") * max_repeats).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        remaining_words = F.sum("source_size") * fraction - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, max_words)
            )
        words_per_weight = next_words_per_weight

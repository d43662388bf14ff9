"""Detect benchmark contamination in documents using a prefix-filtered set similarity join.

Each benchmark item is split into probes: sliding word windows, or the whole item. A probe is represented as a
set of word shingles and matches any document window of the same length that contains enough of that set.

1. A single scan splits the documents into overlapping tiles, so every probe-sized window fits within a tile.
   A size-capped Bloom filter drops tiles with too few benchmark shingles during the scan.
2. Shingles are ranked by frequency across the remaining tiles, and each probe joins only on its rarest ones.
3. Length and positional filters prune the candidate pairs.
4. Each candidate is verified by sliding the probe over the tile and computing exact containment at each offset.

The benchmark is joined as a DataFrame, so there is no limit on its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
)

from trefoil.llm import rows
from trefoil.llm.bloom import build_bloom_filter, might_contain
from trefoil.llm.set_join import candidate_pairs, min_required_overlap, prefix_postings
from trefoil.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    counts_to_offsets,
    shingle_hashes,
    slices_to_list_array,
    iter_text_blocks,
)
from trefoil.operators.relational import join_lookup
from trefoil.sources.scratch import materialize

_PROBES_SCHEMA = "item_id string, phrase string, shingles array<long>, length int, width int, stride int"
_SCANNED_SCHEMA = (
    "key struct<doc_id: long, digest: long>, n_words long, "
    "tiles array<struct<start: long, width: int, stride: int, phrase: string, shingles: array<long>>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Each window of `window_words` consecutive words in an item is a probe. If the item is shorter, or `window_words`
    is None, the whole item is one probe. If `threshold` is None, a probe must match word for word. Otherwise a
    document window of the same length must contain at least that fraction of the probe's distinct shingles,
    each `shingle_words` words long.
    """

    window_words: int | None = 10
    threshold: float | None = None
    shingle_words: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or (
            self.window_words is not None and self.window_words < 1
        ):
            raise ValueError("windows and shingles need at least one word")

    @property
    def containment(self) -> float:
        """Minimum fraction of a probe's shingles required by the set join."""
        return 1.0 if self.threshold is None else self.threshold


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Measure the overlap of each row in `documents` (`doc_id`, `text`) with `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `n_words`, `n_hit` (number of words covered by a match), `spans` (merged word ranges,
    zero-based and end-exclusive) and `item_ids` (sorted as strings). Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lower-cased.

    Null and empty texts have no words, so such items never match. An item with a null id contributes matches
    but is omitted from `item_ids`. Each document row is evaluated on its own text, even if its id is null or
    duplicated. Duplicate items count once. Other columns are ignored. An empty benchmark produces no matches.
    """
    scanned, probe_items, matches = _find_matches(documents, benchmark, config)
    matches = materialize(matches)
    matched_items = matches.select("key", "probe").distinct().join(probe_items, "probe")
    item_ids_by_doc = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return join_lookup(
        scanned.drop("tiles"),
        _merge_spans(matches).join(item_ids_by_doc, "key"),
        ["key"],
    ).select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `documents` for which `measure_contamination` finds no match, preserving all columns."""
    _, _, matches = _find_matches(documents, benchmark, config)
    return rows.exclude_by_key(documents, matches)


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the scanned documents, the probe-to-item mapping and the matches (`key`, `probe`, `start`, `end`)."""
    item_probes = materialize(_build_probes(benchmark, config))
    probes = materialize(item_probes.drop("item_id").dropDuplicates(["probe"]))
    scanned = materialize(_scan_documents(documents, probes, config))
    tiles = scanned.select("key", inline("tiles")).select(
        struct("key", "start", "width", "stride").alias("block"),
        col("phrase").alias("passage"),
        "shingles",
    )
    tiles = materialize(tiles.dropDuplicates(["block"]))

    tile_sets = tiles.select("block", array_distinct("shingles").alias("tokens"))
    frequencies = materialize(
        tile_sets.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    prefixes = prefix_postings(
        _postings_by_frequency(probes, "probe", frequencies), config.containment
    )
    candidates = candidate_pairs(
        _postings_by_frequency(tile_sets, "block", frequencies), prefixes
    )
    matches = _verify_candidates(
        candidates.join(probes, "probe").join(tiles, "block"), config
    )
    return scanned, item_probes.select("probe", "item_id").distinct(), matches


def _build_probes(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build the probes for each item, deriving shingle `width` and tile `stride` from the probe's `length` in words."""

    def extract_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches):
            words = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
            strings = words.strings()
            hashes = words.hashes()
            remaining = words.remaining()
            lengths = np.minimum(words.counts, config.window_words or len(words))[
                words.owners
            ]
            widths = np.minimum(lengths, config.shingle_words)
            strides = 2 ** np.ceil(np.log2(lengths)).astype(np.int64)
            for width, stride in set(zip(widths.tolist(), strides.tolist())):
                starts = np.flatnonzero(
                    (remaining >= lengths) & (widths == width) & (strides == stride)
                )
                ends = starts + lengths[starts]
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(words.owners[starts]),
                        "phrase": pc.binary_join(
                            slices_to_list_array(strings, starts, ends), " "
                        ),
                        "shingles": slices_to_list_array(
                            _hash_shingles(hashes, width, stride),
                            starts,
                            ends - width + 1,
                        ),
                        "length": lengths[starts].astype(np.int32),
                        "width": widths[starts].astype(np.int32),
                        "stride": strides[starts].astype(np.int32),
                    }
                )

    windows = benchmark.select(col("item_id").cast("string"), "text").mapInArrow(
        extract_probes, _PROBES_SCHEMA
    )
    probes = windows.withColumns(
        {"probe": unhex(sha2("phrase", 224)), "tokens": array_distinct("shingles")}
    )
    return probes.drop("shingles")


def _hash_shingles(word_hashes: np.ndarray, width: int, stride: int) -> np.ndarray:
    """Hash shingles salted with `stride`, so probes only match tiles with the same stride."""
    return shingle_hashes(word_hashes, width, stride).view(np.int64)


def _scan_documents(
    documents: DataFrame, probes: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each document's `key`, `n_words` and the `tiles` with enough shingles in the benchmark's Bloom filter."""
    min_overlap_col = F.min(min_required_overlap(size("tokens"), config.containment))
    tile_specs = [
        tuple(row)
        for row in probes.groupBy("width", "stride")
        .agg(F.max("length"), min_overlap_col)
        .collect()
    ]
    bloom = build_bloom_filter(probes, explode("tokens"))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches):
            words = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
            strings, hashes = words.strings(), words.hashes()
            doc_indices, tiles = [], []
            for width, stride, max_length, min_overlap in tile_specs or [(1, 1, 1, 1)]:
                shingles = _hash_shingles(hashes, width, stride)
                cumulative_hits = counts_to_offsets(
                    might_contain(bloom.value, shingles)
                )
                starts, ends = words.tiles(stride, stride + max_length - 1)
                is_candidate = (
                    cumulative_hits[np.maximum(ends - width + 1, starts)]
                    - cumulative_hits[starts]
                    >= min_overlap
                )
                starts = starts[is_candidate]
                ends = ends[is_candidate]
                doc_indices.append(words.owners[starts])
                fields = {
                    "start": starts - words.bounds[doc_indices[-1]],
                    "width": np.full(len(starts), width, np.int32),
                    "stride": np.full(len(starts), stride, np.int32),
                    "phrase": pc.binary_join(
                        slices_to_list_array(strings, starts, ends), " "
                    ),
                    "shingles": slices_to_list_array(
                        shingles, starts, ends - width + 1
                    ),
                }
                tiles.append(pa.record_batch(fields).to_struct_array())
            doc_indices = np.concatenate(doc_indices)
            offsets = counts_to_offsets(np.bincount(doc_indices, minlength=len(batch)))
            sorted_tiles = pa.concat_arrays(tiles).take(np.argsort(doc_indices))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_words": words.counts,
                    "tiles": slices_to_list_array(
                        sorted_tiles, offsets[:-1], offsets[1:]
                    ),
                }
            )

    return documents.select(rows.row_key("text"), "text").mapInArrow(
        scan_batches, _SCANNED_SCHEMA
    )


def _postings_by_frequency(
    token_sets: DataFrame, id_col: str, frequencies: DataFrame
) -> DataFrame:
    """Explode each set of `tokens` into postings ranked by ascending frequency. Tokens in no tile rank first."""
    postings = token_sets.select(
        id_col, size("tokens").alias("size"), explode("tokens").alias("token")
    )
    frequency_window = Window.partitionBy(id_col).orderBy(
        asc_nulls_first("count"), "token"
    )
    return postings.join(frequencies, "token", "left").withColumn(
        "position", row_number().over(frequency_window) - 1
    )


def _verify_candidates(candidates: DataFrame, config: MatchConfig) -> DataFrame:
    """Check each probe at each offset in its tile. Windows are truncated only for documents shorter than the probe."""
    length_diff = size("words") - col("length")
    eligible = candidates.withColumn("words", split("passage", " ")).filter(
        (length_diff >= 0) | (col("block.start") == 0)
    )
    max_offset = greatest(least(length_diff, col("stride") - 1), lit(0))
    windows = eligible.withColumn("offset", explode(sequence(lit(0), max_offset)))
    matches = windows.filter(
        "size(array_intersect(slice(shingles, offset + 1, length - width + 1), tokens)) >= needed"
    )
    if config.threshold is None:
        matches = matches.filter(
            "array_join(slice(words, offset + 1, length), ' ') = phrase"
        )
    return matches.selectExpr(
        "block.key",
        "probe",
        "block.start + offset AS start",
        "block.start + least(offset + length, size(words)) AS end",
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into `spans` for each `key`, with their total length as `n_hit`."""
    doc_window = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = (
        matches.groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("reached", prev_max_end)
    )
    with_span_ids = intervals.withColumn(
        "span", count_if(col("start") > col("reached")).over(doc_window)
    )
    spans = with_span_ids.groupBy("key", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("key").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )

"""End-to-end question answering job over enriched ratings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from trefoil.retrieval.answers import answer_from_index, answer_questions
from trefoil.retrieval.encoders import DEFAULT_ENCODER, Encoder
from trefoil.retrieval.generators import Generator, first_line, require_grounding
from trefoil.retrieval.index import SearchIndex


def answer_from_ratings(
    load_ratings: Callable[[], DataFrame],
    questions: DataFrame,
    index_path: str,
    encoder: Encoder = DEFAULT_ENCODER,
    generator: Generator = first_line,
    threads: int = 1,
    approximate: bool = False,
) -> DataFrame:
    """Answer questions from the index at `index_path`, using the same encoder for chunks and questions.

    `load_ratings` is called to load the enriched ratings only if no complete index exists. A blank question,
    an empty search result or a generator exception fails only the affected question. Exact search is
    O(questions * chunks); set `approximate` for large question tables.
    """
    index = SearchIndex(questions.sparkSession, index_path, encoder)
    chunks = index.open_or_build(load_ratings).chunks
    if approximate:
        return answer_from_index(
            questions, index.open_cells()[1], generator, encoder, threads=threads
        )
    return answer_questions(
        questions, chunks, require_grounding(generator), encoder, threads=threads
    )

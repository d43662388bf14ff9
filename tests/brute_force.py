"""Brute-force reference implementations for results that have no reference SQL query."""

import hashlib
import json
import math
import re
from contextlib import suppress
from datetime import date
from itertools import groupby

import numpy as np

from tests.helpers import read_records, run_sql, parse_utc
from trefoil.functions.text import WHITE_SPACE
from trefoil.plans.inputs_sql import SCORED
from trefoil.schemas import ENRICHED_RATINGS


def load_scored_ratings(data_dir):
    return run_sql(data_dir, f"FROM {SCORED}").to_pandas()


def chunks(text, size=500, overlap=50, separators=("\n\n", "\n", " ")):
    found_seps = [separator for separator in separators if separator in text]
    if found_seps:
        first, *rest = text.split(found_seps[0])
        splits = [first, *(found_seps[0] + split for split in rest)]
        remaining_seps = separators[separators.index(found_seps[0]) + 1 :]
    else:
        splits, remaining_seps = list(text), ()
    emitted, buffer = [], []
    for split in splits:
        if len(split) >= size:
            emitted += ["".join(buffer), *chunks(split, size, overlap, remaining_seps)]
            buffer = []
            continue
        if len("".join(buffer) + split) > size:
            emitted.append("".join(buffer))
            suffixes = (buffer[start:] for start in range(len(buffer) + 1))
            buffer = next(
                suffix
                for suffix in suffixes
                if len("".join(suffix)) <= min(overlap, size - len(split))
            )
        buffer.append(split)
    return [
        stripped
        for chunk in (*emitted, "".join(buffer))
        if (stripped := chunk.strip(WHITE_SPACE))
    ]


def tokens(text):
    return re.findall("[A-Za-z0-9]+", text or "")


def embedding(text):
    vector = np.zeros(384)
    for token in tokens(text):
        vector[int(hashlib.md5(token.lower().encode()).hexdigest()[:8], 16) % 384] += 1
    return (vector / (np.linalg.norm(vector) or 1)).astype(np.float32)


def load_valid_embeddings(data_dir, table):
    """Return a table's valid embeddings, keyed by its first column."""
    return {
        next(iter(row.values())): np.array(vector)
        for row in read_records(data_dir, table)
        if len(vector := row["embedding"] or []) == 384
        and None not in vector
        and all(map(math.isfinite, vector))
    }


def rank_chunks_by_distance(query_vector, chunk_vectors):
    """Return all (squared L2 distance, chunk id) pairs, nearest first."""
    if not chunk_vectors:
        return []
    return sorted(
        zip(
            np.square(np.array(list(chunk_vectors.values())) - query_vector)
            .sum(axis=1)
            .tolist(),
            chunk_vectors,
        )
    )


def parse_snapshot_files(data_dir):
    """Map each archived snapshot file to its typed rows, or to None if it is not a single JSON array of objects."""
    lines = sorted(
        (row["file_name"], row["line_id"], row["line"])
        for row in read_records(data_dir, "snapshot_lines")
    )
    rows_by_file = {}
    for name, file_lines in groupby(lines, lambda line: line[0]):
        rows_by_file[name] = None
        with suppress(json.JSONDecodeError):
            parsed = json.loads("\n".join(line for _, _, line in file_lines))
            if isinstance(parsed, list) and all(
                isinstance(row, dict) for row in parsed
            ):
                dtypes = {
                    field.name: field.dataType.typeName() for field in ENRICHED_RATINGS
                }
                rows_by_file[name] = [
                    {
                        key: cast_value(row.get(key), dtype)
                        for key, dtype in dtypes.items()
                    }
                    for row in parsed
                ]
    return rows_by_file


def cast_value(value, dtype):
    is_number = type(value) in (int, float) and math.isfinite(value)
    with suppress(ValueError):
        match dtype, value:
            case "string", str() if value != "NaN":
                return value
            case "boolean", bool():
                return value
            case "double", _ if is_number:
                return float(value)
            case "integer" | "long", _ if is_number and value % 1 == 0:
                return (
                    int(value)
                    if abs(value) < 2 ** (31 if dtype == "integer" else 63)
                    else None
                )
            case "date", str() if len(value) == 10:
                return date.fromisoformat(value)
            case "timestamp", str() if re.fullmatch(
                r"[\d-]{10}T[\d:]{8}(\.\d+)?", value
            ):
                return parse_utc(value)
    return None

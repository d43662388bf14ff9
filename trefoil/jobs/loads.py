"""Load external JSON extracts and validated raw ratings into the warehouse's raw layer."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from trefoil.operators.quality import with_rejection_reasons
from trefoil.rules import DEFAULT_RULES, ScoringRules
from trefoil.schemas import PLAIN_EXTRACT
from trefoil.sources.deliveries import Landing
from trefoil.sources.json_arrays import read_json_arrays
from trefoil.sources.json_lines import (
    infer_fields,
    parse_with_inferred_schema,
    parse_json_lines,
    read_json_lines,
)
from trefoil.sources.scratch import scratch_scope
from trefoil.sources.warehouse import Relation, Warehouse

LOADED_EXTRACT = Relation("raw", "loaded_extract")
ACCEPTED_RATINGS = Relation("raw", "accepted_ratings")
QUARANTINE = Relation("raw", "quarantined_ratings")


class LoadResult(NamedTuple):
    """The loaded table, read back from the catalog, and the rejected records or files."""

    table: DataFrame
    rejected: DataFrame


class InferredLoadResult(NamedTuple):
    """The loaded table, read back from the catalog, and its inferred field metadata."""

    table: DataFrame
    fields: DataFrame


def load_overwrite(
    warehouse: Warehouse,
    source: str,
    relation: Relation = LOADED_EXTRACT,
    schema: StructType = PLAIN_EXTRACT,
) -> LoadResult:
    """Overwrite a table from a JSON Lines directory. Malformed lines stay under `landing/` with their file name."""
    parsed_records = parse_json_lines(read_json_lines(warehouse.spark, source), schema)
    landing = Landing.write(
        parsed_records, f"{warehouse.root}/landing/{warehouse.qualified_name(relation)}"
    )
    return LoadResult(
        warehouse.materialize_table(landing.accepted.drop("file_name"), relation),
        landing.rejected,
    )


@scratch_scope()
def load_arrays(
    warehouse: Warehouse,
    source: str,
    relation: Relation = LOADED_EXTRACT,
    schema: StructType = PLAIN_EXTRACT,
) -> LoadResult:
    """Overwrite a table from a directory of JSON array files, and a second one with the names of malformed files."""
    result = read_json_arrays(warehouse.spark, source, schema)
    rejected_relation = relation._replace(name=f"{relation.name}_rejected_files")
    return LoadResult(
        *warehouse.materialize_tables(
            {
                relation: result.rows.drop("file_name"),
                rejected_relation: result.rejected,
            }
        )
    )


def load_with_inferred_schema(
    warehouse: Warehouse, source: str, relation: Relation = LOADED_EXTRACT
) -> InferredLoadResult:
    """Overwrite a table from a JSON Lines directory, inferring the schema from all records."""
    lines = read_json_lines(warehouse.spark, source)
    fields = infer_fields(lines)
    return InferredLoadResult(
        warehouse.materialize_table(
            parse_with_inferred_schema(lines, fields), relation
        ),
        fields,
    )


@scratch_scope()
def screen_ratings(
    warehouse: Warehouse, raw_ratings: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> LoadResult:
    """Split raw ratings into an accepted table and a quarantine table with `reasons`. Values are not modified."""
    flagged_ratings = with_rejection_reasons(raw_ratings, rules)
    is_valid = col("reasons") == ""
    return LoadResult(
        warehouse.materialize_table(
            flagged_ratings.filter(is_valid).drop("reasons"), ACCEPTED_RATINGS
        ),
        warehouse.materialize_table(flagged_ratings.filter(~is_valid), QUARANTINE),
    )

"""Catalog tables and views, organized into raw, staging and marts schemas."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trefoil.sources import files
from trefoil.sources.scratch import register_cleanup, new_scratch_path

LAYERS = ("raw", "staging", "marts")


class Relation(NamedTuple):
    """A table or view, identified by its layer (one of `LAYERS`) and name."""

    layer: str
    name: str


@dataclass(frozen=True)
class Warehouse:
    """Manages the `<prefix>_<layer>` schemas in the session catalog, with data files under `root`."""

    spark: SparkSession
    root: str
    prefix: str = "esg"

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create a uniquely named warehouse in scratch space. It is dropped when that space is cleaned up."""
        warehouse = cls(
            spark, new_scratch_path(spark, "warehouse"), f"esg_{uuid.uuid4().hex}"
        )

        def drop_schemas() -> None:
            for layer in LAYERS:
                spark.sql(f"DROP SCHEMA IF EXISTS {warehouse.prefix}_{layer} CASCADE")

        register_cleanup(drop_schemas)
        return warehouse

    def qualified_name(self, relation: Relation) -> str:
        """Validate and return the relation's schema-qualified name."""
        name = f"{self.prefix}_{relation.layer}.{relation.name}"
        if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
            raise ValueError(
                f"{name!r} must consist of letters, digits and underscores"
            )
        return name

    def materialize_table(self, df: DataFrame, relation: Relation) -> DataFrame:
        """Overwrite a table's data and schema, and read it back from the catalog. A failed write leaves it unchanged."""
        return self.materialize_tables({relation: df})[0]

    def materialize_tables(
        self, tables: Mapping[Relation, DataFrame]
    ) -> list[DataFrame]:
        """Overwrite multiple tables, replacing existing data only after all writes succeed."""
        with ExitStack() as staged_writes:
            for relation, df in tables.items():
                self._prepare(relation)
                staged_writes.enter_context(files.staged(df, self._folder(relation)))
        return [
            self._register(relation, df.schema.toNullable())
            for relation, df in tables.items()
        ]

    def materialize_view(self, query: str, relation: Relation) -> DataFrame:
        """Create or replace a view, and read it back from the catalog."""
        name = self._prepare(relation)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        return self.spark.table(name)

    def scan_table(self, relation: Relation) -> DataFrame:
        """Read a table or view by name.

        Without a metastore the catalog does not persist across sessions, so a table committed by an
        earlier session is re-registered from its directory.
        """
        name = self._prepare(relation)
        is_committed = files.is_complete(self.spark, self._folder(relation))
        if not self.spark.catalog.tableExists(name):
            if not is_committed:
                raise files.IncompleteDatasetError(f"{name} has not been built")
            self.spark.catalog.createTable(
                name, path=self._folder(relation), source="parquet"
            )
        return self.spark.table(name)

    def _register(self, relation: Relation, schema: StructType) -> DataFrame:
        """Register or refresh a table in the catalog, recreating its entry only if the schema or location changed."""
        name = self.qualified_name(relation)
        folder = self._folder(relation)
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            metadata = json.loads(
                self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
            )
            if (
                metadata.get("location", "").replace(":///", ":/") == folder
                and self.spark.table(name).schema == schema
            ):
                catalog.refreshTable(name)
                return self.spark.table(name)
            if metadata["type"] != "EXTERNAL":
                raise FileExistsError(
                    f"{name} was not made by a warehouse, and dropping it could remove its files"
                )
            self.spark.sql(f"DROP TABLE {name}")
        return catalog.createTable(name, path=folder, source="parquet", schema=schema)

    def _folder(self, relation: Relation) -> str:
        return f"{self._layer_folder(relation)}/{relation.name}"

    def _layer_folder(self, relation: Relation) -> str:
        # Qualify the path, since the catalog would resolve a relative one against its own directory.
        file_system, path = files.resolve_hadoop_path(
            self.spark, f"{self.root}/{relation.layer}"
        )
        return file_system.makeQualified(path).toString()

    def _prepare(self, relation: Relation) -> str:
        name = self.qualified_name(relation)
        schema = name.partition(".")[0]
        if not self.spark.catalog.databaseExists(schema):
            location = re.sub(r"(['\\])", r"\\\1", self._layer_folder(relation))
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'"
            )
        return name

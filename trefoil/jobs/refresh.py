"""Daily refresh job: ingest, publish the extract, overwrite the source table, then rebuild and validate the models."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from trefoil.jobs import models
from trefoil.jobs.ingest import ingest, report_path, snapshot_root
from trefoil.operators.enrich import Run
from trefoil.operators.quality import control_totals
from trefoil.rules import DEFAULT_RULES, ScoringRules
from trefoil.sources import files
from trefoil.sources.extracts import publish_snapshot, read_ratings_json, read_snapshots
from trefoil.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STAGES = ("ingest", "publish", "load", "build", "check")


def extract_folder(warehouse: Warehouse) -> str:
    """Return the fixed path of the warehouse's current extract."""
    return f"{warehouse.root}/extract"


def reset_progress(warehouse: Warehouse) -> None:
    """Make the next refresh start from the first stage. Use when another job overwrites an interrupted run's output."""
    files.write_json_file(warehouse.spark, _progress_path(warehouse), {})


def _progress_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/progress.json"


@dataclass(frozen=True)
class Refresh:
    """A refresh run from `source` (a CSV directory or raw ratings DataFrame) into a warehouse and its root directory.

    Each stage reads only the previous stage's stored output and overwrites its own atomically.
    Stages are therefore idempotent, and an interrupted run can be restarted without cleanup.
    """

    source: str | DataFrame
    warehouse: Warehouse
    run: Run
    rules: ScoringRules = DEFAULT_RULES
    retries: int = 2
    retry_delay_seconds: float = 5

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def snapshots(self) -> str:
        """The root directory of the dated snapshots."""
        return snapshot_root(self.warehouse.root)

    @property
    def extract(self) -> str:
        """The fixed path of the current extract."""
        return extract_folder(self.warehouse)

    @property
    def passed(self) -> bool:
        """Whether the run completed and all checks passed. Failed checks do not trigger a rollback."""
        return (files.read_json_file(self.spark, self._outcome_path) or {}).get(
            "status"
        ) == "passed"

    def execute(self, until: str = STAGES[-1]) -> None:
        """Run the stages in order, up to and including `until`.

        Resumes the target's last run if it is incomplete and had the same run time, source files and rules.
        Otherwise starts from the first stage, as it always does for a DataFrame source, which cannot be
        fingerprinted. A stage that exhausts its retries marks the run as failed.
        """
        run_key = [
            self.run.ingested_at.isoformat(),
            self._source_identity(),
            repr(self.rules),
        ]
        start_index = self._resume_point(run_key)
        files.write_json_file(self.spark, self._outcome_path, {"status": "unfinished"})
        self._note_progress(run_key, start_index)
        for stage_index in range(start_index, STAGES.index(until) + 1):
            try:
                self._with_retries(getattr(self, STAGES[stage_index]))
            except Exception:
                files.write_json_file(
                    self.spark,
                    self._outcome_path,
                    {"status": "failed", "failed_stage": STAGES[stage_index]},
                )
                raise
            self._note_progress(run_key, stage_index + 1)

    def ingest(self) -> None:
        """Write the run date's snapshot."""
        ingest(
            self.spark,
            self.source,
            self.warehouse.root,
            self.run,
            self.rules,
            self._source_identity(),
        )

    def publish(self) -> None:
        """Publish the run date's snapshot as the current extract."""
        publish_snapshot(self.spark, self.snapshots, self.run.as_of_date, self.extract)

    def load(self) -> None:
        """Overwrite the source table from the extract."""
        self.warehouse.materialize_table(
            read_ratings_json(self.spark, self.extract), models.SOURCE
        )

    def build(self) -> None:
        """Rebuild the staging view and both marts."""
        models.build_models(self.warehouse)

    def check(self) -> None:
        """Run data quality checks on the models and record the run's outcome."""
        models.check_models(self.warehouse, self._outcome_path)

    def control_totals(self) -> DataFrame:
        """Compute control totals per dataset and date. They differ if a stage dropped or duplicated a row."""
        built_models = models.load_models(self.warehouse)
        return control_totals(
            {
                "snapshot": read_snapshots(self.spark, self.snapshots),
                "extract": read_ratings_json(self.spark, self.extract),
                "source": self.warehouse.scan_table(models.SOURCE),
                "staging": built_models.staging,
                "company_mart": built_models.company_mart,
            }
        )

    @property
    def _outcome_path(self) -> str:
        return report_path(self.warehouse.root, self.run, "outcome")

    def _source_identity(self) -> str:
        """Fingerprint the source files by path, size and modification time, without reading their contents."""
        if isinstance(self.source, DataFrame):
            return uuid.uuid4().hex
        try:
            file_listing = self.spark.read.load(
                self.source, "binaryFile", recursiveFileLookup=True
            )
        except AnalysisException:
            return f"nothing at {self.source}"
        return str(
            file_listing.agg(
                bit_xor(xxhash64("path", "length", "modificationTime"))
            ).first()[0]
        )

    def _note_progress(self, run_key: list[str], finished_stages: int) -> None:
        progress = {"run": run_key, "finished_stages": finished_stages}
        files.write_json_file(self.spark, _progress_path(self.warehouse), progress)

    def _resume_point(self, run_key: list[str]) -> int:
        progress = files.read_json_file(self.spark, _progress_path(self.warehouse))
        can_resume = (
            progress
            and progress["run"] == run_key
            and progress["finished_stages"] < len(STAGES)
        )
        return progress["finished_stages"] if can_resume else 0

    def _with_retries(self, stage: Callable[[], None]) -> None:
        for _ in range(self.retries):
            try:
                return stage()
            except Exception:
                logger.exception(
                    "stage %s failed; trying again in %s s",
                    stage.__name__,
                    self.retry_delay_seconds,
                )
                time.sleep(self.retry_delay_seconds)
        return stage()

"""The daily pipeline, from file ingestion to metrics refresh."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from wardlens.operators import kpis
from wardlens.operators.checks import check_warehouse
from wardlens.plans import dashboard, deliveries, operations, warehouse
from wardlens.sources.operational import Operational
from wardlens.sources.parquet import write_parquet
from wardlens.sources.scratch import scratch_scope
from wardlens.sources.store import TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    """One run of the daily pipeline, with its progress and results stored in its own ``run_dir``.

    Restarting with the same ``run_dir`` resumes at the first incomplete stage. Stages are
    idempotent, so a failure between finishing a stage and checkpointing it loads no duplicates.
    """

    spark: SparkSession
    delivery: str
    store_dir: str
    warehouse_dir: str
    metrics_dir: str
    run_dir: str
    predictions: str | None = None

    @scratch_scope()
    def run(self) -> dict[str, Any]:
        """Run the incomplete stages in order and return the report of every stage."""
        checkpoint = TableStore(self.spark, self.run_dir)
        for stage in (self.ingest, self.load, self.refresh, self.check, self.measure):
            if stage.__name__ not in checkpoint.marks:
                checkpoint.marks[stage.__name__] = stage()
                checkpoint.publish()
        return checkpoint.marks

    def ingest(self) -> dict[str, int]:
        return deliveries.ingest_delivery(
            self.spark, self.delivery, self._staging, mode="overwrite"
        )

    def load(self) -> dict[str, int]:
        return operations.load_staging(
            self.spark, self._staging, self.store_dir, self.run_dir
        )

    def refresh(self) -> dict[str, int]:
        predictions = warehouse.read_prediction_files(self.spark, self.predictions)
        return warehouse.refresh_warehouse(
            self._source(), self.warehouse_dir, predictions
        )

    def check(self) -> dict[str, tuple[int, int]]:
        """Return the violation count and row count for each data quality check.

        Violations never fail the run, because dirty source data always produces some.
        """
        star_schema = warehouse.read_warehouse(self.spark, self.warehouse_dir)
        predictions = warehouse.read_prediction_files(self.spark, self.predictions)
        checks_df = check_warehouse(star_schema, self._source(), predictions)
        report = {
            name: (violations, total)
            for name, total, violations, _ in checks_df.collect()
        }
        for name, (violations, total) in report.items():
            level = logging.WARNING if violations else logging.INFO
            log.log(level, "%s: %d of %d rows", name, violations, total)
        return report

    def measure(self) -> dict[str, int]:
        facts = warehouse.read_warehouse(self.spark, self.warehouse_dir).flat_facts()
        store = TableStore(self.spark, self.store_dir)
        metrics_df = kpis.post_load_metrics(
            operations.with_inserted_flag(facts, store, self.run_dir)
        )
        written_df = write_parquet(
            metrics_df, f"{self.metrics_dir}/ward_metrics", overwrite=True
        )
        kpi_row_counts = dashboard.refresh_kpis(
            self.spark, self.warehouse_dir, self.metrics_dir
        )
        return {"ward_metrics": written_df.count(), **kpi_row_counts}

    @property
    def _staging(self) -> str:
        return f"{self.run_dir}/staging"

    def _source(self) -> Operational:
        return Operational.from_store(TableStore(self.spark, self.store_dir))

"""Pipeline orchestration: end-to-end runs, backlog processing and single-batch replay."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.errors import IncompleteBatchError, UnknownBatchError
from tillstone.feeds import CUSTOMERS, DIMENSION_FEEDS, FEEDS, ORDERS, PRODUCTS
from tillstone.operators.batches import count_rows_per_batch
from tillstone.operators.checks import CHECK_COLUMNS, failed_checks
from tillstone.operators.star import FACT_SCHEMA
from tillstone.plans.journal import Journal, RunStopped, StageFailedError
from tillstone.plans.landing import land
from tillstone.plans.loading import load_batch
from tillstone.plans.modelling import build_star, check_batch, check_marts
from tillstone.plans.refining import RefineResult, refine_batch, refine_feeds
from tillstone.runtime import create_local_dataframe, union_all
from tillstone.sources.bronze import (
    BronzeSource,
    CsvBronzeSource,
    list_complete_batches,
    get_batch_feeds,
    list_feeds_by_batch,
    latest_batch_id,
)
from tillstone.sources.layers import ParquetLayer
from tillstone.sources.versioned import VersionedTable
from tillstone.sources.warehouse import Warehouse
from tillstone.sources.watched import WatchedDirectory

LAND = "land"
FIND_BATCH = "find_batch"
SILVER = "silver"
RAW_DIMENSIONS = "raw_dimensions"
RAW_ORDERS = "raw_orders"
MARTS = "marts"
CHECKS = "checks"

Stages = Mapping[str, Callable[[], object]]
StopRule = Callable[[str, str], bool]


@dataclass(frozen=True)
class RunReport:
    """The result of running the pipeline for one batch.

    Attributes:
        failure: The failed stage with its batch id and error, if any.
        failed_checks: The failed data quality checks. They are reported but trigger no rollback.
    """

    batch_id: str | None
    failure: StageFailedError | None = None
    failed_checks: list[str] = field(default_factory=list)

    @property
    def succeeded(self) -> bool:
        return self.failure is None

    def raise_if_broken(self) -> None:
        """Raise the stage failure, unless it was caused by a missing or incomplete batch."""
        not_ready_errors = (UnknownBatchError, IncompleteBatchError)
        if self.failure and not isinstance(self.failure.__cause__, not_ready_errors):
            raise self.failure


class Lakehouse:
    """All storage layers under one ``root``, with a journal that makes runs resumable.

    Every stage overwrites a whole batch or a whole mart, so it is idempotent. A completed stage
    is skipped unless files have since been added to its batch.

    Args:
        name: The prefix of the warehouse's namespaces.
        bronze: Overrides the default bronze source at ``ROOT/bronze``. Files can only be
            landed in a :class:`CsvBronzeSource`.
        silver: Overrides the default silver layer at ``ROOT/silver``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str | None = None,
        bronze: BronzeSource | None = None,
        silver: ParquetLayer | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.bronze = bronze or CsvBronzeSource(spark, f"{root}/bronze")
        self.silver = silver or ParquetLayer(spark, f"{root}/silver")
        self.warehouse = Warehouse(spark, f"{root}/warehouse", name).open()
        self.journal = Journal(spark, f"{root}/journal")
        self.check_reports = VersionedTable(
            spark, f"{root}/check_reports", keys=["batch_id", *CHECK_COLUMNS]
        )

    def run_drop(
        self, watched: WatchedDirectory, run_time: datetime, batch_id: str | None = None
    ) -> RunReport:
        """Land the watched directory's files, then process the latest batch end to end.

        If ``batch_id`` is given, all files are assigned to that batch and it is processed instead.
        A rejected file fails only the first run that encounters it.
        """

        def land_files() -> None:
            land(watched, self.bronze, batch_id=batch_id).raise_if_refused(
                only_new=True
            )

        try:
            self.journal.run(batch_id, LAND, land_files)
        except StageFailedError as failure:
            return RunReport(failure.batch_id, failure)
        return self.run_batch(run_time, batch_id)

    def run_batch(self, run_time: datetime, batch_id: str | None = None) -> RunReport:
        """Process the given batch (default: the latest) from bronze to marts, and run the checks.

        The marts are built from that batch alone. If a newer batch is complete, this one is
        loaded and checked but not published.
        """
        try:
            if batch_id is None:
                batch_id = self.journal.run(
                    None, FIND_BATCH, partial(latest_batch_id, self.bronze)
                )
            stages = {
                **self._loading(batch_id, run_time),
                **self._modelling(batch_id, run_time),
            }
            self._run_stages(batch_id, stages)
        except StageFailedError as failure:
            return RunReport(failure.batch_id, failure)
        report_df = self.check_reports.read().filter(F.col("batch_id") == batch_id)
        return RunReport(batch_id, failed_checks=failed_checks(report_df))

    def run_backlog(
        self, run_time: datetime, stop_before: StopRule | None = None
    ) -> list[RunReport]:
        """Load every complete batch through silver into raw, oldest first.

        The run ends at the first batch that fails. ``stop_before`` is called with the batch id and
        stage name before each stage; if it returns true, the stop is recorded and
        :class:`RunStopped` is raised. In both cases, the next call resumes where the run ended.
        """
        reports = []
        for batch_id in list_complete_batches(self.bronze):
            try:
                self._run_stages(
                    batch_id, self._loading(batch_id, run_time), stop_before
                )
            except StageFailedError as failure:
                return [*reports, RunReport(failure.batch_id, failure)]
            reports.append(RunReport(batch_id))
        return reports

    def replay(self, batch_id: str, run_time: datetime) -> RefineResult:
        """Reprocess one batch, overwriting it in silver and raw for each feed it contains.

        The marts are unchanged until the next build.
        """
        feeds = get_batch_feeds(self.bronze, batch_id)
        result = refine_feeds(self.bronze, self.silver, run_time, batch_id, feeds)
        load_batch(self.silver, self.warehouse, batch_id, feeds)
        return result

    def fact_after(self, report: RunReport) -> DataFrame:
        """Return the published fact table, or an empty one if the run found no complete batch."""
        report.raise_if_broken()
        if report.succeeded:
            return self.warehouse.read_mart(ORDERS)
        return create_local_dataframe(self.spark, [], FACT_SCHEMA)

    def layer_contents(self) -> DataFrame:
        """Return the row count and latest ``processed_at`` per feed and batch in silver and raw."""
        readers = {"silver": self.silver.read, "raw": self.warehouse.read_raw}
        combined_df = union_all(
            read(feed).select(
                F.lit(layer).alias("layer"),
                F.lit(feed.name).alias("entity"),
                "batch_id",
                "processed_at",
            )
            for layer, read in readers.items()
            for feed in FEEDS
        )
        return combined_df.groupBy("layer", "entity", "batch_id").agg(
            F.count("*").alias("row_count"), F.max("processed_at").alias("processed_at")
        )

    def load_status(self) -> DataFrame:
        """Return each landed batch's status (loaded, pending or incomplete) and raw row counts."""
        outcomes = dict.fromkeys(list_feeds_by_batch(self.bronze), "incomplete")
        outcomes |= dict.fromkeys(list_complete_batches(self.bronze), "pending")
        outcomes |= dict.fromkeys(self.journal.batches_past(RAW_ORDERS), "loaded")
        batches_df = create_local_dataframe(
            self.spark, outcomes.items(), "batch_id string, outcome string"
        )
        row_counts_df = count_rows_per_batch(
            {feed: self.warehouse.read_raw(feed) for feed in FEEDS}
        )
        return batches_df.join(row_counts_df, "batch_id", "left").fillna(0)

    def build_status(self) -> DataFrame:
        """Return each landed batch's build status, mart row counts and failed check count."""
        built_ids = set(self.journal.batches_past(CHECKS))
        published_id = max(self.journal.batches_past(MARTS), default=None)
        batches_df = create_local_dataframe(
            self.spark,
            [
                (
                    batch_id,
                    "built" if batch_id in built_ids else "waiting",
                    batch_id == published_id,
                )
                for batch_id in list_feeds_by_batch(self.bronze)
            ],
            "batch_id string, outcome string, is_published boolean",
        )
        if built_ids:
            reports_df = self.check_reports.read()
        else:
            schema = "batch_id string, model string, model_rows bigint, passed boolean"
            reports_df = create_local_dataframe(self.spark, [], schema)
        count_columns = {
            "customer_rows": CUSTOMERS,
            "product_rows": PRODUCTS,
            "fact_rows": ORDERS,
        }
        summary_df = reports_df.groupBy("batch_id").agg(
            *(
                F.max(F.when(F.col("model") == feed.mart, F.col("model_rows"))).alias(
                    name
                )
                for name, feed in count_columns.items()
            ),
            F.count_if(~F.col("passed")).cast("int").alias("checks_failed"),
        )
        return batches_df.join(summary_df, "batch_id", "left").select(
            "batch_id", "outcome", *count_columns, "checks_failed", "is_published"
        )

    def _loading(self, batch_id: str, run_time: datetime) -> Stages:
        load = partial(load_batch, self.silver, self.warehouse, batch_id)
        # Load orders last, so an order never appears in raw before its customer and product.
        return {
            SILVER: partial(refine_batch, self.bronze, self.silver, run_time, batch_id),
            RAW_DIMENSIONS: partial(load, DIMENSION_FEEDS),
            RAW_ORDERS: partial(load, [ORDERS]),
        }

    def _modelling(self, batch_id: str, run_time: datetime) -> Stages:
        def upsert_report(report_df: DataFrame) -> None:
            self.check_reports.merge(report_df.withColumn("batch_id", F.lit(batch_id)))

        candidate_ids = [
            *list_complete_batches(self.bronze),
            *self.journal.batches_past(MARTS),
        ]
        if any(candidate_id > batch_id for candidate_id in candidate_ids):
            return {
                CHECKS: lambda: upsert_report(check_batch(self.warehouse, batch_id))
            }
        return {
            MARTS: partial(build_star, self.warehouse, run_time, batch_id),
            CHECKS: lambda: upsert_report(check_marts(self.warehouse)),
        }

    def _run_stages(
        self, batch_id: str, stages: Stages, stop_before: StopRule | None = None
    ) -> None:
        revision = self.bronze.revision(batch_id)
        for stage, action in stages.items():
            if not self.journal.is_done(batch_id, stage, revision):
                should_stop = stop_before and stop_before(batch_id, stage)
                self.journal.run(
                    batch_id,
                    stage,
                    _raise_run_stopped if should_stop else action,
                    revision,
                )


def _raise_run_stopped() -> None:
    raise RunStopped("Stopped on request")

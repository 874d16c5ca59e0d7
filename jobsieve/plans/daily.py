"""Scheduled pipelines. Each stage reads the output written by the previous stage."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from jobsieve.functions.numbers import score_mean
from jobsieve.judge.providers import Provider
from jobsieve.operators.cleaning import country_code
from jobsieve.operators.feedback import failing_ids
from jobsieve.operators.grouping import keep_highest, join_summaries, union_by_name
from jobsieve.plans import evaluation, feedback, gold, ingestion, silver
from jobsieve.plans.audit import ERROR, Audit, StageRowCounts
from jobsieve.plans.batches import (
    ALL_DATES,
    Dates,
    count_by_date,
    distinct_dates,
    resolve_dates,
)
from jobsieve.session import create_local_df
from jobsieve.settings import Settings
from jobsieve.similarity.encoders import VectorSource
from jobsieve.sources.api import Transport
from jobsieve.sources.lake import Lake
from jobsieve.sources.table import date_filter

log = logging.getLogger(__name__)

_GATE_SCHEMA = {
    "batch_date": "date",
    "bronze_rows": "bigint",
    "quarantined": "bigint",
    "valid": "bigint",
    "gate_passed": "boolean",
}
_INTAKE_SCHEMA = {
    "run_date": "date",
    "country": "string",
    **dict.fromkeys(("fetched", "undated", "stale", "landed"), "bigint"),
}


def process_batches(
    bronze: DataFrame,
    lake: Lake,
    dates: Dates = ALL_DATES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build Silver for each date and Gold for those that pass the quality gate. Return row counts per batch."""
    batches = silver.build_silver(bronze, lake, dates, settings.cleaning)
    passed_dates = [batch.batch_date for batch in batches if batch.gate_passed]
    gold.build_gold(lake.silver.read(passed_dates), lake, passed_dates, settings.skills)
    gold.delete_gold_and_mart_partitions(
        lake, [batch.batch_date for batch in batches if not batch.gate_passed]
    )
    gate_results = create_local_df(
        lake.spark,
        ({name: getattr(batch, name) for name in _GATE_SCHEMA} for batch in batches),
        _GATE_SCHEMA,
    )
    return join_summaries(
        ["batch_date"], gate_results, gold.count_gold_rows(lake, passed_dates)
    ).fillna(0)


def backfill_late_files(
    objects: DataFrame, lake: Lake, settings: Settings = Settings()
) -> ingestion.FileImportResult:
    """Ingest late-arriving files and backfill the affected dates in Silver, Gold and the mart.

    Other dates are unchanged. Ties are broken by file name rather than arrival order, so the result does not depend
    on how deliveries are batched. After an interruption, rerun with the same files.
    """
    import_result = ingestion.import_files(objects, lake)
    for is_corrupt, file_count in (
        import_result.skipped.groupBy("corrupt").count().collect()
    ):
        log.warning(
            "Skipped %d %s files", file_count, "corrupt" if is_corrupt else "undated"
        )
    backfill_settings = replace(
        settings,
        cleaning=replace(settings.cleaning, row_order=("bronze_key", "row_id")),
    )
    _refresh_mart(lake, import_result.dates, backfill_settings)
    return import_result


def ingest_and_process(
    searches: DataFrame,
    transport: Transport,
    lake: Lake,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the daily pipeline through the mart load. Return record counts by outcome, per run date and country."""
    dates = distinct_dates(searches, "run_date")
    ingest_stats = ingestion.ingest(
        searches, transport, lake, settings.paging, max_age_days=settings.max_age_days
    )
    _refresh_mart(lake, dates, settings)

    run_date = F.col("batch_date").alias("run_date")
    counts = union_by_name(
        searches.select("run_date", "country"),
        create_local_df(
            lake.spark,
            (
                {name: getattr(stats, name) for name in _INTAKE_SCHEMA}
                for stats in ingest_stats
            ),
            _INTAKE_SCHEMA,
        ),
        lake.quarantine.read(dates).select(
            run_date, "country", F.lit(1).alias("quarantined")
        ),
        lake.silver.read(dates).select(run_date, "country", F.lit(1).alias("valid")),
        lake.gold_skills.read(dates).select(
            run_date, "country", F.col("mention_count").alias("skill_mentions")
        ),
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts.columns[2:]
    )
    return counts.groupBy(
        "run_date", country_code(F.col("country")).alias("country")
    ).agg(*totals)


def _refresh_mart(lake: Lake, dates: list[date], settings: Settings) -> None:
    process_batches(lake.bronze.read(dates), lake, dates, settings)
    gold.load_mart(lake, set(dates).intersection(lake.gold_quality.dates()))


@dataclass(frozen=True)
class DailyRun:
    """End-to-end pipeline from the search API to the reprocessing queue.

    Each stage is audited under ``name``. Rerunning with the same name resumes each date at its first
    unfinished stage; a new name or age limit starts from scratch. A stage that produced no output rows, for example
    during an outage, is retried.
    """

    lake: Lake
    searches: DataFrame
    transport: Transport
    vectors: VectorSource
    providers: Sequence[Provider]
    settings: Settings = Settings()
    name: str = "daily"
    on_alert: Callable[[Row], None] = feedback.log_alert

    def run(self, dates: Dates = ALL_DATES) -> DataFrame:
        """Process the searches for the given run dates and return one report row per date."""
        lake = self.lake
        run_dates = resolve_dates(
            dates, lambda: distinct_dates(self.searches, "run_date")
        )
        self._resume("ingest", run_dates, self._ingest)
        if pending_dates := Audit(lake, self._run_name).unfinished(
            silver.LAST_STAGE, run_dates
        ):
            silver.build_silver(
                lake.bronze.read(pending_dates),
                lake,
                pending_dates,
                self.settings.cleaning,
                self._run_name,
            )
        passed_dates = sorted(set(run_dates).intersection(lake.silver.dates()))
        gold.delete_gold_and_mart_partitions(
            lake, sorted(set(run_dates) - set(passed_dates))
        )
        self._resume("gold", passed_dates, self._aggregate)
        self._resume("mart", passed_dates, self._load)
        self._resume("evaluate", passed_dates, self._evaluate)
        self._resume("feedback", passed_dates, self._reroute, needs_output=False)
        return self._report(run_dates, passed_dates)

    @property
    def _run_name(self) -> str:
        max_age_days = self.settings.max_age_days
        return (
            self.name
            if max_age_days is None
            else f"{self.name} (last {max_age_days} days)"
        )

    def _resume(
        self,
        stage: str,
        dates: list[date],
        run_stage: Callable[[list[date], StageRowCounts], None],
        needs_output: bool = True,
    ) -> None:
        with Audit(self.lake, self._run_name) as audit:
            if pending_dates := audit.unfinished(stage, dates):
                with audit.stage(stage, pending_dates, needs_output) as row_counts:
                    run_stage(pending_dates, row_counts)

    def _ingest(self, dates: list[date], row_counts: StageRowCounts) -> None:
        searches = self.searches.where(date_filter("run_date", dates))
        paging = self.settings.paging
        max_age_days = self.settings.max_age_days
        for stats in ingestion.ingest(
            searches, self.transport, self.lake, paging, max_age_days=max_age_days
        ):
            row_counts.records_in[stats.run_date] += stats.fetched
            row_counts.records_out[stats.run_date] += stats.landed

    def _aggregate(self, dates: list[date], row_counts: StageRowCounts) -> None:
        postings = self.lake.silver.read(dates)
        row_counts.records_in = count_by_date(postings)
        gold.build_gold(postings, self.lake, dates, self.settings.skills)
        row_counts.records_out = self._gold_rows(dates)

    def _load(self, dates: list[date], row_counts: StageRowCounts) -> None:
        row_counts.records_in = self._gold_rows(dates)
        gold.load_mart(self.lake, dates)
        row_counts.records_out = row_counts.records_in

    def _evaluate(self, dates: list[date], row_counts: StageRowCounts) -> None:
        postings = self.lake.silver.read(dates)
        summaries = evaluation.run_all_layers(
            postings, self.lake, self.vectors, self.providers, dates, self.settings
        )
        row_counts.records_in = row_counts.records_out = Counter(
            {row.batch_date: row.records_scored for row in summaries}
        )

    def _reroute(self, dates: list[date], row_counts: StageRowCounts) -> None:
        results = self.lake.results.read(dates)
        inputs = results, ingestion.find_bronze_records(
            self.lake, failing_ids(results, self.settings.pass_mark)
        )
        for run in feedback.run_feedback(
            *inputs, self.lake, dates, self.settings.pass_mark, on_alert=self.on_alert
        ):
            day = run.feedback_run_date
            row_counts.records_in[day], row_counts.records_out[day] = (
                run.total_low_quality,
                run.total_reprocessed,
            )
            row_counts.records_failed[day] = (
                run.total_low_quality - run.total_reprocessed
            )

    def _gold_rows(self, dates: list[date]) -> Counter[date]:
        return Counter(
            {
                day: sum(counts)
                for day, *counts in gold.count_gold_rows(self.lake, dates).collect()
            }
        )

    def _report(self, dates: list[date], passed_dates: list[date]) -> DataFrame:
        lake = self.lake
        run_filter = (
            (F.col("run_name") == self._run_name)
            & (F.col("status") != ERROR)
            & date_filter("run_date", dates)
        )
        latest_entries = keep_highest(
            lake.audit.read().where(run_filter), ["run_date", "stage"], ["created_at"]
        )
        audit_metrics = {
            "landed": ("ingest", "records_out"),
            "quarantined": ("validate", "records_failed"),
            "valid": (silver.LAST_STAGE, "records_out"),
            "rerouted": ("feedback", "records_out"),
        }
        counts = latest_entries.groupBy("run_date").agg(
            *(
                F.max(F.when(F.col("stage") == stage, F.col(metric))).alias(name)
                for name, (stage, metric) in audit_metrics.items()
            )
        )
        run_date = F.col("batch_date").alias("run_date")
        skills = (
            lake.mart_skills.read(passed_dates)
            .groupBy(run_date)
            .agg(F.sum("mention_count").alias("skill_mentions"))
        )
        scores = (
            lake.results.read(passed_dates)
            .groupBy(run_date)
            .agg(
                F.count_if(F.col("similarity_score") < 100).alias("flagged"),
                F.count("llm_score").alias("judged"),
                score_mean("heuristic_score").alias("avg_heuristic"),
                score_mean("composite_score").alias("avg_composite"),
            )
        )
        count_columns = [
            "landed",
            "quarantined",
            "valid",
            "skill_mentions",
            "flagged",
            "judged",
            "rerouted",
        ]
        report_df = join_summaries(["run_date"], counts, skills, scores).fillna(
            0, count_columns
        )
        return report_df.select(
            "run_date", *count_columns, "avg_heuristic", "avg_composite"
        )

"""Command-line interface with one subcommand per job or report, intended to be called by a scheduler.

A run that completes but finds a batch without valid rows, or raises a feedback alert, exits with status 1.
"""

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from jobsieve.judge.clients import configured_providers
from jobsieve.operators import cleaning, diagnostics, rules, serving
from jobsieve.operators.feedback import failing_ids
from jobsieve.plans import (
    daily,
    evaluation,
    feedback,
    gold,
    ingestion,
    release,
    reprocessing,
    silver,
)
from jobsieve.plans.batches import DateRange, resolve_dates
from jobsieve.queries.catalog import all_queries
from jobsieve.session import build_session
from jobsieve.settings import API_COUNTRIES, JudgeSettings, Settings, SimilaritySettings
from jobsieve.similarity import encoders
from jobsieve.sources import api, bronze_files
from jobsieve.sources.lake import Lake
from jobsieve.sources.table import Table
from jobsieve.streaming import intake

log = logging.getLogger(__name__)

_DIAGNOSTIC_REPORTS = {
    "degraded-sources": diagnostics.degraded_stretches,
    "reasons": diagnostics.reason_ranking,
    "failing-layers": diagnostics.failing_layers,
    "agreement": diagnostics.layer_agreement,
    "pass-marks": diagnostics.pass_mark_sweep,
}

_OPTION_GROUPS = {
    "dates": {
        "--date": {
            "type": date.fromisoformat,
            "help": "one run date; by default all that the input has",
        },
        "--first": {"type": date.fromisoformat, "help": "the first date of a range"},
        "--last": {"type": date.fromisoformat, "help": "the last date of a range"},
    },
    "today": {
        "--date": {
            "type": date.fromisoformat,
            "help": "the run date; by default today in UTC",
        }
    },
    "name": {
        "--name": {
            "required": True,
            "help": "a run resumes where the last one of this name stopped",
        }
    },
    "folder": {"folder": {"help": "the folder or file to read"}},
    "search": {
        "--url": {
            "required": True,
            "help": "the search URL, with {country}, {page} and {term} in it",
        },
        "--terms": {"nargs": "+", "default": ["data engineer"]},
        "--countries": {"nargs": "+", "default": API_COUNTRIES},
        "--secrets": {
            "nargs": "+",
            "default": [],
            "metavar": "PARAMETER=VARIABLE",
            "help": "sent with each search",
        },
        "--max-age-days": {
            "type": int,
            "help": "land only postings this recent; by default all",
        },
    },
    "layer": {
        "--layer": {
            "choices": ("rules", "similarity", "judge"),
            "help": "only this one, in this order",
        }
    },
    "similarity": {
        "--vectors": {"help": "a Parquet table of (id, embedding)"},
        "--model": {"help": "the name or path of a sentence-transformers model"},
        "--onnx-model": {
            "help": "the folder of an exported model; without any of the three, words are hashed"
        },
        "--threshold": {"type": float, "default": SimilaritySettings.threshold},
        "--approximate": {
            "action": "store_true",
            "help": "search by hashing, for very large batches",
        },
    },
    "judge": {
        "--sample-size": {
            "type": int,
            "default": JudgeSettings.sample_size,
            "help": "per batch; 0 judges all",
        },
        "--seed": {"type": int, "default": JudgeSettings.seed},
        "--installment-size": {"type": int, "default": JudgeSettings.installment_size},
        "--retry-unavailable": {"action": "store_true"},
    },
    "pass_mark": {"--pass-mark": {"type": float, "default": Settings.pass_mark}},
    "period": {
        "--period": {"type": int, "default": 7, "help": "days before the latest batch"}
    },
    "query": {
        "query": {"choices": sorted(all_queries())},
        "tables": {"help": "the folder that holds <table>.parquet"},
        "--output": {
            "help": "a new folder for the whole result; without it the first rows are shown"
        },
    },
    "diagnosis": {"diagnosis": {"choices": _DIAGNOSTIC_REPORTS}},
    "statement": {"statement": {}},
    "source": {"--source": {}},
    "page": {"--country": {}, "--limit": {"type": int, "default": 10}},
}


def _command(*option_groups: str) -> Callable:
    def decorator(method: Callable) -> Callable:
        method.option_groups = option_groups
        return method

    return decorator


class Commands:
    """Each method decorated with ``_command`` is a subcommand. Returning False fails the run."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.lake = Lake(spark, options.lake)

    @_command("today", "search")
    def ingest(self) -> None:
        """Ingest postings from the search API into Bronze."""
        results = ingestion.ingest(
            self._searches,
            self._transport,
            self.lake,
            max_age_days=self.options.max_age_days,
        )
        for country in self.options.countries:
            log.info(
                "Landed %d postings for %s",
                sum(row.landed for row in results if row.country == country),
                country,
            )

    @_command("folder")
    def import_files(self) -> None:
        """Ingest a directory of JSON array files into Bronze, and list the skipped files."""
        _print_report(
            ingestion.import_files(
                bronze_files.read_objects(self.spark, self.options.folder), self.lake
            ).skipped
        )

    @_command("folder")
    def restate(self) -> None:
        """Ingest late-arriving files, backfill their dates through to the mart, and list the skipped files."""
        _print_report(
            daily.backfill_late_files(
                bronze_files.read_objects(self.spark, self.options.folder), self.lake
            ).skipped
        )

    @_command("folder")
    def watch(self) -> None:
        """Validate the files that have arrived in a directory since the last run."""
        intake.validate_files(
            bronze_files.stream_objects(self.spark, self.options.folder), self.lake
        ).awaitTermination()

    @_command("dates")
    def process(self) -> bool:
        """Build Silver from Bronze, then Gold and the mart for the batches that pass the quality gate."""
        dates = self._dates(self.lake.bronze)
        batches = daily.process_batches(
            self.lake.bronze.read(dates), self.lake, dates
        ).orderBy("batch_date")
        passed_dates = [
            batch.batch_date for batch in batches.where("gate_passed").collect()
        ]
        gold.load_mart(self.lake, passed_dates)
        _print_report(batches)
        return passed_dates == dates

    @_command("dates", "name")
    def backfill(self) -> bool:
        """Run a resumable backfill of Silver for the selected dates."""
        bronze = self.lake.bronze.read(self._dates(self.lake.bronze))
        return all(
            batch.gate_passed
            for batch in silver.backfill(bronze, self.lake, self.options.name)
        )

    @_command("dates")
    def aggregate(self) -> None:
        """Rebuild Gold and the mart from stored Silver."""
        dates = self._dates(self.lake.silver)
        gold.load_mart(
            self.lake, gold.build_gold(self.lake.silver.read(dates), self.lake, dates)
        )

    @_command("dates", "layer", "similarity", "judge", "pass_mark")
    def evaluate(self) -> None:
        """Score Silver with the rules, similarity and judge layers, or with a single layer."""
        dates = self._dates(self.lake.silver)
        layer = self.options.layer
        inputs = (self.lake.silver.read(dates), self.lake)
        run_args = (dates, self._settings)
        if layer == "rules":
            evaluation.run_rules(*inputs, *run_args)
        elif layer == "similarity":
            evaluation.run_similarity(*inputs, self._vectors, *run_args)
        elif layer == "judge":
            evaluation.run_judge(*inputs, configured_providers(self.spark), *run_args)
        else:
            evaluation.run_all_layers(
                *inputs, self._vectors, configured_providers(self.spark), *run_args
            )

    @_command("dates", "pass_mark")
    def release(self) -> None:
        """Release the postings that passed evaluation to the mart, and withhold the rest."""
        lake = self.lake
        dates = self._dates(self.lake.silver)
        settings = Settings(pass_mark=self.options.pass_mark)
        release.release_postings(
            lake.silver.read(dates), lake.results.read(dates), lake, dates, settings
        )

    @_command("dates", "pass_mark")
    def feedback(self) -> bool:
        """Queue the Bronze records of low-scoring postings for reprocessing."""
        lake = self.lake
        dates = self._dates(self.lake.results)
        results = lake.results.read(dates)
        bronze_records = ingestion.find_bronze_records(
            lake, failing_ids(results, self.options.pass_mark)
        )
        runs = feedback.run_feedback(
            results, bronze_records, lake, dates, self.options.pass_mark
        )
        return not any(run.alert for run in runs)

    @_command("today", "similarity", "judge", "pass_mark")
    def reprocess(self) -> None:
        """Re-ingest and score the pending queue until it stops shrinking."""
        models = self._vectors, configured_providers(self.spark)
        reprocessing.reprocess_until_stable(
            self.lake.silver.read(), self.lake, *models, self._today, self._settings
        )

    @_command("similarity", "judge", "pass_mark")
    def close_loop(self) -> None:
        """Reprocess the queue, publish recovered records to Silver, Gold and the mart, and mark them done."""
        reprocessing.reprocess_and_publish(
            self.lake, self._vectors, configured_providers(self.spark), self._settings
        )

    @_command("today", "name", "search", "similarity", "judge", "pass_mark")
    def daily(self) -> bool:
        """Run the resumable daily pipeline, from API ingestion to the reprocessing queue."""
        models = self._vectors, configured_providers(self.spark)
        sources = (self._searches, self._transport)
        alerts = []
        summary = daily.DailyRun(
            self.lake,
            *sources,
            *models,
            self._settings,
            self.options.name,
            alerts.append
        ).run()
        _print_report(summary)
        for alert in alerts:
            feedback.log_alert(alert)
        return not alerts and summary.where("valid = 0").isEmpty()

    @_command("folder", "pass_mark")
    def score(self) -> None:
        """Score ad-hoc postings in JSON Lines format with the rules layer."""
        submissions = self.spark.read.text(self.options.folder).toDF("body")
        _print_report(
            rules.score_submissions(submissions, pass_mark=self.options.pass_mark)
        )

    @_command("period", "source")
    def metrics(self) -> None:
        """Print the mean scores, the score distribution and the latest feedback runs."""
        recent_results = serving.filter_trailing_period(
            self.lake.results.read(), self.options.period, source=self.options.source
        )
        _print_report(serving.quality_metrics(recent_results))
        _print_report(serving.score_distribution(recent_results))
        _print_report(serving.recent_feedback(self.lake.feedback_history.read()))

    @_command("period")
    def counters(self) -> None:
        """Print the daily time series for dashboards, and a histogram of stage durations."""
        cleaned = cleaning.clean(self.lake.bronze.read())
        _print_report(
            serving.monitoring_counters(
                cleaned, self.lake.results.read(), self.options.period
            )
        )
        _print_report(serving.stage_durations(self.lake.audit.read()))

    @_command("diagnosis", "dates")
    def diagnose(self) -> None:
        """Print a root-cause report on the stored results."""
        _print_report(
            _DIAGNOSTIC_REPORTS[self.options.diagnosis](
                self.lake.results.read(self._dates(self.lake.results))
            )
        )

    @_command("page")
    def skills(self) -> None:
        """Print the most mentioned skills."""
        _print_report(
            serving.skills_ranking(
                self.lake.mart_skills.read(), self.options.limit, self.options.country
            )
        )

    @_command("source", "page")
    def browse(self) -> None:
        """Print a page of cleaned postings."""
        _print_report(
            serving.browse(
                self.lake.silver.read(),
                self.options.source,
                self.options.country,
                self.options.limit,
            )
        )

    @_command("statement")
    def sql(self) -> None:
        """Print the answer to a Spark SQL query on the mart, whose tables include evaluation_results and top_skills."""
        self.lake.create_mart_views()
        _print_report(self.spark.sql(self.options.statement))

    @_command("query")
    def query(self) -> None:
        """Run a predefined query over a directory of Parquet tables."""
        result_df = all_queries()[self.options.query](self.spark, self.options.tables)
        if self.options.output:
            result_df.write.parquet(self.options.output)
        else:
            result_df.show(truncate=60)

    def _dates(self, table: Table) -> list[date]:
        options = self.options
        return resolve_dates(
            options.date or DateRange(options.first, options.last), table.dates
        )

    @cached_property
    def _today(self) -> date:
        return self.options.date or datetime.now(UTC).date()

    @property
    def _searches(self) -> DataFrame:
        return api.build_daily_searches(
            self.spark, self._today, self.options.terms, self.options.countries
        )

    @property
    def _transport(self) -> api.Transport:
        env_vars = dict(secret.split("=", 1) for secret in self.options.secrets)
        return api.HttpTransport(
            self.options.url,
            {name: os.environ[env_var] for name, env_var in env_vars.items()},
        )

    @property
    def _vectors(self) -> encoders.VectorSource:
        if self.options.vectors:
            return encoders.vectors_by_id(self.spark.read.parquet(self.options.vectors))
        model = encoders.get_configured_model(
            self.spark, self.options.model, self.options.onnx_model
        )
        return encoders.vectors_from_model(self.lake.embeddings, model)

    @property
    def _settings(self) -> Settings:
        options = self.options
        return Settings(
            similarity=SimilaritySettings(
                threshold=options.threshold, approximate=options.approximate
            ),
            judge=JudgeSettings(
                options.sample_size or None,
                options.seed,
                options.installment_size,
                options.retry_unavailable,
            ),
            pass_mark=options.pass_mark,
            max_age_days=getattr(options, "max_age_days", None),
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="jobsieve", description=__doc__)
    parser.add_argument("--lake", default="lake", help="the root folder of all tables")
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Commands).items():
        if hasattr(method, "option_groups"):
            subcommand = subcommands.add_parser(
                name.replace("_", "-"), help=method.__doc__
            )
            subcommand.set_defaults(method=method)
            for group in method.option_groups:
                for flag, kwargs in _OPTION_GROUPS[group].items():
                    subcommand.add_argument(flag, **kwargs)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("jobsieve").setLevel(logging.INFO)
    return int(options.method(Commands(spark or build_session(), options)) is False)


def _print_report(df: DataFrame) -> None:
    """Print a report as JSON Lines, one partition at a time."""

    def to_serializable(value: object) -> float | str:
        return float(value) if isinstance(value, Decimal) else str(value)

    for row in df.toLocalIterator():
        print(
            json.dumps(
                row.asDict(recursive=True), default=to_serializable, ensure_ascii=False
            )
        )

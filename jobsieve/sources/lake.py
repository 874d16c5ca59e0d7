"""Definitions of the data lake tables stored under one root directory."""

from pyspark.sql import SparkSession

from jobsieve import schemas
from jobsieve.schemas import Schema
from jobsieve.sources.scratch import create_scratch_folder
from jobsieve.sources.table import RecordTable, Table


class Lake:
    """Catalog of all lake tables. A table that has never been written reads as empty and needs no setup."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

        self.bronze = RecordTable(
            spark,
            f"{self.root}/bronze/postings",
            {**schemas.BRONZE, "_feed": "string"},
            "run_date",
            "_feed",
        )
        self.bronze_index = self._table(
            "bronze/index", schemas.BRONZE_INDEX, "run_date", "version"
        )

        self.silver = self._table(
            "silver/postings", schemas.SILVER, "batch_date", "country"
        )
        self.quarantine = self._table(
            "silver/quarantine", schemas.QUARANTINE, "batch_date"
        )
        self.current_postings = self._table(
            "silver/current_postings", schemas.CURRENT_POSTINGS
        )
        self.file_records = self._table("silver/file_records", schemas.FILE_RECORDS)
        self.file_quarantine = self._table(
            "silver/file_quarantine", schemas.FILE_QUARANTINE
        )
        self.file_ledger = self._table("silver/file_ledger", schemas.FILE_LEDGER)

        self.gold_metrics = self._table(
            "gold/metrics_by_source", schemas.METRICS_BY_SOURCE, "batch_date"
        )
        self.gold_metric_parts = self._table(
            "gold/metric_parts", schemas.PARTIAL_METRICS, "batch_date"
        )
        self.gold_skills = self._table(
            "gold/top_skills", schemas.TOP_SKILLS, "batch_date"
        )
        self.gold_quality = self._table(
            "gold/quality_summary", schemas.QUALITY_SUMMARY, "batch_date"
        )

        self.mart_metrics = self._table(
            "mart/metrics_by_source", schemas.MART_METRICS_BY_SOURCE, "batch_date"
        )
        self.mart_skills = self._table(
            "mart/top_skills", schemas.MART_TOP_SKILLS, "batch_date"
        )
        self.mart_quality = self._table(
            "mart/quality_summary", schemas.MART_QUALITY_SUMMARY, "batch_date"
        )
        self.results = Table(
            spark,
            f"{self.root}/mart/evaluation_results",
            schemas.STORED_RESULTS,
            "batch_date",
            optional=("row_id",),
        )
        self.released = self._table(
            "mart/released_postings", schemas.RELEASED, "batch_date"
        )
        self.held = self._table("mart/held_postings", schemas.HELD, "batch_date")
        self.feedback_history = self._table(
            "mart/feedback_history", schemas.FEEDBACK_HISTORY
        )
        self.hourly_rejections = self._table(
            "mart/hourly_rejections", schemas.HOURLY_REJECTIONS
        )
        self.quality_windows = self._table(
            "mart/quality_windows", schemas.QUALITY_WINDOWS
        )
        self.audit = self._table("mart/processing_summary", schemas.AUDIT)

        self.rule_scores = self._table(
            "evaluation/rule_scores", schemas.RULE_SCORES, "batch_date"
        )
        self.embeddings = self._table("evaluation/embeddings", schemas.EMBEDDINGS)
        self.similarity_scores = self._table(
            "evaluation/similarity_scores", schemas.SIMILARITY_SCORES, "batch_date"
        )
        self.seen_vectors = self._table("evaluation/seen_vectors", schemas.SEEN_VECTORS)
        self.seen_keys = self._table("evaluation/seen_keys", schemas.SEEN_KEYS)
        self.reposts = self._table("evaluation/reposts", schemas.REPOSTS, "first_batch")
        self.chosen_calls = self._table(
            "evaluation/chosen_calls", schemas.JUDGE_CALLS, "batch_date"
        )
        self.verdicts = self._table(
            "evaluation/verdicts", schemas.VERDICTS, "batch_date"
        )

        self.queue = RecordTable(
            spark,
            f"{self.root}/reprocessing/queue",
            schemas.QUEUE,
            "feedback_date",
            "_queue_source",
        )
        self.queue_quarantine = self._table(
            "reprocessing/quarantine", schemas.QUEUE_QUARANTINE
        )
        self.merged_postings = self._table(
            "reprocessing/merged_postings", schemas.MERGED_POSTINGS
        )
        self.reprocessing_trail = self._table(
            "reprocessing/trail", schemas.REPROCESSING_LOG, "batch_date"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake that is deleted when the Spark application exits."""
        return cls(spark, create_scratch_folder(spark, "lake"))

    def create_mart_views(self) -> None:
        """Register each mart table's current contents as a temp view named after its directory."""
        for table in vars(self).values():
            if isinstance(table, Table) and table.path.startswith(f"{self.root}/mart/"):
                table.read().createOrReplaceTempView(table.path.rpartition("/")[2])

    def stream_checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/streams/{stream_name}"

    def model_folder(self, model_name: str) -> str:
        return f"{self.root}/models/{model_name}"

    def _table(
        self,
        name: str,
        schema: Schema,
        date_column: str | None = None,
        folder_column: str | None = None,
    ) -> Table:
        return Table(
            self.spark, f"{self.root}/{name}", schema, date_column, folder_column
        )

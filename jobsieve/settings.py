"""Pipeline rules, weights and limits, with defaults for job postings."""

from dataclasses import dataclass
from decimal import Decimal

# Scores range from 0 to 100. Both thresholds are inclusive lower bounds.
PASS_THRESHOLD = 60
HIGH_QUALITY_THRESHOLD = 80
NEUTRAL_SCORE = 50

# Countries queried by the daily ingestion, and the source name set on ingested records.
API_COUNTRIES = ("us", "gb", "br", "at")
API_SOURCE = "jobs_api"

# Technologies counted in posting titles.
SKILLS = (
    "python",
    "sql",
    "spark",
    "airflow",
    "kafka",
    "docker",
    "kubernetes",
    "aws",
    "azure",
    "gcp",
    "dbt",
    "snowflake",
    "databricks",
    "pandas",
    "scala",
    "java",
    "terraform",
    "postgresql",
    "mongodb",
    "redis",
)


@dataclass(frozen=True)
class PagingPolicy:
    """Pagination limit and retry policy for API requests."""

    max_pages: int = 4
    retries: int = 3
    retry_statuses: tuple[int, ...] = (429, 500, 502, 503, 504)

    @property
    def attempts(self) -> int:
        return self.retries + 1


@dataclass(frozen=True)
class CleaningRules:
    """Classification and validation rules for raw postings."""

    # Title patterns per seniority level. The first match wins; word boundaries are ignored.
    seniority_patterns: tuple[tuple[str, str], ...] = (
        ("senior", "senior|sr|lead|principal"),
        ("junior", "junior|jr|entry.level|intern"),
    )
    default_seniority: str = "mid"
    remote_country: str = "REMOTE"
    remote_pattern: str = "remote|anywhere"
    salary_ceiling: float = 500_000
    # Bronze columns that break ties between versions of a posting with the same timestamp.
    row_order: tuple[str, ...] = ("row_id",)


@dataclass(frozen=True)
class ScoringRules:
    """Weights, penalties and bounds for the rule-based scoring layer."""

    # Completeness points per field; they add up to 100.
    field_points: tuple[tuple[str, int], ...] = (
        ("title", 30),
        ("company", 20),
        ("description", 25),
        ("location", 15),
        ("country", 10),
    )
    known_countries: tuple[str, ...] = ("US", "GB", "BR", "AT", "REMOTE", "XX")
    min_title_length: int = 3
    max_title_length: int = 200

    # Penalty per violation, as a fraction of one consistency check.
    salary_penalty: Decimal = Decimal("1")
    url_penalty: Decimal = Decimal("0.5")
    short_title_penalty: Decimal = Decimal("1")
    long_title_penalty: Decimal = Decimal("0.3")
    country_penalty: Decimal = Decimal("0.5")

    # Weight of each dimension in the rule-based score.
    completeness_weight: Decimal = Decimal("0.5")
    consistency_weight: Decimal = Decimal("0.3")
    uniqueness_weight: Decimal = Decimal("0.2")


@dataclass(frozen=True)
class SimilaritySettings:
    """Threshold and partitioning settings for semantic duplicate detection."""

    threshold: float = 0.92
    dimensions: int = 384
    # Each task compares two blocks of about this many vectors, regardless of batch size.
    block_size: int = 8192

    # Score with locality-sensitive hashing (LSH) instead of exact search, which is quadratic in batch size.
    approximate: bool = False
    # Probability that LSH finds a pair exactly at the threshold; recall is higher for more similar pairs.
    recall: float = 0.99
    # Clusters with more vectors than this in one hash bucket are compared block by block instead of by signature.
    crowded_bucket: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold}"
            )
        if not 0 < self.recall <= 0.9999:
            raise ValueError(
                f"recall must be above 0 and at most 0.9999, not {self.recall}"
            )


@dataclass(frozen=True)
class JudgeSettings:
    """Sampling, checkpointing and retry settings for the LLM judge."""

    # Postings sampled per batch; None evaluates all of them.
    sample_size: int | None = 50
    seed: int = 42
    # Checkpoint verdicts after about this many postings to limit the calls lost if the job is interrupted.
    installment_size: int = 10_000
    # Retry postings whose stored verdict shows that no provider responded, e.g. after an outage.
    retry_unavailable: bool = False


@dataclass(frozen=True)
class LayerWeights:
    """Weight of each scoring layer in the composite score."""

    heuristic: Decimal = Decimal("0.40")
    similarity: Decimal = Decimal("0.25")
    judge: Decimal = Decimal("0.35")


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for multi-stage jobs."""

    paging: PagingPolicy = PagingPolicy()
    # Ingest only records posted at most this many days before their run date; None disables the filter.
    max_age_days: int | None = None
    cleaning: CleaningRules = CleaningRules()
    skills: tuple[str, ...] = SKILLS
    scoring: ScoringRules = ScoringRules()
    similarity: SimilaritySettings = SimilaritySettings()
    judge: JudgeSettings = JudgeSettings()
    weights: LayerWeights = LayerWeights()
    pass_mark: float = PASS_THRESHOLD

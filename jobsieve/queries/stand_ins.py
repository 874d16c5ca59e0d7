"""Loaders for precomputed model outputs used in place of live inference."""

from pyspark.sql import SparkSession

from jobsieve.judge.providers import Provider, build_replay_providers
from jobsieve.similarity.encoders import VectorSource, vectors_by_id
from jobsieve.sources.dataset import load


def load_precomputed_vectors(spark: SparkSession, sf_dir: str) -> VectorSource:
    return vectors_by_id(load(spark, sf_dir, "posting_vectors"))


def load_recorded_providers(spark: SparkSession, sf_dir: str) -> list[Provider]:
    return build_replay_providers(load(spark, sf_dir, "judge_replies"))

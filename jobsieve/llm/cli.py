"""Run one corpus operator over a folder of Parquet tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobsieve.llm import bpe, queries, substring_dedup
from jobsieve.session import build_session
from jobsieve.sources.dataset import load


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that already appear in an earlier document, and report the removed spans."""
    return substring_dedup.remove_repeated_passages(load(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each document's text with token ids, using the vocabulary in TOKENIZER_DIR."""
    return bpe.encode(
        load(spark, folder, "documents"), queries.multilingual_vocabulary()
    ).drop("text")


JOBS = {
    "quality": queries.document_quality,
    "toxicity": queries.document_toxicity,
    "languages": queries.document_languages,
    "probabilities": queries.text_probabilities,
    "licenses": queries.document_licenses,
    "contamination": queries.benchmark_contamination,
    "similar-texts": queries.near_duplicate_texts,
    "similar-vectors": queries.near_duplicate_vectors,
    "cut-passages": texts_without_repeats,
    "encode": token_ids,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m jobsieve.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "tables", help="the folder of documents, labels, benchmark and embeddings"
        )
        subparser.add_argument(
            "output", help="the folder to write, which must not exist yet"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.job(spark or build_session(), args.tables).write.parquet(args.output)

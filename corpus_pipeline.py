"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables ``documents``, ``labels``
and ``benchmark``. All stages but the last preserve their input columns. Empty tables pass through, and each
operator's docstring describes how it handles nulls and duplicate rows.

When run as a script, it checkpoints every stage's output to a directory and resumes from there after an interruption.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.llm import bpe, decontamination, quality, substring_dedup
from jobsieve.llm.jaccard_join import ChosenPathJoin
from jobsieve.llm.queries import multilingual_vocabulary
from jobsieve.llm.stages import run_stages
from jobsieve.session import build_session
from jobsieve.sources.dataset import load
from jobsieve.sources.scratch import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train the quality classifier on these documents and their labels, and drop those that it rejects."""
    return quality.filter_quality(
        docs, quality.train_quality_model(docs, load(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return ChosenPathJoin().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and drop documents that lose all their words."""
    other_cols = [
        F.col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    deduped = substring_dedup.remove_repeated_passages(
        docs.select("doc_id", "text", F.struct(*other_cols).alias("others"))
    )
    is_unchanged = F.col("n_removed") == 0
    updated_cols = {
        "text": F.col("text"),
        "n_chars": F.when(is_unchanged, F.col("others.n_chars")).otherwise(
            F.length("text")
        ),
    }
    remaining = deduped.where(is_unchanged | (F.col("n_removed") < F.col("n_words")))
    return remaining.select(
        *(
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return decontamination.decontaminate(docs, load(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its losslessly encoded ``token_ids`` and the token count ``n_tokens``."""
    return bpe.encode(docs, multilingual_vocabulary()).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each output is written to the shared checkpoint directory and read back."""
    docs = load(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the unfinished stages, and print each stage's document counts and output directory as a line of JSON."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument(
        "output",
        help="the folder for the stages' results; give the same one again to resume",
    )
    options = parser.parse_args(arguments)
    for result in run_stages(
        spark or build_session(), STAGES, options.tables, options.output
    ):
        print(json.dumps(result._asdict()))


if __name__ == "__main__":
    main()

"""Run a pipeline of corpus stages with checkpoints, so an interrupted run resumes after its last completed stage."""

import logging
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jobsieve.sources.dataset import load
from jobsieve.sources.files import Folder

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_FINISHED, _SOURCE = "_FINISHED", "_SOURCE"


class StageResult(NamedTuple):
    """A stage's input and output document counts, and the path of its Parquet output."""

    name: str
    documents_in: int
    documents_out: int
    path: str


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], tables_dir: str, output_dir: str
) -> list[StageResult]:
    """Apply the stages to the ``documents`` table in ``tables_dir`` and write each result under ``output_dir``.

    Completed stages are skipped, so use a new ``output_dir`` when the documents or a stage's settings change. Raises
    ``ValueError`` if ``output_dir`` was initialised for different tables or stages. Every attempt writes to its own
    directory, and partial output from an interrupted attempt is neither read nor deleted.
    """
    folder = Folder(spark, output_dir)
    docs = load(spark, tables_dir, "documents")
    results = []
    _register_source(
        folder,
        "\n".join([Folder(spark, tables_dir).uri, *(name for name, _ in stages)]),
    )
    count = docs.count()
    for stage_num, (name, transform) in enumerate(stages, 1):
        markers = folder.find(f"{stage_num}_{name}/*/{_FINISHED}")
        attempt_dir = (
            markers[0].rpartition("/")[0]
            if markers
            else f"{stage_num}_{name}/{uuid.uuid4().hex}"
        )
        path = f"{output_dir.rstrip('/')}/{attempt_dir}"
        if not markers:
            transform(spark, docs, tables_dir).write.parquet(path)
            folder.write_text(f"{attempt_dir}/{_FINISHED}", "")
        docs = spark.read.parquet(path)
        input_count, count = count, docs.count()
        log.info(
            "%s kept %d of %d documents%s",
            name,
            count,
            input_count,
            " in an earlier run" if markers else "",
        )
        results.append(StageResult(name, input_count, count, path))
    return results


def _register_source(folder: Folder, source: str) -> None:
    if not folder.exists(_SOURCE):
        folder.write_text(_SOURCE, source)
    elif folder.read_text(_SOURCE) != source:
        raise ValueError(f"{folder.uri} holds a run over other tables or stages")

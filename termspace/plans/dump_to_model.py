"""End-to-end pipeline from an XML dump to a saved latent semantic model, resumable at any stage boundary."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from termspace.linalg.sparse import SparseMatrix
from termspace.linalg.svd import SvdSettings, randomized_svd
from termspace.operators.dictionary import (
    WORD_LIST_SIZE,
    count_matrix,
    get_next_term_id,
)
from termspace.plans.factor_jobs import save_decomposition
from termspace.plans.text_jobs import count_terms, make_word_list, tokenize_dump
from termspace.runtime.workspace import materialize
from termspace.sources import text_files
from termspace.sources.filesystem import Location
from termspace.sources.parquet import save_table

RECEIPT = "_STAGE.json"

_log = logging.getLogger(__name__)


class _StageRunner:
    """Runs stages in order, skipping those whose output is up to date.

    A completed stage writes a marker file to each of its output directories. The marker records the stage's settings
    and the previous stage's run id, so rerunning a stage or changing its settings invalidates all downstream stages.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._output = output
        self._previous_run: str | None = None

    def run(
        self,
        folders: list[str],
        settings: dict[str, Any],
        stage_fn: Callable[[], dict | None],
    ) -> dict:
        """Run ``stage_fn`` unless its output is up to date, and return the metadata from its last completed run."""
        cache_key = {"settings": settings, "after": self._previous_run}
        marker_paths = [
            Location(self._spark, f"{self._output}/{folder}/{RECEIPT}")
            for folder in folders
        ]
        marker, *other_markers = [
            path.read_json() if path.exists() else None for path in marker_paths
        ]
        if (
            marker
            and marker["basis"] == cache_key
            and all(other == marker for other in other_markers)
        ):
            _log.info("keeping %s", ", ".join(folders))
        else:
            _log.info("building %s", ", ".join(folders))
            marker = {
                "basis": cache_key,
                "run": uuid.uuid4().hex,
                "facts": stage_fn() or {},
            }
            for path in marker_paths:
                path.create_json(marker)
        self._previous_run = marker["run"]
        return marker["facts"]


def _compute_checksum(df: DataFrame) -> str:
    """Return an order-independent checksum of the rows."""
    return str(df.agg(F.sum(xxhash64(*df.columns).cast("decimal(38)"))).first()[0])


def build_model(
    spark: SparkSession,
    dump: str,
    output: str,
    stop_words: DataFrame,
    settings: SvdSettings = SvdSettings(),
    size: int = WORD_LIST_SIZE,
    greedy: bool = False,
    spaced: bool = False,
) -> DataFrame:
    """Build a latent semantic model of an XML dump over its SIZE most frequent terms, skipping completed stages.

    Writes ``tokens``, ``counts``, ``word_list``, ``dictionary``, ``matrix`` and the SVD factors ``u``, ``sigma`` and
    ``v`` under ``output``. Returns the saved singular values with the matrix's ``n_docs`` and ``n_terms``.
    """
    tokens_path, counts_path, word_list_path, matrix_path = (
        f"{output}/{name}" for name in ("tokens", "counts", "word_list", "matrix")
    )

    def write_tokens() -> None:
        tokenize_dump(spark, dump, tokens_path, stop_words, greedy, spaced)

    def write_counts() -> None:
        count_terms(spark, tokens_path, counts_path)

    def write_word_list() -> None:
        make_word_list(spark, counts_path, word_list_path, size)

    def write_dictionary_and_matrix() -> dict:
        dictionary = materialize(text_files.read_word_list(spark, word_list_path))
        text_files.write_dictionary(dictionary, f"{output}/dictionary")
        save_table(
            count_matrix(text_files.read_token_lines(spark, tokens_path), dictionary),
            matrix_path,
        )
        return {"n_terms": get_next_term_id(dictionary)}

    def write_svd() -> dict:
        rows = spark.read.schema(
            "doc_id bigint, indices array<bigint>, values array<bigint>"
        ).parquet(matrix_path)
        sparse_matrix = SparseMatrix.from_rows(
            rows, n_terms, settings.width, busiest_first=True, is_stored=True
        )
        svd = randomized_svd(sparse_matrix, settings)
        save_decomposition(svd, output)
        return {"n_docs": svd.matrix.n_rows}

    file_metadata = (
        spark.read.format("binaryFile")
        .load(dump)
        .select("path", "length", "modificationTime")
    )
    runner = _StageRunner(spark, output)
    checksums = {
        "dump": _compute_checksum(file_metadata),
        "stop_words": _compute_checksum(stop_words.select("term")),
    }
    runner.run(
        ["tokens"], checksums | {"greedy": greedy, "spaced": spaced}, write_tokens
    )
    runner.run(["counts"], {}, write_counts)
    runner.run(["word_list"], {"size": size}, write_word_list)
    n_terms = runner.run(["dictionary", "matrix"], {}, write_dictionary_and_matrix)[
        "n_terms"
    ]
    n_docs = runner.run(["u", "sigma", "v"], asdict(settings), write_svd)["n_docs"]
    shape_cols = {
        "n_docs": lit(n_docs).cast("bigint"),
        "n_terms": lit(n_terms).cast("bigint"),
    }
    return spark.read.parquet(f"{output}/sigma").withColumns(shape_cols)

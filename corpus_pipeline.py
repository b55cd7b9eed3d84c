"""Training data pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve the input columns.

Every stage accepts text of any length, returns no rows for empty input, and passes extra columns through unchanged
regardless of their names, except that the last stage overwrites ``ids`` and ``n_tokens``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from termspace.llm.jaccard import JaccardJoin
from termspace.llm.mixing import CorpusMix
from termspace.llm.queries import (
    MIX_SHARE,
    QUALITY_CLASSIFIER,
    SOURCE_WEIGHTS,
    read_table,
)
from termspace.llm.secret_scan import redact_secrets
from termspace.llm.sentence_pieces import SentencePieceCodec
from termspace.runtime.session import start_session
from termspace.runtime.workspace import new_scratch_path
from termspace.sources.parquet import save_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string, and duplicate rows are all kept or all dropped. ``docs`` is not shuffled.
    """
    return docs.filter(
        QUALITY_CLASSIFIER.train(spark, sf_dir).score(col("text"))
        >= QUALITY_CLASSIFIER.threshold
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group of exact and near duplicates.

    Identical rows count as duplicates, as do all texts with no words, including null. A null id is kept only if its
    group has no non-null id. Only candidate duplicates are shuffled.
    """
    return JaccardJoin().deduplicate(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``.

    No rows are dropped, and duplicate rows are redacted identically. Null text stays null and keeps its ``n_chars``.
    """
    return redact_secrets(docs).withColumn(
        "n_chars", coalesce(length("text"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to match the source weights, emitting each row zero, one or two times.

    Texts with no words, including null, are dropped. Duplicate rows are sampled separately, and a null source is
    treated like any other source.
    """
    return CorpusMix(docs, SOURCE_WEIGHTS, MIX_SHARE).documents(with_places=False)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's SentencePiece token ``ids``, terminated by the EOS id, and their count as ``n_tokens``.

    Returns one row per input row, including duplicates. Null or empty text is left unchanged and gets only the EOS id.
    """
    return (
        SentencePieceCodec()
        .encode(docs)
        .withColumn("n_tokens", size("ids").cast("bigint"))
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="folder to write; earlier output is replaced")
    args = parser.parse_args()
    save_table(run(start_session(), args.tables), args.output)


if __name__ == "__main__":
    main()

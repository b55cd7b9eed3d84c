"""Predefined queries that run the operators on a folder of Parquet tables. Each takes ``(spark, folder)``.

Large outputs are replaced with hashes so that two runs can be compared cheaply.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    transform,
    zeroifnull,
)

from termspace.llm.buffers import utf8
from termspace.llm.collocations import find_collocations
from termspace.llm.embedding_dedup import find_near_duplicate_vectors
from termspace.llm.frequent_phrases import find_frequent_phrases
from termspace.llm.jaccard import JaccardJoin
from termspace.llm.mixing import CorpusMix
from termspace.llm.quality import QualityModel
from termspace.llm.repeats import remove_repeats
from termspace.llm.secret_scan import RULES, find_secrets
from termspace.llm.sentence_pieces import SentencePieceCodec
from termspace.llm.sharding import shuffle_into_shards
from termspace.llm.toxicity import ToxicityModel
from termspace.llm.training import sample_examples
from termspace.llm.warc import read_warc, resolve_revisits, write_warc
from termspace.runtime.workspace import new_scratch_path
from termspace.sources.tables import TableReader

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
N_SHARDS = 16
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with enough partitions to use all cores."""
    return TableReader(spark, folder, SCHEMAS).spread(name)


class ClassifierConfig(NamedTuple):
    """Classifier settings: model class, target column in ``labels``, held-out fold and decision threshold."""

    kind: type[QualityModel] | type[ToxicityModel]
    label: str
    n_folds: int
    held_out_fold: int
    threshold: float

    def is_held_out(self) -> Column:
        return (crc32(col("doc_id").cast("string")) % self.n_folds).eqNullSafe(
            self.held_out_fold
        )

    def train(self, spark: SparkSession, folder: str) -> QualityModel | ToxicityModel:
        reader = TableReader(spark, folder, SCHEMAS)
        train_labels = reader.read("labels").filter(~self.is_held_out())
        return self.kind.fit(
            sample_examples(reader.read("documents"), train_labels, self.label)
        )

    def report(self, spark: SparkSession, folder: str) -> DataFrame:
        score = self.train(spark, folder).score(col("text")).alias("score")
        scored = read_table(spark, folder, "documents").select(
            "doc_id", self.is_held_out().alias("held_out"), score
        )
        return scored.withColumn(
            "predicted", (col("score") >= self.threshold).cast("int")
        )


QUALITY_CLASSIFIER = ClassifierConfig(
    QualityModel, "quality", n_folds=5, held_out_fold=0, threshold=0.3
)
TOXICITY_CLASSIFIER = ClassifierConfig(
    ToxicityModel, "toxic", n_folds=3, held_out_fold=1, threshold=0.7
)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out from training."""
    return QUALITY_CLASSIFIER.report(spark, folder)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and whether it was held out from training."""
    return TOXICITY_CLASSIFIER.report(spark, folder)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, connected component and whether deduplication keeps it.

    Near-duplicates have the same label and a cosine similarity of at least 0.98.
    """
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def jaccard_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate count and connected component.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles.
    """
    return JaccardJoin().classes(read_table(spark, folder, "documents"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    encoded = SentencePieceCodec().encode(
        read_table(spark, folder, "documents").select("doc_id", "text"), decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC, read them back, and return each page's payload size, digest and revisit target."""
    warc_path = new_scratch_path(spark, "archives")
    write_warc(read_table(spark, folder, "pages"), warc_path)
    records = read_warc(spark, warc_path).withColumns(
        {"n_bytes": length("payload"), "digest": sha1("payload")}
    )
    summaries = records.select(
        "record_id", "record_type", "refers_to", "page_id", "n_bytes", "digest"
    )
    return resolve_revisits(summaries, ["page_id", "n_bytes", "digest"]).select(
        "page_id",
        coalesce("n_bytes", "original.n_bytes").cast("bigint").alias("payload_bytes"),
        coalesce("digest", "original.digest").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 16 shards balanced by row count."""
    text_bytes = utf8(col("text"))
    return shuffle_into_shards(read_table(spark, folder, "documents"), N_SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word usage and shards in a mix of 150% of the corpus, with source weights 3, 1, 2."""
    usage = CorpusMix(
        read_table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_SHARE
    ).usage()
    return usage.withColumn(
        "shards", array_join(col("shards").cast("array<string>"), ",")
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind and by verdict, and the spans as ``kind:start:end``.

    Spans cover the full match, so an assignment's span starts at its keyword.
    """
    secrets = col("secrets")
    certain_kinds = [rule.kind for rule in RULES if rule.certain]

    def count_secrets(field: str, value: str) -> Column:
        return (
            size(F.filter(secrets, lambda secret: secret[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, folder, "documents"), with_lead=True).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in certain_kinds),
        sha2(
            format_spans(
                F.filter(secrets, lambda secret: secret.kind.isin(certain_kinds))
            ),
            256,
        ).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        *(
            count_secrets("verdict", verdict)
            for verdict in ("live", "shared", "example")
        ),
    )


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of bytes in duplicated 200-byte substrings per document, and a hash of the remaining text."""
    n_bytes = zeroifnull(octet_length("text")).cast("bigint")
    return remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases of two to four words seen at least 30 times."""
    return find_collocations(
        find_frequent_phrases(read_table(spark, folder, "documents"))
    )

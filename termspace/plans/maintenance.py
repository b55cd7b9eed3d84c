"""Persistent tables that are updated incrementally from named input batches (deliveries).

Merges are idempotent: a table skips any delivery whose name it has already recorded. A merge writes only the incoming
data and commits atomically, so an interrupted job leaves the last committed version intact and can be rerun.
"""

from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from termspace.functions.scores import idf
from termspace.operators.counting import document_frequency
from termspace.operators.records import LINE_VERSION, extract_documents
from termspace.runtime.lookup import Lookup
from termspace.runtime.ordering import latest_rows
from termspace.runtime.workspace import materialize
from termspace.sources.text_files import parse_token_lines
from termspace.sources.versioned import VersionedTable


class DocumentStore:
    """Stores the cleaned text of the latest dump line for each document id, regardless of merge order."""

    def __init__(self, spark: SparkSession, path: str):
        self._newest = partial(latest_rows, keys=["doc_id"], version=LINE_VERSION)
        schema = "doc_id bigint, text string, arrived_at timestamp, file_name string, line_no bigint"
        self._table = VersionedTable(spark, path, schema, self._newest)

    def merge(self, lines: DataFrame, delivery: str) -> None:
        """Upsert dump lines, which must have ``arrived_at``, ``file_name`` and ``line_no`` columns."""
        if not self._table.has_delivery(delivery):
            self._table.append(self._newest(extract_documents(lines)), delivery)

    def documents(self) -> DataFrame:
        return self._table.read()


class CorpusStore:
    """Stores tokenized documents, upserted by document id."""

    def __init__(self, spark: SparkSession, path: str):
        deduplicate = partial(latest_rows, keys=["doc_id"], version=["merge_no"])
        schema = "doc_id bigint, tokens array<string>, action string, merge_no bigint"
        self._documents = VersionedTable(
            spark, f"{path}/documents", schema, deduplicate
        )

    def create(self, docs: DataFrame) -> Self:
        """Initialize the store with documents whose ids must be unique. Does nothing if the store already exists."""
        if not self._documents.exists():
            self._documents.replace(
                docs.withColumns({"action": lit("kept"), "merge_no": lit(0)}), merges=0
            )
        return self

    def merge(self, lines: DataFrame, delivery: str) -> None:
        """Upsert the latest token line for each id, ordered by ``arrived_at``, ``file_name`` and ``line_no``."""
        if self._documents.has_delivery(delivery):
            return
        incoming = materialize(
            latest_rows(parse_token_lines(lines), ["doc_id"], LINE_VERSION)
        )
        self.create(incoming.limit(0))
        replaced = self._documents.read(
            partial(Lookup(incoming.select("doc_id"), "doc_id").join, how="left_semi")
        )
        self._before_merge(incoming, replaced, delivery)
        merge_no = self._documents.facts()["merges"] + 1
        with_action = incoming.join(
            replaced.select("doc_id", lit("updated").alias("action")), "doc_id", "left"
        )
        upserts = with_action.fillna({"action": "inserted"}).withColumn(
            "merge_no", lit(merge_no)
        )
        self._documents.append(upserts, delivery, merges=merge_no)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``tokens`` and last ``action``: ``kept``, ``inserted`` or ``updated``."""
        return self._documents.read().drop("merge_no")

    def _before_merge(
        self, incoming: DataFrame, replaced: DataFrame, delivery: str
    ) -> None:
        """Hook called before a merge commits, while the rows being replaced are still readable."""


def _sum_frequency_deltas(changes: DataFrame) -> DataFrame:
    return changes.groupBy("term").agg(F.sum("df").alias("df")).filter(col("df") != 0)


class CountedCorpusStore(CorpusStore):
    """A corpus store that updates document frequencies on each merge, using only incoming and replaced documents."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._frequencies = VersionedTable(
            spark,
            f"{path}/frequencies",
            "term string, df bigint",
            _sum_frequency_deltas,
        )

    def create(self, docs: DataFrame) -> Self:
        super().create(docs)
        if not self._frequencies.exists():
            stored_docs, metadata = self._documents.snapshot()
            self._frequencies.replace(
                document_frequency(stored_docs),
                n_docs=stored_docs.count(),
                merges=metadata["merges"],
            )
        return self

    def frequencies(self) -> DataFrame:
        """Return the current ``df`` and ``idf`` of each ``term`` in the corpus."""
        rows, metadata = self._frequencies.snapshot()
        return rows.withColumn("idf", idf(col("df"), metadata["n_docs"]))

    def _before_merge(
        self, incoming: DataFrame, replaced: DataFrame, delivery: str
    ) -> None:
        if self._frequencies.has_delivery(delivery):
            return
        metadata = self._frequencies.facts()
        n_doc_merges = self._documents.facts()["merges"]
        if metadata["merges"] > n_doc_merges:
            raise RuntimeError(
                f"the merge of {metadata['latest']!r} was interrupted; run it again first"
            )
        if metadata["merges"] < n_doc_merges:
            raise RuntimeError(
                "documents were merged into this corpus without updating its frequencies"
            )
        replaced = materialize(replaced)
        changes = document_frequency(incoming).union(
            document_frequency(replaced).withColumn("df", -col("df"))
        )
        n_docs = metadata["n_docs"] + incoming.count() - replaced.count()
        progress = {"merges": n_doc_merges + 1, "latest": delivery}
        self._frequencies.append(
            _sum_frequency_deltas(changes), delivery, n_docs=n_docs, **progress
        )

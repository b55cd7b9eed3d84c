"""Tests for streaming jobs with restarts, duplicate lines, late data and replayed batches."""

from math import log

import numpy as np
import pytest

from termspace.operators.counting import term_statistics
from termspace.sources.text_files import INGESTED_LINES_SCHEMA
from termspace.streaming import tokens
from termspace.streaming.dumps import DailyTopWordsJob, TokenLogJob
from termspace.streaming.matrices import IncrementalRFactorJob, IncrementalSvdJob
from termspace.streaming.tokens import IncrementalDictionaryJob, TermStatisticsJob
from tests.support import (
    assert_close,
    make_ingested_lines_df,
    make_dense_rows_df,
    fail_on_read,
    with_positive_diagonal,
    collect_sorted_rows,
    collect_matrix,
    create_df,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that runs one batch through a newly started job.

    The latest checkpoint commit is deleted to simulate a crash after the previous run wrote its output but before
    Spark committed the batch, so Spark replays that batch first.
    """

    def run_batch(job_class, batch_df, *job_args):
        commits_dir = tmp_path / "job/checkpoint/commits"
        for last_commit in sorted(commits_dir.glob("[0-9]"))[-1:]:
            last_commit.unlink()
            for checksum in commits_dir.glob(f"*{last_commit.name}.crc*"):
                checksum.unlink()
        batch_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox")
        stream = spark.readStream.schema(batch_df.schema).parquet(f"{tmp_path}/inbox")
        return job_class(spark, f"{tmp_path}/job", *job_args).catch_up(stream)

    return run_batch


@pytest.fixture
def stop_words(spark):
    return create_df(spark, [("the",)], "term string")


def row(doc_id, text, day="2024-01-01"):
    return f'<row Id="{doc_id}" Text="{text}" CreationDate="{day}T09:00:00" />'


def test_each_line_is_logged_exactly_once(spark, feed, stop_words):
    initial_lines = [row(1, "the cats"), "not a row"]
    feed(TokenLogJob, make_ingested_lines_df(spark, initial_lines), stop_words)
    job = feed(
        TokenLogJob,
        make_ingested_lines_df(spark, [*initial_lines, row(1, "the cats"), row(2, "")]),
        stop_words,
    )
    assert collect_sorted_rows(job.result().drop("file_name")) == [
        (0, 1, ["cat"]),
        (2, 1, ["cat"]),
        (3, 2, []),
    ]


def test_late_data_updates_top_words_for_its_event_date(spark, feed, stop_words):
    def run_top_words_job(lines_df):
        return [
            (event_date.day, *rest)
            for event_date, *rest in collect_sorted_rows(
                feed(DailyTopWordsJob, lines_df, stop_words, 1).result()
            )
        ]

    initial_df = make_ingested_lines_df(
        spark, [row(1, "cats cats dogs the the the"), row(2, "eels", "2024-03-09")]
    )
    assert run_top_words_job(initial_df) == [(1, 1, "cats", 2), (9, 1, "eels", 1)]
    late_df = make_ingested_lines_df(
        spark, [row(3, "dogs dogs"), row(4, "ants", "2024-02-31")], "late.xml", day=30
    )
    assert run_top_words_job(late_df.union(initial_df)) == [
        (1, 1, "dogs", 3),
        (9, 1, "eels", 1),
    ]


def test_idf_is_updated_for_terms_absent_from_new_documents(spark, feed):
    feed(TermStatisticsJob, make_ingested_lines_df(spark, ["1,a,a,b"]))
    job = feed(
        TermStatisticsJob, make_ingested_lines_df(spark, ["1,a,a,b", "1,b", "2,"])
    )
    assert collect_sorted_rows(job.result().drop("idf")) == [("a", 2, 1), ("b", 2, 2)]
    assert_close(
        [row[-1] for row in collect_sorted_rows(job.result())], [log(3), log(3 / 2)]
    )


def test_failed_batch_is_replayed_on_restart(spark, feed, tmp_path, monkeypatch):
    feed(TermStatisticsJob, make_ingested_lines_df(spark, ["1,a"]))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(
            tokens, "term_statistics", lambda docs: fail_on_read(term_statistics(docs))
        )
        feed(TermStatisticsJob, make_ingested_lines_df(spark, ["1,a", "2,a"]))
    assert collect_sorted_rows(TermStatisticsJob.read(spark, f"{tmp_path}/job")) == [
        ("a", 1, 1, 0)
    ]
    stream = spark.readStream.schema(INGESTED_LINES_SCHEMA).parquet(f"{tmp_path}/inbox")
    assert collect_sorted_rows(
        TermStatisticsJob(spark, f"{tmp_path}/job").catch_up(stream).result()
    ) == [("a", 2, 2, 0)]


def test_job_rejects_existing_table_without_checkpoint(spark, feed, tmp_path):
    existing_df = create_df(spark, [("a", 1, 1)], TermStatisticsJob.schema)
    TermStatisticsJob.table_in(spark, f"{tmp_path}/job").append(
        existing_df, batch_id=0, n_docs=1
    )
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        feed(TermStatisticsJob, make_ingested_lines_df(spark, ["2,b"]))


def test_term_ids_are_stable_across_batches(spark, feed):
    dictionary_df = create_df(
        spark, [(0, "m"), (1, "unused")], "term_id bigint, term string"
    )
    feed(
        IncrementalDictionaryJob,
        make_ingested_lines_df(spark, ["1,z,m,z"]),
        dictionary_df,
    )
    job = feed(
        IncrementalDictionaryJob,
        make_ingested_lines_df(spark, ["1,z,m,z", "2,a,z"]),
        dictionary_df,
    )
    assert collect_sorted_rows(job.result()) == [
        ("a", 3, True, 1),
        ("m", 0, False, 1),
        ("unused", 1, False, 0),
        ("z", 2, True, 2),
    ]


def test_r_factor_handles_small_and_empty_batches(spark, feed):
    matrix = np.random.default_rng(0).standard_normal((12, 3))
    for batch in (matrix[:2], [[np.nan] * 3], matrix[2:]):
        job = feed(IncrementalRFactorJob, make_dense_rows_df(spark, batch), 3)
    assert job.factor(spark, job.folder).n_rows == 12 and job.table.read().count() == 3
    assert_close(job.factor(spark, job.folder).r, with_positive_diagonal(matrix))


def test_svd_is_updated_after_each_batch(spark, feed):
    matrix = np.random.default_rng(0).poisson(2, (10, 4))
    for end in (5, 10):
        lines = [
            (",".join(map(str, [7, *counts])),) for counts in matrix[end - 5 : end]
        ]
        job = feed(IncrementalSvdJob, create_df(spark, lines, "line string"), 4, 2)
        _, sigma, vt = np.linalg.svd(matrix[:end])
        assert_close(
            collect_sorted_rows(job.result().drop("energy")),
            [(0, sigma[0], end), (1, sigma[1], end)],
        )
        assert_close(
            np.abs(
                vt[:2] @ collect_matrix(job.right_vectors(spark, job.folder), "col_id")
            ),
            np.eye(2),
        )

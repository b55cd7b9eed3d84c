"""End-to-end CLI tests for ingesting text files into stores and streaming jobs."""

import os

import numpy as np
import pytest

from termspace.cli import COMMANDS, main
from termspace.plans.maintenance import CountedCorpusStore, DocumentStore
from termspace.sources.text_files import read_ingested_lines
from termspace.streaming.dumps import DailyTopWordsJob, TokenLogJob
from termspace.streaming.matrices import IncrementalRFactorJob, IncrementalSvdJob
from termspace.streaming.tokens import TermStatisticsJob
from tests.support import assert_close, collect_sorted_rows, settings


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"termspace {command}" in capsys.readouterr().out


def test_lines_are_numbered_per_file_across_splits(spark, any_room, tmp_path):
    expected = [
        (name, line_no, f"{name} {line_no}")
        for name in ("a.xml", "b.xml")
        for line_no in range(900)
    ]
    for name in ("a.xml", "b.xml"):
        (tmp_path / name).write_text(
            "\n".join(line for file_name, _, line in expected if file_name == name)
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = collect_sorted_rows(
            read_ingested_lines(spark, str(tmp_path)).drop("arrived_at")
        )
    assert [(os.path.basename(path), *rest) for path, *rest in actual] == expected


def test_dump_files_are_audited_and_merged_by_modification_time(
    spark, command, tmp_path
):
    for name, text, mtime in [("a.xml", "edited", 2000), ("b.xml", "first", 1000)]:
        (tmp_path / name).write_text(f'<rows>\n<row Id="1" Text="{text}" />')
        os.utime(tmp_path / name, (mtime, mtime))
    command("audit /*.xml /audit")
    command("merge-documents /*.xml /store monday")
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/audit/files").drop("file_name")
        )
        == [(2, 0, 1, 0, 0, 1)] * 2
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/audit/repeated_ids")
    ) == [(1, 2, 2, 2)]
    assert collect_sorted_rows(
        DocumentStore(spark, f"{tmp_path}/store").documents().select("doc_id", "text")
    ) == [(1, "edited")]


def test_first_merge_creates_corpus(spark, command, tmp_path):
    (tmp_path / "tokens.txt").write_text("1,a\n1,b")
    command("merge-tokens /tokens.txt /store monday")
    store = CountedCorpusStore(spark, f"{tmp_path}/store")
    assert (
        collect_sorted_rows(store.documents()),
        collect_sorted_rows(store.frequencies()),
    ) == ([(1, ["b"], "inserted")], [("b", 1, 0)])


def test_redelivering_appended_file_does_not_double_count(spark, command, tmp_path):
    for content in ("1,a,b\n", "1,a,b\n2,a\n"):
        (tmp_path / "live.txt").write_text(content)
        command("deliver /live.txt /inbox")
        command("stream-statistics /inbox /state")
    assert collect_sorted_rows(
        TermStatisticsJob.read(spark, f"{tmp_path}/state").drop("idf")
    ) == [("a", 2, 2), ("b", 1, 1)]


def test_two_streams_consume_dump_lines_from_same_inbox(spark, command, tmp_path):
    (tmp_path / "dump.xml").write_text(
        '<row Id="4" Text="the cats, cats, dogs" CreationDate="2024-01-05" />'
    )
    command("deliver /dump.xml /inbox")
    command("stream-tokens /inbox /log")
    command("stream-top-words /inbox /top --k 1")
    assert collect_sorted_rows(
        TokenLogJob.read(spark, f"{tmp_path}/log").drop("file_name")
    ) == [(0, 4, ["cat", "cat", "dog"])]
    assert collect_sorted_rows(
        DailyTopWordsJob.read(spark, f"{tmp_path}/top").drop("day")
    ) == [(1, "cats", 2)]


def test_matrix_lines_are_streamed_from_text_files(spark, command, tmp_path):
    (tmp_path / "arrivals").mkdir()
    (tmp_path / "arrivals/monday.txt").write_text("1,1,3\n2,1,1\n3,1,3\n4,1,1\n")
    command("stream-r /arrivals /r 2")
    command("stream-svd /arrivals /svd 2 --rank 1")
    assert_close(
        collect_sorted_rows(IncrementalRFactorJob.read(spark, f"{tmp_path}/r")),
        [(0, 0, 2, 4), (0, 1, 4, 4), (1, 1, 2, 4)],
    )
    assert_close(
        collect_sorted_rows(
            IncrementalSvdJob.read(spark, f"{tmp_path}/svd").select("sigma")
        ),
        [[2 + np.sqrt(8)]],
    )


def test_analyse_writes_named_query_and_rejects_unknown_name(
    spark, awkward_folder, tmp_path
):
    main(["analyse", "dumps.preview_records", awkward_folder, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4
    with pytest.raises(SystemExit, match="2"):
        main(["analyse", "dumps.nothing", awkward_folder, f"{tmp_path}/out"])

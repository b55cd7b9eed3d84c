"""Tests for write/read round trips and for overwrites that preserve the previous output."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5

from termspace.sources import matrix_files, parquet, text_files, versioned
from termspace.sources.matrix_files import DenseFormat
from termspace.sources.versioned import VersionedTable
from tests.support import (
    documents,
    fail_on_read,
    collect_sorted_rows,
    settings,
    create_df,
)

EDGE_CASE_TERMS = [
    "plain",
    '"quoted',
    "tab\tinside",
    " spaced ",
    "back\\slash",
    "ünï",
    "7",
]
SPARSE_WEIGHT_ROWS = [
    (12, [0, 3], [0.1 + 0.2, 1e-300]),
    (2**63 - 1, [2], [-1.5e22]),
    (5, [], []),
]


def read_output_lines(output_dir):
    return [
        line
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def test_token_lines_round_trip(spark, tmp_path):
    docs = documents(spark, [EDGE_CASE_TERMS, []])
    text_files.write_token_lines(docs, str(tmp_path / "out"))
    assert "2," in read_output_lines(tmp_path / "out")
    assert collect_sorted_rows(
        text_files.read_token_lines(spark, f"{tmp_path}/o*/part-*")
    ) == collect_sorted_rows(docs)


def test_dictionary_and_word_counts_round_trip(spark, tmp_path):
    dictionary = create_df(
        spark, list(enumerate(EDGE_CASE_TERMS)), "term_id bigint, term string"
    )
    counts = dictionary.select("term", col("term_id").alias("n"))
    text_files.write_dictionary(dictionary, f"{tmp_path}/dictionary")
    text_files.write_word_counts(counts, f"{tmp_path}/counts")
    assert '1\t"quoted' in read_output_lines(
        tmp_path / "dictionary"
    ) and '"quoted\t1' in read_output_lines(tmp_path / "counts")
    assert collect_sorted_rows(
        text_files.read_dictionary(spark, f"{tmp_path}/dictionary")
    ) == collect_sorted_rows(dictionary)
    assert collect_sorted_rows(
        text_files.read_word_counts(spark, f"{tmp_path}/counts")
    ) == collect_sorted_rows(counts)


@pytest.mark.parametrize("lines_per_file", ["0", "2"])
def test_words_with_leading_bom_round_trip(spark, tmp_path, lines_per_file):
    rows = [("\ufeff" * (1 + n % 3) + "a" * n, n) for n in range(20)]
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": lines_per_file}):
        text_files.write_word_counts(
            create_df(spark, rows, "term string, n bigint").repartition(3),
            f"{tmp_path}/out",
        )
    assert collect_sorted_rows(
        text_files.read_word_counts(spark, f"{tmp_path}/out")
    ) == sorted(rows)


def test_bom_is_not_added_when_first_line_has_none(spark, tmp_path):
    lines = (
        create_df(spark, [("\ufeffb",), ("a",)], "line string")
        .repartition(1)
        .sortWithinPartitions("line")
    )
    text_files.write_lines(lines, "line", f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == ["a", "\ufeffb"]


def test_duplicate_word_keeps_first_line_number(spark, tmp_path):
    (tmp_path / "words.txt").write_bytes(b"d\r\n a \n\nz\na")
    assert collect_sorted_rows(
        text_files.read_word_list(spark, f"{tmp_path}/words.txt")
    ) == [(0, "d"), (1, "a"), (3, "z")]


def test_line_numbers_are_contiguous_across_files_and_splits(spark, tmp_path):
    words = spark.range(3000).select(
        col("id").alias("term_id"), md5(col("id").cast("string")).alias("term")
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        text_files.write_word_list(words.repartition(3), f"{tmp_path}/list")
        assert collect_sorted_rows(
            text_files.read_word_list(spark, f"{tmp_path}/list")
        ) == collect_sorted_rows(words)


def test_weights_round_trip_at_full_precision(spark, tmp_path):
    weights_df = create_df(
        spark,
        SPARSE_WEIGHT_ROWS,
        "row_id bigint, indices array<bigint>, values array<double>",
    )
    dense_format = DenseFormat(4, weights=True)
    dense_format.write(weights_df, f"{tmp_path}/dense")
    matrix_files.write_sparse_matrix(weights_df, f"{tmp_path}/sparse")
    assert "5,0.0,0.0,0.0,0.0" in read_output_lines(tmp_path / "dense")
    assert collect_sorted_rows(dense_format.read(spark, f"{tmp_path}/dense")) == sorted(
        SPARSE_WEIGHT_ROWS
    )
    assert collect_sorted_rows(
        matrix_files.read_sparse_matrix(spark, f"{tmp_path}/sparse")
    ) == sorted(SPARSE_WEIGHT_ROWS)


def test_validation_reports_defect_for_each_malformed_count_line(spark):
    # The malformed lines are synthetic.
    expected_defects = {
        "1,0,2": None,
        " 2,00,0\t": None,
        "3,1": "wrong width",
        "x,1,1": "bad id",
        "5,1.5,0": "bad value",
    }
    lines = create_df(spark, [(line,) for line in expected_defects], "line string")
    assert DenseFormat.of_most_lines(lines) == DenseFormat(2)
    assert (
        dict(DenseFormat(2).check(lines).select("line", "defect").collect())
        == expected_defects
    )


def test_read_postings_prunes_other_partitions(spark, tmp_path):
    postings_df = create_df(
        spark,
        [(f"t{n}", n, 1, 1) for n in range(99)],
        "term string, doc_id long, tf long, df long",
    )
    parquet.save_postings(postings_df, f"{tmp_path}/postings", n_buckets=4)
    stored_df = spark.read.parquet(f"{tmp_path}/postings")
    target_partition = f"bucket={stored_df.filter(col('term') == 't7').first().bucket}"
    for part_file in (tmp_path / "postings").glob("bucket=*/part-*"):
        if part_file.parent.name != target_partition:
            part_file.write_text("spoiled for the test")
    assert collect_sorted_rows(
        parquet.read_postings(spark, f"{tmp_path}/postings", "t7")
    ) == [("t7", 7, 1, 1)]


def test_rerun_overwrites_and_backs_up_previous_output(spark, tmp_path):
    for tokens in (["old"], ["new"]):
        text_files.write_token_lines(documents(spark, [tokens]), f"{tmp_path}/out")
    (backup_dir,) = tmp_path.glob(".out.runs/*")
    assert collect_sorted_rows(text_files.read_token_lines(spark, f"{tmp_path}/*")) == [
        (1, ["new"])
    ]
    assert (read_output_lines(tmp_path / "out"), read_output_lines(backup_dir)) == (
        ["1,new"],
        ["1,old"],
    )


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    text_files.write_token_lines(documents(spark, [["old"]]), f"{tmp_path}/out")
    with pytest.raises(Exception, match="stopped for the test"):
        text_files.write_token_lines(
            fail_on_read(documents(spark, [["new"]])), f"{tmp_path}/out"
        )
    assert read_output_lines(tmp_path / "out") == ["1,old"]


def test_rerun_overwrites_partial_output_of_interrupted_run(spark, tmp_path):
    (tmp_path / "out" / "_temporary").mkdir(parents=True)
    (tmp_path / "out" / "part-00003.txt").write_text("9,half")
    text_files.write_token_lines(documents(spark, [["new"]]), f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == ["1,new"]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        text_files.write_token_lines(documents(spark, [["new"]]), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def totals(spark, path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return VersionedTable(spark, str(path), "key string, n bigint", sum_by_key)


def test_appends_are_merged_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 2)
    table = totals(spark, tmp_path)
    batch_df = create_df(spark, [("a", 1)], "key string, n bigint")
    assert collect_sorted_rows(table.read()) == [] and not table.exists()
    for count in range(1, 7):
        table.append(batch_df, f"delivery {count}", count=count)
        assert collect_sorted_rows(table.read()) == [("a", count)]
    assert table.has_delivery("delivery 1") and table.facts() == {"count": 6}
    assert len(list(tmp_path.glob("rows-*"))) == 2


def test_compaction_skips_large_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 3)
    table = totals(spark, tmp_path)
    table.replace(
        spark.range(20_000).select(
            col("id").cast("string").alias("key"), lit(1).alias("n")
        )
    )
    for _ in range(6):
        table.append(create_df(spark, [("7", 1)], "key string, n bigint"))
    assert collect_sorted_rows(table.read().filter("n != 1")) == [("7", 7)]
    assert any(
        "/rows-1-" in path for path in totals(spark, tmp_path).read().inputFiles()
    )


def test_writer_retains_directories_from_previous_runs(spark, tmp_path):
    for _ in range(4):
        totals(spark, tmp_path).replace(
            create_df(spark, [("a", 1)], "key string, n bigint")
        )
    assert len(list(tmp_path.glob("rows-*"))) == 4


def test_failed_append_is_not_committed(spark, tmp_path):
    table = totals(spark, tmp_path)
    batch_df = create_df(spark, [("a", 1)], "key string, n bigint")
    table.append(batch_df, "first")
    with pytest.raises(Exception, match="stopped for the test"):
        table.append(fail_on_read(batch_df), "second")
    assert collect_sorted_rows(table.read()) == [("a", 1)] and not table.has_delivery(
        "second"
    )

"""End-to-end job tests: CLI commands, idempotent reruns and recovery from partial failures."""

from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import exp

from termspace.linalg.svd import SvdSettings
from termspace.plans import dump_to_model, matrix_jobs, text_jobs
from termspace.plans.maintenance import CountedCorpusStore, DocumentStore
from termspace.sources.tables import TableReader
from termspace.sources.versioned import VersionedTable
from tests.support import (
    assert_close,
    assert_valid_svd,
    make_ingested_lines_df,
    documents,
    fail_on_read,
    collect_sorted_rows,
    collect_matrix,
    create_df,
)

XML_DUMP = """<comments>
  <row Id="1" Text="Cats, cats &amp; the birds: cats!" />
  <row Id="2" Text="the cat dogs" />
  <row Id="3" Text="birds bird cat" />
  <row Id="4" Text="cat eels eels eels" />
  <row Id="5" Text="" />
</comments>
"""
TOKEN_LINES = [
    "1,cat,cat,bird,cat",
    "2,cat,dog",
    "3,bird,bird,cat",
    "4,cat,eel,eel,eel",
    "5,",
]
TERM_COUNTS = np.array(
    [[1, 3, 0, 0], [0, 1, 1, 0], [2, 1, 0, 0], [0, 1, 0, 3], [0, 0, 0, 0]]
)
TFIDF_WEIGHTS = TERM_COUNTS * np.log(5 / np.count_nonzero(TERM_COUNTS, axis=0))


@pytest.fixture
def run(command, tmp_path):
    """Return a CLI runner whose folder is seeded with an XML dump, its token lines and a stop word list."""
    (tmp_path / "dump.xml").write_text(XML_DUMP)
    (tmp_path / "tokens.txt").write_text("\n".join(TOKEN_LINES))
    (tmp_path / "stop.txt").write_text("the\n")
    return command


def read_output_lines(folder):
    return sorted(
        line
        for part_file in folder.glob("part-*")
        for line in part_file.read_text().splitlines()
    )


def read_output_matrix(folder):
    return np.array(
        [line.split(",")[1:] for line in read_output_lines(folder)], dtype=float
    )


def test_dump_to_bag_of_words_pipeline_is_idempotent(spark, run, tmp_path):
    for _ in range(2):
        run("tokenize /*.xml /tokens")
        run("count-terms /tokens /counts")
        run("word-list /counts /words --size 2")
        run("word-bags /tokens /words /bags")
    assert read_output_lines(tmp_path / "tokens") == TOKEN_LINES
    bags = dict(spark.read.parquet(f"{tmp_path}/bags").collect())
    assert bags == {1: {0: 3, 1: 1}, 2: {0: 1}, 3: {0: 1, 1: 2}, 4: {0: 1}, 5: {}}


def test_raw_word_jobs(run, tmp_path):
    run("top-words /dump.xml /out --k 2")
    assert read_output_lines(tmp_path / "out") == ["cat\t3", "eels\t3"]
    run("count-words /dump.xml /out")
    assert {"&\t1", "Cats,\t1", "the\t2"} < set(read_output_lines(tmp_path / "out"))
    run("most-frequent-word /dump.xml /out")
    assert read_output_lines(tmp_path / "out") == ["cat\t3", "eels\t3"]
    run("list-words /dump.xml /out")
    assert {"<row", 'Id="5"', "&amp;"} < set(read_output_lines(tmp_path / "out"))


def test_preserves_word_starting_with_byte_order_mark(spark, tmp_path):
    word, dump_path = "\ufeffa", tmp_path / "dump.xml"
    dump_path.write_text(f'<row Id="1" Text=" {word} {word} a " />')
    for job in text_jobs.count_words, text_jobs.top_words:
        assert collect_sorted_rows(job(spark, str(dump_path), f"{tmp_path}/out")) == [
            ("a", 1),
            (word, 2),
        ]
    assert collect_sorted_rows(
        text_jobs.most_frequent_words(spark, str(dump_path), f"{tmp_path}/out")
    ) == [(word, 2)]
    dump_path.write_text(f" {word}")
    assert collect_sorted_rows(
        text_jobs.list_raw_words(spark, str(dump_path), f"{tmp_path}/out")
    ) == [(word,)]


@pytest.mark.parametrize(
    "options, terms",
    [
        ("", ["catdog"]),
        ("--spaced", ["cat", "dog"]),
        ("--greedy --spaced", ["cat", "dog", "user", "x7"]),
    ],
)
def test_commands_apply_analysis_settings_and_drop_stop_word_fragments(
    spark, run, tmp_path, options, terms
):
    (tmp_path / "dump.xml").write_text(
        """<row Id="1" Text="We'll, isn't cat&#xA;dog" User="x7" />"""
    )
    for command in "tokenize", "profile-terms", "tfidf":
        run(f"{command} /dump.xml /{command} {options}")
    assert read_output_lines(tmp_path / "tokenize") == [",".join(["1", *terms])]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/profile-terms")) == [
        (term, 1, 1) for term in terms
    ]
    assert read_output_lines(tmp_path / "tfidf/dictionary") == [
        f"{index}\t{term}" for index, term in enumerate(terms)
    ]


def test_compare_settings_matches_individual_profiles(spark, run, tmp_path):
    xml_with_entities = '<row Id="8" Text="cat&#xA;dog cat" User="x7" />\n<row Id="9" Text="cat" User="a&amp;b" />\n'
    (tmp_path / "dump.xml").write_text(2 * xml_with_entities + XML_DUMP)
    run("compare-settings /dump.xml /all")
    expected = []
    for greedy, spaced in (False, False), (False, True), (True, False), (True, True):
        run(f"profile-terms /dump.xml /one {'--greedy' * greedy} {'--spaced' * spaced}")
        expected += [
            (greedy, spaced, *row)
            for row in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/one"))
        ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/all")) == expected


def test_dump_to_r_writes_r_factor_for_dependent_columns(spark, run, tmp_path):
    (tmp_path / "dump.xml").write_text(XML_DUMP.replace("dogs", "dogs dodos"))
    run("dump-to-r /dump.xml /out --size 4")
    r = collect_matrix(spark.read.parquet(f"{tmp_path}/out/r"), "i")
    a = TFIDF_WEIGHTS[:, [1, 0, 2, 2]]
    assert read_output_lines(tmp_path / "out/dictionary") == [
        "0\tcat",
        "1\tbird",
        "2\tdodo",
        "3\tdog",
    ]
    assert_close(r.T @ r, a.T @ a)


def test_vocabulary_limit_breaks_ties_by_code_point(spark, run, tmp_path):
    run("dump-to-model /dump.xml /model --size 2")
    assert read_output_lines(tmp_path / "model/dictionary") == ["0\tcat", "1\tbird"]
    sigma = [
        row[1]
        for row in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/model/sigma"))
    ]
    assert_close(sigma, np.linalg.svd(TERM_COUNTS[:, [1, 0]]).S)


def test_direct_and_staged_tfidf_matrices_match(run, tmp_path):
    run("tfidf /dump.xml /direct --dense --stop-words /stop.txt")
    run("dictionary /tokens.txt /dictionary")
    run("export-counts /tokens.txt /dictionary /counts")
    run("reweigh-counts /counts /weights")
    assert read_output_lines(tmp_path / "direct/dictionary") == [
        "0\tbird",
        "1\tcat",
        "2\tdog",
        "3\teel",
    ]
    assert_close(read_output_matrix(tmp_path / "direct/matrix"), TFIDF_WEIGHTS)
    assert read_output_lines(tmp_path / "weights") == read_output_lines(
        tmp_path / "direct/matrix"
    )


def test_sparse_tfidf_matrix_has_one_line_per_document(run, tmp_path):
    run("tfidf /dump.xml /out")
    assert read_output_lines(tmp_path / "out/matrix")[1::3] == [
        f"2,1:{log(5 / 4)},2:{log(5)}",
        "5,",
    ]


def test_extending_dictionary_in_place_is_idempotent(run, tmp_path):
    (tmp_path / "more.txt").write_text("9,ant,cat")
    run("dictionary /tokens.txt /dictionary")
    for _ in range(2):
        run("extend-dictionary /more.txt /dictionary /dictionary")
        assert read_output_lines(tmp_path / "dictionary")[3:] == ["3\teel", "4\tant"]


def test_svd_of_count_file_preserves_row_ids(spark, run, tmp_path):
    lines = [
        ",".join(map(str, [10 * index, *row])) for index, row in enumerate(TERM_COUNTS)
    ]
    (tmp_path / "tf.txt").write_text("\n".join([*lines, "7,1"]))
    run("svd /tf.txt /out --rank 3 --oversampling 1")
    run("load-counts /tf.txt /loaded")
    u, sigma, v = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in ("u", "sigma", "v")
    )
    sigma = np.array([row[1] for row in collect_sorted_rows(sigma)])
    assert [row[0] for row in collect_sorted_rows(u)] == [0, 10, 20, 30, 40]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/loaded/rejected")) == [
        ("7,1", "wrong width")
    ]
    assert_close(sigma, np.linalg.svd(TERM_COUNTS).S[:3])
    assert_valid_svd(
        TERM_COUNTS, collect_matrix(u, "row_id"), sigma, collect_matrix(v, "col_id")
    )


def test_qr_command_factorizes_matrix_file(spark, run, tmp_path):
    (tmp_path / "y.txt").write_text("1,1,3.0\n2,1,1e0\n3,1.0,3\n4,1,1\n5,nan,1")
    run("qr /y.txt /out")
    assert_close(
        collect_matrix(spark.read.parquet(f"{tmp_path}/out/q"), "row_id"),
        [[0.5, 0.5], [0.5, -0.5]] * 2,
    )
    assert_close(
        collect_matrix(spark.read.parquet(f"{tmp_path}/out/r"), "i"), [[2, 4], [0, 2]]
    )


def test_accepted_and_rejected_counts_sum_to_input_count(
    spark, awkward_folder, tmp_path
):
    tables = TableReader(spark, awkward_folder)
    load_results = {
        "dump_lines": text_jobs.load_documents(
            spark, tables.as_text_files("dump_lines"), f"{tmp_path}/documents"
        ),
        "tf_lines": matrix_jobs.load_dense_counts(
            tables.read("tf_lines"), f"{tmp_path}/counts"
        ),
    }
    for table_name, result in load_results.items():
        assert (result.accepted.count(), result.rejected.count()) == (
            result.n_accepted,
            result.n_rejected,
        )
        assert (
            0 < result.n_rejected == tables.read(table_name).count() - result.n_accepted
        )


def test_build_model_reruns_only_incomplete_or_stale_stages(
    spark, run, tmp_path, monkeypatch
):
    def build(**kwargs):
        previous_markers = {
            path: path.read_text()
            for path in tmp_path.glob(f"model/*/{dump_to_model.RECEIPT}")
        }
        stop_words_df = create_df(spark, [("the",)], "term string")
        result_df = dump_to_model.build_model(
            spark, f"{tmp_path}/dump.xml", f"{tmp_path}/model", stop_words_df, **kwargs
        )
        marker_paths = tmp_path.glob(f"model/[!.]*/{dump_to_model.RECEIPT}")
        return collect_sorted_rows(result_df), {
            path.parent.name
            for path in marker_paths
            if path.read_text() != previous_markers.get(path)
        }

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(
            dump_to_model, "count_matrix", lambda docs_df, _: fail_on_read(docs_df)
        )
        build()
    result, rebuilt_stages = build()
    assert rebuilt_stages == {"dictionary", "matrix", "u", "sigma", "v"}
    assert_close([row[1] for row in result], np.linalg.svd(TERM_COUNTS).S)
    assert build() == (result, set())
    assert build(settings=SvdSettings(rank=2))[1] == {"u", "sigma", "v"}
    (tmp_path / "dump.xml").write_text(XML_DUMP + '<row Id="6" Text="ants" />')
    result, rebuilt_stages = build()
    assert "tokens" in rebuilt_stages and result[0][-2:] == (6, 5)


def test_merge_keeps_latest_text_when_batches_arrive_out_of_order(spark, tmp_path):
    newer_df = make_ingested_lines_df(
        spark,
        ['<row Id="1" Text="edited" />', '<row Id="2" Text="second" />'],
        "a.xml",
        day=2,
    )
    older_df = make_ingested_lines_df(
        spark, ['<row Id="1" Text="first" />'], "b.xml", day=1
    )
    store = DocumentStore(spark, str(tmp_path))
    for batch_id, lines_df in [
        ("newer", newer_df),
        ("older", older_df),
        ("older", older_df),
        ("older, renamed", older_df),
    ]:
        store.merge(lines_df, batch_id)
        assert collect_sorted_rows(store.documents().select("doc_id", "text")) == [
            (1, "edited"),
            (2, "second"),
        ]


def collect_corpus_state(store):
    return collect_sorted_rows(store.documents()), collect_sorted_rows(
        store.frequencies().withColumn("idf", F.round(exp("idf"), 9))
    )


EXPECTED_MERGED_STATE = (
    [(1, ["a"], "kept"), (2, [], "updated"), (3, ["a", "c"], "inserted")],
    [("a", 2, 1.5), ("c", 1, 3.0)],
)


def test_replayed_batch_is_not_double_counted(spark, tmp_path):
    lines_df = make_ingested_lines_df(spark, ["2,", "3,x", "3,a,c"])
    for _ in range(2):
        store = CountedCorpusStore(spark, str(tmp_path)).create(
            documents(spark, [["a"], ["a", "b"]])
        )
        store.merge(lines_df, "monday")
        assert collect_corpus_state(store) == EXPECTED_MERGED_STATE
    store.merge(lines_df, "monday, renamed")
    assert collect_corpus_state(store)[1] == EXPECTED_MERGED_STATE[1]


def test_merge_resumes_after_failure_between_table_writes(spark, tmp_path, monkeypatch):
    store = CountedCorpusStore(spark, str(tmp_path)).create(
        documents(spark, [["a"], ["a", "b"]])
    )
    lines_df = make_ingested_lines_df(spark, ["2,", "3,a,c"])
    original_append = VersionedTable.append

    def fail_on_documents_append(table, rows, *args, **kwargs):
        original_append(
            table,
            fail_on_read(rows) if "tokens" in rows.columns else rows,
            *args,
            **kwargs,
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(VersionedTable, "append", fail_on_documents_append)
        store.merge(lines_df, "monday")
    assert collect_corpus_state(store)[0] == [
        (1, ["a"], "kept"),
        (2, ["a", "b"], "kept"),
    ]
    with pytest.raises(RuntimeError, match="'monday' was interrupted"):
        store.merge(lines_df, "tuesday")
    store.merge(lines_df, "monday")
    assert collect_corpus_state(store) == EXPECTED_MERGED_STATE

import random
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, unhex

from termspace.llm import queries
from termspace.llm.quality import (
    CHUNK_BYTES,
    CHUNK_STRIDE,
    FILTER_BYTES,
    REPEAT_BYTES,
    QualityModel,
)
from termspace.llm.toxicity import ToxicityModel
from termspace.llm.training import TrainingExamples, sample_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    make_document_rows,
    documents,
    prose,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_close, collect_sorted_rows, create_df

# Made-up words that stand in for toxic terms.
INSULTS = ["grobnik", "snarfwit", "vexhulk"]


def insulting(seed, insult=None):
    words = prose(seed, 100).split()
    for position in random.Random(seed).sample(range(100), 3):
        words[position] = insult or INSULTS[position % 3]
    return " ".join(words)


def junk(seed):
    """Generate low-quality text by deliberately corrupting synthetic prose."""
    words = prose(seed).split()
    return [
        " ### ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 20)),
    ][seed % 3]


def make_examples(make_negative, make_positive, n_per_class=90):
    texts = [
        *map(make_negative, range(n_per_class)),
        *map(make_positive, range(n_per_class, 2 * n_per_class)),
    ]
    return TrainingExamples(to_binary_array(texts), np.repeat([0, 1], n_per_class))


@pytest.fixture(scope="module")
def quality():
    return QualityModel.fit(make_examples(junk, prose))


@pytest.fixture(scope="module")
def toxicity():
    return ToxicityModel.fit(make_examples(prose, insulting))


def splitmix(value):
    for shift, factor in [(30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)]:
        value = (value ^ value >> shift) * factor % 2**64
    return value


def reference_subword_buckets(text):
    """For each word in the text, yield the hash buckets of its character n-grams and of the whole word."""
    for word in re.findall(r"""[^\x20\x09-\x0D"'(),.:;?!\[\]{}<>|/]+""", text.lower()):
        codes = list(map(ord, f"<{word}>"))
        ngrams = [
            codes[start : start + size]
            for size in range(3, 7)
            for start in range(len(codes) - size + 1)
        ]
        hashes = [
            sum(code * 0x9E3779B97F4A7C15**i for i, code in enumerate(reversed(ngram)))
            for ngram in ngrams
        ]
        hashes.append(sum(splitmix(code + (i << 32)) for i, code in enumerate(codes)))
        yield [splitmix(value % 2**64) % 2**21 for value in hashes]


def plain_toxicity(model, text):
    embeddings = dict(zip(model.buckets.tolist(), model.embeddings))
    zeros = np.zeros(len(model.output))
    word_vectors = [
        sum(embeddings.get(bucket, zeros) for bucket in buckets)
        for buckets in reference_subword_buckets(text)
    ]
    exp_logits = np.exp(
        100 * sum(word_vectors, zeros) / (len(word_vectors) + 30) @ model.output
        + model.bias
    )
    return exp_logits[1] / exp_logits.sum()


def plain_quality(model, text):
    data, features = text.encode(), []
    last_start = max(len(data) - CHUNK_BYTES, 0)
    for chunk in (
        data[start : start + CHUNK_BYTES]
        for start in [*range(0, last_start, CHUNK_STRIDE), last_start]
    ):
        inputs = model.embeddings[[*chunk, *[256] * (CHUNK_BYTES - len(chunk))]].astype(
            float
        )
        for end in range(REPEAT_BYTES, len(chunk) + 1):
            if chunk[end - REPEAT_BYTES : end] in chunk[: end - 1]:
                inputs[end - 1] += model.repeat_embedding
        windows = [
            inputs[i : i + FILTER_BYTES].ravel()
            for i in range(CHUNK_BYTES - FILTER_BYTES + 1)
        ]
        pooled = np.max([window @ model.filters for window in windows], axis=0)
        features.append(np.maximum(pooled @ model.hidden + model.hidden_bias, 0))
    return 1 / (
        1 + np.exp(-(np.mean(features, axis=0) @ model.output + model.output_bias[0]))
    )


@pytest.mark.parametrize(
    "name, plain_score", [("quality", plain_quality), ("toxicity", plain_toxicity)]
)
def test_scores_match_reference_implementation(spark, request, name, plain_score):
    mixed_texts = [
        f"{prose(seed, 9 * seed)} {junk(seed)[: 40 * seed]} gr0bnik, (VEXHULK)"
        for seed in range(12)
    ]
    texts = [
        None,
        "",
        " \t",
        "é 語😀",
        *mixed_texts,
        *map(insulting, range(3)),
        *map(junk, range(3)),
    ]
    model = request.getfixturevalue(name)
    scores = [
        score
        for _, score in collect_sorted_rows(
            documents(spark, texts).select("doc_id", model.score(col("text")))
        )
    ]
    np.testing.assert_allclose(
        scores,
        [plain_score(model, text or "") for text in texts],
        rtol=1e-3,
        atol=1e-12,
    )


def test_every_training_subword_has_nonzero_embedding(toxicity):
    texts = make_examples(prose, insulting).texts.to_pylist()
    seen_buckets = {
        bucket
        for text in texts
        for buckets in reference_subword_buckets(text.decode())
        for bucket in buckets
    }
    assert set(toxicity.buckets.tolist()) == seen_buckets and len(seen_buckets) > 10_000
    assert toxicity.embeddings.any(axis=1).all()


def test_quality_model_separates_unseen_junk_from_prose(quality):
    assert (
        quality.probabilities(to_binary_array(map(prose, range(500, 560)))) > 0.5
    ).all()
    assert (
        quality.probabilities(to_binary_array(map(junk, range(500, 560)))) < 0.3
    ).mean() >= 0.95


def test_quality_model_detects_repetition_of_unseen_words(quality):
    # Made-up words, repeated intentionally.
    repetitive_texts = [
        f"{word} " * 60
        for word in [
            "Quizzically",
            "jugendfrei",
            "whipcrack.",
            "flyweight,",
            "überzwölf",
        ]
    ]
    assert (quality.probabilities(to_binary_array(repetitive_texts)) < 0.3).all()


def test_long_texts_are_scored_without_truncation(quality, toxicity):
    clean_prefix = prose(1, 2000)
    assert (
        quality.probabilities(
            to_binary_array([clean_prefix + " ".join(map(junk, range(300)))])
        )[0]
        < 0.3
    )
    assert (
        toxicity.probabilities(
            to_binary_array([clean_prefix + " " + " ".join(map(insulting, range(200)))])
        )[0]
        > 0.7
    )


def test_gradients_match_finite_differences(quality):
    model = QualityModel(*(weight.astype(float) / 2 for weight in quality))
    texts = to_binary_array(text[:CHUNK_BYTES] for text in (prose(1), junk(0), junk(2)))
    labels = np.array([0, 1, 1])
    byte_ids = np.array([list(text) for text in texts.to_pylist()]).T

    def compute_loss(weights):
        return -np.log(
            np.abs(1 - labels - QualityModel(*weights).probabilities(texts))
        ).mean()

    for param_index, gradient in enumerate(model.gradients(byte_ids, labels)):
        step = np.random.default_rng(param_index).normal(0, 1e-7, gradient.shape)
        perturbed_weights = [
            weight + step if i == param_index else weight
            for i, weight in enumerate(model)
        ]
        assert compute_loss(perturbed_weights) - compute_loss(model) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_toxicity_model_flags_unseen_misspellings_but_not_clean_text(toxicity):
    misspellings = ["gr0bnik grobnikk", "$narfwit snarfwitz", "VEXHULKS!"]
    assert (
        toxicity.probabilities(
            to_binary_array(insulting(999, insult) for insult in misspellings)
        )
        > 0.7
    ).all()
    assert (
        toxicity.probabilities(
            to_binary_array(prose(seed, seed % 90) for seed in range(500, 700))
        )
        < 0.3
    ).all()


def test_toxicity_score_ignores_punctuation_between_words(toxicity):
    texts = [
        insulting(999).replace(" ", separator)
        for separator in [" ", ",", "!! ", " | ", "/"]
    ]
    scores = toxicity.probabilities(to_binary_array(texts))
    assert scores[0] > 0.7
    assert_close(scores, [scores[0]] * len(texts))


def test_toxicity_model_learns_negative_class_features():
    model = ToxicityModel.fit(make_examples(insulting, prose))
    assert list(
        model.probabilities(to_binary_array([insulting(999), prose(999)])) > 0.7
    ) == [False, True]


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_score_depends_only_on_input_text(spark, cramped, request, name):
    model = request.getfixturevalue(name)
    texts = [*EDGE_CASE_TEXTS, *map(insulting, range(30)), *map(junk, range(30))] * 2
    scored_df = with_conflicting_columns(documents(spark, texts)).select(
        "doc_id", model.score(col("text"))
    )
    scores = [score for _, score in collect_sorted_rows(scored_df)]
    assert_close(
        scores,
        [model.probabilities(to_binary_array([text]))[0] for text in texts],
        1e-6,
    )
    assert all(0 <= score <= 1 for score in scores)
    invalid_utf8_df = spark.range(1).select(
        model.score(unhex(lit("61FF62")).cast("string"))
    )
    assert 0 <= invalid_utf8_df.first()[0] <= 1


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_empty_or_single_class_training_set_predicts_prior(kind):
    for n_positive, prior in [(0, 0.5), (3, 0.8)]:
        model = kind.fit(
            TrainingExamples(
                to_binary_array(["text"] * n_positive), np.ones(n_positive, int)
            )
        )
        assert_close(
            model.probabilities(to_binary_array(EDGE_CASE_TEXTS)),
            [prior] * len(EDGE_CASE_TEXTS),
            1e-6,
        )


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_empty_training_texts_give_equal_class_probabilities(kind):
    model = kind.fit(
        TrainingExamples(to_binary_array(["", ""]), np.array([0, 1])), n_steps=30
    )
    assert_close(model.probabilities(to_binary_array([""])), [0.5], 0.1)


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    texts = [prose(seed) for seed in range(100)] + [prose(0, 9000), None]
    label_rows = [(n, n % 2) for n in range(102)] * 2 + [
        (None, 1),
        (3, None),
        (4, 7),
        (999, 1),
    ]
    docs = documents(spark, texts)
    labels_df = create_df(spark, label_rows, "doc_id bigint, good int")
    sample, repartitioned_sample = (
        sample_examples(
            docs.repartition(n), labels_df, "good", max_rows=60, max_bytes=20_000
        )
        for n in (1, 5)
    )
    assert sample.texts == repartitioned_sample.texts
    assert 15_000 < sum(map(len, sample.texts.to_pylist())) <= 20_000
    label_by_text = {(text or "").encode(): n % 2 for n, text in enumerate(texts)}
    assert [
        label_by_text[text] for text in sample.texts.to_pylist()
    ] == sample.labels.tolist()
    assert len(sample_examples(docs, labels_df, "good", max_rows=10).texts) == 10


@pytest.mark.parametrize(
    "scores, n_folds, fold",
    [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 3, 1)],
    ids=["quality", "toxic"],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, tmp_path_factory, scores, n_folds, fold
):
    rows = make_document_rows(
        [insulting(n) if n % 4 == 0 else prose(n) for n in range(80)]
    )
    held_out = [zlib.crc32(str(n).encode()) % n_folds == fold for n in range(80)]

    def run_report(flip_held_out):
        labels = [
            (n, *[int((n % 4 == 0) != (flip_held_out and held_out[n]))] * 2)
            for n in range(80)
        ]
        return collect_sorted_rows(
            scores(
                spark,
                write_tables(
                    tmp_path_factory.mktemp("tables"), documents=rows, labels=labels
                ),
            )
        )

    baseline = run_report(flip_held_out=False)
    assert baseline == run_report(flip_held_out=True)
    assert [row[1] for row in baseline] == held_out


@pytest.mark.parametrize(
    "classifier, threshold",
    [(queries.QUALITY_CLASSIFIER, 0.3), (queries.TOXICITY_CLASSIFIER, 0.7)],
)
def test_score_at_threshold_predicts_positive_class(
    spark, tmp_path, classifier, threshold
):
    stub_model = SimpleNamespace(
        fit=lambda _: SimpleNamespace(score=lambda text: text.cast("double"))
    )
    input_dir = write_tables(
        tmp_path,
        documents=make_document_rows(map(str, [0, threshold - 1e-9, threshold, 1])),
    )
    assert [
        row[3]
        for row in collect_sorted_rows(
            classifier._replace(kind=stub_model).report(spark, input_dir)
        )
    ] == [0, 0, 1, 1]


@pytest.mark.parametrize(
    "classifier",
    [queries.QUALITY_CLASSIFIER, queries.TOXICITY_CLASSIFIER],
    ids=["quality", "toxic"],
)
def test_held_out_recall_per_class_on_sample_data(spark, data_dir, classifier):
    input_dir = str(data_dir / "sf0.1")
    labels_df = queries.read_table(spark, input_dir, "labels")
    predictions_df = (
        classifier.report(spark, input_dir).filter("held_out").join(labels_df, "doc_id")
    )
    recall_df = predictions_df.groupBy(classifier.label).agg(
        avg((col("predicted") == col(classifier.label)).cast("int"))
    )
    assert min(recall for _, recall in recall_df.collect()) >= 0.92

import random
import re
from collections import Counter

import pytest

from termspace.llm import queries, queries_sql
from termspace.llm.collocations import find_collocations
from termspace.llm.frequent_phrases import FrequentPhrases, find_frequent_phrases
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, create_df


def count_all_phrases(rows):
    """Count all n-grams of up to four words, keyed by (language, words)."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, 5):
                ngrams = zip(*(words[offset:] for offset in range(size)))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def brute_force_top_phrases(counts, min_count, top_k):
    frequent = {
        key: n for key, n in counts.items() if n >= min_count and len(key[1]) > 1
    }
    ranked = []
    for lang in sorted({lang for lang, _ in frequent}):
        lang_phrases = {
            f" {' '.join(words)} ": (words, n)
            for (phrase_lang, words), n in frequent.items()
            if phrase_lang == lang
        }
        total_words, scored = (
            sum(
                n
                for (phrase_lang, words), n in counts.items()
                if phrase_lang == lang and len(words) == 1
            ),
            [],
        )
        for phrase, (words, count) in lang_phrases.items():
            if not any(
                phrase in other != phrase and 100 * n >= 80 * count
                for other, (_, n) in lang_phrases.items()
            ):
                splits = [
                    (counts[lang, words[:k]], counts[lang, words[k:]])
                    for k in range(1, len(words))
                ]
                score, _, split_counts = min(
                    (2_000_000 * count // sum(split_counts), k, split_counts)
                    for k, split_counts in enumerate(splits)
                )
                scored.append((phrase[1:-1], count, *split_counts, total_words, score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return ranked


@pytest.fixture(scope="module")
def rows():
    def make_random_text(seed):
        words = [
            "of",
            "the",
            "of the",
            "New York",
            "new\tYORK city",
            "É",
            "é",
            "😀 ～",
            "a\xa0b",
            "\x00",
            prose(seed, 2),
        ]
        rng = random.Random(seed)
        return "".join(
            rng.choice(words) + rng.choice([*" " * 25, "  ", *".,;:!?\n\v\f\r"])
            for _ in range(seed)
        )

    mixed = [
        (["en", "en", None, "und", "", "de"][seed % 6], make_random_text(seed))
        for seed in range(200)
    ]
    repeated = [*[("fr", "one two three four five")] * 9, ("la", "ha " * 9000)]
    return [*mixed, *(("en", text) for text in EDGE_CASE_TEXTS), *repeated]


@pytest.mark.parametrize("n_shards", [1, 3, 20])
def test_frequent_phrases_are_exact_for_any_number_of_shards(
    spark, cramped, rows, n_shards
):
    docs = with_conflicting_columns(
        create_df(spark, rows, "lang string, text string").repartition(3)
    )
    actual = find_frequent_phrases(docs, min_count=9, n_shards=n_shards)
    counts = count_all_phrases(rows)
    assert collect_sorted_rows(actual.counts) == sorted(
        (lang, " ".join(words), n) for (lang, words), n in counts.items() if n >= 9
    )


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_match_brute_force(spark, rows, top):
    actual = find_collocations(
        find_frequent_phrases(
            create_df(spark, rows, "lang string, text string"), min_count=9
        ),
        top,
    )
    assert collect_sorted_rows(actual) == brute_force_top_phrases(
        count_all_phrases(rows), 9, top
    )


def test_scores_avoid_int64_overflow_and_ties_use_earliest_split(spark):
    base_count = 2**61 + 1
    counts = {
        "x": 2 * base_count,
        "y": 2**63 - 1,
        "z": 2 * base_count + 1,
        "x y": 2 * base_count - 1,
        "y z": 2 * base_count,
        "x y z": base_count,
    }
    counts_df = create_df(
        spark,
        [("en", *row) for row in counts.items()],
        "lang string, phrase string, n bigint",
    )
    actual = find_collocations(
        FrequentPhrases(
            counts_df, create_df(spark, [("en", 7)], "lang string, n bigint")
        )
    )
    assert collect_sorted_rows(actual.select("rank", "phrase", "l", "r", "score")) == [
        (1, "y z", 2**63 - 1, 2 * base_count + 1, 666_666),
        (2, "x y", 2 * base_count, 2**63 - 1, 666_666),
        (3, "x y z", 2 * base_count, 2 * base_count, 500_000),
    ]


def test_phrase_collocations_query_matches_sql(spark, folders):
    expected = run_sql(folders["sample"], queries_sql.PHRASE_COLLOCATIONS)
    assert len(expected) > 100
    assert_same_rows(queries.phrase_collocations(spark, folders["sample"]), expected)

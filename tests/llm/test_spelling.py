import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql.functions import explode, lit, sequence

from termspace.llm.spelling import (
    group_variants,
    extract_words,
    find_similar_word_pairs,
)
from tests.llm.corpus import (
    documents,
    is_one_edit_apart,
    brute_force_variants,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, create_df


def make_occurrences_df(spark, counts):
    counts_df = create_df(
        spark, list(counts.items()), "word string, n int"
    ).repartition(3)
    return with_conflicting_columns(
        counts_df.withColumn("n", explode(sequence(lit(1), "n")))
    )


def test_extract_words_matches_latin_letters_and_lowercases_only_ascii(spark):
    docs = documents(spark, [None, "", "Don't ÉTÉ×2 naïve_Āb 日本 x"])
    assert [row.word for row in extract_words(docs).collect()] == [
        "don",
        "t",
        "ÉtÉ×",
        "naïve",
        "b",
        "x",
    ]
    assert collect_sorted_rows(extract_words(docs, min_length=4)) == [
        (2, "naïve"),
        (2, "ÉtÉ×"),
    ]


@pytest.mark.parametrize("block_words", [1024, 3])
def test_each_similar_pair_is_found_once_for_any_block_size(
    spark, cramped, block_words
):
    words = [
        "".join(letters)
        for length in range(7)
        for letters in product("aé", repeat=length)
    ]
    words += [f"prefix{chr(0x4E00 + i)}😀" for i in range(140)] + [
        "prefix😀",
        "listen",
        "silent",
        "lisetn",
    ]
    vocabulary = create_df(
        spark, [(word, len(word)) for word in words], "word string, n bigint"
    )
    actual = find_similar_word_pairs(vocabulary, block_words).collect()
    expected = [
        sorted(pair) for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    ]
    assert sorted(sorted([row.word, row.other]) for row in actual) == sorted(expected)
    assert all(
        (row.n, row.other_n) == (len(row.word), len(row.other)) for row in actual
    )


def test_group_variants_matches_brute_force(spark):
    rng, long_word = random.Random(0), "x" * 70_000
    words = ("".join(rng.choices("abÀ", k=rng.randint(5, 7))) for _ in range(600))
    counts = Counter({word: 4 + rng.randrange(6) ** 3 for word in words})
    counts |= {"chained" + "s" * i: 5 ** (i + 1) for i in range(6)}
    counts |= {
        "tiedaa": 5,
        "tiedab": 25,
        "tiedaÀ": 25,
        "justaa": 5,
        "justab": 24,
        "lonely": 5,
        "rarely": 4,
    }
    counts |= {
        long_word: 30,
        long_word + "y": 5,
        f"y{long_word}y": 5,
        long_word[:-2] + "yy": 5,
    }
    actual = collect_sorted_rows(
        group_variants(
            make_occurrences_df(spark, {**counts, None: 9, "": 9}), block_words=40
        )
    )
    assert actual == brute_force_variants(counts)
    by_word = {row[0]: row[1:] for row in actual}
    assert by_word["chained"] == ("chaineds", "chainedsssss", 5, 1, 25)
    assert by_word["tiedaa"][0] == "tiedab" and by_word["justaa"] == (
        None,
        "justaa",
        5,
        1,
        None,
    )


def test_empty_input_returns_no_words(spark):
    assert group_variants(extract_words(documents(spark, []))).collect() == []

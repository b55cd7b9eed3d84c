"""The Porter stemmer (M. F. Porter, "An algorithm for suffix stripping", 1980) as a column expression.

A fixed chain of regex replacements stems the whole text at once, so no shuffle, Python worker or lookup table is
needed. The text is reversed first so that each suffix starts right after a space. Non-matching patterns then fail
on the first character, and the paper's stem conditions become lookaheads.
"""

from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
)

# Suffix-to-replacement rules for steps 2 to 4 of the paper.
STEP_2_RULES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
STEP_3_RULES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4_RULES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

# A y that starts a word or follows a vowel is a consonant. It is uppercased while the rules run, except at the end
# of a two-letter word, so that step 1c can detect that case and skip it.
_CONSONANT_Y = r"y(?<=[ aeiouy]y)(?<!\Gy)(?!(?<= .y) )"

# The paper's stem conditions, each matched against the reversed stem.
_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy ]"
_HAS_VOWEL = f"{_CONSONANT}*+{_VOWEL}"
_MEASURE_GT_0 = f"{_VOWEL}*+{_CONSONANT}++{_VOWEL}"
_MEASURE_GT_1 = f"{_VOWEL}*+{_CONSONANT}++{_VOWEL}++{_CONSONANT}++{_VOWEL}"
_ONE_SHORT_SYLLABLE = f"[^aeiouywxY ]{_VOWEL}{_CONSONANT}++ "
_STEM_ENDING_CONDITIONS = {"ion": "(?=[st])"}


def _build_suffix_pattern(
    rules: dict[str, str], condition: str, appending: str = ""
) -> str:
    """Build a regex for the letters stripped by the rules that append ``appending``. The longest suffix wins."""
    alternatives = []
    for suffix, replacement in rules.items():
        prefix = commonprefix([suffix, replacement])
        if replacement == prefix + appending:
            exclusions = "".join(
                f"(?!{other[::-1]})"
                for other in rules
                if other != suffix and other.endswith(suffix)
            )
            stem_pattern = _STEM_ENDING_CONDITIONS.get(suffix, "") + condition
            alternatives.append(
                f"{exclusions}{suffix.removeprefix(prefix)[::-1]}(?={prefix[::-1]}{stem_pattern})"
            )
    return "|".join(alternatives)


def _chain_patterns(*patterns: str) -> str:
    """Combine consecutive strip-only steps into one regex, each matching where the previous one ended."""
    return "".join(f"(?:{pattern})?+" for pattern in patterns) + "(?<! )"


_STEP_1A = "se(?=ss|i)|s(?!s)(?=[^ ]{2})"
_ED_OR_ING = f"(?:de(?!e)|gni)(?={_HAS_VOWEL})"
_STEP_1B_APPENDING_E = f"{_ED_OR_ING}(?=ta|lb|zi|{_ONE_SHORT_SYLLABLE})"
_STEP_1B = rf"{_ED_OR_ING}(?:([^aeiouylsz ])(?=\1))?|d(?=ee{_MEASURE_GT_0})"
_STEP_1C = f"(?:Y|y(?!{_VOWEL}))(?={_HAS_VOWEL})"
_LAST_STEPS = [
    _build_suffix_pattern(STEP_2_RULES, _MEASURE_GT_0),
    _build_suffix_pattern(STEP_3_RULES, _MEASURE_GT_0),
    _build_suffix_pattern(STEP_4_RULES, _MEASURE_GT_1),
    f"e(?={_MEASURE_GT_0})(?!{_ONE_SHORT_SYLLABLE})",
    f"l(?=l)(?={_MEASURE_GT_1})",
]

# One (pattern to strip, letters to append) pair per pass over the text.
_PASSES = [
    (f"(?:{_STEP_1A})?+{_STEP_1B_APPENDING_E}", "e"),
    (_chain_patterns(_STEP_1A, _STEP_1B), ""),
    (_STEP_1C, "i"),
    (_build_suffix_pattern(STEP_2_RULES, _MEASURE_GT_0, appending="le"), "le"),
    (_build_suffix_pattern(STEP_2_RULES, _MEASURE_GT_0, appending="e"), "e"),
    (_chain_patterns(*_LAST_STEPS), ""),
]


def stem_words(words: Column) -> Column:
    """Stem each word of a lowercase, space-separated string and return the stems as an array.

    Characters outside a-z count as consonants, and words of one or two characters are left unchanged.
    """
    text = reverse(regexp_replace(concat(lit(" "), words, lit(" ")), _CONSONANT_Y, "Y"))
    for pattern, replacement in _PASSES:
        text = regexp_replace(text, f" (?:{pattern})", f" {replacement[::-1]}")
    return array_remove(split(replace(reverse(text), lit("Y"), lit("y")), " "), "")

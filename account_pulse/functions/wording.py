"""Text normalisation with negation marking, and negation-aware phrase matching."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

# Negation cues, and the conjunctions that end their scope, in English, German, Spanish and French.
NEGATIONS = "no not never without nothing nobody neither nor hardly kein keine keinen nicht nie nunca sin ne pas jamais"
CONJUNCTIONS = "but and because although though unless until since while otherwise aber und weil pero porque mais et"

# Scripts that are written without spaces: kana and Han characters.
_CJK_CHAR_PATTERN = "[぀-ヿ一-鿿]"
_AUXILIARIES = "do|does|did|is|are|was|were|has|have|had|could|would|should"


def _build_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


_REWRITES = (
    (r"\bwon['’]?t\b", "will not"),
    (r"\bcan(?:no|['’])?t\b", "can not"),
    (rf"n(?:['’]|(?=t)(?<=\b(?:{_AUXILIARIES})n))t\b", " not"),
    (r"[^\p{L}\p{N}'’\s-]+", " . "),
    (_CJK_CHAR_PATTERN, " $0 "),
    (r"['’\s-]{2,}|['’-]|[^\S ]", " "),
    (
        rf"( {_build_alternation(NEGATIONS)}|\G(?!^)) (?!\. |{_build_alternation(CONJUNCTIONS)} )([^ ]+)",
        "$1 ~$2",
    ),
)


def mark_negated_words(text: Column) -> Column:
    """Normalise text to lower-case words delimited by single spaces, prefixing negated words with ``~``.

    Contractions are expanded and punctuation becomes the token ``.``. Negation scope extends to the end
    of the clause, so "We don't want to leave, but..." becomes `` we do not ~want ~to ~leave . but . ``.
    """
    words = concat(lit(" "), lower(coalesce(text, lit(""))), lit(" "))
    for pattern, replacement in _REWRITES:
        words = regexp_replace(words, pattern, replacement)
    return words


def find_phrases(marked_text: Column, phrases: str) -> Column:
    """Return the distinct matches of the comma-separated phrases in the output of :func:`mark_negated_words`.

    Phrases match whole words. ``a|b`` matches either word, a trailing ``*`` matches any suffix, and ``...`` skips
    up to four words in the clause. ``word`` matches only non-negated occurrences, and ``~word`` only negated ones.
    """

    def term_to_regex(term: str) -> str:
        if term == "...":
            return "(?: [^ .]+){0,4}?"
        segmented_words = (
            re.sub(f"(?<={_CJK_CHAR_PATTERN})(?=.)", " ", word)
            for word in term.removeprefix("~").split("|")
        )
        alternatives = (
            re.escape(word).replace(r"\*", "[^ ]*") for word in segmented_words
        )
        return f" {'~' * term.startswith('~')}(?:{'|'.join(alternatives)})"

    # Every pattern starts with a space. Factoring it out lets the regex engine skip from word to word.
    patterns = [
        "".join(map(term_to_regex, phrase.split()))[1:]
        for phrase in phrases.split(",")
        if phrase.strip()
    ]
    return array_distinct(
        regexp_extract_all(marked_text, lit(f" ({'|'.join(patterns) or '(?!)'})(?= )"))
    )

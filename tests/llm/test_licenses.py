"""Tests that verbatim, reworded and embedded licenses are detected and that pruning drops no matches."""

from itertools import combinations
from random import Random

import pytest

from account_pulse.llm.license_templates import (
    APACHE_HEADER,
    BSD_2_CLAUSE,
    BSD_3_CLAUSE,
    MIT,
    TEMPLATES,
    LicenseTemplate,
)
from account_pulse.llm.licenses import match_licenses
from tests.helpers import get_executed_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    WORDS,
    evaluate_column,
    make_documents_df,
    prose,
)


def test_each_template_matches_only_itself(spark):
    actual = evaluate_column(
        spark, match_licenses(), [template.text for template in TEMPLATES]
    )
    assert [[match[:2] for match in matches] for matches in actual] == [
        [(name, 1)] for name, _ in TEMPLATES
    ]


def test_detects_licenses_embedded_in_other_text(spark):
    random = Random(1)
    page, commented_header = prose(random, 100_000), "\n".join(
        f"# {line}" for line in APACHE_HEADER.splitlines()
    )
    # The copyright holder is fictional.
    expected = {
        f"Copyright 2020 Nobody Inc.\n\n{MIT.upper().replace('THE AUTHORS', 'NOBODY INC.')}": [
            "MIT"
        ],
        f"{page}\n\n{BSD_3_CLAUSE}\n\n{prose(random, 500)}": ["BSD-3-Clause"],
        f"{prose(random, 500)}\r\n\r\n{BSD_2_CLAUSE}": ["BSD-2-Clause"],
        f"{commented_header}\n\n{prose(random, 500)}": ["Apache-2.0"],
        f"{page} Good. Released under the MIT Licence. {prose(random, 50)}": ["MIT"],
        "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.\n"
        * 3: ["CC-BY-NC-4.0", "MIT"],
        "Drivers must be licensed under the road traffic act, and all seats are reserved.": [],
        page: [],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    assert (
        evaluate_column(spark, match_licenses()["license"], [*expected] * 2)
        == [*expected.values()] * 2
    )


@pytest.mark.parametrize(
    "layout", ["paragraph per line", "wrapped", "one line", "word per paragraph"]
)
def test_detects_full_licenses_in_long_page_regardless_of_layout(spark, layout):
    def apply_layout(text):
        paragraphs = [" ".join(paragraph.split()) for paragraph in text.split("\n\n")]
        return {
            "paragraph per line": "\n".join(paragraphs),
            "wrapped": text.replace("\n\n", "\n"),
            "one line": f"Read on. {' '.join(paragraphs)} That is all.",
            "word per paragraph": "\n\n".join(text.split()),
        }[layout]

    random, templates = Random(2), TEMPLATES[:13]
    page = "\n".join(prose(random, 20) for _ in range(100))
    actual = evaluate_column(
        spark,
        match_licenses(),
        [f"{page}\n{apply_layout(text)}\n{page}" for _, text in templates],
    )
    assert [
        [(*match[:2], match.passage.split()) for match in matches] for matches in actual
    ] == [[(name, 1, text.split())] for name, text in templates]


def test_finds_highest_scoring_line_span(spark):
    random, vocabulary = Random(3), WORDS[:6]
    template_words = random.choices(vocabulary, k=12)
    pages = [
        [random.choices(vocabulary, k=random.randint(0, 4)) for _ in range(25)]
        for _ in range(100)
    ]
    pages.append([template_words[:6], *[template_words[5:6]] * 100, template_words[6:]])

    def compute_expected_dice(lines):
        spans = (
            sum(lines[start:end], [])
            for start, end in combinations(range(len(lines) + 1), 2)
        )
        template_bigrams = set(zip(template_words, template_words[1:]))
        span_bigrams = (set(zip(span, span[1:])) for span in spans)
        dice = max(
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
            for bigrams in span_bigrams
        )
        return [dice] if dice >= 0.6 else []

    matches = match_licenses(
        "text", [LicenseTemplate("A", " ".join(template_words))], 60
    )
    actual = evaluate_column(
        spark, matches["dice"], ["\n".join(map(" ".join, lines)) for lines in pages]
    )
    assert (
        actual == [compute_expected_dice(lines) for lines in pages]
        and [] in actual
        and actual[-1]
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_size_and_anchor_pruning_drops_no_matches(spark, percent):
    random, vocabulary = Random(percent), WORDS[:25]
    template_word_lists = [
        random.choices(vocabulary, k=random.randint(2, 40)) for _ in range(30)
    ]
    texts = [
        [word for word in words if random.random() < 0.93]
        + random.choices(vocabulary, k=random.randint(0, 8))
        for words in template_word_lists * 10
    ]

    def compute_expected_dice(words):
        bigrams = set(zip(words, words[1:]))
        template_bigrams = [
            set(zip(template, template[1:])) for template in template_word_lists
        ]
        dice = max(
            2 * len(bigrams & candidate) / (len(bigrams) + len(candidate))
            for candidate in template_bigrams
        )
        return [dice] if dice >= percent / 100 else []

    templates = [
        LicenseTemplate(str(i), " ".join(words))
        for i, words in enumerate(template_word_lists)
    ]
    actual = evaluate_column(
        spark, match_licenses("text", templates, percent)["dice"], map(" ".join, texts)
    )
    assert (
        actual == [compute_expected_dice(words) for words in texts]
        and [] in actual
        and any(actual)
    )


def test_handles_ties_empty_templates_and_empty_input(spark):
    templates = [
        LicenseTemplate("B", "same three words"),
        LicenseTemplate("A", "Same, three words!"),
        LicenseTemplate("C", ""),
    ]
    assert evaluate_column(
        spark,
        match_licenses("text", templates)["license"],
        ["same three words", "three"],
    ) == [["A"], []]
    assert evaluate_column(spark, match_licenses("text", []), [MIT]) == [[]]
    assert make_documents_df(spark, []).select(match_licenses()).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    plan = get_executed_plan(
        spark.read.parquet(f"{small_dir}/documents.parquet").select(match_licenses())
    )
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )

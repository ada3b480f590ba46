"""Tests for license scanning on injected notices, checked against brute-force Dice coefficients."""

import random
import re
from itertools import combinations, pairwise

import pytest

from stockwarden.llm import queries
from stockwarden.llm.license_scan import scan_licenses
from stockwarden.llm.license_templates import LicenseTemplate, builtin_templates
from tests.helpers import values
from tests.llm import corpora

FULL_LICENSE_TEXTS = {
    template.license_id: template.text
    for template in builtin_templates()
    if "\n" in template.text
}


def dice(left_text: str, right_text: str) -> float:
    left, right = (
        set(pairwise(re.findall("[a-z0-9]+", text.lower())))
        for text in (left_text, right_text)
    )
    return 2 * len(left & right) / (len(left) + len(right))


def get_license_matches(spark, texts: list[str], **options) -> list[list]:
    scanned_df = scan_licenses(
        corpora.create_documents_df(spark, list(enumerate(texts))), **options
    )
    return [row.matches for row in scanned_df.orderBy("doc_id").collect()]


def test_uniquely_identifies_each_template_in_surrounding_text(spark):
    templates = builtin_templates()
    texts = [
        f"{corpora.generate_text(1)} {template.text} {corpora.generate_text(2)}"
        for template in templates
    ]
    actual = [
        [(match.license_id, match.dice) for match in matches]
        for matches in get_license_matches(spark, texts)
    ]
    assert actual == [[(template.license_id, 1.0)] for template in templates]


def test_edited_license_in_comment_matches_brute_force_dice(spark):
    # The company name is fictional.
    edited = FULL_LICENSE_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Example Widgets Ltd"
    )
    commented = "/*\n * " + edited.upper().replace("\n", "\n * ") + "/"
    ((match,),) = get_license_matches(spark, [commented])
    expected = max(
        (dice(edited, template.text), template.license_id)
        for template in builtin_templates()
    )
    assert (pytest.approx(match.dice), match.license_id) == expected
    assert match.license_id == "BSD-3-Clause" and match.dice < 1


def test_separates_adjacent_notices_and_ignores_unknown_licenses(spark):
    texts = [
        "Intro. All rights reserved.\nLicenced under the MIT Licence.\nAll rights reserved.",
        "This work is licensed under the Frobnicator License.",
        "The software is provided to all of the rights holders.",
    ]
    adjacent_matches, unknown_matches, prose_matches = get_license_matches(spark, texts)
    assert [
        (match.license_id, match.first_word, match.last_word)
        for match in adjacent_matches
    ] == [
        ("MIT", 4, 8),
        ("LicenseRef-All-Rights-Reserved", 1, 3),
    ]
    assert unknown_matches == prose_matches == []


def test_detects_notice_next_to_words_from_other_templates(spark):
    expected_by_text = {
        "This software is licensed under the MIT License.": ["MIT"],
        "This software is distributed under the MIT License.": ["MIT"],
        "The software is licensed under the ISC License": ["ISC"],
        "This program is licensed under the GPLv3.": ["GPL-3.0"],
    }
    actual = [
        [match.license_id for match in matches]
        for matches in get_license_matches(spark, list(expected_by_text))
    ]
    assert actual == list(expected_by_text.values())


@pytest.mark.parametrize("required", ["", "c d e", "e x"])
def test_selects_highest_scoring_span(spark, required):
    template_text = "a b c d e a b f g"
    rng = random.Random(3)
    fragments = [
        template_text,
        "a b c d e",
        "a b f g",
        "c d e",
        "b c",
        "f g",
        "x",
        "y z",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(300)]

    def score_span(words: list[str]) -> float:
        bigrams = set(pairwise(words))
        coefficient = dice(" ".join(words), template_text)
        is_match = coefficient >= 0.8 and bigrams >= set(pairwise(required.split()))
        return (
            is_match * len(bigrams & set(pairwise(template_text.split()))) * coefficient
        )

    actual = get_license_matches(
        spark, texts, templates=[LicenseTemplate("Own", template_text, required)]
    )
    assert any(actual)
    for words, matches in zip(map(str.split, texts), actual, strict=True):
        best_score = max(
            score_span(words[start:end])
            for start, end in combinations(range(len(words) + 1), 2)
        )
        spans = [words[match.first_word : match.last_word + 1] for match in matches]
        assert list(map(score_span, spans)) == ([best_score] if best_score else [])
        assert [match.dice for match in matches] == [
            dice(" ".join(span), template_text) for span in spans
        ]


def test_size_filter_has_no_false_negatives(spark):
    words = [f"w{i}" for i in range(31)]
    texts = [" ".join(words[:length]) for length in range(32)]
    actual = get_license_matches(
        spark,
        texts,
        templates=[LicenseTemplate("Own", " ".join(words)), LicenseTemplate("No", "")],
    )
    assert list(map(bool, actual)) == [
        dice(text, " ".join(words)) >= 0.8 for text in texts
    ]


def test_query_detects_sample_notices_without_shuffle(spark, sample_feeds):
    texts = corpora.read_column_by_doc_id(sample_feeds)
    expected_ids = [
        doc_id
        for doc_id, text in texts.items()
        if re.search("(?i)licens|rights reserved", text)
    ]
    result_df = queries.license_scan(spark, sample_feeds)
    assert (
        values(result_df.filter("license_id IS NOT NULL"), "doc_id")
        == sorted(expected_ids)
        != []
    )
    assert not re.search("Exchange|Python|Arrow", corpora.get_executed_plan(result_df))


def test_edge_cases_have_no_matches_and_repeated_notice_matches_once(spark):
    rows = [
        *corpora.edge_case_documents(),
        (9, "Released under the MIT License.\n" * 2000),
    ]
    scanned_df = scan_licenses(corpora.create_documents_df(spark, rows))
    assert values(scanned_df, "size(matches)") == [0] * (len(rows) - 1) + [1]


def test_empty_input_or_template_list_returns_no_matches(spark):
    assert get_license_matches(spark, []) == []
    assert get_license_matches(spark, ["All rights reserved."], templates=[]) == [[]]

import itertools
import random
import re
import textwrap
from collections import Counter

import pytest

from tests.compare import rows_of, fetch_sql_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose
from touchline.llm import queries
from touchline.llm.license_templates import TEMPLATES, LicenseTemplate
from touchline.llm.licenses import license_inventory, scan_licenses


def scan(spark, texts, **options):
    corpus = create_documents_df(spark, [(None, text) for text in texts])
    result = scan_licenses(corpus, output="score", **options)
    assert result.columns == corpus.columns
    return [row.score for row in result.collect()]


def brute_force_license_matches(text, templates, threshold):
    sentences = [
        words
        for part in re.split(r"\n|[.!?]\s", text)
        if (words := re.findall(r"\w+", part))
    ]
    words, boundaries = sum(sentences, []), [
        0,
        *itertools.accumulate(map(len, sentences)),
    ]
    candidates = []
    for (start, end), (template_index, template) in itertools.product(
        itertools.combinations(boundaries, 2), enumerate(templates)
    ):
        span_bigrams = Counter(itertools.pairwise(words[start:end]))
        template_bigrams = Counter(itertools.pairwise(template.text.split()))
        overlap = (span_bigrams & template_bigrams).total()
        candidates.append(
            (
                -2 * overlap / (span_bigrams.total() + template_bigrams.total()),
                -overlap,
                end - start,
                start,
                template_index,
            )
        )
    matches, matched_positions = [], set()
    for negated_dice, _, length, start, template_index in sorted(candidates):
        if -negated_dice >= threshold and matched_positions.isdisjoint(
            range(start, start + length)
        ):
            matched_positions.update(range(start, start + length))
            matches.append((templates[template_index].license, -negated_dice))
    return matches


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_bound_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(0)
    template_texts = [
        " ".join(rng.choices("abcd", k=size)) for size in (2, 4, 4, 9, 25)
    ]
    templates = [
        LicenseTemplate(f"T{i}", "test", text) for i, text in enumerate(template_texts)
    ]
    separators = [" ", " ", ", ", ". ", "\n"]
    texts = [
        "".join(word + rng.choice(separators) for word in rng.choices("abcde", k=size))
        for size in range(60)
    ]
    expected = [
        brute_force_license_matches(text, templates, threshold) for text in texts
    ]
    actual = scan(spark, texts, templates=templates, threshold=threshold)
    assert [
        [(match.license, match.dice) for match in matches] for matches in actual
    ] == expected
    assert sum(map(len, expected)) > 20


def test_detects_rewrapped_license_at_end_of_long_text(spark):
    license_text = max(
        (template.text for template in TEMPLATES if template.license == "BSD-3-Clause"),
        key=len,
    )
    header = textwrap.indent(
        textwrap.fill(
            license_text.replace("the copyright holder nor", "Ünö Ltd nor").upper(), 50
        ),
        " * ",
    )
    text = f"{prose(random.Random(0), 2000)} Ünö 端末. All rights reserved.\n{header}"
    first, second = scan(spark, [text, text])
    assert first == second and [match.license for match in first] == [
        "LicenseRef-All-Rights-Reserved",
        "BSD-3-Clause",
    ]
    assert (
        text[first[0].start : first[0].end] == "All rights reserved"
        and 0.95 < first[1].dice < 1
    )


def test_distinguishes_similar_licenses_and_handles_spelling_variants(spark):
    notices = {
        "Licenced under the MIT licence.": ["MIT"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "Released under the GNU Lesser General Public License, version 3.": [
            "LGPL-3.0"
        ],
        "The MIT License was discussed under the old oak.": [],
    }
    assert [
        [match.license for match in matches] for matches in scan(spark, notices)
    ] == list(notices.values())


def test_edge_case_texts_and_empty_input_return_no_matches(spark):
    assert scan(spark, EDGE_CASE_TEXTS) == [[]] * len(EDGE_CASE_TEXTS)
    assert scan(spark, []) == []


def test_inventory_counts_each_document_once_per_license(spark):
    corpus = create_documents_df(
        spark, [(1, "Released under the MIT License.\n" * 2, "en"), (2, None, "en")]
    )
    assert rows_of(license_inventory(scan_licenses(corpus), "lang")) == [
        ("en", None, None, 1),
        ("en", "MIT", "permissive", 1),
    ]


def test_query_flags_exactly_the_documents_with_license_notices(spark, small_tables):
    notice_pattern = r"(?m)^(All rights reserved|(Released|Licensed|This work is licensed) under .*)\.$"
    expected = fetch_sql_rows(
        f"SELECT doc_id FROM documents WHERE regexp_matches(text, '{notice_pattern}')",
        small_tables,
    )
    assert (
        rows_of(
            queries.document_licenses(spark, small_tables)
            .filter("n_matches > 0")
            .select("doc_id")
        )
        == expected
    )

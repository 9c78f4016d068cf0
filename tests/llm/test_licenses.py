"""Test license scanning: notice detection, the winnowing guarantee, and banded versus full alignment."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hemifit.llm import licenses
from hemifit.llm.license_templates import TEMPLATES
from hemifit.llm.licenses import align, scan_licenses, winnow
from tests.llm.brute_force import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)

LICENSE_TEXTS = [
    (name, template.replace("{", "").replace("}", "").strip())
    for name, template in TEMPLATES
]


def find_license_matches(spark, texts, **options):
    documents = spark.createDataFrame(
        [(n, text, None) for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    ).coalesce(1)
    return [row.licenses for row in scan_licenses(documents, **options).collect()]


def test_matches_every_template_with_exact_span(spark):
    texts = [
        f"{generate_text(n, n)} 😀\n{license_text}\n{generate_text(-n, n)}"
        for n, (_, license_text) in enumerate(LICENSE_TEXTS)
    ]
    for text, (name, license_text), (match,) in zip(
        texts, LICENSE_TEXTS, find_license_matches(spark, texts), strict=True
    ):
        assert (match.license, match.coverage) == (name, 1.0)
        assert text[match.start : match.stop] == license_text.rstrip("./")


def test_matches_edited_and_repeated_notices_without_false_positives(spark):
    mit_text = LICENSE_TEXTS[1][1]
    texts = [
        apply_random_edits(mit_text, 0, 6).replace(
            "subject to", "subject always and everywhere to"
        ),
        mit_text.upper().replace("\n", "\n * ").replace('"', "“"),
        "All rights reserved. " * 5 + "Licensed under the MIT license",
        "Released under the Zlib License. Some rights reserved.",
        mit_text[: len(mit_text) // 2],
        "all rights",
        "reserved",
    ]
    (edited,), (commented,), repeated, *others = find_license_matches(
        spark, texts + [text for _, text, _ in make_edge_case_documents()]
    )
    assert edited.license == "MIT" and 0.9 < edited.coverage < 0.95
    assert commented.coverage == 1.0
    assert [match.start for match in repeated] == [0, 21, 42, 63, 84, 114]
    assert (repeated[-1].license, repeated[-1].coverage) == ("MIT", 0.8)
    assert not any(others)


def test_full_licenses_match_to_end_and_trailing_edits_reduce_coverage(spark):
    endings = {
        "BSD-2-Clause": "POSSIBILITY OF SUCH DAMAGE",
        "BSD-3-Clause": "POSSIBILITY OF SUCH DAMAGE",
        "ISC": "PERFORMANCE OF THIS SOFTWARE",
        "Unlicense": "unlicense.org",
        "GPL-3.0": "why-not-lgpl.html",
        "LGPL-2.1": "all there is to it",
        "MPL-2.0": "defined by the Mozilla Public License, v. 2.0",
    }
    texts = [
        max(
            (text for license_name, text in LICENSE_TEXTS if license_name == name),
            key=len,
        ).split()
        for name in endings
    ]
    # Synthetic test data: corrupt five words near the end of each license.
    corrupted_texts = [[*words[:-15], *["lorem"] * 5, *words[-10:]] for words in texts]
    matches, corrupted_matches = (
        find_license_matches(spark, map(" ".join, group))
        for group in (texts, corrupted_texts)
    )
    for (name, ending), words, (match,), (corrupted_match,) in zip(
        endings.items(), texts, matches, corrupted_matches, strict=True
    ):
        assert match.license == corrupted_match.license == name
        assert " ".join(words)[: match.stop].endswith(ending)
        assert corrupted_match.coverage < match.coverage == 1.0


def test_custom_templates(spark):
    templates = [("House", "Only for use within {Example} Works")]
    ((match,),) = find_license_matches(
        spark, ["x only for use within example works"], templates=templates
    )
    assert match == ("House", 1.0, 6, 2, 35)
    with pytest.raises(ValueError, match="fewer than"):
        find_license_matches(spark, [""], templates=[("Short", "mine")])


@given(
    st.binary(min_size=licenses.KGRAM_SIZE + licenses.WINNOW_WINDOW_SIZE - 1),
    st.binary(),
    st.binary(),
)
def test_winnowing_preserves_substring_fingerprints(passage, prefix, suffix):
    passage_hashes, document_hashes = (
        set(winnow(np.frombuffer(text, np.uint8))[0])
        for text in (passage, prefix + passage + suffix)
    )
    assert passage_hashes and passage_hashes <= document_hashes


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=12)
)
def test_wide_band_score_matches_full_alignment(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for row, column in np.ndindex(len(template), len(words)):
        diagonal = scores[row, column] + (2 if template[row] == words[column] else -1)
        scores[row + 1, column + 1] = max(
            0, diagonal, scores[row, column + 1] - 1, scores[row + 1, column] - 1
        )
    assert align(template, [False] * len(template), words, 0, 12).score == scores.max()

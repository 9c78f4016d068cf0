"""Test quality rules and boilerplate removal against hand-computed and brute-force results."""

import random
from collections import Counter

from hemifit.llm.boilerplate import remove_boilerplate
from hemifit.llm.quality import SIGNALS, QualityRules, apply_rules
from tests.llm.brute_force import (
    DOCUMENTS_SCHEMA,
    assert_rows,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import get_executed_plan


def expected_quality_signals(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_quality_signals_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a", "b", "A", "#", "<é>", "😀", " ", " ", " ", "\n", "\r\n", "\t"]
    rows = [
        (n, "".join(rng.choices(parts, k=4 * n)), "a") for n in range(120)
    ] + make_edge_case_documents()
    rows += [
        (
            2000 + n,
            f"{generate_text(0, 13)} {generate_text(1, n)} {generate_text(0, 13)}",
            "a",
        )
        for n in (23, 24, 25, 26)
    ]
    result_df = apply_rules(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    expected = [
        (doc_id, *expected_quality_signals(text or "")) for doc_id, text, _ in rows
    ]
    assert_rows(result_df, f"doc_id {' '.join(SIGNALS)} base_failed", expected)
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_removes_frequent_lines_and_rejects_depleted_documents(spark, any_size):
    notice = "Posted in %d, all comments are read by our staff"
    passage = generate_text("passage", 200)
    rows = [
        (1, f"{notice % 2019}\n{generate_text(1, 60)}\nThanks\n***", "a"),
        (
            2,
            f"{generate_text(2, 60)}\n {notice.upper().replace('%D', '2020')}!\nThanks\n***",
            "a",
        ),
        (
            3,
            f"{notice % 2021}\n{generate_text(3, 60)}\n{notice % 2021}\nThanks\n***",
            "a",
        ),
        (4, f"{notice % 2021}\n{generate_text(4, 60)}", "b"),
        *[(5, f"{notice % 2021}\n{generate_text(5, 60)}\n{notice % 2021}", "b")] * 3,
        (6, f"{passage}\n{generate_text(6, 20)}", None),
        (7, f"{passage}\n{generate_text(7, 200)}", None),
        (8, passage, None),
    ]
    result_df = apply_rules(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        QualityRules(max_docs_long_line=2, max_docs_short_line=3),
    )
    expected = [
        *[
            (n, 1 + (n == 3), f"{generate_text(n, 60)}\nThanks\n***", False, True)
            for n in (1, 2, 3)
        ],
        *[
            (doc_id, 0, text, False, True)
            for doc_id, text, source in rows
            if source == "b"
        ],
        (6, 1, generate_text(6, 20), True, False),
        (7, 1, generate_text(7, 200), False, True),
        (8, 1, "", True, False),
    ]
    assert_rows(result_df, "doc_id n_removed_lines clean_text depleted kept", expected)


def test_removes_short_lines_by_page_ratio_on_small_hosts(spark, any_size):
    def make_host_rows(host, n_pages, n_with_menu):
        return [
            (n, "Home | Contact" if n < n_with_menu else None, host)
            for n in range(n_pages)
        ]

    rows = [
        *make_host_rows("all", 6, 6),
        *make_host_rows("over", 299, 6),
        *make_host_rows("at", 300, 6),
        *make_host_rows("few", 5, 5) * 2,
        *make_host_rows(None, 9, 6),
    ]
    result_df = apply_rules(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    expected = [
        (n, host, int(bool(text) and host in ("all", "over", None)))
        for n, text, host in rows
    ]
    assert_rows(result_df, "doc_id source n_removed_lines", expected)


def test_boilerplate_threshold_scales_with_host_size(spark, any_size):
    def make_host_rows(host, n_pages, n_with_menu):
        return [
            (n, f" Menu\t\n\n{host} {n}\nMenu" if n < n_with_menu else None, host)
            for n in range(n_pages)
        ]

    rows = [
        *make_host_rows("over", 5, 3),
        *make_host_rows("at", 6, 3),
        *make_host_rows("tiny", 2, 2) * 3,
        *make_host_rows(None, 3, 3),
    ]
    cleaned_df = remove_boilerplate(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), max_ratio=0.5, min_pages=3
    )
    expected = [
        (
            (n, 4, 2, 10, f"\n{host} {n}")
            if text and host in ("over", None)
            else (n, 4 if text else 1, 0, 0, text or "")
        )
        for n, text, host in rows
    ]
    assert_rows(
        cleaned_df,
        "doc_id n_lines n_removed_lines n_removed_chars clean_text",
        expected,
    )
    assert "Python" not in get_executed_plan(
        cleaned_df
    ) and "Arrow" not in get_executed_plan(cleaned_df)

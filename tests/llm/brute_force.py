"""Brute-force reference implementations of the corpus operators, and small synthetic test corpora."""

import random
import re
from collections import Counter
from itertools import combinations

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words):
    """Generate deterministic random words, so that texts from different seeds share no passages in practice."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéñ語", k=rng.randint(2, 11)))
        for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_text(f"{seed}/{position}", 1)
    return " ".join(words)


def make_edge_case_documents():
    """Return documents with null, empty and unusual text, duplicate rows and ids, null ids, and min/max bigint ids."""
    shared_text = generate_text("shared", 70)
    return [
        (-(2**63), generate_text("lowest", 20) + " " + shared_text, "a"),
        (2**63 - 1, shared_text + "\n" + generate_text("highest", 20), None),
        (1001, None, "a"),
        (1002, "", None),
        (1003, " \t\n\x0b\x0c\r ", "b"),
        (1004, "one", "b"),
        (1005, "no break space \x00 nul \x1c 😀 ok", "b"),
        (1006, generate_text("twice", 60), "a"),
        (1006, generate_text("twice", 60), "a"),
        (1007, generate_text("same id", 60), "a"),
        (
            1007,
            "first\t"
            + generate_text("same id", 60)
            + "\r\n"
            + generate_text("twice", 30),
            "a",
        ),
        (None, shared_text, "a"),
        (None, generate_text("no id", 60), "b"),
        (1008, generate_text("no id", 60), "b"),
        (None, None, None),
        (1009, "ab " * 300, "c"),
        (1010, "start " + "ab " * 200 + "end", "c"),
        (1011, "x" * 5000, "c"),
        (1012, "x" * 4999 + "y", "c"),
    ]


def make_documents_with_repeats():
    """Return documents with duplicate passages of varying length and context (one in most rows), plus edge cases."""
    rng = random.Random(0)
    passages = [
        generate_text(f"passage {n}", n) for n in (4, 6, 7, 8, 12, 13, 14, 26, 55, 120)
    ]
    rows = []
    for doc_id in rng.sample(range(1000), 90):
        parts = [
            generate_text(doc_id, rng.randint(0, 30)),
            *rng.sample(passages, 2),
            rng.choice(["x", "y", "é"]),
        ]
        parts.insert(rng.randint(0, 4), generate_text("everywhere", 15))
        rows.append((doc_id, rng.choice([" ", "\n", "  "]).join(parts), "a"))
    return rows + make_edge_case_documents()


def find_repeated_positions(rows, ngram_size):
    """For each (id, sequence), return the positions covered by an n-gram that also occurs under a smaller id."""
    min_id_by_ngram = {}
    for doc_id, sequence in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_ngram.update(
            (sequence[i : i + ngram_size], doc_id)
            for i in range(len(sequence) - ngram_size + 1)
        )
    return [
        {
            position
            for i in range(len(sequence) - ngram_size + 1)
            if doc_id is not None
            and min_id_by_ngram[sequence[i : i + ngram_size]] < doc_id
            for position in range(i, i + ngram_size)
        }
        for doc_id, sequence in rows
    ]


def find_maximal_spans(positions):
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return tuple(
        zip(
            starts,
            sorted(pos + 1 for pos in positions if pos + 1 not in positions),
            strict=True,
        )
    )


def find_connected_components(ids, has_edge):
    """Return each row's degree and the minimum id in its connected component, checking all pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    degrees = [0] * len(ids)
    for left, right in combinations(
        [row for row, doc_id in enumerate(ids) if doc_id is not None], 2
    ):
        if has_edge(left, right):
            degrees[left] += 1
            degrees[right] += 1
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                for row in merged:
                    components[row] = merged
    return degrees, [min(ids[row] for row in component) for component in components]


def shingles_of(text):
    words = tuple(split_words((text or "").encode().lower().decode()))
    return {words[i : i + 5] for i in range(max(len(words) - 4, 1))} - {()}


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def assert_rows(df, columns, expected):
    assert Counter(_to_hashable(df.select(*columns.split()).collect())) == Counter(
        _to_hashable(list(expected))
    )

"""Quality rules: signals of each text, and how much of it a host repeats elsewhere. Built-in functions only."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count_distinct,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from hemifit.llm import lines
from hemifit.llm.frames import (
    distilled,
    join_results,
    with_columns_no_inline,
    restore_columns,
)
from hemifit.llm.texts import WORD_PATTERN
from hemifit.operators.joins import attach

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document must keep.

    A text needs ``min_words``, of which at most ``max_repeat_percent`` lie in windows that it repeats. A line may
    be in ``max_docs_long_line`` documents of its host, or ``max_docs_short_line`` if its normal form has fewer than
    ``long_line_chars`` characters, since short lines recur by chance. So that this works on small hosts too, a short
    line that is in ``min_docs_for_share`` documents or more may be in at most ``max_percent_short_line`` of the
    host's documents. A document is depleted if losing the other lines leaves it less than ``min_share_left`` of its
    characters, or fewer than ``min_chars_left``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    long_line_chars: int = 40
    max_docs_long_line: int = 5
    max_docs_short_line: int = 500
    min_share_left: float = 0.25
    min_chars_left: int = 100
    max_percent_short_line: int = 2
    min_docs_for_share: int = 6


def apply_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    host_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Remove the lines that too many documents of a host have, and reject poor and depleted documents.

    Lines are compared in lower case, with all digits alike and without punctuation. Those without any letter or
    digit stay. Adds, measured on the whole input text:

    - ``n_words`` between ASCII white space, the ``word_chars`` in them, and ``n_symbols`` out of ``#*$%&|<>``;
    - ``n_dup_lines``, the lines with a word that equal an earlier line;
    - ``n_repeat_words``, the words in three-word windows that occur twice or more;
    - ``base_failed``, if the text is too short or repeats itself too much.

    Then ``n_removed_lines``, ``n_removed_chars``, ``clean_text``, ``depleted``, and ``kept`` if neither fault holds.

    Null and empty texts have all counts 0 and fail. Documents without a host form one host. Rows that agree in id
    (null or not), host and text count as one document and get equal results. A text of n words takes O(n log n).
    """
    rows = lines.with_host_and_document_key(
        documents, id_column, host_column, text_column
    )
    measured = _with_signals(rows).withColumn(
        "line_chars", length(replace("text", lit("\n")))
    )
    marked = join_results(
        measured, _find_frequent_lines(rows, rules), lines.DOCUMENT_KEY
    )
    n_words = col("n_words")
    left = col("line_chars") - col("removed_chars")
    failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_little = (left < rules.min_share_left * col("line_chars")) | (
        left < rules.min_chars_left
    )
    depleted = isnotnull("removed_chars") & too_little
    verdicts = {
        "base_failed": failed,
        **lines.removal_columns(),
        "depleted": depleted,
        "kept": ~failed & ~depleted,
    }
    return restore_columns(documents, marked, *SIGNALS, **verdicts)


@distilled
def _find_frequent_lines(rows: DataFrame, rules: QualityRules) -> DataFrame:
    hashed = lines.hash_lines(rows, _normalise_line)
    is_long = col("normal_chars") >= rules.long_line_chars
    limit = when(is_long, rules.max_docs_long_line).otherwise(rules.max_docs_short_line)
    too_many = col("n_docs") > limit
    has_share = ~is_long & (col("n_docs") >= rules.min_docs_for_share)
    too_common = has_share & (
        100 * col("n_docs") > rules.max_percent_short_line * col("host_docs")
    )
    totals = (
        hashed.filter("position = 0")
        .groupBy("host")
        .agg(count_distinct("doc_key").alias("host_docs"))
    )
    repeated = attach(
        lines.count_documents(hashed).filter(too_many | has_share), totals, ["host"]
    )
    return lines.aggregate_removals(hashed, repeated.filter(too_many | too_common))


def _normalise_line(line: Column) -> Column:
    return trim(
        regexp_replace(
            regexp_replace(lower(line), "[1-9]", "0"), r"[^a-z\p{L}\p{M}\p{N}]+", " "
        )
    )


def _with_signals(rows: DataFrame) -> DataFrame:
    """Add :data:`SIGNALS` without a shuffle.

    Sorting a text's windows as strings would be slow. So their hashes are sorted first, each with its position in
    the low bits, and only the few windows with a repeated hash are spelt out and compared.
    """

    def window(position: Column) -> list[Column]:
        return [get("words", position + offset) for offset in range(WINDOW_WORDS)]

    def hashed(_word: Column, position: Column) -> Column:
        return shiftleft(xxhash64(*window(position)), _POSITION_BITS).bitwiseOR(
            position
        )

    def spelt_out(key: Column) -> Column:
        position = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *window(position)).alias("words"), position.alias("position")
        )

    rows = with_columns_no_inline(
        rows, words=regexp_extract_all("text", lit(WORD_PATTERN), 0)
    )
    rows = with_columns_no_inline(rows, keys=sort_array(transform("words", hashed)))
    suspects = _filter_adjacent_duplicates(
        "keys", lambda key: shiftright(key, _POSITION_BITS)
    )
    rows = with_columns_no_inline(
        rows, suspects=sort_array(transform(suspects, spelt_out))
    )
    repeats = _filter_adjacent_duplicates("suspects", lambda suspect: suspect["words"])[
        "position"
    ]
    repeat_words = flatten(
        transform(
            repeats, lambda position: sequence(position, position + WINDOW_WORDS - 1)
        )
    )
    rows = with_columns_no_inline(
        rows,
        worded_lines=F.filter(
            split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
        ),
    )
    signals = (
        size("words"),
        length(concat_ws("", "words")),
        regexp_count("text", lit(SYMBOL_PATTERN)),
        size("worded_lines") - size(array_distinct("worded_lines")),
        size(array_distinct(repeat_words)),
    )
    rows = with_columns_no_inline(
        rows,
        **{
            name: signal.cast("bigint")
            for name, signal in zip(SIGNALS, signals, strict=True)
        },
    )
    return rows.drop("words", "keys", "suspects", "worded_lines")


def _filter_adjacent_duplicates(
    ordered: str, part: Callable[[Column], Column]
) -> Column:
    """The elements of a sorted array that agree with a neighbour in some ``part``."""

    def has_twin(own: Column, at: Column) -> Column:
        return (part(own) == part(get(ordered, at - 1))) | (
            part(own) == part(get(ordered, at + 1))
        )

    return F.filter(ordered, has_twin)

"""Test the output of each corpus pipeline stage, including edge-case rows and empty input."""

import pyarrow.parquet as pq
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.brute_force import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def test_each_stage_produces_expected_output(spark, tmp_path):
    passage = generate_text("passage", 60)
    original = generate_text("original", 300)
    long_text = generate_text("very long", 80_000)
    rows = [
        *[(n, f"{generate_text('spam', 90)}\n{n}", "spammer") for n in range(10, 16)],
        *[(n, f"Home\n{generate_text(n, 60)}", "site") for n in range(20, 24)],
        (30, original, "a"),
        (31, apply_random_edits(original, 0, 3), "b"),
        (40, f"{generate_text(40, 60)}.{passage}", "a"),
        (41, f"{generate_text(41, 60)}!{passage}", "b"),
        (50, long_text, None),
        *make_edge_case_documents(),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)
    docs = docs.withColumns(
        {"n_chars": length("text").cast("bigint"), "kept": lit("mine")}
    )
    expected_dtypes, texts_by_stage = docs.dtypes, []
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        output_rows = docs.collect()
        assert docs.dtypes == expected_dtypes and all(
            row.n_chars == len(row.text) and row.kept == "mine" for row in output_rows
        )
        texts_by_stage.append({row.doc_id: row.text for row in output_rows})

    after_quality, after_boilerplate, after_near_dedup, after_substring_dedup = (
        texts_by_stage
    )
    assert set(after_quality) == {
        20,
        21,
        22,
        23,
        30,
        31,
        40,
        41,
        50,
        -(2**63),
        2**63 - 1,
        1006,
        1007,
        1008,
        None,
    }
    assert (after_quality[20], after_boilerplate[20]) == (
        f"Home\n{generate_text(20, 60)}",
        generate_text(20, 60),
    )
    assert (
        set(after_quality) - set(after_near_dedup) == {31}
        and [row.doc_id for row in output_rows].count(1006) == 1
    )
    assert (
        after_substring_dedup[30],
        after_substring_dedup[40],
        after_substring_dedup[41],
        after_substring_dedup[50],
    ) == (original, after_near_dedup[40], f"{generate_text(41, 60)}!", long_text)
    chunks = pack(spark, docs, str(tmp_path)).collect()
    assert {chunk.doc_id for chunk in chunks} == set(after_substring_dedup)
    assert sum(chunk.length for chunk in chunks) == sum(
        len(split_words(row.text)) for row in output_rows
    )


def test_empty_input_produces_no_sequences(spark, tiny_dir, tmp_path):
    pq.write_table(
        pq.read_table(f"{tiny_dir}/documents.parquet")[:0],
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

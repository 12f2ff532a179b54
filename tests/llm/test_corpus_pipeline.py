"""End-to-end pipeline tests with a targeted case per stage, plus edge-case rows. The toxic word is made up."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from munipanel.scratch import stage_to_parquet
from tests.llm.corpus import CONFLICTING_COLUMNS, get_reference_token_ids, text

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    | dict.fromkeys(["lang", "n_removed", *CONFLICTING_COLUMNS], pa.string()),
    "labels": dict.fromkeys(["doc_id", "quality", "toxic"], pa.int64()),
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def write_tables(folder, **tables):
    for name, fields in SCHEMAS.items():
        rows = [dict(zip(fields, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_produces_expected_documents(spark, tmp_path):
    clean = {n: text(n, 100) for n in range(30)}
    toxic = {n: f"{text(n, 100)} blargh" for n in range(30, 40)}
    low_quality = {n: text(n, 100).replace(" ", "!! ") for n in range(40, 50)} | {
        50: None,
        51: "",
    }
    duplicates = {60: clean[0], 61: f"{clean[1]} more"}
    duplicate_spans = {
        70: f"{text(70, 80)} {text(2, 60)}",
        71: f"{text(3, 55)} {text(4, 55)}",
    }
    other_cases = {
        80: f"{text(80, 50)} {text(900, 25)}",
        90: text(90, 20_000),
        None: text(91, 40),
    }
    texts = clean | toxic | low_quality | duplicates | duplicate_spans | other_cases
    rows = [
        (doc_id, content, len(content or ""), None, "own")
        for doc_id, content in texts.items()
    ]
    labels = [(n, int(n not in low_quality), int(n in toxic)) for n in range(50)]
    input_dir = write_tables(
        tmp_path,
        documents=[*rows, rows[5]],
        labels=labels,
        benchmark=[(1, text(900, 25))],
    )

    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected_dtypes, expected_ids = docs_df.dtypes, set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, (toxic | low_quality, duplicates, [71], [80])
    ):
        docs_df = stage_to_parquet(stage(spark, docs_df, input_dir))
        expected_ids -= set(dropped_ids)
        output_rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes
        assert {row.doc_id for row in output_rows} == expected_ids
    assert len(output_rows) == len(expected_ids)
    assert {row.doc_id: row.text for row in output_rows} == {
        n: texts[n] for n in expected_ids
    } | {70: text(70, 80) + " "}
    assert all(
        (row.n_chars, row.n_removed) == (len(row.text), "own") for row in output_rows
    )

    segments = corpus_pipeline.pack_for_training(spark, docs_df, input_dir).collect()
    token_ids = get_reference_token_ids(
        "word_bpe_49k.json", [row.text for row in output_rows]
    )
    assert sum(segment.length for segment in segments) == sum(
        map(len, token_ids)
    ) + len(output_rows)


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []

"""End-to-end pipeline tests on injected cases. The texts, insult and credential are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from pitchledger.runtime import materialize
from tests.llm.corpus import generate_text

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "score": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
CLEAN = range(200)
JUNK = range(200, 260)
TOXIC = range(260, 320)


def write_corpus(data_dir, texts):
    docs = [(doc_id, text, "own", text and len(text) or 0) for doc_id, text in texts]
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id, _ in texts[:320]
        if doc_id % 4
    ]
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, docs),
        ("labels", LABELS_SCHEMA, labels),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_or_redacts_expected_documents(spark, tmp_path):
    texts = [
        *((i, generate_text(i, 120)) for i in CLEAN),
        *((i, generate_text(i).upper().replace(" ", "!! ")) for i in JUNK),
        *((i, f"{generate_text(i, 120)} You utter numbskull.") for i in TOXIC),
        (400, generate_text(0, 120)),
        (401, f"{generate_text(1, 120)} Bade."),
        (402, f"{generate_text(402, 120)}\napi_key = 'zq8Lw3Vt7m'"),
        *[(403, generate_text(403, 30_000))] * 2,
        (404, None),
        (405, ""),
        (None, generate_text("no id")),
    ]
    data_dir = write_corpus(tmp_path, texts)
    expected_ids = [doc_id for doc_id, _ in texts]
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, (JUNK, TOXIC, (400, 401, 403, 405, None), ()), strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        rows = docs_df.collect()
        assert docs_df.columns == DOCUMENTS_SCHEMA.names and {
            row.score for row in rows
        } == {"own"}
        assert sorted((row.doc_id for row in rows), key=str) == sorted(
            expected_ids, key=str
        )
    changed = [row for row in rows if row.text != dict(texts)[row.doc_id]]
    assert [(row.text[-12:], row.n_chars - len(row.text)) for row in changed] == [
        ("'[REDACTED]'", 0)
    ]
    assert {row.doc_id for row in pack(spark, docs_df, data_dir).collect()} == set(
        expected_ids
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()

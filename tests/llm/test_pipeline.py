import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gridtally.llm import tables
from gridtally.llm.corpus import BROADCAST_ENTRIES
from gridtally.llm.queries import default_tokenizer_file
from gridtally.session import setting
from gridtally.sources import files
from gridtally.sources.scratch import materialize
from gridtally.sources.tables import table_path
from tests.compare import assert_rows_equal
from tests.llm.texts import table, text
from tests.stops import stopping

PASSAGE = text("passage", 60)
ITEM = text("item", 20)

# All texts are synthetic, and the low-quality ones are deliberately corrupted.
CLEAN_DOCS = [(n, text(n, 1 + n * 3)) for n in range(100)] + [
    (200, f"{text('before', 80)} {PASSAGE}"),
    (201, text("long", 40_000)),
    (202, None),
    (203, ""),
    (None, text("nameless", 90)),
]
LOW_QUALITY_DOCS = [(n, text(n, n).replace(" ", "### ")) for n in range(100, 130)]
DUPLICATE_DOCS = [(99, CLEAN_DOCS[99][1]), (300, CLEAN_DOCS[98][1] + " more")]
# This near-duplicate shares 288 of 360 shingles, a Jaccard similarity of exactly 80 percent.
DUPLICATE_DOCS += [(301, f"{CLEAN_DOCS[97][1]} {text('tail', 72)}")]
REPEATED_PASSAGE_DOCS = [(400, f"{PASSAGE}\n{text('after', 80)}"), (401, PASSAGE)]
CONTAMINATED_DOCS = [(500, f"{text('around', 100)} {ITEM}")]
TRIMMED_DOCS = [(400, text("after", 80))]


def documents(spark, rows):
    document_rows = [
        (doc_id, content, None, "web", content and len(content) or None)
        for doc_id, content in rows
    ]
    return table(spark, document_rows, tables.SCHEMAS["documents"])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(n, 1, None) for n, _ in CLEAN_DOCS] + [
        (n, 0, 0) for n, _ in LOW_QUALITY_DOCS[:20]
    ]
    for name, rows in (("labels", labels), ("benchmark", [(1, ITEM), (2, None)])):
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(
            table_path(path, name)
        )
    docs_df = documents(
        spark,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + REPEATED_PASSAGE_DOCS
        + CONTAMINATED_DOCS,
    )
    docs_df.write.parquet(table_path(path, "documents"))
    return path


@pytest.mark.parametrize(
    "entries", [BROADCAST_ENTRIES, 0], ids=["broadcast", "shuffled"]
)
def test_each_stage_removes_expected_content_and_preserves_schema(
    spark, folder, monkeypatch, entries
):
    monkeypatch.setattr("gridtally.llm.corpus.BROADCAST_ENTRIES", entries)
    docs_df = spark.read.parquet(table_path(folder, "documents"))
    remaining_by_stage = [
        DUPLICATE_DOCS + REPEATED_PASSAGE_DOCS + CONTAMINATED_DOCS,
        REPEATED_PASSAGE_DOCS + CONTAMINATED_DOCS,
        TRIMMED_DOCS + CONTAMINATED_DOCS,
        TRIMMED_DOCS,
    ]
    for (_, stage), remaining_docs in zip(
        corpus_pipeline.STAGES[:-1], remaining_by_stage, strict=True
    ):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            result_df = materialize(stage(spark, docs_df, folder))
        assert result_df.dtypes == docs_df.dtypes
        assert_rows_equal(result_df, documents(spark, CLEAN_DOCS + remaining_docs))
        docs_df = result_df


def test_packed_token_ids_decode_to_retained_documents(spark, folder):
    decode = Tokenizer.from_file(default_tokenizer_file()).decode
    token_ids_by_doc = {}
    for chunk in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    actual = [
        (doc_id, decode(token_ids[:-1]))
        for doc_id, token_ids in token_ids_by_doc.items()
    ]
    assert_rows_equal(
        actual,
        [(doc_id, content or "") for doc_id, content in CLEAN_DOCS + TRIMMED_DOCS],
    )


def test_interrupted_run_resumes_after_last_completed_table(spark, folder, out_dir):
    with stopping(
        files, "mark", when=lambda _, path: "/benchmark_decontamination/" in path
    ):
        corpus_pipeline.prepare(spark, folder, out_dir)
    paths = corpus_pipeline.prepare(spark, folder, out_dir)
    assert [path.rpartition("-")[2] for path in paths.values()] == list("111211")
    docs_df, chunks_df, sequences_df = map(
        spark.read.parquet, list(paths.values())[-3:]
    )
    assert_rows_equal(docs_df.select("doc_id", "text"), CLEAN_DOCS + TRIMMED_DOCS)
    assert (
        sequences_df.groupBy().sum("n_tokens").first()
        == chunks_df.groupBy().sum("length").first()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).collect() == [], name

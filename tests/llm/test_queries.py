"""Test corpus queries on sample tables against reference SQL, held-out labels and the tokenizer."""

import os
import re
import subprocess
import sys
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, when
from tokenizers import Tokenizer

from gridtally.llm import corpus, definitions, queries, tables
from gridtally.llm.fingerprints import Fingerprinter
from gridtally.sources.tables import table_path
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def folder(sample_dir):
    return sample_dir("sf0.01")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, definitions.NEAR_DUPLICATES_SQL),
        (queries.benchmark_leaks, definitions.BENCHMARK_LEAKS_SQL),
        (queries.repeated_passages, definitions.REPEATED_PASSAGES_SQL),
        (queries.url_verdicts, definitions.URL_VERDICTS_SQL),
    ],
    ids=lambda param: getattr(param, "__name__", "sql"),
)
def test_exact_queries_match_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as connection:
        for name in tables.SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(folder, name)}'"
            )
        expected = pa.table(connection.sql(statement))
    actual = query(spark, folder).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows > 20
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize(
    ("query", "label", "rare", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 0, 5, 0),
        (queries.toxicity_scores, "toxic", 1, 4, 2),
    ],
)
def test_classifiers_detect_minority_class_in_held_out_rows(
    spark, sample_dir, query, label, rare, folds, fold
):
    data_dir = sample_dir("sf0.1")
    rows = (
        query(spark, data_dir)
        .join(tables.read(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1
        assert row.predicted == (row.score >= 0.3)
    is_minority = (
        np.array([(row.predicted, row[label]) for row in rows if row.held_out]) == rare
    )
    assert 2 * is_minority.all(axis=1).sum() / is_minority.sum() >= 0.93


def test_language_accuracy_on_held_out_documents(spark, folder):
    predictions_df = queries.languages(spark, folder).join(
        tables.read(spark, folder, "documents"), "doc_id"
    )
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    assert predictions_df.where("held_out").agg(avg(is_correct)).first()[0] >= 0.98


@pytest.mark.parametrize(
    ("query", "name", "column", "forged", "holdout"),
    [
        (queries.quality_scores, "labels", "quality", "1 - quality", (5, 0)),
        (queries.toxicity_scores, "labels", "toxic", "1 - toxic", (4, 2)),
        (queries.languages, "documents", "lang", "'xx'", (4, 2)),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, sample_dir, out_dir, query, name, column, forged, holdout
):
    data_dir = sample_dir("sf0.001")
    corrupted_label = when(corpus.is_held_out(*holdout), expr(forged)).otherwise(
        col(column)
    )
    for table_name in ("documents", "labels"):
        df = tables.read(spark, data_dir, table_name)
        df = df.withColumn(column, corrupted_label) if table_name == name else df
        df.write.parquet(table_path(out_dir, table_name))
    assert_rows_equal(query(spark, out_dir), query(spark, data_dir))


def test_packed_chunks_cover_all_tokens_with_little_padding(spark, folder):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    expected = []
    for doc in tables.read(spark, folder, "documents").collect():
        token_ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), 2048):
            chunk = token_ids[start : start + 2048]
            expected.append(
                (doc.doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            )
    chunks_df = queries.packed_pieces(spark, folder)
    assert_rows_equal(chunks_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = [
        length for _, length in chunks_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(sequence_lengths) == 2048
    assert np.mean(sequence_lengths) > 0.95 * 2048


def test_url_verdict_and_fingerprint_plans_have_no_python_udf_join_or_shuffle(
    spark, folder, capsys
):
    fingerprint = Fingerprinter().fingerprint(col("text"))
    tables.read(spark, folder, "documents").select(fingerprint).explain()
    queries.url_verdicts(spark, folder).explain()
    plans = capsys.readouterr().out
    assert "struct<page_id:bigint,url:string>" in plans
    assert not re.search("Python|Arrow|Pandas|Join|Exchange", plans)


DRIVER_ONLY_LIBRARY_SCRIPT = """
import sys
from datetime import UTC, datetime

repository, folder = sys.argv[1:]
sys.path.insert(0, repository)
import corpus_pipeline
from gridtally.llm import queries, tables, warc
from gridtally.session import build_session

spark = build_session(2)
for query in (queries.languages, queries.toxicity_scores, corpus_pipeline.run):
    assert query(spark, folder).collect()
warc.write_warc(tables.read(spark, folder, "pages"), "archive", datetime.now(UTC))
assert warc.read_warc(spark, "archive").collect()
"""


def test_tasks_run_without_library_installed_on_executors(sample_dir, tmp_path):
    arguments = [str(Path(__file__).parents[2]), sample_dir("sf0.001")]
    command = [sys.executable, "-c", DRIVER_ONLY_LIBRARY_SCRIPT, *arguments]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)

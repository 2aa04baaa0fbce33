"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory containing the
labels and benchmark tables. Every stage except the last preserves its input columns. Texts are
never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from gridtally.llm import packing, tables
from gridtally.llm.corpus import stored_steps
from gridtally.llm.decontamination import drop_contaminated
from gridtally.llm.likeness import SimilarityConfig
from gridtally.llm.minhash import drop_near_duplicates
from gridtally.llm.queries import (
    DECISION_THRESHOLD,
    default_tokenizer_file,
    train_quality_model,
)
from gridtally.llm.substrings import remove_repeated_passages
from gridtally.session import build_session
from gridtally.sources import files

NEAR_DUPLICATE_CONFIG = SimilarityConfig(percent=80)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Each row is scored on its text only, with null text treated as empty. If no document has a
    label, all documents are kept.
    """
    model = train_quality_model(docs, tables.read(spark, sf_dir, "labels"))
    return docs.where(model.score(col("text")) >= DECISION_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest id in each cluster.

    Documents are linked if they share 80% of their five-word shingles. Rows with the same id and
    text are deduplicated to one. Rows with no words or no id are not clustered.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATE_CONFIG)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also appear in a document with a lower id.

    Modified documents have n_chars recomputed and are dropped if no words remain. All other rows,
    including those with no words or no id, pass through unchanged. Duplicate rows get the same
    edits.
    """
    deduplicated = remove_repeated_passages(docs)
    is_modified = col("n_removed") > 0
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("text")).otherwise(col("document.n_chars"))
        document = document.withField("n_chars", n_chars)
    retained = deduplicated.where(~is_modified | (col("n_removed") < col("n_words")))
    return retained.select(document.alias("document")).select("document.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Each row's text is checked independently."""
    return drop_contaminated(docs, tables.read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and pack its chunks with their ids. Null text is treated as empty."""
    return packing.pack_chunks(
        packing.tokenise_and_chunk(docs, default_tokenizer_file())
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing the intermediate results between them."""
    *filters, (_, pack) = STAGES
    docs = tables.read(spark, sf_dir, "documents")
    with stored_steps(spark) as store:
        for _, stage in filters:
            docs = store(stage(spark, docs, sf_dir))
        return pack(spark, docs, sf_dir)


def prepare(spark: SparkSession, sf_dir: str, out_dir: str) -> dict[str, str]:
    """Write each stage's output and the padded `sequences` to `out_dir`, and return their paths.

    An interrupted run resumes after its last completed table. Existing output is never
    overwritten, so different input requires a new `out_dir`.
    """
    df = tables.read(spark, sf_dir, "documents")
    paths = {}
    for name, stage in STAGES:
        paths[name] = _write_once(
            spark, f"{out_dir}/{name}", partial(stage, spark, df, sf_dir)
        )
        df = spark.read.parquet(paths[name])
    assemble = partial(packing.assemble_sequences, df)
    return paths | {"sequences": _write_once(spark, f"{out_dir}/sequences", assemble)}


def _write_once(
    spark: SparkSession, stage_dir: str, build_df: Callable[[], DataFrame]
) -> str:
    """Return the path of the completed attempt in `stage_dir`, writing one if none exists."""
    for attempt in count(1):
        path = f"{stage_dir}/attempt-{attempt}"
        if not files.exists(spark, path):
            build_df().write.parquet(path)
            files.mark(spark, f"{path}/_FINISHED")
        if files.exists(spark, f"{path}/_FINISHED"):
            return path


def main() -> None:
    """Prepare a corpus for training, and print how many rows each stage left and where."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="a new folder, or that of a stopped run"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    spark = build_session(args.local)
    for name, path in prepare(spark, args.data, args.out).items():
        print(f"{name}: {spark.read.parquet(path).count()} rows in {path}")


if __name__ == "__main__":
    main()

"""Convert raw documents to token ids in training order: filter by rules and by model, deduplicate, mix and encode.

Each stage is materialized as Parquet and read back by the next, so an executor loss reruns only that executor's
tasks. All stages except the last preserve the input columns regardless of their names, and all return empty output
for empty input. Run with ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import recipe
from tidemark.llm.bpe import encode_documents
from tidemark.llm.curriculum import build_training_order
from tidemark.llm.quality_rules import filter_by_quality_rules
from tidemark.llm.simhash import deduplicate_documents
from tidemark.llm.tables import read_corpus_table, shard_position_columns
from tidemark.sources.files import Files
from tidemark.sources.scratch import new_scratch_dir


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and blank texts. Duplicate rows get the same result."""
    return filter_by_quality_rules(docs)


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop null, blank and low-quality texts using a model trained on ``sf_dir``. Duplicates get the same result."""
    return docs.filter(
        recipe.train_quality_model(spark, sf_dir).score(spark, F.col("text"))
        >= recipe.MIN_QUALITY
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Texts with no words form a single group."""
    return deduplicate_documents(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights, in training order. Drop texts with no words."""
    return build_training_order(docs, recipe.CURRICULUM)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null text) and the SHA-256 digest of the decoded text.

    Sorting by ``shard`` and ``shard_row`` restores the order in which the input was stored.
    """
    indexed = docs.select("doc_id", "source", *shard_position_columns(docs), "text")
    encoded = encode_documents(
        indexed, recipe.tokenizer(spark), keep=indexed.columns[:-1], round_trip=True
    )
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(summary_columns).drop("decoded")


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("simhash_near_dedup", deduplicate),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes to its own subdirectory of ``output`` (default: a new directory under ``spark.checkpoint.dir``).
    With ``resume``, stages completed by a previous run are read back instead of recomputed, so the input and
    configuration must match that run. Output is never overwritten: a stage raises an error if its directory contains
    files from an incomplete or stale write.
    """
    output_dir = Files(spark, output or new_scratch_dir(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        resume = resume and output_dir.exists(f"{name}/_SUCCESS")
        if not resume:
            # A failed write leaves an empty directory, but a killed one leaves task output that a retry would commit.
            has_existing_output = output_dir.children(name) or output_dir.exists(
                f"{name}/_temporary"
            )
            stage(spark, docs, sf_dir).write.mode(
                "error" if has_existing_output else "append"
            ).parquet(output_dir.path(name))
        docs = spark.read.parquet(output_dir.path(name))
    return docs


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids in training order."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the result of each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the last stage that is complete in output",
    )
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run(spark, args.data, args.output, args.resume)


if __name__ == "__main__":
    main()

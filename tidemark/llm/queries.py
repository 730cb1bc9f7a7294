"""Queries that run each corpus operator on a full table in a data directory, using :mod:`tidemark.llm.recipe` settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import recipe
from tidemark.llm.bpe import encode_documents
from tidemark.llm.curriculum import assign_positions
from tidemark.llm.html_templates import extract_main_text
from tidemark.llm.quality_classifier import score_quality
from tidemark.llm.quality_rules import BASE_RULES, evaluate_quality_rules
from tidemark.llm.simhash import near_duplicate_groups
from tidemark.llm.tables import read_corpus_table
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.top_k import quantize, top_k
from tidemark.llm.toxicity import (
    fit_toxicity_model,
    score_toxicity,
    estimate_class_prior,
)
from tidemark.llm.url_filter import evaluate_url_rules
from tidemark.sources.scratch import new_scratch_dir


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_texts(spark, data_dir), recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Held-out labels are excluded from the positive examples and the class prior."""
    docs = _read_texts(spark, data_dir)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~recipe.held_out_for_toxicity()
    )
    model = fit_toxicity_model(
        docs,
        train_labels.filter(F.col("toxic") == 1),
        estimate_class_prior(train_labels),
    )
    return _select_predictions(
        score_toxicity(docs, model), recipe.held_out_for_toxicity(), recipe.MIN_TOXICITY
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it fails a base rule (length, repetition), and whether all rules pass."""
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    return evaluate_quality_rules(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the k-nearest-neighbours classifier."""
    scored_docs = score_quality(
        _read_texts(spark, data_dir), recipe.train_quality_model(spark, data_dir)
    )
    return _select_predictions(
        scored_docs, recipe.held_out_for_quality(), recipe.MIN_QUALITY
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    token_ids = F.col("token_ids")
    return encode_documents(
        _read_texts(spark, data_dir), recipe.tokenizer(spark), round_trip=True
    ).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", token_ids.cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, ordered by its first position."""
    with_positions = assign_positions(
        read_corpus_table(spark, data_dir, "documents"), recipe.CURRICULUM
    )
    return with_positions.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        "source",
        F.get("positions", 0).alias("first_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each id divisible by 50, return the top five other embeddings by inner product, after quantizing to 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back, and return each document's offset, token count and checksum."""
    path = new_scratch_dir(spark, "tokens")
    write_token_files(
        _read_texts(spark, data_dir),
        path,
        recipe.tokenizer(spark),
        recipe.END_OF_DOCUMENT_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed. A URL can be blocked by a rule or as an alias of a blocked URL."""
    return evaluate_url_rules(
        read_corpus_table(spark, data_dir, "pages"), recipe.URL_RULES
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(
    scored_docs: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )

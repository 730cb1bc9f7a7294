"""Shared configuration for the corpus queries and the corpus pipeline."""

import os

from pyspark.sql import Column, SparkSession

from tidemark.llm.byte_bpe import BroadcastTokenizer
from tidemark.llm.curriculum import Curriculum, Schedule
from tidemark.llm.labels import in_fold
from tidemark.llm.quality_classifier import QualityModel, fit_quality_model
from tidemark.llm.tables import read_corpus_table
from tidemark.llm.url_rules import ALLOW, BLOCK, UrlRule

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5
END_OF_DOCUMENT_ID = 2

# Weights average 5, 2 and 1 over the training run. The mix gradually shifts from high-weight to low-weight sources.
CURRICULUM = Curriculum(
    schedules=(
        Schedule.ramp(5.75, 4.25),
        Schedule.ramp(2, 2),
        Schedule.ramp(0.25, 1.75),
    ),
    budget_share=1.0,
    max_epochs=3,
)

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def held_out_for_toxicity() -> Column:
    """Return a predicate for the 20% of documents whose toxicity labels are held out for evaluation."""
    return in_fold(5, 0)


def held_out_for_quality() -> Column:
    """Return a predicate for the 25% of documents whose quality labels are held out for evaluation."""
    return in_fold(4, 2)


def tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BroadcastTokenizer:
    """Load the 50,257-token byte-level BPE tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return BroadcastTokenizer(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on unfiltered documents, so that it sees low-quality examples too."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out_for_quality()
    )
    return fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )

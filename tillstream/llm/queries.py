"""Corpus operators with production settings, exposed as ``(spark, data_dir)`` query functions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from tillstream.llm.decontamination import find_contamination
from tillstream.llm.extraction import extract_main_text
from tillstream.llm.language import fit_language_model, identify_languages
from tillstream.llm.licenses import scan_licenses
from tillstream.llm.lines import remove_template_lines
from tillstream.llm.mixing import MixConfig, cyclic_weights, plan_mix
from tillstream.llm.quality import assess_quality
from tillstream.llm.simhash import near_duplicate_groups
from tillstream.llm.substrings import remove_repeated_passages
from tillstream.llm.tables import read_corpus_table
from tillstream.llm.toxicity import score_toxicity

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
PASSAGE_WORDS = 50
TOXICITY_THRESHOLD = 0.3
TRAINING_MIX = MixConfig(cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and the location of the match."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs, PASSAGE_WORDS).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and whether it passes the quality filter."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with boilerplate lines removed, and the templates they matched."""
    return remove_template_lines(read_corpus_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document, with the coverage and span of each match."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on 75% of the labels."""
    held_out = _assign_fold(4) == 2
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "terms", "neighbours"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and its spans, training on 80% of the documents."""
    held_out = _assign_fold(5) == 0
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
        "spans",
    )


def _assign_fold(n_folds: int) -> Column:
    """Hash ``doc_id`` to a fold. Null ids get a null fold, so are scored but not trained on."""
    return crc32(col("doc_id").cast("string")) % n_folds

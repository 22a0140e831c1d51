"""Turn raw documents into a training mix: filter, strip, deduplicate, decontaminate and sample.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus dataset directory, and
processes the full output of the previous stage. All stages except the last preserve the input
columns. Handling of nulls, duplicate rows and extra columns is defined by each stage's underlying
operator, and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.frames import save
from tillstream.llm.lines import TemplateRules, drop_template_lines
from tillstream.llm.mixing import mix_sources
from tillstream.llm.quality import drop_low_quality
from tillstream.llm.queries import MAX_BIT_DISTANCE, SHINGLE_WORDS, TRAINING_MIX
from tillstream.llm.simhash import drop_near_duplicates
from tillstream.llm.tables import read_corpus_table
from tillstream.session import start_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outliers, or have null or empty text."""
    return drop_low_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``, preserving all rows and null texts.

    Each repeated line is kept in the first document that contains it. Otherwise an article with
    many near-duplicates would be stripped from every copy before the next stage could select one.
    """
    stripped_df = drop_template_lines(docs, TemplateRules(keep_first=True))
    return stripped_df.withColumn("n_chars", length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per SimHash near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Rows with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def sample_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size and add a ``copy_no`` column."""
    return mix_sources(docs, TRAINING_MIX)


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", sample_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on a dataset's documents, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with the documents and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    options = parser.parse_args()
    run(start_session({}), options.data_dir).write.parquet(options.output)

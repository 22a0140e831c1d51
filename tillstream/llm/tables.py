"""Schemas and reader for a corpus dataset: a folder with one Parquet file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.folders import Folder
from tillstream.sources.tables import table_path
from tillstream.workspace import spread

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}

_ROW_GROUP_BYTES = 128 * 1024**2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a corpus dataset.

    A single small file usually has one row group and would be processed by a single task, so it is
    repartitioned across the available cores.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(CORPUS_SCHEMAS[name]).parquet(path)
    is_single_split = (
        len(df.inputFiles()) == 1 and Folder(spark, path).size() <= _ROW_GROUP_BYTES
    )
    return spread(df) if is_single_split else df

"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import re
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.frames import WORD_PATTERN
from tillstream.llm.tables import CORPUS_SCHEMAS
from tillstream.sources.tables import table_path

_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)


def make_corpus_df(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from texts (assigned sequential IDs) or tuples of leading columns."""
    tuples = (row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows))
    records = [dict(zip(_DOCUMENTS_SCHEMA.names, row)) for row in tuples]
    return spark.createDataFrame(pa.Table.from_pylist(records, _DOCUMENTS_SCHEMA))


def make_benchmark_df(spark: SparkSession, rows: list) -> DataFrame:
    return make_corpus_df(spark, rows).selectExpr("doc_id AS item_id", "text")


def random_text(seed: object, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate seeded random words with a negligible chance of duplicates."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(n_words)
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in CORPUS_SCHEMAS:
            conn.read_parquet(table_path(data_dir, table_name)).create_view(table_name)
        return conn.sql(sql).to_arrow_table()

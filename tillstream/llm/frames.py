"""DataFrame utilities shared by the corpus operators."""

import pickle
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.session import session_defaults
from tillstream.workspace import materialize

# Serialize this package's code with task closures, so executors only need its dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_FIELD = "key struct<doc_id: long, text_hash: long>"
CHUNK_BYTES = 1 << 20

# Upstream shuffle files are no longer needed once a table is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def words_of(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null input produces an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def document_key(docs: DataFrame) -> Column:
    """Build a composite key from the ID and text hash. It is non-null even for null inputs."""
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``key, text`` and any extra columns from a corpus."""
    return docs.select(
        document_key(docs).alias("key"), docs["text"].cast("string"), *extra_cols
    )


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``key, row``, nesting all columns in the ``row`` struct to avoid name collisions."""
    return docs.select(document_key(docs).alias("key"), struct("*").alias("row"))


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join a corpus with ``keys`` on the document key."""
    return (
        pack_keyed_rows(docs)
        .join(keys.select("key"), "key", "left_anti")
        .select("row.*")
    )


def save(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows to shared storage, clean up their shuffle files, and read them back."""
    with session_defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, label)


def join_once(rows: DataFrame, figures: DataFrame, on: list[str]) -> DataFrame:
    """Join ``rows`` to the materialized table ``figures``, keeping one row per join key.

    Deduplication needs an extra shuffle, so it is only applied to keys whose row count (``n_rows``
    in ``figures``) is greater than one.
    """
    unique_rows = rows.join(figures.where("n_rows = 1"), on)
    duplicate_keys = save(figures.where("n_rows > 1"), "repeated-keys")
    return unique_rows.unionByName(rows.join(duplicate_keys, on).dropDuplicates(on))


def salted_join(
    rows: DataFrame,
    figures: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to the per-key values in ``figures``, salting by ``salt_by`` to reduce skew.

    Each key's values are replicated only to the salts present in its rows, so a rare key needs just
    one copy. ``rows`` is scanned twice and should be materialized first.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", pmod(F.hash(salt_by), lit(n_salts)))
    replicated = salted.select(*on, "_salt").distinct().join(figures, list(on))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model once, instead of serializing it into the closure of every step."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def text_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Return the size of each row's ``text`` in bytes."""
    return pc.binary_length(batch["text"]).fill_null(0).to_numpy()


def list_lengths(column: str) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Return a :func:`map_chunks` size function that gives each row's list length in ``column``."""
    return lambda batch: pc.list_value_length(batch[column]).fill_null(0).to_numpy()


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, object]],
    schema: str,
    size_func: Callable[[pa.RecordBatch], np.ndarray] = text_bytes,
    chunk_size: int = CHUNK_BYTES,
    similar_sizes: bool = False,
) -> DataFrame:
    """Apply ``func`` to chunks of rows. It must return the columns of ``schema`` keyed by name.

    Chunks are never empty, and their size according to ``size_func`` is at most ``chunk_size`` plus
    one row, which bounds task memory. If ``similar_sizes`` is set, each Arrow batch is sorted by row
    size before it is split.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = size_func(batch).astype(np.int64)
            order = np.argsort(sizes) if similar_sizes else np.arange(len(sizes))
            chunk_ids = (np.cumsum(sizes[order]) - sizes[order]) // chunk_size
            chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
            for start, end in pairwise([*chunk_starts, len(sizes)]):
                columns = func(batch.take(order[start:end]))
                yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return rows.mapInArrow(process_batches, spark_schema)

"""A Bloom filter stored as a table, so that it can scale beyond a single machine.

It is a split-block filter: a value hashes to one block and sets one bit in each of the block's
eight words. Each block is a row, so building is a grouped ``bit_or`` and probing is a join. At 16
bits per value, the false positive rate is about 0.1%.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillstream.folders import Folder

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_VALUES_PER_BLOCK = 32
_SCHEMA = ", ".join(f"{name} long" for name in ("block", *_WORD_COLUMNS))
_METADATA_FILE = "_shape.json"


class BloomTable:
    """A Bloom filter persisted as a Parquet table."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def save(self, df: DataFrame, column: str) -> None:
        """Build and write a filter for a column of mostly distinct values. The folder must be new."""
        num_blocks = max(1, math.ceil(df.count() / _VALUES_PER_BLOCK))
        words = (
            bit_or(_bit_mask(index)).alias(word)
            for index, word in enumerate(_WORD_COLUMNS)
        )
        hashed = _with_hash_columns(df, column, num_blocks).select("block", "bits")
        # A task sees few values per block, so hashes are cheaper to shuffle than partial aggregates.
        hashed.repartition("block").groupBy("block").agg(*words).write.parquet(
            self.folder.path
        )
        self.folder.write_json(_METADATA_FILE, {"blocks": num_blocks})

    def probe(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add ``output_column``: true if the value may be in the set, false if definitely absent."""
        num_blocks = self.folder.read_json(_METADATA_FILE)["blocks"]
        table = self.folder.spark.read.schema(_SCHEMA).parquet(self.folder.path)
        bits_set = (
            col(word).bitwiseAND(_bit_mask(index)) != 0
            for index, word in enumerate(_WORD_COLUMNS)
        )
        might_contain = coalesce(reduce(operator.and_, bits_set), lit(False))
        probed = _with_hash_columns(df, column, num_blocks).join(table, "block", "left")
        return probed.select(*df.columns, might_contain.alias(output_column))


def _with_hash_columns(df: DataFrame, column: str, num_blocks: int) -> DataFrame:
    block = pmod(xxhash64(column), lit(num_blocks))
    return df.withColumns({"block": block, "bits": xxhash64(lit(1), column)})


def _bit_mask(word_index: int) -> Column:
    """Return the single-bit mask for one word, selected by six bits of the value's hash."""
    bit_index = shiftright("bits", 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)

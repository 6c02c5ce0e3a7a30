"""Count-min sketches and Bloom filters stored as DataFrames, so that building and querying them are distributed."""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.skew import lookup_join


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) with ``depth`` rows of ``width`` counters.

    The sketch never underestimates. It overestimates by more than a fraction ``epsilon`` of the total count with
    probability at most ``(epsilon * width) ** -depth``, or 0.05% for the defaults and ``epsilon = 1e-4``.
    """

    depth: int = 4
    width: int = 1 << 16

    def summarise(self, df: DataFrame, item_col: str) -> DataFrame:
        """Build the sketch as key-value entries that map each non-zero counter's index to its count."""
        cells = df.select(F.explode(F.array(*self._cells(item_col))).alias("key"))
        return cells.groupBy("key").agg(F.count("*").alias("value"))

    def estimate(
        self, sketch: DataFrame, queries: DataFrame, item_col: str
    ) -> DataFrame:
        """Add each item's count ``estimate`` to ``queries``. The sketch has at most ``depth * width`` rows."""
        joined = queries
        for row, cell in enumerate(self._cells(item_col)):
            counters = F.broadcast(
                sketch.selectExpr(f"key AS _cell{row}", f"value AS _count{row}")
            )
            joined = joined.join(counters, cell == F.col(f"_cell{row}"), "left")
        min_count = F.array_min(
            F.array(*(F.zeroifnull(f"_count{row}") for row in range(self.depth)))
        )
        return joined.select(*queries.columns, min_count.alias("estimate"))

    def _cells(self, item_col: str) -> list[Column]:
        return [
            F.pmod(F.xxhash64(F.lit(row), item_col), F.lit(self.width))
            + row * self.width
            for row in range(self.depth)
        ]


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007) that keeps all bits of an item in one 256-bit block.

    Each block is stored as one entry, so a membership test takes a single join. At 12 bits per item, the false
    positive rate is about 0.6%.
    """

    blocks: int

    WORDS = 4
    BITS_PER_ITEM = 12

    @classmethod
    def sized_for(cls, num_items: int) -> BloomFilter:
        return cls(max(1, math.ceil(num_items * cls.BITS_PER_ITEM / (64 * cls.WORDS))))

    @classmethod
    def of(cls, sketch: DataFrame) -> BloomFilter:
        """Reconstruct the filter that built ``sketch`` from the block count stored in each entry."""
        entry = sketch.select("value.blocks").first()
        return cls(entry.blocks if entry else 1)

    def summarise(self, df: DataFrame, item_col: str) -> DataFrame:
        """Build the filter as key-value entries that map each non-empty block's index to its bits."""
        words = [
            F.bit_or(mask).alias(name) for name, mask in self._masks(item_col).items()
        ]
        value = F.struct(*words, F.lit(self.blocks).cast("bigint").alias("blocks"))
        return df.groupBy(self._block(item_col).alias("key")).agg(value.alias("value"))

    def test(self, sketch: DataFrame, queries: DataFrame, item_col: str) -> DataFrame:
        """Add a ``maybe_present`` column to ``queries``. Items must have the data type used to build the filter."""
        blocks = sketch.selectExpr("key AS _block", "value AS _bits")
        joined = lookup_join(
            queries.withColumn("_block", self._block(item_col)),
            blocks,
            ["_block"],
            "left",
        )
        word_matches = (
            F.col("_bits")[name].bitwiseAND(mask) == mask
            for name, mask in self._masks(item_col).items()
        )
        maybe_present = F.coalesce(reduce(operator.and_, word_matches), F.lit(False))
        return joined.select(*queries.columns, maybe_present.alias("maybe_present"))

    def _block(self, item_col: str) -> Column:
        return F.pmod(F.xxhash64(item_col), F.lit(self.blocks))

    def _masks(self, item_col: str) -> dict[str, Column]:
        """Return a mask for each word of the block, setting two bits that are each chosen by six bits of a second hash."""

        def bit_mask_sql(bit_index: int) -> str:
            return f"shiftleft(1L, int(shiftrightunsigned(xxhash64(1, `{item_col}`), {6 * bit_index}) & 63))"

        return {
            f"word{word}": F.expr(
                f"{bit_mask_sql(2 * word)} | {bit_mask_sql(2 * word + 1)}"
            )
            for word in range(self.WORDS)
        }

"""Bloom filters kept as tables, which grow with what they remember.

A filter is a table of bitmaps (bucket, bitmap), each over 32,768 consecutive bits.  It consists of
layers, each sized for a number of values and a chance of wrongly knowing a value.  Once a layer is
full, a larger one with a smaller chance follows, so that all chances together stay below the
wanted one.  A value is known if one layer has all of its bits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import broadcast_if_small

BITMAP_BITS = 32_768
# Bitmaps (4 KB each) that are sent to every task; a larger filter is joined with a shuffle.
MOST_BROADCAST = 10_000
FILTER = "bucket bigint, bitmap binary"


@dataclass(frozen=True)
class Layer:
    """Bits ``start`` to ``start + bits`` of a filter, made for ``capacity`` values, of which ``used`` are in."""

    start: int
    bits: int
    hashes: int
    capacity: int
    used: int = 0

    def positions(self, value: Column) -> Column:
        """The value's bits in this layer."""
        places = [F.pmod(F.xxhash64(F.lit(self.start + i), value), F.lit(self.bits)) + self.start for i in range(self.hashes)]
        return F.array_distinct(F.array(*places))


def new_layer(layers: list[Layer], values: int, capacity: int, false_positives: float) -> Layer:
    """The layer that follows ``layers`` and has room for ``values`` more."""
    capacity = max(capacity << len(layers), values)
    chance = false_positives / 2 ** (len(layers) + 1)
    bits = -capacity * math.log(chance) / math.log(2) ** 2
    start = layers[-1].start + layers[-1].bits if layers else 0
    return Layer(start, BITMAP_BITS * math.ceil(bits / BITMAP_BITS), math.ceil(-math.log2(chance)), capacity)


def mark_known(values: DataFrame, keys: list[str], saved: DataFrame, layers: list[Layer]) -> DataFrame:
    """Add ``known``: whether the filter has seen the row's keys.  There must be one row for each value."""
    if not layers:
        return values.withColumn("known", F.lit(False))

    def numbered(number: int, layer: Layer) -> Column:
        positions = layer.positions(F.struct(*keys))
        return F.transform(positions, lambda p: F.struct(F.lit(number).alias("layer"), p.alias("bit")))

    bits = F.concat(*[numbered(i, layer) for i, layer in enumerate(layers)])
    asked = values.select("*", F.explode(bits).alias("_b")).select("*", (F.col("_b.bit") / BITMAP_BITS).cast("bigint").alias("bucket"))
    place = F.pmod("_b.bit", F.lit(BITMAP_BITS)).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("bitmap"), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))
    found = asked.join(broadcast_if_small(saved, MOST_BROADCAST), "bucket", "left").select(*values.columns, "_b.layer", is_set.alias("_set"))
    in_layer = [F.coalesce(F.bool_and(F.when(F.col("layer") == i, F.col("_set"))), F.lit(False)) for i in range(len(layers))]
    return found.groupBy(*values.columns).agg(F.array_contains(F.array(*in_layer), True).alias("known"))


def add_values(saved: DataFrame, values: DataFrame, keys: list[str], layer: Layer) -> DataFrame:
    """The filter with the bits of more values set in one of its layers."""
    bits = values.select(F.explode(layer.positions(F.struct(*keys))).alias("bit"))
    added = bits.groupBy((F.col("bit") / BITMAP_BITS).cast("bigint").alias("bucket")).agg(
        F.bitmap_construct_agg(F.pmod("bit", F.lit(BITMAP_BITS))).alias("bitmap")
    )
    return saved.unionByName(added).groupBy("bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))

"""Find the rows of a wide table that a list of ids may concern, without a shuffle of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each listed id, so that about one other row in 16 is marked too, and the most bits (4 MB).
BITS_PER_ID, MOST_BITS = 16, 1 << 25


def with_marks(rows: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """The rows with ``marked``, which is true for every id in ``ids`` and for few others.

    Every listed id sets one bit, chosen by its hash, in bitmaps that are broadcast. A join of
    the marked rows with the ids then gives the exact answer and shuffles little more than the
    rows it is about. The bitmaps' size is bounded, so a list of many millions of ids marks more
    other rows. ``ids`` is read twice; store it if it is costly.
    """
    bits = min(max(ids.count(), 1) * BITS_PER_ID, MOST_BITS)

    def place(table: DataFrame) -> Column:
        return F.pmod(F.xxhash64(table[id_column].cast("long")), F.lit(bits))

    bitmaps = ids.groupBy(F.bitmap_bucket_number(place(ids)).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place(ids))).alias("bitmap")
    )
    bit = F.bitmap_bit_position(place(rows))
    byte = F.conv(F.hex(F.substring(bitmaps["bitmap"], (bit / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    found = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place(rows)) == bitmaps["bucket"], "left")
    return found.select(*(rows[c] for c in rows.columns), marked.alias("marked"))

"""Fetching the contents of chosen file versions.

Versions are chosen from paths, times and lengths alone; their contents move
once, to where repeated rows are dropped. When few files of very many are
wanted, a bitmap of fixed size first drops the rows that cannot belong to
them, so the rest is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION = ("path", "modificationTime")

#: Bits of the filter: 8 MB, whatever the number of versions.
FILTER_BITS = 1 << 26


def _place() -> Column:
    return F.pmod(F.xxhash64(*VERSION), F.lit(FILTER_BITS)) + 1


def likely_rows(files: DataFrame, versions: DataFrame) -> DataFrame:
    """Rows of ``files`` that may belong to one of ``versions``.

    No row of a version is lost; of the others about one in
    ``FILTER_BITS`` / number of versions stays.
    """
    place = versions.select(_place().alias("_place"))
    bitmaps = place.groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")
    )
    at = F.bitmap_bit_position(_place())
    byte = F.conv(F.hex(F.substr("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    return (
        files.withColumn("_bucket", F.bitmap_bucket_number(_place()))
        .join(F.broadcast(bitmaps), "_bucket")
        .where(is_set)
        .select(*files.columns)
    )


def with_contents(versions: DataFrame, files: DataFrame, few: bool = False) -> DataFrame:
    """Each row of ``versions`` (unique path and modificationTime) with its
    ``content`` from the delivered ``files``, whose repeated rows are copies.

    Versions without a delivered file are left out. Set ``few`` when most
    files are not wanted.
    """
    rows = files.select(*VERSION, "content")
    rows = likely_rows(rows, versions.select(*VERSION)) if few else rows
    return versions.join(rows, list(VERSION)).dropDuplicates(list(VERSION))

"""Contiguous shards of nearly equal byte size, from global prefix sums.

Rows are put in one global order, cut into range partitions, and each partition's
total gives the next one its starting offset. A row's place in the whole byte
stream then decides its shard: the stream is cut at equal targets. Only totals
per partition and per shard are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custrisk.sources import storage

#: Groups of copies up to this share of a shard stay whole; so at most shards / share groups are ever cut.
WHOLE_GROUP_SHARE = 0.01


def document_size(text: Column, overhead: int = 16) -> Column:
    """UTF-8 bytes of the text plus a fixed overhead for each record."""
    return F.octet_length(F.coalesce(text, F.lit(""))).cast("long") + F.lit(overhead)


def balanced_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Give every document a shard and a gapless slot in it; shards differ by about one document in bytes.

    The global order is that of a hash of the text, so copies are neighbours. A
    group of copies stays in one shard unless it is larger than both the largest
    document and ``WHOLE_GROUP_SHARE`` of a shard; larger groups are cut like
    different documents. Reads ``doc_id`` and ``text`` only, so other columns can't
    clash. NULL text counts as empty; repeated rows and NULL ids keep a slot for
    each row; an empty table gives an empty result.
    Returns doc_id, size, text_crc32, shard, slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        "doc_id", document_size(text).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key")
    )
    copies = ["text_key", "text_crc32", "size"]
    bounds = rows.agg(F.max("size").alias("largest"), (F.sum("size") * WHOLE_GROUP_SHARE / shards).alias("share"))
    largest, share = bounds.first()
    limit = max(largest or 0, share or 0)
    cut = rows.groupBy(*copies).agg(F.sum("size").alias("bytes")).where(F.col("bytes") > limit).select(*copies, F.lit(True).alias("cut"))
    # a unit is what must not be divided: a small group of copies, or one row of a large group
    units = rows.join(F.broadcast(cut), copies, "left").withColumn("unit", F.when(F.col("cut"), F.col("doc_id")))
    placed = storage.cut_lineage(
        units.repartitionByRange(*copies, "unit").select("doc_id", *copies, "unit", F.spark_partition_id().alias("part"))
    )

    every = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    offsets = parts.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(every), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(every), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("total"),
    )
    in_part = Window.partitionBy("part").orderBy(*copies, "unit", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_unit = Window.partitionBy("part", *copies, "unit")
    middle = F.col("bytes_before") + F.min("upto").over(in_unit) - F.col("size") + F.sum("size").over(in_unit) / 2
    ranked = (
        placed.withColumns({"upto": F.sum("size").over(in_part), "row": F.row_number().over(in_part)})
        .join(F.broadcast(offsets), "part")
        .withColumn("shard", F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int"))
        .select("doc_id", "size", "text_crc32", "shard", (F.col("rows_before") + F.col("row")).alias("place"))
    )
    firsts = ranked.groupBy("shard").agg(F.min("place").alias("first"))  # one row for each shard
    return ranked.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def write_shards(documents: DataFrame, shards: int, path: str) -> None:
    """Write the documents as Parquet with one folder a shard, in slot order. Needs unique ids."""
    placed = balanced_shards(documents, shards).select(F.col("doc_id").alias("_id"), F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
    joined = documents.join(placed, documents["doc_id"].eqNullSafe(placed["_id"])).drop("_id")
    joined.repartitionByRange(shards, "_shard").sortWithinPartitions("_shard", "_slot").drop("_slot").write.partitionBy("_shard").parquet(path)

"""Division of a corpus into shards that are equal in bytes, tokens and rows at once.

Documents with equal texts form a group, and groups are packed like vectors of
(bytes, tokens, rows): the largest first, each into the shard where the dot
product of its vector with the shard's remaining room is highest.  So a group
goes where there is room of the kind that it needs.

Packing is sequential, which no large corpus allows as a whole.  It runs in two
steps:

* groups above a fixed fraction of a shard are few, however large the corpus:
  the fraction bounds their number.  They are packed together, first.  A group
  that exceeds a whole shard is divided;
* all others are packed by many tasks at once.  Every task fills the shards in
  proportion to the room that the large groups left, so equal parts add up to
  equal shards.

Texts are read once and never shuffled, only their ids, sizes and hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table
from salesmart.operators.materialise import materialise
from salesmart.session import work_dir

# A group is large when it takes more than this fraction of a shard in any dimension;
# so there are at most 3 * LARGE_PER_SHARD large groups per shard.
LARGE_PER_SHARD = 64
# A group that exceeds a whole shard is divided into so many parts per shard.
PARTS_PER_SHARD = 4
DIMENSIONS = ["bytes", "tokens", "rows"]
# How much room in each dimension counts.  Bytes decide how long a shard takes to read, so they lead.
WEIGHTS = np.array([16.0, 1.0, 1.0])


def _pack(items: np.ndarray, room: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Shard of each item, the largest placed first; ``room`` is used up in place.

    Room counts as a fraction of the shard's ``whole`` room, so that a shard
    with little room gets its share of items of all sizes.
    """
    shards = np.empty(len(items), np.int32)
    per_room = WEIGHTS / np.maximum(whole, 1e-12)
    for at in np.argsort(-items.max(axis=1, initial=0), kind="stable").tolist():
        shard = int(((room * per_room) @ items[at]).argmax())
        room[shard] -= items[at]
        shards[at] = shard
    return shards


def _as_matrix(rows: list | pa.RecordBatch, capacity: np.ndarray) -> np.ndarray:
    """Sizes in units of one shard's capacity."""
    columns = [[r[c] for r in rows] if isinstance(rows, list) else np.asarray(rows.column(c)) for c in DIMENSIONS]
    return np.array(columns, float).T.reshape(-1, len(DIMENSIONS)) / capacity


def _sizes() -> list[Column]:
    return [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]


def _part(parts: Column) -> Column:
    """Which part of a divided group a document belongs to."""
    return F.pmod(F.xxhash64("doc_id", "number"), parts).cast("int")


def _shard_of_rows(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with the shard of their group."""
    spark = rows.sparkSession
    groups = materialise(rows.groupBy("content").agg(*_sizes()), "shard-groups")
    totals = groups.agg(*[F.sum(c).alias(c) for c in DIMENSIONS]).first()
    capacity = np.array([max(totals[c] or 0, 1) for c in DIMENSIONS]) / shards
    share = F.greatest(*[F.col(c) / F.lit(float(size)) for c, size in zip(DIMENSIONS, capacity)])
    is_large = share > 1 / LARGE_PER_SHARD

    parts = F.when(share > 1, F.ceil(share * PARTS_PER_SHARD)).otherwise(1)
    large = groups.where(is_large).select("content", parts.alias("parts"))
    parts = (rows.join(F.broadcast(large), "content").groupBy("content", "parts", _part(F.col("parts")).alias("part"))
             .agg(*_sizes()).orderBy("content", "part").collect())
    room = np.ones((shards, len(DIMENSIONS)))
    large_shards = _pack(_as_matrix(parts, capacity), room, np.ones_like(room)).tolist()
    placed: dict[int, list[int]] = {}
    for part, shard in zip(parts, large_shards):
        placed.setdefault(part["content"], [0] * part["parts"])[part["part"]] = shard
    room = np.maximum(room, 0)
    left = room / np.maximum(room.sum(axis=0), 1e-9)

    def pack_small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        room = np.zeros_like(left)
        for batch in batches:
            items = _as_matrix(batch, capacity)
            whole = left * items.sum(axis=0)
            room += whole
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(_pack(items, room, whole))],
                                             ["content", "shard"])

    small = materialise(groups.where(~is_large).mapInArrow(pack_small, "content long, shard int"), "shard-of-group")
    known = spark.createDataFrame(list(placed.items()), "content long, shards array<int>")
    marked = rows.join(F.broadcast(known), "content", "left")
    in_large = marked.where("shards is not null").withColumn("shard", F.get("shards", _part(F.size("shards"))))
    in_small = marked.where("shards is null").join(small, "content")
    return in_large.drop("shards").unionByName(in_small.drop("shards"))


def assign_shards(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text",
                  tokens: Column | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, tokens, shard, slot) for every row of ``docs``.

    ``size`` is the text's UTF-8 length plus one, for a separator; ``tokens``
    says how to count a row's tokens, by default its words.  Slots number the
    rows of a shard from 0 without gaps.  NULL counts as an empty text.  Rows
    with equal texts stay in one shard unless they exceed it; rows may share an
    id or have none.  A single text larger than a shard makes that shard larger.
    Other columns are ignored; an empty table gives an empty result.

    To write the shards, join the result to the documents and use
    ``write.partitionBy("shard")``.
    """
    spark = docs.sparkSession
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    counted = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")) if tokens is None else F.coalesce(tokens, F.lit(0))
    rows = materialise(docs.select(
        docs[id_column].alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), counted.cast("long").alias("tokens"),
        F.xxhash64(text).alias("content"), F.monotonically_increasing_id().alias("number")), "shard-rows")

    # One file holds rows of one shard, so a slot is the rows in files before plus the place in the file.
    path = work_dir(spark, "shards")
    _shard_of_rows(rows, shards).drop("content").sortWithinPartitions("shard", "number").write.partitionBy(
        "shard").parquet(path)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, size long, text_crc32 long, tokens long, shard int"
    written = spark.read.schema(schema).parquet(path).select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    before = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = written.groupBy("shard", "file").agg(F.count(F.lit(1)).alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return written.join(files, "file").select(
        "doc_id", "size", "text_crc32", "tokens", "shard", (F.col("before") + F.col("row")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document of ``documents``, in 16 shards of nearly equal size."""
    placed = assign_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))

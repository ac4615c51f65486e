"""Similarity join of texts on 5-word shingles by parity sketches.

A sketch combines the hashes of a text's shingles by XOR, so the sketches of
two texts differ only through shingles that just one of them has:

* a short bit sketch: the Hamming distance of two never exceeds the number of
  shingles they do not share, which rules out pairs without reading them;
* the same hashes dealt to blocks: a block differs only if an unshared shingle
  fell into it.  Texts are banded by size, and each band has so many blocks
  that, by the pigeonhole principle, similar texts always have equal ones.

At most ``d`` blocks of a text can be missing from a similar one.  With the
blocks of all texts in one order, rarest first, the first block that two
similar texts share is therefore among the first ``d + 1`` of each.  Texts
meet on those alone, so passages that many texts quote bring no candidates,
and no similar pair is lost.

Texts meet in two rounds.  In the first, each text meets only the first and
the previous of its block, which links most copies of a group.  In the second,
texts of a block meet whenever the links so far leave them in different
components.  Candidates that pass the bit sketches are compared exactly.

This finds the components, not every link within them.  To count the links of a
text, all texts of its component are compared, unless the links found already
join each with each.  Large components are cut into parts, and every two parts
are compared on their own, so the work spreads, but it grows with the square of
the component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.bloom import rows_with_key
from salesmart.llm.tables import read_table
from salesmart.llm.text_arrays import BYTE_VALUES, LOWER, RangeHash, mix, text_groups, word_bounds
from salesmart.operators.components import connected_components
from salesmart.operators.materialise import materialise

SHINGLE_WORDS = 5
# Two texts are linked when SHARED / OF of all their shingles are common.
SHARED, OF = 75, 100
SKETCH_WORDS = 16
# Blocks per shingle of the band's largest text. More make similar texts agree in more blocks, and more keys to shuffle.
BLOCKS_PER_SHINGLE = 0.6
# Texts and shingles that a part of a component holds, about, while its links are counted.
PART_TEXTS, PART_SHINGLES = 500, 500_000
# The low bits of a block's key hold its band.
BAND_BITS = 5


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, an empty one has none."""
    for _, _, data, offsets in text_groups(column):
        data = LOWER[data]
        starts, ends = word_bounds(data, offsets)
        windows = RangeHash(RangeHash(BYTE_VALUES[data])(starts, ends))
        first = np.searchsorted(starts, offsets)
        at = np.arange(max(len(starts) - SHINGLE_WORDS + 1, 0))
        hashes = windows(at, at + SHINGLE_WORDS)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(hashes[a:b - SHINGLE_WORDS + 1])
            else:
                yield windows(np.array([a]), np.array([b])) if b > a else hashes[:0]


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets share enough of their union."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return OF * common >= SHARED * (len(a) + len(b) - common)


def _band(size: float) -> int:
    return max(6, math.ceil(math.log2(size)))


def _blocks(band: int) -> int:
    """Blocks for texts of up to 2**band shingles; in the lowest band hardly ever two shingles of a text share one."""
    return 4096 if band == 6 else math.ceil(BLOCKS_PER_SHINGLE * 2 ** band)


def most_unshared(size: int, partner: int) -> int:
    """How many shingles of two similar texts of these sizes can belong to just one of them."""
    return (size + partner) * (OF - SHARED) // (OF + SHARED)


def block_keys(shingles: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Keys of the filled blocks in the text's own band and, where larger partners fall into it, the next.

    With each goes the number of keys, counted from the most frequent, on which the text need not meet others.
    """
    size = len(shingles)
    largest = size * OF // SHARED
    found = []
    for band in sorted({_band(size), _band(largest)}):
        block = ((shingles >> np.uint64(32)) * np.uint64(_blocks(band))) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        parity = np.bitwise_xor.reduceat(mix(shingles), starts)
        keys = mix(parity + mix(block[starts] + np.uint64(1))) >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS)
        found.append((keys | np.uint64(band), len(keys) - 1 - most_unshared(size, min(largest, 2 ** band))))
    return found


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """One parity bit per hash value modulo the sketch's length."""
    parity = np.bincount((shingles % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def _class_of(shingles: np.ndarray) -> int:
    """Number of a set: all 64 bits of its total, so different sets hardly ever share one."""
    total = mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
    return int(mix(np.array([total])).view(np.int64)[0])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size and class of each text; band, spare keys and bits only for the first text of a class in the task."""
    met = set()
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            sizes, classes, bands, spare, bits = [], [], [], [], []
            for shingles in shingle_sets(part.column(1)):
                number = _class_of(shingles) if len(shingles) else None
                new = number is not None and number not in met
                met.add(number)
                sizes.append(len(shingles))
                classes.append(number)
                bands.append(_band(len(shingles)) if new else None)
                spare.append([unused for _, unused in block_keys(shingles)] if new else None)
                bits.append(bit_sketch(shingles) if new else None)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(bands, pa.int64()),
                 pa.array(spare, longs), pa.array(bits, longs)], ["doc_id", "n_shingles", "class", "band", "spare", "bits"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Block keys of the first text of each class in the task."""
    met = set()
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            keys, classes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for shingles in shingle_sets(batch.slice(first, 1000).column(0)):
                if len(shingles) and (number := _class_of(shingles)) not in met:
                    met.add(number)
                    found = block_keys(shingles)
                    keys += [k for k, _ in found]
                    classes.append(np.full(sum(len(k) for k, _ in found), number))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(classes))], ["key", "class"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key, those whose key several classes have, each once."""
    # The classes of the last key stay, since more may follow; the first ``given`` rows were returned before.
    key, number, given = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for batch in batches:
        key, number = (np.r_[held, np.asarray(batch.column(i))] for i, held in enumerate((key, number)))
        order = np.lexsort((number, key))
        key, number = key[order], number[order]
        new = np.r_[True, (key[1:] != key[:-1]) | (number[1:] != number[:-1])][:len(key)]
        key, number, order = key[new], number[new], order[new]
        follows = np.r_[False, key[1:] == key[:-1], False]
        kept = np.flatnonzero((follows[:-1] | follows[1:])[:len(key)] & (order >= given))
        yield pa.RecordBatch.from_arrays([pa.array(key[kept]), pa.array(number[kept])], ["key", "class"])
        last = key == key[-1:]
        key, number = key[last], number[last]
        given = len(key) if len(key) > 1 else 0


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            linked = [similar(x, y) for x, y in zip(shingle_sets(part.column(2)), shingle_sets(part.column(3)))]
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _may_link(a: str, b: str) -> Column:
    """Whether size and bit sketch of two classes allow a link."""
    distance = sum((F.bit_count(F.col(f"bits_{a}")[i].bitwiseXOR(F.col(f"bits_{b}")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    size_a, size_b = F.col(f"size_{a}"), F.col(f"size_{b}")
    return ((F.least(size_a, size_b) * OF >= F.greatest(size_a, size_b) * SHARED)
            & (distance * (OF + SHARED) <= (size_a + size_b) * (OF - SHARED)))


def _meeting_keys(source: DataFrame, classes: DataFrame) -> DataFrame:
    """(key, class): the blocks on which each class has to meet others, without those that no other class has."""
    shared = materialise(source.select("text").mapInArrow(_keys, "key long, class long").repartition("key")
                         .sortWithinPartitions("key").mapInArrow(_shared, "key long, class long"), "shared-blocks")
    holders = shared.groupBy("key").agg(F.count(F.lit(1)).alias("holders"))
    band = F.col("key").bitwiseAND(2 ** BAND_BITS - 1)
    by_frequency = Window.partitionBy("class", band).orderBy(F.desc("holders"), F.desc("key"))
    return materialise(
        shared.join(holders, "key").withColumn("place", F.row_number().over(by_frequency))
        .join(classes.select("class", "band", "spare"), "class")
        .where(F.col("place") > F.element_at("spare", (band - F.col("band") + 1).cast("int")))
        .select("key", "class"), "meeting-blocks")


def _first_pairs(meeting: DataFrame) -> DataFrame:
    """Each class with the first and the previous class of its blocks."""
    in_block = Window.partitionBy("key").orderBy("class")
    return meeting.select(
        "class", F.first("class").over(in_block).alias("head"), F.lag("class").over(in_block).alias("before")).select(
        F.explode(F.array("head", "before")).alias("a"), F.col("class").alias("b")).where("a < b").distinct()


def _remaining_pairs(meeting: DataFrame, classes: DataFrame, components: DataFrame) -> DataFrame:
    """All pairs of classes that share a block, lie in different components and may be linked.

    Within a block, the classes outside its main component meet all others; those of the main one never meet.
    """
    placed = meeting.join(components.withColumnRenamed("node", "class"), "class", "left").select(
        "key", "class", F.coalesce("component", "class").alias("component"))
    mixed = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("members")).groupBy("key").agg(
        F.max_by("component", F.struct("members", "component")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    placed = materialise(placed.join(mixed.select("key", "main"), "key").join(
        classes.select("class", "size", "bits"), "class"), "mixed-blocks")
    sides = [placed.select("key", "main", *(F.col(c).alias(f"{c}_{side}") for c in ("class", "component", "size", "bits")))
             for side in "ab"]
    apart = (F.col("component_b") == F.col("main")) | (F.col("component_a") < F.col("component_b"))
    return sides[0].where("component_a <> main").join(sides[1].drop("main").withColumnRenamed("key", "key_b"), (
        F.col("key") == F.col("key_b")) & apart & _may_link("a", "b")).select(
        F.least("class_a", "class_b").alias("a"), F.greatest("class_a", "class_b").alias("b")).distinct()


def _links(source: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose bit sketches allow a link and whose texts confirm it."""
    sides = [classes.select(F.col("class").alias(s), F.col("first_id").alias(f"id_{s}"), F.col("size").alias(f"size_{s}"),
                            F.col("bits").alias(f"bits_{s}")) for s in "ab"]
    candidates = materialise(
        pairs.join(sides[0], "a").join(sides[1], "b")
        .where(_may_link("a", "b"))
        .select("a", "b", "id_a", "id_b"), "similar-candidates")
    wanted = materialise(candidates.select(F.explode(F.array("id_a", "id_b")).alias("doc_id")).distinct(), "candidate-ids")
    texts = rows_with_key(source, "doc_id", wanted).join(wanted, "doc_id")
    texts = materialise(texts.dropDuplicates(["doc_id"]), "candidate-texts")
    return materialise(
        candidates.join(texts.select(F.col("doc_id").alias("id_a"), F.col("text").alias("text_a")), "id_a")
        .join(texts.select(F.col("doc_id").alias("id_b"), F.col("text").alias("text_b")), "id_b")
        .select("a", "b", "text_a", "text_b").mapInArrow(_verified, "a long, b long"), "similar-links")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Class and shingles of each text that has any."""
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            sets = [s for s in shingle_sets(batch.slice(first, 500).column(0)) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array([_class_of(s) for s in sets], pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], ["class", "shingles"])


def _partners(table: pa.Table) -> pa.Table:
    """Rows similar to each class, other than its own, between two parts of a component or within one.

    Sets of one component are mostly alike, so each is held as its difference from the first set, unless that is no
    shorter.  Two sets then differ in what only one of the two differences has, and a shingle in a single difference
    cannot be in both.
    """
    part, copies = np.asarray(table["part"]), np.asarray(table["copies"])
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    changes = [np.setxor1d(s, sets[0], assume_unique=True) for s in sets]
    if sum(map(len, changes)) > sizes.sum():
        changes = sets
    changed = np.array([len(c) for c in changes])
    _, number, holders = np.unique(np.concatenate(changes), return_inverse=True, return_counts=True)
    # The number after the last stands for none; it ends each set, so that no set is empty.
    numbers = [np.r_[n[holders[n] > 1], len(holders)] for n in np.split(number, np.cumsum(changed)[:-1])]
    left, right = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
    others, starts = np.concatenate([numbers[i] for i in right]), np.r_[0, np.cumsum([len(numbers[i]) for i in right])[:-1]]
    found, held = np.zeros(len(sets), np.int64), np.zeros(len(holders) + 1, np.int32)
    for i in left:
        held[numbers[i][:-1]] = 1
        unshared = changed[i] + changed[right] - 2 * np.add.reduceat(held[others], starts)
        held[numbers[i]] = 0
        linked = (unshared * (OF + SHARED) <= (sizes[i] + sizes[right]) * (OF - SHARED)) & (right != i)
        found[i] += copies[right[linked]].sum()
        if part[i] != part[right[0]]:
            found[right[linked]] += copies[i]
    return pa.table({"class": table["class"], "partners": pa.array(found)})


def _count_partners(source: DataFrame, members: DataFrame) -> DataFrame:
    """(class, partners): how many rows of other classes are similar, from all pairs of each component in ``members``."""
    wanted = materialise(members.select(F.col("first_id").alias("doc_id")).distinct(), "linked-ids")
    sets = rows_with_key(source, "doc_id", wanted).join(wanted, "doc_id").select("text").mapInArrow(
        _sets, "class long, shingles binary").dropDuplicates(["class"])
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = members.join(sets, "class").withColumn("part", F.pmod(F.xxhash64("class"), "parts")).withColumn("other", other)
    return dealt.select("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                        "class", "part", "copies", "shingles").groupBy("component", "low", "high").applyInArrow(
        _partners, "class long, partners long").groupBy("class").agg(F.sum("partners").alias("partners"))


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   count_links: bool = True) -> DataFrame:
    """Set size, component and number of links of every row.

    ``component_id`` is the smallest id reachable by links; ``n_links`` counts
    the other rows whose text is similar or equal, and is left out without
    ``count_links``.  NULL, empty and blank texts have no shingles and stand
    alone; equal texts share a component; rows sharing an id are each returned.
    An empty table gives an empty result; other columns are ignored.
    """
    source = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    key_type = source.schema["doc_id"].dataType.simpleString()
    sketched = materialise(source.mapInArrow(
        _sketches, f"doc_id {key_type}, n_shingles long, class long, band long, spare array<long>, bits array<long>"), "sketches")
    classes = materialise(
        sketched.where("class is not null").groupBy("class").agg(
            F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("size"), F.max("band").alias("band"),
            F.first("spare", True).alias("spare"), F.first("bits", True).alias("bits"), F.count(F.lit(1)).alias("copies")),
        "classes")

    meeting = _meeting_keys(source, classes)
    links = _links(source, classes, _first_pairs(meeting))
    links = links.unionByName(_links(source, classes, _remaining_pairs(meeting, classes, connected_components(links))))
    found = connected_components(links).withColumnRenamed("node", "class")
    grouped = classes.join(found, "class", "left").select(
        "class", "first_id", "size", "copies", F.coalesce("component", "class").alias("component"))
    components = grouped.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("members"), F.sum("size").alias("shingles"),
        F.sum("copies").alias("rows"))
    rows = sketched.select("doc_id", "n_shingles", "class")
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    if not count_links:
        per_class = grouped.join(components, "component").select("class", "component_id")
        return rows.join(per_class, "class", "left").select("doc_id", "n_shingles", component_id)

    known = links.join(found, links["a"] == found["class"]).groupBy("component").agg(F.count(F.lit(1)).alias("known"))
    per_class = materialise(grouped.join(components.join(known, "component", "left"), "component").withColumn(
        "complete", F.coalesce("known", F.lit(0)) * 2 == F.col("members") * (F.col("members") - 1)), "grouped-classes")
    parts = F.greatest(F.ceil(F.col("members") / PART_TEXTS), F.ceil(F.col("shingles") / PART_SHINGLES)).alias("parts")
    partners = _count_partners(source, per_class.where("not complete").select(
        "class", "first_id", "component", "copies", parts))
    per_class = per_class.join(partners, "class", "left").select("class", "component_id", F.when(
        F.col("complete"), F.col("rows")).otherwise(F.col("copies") + F.col("partners")).alias("alike"))
    return rows.join(per_class, "class", "left").select(
        "doc_id", "n_shingles", component_id, F.coalesce(F.col("alike") - 1, F.lit(0)).alias("n_links"))


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of ``documents``."""
    return similar_groups(read_table(spark, folder, "documents"))

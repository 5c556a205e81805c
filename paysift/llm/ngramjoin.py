"""Similarity join of texts on their word n-grams, by parity sketches.

A text is the set of its distinct shingles.  Its sketch is a long string of bits in
which every shingle flips one, so the sketches of two sets differ in at most as many
bits as the sets have elements that only one of them has.  Two sets that are similar
enough differ in few elements for their size; with the sketch cut into more parts than
that, some part has no differing bit.  Texts of about the same size are therefore
joined on the parts of their sketches, and what meets is compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.arrowmap import add_text_columns
from paysift.llm.components import connected_components, written
from paysift.llm.neardup import shingles
from paysift.llm.wordhash import Words, byte_class, mix, text_slices

SHINGLE_WORDS = 3
#: Least similarity in percent: shared shingles of all shingles of both texts.
MIN_PERCENT = 90
#: A size band ends where sizes have grown by this share.
BAND_GROWTH = 0.25
#: Texts of a part that one task compares with as many others.
BLOCK = 512

#: Words are runs of anything but ASCII white space; A-Z count as a-z.
FOLDED_WORDS = byte_class(b" \t\n\x0b\x0c\r", fold_case=True)


def size_bands(largest: int) -> np.ndarray:
    """First size of each band, up to one beyond ``largest``."""
    firsts = [1]
    while firsts[-1] <= largest:
        firsts.append(firsts[-1] + max(1, int(firsts[-1] * BAND_GROWTH)))
    return np.array(firsts)


def most_differing(size: np.ndarray, percent: int) -> np.ndarray:
    """The most elements that only one of two similar sets has, if neither has more than ``size``."""
    return (100 - percent) * 2 * size // (100 + percent)


def part_keys(doc: np.ndarray, found: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of sets given as (set, shingle) pairs: set numbers and keys.

    Every set is sketched for its own size band and for those of larger sets that can be
    similar to it.  Where at most t elements can differ, all but t of the parts hold the
    same shingles in both sets.  A part with a single shingle or none says little, and
    such a text would meet many others in it.  So those parts only count if there are
    so many that all equal parts could be among them.
    """
    firsts = size_bands(int(sizes.max(initial=0)) * 100 // percent + 1)
    low = np.searchsorted(firsts, sizes, side="right") - 1
    high = np.searchsorted(firsts, sizes * 100 // percent, side="right") - 1
    owners, keys = [], []
    for step in range(int((high - low).max(initial=-1)) + 1):
        sketched = (low + step <= high) & (sizes > 0)
        band = np.where(sketched, low + step, 0)
        differ = most_differing(firsts[band + 1] - 1, percent)
        parts = np.where(sketched, differ + 1 + (differ > 0) * (1 + differ // 50), 0)
        first = np.concatenate([[0], np.cumsum(parts)])
        mine = sketched[doc]
        owner, shingle = doc[mine], found[mine]
        slot = first[owner] + (mix(shingle ^ np.uint64(0x2545F4914F6CDD1D)) % parts[owner].astype(np.uint64)).astype(np.int64)
        # The bits that are set in a part are hashed together: a bit flipped twice cancels out.
        sketch = np.zeros(first[-1], dtype=np.uint64)
        np.bitwise_xor.at(sketch, slot, mix(shingle))
        weak = np.bincount(slot, minlength=first[-1]) < 2
        of = np.repeat(np.arange(len(sizes)), parts)
        many = np.bincount(of, weights=weak, minlength=len(sizes)) >= parts - differ
        used = ~weak | many[of]
        place = (np.arange(first[-1]) - first[of]).astype(np.uint64) + (band[of].astype(np.uint64) << np.uint64(32))
        owners.append(of[used])
        keys.append(mix(sketch + mix(place))[used])
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(owners), np.concatenate(keys)


def _lists(owner: np.ndarray, values: np.ndarray, documents: int) -> pa.Array:
    """Values as one list per document; owners need not be in order."""
    order = np.argsort(owner, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=documents))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[order].view(np.int64)))


def _sketch(length: int, percent: int):
    def run(texts: pa.Array) -> list[pa.Array]:
        sizes, one, two, keys = [], [], [], []
        for _, data, offsets in text_slices(texts):
            documents = len(offsets) - 1
            doc, found, _ = shingles(Words(data, offsets, FOLDED_WORDS), length)
            size = np.bincount(doc, minlength=documents)
            # Sums over the set are equal for equal sets, whatever the order.
            sums = np.zeros((2, documents), dtype=np.uint64)
            np.add.at(sums[0], doc, mix(found))
            np.add.at(sums[1], doc, mix(found ^ np.uint64(0x9E3779B97F4A7C15)))
            sizes.append(size)
            one.append(sums[0])
            two.append(sums[1])
            keys.append(_lists(*part_keys(doc, found, size, percent), documents))
        joined = lambda parts: np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)
        return [pa.array(joined(sizes)), pa.array(joined(one)), pa.array(joined(two)), pa.concat_arrays(keys) if keys else pa.array([], pa.list_(pa.int64()))]

    return run


def bit_sketches(doc: np.ndarray, found: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parity sketches with at least two bits for each shingle: 64-bit words, and the number of words of each set.

    The numbers are powers of two, so that a long sketch folds into a short one.
    """
    words = 1 << np.ceil(np.log2(np.maximum(sizes, 32) / 32)).astype(np.int64)
    first, h = np.concatenate([[0], np.cumsum(words)]), mix(found)
    out = np.zeros(first[-1], dtype=np.uint64)
    np.bitwise_xor.at(out, first[doc] + ((h >> np.uint64(6)).astype(np.int64) & (words[doc] - 1)), np.uint64(1) << (h & np.uint64(63)))
    return out, words


def _sets(length: int):
    """The sorted shingles of each text, and its parity sketch."""

    def run(texts: pa.Array) -> list[pa.Array]:
        sets, sketches = [], []
        for _, data, offsets in text_slices(texts):
            documents = len(offsets) - 1
            doc, found, _ = shingles(Words(data, offsets, FOLDED_WORDS), length)
            bits, words = bit_sketches(doc, found, np.bincount(doc, minlength=documents))
            sets.append(_lists(doc, found, documents))
            sketches.append(_lists(np.repeat(np.arange(documents), words), bits, documents))
        return [pa.concat_arrays(x) if x else pa.array([], pa.list_(pa.int64())) for x in (sets, sketches)]

    return run


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """True if two sets of distinct values share at least so many percent of their union."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar."""

    def compare(batches):
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            keep = [similar(np.asarray(left[i].values), np.asarray(right[i].values), percent) for i in range(batch.num_rows)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    one, two = (sets.select(F.col("row").alias(c), F.col("shingles").alias(f"set_{c}")) for c in ("a", "b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "set_a", "set_b").mapInArrow(compare, "a bigint, b bigint")


def _folded(sketches: pa.ChunkedArray) -> np.ndarray:
    """Sketches as rows of equal length, that of the shortest."""
    rows = [np.asarray(s.values).view(np.uint64) for s in sketches]
    words = min(map(len, rows))
    return np.array([np.bitwise_xor.reduce(r.reshape(-1, words), axis=0) for r in rows])


def _near_pairs(table: pa.Table, percent: int):
    """For each text of the first block, the texts of the second that have another class and whose sketch allows that they are similar."""
    component, size, block = (table.column(c).to_numpy() for c in ("component", "size", "block"))
    sketches, second = _folded(table.column("sketch")), np.flatnonzero(block == block.max())
    for i in np.flatnonzero(block == block.min()):
        others = second[component[second] != component[i]]
        differ = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        yield i, others[differ * (100 + percent) <= (100 - percent) * (size[others] + size[i])]


def _near_rows(table: pa.Table, percent: int) -> pa.Table:
    """The texts that may be similar to one of another class."""
    near = np.zeros(table.num_rows, dtype=bool)
    for i, others in _near_pairs(table, percent):
        near[others] = True
        near[i] |= len(others) > 0
    return table.select(["part", "row"]).filter(pa.array(near))


def _join_classes(table: pa.Table, percent: int) -> pa.Table:
    """Links that join classes, between two blocks of texts that share a part, or within one.

    No pair is compared once its classes are joined, so a large group costs no more
    links than it has members.
    """
    row, component = (table.column(c).to_numpy() for c in ("row", "component"))
    sets, links = [np.asarray(s.values) for s in table.column("shingles")], []
    leader = {int(c): int(c) for c in component}

    def find(c: int) -> int:
        while leader[c] != c:
            leader[c] = c = leader[leader[c]]
        return c

    for i, others in _near_pairs(table, percent):
        for j in others:
            a, b = find(int(component[i])), find(int(component[j]))
            if a != b and similar(sets[i], sets[j], percent):
                leader[a] = b
                links.append((row[i], row[j]))
    return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})


def _blocks(placed: DataFrame, sets: DataFrame, least: int):
    """The texts of each part (part, row, component) with at least so many of them and several classes, grouped into pairs of blocks."""
    apart = placed.groupBy("part").agg(F.count(F.lit(1)).alias("count"), F.min("component").alias("low"), F.max("component").alias("high"))
    apart = written(apart.where(f"low < high and count >= {least}").select("part", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "apart")
    block = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    dealt = placed.join(apart, "part").select("part", "row", "component", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.join(sets, "row").withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})
    return dealt.groupBy("part", "one", "two")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per input row: id, n_shingles, component_id.

    Two texts are linked if they share at least ``min_percent`` of all their distinct
    shingles of ``length`` words; linked texts, directly or through others, have the same
    component_id, their smallest id.  A text of fewer words is one shingle.  Words are
    separated by ASCII white space, and A-Z count as a-z.  Null texts and texts without
    words have no shingles and are linked with nothing.  Of rows that repeat an id each
    counts by itself; null ids come last.  Other columns of the input are ignored.

    Texts with equal sets are settled first, so copies cost nothing further.  Each text
    is compared with the first text of every sketch part it shares, which joins most of a
    large group.  Then the texts of a part that are still in different classes are compared
    with each other, first by short sketches, and exactly where those differ little enough,
    so no link between different classes is lost.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("u"), F.xxhash64(F.lit(1), F.col(id_col), F.col(text_col)).alias("v"))
    sketched = add_text_columns(texts, "text", "size long, one long, two long, keys array<long>", _sketch(length, min_percent))
    sketched = written(sketched.drop("text").withColumn("row", F.monotonically_increasing_id()), "sketches")
    worded = sketched.where("size > 0")
    distinct = written(worded.groupBy("one", "two", "size").agg(F.min("row").alias("row")), "distinct")
    members = worded.join(distinct.select("row"), "row", "left_semi").select(F.explode("keys").alias("part"), "row")
    shared = written(members.groupBy("part").agg(F.min("row").alias("head"), F.max("row").alias("last")).where("head < last").select("part", "head"), "shared")
    members = written(members.join(shared, "part"), "members")

    needed = sketched.select("row", "u", "v").join(members.select("row").distinct(), "row", "left_semi")
    sets = texts.join(needed, ["u", "v"]).select("row", "text").dropDuplicates(["row"])
    sets = add_text_columns(sets, "text", "shingles array<long>, sketch array<long>", _sets(length))
    sets = written(sets.select("row", F.size("shingles").alias("size"), "shingles", "sketch"), "shingles")
    links = written(_verify(members.where("head < row").select(F.col("head").alias("a"), F.col("row").alias("b")).distinct(), sets, min_percent), "links")
    classes = connected_components(links).withColumnRenamed("node", "row")

    placed = members.join(classes, "row", "left").select("part", "row", F.coalesce("component", "row").alias("component"))
    near = _blocks(placed, sets.drop("shingles"), 3).applyInArrow(lambda table: _near_rows(table, min_percent), "part bigint, row bigint")
    near = placed.join(written(near.distinct(), "near"), ["part", "row"], "left_semi")
    more = _blocks(near, sets, 2).applyInArrow(lambda table: _join_classes(table, min_percent), "a bigint, b bigint")
    classes = connected_components(links.unionByName(written(more, "links"))).withColumnRenamed("node", "row")

    classes = written(distinct.join(classes, "row", "left").select("one", "two", "size", F.coalesce("component", "row").alias("component")), "classes")
    placed = worded.join(classes, ["one", "two", "size"]).select("id", "size", "component")
    placed = written(placed.unionByName(sketched.where("size = 0").select("id", "size", F.col("row").alias("component"))), "placed")
    first = written(placed.groupBy("component").agg(F.min("id").alias("component_id")), "first")
    return placed.join(first, "component").select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")

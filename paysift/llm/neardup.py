"""Near-duplicate documents by ProbMinHash, banding and verification.

A document is the weighted set of its five-word shingles, weighted by how often
each occurs.  Every shingle sends out arrivals of a Poisson process whose rate is
its weight, each to another component of the signature, and stops as soon as it
can no longer be first anywhere.  Two documents agree in a component with a
probability equal to their probability Jaccard similarity.  Documents that agree
in a whole band of components are candidates, and candidates are compared on
their exact shingle counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.arrowmap import add_text_columns
from paysift.llm.components import connected_components, written
from paysift.llm.wordhash import Words, mix, text_slices

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Components of a signature: a prime, so that every step through them visits all.
COMPONENTS = 127
#: Components per band; 21 bands find a pair of similarity 0.8 with a probability of 0.998.
BAND = 6
#: Members of a bucket that all others are compared with.
HEADS = 4
#: Members of a bucket that one task compares with as many others.
BLOCK = 1024


def shingles(words: Words, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, hash and count of every distinct shingle; a document of fewer words is one shingle."""
    at, found = words.windows(length)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < length))
    found = np.concatenate([found, words.range_hash(words.first[short], words.first[short + 1])])
    doc = np.concatenate([words.doc[at], short])
    order = np.lexsort((found, doc))
    doc, found = doc[order], found[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])
    begin = np.flatnonzero(new)
    return doc[begin], found[begin], np.diff(np.append(begin, len(doc)))


def signatures(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, documents: int, components: int = COMPONENTS) -> np.ndarray:
    """ProbMinHash: for each document and component the element that arrives there first.

    An element visits the components in an order of its own, at times whose gaps
    are exponential with the rate of the components still unvisited.  It drops out
    once its time is past the latest first arrival of its document.
    """
    first = np.full(documents * components, np.inf)
    winner = np.zeros(documents * components, dtype=np.uint64)
    place = (mix(element ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(components)).astype(np.int64)
    stride = (mix(element ^ np.uint64(0x14057B7EF767814F)) % np.uint64(components - 1)).astype(np.int64) + 1
    time = np.zeros(len(element))
    for visit in range(components):
        draw = mix(element + np.uint64((visit + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        uniform = ((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
        time = time - np.log(uniform) / (weight * (components - visit))
        slot = doc * components + (place + visit * stride) % components
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        winner[slot[won]] = element[won]
        latest = first.reshape(documents, components).max(axis=1)
        going = time < latest[doc]
        if not going.any():
            break
        doc, element, weight, place, stride, time = (x[going] for x in (doc, element, weight, place, stride, time))
    return winner.reshape(documents, components)


def bands(winner: np.ndarray, band: int = BAND) -> np.ndarray:
    """One hash per document and band of components."""
    out = []
    for start in range(0, winner.shape[1] - band + 1, band):
        h = np.full(len(winner), start, dtype=np.uint64)
        for i in range(start, start + band):
            h = mix(h * np.uint64(0x9E3779B97F4A7C15) + winner[:, i])
        out.append(h)
    return np.column_stack(out).view(np.int64)


def _lists(flat: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(flat))


def _sign(texts: pa.Array) -> list[pa.Array]:
    one, two, found = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), []
    for row, data, offsets in text_slices(texts):
        words, documents = Words(data, offsets), len(offsets) - 1
        lo, hi = words.first[:-1], words.first[1:]
        one[row : row + documents] = words.range_hash(lo, hi).view(np.int64)
        two[row : row + documents] = words.check_hash(lo, hi).view(np.int64)
        keys = bands(signatures(*shingles(words), documents))
        sizes = np.where(hi > lo, keys.shape[1], 0)
        found.append(_lists(keys[hi > lo].ravel(), sizes))
    return [pa.array(one), pa.array(two), pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int64()))]


def _count_shingles(texts: pa.Array) -> list[pa.Array]:
    """Shingle hashes of each text, and their counts unless all are 1."""
    hashes, counts = [], []
    for _, data, offsets in text_slices(texts):
        doc, found, weight = shingles(Words(data, offsets))
        sizes = np.bincount(doc, minlength=len(offsets) - 1)
        hashes.append(_lists((found >> np.uint64(32)).astype(np.uint32).view(np.int32), sizes))
        repeats = np.bincount(doc, weights=weight > 1, minlength=len(sizes)) > 0
        counts.append(_lists(weight[repeats[doc]].astype(np.int32), np.where(repeats, sizes, 0)))
    return [pa.concat_arrays(x) if x else pa.array([], pa.list_(pa.int32())) for x in (hashes, counts)]


def probability_jaccard(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """Similarity of two weighted sets, given as elements and weights; no weights mean 1 each.

    The sum, over common elements i, of 1 / sum_j max(x_j / x_i, y_j / y_i).  Sorting
    by x_i / y_i turns the inner sums into prefix sums.
    """
    if not len(x) and not len(y):
        both = len(np.intersect1d(a, b, assume_unique=True))
        return both / (len(a) + len(b) - both)
    x, y = x if len(x) else np.ones(len(a)), y if len(y) else np.ones(len(b))
    every = np.union1d(a, b)
    p, q = np.zeros(len(every)), np.zeros(len(every))
    np.add.at(p, np.searchsorted(every, a), x)
    np.add.at(q, np.searchsorted(every, b), y)
    with np.errstate(divide="ignore"):
        ratio = p / q
    order = np.argsort(ratio, kind="stable")
    p, q = p[order], q[order]
    # max(x_j / x_i, y_j / y_i) is the first from the place on where x_j / y_j >= x_i / y_i.
    above, below = np.cumsum(p[::-1])[::-1], np.concatenate([[0.0], np.cumsum(q)[:-1]])
    common = (p > 0) & (q > 0)
    return float(np.sum(1 / (above[common] / p[common] + below[common] / q[common])))


def _verify(pairs: DataFrame, counted: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs (a, b) that are at least so similar."""
    left = counted.select(F.col("row").alias("a"), F.col("hashes").alias("ha"), F.col("counts").alias("ca"))
    right = counted.select(F.col("row").alias("b"), F.col("hashes").alias("hb"), F.col("counts").alias("cb"))

    def compare(batches):
        for batch in batches:
            ha, ca, hb, cb = (batch.column(i) for i in range(2, 6))
            keep = [
                probability_jaccard(*(np.asarray(c[i].values) for c in (ha, ca, hb, cb))) >= min_similarity for i in range(batch.num_rows)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "ha", "ca", "hb", "cb")
    return joined.mapInArrow(compare, "a bigint, b bigint")


def _link_classes(table: pa.Table, min_similarity: float, columns: int = 4096) -> pa.Table:
    """One link for each two classes with similar members, between two blocks of a bucket or within one.

    The counts of common shingles of all pairs are a matrix product.  For repeated
    shingles it only gives an upper bound, which picks the pairs to compare exactly.
    """
    row, component, block = (table.column(c).to_numpy() for c in ("row", "component", "block"))
    sets = [(np.asarray(h.values), np.asarray(c.values)) for h, c in zip(table.column("hashes"), table.column("counts"))]
    sizes = np.array([len(h) for h, _ in sets])
    owner, (vocabulary, word) = np.repeat(np.arange(len(sets)), sizes), np.unique(np.concatenate([h for h, _ in sets]), return_inverse=True)
    share = np.concatenate([c / c.sum() if len(c) else np.full(len(h), 1 / len(h)) for h, c in sets])
    often = np.bincount(word)[word] > 1
    owner, share, word = owner[often], share[often], np.unique(word[often], return_inverse=True)[1]
    one, two = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    common, mass = np.zeros((len(one), len(two)), np.float32), np.zeros((len(one), len(two)), np.float32)
    back = np.zeros_like(mass)
    weighted = np.array([len(c) > 0 for _, c in sets])
    order = np.argsort(word, kind="stable")
    owner, share, word = owner[order], share[order], word[order]
    for start in range(0, word[-1] + 1 if len(word) else 0, columns):
        part = slice(*np.searchsorted(word, [start, start + columns]))
        has = np.zeros((len(sets), columns), np.float32)
        has[owner[part], word[part] - start] = 1
        common += has[one] @ has[two].T
        if weighted.any():
            part_of = np.zeros_like(has)
            part_of[owner[part], word[part] - start] = share[part]
            mass += part_of[one] @ has[two].T
            back += has[one] @ part_of[two].T
    similar = common / (sizes[one][:, None] + sizes[two] - common) >= min_similarity - 1e-6
    apart = component[one][:, None] != component[two]
    unsure = (weighted[one][:, None] | weighted[two]) & apart
    similar &= ~unsure & apart
    for i, j in np.argwhere(unsure & (np.minimum(mass, back) >= min_similarity - 1e-3)):
        similar[i, j] = probability_jaccard(*sets[one[i]], *sets[two[j]]) >= min_similarity
    i, j = np.nonzero(similar)
    a, b = one[i], two[j]
    classes = np.sort(np.column_stack([component[a], component[b]]), axis=1)
    first = np.unique(classes, axis=0, return_index=True)[1] if len(a) else []
    return pa.table({"a": pa.array(row[a][first], pa.int64()), "b": pa.array(row[b][first], pa.int64())})


def _identity(id_col: str, text_col: str) -> list:
    """128 bits that tell rows apart by id and text."""
    return [F.xxhash64(id_col, text_col).alias("u"), F.xxhash64(F.lit(1), F.col(id_col), F.col(text_col)).alias("v")]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per input row: id, class_id, class_size, kept.

    Documents with a similarity of at least min_similarity are linked, and linked
    documents share a class, named by its smallest id; one row of each class, one
    with that id, is kept.  Texts of the same words are always linked.  Null texts
    and texts without words are classes of their own.  Words are separated by ASCII
    white space.  Other columns of the input are ignored.

    Texts of equal words are settled first, so copies cost nothing further.  In a
    band's bucket all documents are compared with up to HEADS of them, which links a
    large group without all its pairs.  Afterwards the members of a bucket that are
    still in different classes are compared with each other, block by block, so that
    no candidate link between classes is lost; only links that join classes leave a task.
    """
    return _classes(docs, id_col, text_col, min_similarity).drop("u", "v").withColumnRenamed("id", id_col)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The documents, with their columns, without all but one of each class of near duplicates."""
    stay = _classes(docs, id_col, text_col, min_similarity).where("kept").select("u", "v")
    rows = docs.select(F.struct("*").alias("document"), *_identity(id_col, text_col))
    return rows.join(stay, ["u", "v"], "left_semi").dropDuplicates(["u", "v"]).select("document.*")


def _classes(docs: DataFrame, id_col: str, text_col: str, min_similarity: float) -> DataFrame:
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *_identity(id_col, text_col))
    signed = add_text_columns(texts, "text", "one long, two long, bands array<long>", _sign)
    signed = written(signed.select("id", "u", "v", "one", "two", "bands", F.monotonically_increasing_id().alias("row")), "signatures")
    worded = signed.where(F.size("bands") > 0)
    # Aggregates are written before they are joined on their keys, so that a large group is not joined in one task.
    distinct = written(worded.groupBy("one", "two").agg(F.min("row").alias("row")), "distinct")
    members = written(
        worded.join(distinct.select("row"), "row").select("row", F.posexplode("bands").alias("band", "value")), "buckets"
    )
    crowded = members.groupBy("band", "value").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last")
    members = written(members.join(written(crowded.select("band", "value"), "crowded"), ["band", "value"]), "candidates")
    heads = members.groupBy("band", "value", F.pmod(F.xxhash64("row"), F.lit(HEADS)).alias("slot")).agg(F.min("row").alias("head"))

    needed = signed.select("row", "u", "v").join(members.select("row").distinct(), "row")
    counted = texts.join(needed, ["u", "v"])
    counted = add_text_columns(counted.select("row", "text"), "text", "hashes array<int>, counts array<int>", _count_shingles)
    counted = written(counted.select("row", "hashes", "counts"), "shingles")

    to_head = written(
        members.join(written(heads, "heads"), ["band", "value"]).where("head <> row").select(F.least("head", "row").alias("a"), F.greatest("head", "row").alias("b")).distinct(),
        "pairs",
    )
    links = written(_verify(to_head, counted, min_similarity), "links")
    classes = connected_components(links)

    placed = members.join(classes.withColumnRenamed("node", "row"), "row", "left").select(
        "band", "value", "row", F.coalesce("component", "row").alias("component")
    )
    mixed = (
        placed.groupBy("band", "value")
        .agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where((F.col("low") < F.col("high")) & (F.col("size") > 2))
        .select("band", "value", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    blocks = (
        placed.join(written(mixed, "mixed"), ["band", "value"])
        .select("band", "value", "row", "component", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .join(counted, "row")
        .withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})
        .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "band", "value", "one", "two")
        .groupBy("band", "value", "one", "two")
    )
    more = written(blocks.applyInArrow(lambda table: _link_classes(table, min_similarity), "a bigint, b bigint"), "links")
    classes = connected_components(links.unionByName(more))

    texts_of = distinct.join(classes.withColumnRenamed("node", "row"), "row", "left").select("one", "two", F.coalesce("component", "row").alias("component"))
    placed = signed.where(F.size("bands") > 0).join(texts_of, ["one", "two"]).select("id", "u", "v", "row", "component")
    placed = written(placed.unionByName(signed.where(F.size("bands") == 0).select("id", "u", "v", "row", F.col("row").alias("component"))), "classes")
    best = placed.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("best"), F.count(F.lit(1)).alias("class_size"))
    return placed.join(written(best, "best"), "component").select(
        "id", "u", "v", F.col("best.id").alias("class_id"), "class_size", (F.col("row") == F.col("best.row")).alias("kept")
    )

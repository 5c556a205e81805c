"""Find texts of benchmarks inside training documents.

Every run of ten words of every benchmark item goes into a hash set that each
task holds; documents are scanned once, window by window, without a shuffle.  The
set is a few sorted arrays of about 30 bytes a window.  A hit of a window's 64-bit
hash counts only when a second hash, made another way, is equal too.  A benchmark
too large for that is taken in parts, with one scan for each, whose hits are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.arrowmap import add_text_columns, keep_texts
from paysift.llm.components import written
from paysift.llm.wordhash import PLAIN_WORDS, Words, text_slices

#: Most text of a benchmark, in bytes, whose windows every task holds at a time; they take about five times as much.
MAX_BENCHMARK_BYTES = 32 << 20
COLUMNS = "n_words long, n_hit long, items array<string>"
KEY = "_document_key"


class Windows(NamedTuple):
    """The distinct windows of one number of words, sorted by their two hashes.

    Window i occurs in the items ``items[first[i] : first[i + 1]]``.
    """

    one: np.ndarray
    two: np.ndarray
    first: np.ndarray
    items: np.ndarray

    def find(self, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in a text where one of the windows begins, and which one."""
        at, hashes = words.windows(size)
        window = np.minimum(np.searchsorted(self.one, hashes), len(self.one) - 1)
        near = self.one[window] == hashes
        at, hashes, window = at[near], hashes[near], window[near]
        if not len(at):
            return at, window
        check = words.check_hash(at, at + size)
        while True:  # windows that share their first hash follow one another
            after = np.minimum(window + 1, len(self.one) - 1)
            on = (self.two[window] != check) & (after > window) & (self.one[after] == hashes)
            if not on.any():
                break
            window = np.where(on, after, window)
        equal = self.two[window] == check
        return at[equal], window[equal]


def benchmark_windows(texts: list[str], length: int) -> dict[int, Windows]:
    """The windows of the texts by their number of words; a text of fewer words than ``length`` is one window."""
    found: dict[int, list[tuple]] = {}
    for row, data, offsets in text_slices(pa.array(texts, pa.large_string())):
        words = Words(data, offsets, PLAIN_WORDS)
        at, _ = words.windows(length)
        counts = np.diff(words.first)
        starts = {length: at} | {int(n): words.first[:-1][counts == n] for n in np.unique(counts[(counts > 0) & (counts < length)])}
        for size, at in starts.items():
            if len(at):
                item = (row + words.doc[at]).astype(np.int32)
                found.setdefault(size, []).append((words.range_hash(at, at + size), words.check_hash(at, at + size), item))
    table = {}
    for size, parts in found.items():
        one, two, item = (np.concatenate(column) for column in zip(*parts))
        order = np.lexsort((item, two, one))
        one, two, item = one[order], two[order], item[order]
        new = np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])
        other = new | np.concatenate([[True], item[1:] != item[:-1]])
        one, two, item, new = one[other], two[other], item[other], new[other]
        begin = np.flatnonzero(new)
        table[size] = Windows(one[begin], two[begin], np.append(begin, len(item)), item)
    return table


def _items(benchmark: DataFrame, item_id: str, item_text: str) -> tuple[DataFrame, int]:
    """Ids and texts of the items, and the bytes of all texts."""
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    return items, items.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _shared(items: DataFrame, length: int, max_bytes: int) -> Iterator[Broadcast]:
    """The windows of one part of the items after another; a part has at most max_bytes of text, or a single item."""
    context, names, part, size = items.sparkSession.sparkContext, [], [], 0
    for r in items.toLocalIterator():
        more = len(r.text.encode())
        if part and size + more > max_bytes:
            yield context.broadcast((names, benchmark_windows(part, length)))
            names, part, size = [], [], 0
        names.append(r.id)
        part.append(r.text)
        size += more
    yield context.broadcast((names, benchmark_windows(part, length)))


def _scanner(shared: Broadcast) -> Callable[[pa.Array], list[pa.Array]]:
    """Function of a batch of texts that gives their n_words, n_hit and items, and the places of the words hit."""

    def scan(texts: pa.Array) -> list[pa.Array]:
        item_names, table = shared.value
        n_words = np.zeros(len(texts), dtype=np.int64)
        n_hit = np.zeros(len(texts), dtype=np.int64)
        found: list[list[str]] = [[] for _ in range(len(texts))]
        places = [np.zeros(0, dtype=np.int64)]
        for row, data, offsets in text_slices(texts):
            words = Words(data, offsets, PLAIN_WORDS)
            n_words[row : row + len(offsets) - 1] = np.diff(words.first)
            edges, seen = np.zeros(len(words.starts) + 1, dtype=np.int64), []
            for size, windows in table.items():
                at, window = windows.find(words, size)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + size, -1)
                pairs = np.unique((row + words.doc[at]) * len(windows.one) + window)
                seen += [(p // len(windows.one), windows.items[slice(*windows.first[p % len(windows.one) :][:2])]) for p in pairs.tolist()]
            hit = np.cumsum(edges[:-1]) > 0
            np.add.at(n_hit, row + words.doc[hit], 1)
            places.append(np.flatnonzero(hit) - np.asarray(words.first)[words.doc[hit]])
            listed: dict[int, set[int]] = {}
            for d, items in seen:
                listed.setdefault(d, set()).update(items.tolist())
            for d, items in listed.items():
                found[d] = sorted({item_names[i] for i in items} - {None})
        ends = np.concatenate([[0], np.cumsum(n_hit)]).astype(np.int32)
        where = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(places).astype(np.int64)))
        return [pa.array(n_words), pa.array(n_hit), pa.array(found, type=pa.list_(pa.string())), where]

    return scan


def _scan_by_parts(docs: DataFrame, text_col: str, items: DataFrame, length: int, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """The documents with a key, and the key, items and places of every document that a part of the benchmark hits."""
    keyed = written(docs.withColumn(KEY, F.monotonically_increasing_id()), "documents")
    texts, hits = keyed.select(KEY, F.col(text_col).alias("text")), None
    for shared in _shared(items, length, max_bytes):
        marked = add_text_columns(texts, "text", f"{COLUMNS}, places array<long>", _scanner(shared))
        found = written(marked.where("n_hit > 0").select(KEY, "items", "places"), "hits")
        shared.destroy()
        hits = found if hits is None else hits.unionByName(found)
    return keyed, hits


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
    length: int = 10, max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add n_words, n_hit and items to every document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased.  A window is ``length`` consecutive words of an item; an item
    with fewer words is one window.  n_hit counts the document's words inside any
    occurrence of a window, and items lists, sorted as strings, the ids of items
    with a window in the document.  Null texts have no words; items with a null id
    count as hits but are not listed.  An empty benchmark hits nothing.  A benchmark
    larger than max_benchmark_bytes takes one scan for each part of that size, at once.
    """
    items, size = _items(benchmark, item_id, item_text)
    if size <= max_benchmark_bytes:
        scan = _scanner(next(_shared(items, length, max_benchmark_bytes)))
        return add_text_columns(docs, text_col, COLUMNS, lambda texts: scan(texts)[:3])
    keyed, hits = _scan_by_parts(docs, text_col, items, length, max_benchmark_bytes)
    scan = _scanner(docs.sparkSession.sparkContext.broadcast(([], {})))
    merged = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name))))
    every = hits.groupBy(KEY).agg(F.struct(merged("items").alias("items"), F.size(merged("places")).cast("long").alias("n_hit")).alias("_document_hits"))
    table = add_text_columns(keyed, text_col, COLUMNS, lambda texts: scan(texts)[:3]).join(every, KEY, "left")
    return table.withColumns({c: F.coalesce(F.col("_document_hits")[c], F.col(c)) for c in ("n_hit", "items")}).drop(KEY, "_document_hits")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
    length: int = 10, max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """The documents, with their columns, in which no window of the benchmark occurs."""
    items, size = _items(benchmark, item_id, item_text)
    if size > max_benchmark_bytes:
        keyed, hits = _scan_by_parts(docs, text_col, items, length, max_benchmark_bytes)
        return keyed.join(hits, KEY, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    scan = _scanner(next(_shared(items, length, max_benchmark_bytes)))
    return keep_texts(docs, text_col, lambda texts: pc.equal(scan(texts)[1], 0))

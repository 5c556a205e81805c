"""Passages that repeat across documents are kept only where they first occur.

Windows of half the asked length are tested first, and only those that several
documents contain are extended to twice that length.  One half window stands for
each full window: the one with the smallest hash, so that equal windows choose
equal halves and about one position in thirteen is tested instead of all.
A repeated half whose surroundings, that is all full windows around it, are equal
in an earlier document is settled at once.  For the rest each full window is
compared by itself.  At the full length no candidate is left to extend.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.components import written
from paysift.llm.wordhash import Words, mix, text_slices

WINDOW_WORDS = 50
#: Repeated half windows are broadcast up to this number (16 bytes each) and joined by a shuffle beyond it.
MAX_BROADCAST_HALVES = 4_000_000

_LARGEST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _sliding(values: np.ndarray, width: int, best, empty: np.uint64) -> np.ndarray:
    """best(values[i : i + width]) for every i, by doubling the width; ``empty`` beyond the end."""
    done = 1
    while done < width:
        step = min(done, width - done)
        ahead = np.full(len(values), empty, dtype=np.uint64)
        ahead[:-step] = values[step:]
        values = best(values, ahead)
        done += step
    return values


def half_windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the chosen half windows, and hashes of their surroundings."""
    n, half = len(words.starts), length // 2
    at, hashes = words.windows(half)
    value = np.full(n, _LARGEST, dtype=np.uint64)
    value[at] = hashes
    choices = length - half + 1
    smallest = _sliding(value, choices, np.minimum, _LARGEST)
    smallest[np.arange(n) + length > words.last] = 0
    largest = _sliding(smallest[::-1], choices, np.maximum, np.uint64(0))[::-1]
    chosen = np.flatnonzero((largest == value) & (largest > 0))
    lo = np.maximum(words.first[words.doc[chosen]], chosen + half - length)
    hi = np.minimum(words.last[chosen], chosen + length)
    return chosen, value[chosen], mix(words.check_hash(lo, hi) + (chosen - lo).astype(np.uint64))


def _find_halves(length: int):
    def run(batches):
        for batch in batches:
            ids, keys = batch.column(0), batch.column(1)
            for row, data, offsets in text_slices(batch.column(2)):
                words = Words(data, offsets)
                if len(words.starts):
                    at, half, around = half_windows(words, length)
                    doc = pa.array(row + words.doc[at])
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(doc), keys.take(doc), pa.array((at - words.first[words.doc[at]]).astype(np.int32)),
                         pa.array(half.view(np.int64)), pa.array(around.view(np.int64))],
                        names=["id", "key", "at", "half", "around"],
                    )

    return run


def _find_windows(length: int):
    """All full windows around the given half windows."""

    def run(batches):
        for batch in batches:
            ids, keys, spots = batch.column(0), batch.column(1), batch.column(3)
            for row, data, offsets in text_slices(batch.column(2)):
                words, documents = Words(data, offsets), len(offsets) - 1
                part = spots.slice(row, documents)
                at = part.flatten().to_numpy() + np.repeat(words.first[:-1], part.value_lengths().to_numpy())
                near = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(near, np.maximum(words.first[words.doc[at]], at + length // 2 - length), 1)
                np.add.at(near, at + 1, -1)
                start = np.flatnonzero((np.cumsum(near[:-1]) > 0) & (np.arange(len(words.starts)) + length <= words.last))
                doc = pa.array(row + words.doc[start])
                yield pa.RecordBatch.from_arrays(
                    [ids.take(doc), keys.take(doc), pa.array((start - words.first[words.doc[start]]).astype(np.int32)),
                     pa.array(words.range_hash(start, start + length).view(np.int64)), pa.array(words.check_hash(start, start + length).view(np.int64))],
                    names=["id", "key", "start", "one", "two"],
                )

    return run


def _remove(text: str | None, spans) -> tuple[str | None, int, int]:
    if text is None:
        return None, 0, 0
    words = text.encode().split()
    if not spans:
        return b" ".join(words).decode(), len(words), 0
    gone = np.zeros(len(words) + 1, dtype=np.int64)
    starts, ends = np.array(spans["start"]), np.minimum(spans["stop"], len(words))
    np.add.at(gone, starts, 1)
    np.add.at(gone, ends, -1)
    stay = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
    return b" ".join([words[i] for i in stay]).decode(), len(words), len(words) - len(stay)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = WINDOW_WORDS) -> DataFrame:
    """One row per input row: id, text, n_words, n_removed.

    Words are separated by ASCII white space and otherwise unchanged.  Every word
    covered by a window of ``length`` words that also starts in a document with a
    smaller id is removed; windows are judged on the input.  The remaining words are
    joined by one space.  A null text stays null and has no words.  Documents with a
    null id neither lose words nor count as earlier.  Rows that repeat an id do not
    remove each other's words.  Other columns of the input are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    halves = texts.where("id is not null").mapInArrow(_find_halves(length), f"id {kind}, key bigint, at int, half bigint, around bigint")
    shared = written(halves.groupBy("half").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("half"), "halves")
    small = shared.count() <= MAX_BROADCAST_HALVES
    repeated = written(halves.join(F.broadcast(shared) if small else shared, "half"), "repeated")

    # The aggregates are written before they are joined, so that a passage of very many documents is not joined in one task.
    earliest = written(repeated.groupBy("half", "around").agg(F.min("id").alias("first")), "earliest")
    several = earliest.groupBy("half").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high").select("half", F.lit(True).alias("open"))
    known = written(earliest.join(written(several, "open"), "half", "left"), "known")
    judged = repeated.join(known, ["half", "around"])
    judged = written(judged.select("id", "key", "at", (F.col("first") < F.col("id")).alias("settled"), "open").where("settled or open"), "judged")

    spots = judged.where("not settled").groupBy("id", "key").agg(F.collect_set("at").alias("spots"))
    same = F.col("t.id").eqNullSafe(F.col("s.id")) & F.col("t.key").eqNullSafe(F.col("s.key"))
    windows = (
        texts.alias("t").join(spots.alias("s"), same).select("t.id", "t.key", "t.text", "s.spots")
        .mapInArrow(_find_windows(length), f"id {kind}, key bigint, start int, one bigint, two bigint")
    )
    windows = written(windows, "windows")
    earlier = windows.groupBy("one", "two").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("one", "two", "low")
    found = windows.join(written(earlier, "earlier"), ["one", "two"]).where("low < id").select("id", "key", "start", (F.col("start") + length).alias("stop"))
    settled = judged.where("settled").select(
        "id", "key", F.greatest(F.lit(0), F.col("at") + (length // 2 - length)).alias("start"), (F.col("at") + length).alias("stop")
    )
    spans = found.unionByName(settled).groupBy("id", "key").agg(F.collect_list("start").alias("start"), F.collect_list("stop").alias("stop"))

    def remove(batches):
        for batch in batches:
            ids, content, starts, stops = (batch.column(i) for i in range(4))
            kept = [
                _remove(text.as_py(), {"start": np.asarray(a.values), "stop": np.asarray(b.values)} if a.is_valid else None)
                for text, a, b in zip(content, starts, stops)
            ]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([k[0] for k in kept], pa.string()), pa.array([k[1] for k in kept], pa.int64()), pa.array([k[2] for k in kept], pa.int64())],
                names=["id", "text", "n_words", "n_removed"],
            )

    joined = texts.alias("t").join(spans.alias("s"), same, "left").select("t.id", "t.text", "s.start", "s.stop")
    return joined.mapInArrow(remove, f"id {kind}, text string, n_words bigint, n_removed bigint").withColumnsRenamed({"id": id_col, "text": text_col})

"""Spelling variants: words of a vocabulary that are one edit apart, found by finite-state composition.

The words are kept as a minimised acceptor.  Composed with a transducer that makes
exactly one edit, and with the acceptor again, it accepts the pairs of words that
differ by one inserted, deleted or replaced character.  Up to the edit both sides are
in the same state, so each part of the vocabulary whose words share a beginning is
composed by itself.  Pairs that differ near the beginning share an end instead, and
are found in parts that share it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.components import written

#: Runs of Latin letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_CHARS = 5
MIN_COUNT = 3
#: A form must be this many times as frequent as its variant.
MIN_RATIO = 2
#: Parts with more words are divided again; no part of one differing place has as many.
MAX_PART = 20_000
#: Stretches longer than this are divided until they are shorter or one word is left.
MAX_STRETCH = 128
#: Distinct words that a task counts before it passes the counts on.
MAX_COUNTED = 500_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def lower_ascii(text: str) -> str:
    """The text with A-Z, and no other letters, in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, text_col: str = "text", pattern: str = LETTERS) -> DataFrame:
    """Every distinct word of the texts, with A-Z in lower case, and how often it occurs: word, n."""
    find = re.compile(pattern).findall

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    seen.update(find(lower_ascii(text.as_py())))
                if len(seen) > MAX_COUNTED:
                    yield _counted(seen)
                    seen = Counter()
        yield _counted(seen)

    return docs.select(F.col(text_col)).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(seen: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])


class Acceptor:
    """Minimised acceptor of a sorted list of different words: states with the same continuations are one state."""

    def __init__(self, words: list[str]):
        self.moves: list[tuple[tuple[str, int], ...]] = []
        self.final: list[bool] = []
        self._known: dict = {}
        self._common: dict[tuple[int, int], list[str]] = {}
        self.start = self._state(words, 0, len(words), 0)

    def _state(self, words: list[str], low: int, high: int, depth: int) -> int:
        final = low < high and len(words[low]) == depth
        at, moves = low + final, []
        while at < high:
            letter, begin = words[at][depth], at
            while at < high and words[at][depth] == letter:
                at += 1
            moves.append((letter, self._state(words, begin, at, depth + 1)))
        key = (final, tuple(moves))
        state = self._known.get(key)
        if state is None:
            state = self._known[key] = len(self.moves)
            self.moves.append(key[1])
            self.final.append(final)
        return state

    def common(self, p: int, q: int) -> list[str]:
        """The continuations that both states accept."""
        key = (p, q) if p < q else (q, p)
        found = self._common.get(key)
        if found is None:
            found = [""] if self.final[p] and self.final[q] else []
            other = self.moves[p] if p == q else dict(self.moves[q])
            for letter, after in self.moves[p]:
                then = after if p == q else other.get(letter)
                if then is not None:
                    found += [letter + rest for rest in self.common(after, then)]
            self._common[key] = found
        return found


def one_edit_pairs(words: Iterable[str], length: int, inner: bool = False) -> Iterator[tuple[str, str]]:
    """Pairs (a, b) of the words that are one edit apart, each once, where a has ``length`` characters and b as many or one more.

    With ``inner``, pairs in which b only has one more character at its end are left out.
    """
    acceptor = Acceptor(sorted(words))
    path = [("", acceptor.start)]
    while path:
        before, state = path.pop()
        moves = acceptor.moves[state]
        for i, (letter, after) in enumerate(moves):
            path.append((before + letter, after))
            # One more letter on the right.  In a run of equal letters the last one counts as the added one.
            for rest in acceptor.common(after, state):
                if len(before) + len(rest) == length and rest[:1] != letter and (rest or not inner):
                    yield before + rest, before + letter + rest
            for other, then in moves[i + 1 :]:
                for rest in acceptor.common(after, then):
                    if len(before) + len(rest) + 1 == length:
                        yield before + letter + rest, before + other + rest


def _halves(parts: DataFrame) -> DataFrame:
    """Divide each part by what its words share in the first or in the second half of the differing stretch.

    Rows are (size, head, tail, middle, n): in a part, words of ``size`` characters or one
    more begin with head and end with tail, and any pair differs in the middle.  Either
    the first halves of two middles are equal, or their ends are.
    """
    left = F.col("size") - F.char_length("head") - F.char_length("tail")
    first, middle = F.floor(left / 2).cast("int"), F.col("middle")
    cut = F.char_length(middle) - left + first
    begin = F.struct(F.concat("head", F.left(middle, first)).alias("head"), F.col("tail"), F.substring(middle, first + 1, F.char_length(middle)).alias("middle"))
    end = F.struct(F.col("head"), F.concat(F.substring(middle, cut + 1, F.char_length(middle)), "tail").alias("tail"), F.left(middle, cut).alias("middle"))
    return parts.select("size", "n", F.explode(F.array(begin, end)).alias("part")).select("size", "part.head", "part.tail", "part.middle", "n")


def _parts(vocabulary: DataFrame, max_part: int) -> DataFrame:
    """Every word in the parts where its partners are.

    Words that differ in one place only are never divided; other parts have at most
    max_part words, and several words only with short middles.
    """
    key = ["size", "head", "tail"]
    sizes = F.explode(F.array(F.char_length("word") - 1, F.char_length("word")))
    parts = written(_halves(vocabulary.select(sizes.alias("size"), F.lit("").alias("head"), F.lit("").alias("tail"), F.col("word").alias("middle"), "n")), "parts")
    done = None
    stretch = F.col("size") - F.char_length("head") - F.char_length("tail")
    divide = (F.col("count") > max_part) | ((F.col("count") > 1) & (stretch > MAX_STRETCH))
    while True:
        large = written(parts.where(stretch > 1).groupBy(*key).count().where(divide).select(*key), "large")
        if large.isEmpty():
            return parts if done is None else done.unionByName(parts)
        small = parts.join(large, key, "left_anti")
        done = small if done is None else done.unionByName(small)
        parts = written(_halves(parts.join(large, key)), "parts")


def _compose(batches):
    """Near words of the words of each part; the rows come sorted by part."""

    def near(key, group):
        size, head, tail = key
        count, best = Counter(), {}
        for a, b in one_edit_pairs(group, size - len(head) - len(tail), bool(tail)):
            for one, other in ((a, b), (b, a)):
                count[one] += 1
                rank = (-group[other], head + other + tail)
                if one not in best or rank < best[one]:
                    best[one] = rank
        return [(head + w + tail, count[w], -best[w][0], best[w][1]) for w in count]

    def batch_of(rows):
        columns = list(zip(*rows)) if rows else [[]] * 4
        types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["word", "n_near", "near_n", "near"])

    key, group, out = None, {}, []
    for batch in batches:
        for size, head, tail, middle, n in zip(*(c.to_pylist() for c in batch.columns)):
            if (size, head, tail) != key:
                if len(group) > 1:
                    out += near(key, group)
                key, group = (size, head, tail), {}
            group[middle] = n
        if len(out) > 10_000:
            yield batch_of(out)
            out = []
    yield batch_of(out + (near(key, group) if len(group) > 1 else []))


def near_words(vocabulary: DataFrame, max_part: int = MAX_PART) -> DataFrame:
    """How many words of the vocabulary (word, n) are one edit from each, and the most frequent: word, n_near, near_n, near.

    Words without a near word have no row.  Of equally frequent near words the first in code-point order is given.
    """
    session = vocabulary.sparkSession
    dealt = _parts(vocabulary, max_part).repartition(int(session.conf.get("spark.sql.shuffle.partitions")), "size", "head", "tail")
    found = dealt.sortWithinPartitions("size", "head", "tail").mapInArrow(_compose, "word string, n_near bigint, near_n bigint, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", (-F.col("best.rank")).alias("near_n"), F.col("best.near").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """Where the chain of forms of each word ends; the steps are doubled until none goes further."""
    forms = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("then"))
        joined = written(forms.join(further, "root", "left"), "roots")
        forms = joined.select("word", F.coalesce("then", "root").alias("root"))
        if joined.where("then is not null").isEmpty():
            return forms


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO, max_part: int = MAX_PART
) -> DataFrame:
    """The vocabulary of the texts, with the usual spelling of each word: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters, with A-Z in lower case, of at least ``min_chars``
    characters and ``min_count`` occurrences (n).  A word's form is the most frequent word
    one edit away, the first in code-point order among equals, if it is at least
    ``min_ratio`` times as frequent; otherwise form and form_n are null.  ``root`` is where
    the chain of forms ends, the word itself if it has none.  Null and empty texts have no
    words; no texts give no rows.  Other columns are ignored.
    """
    counted: Column = F.col("n") >= min_count
    vocabulary = written(word_counts(docs, text_col).where(counted & (F.char_length("word") >= min_chars)), "vocabulary")
    known = written(vocabulary.join(near_words(vocabulary, max_part), "word", "left"), "near")
    usual = F.col("near_n") >= min_ratio * F.col("n")
    known = known.select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(usual, F.col("near_n")).alias("form_n")
    )
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Frequent phrases whose words occur together more often than chance, by stripes.

A stripe is a phrase with a counter of the words that follow it. Tasks count the stripes of
their own texts, and Spark adds them up word by word. One structure then gives every
extension's count, the count of a phrase (its entry in the stripe of the phrase one word
shorter) and the most frequent longer phrase around it.

Phrases grow by one word with each pass over the texts. A phrase can only be frequent if the
phrases without its first and without its last word are, so the pass counts no others. A
bitmap of fixed size tells them: it may let an infrequent phrase through, which costs a row
and is dropped by its exact count, but never holds a frequent one back.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dongflow.llm.shared import checkpoint

#: A byte that no UTF-8 text holds stands for the end of a piece.
_END = b"\xff"
_BYTES = bytes(0xFF if c in b".,;:!?\n\x0b\x0c\r" else 0x20 if c == 0x09 else c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))

#: Words that a task counts together, and those it looks up at once.
_CHUNK = 6_000_000
_BLOCK = 1 << 19

#: A phrase with more than this part of all words has its stripe split over several tasks.
_WIDE = 1000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words), "uint64")


def _language_hash(lang: str) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(lang.encode(), 1))


def _extend(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase with one more word."""
    mixed = (phrase ^ (phrase >> np.uint64(29))) * _FACTOR
    return mixed + word


class FrequentPhrases:
    """What the next pass must know of the frequent phrases of one length.

    ``bitmap`` marks their hashes; ``wide`` holds the hashes of phrases with a stripe in
    several parts, at most ``_WIDE``, and ``parts`` how many.
    """

    def __init__(self, bitmap: np.ndarray, wide: np.ndarray, parts: np.ndarray):
        order = np.argsort(wide)
        self.bitmap, self.wide, self.parts = bitmap, wide[order], parts[order]

    def known(self, phrases: np.ndarray) -> np.ndarray:
        at = _bit(phrases, len(self.bitmap))
        return (self.bitmap[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

    def parts_of(self, phrases: np.ndarray) -> np.ndarray:
        if not len(self.wide):
            return np.ones(len(phrases), "uint64")
        at = np.minimum(np.searchsorted(self.wide, phrases), len(self.wide) - 1)
        return np.where(self.wide[at] == phrases, self.parts[at], 1).astype("uint64")


def _bit(phrases: np.ndarray, longs: int) -> np.ndarray:
    """The bit of each phrase in a bitmap of ``longs`` times 64 bits."""
    return (phrases * _FACTOR >> np.uint64(20)) % np.uint64(64 * longs)


class _Words:
    """The words of texts of one language, as places in a vocabulary; 0 ends a piece."""

    def __init__(self):
        self.ids: defaultdict = defaultdict()
        self.ids.default_factory = self.ids.__len__
        self.ids[_END]
        self.texts: list[np.ndarray] = []

    def add(self, text: bytes) -> int:
        split = text.translate(_BYTES).replace(_END, b" \xff ").split(b" ")
        split.append(_END)
        self.texts.append(np.fromiter((self.ids[w] for w in split if w), "int32"))
        return len(self.texts[-1])


def _starts(words: np.ndarray, hashes: np.ndarray, lang: str, length: int, frequent: FrequentPhrases) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``length`` words with frequent parts start, and the hash of each without its last word."""
    found = []
    for low in range(0, max(1, len(words) - length + 1), _BLOCK):
        starts = np.arange(low, min(low + _BLOCK, len(words) - length + 1))
        for i in range(length):
            starts = starts[words[starts + i] != 0]
        phrase = np.full(len(starts), _language_hash(lang))
        if length > 1:
            rest = phrase.copy()
            for i in range(length - 1):
                phrase = _extend(phrase, hashes[words[starts + i]])
                rest = _extend(rest, hashes[words[starts + i + 1]])
            kept = frequent.known(phrase) & frequent.known(rest)
            starts, phrase = starts[kept], phrase[kept]
        found.append((starts, phrase))
    return tuple(map(np.concatenate, zip(*found)))


def _count_stripes(lang: str, read: _Words, length: int, frequent: FrequentPhrases, bundles: int) -> pa.RecordBatch:
    """The stripes of phrases of ``length - 1`` words in texts of one language.

    Stripes that go the same way are bundled in one row, which holds the phrase, the next word
    and the count of all their entries side by side. Phrases are joined by line ends, words by
    spaces, which takes half the room of a list; a phrase repeated for each word compresses well.
    """
    words, size = np.concatenate(read.texts), len(read.ids)
    vocabulary = pa.array(list(read.ids), pa.binary())
    hashes = _word_hashes(read.ids)
    starts, phrase = _starts(words, hashes, lang, length, frequent)

    first = np.zeros(len(starts), "int64")
    for i in range(length - 1):
        first = np.unique(first * size + words[starts + i], return_inverse=True)[1]
    entries, where, counts = np.unique(first * size + words[starts + length - 1], return_index=True, return_counts=True)
    first, starts, phrase = first[where], starts[where], phrase[where]
    last = words[starts + length - 1]
    bundle = (_extend(phrase, hashes[last] % frequent.parts_of(phrase)) >> np.uint64(20)) % np.uint64(bundles)
    order = np.lexsort((first, bundle))
    first, last, bundle, starts, counts = first[order], last[order], bundle[order].astype("int64"), starts[order], counts[order]

    new = np.flatnonzero(np.diff(first, prepend=-1))
    heads = [vocabulary.take(pa.array(words[starts[new] + i])) for i in range(length - 1)]
    prefix = pc.binary_join_element_wise(*heads, b" ") if heads else pa.array([b""] * len(new), pa.binary())
    stripe = np.repeat(np.arange(len(new)), np.diff(new, append=len(first)))
    rows = np.flatnonzero(np.diff(bundle, prepend=-1))
    offsets = pa.array(np.append(rows, len(first)), pa.int32())

    def joined(entries: pa.Array, separator: bytes) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(offsets, entries), separator).cast(pa.string())

    return pa.RecordBatch.from_arrays(
        [
            pa.array([lang] * len(rows), pa.string()),
            pa.array(bundle[rows], pa.int32()),
            joined(prefix.take(pa.array(stripe)), b"\n"),
            joined(vocabulary.take(pa.array(last)), b" "),
            pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
        ],
        ["lang", "bundle", "prefix", "next", "counts"],
    )


def extensions(documents: DataFrame, length: int, frequent: FrequentPhrases) -> DataFrame:
    """``lang``, ``prefix``, ``next`` and ``f`` of phrases of ``length`` words whose parts are frequent."""

    bundles = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: defaultdict = defaultdict(_Words)
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
                size += waiting[lang].add(text.as_py())
                if size >= _CHUNK:
                    yield from (_count_stripes(lang, read, length, frequent, bundles) for lang, read in waiting.items())
                    waiting.clear()
                    size = 0
        yield from (_count_stripes(lang, read, length, frequent, bundles) for lang, read in waiting.items())

    stripes = documents.mapInArrow(count, "lang string, bundle int, prefix string, next string, counts array<int>").repartition("lang", "bundle")
    entries = F.arrays_zip(F.split("prefix", "\n", -1).alias("prefix"), F.split("next", " ", -1).alias("next"), "counts")
    return stripes.select("lang", "bundle", F.inline(entries)).groupBy("lang", "bundle", "prefix", "next").agg(F.sum("counts").alias("f")).drop("bundle")


def _summary(phrases: DataFrame, total: int, bitmap_bits: int) -> FrequentPhrases:
    """Mark the hashes of ``phrases`` (``lang``, ``phrase``, ``f``) in a bitmap and find the wide ones."""
    longs = bitmap_bits // 64

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([_phrase_hash(lang, phrase) for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist())], "uint64")
            at = _bit(found, longs)
            bits = (np.uint64(1) << (at & np.uint64(63))).view("int64")
            yield pa.RecordBatch.from_pydict({"slot": (at >> np.uint64(6)).astype("int64"), "bits": bits})

    marked = phrases.select("lang", "phrase").mapInArrow(place, "slot bigint, bits bigint").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(longs, "uint64")
    bitmap[marked["slot"].to_numpy()] = marked["bits"].to_numpy().view("uint64")
    wide = phrases.where(F.col("f") > total / _WIDE).select("lang", "phrase", "f").collect()
    return FrequentPhrases(
        bitmap, np.array([_phrase_hash(r.lang, r.phrase) for r in wide], "uint64"), np.array([r.f * _WIDE // total + 1 for r in wide], "uint64")
    )


def _phrase_hash(lang: str, phrase: str) -> np.uint64:
    found = np.array([_language_hash(lang)])
    for word in _word_hashes(phrase.encode().split(b" ")):
        found = _extend(found, word)
    return found[0]


def phrase_counts(documents: DataFrame, least: int = 100, longest: int = 5, bitmap_bits: int = 1 << 25) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases of 1 to ``longest`` words found ``least`` times or more, and all words per language.

    The first has ``lang``, ``phrase``, ``prefix``, ``n_words`` and ``f``; the second ``lang`` and ``n``.
    """
    docs = documents.select(F.coalesce(documents["lang"], F.lit("und")).alias("lang"), F.coalesce(documents["text"], F.lit("")).alias("text"))
    # All words follow the empty phrase, whose stripe is the widest.
    languages = [r.lang for r in docs.select("lang").distinct().collect()]
    frequent = FrequentPhrases(np.zeros(1, "uint64"), np.array([_language_hash(lang) for lang in languages], "uint64"), np.full(len(languages), _WIDE, "uint64"))
    words = checkpoint(extensions(docs, 1, frequent))
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 1
    found = []
    for length in range(1, longest + 1):
        counted = words if length == 1 else extensions(docs, length, frequent)
        phrase = F.concat_ws(" ", F.nullif("prefix", F.lit("")), "next")
        level = checkpoint(counted.where(F.col("f") >= least).select("lang", phrase.alias("phrase"), "prefix", F.lit(length).alias("n_words"), "f"))
        found.append(level)
        if length < longest:
            frequent = _summary(level, total, bitmap_bits)
    counts = found[0]
    for level in found[1:]:
        counts = counts.unionByName(level)
    return counts, totals


def cut_score() -> Column:
    """``floor(1000 * a * n / (l * r))``, exact up to 38 digits."""
    return F.expr("(cast(a as decimal(19)) * cast(n as decimal(19)) * 1000) div (cast(l as decimal(19)) * cast(r as decimal(19)))")


def collocations(documents: DataFrame, least: int = 100, longest: int = 5, covered_percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, by how much they exceed chance.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at blanks
    and tabs; ASCII letters count in lower case. A phrase with ``a`` occurrences, ``least`` or
    more, is cut in two after each of its words. Its score is the smallest
    ``floor(1000 * a * n / (l * r))`` of these cuts, with the counts ``l`` and ``r`` of the two
    parts and ``n`` of all words; the first such cut gives ``l`` and ``r``. A phrase inside a
    longer one that has ``covered_percent`` of its occurrences or more is left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties rank by
    ``a`` and then by phrase. A null language is ``und``, a null text has no words, repeated
    rows count again, and further columns do no harm.
    """
    counts, totals = phrase_counts(documents, least, longest)
    phrases = counts.where("n_words > 1")
    words = F.split("phrase", " ")

    # A longer phrase is never more frequent than the one-word extension that it holds.
    suffix = F.array_join(F.slice(words, 2, F.lit(longest)), " ")
    around = phrases.select("lang", F.explode(F.array(F.col("prefix"), suffix)).alias("phrase"), F.col("f").alias("longer"))
    covering = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = phrases.join(covering, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("f"), F.lit(True)))

    cut = free.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cut = cut.withColumns({"left": F.array_join(F.slice(words, F.lit(1), F.col("k")), " "), "right": F.array_join(F.slice(words, F.col("k") + 1, F.lit(longest)), " ")})
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    scored = cut.join(totals, "lang").withColumn("score", cut_score())
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")

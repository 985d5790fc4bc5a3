"""Byte-level BPE encoding and decoding with an index of pair occurrences."""

from __future__ import annotations

import heapq
import json
from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dongflow.llm.encoding import cut_at_spaces
from dongflow.llm.shared import texts

#: How byte-level vocabularies split a text into words, each encoded on its own.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words of up to so many bytes are indexed side by side; their places fit into eight bits.
SHORT = 128
#: Stands in the index where no pair begins that the vocabulary merges.
NO_PAIR = np.iinfo("int32").max


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file (``tokenizers`` JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        as_byte, model = _byte_characters(), content["model"]
        raw = lambda token: bytes(as_byte[c] for c in token)
        self.token_bytes = {i: raw(t) for t, i in model["vocab"].items()}
        ids = {t: i for i, t in self.token_bytes.items()}
        self.byte_ids = [ids.get(bytes([b])) for b in range(256)]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        #: Rank and merged token of each pair of tokens.
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate((raw(x), raw(y)) for x, y in pairs)}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        #: No token: what stands beside the first and the last token of a word.
        self.nothing = max(self.token_bytes) + 1

    @cached_property
    def special_pattern(self):
        longest_first = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs that are merged, each as one number, in ascending order, and their ranks."""
        pairs = np.array([a * (self.nothing + 1) + b for a, b in self.merges] + [np.iinfo("int64").max])
        ranks = np.array([rank for rank, _ in self.merges.values()] + [NO_PAIR], "int32")
        order = pairs.argsort()
        return pairs[order], ranks[order]

    @cached_property
    def merged(self) -> np.ndarray:
        """The merged token of each rank."""
        tokens = np.zeros(len(self.merges) and max(self.merges.values())[0] + 1, "int32")
        for rank, token in self.merges.values():
            tokens[rank] = token
        return tokens

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, ``NO_PAIR`` for those that are not merged."""
        pairs, ranks = self._pairs
        wanted = left * np.int64(self.nothing + 1) + right
        at = pairs.searchsorted(wanted)
        return np.where(pairs[at] == wanted, ranks[at], NO_PAIR)

    @cached_property
    def _spelled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all tokens in one row, and where each token starts there and its length."""
        tokens = [self.token_bytes.get(i, b"") for i in range(self.nothing)]
        sizes = np.array([len(t) for t in tokens])
        return np.frombuffer(b"".join(tokens), "uint8"), sizes.cumsum() - sizes, sizes

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included; bytes that are no UTF-8 show as U+FFFD."""
        row, starts, sizes = self._spelled
        lengths = sizes[ids]
        ends = lengths.cumsum()
        from_row = np.repeat(starts[ids] - ends + lengths, lengths)
        return row[from_row + np.arange(len(from_row))].tobytes().decode("utf-8", "replace")


def encode_long_words(words: list[str], vocabulary: Vocabulary) -> list[bytes]:
    """Token ids of words of any length, as 32-bit integers.

    All words lie in one row of symbols. An index maps each pair of neighbours that
    the vocabulary merges to all its positions. The lowest rank that occurs is
    applied everywhere, and the pairs beside each merge enter the index; ranks are
    taken in ascending order until none is left.
    """
    symbols: list[int] = []
    starts = []
    for word in words:
        starts.append(len(symbols))
        symbols += map(vocabulary.byte_ids.__getitem__, word.encode())
        symbols.append(-1)  # no pair reaches across a word's end
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    merges, positions = vocabulary.merges, defaultdict(list)
    for at, pair in enumerate(zip(symbols, symbols[1:])):
        if pair in merges:
            positions[pair].append(at)
    ranks = [(merges[pair][0], pair) for pair in positions]
    heapq.heapify(ranks)
    while ranks:
        pair = heapq.heappop(ranks)[1]
        a, b = pair
        merged = merges[pair][1]
        for at in sorted(positions.pop(pair)):
            right = after[at]
            if symbols[at] != a or right >= n or symbols[right] != b:
                continue  # one of the two went into another merge
            symbols[at], symbols[right] = merged, -2
            after[at] = end = after[right]
            before[end if end < n else at] = at if end < n else before[at]
            for left, new in ((before[at], (symbols[before[at]], merged)), (at, (merged, symbols[end] if end < n else -1))):
                if left >= 0 and new in merges:
                    if new not in positions:
                        heapq.heappush(ranks, (merges[new][0], new))
                    positions[new].append(left)
    return [array("i", [s for s in symbols[i:j] if s >= 0]).tobytes() for i, j in zip(starts, [*starts[1:], n])]


def encode_short_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Token ids of words of up to ``SHORT`` bytes, as 32-bit integers.

    Words are columns and their places are rows. An index holds every occurrence of a
    pair that the vocabulary merges, as its rank and place, where the pair begins. Each
    step merges the first pair of lowest rank in all words at once and enters the pairs
    beside it, until no word has any left.
    """
    n, nothing = len(words), vocabulary.nothing
    sizes = np.fromiter(map(len, words), "int64", n)
    rows = int(sizes.max(initial=0)) + 2  # the first and the last stay empty
    word = np.repeat(np.arange(n), sizes)
    filled = (np.arange(len(word)) - np.repeat(sizes.cumsum() - sizes, sizes) + 1) * n + word
    symbols, index = np.full(rows * n, nothing, "int32"), np.full(rows * n, NO_PAIR, "int32")
    symbols[filled] = np.array(vocabulary.byte_ids)[np.frombuffer(b"".join(words), "uint8")]
    after, before = np.arange(n, (rows + 1) * n), np.arange(-n, (rows - 1) * n)

    def enter(at: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        ranks = vocabulary.ranks(left, right)
        index[at] = np.where(ranks < NO_PAIR, ranks << 8 | at // n, NO_PAIR)

    enter(filled, symbols[filled], symbols[filled + n])
    while True:
        lowest = index.reshape(rows, n).min(axis=0)
        word = np.flatnonzero(lowest < NO_PAIR)
        if not len(word):
            break
        at, merged = (lowest[word] & 255) * n + word, vocabulary.merged[lowest[word] >> 8]
        right, left = after[at], before[at]
        end = after[right]
        symbols[at], symbols[right], index[right] = merged, nothing, NO_PAIR
        after[at], before[end] = end, at
        enter(at, merged, symbols[end])
        enter(left, symbols[left], merged)
    by_word = symbols.reshape(rows, n).T
    kept = by_word != nothing
    ids, ends = by_word[kept].tobytes(), (4 * kept.sum(axis=1).cumsum()).tolist()
    return [ids[i:j] for i, j in zip([0, *ends], ends)]


def encode_words(words: Iterable[str], vocabulary: Vocabulary, together: int = 8192) -> dict[str, bytes]:
    """Token ids of each word, as 32-bit integers. Short words of like length are encoded ``together``."""
    spelled = sorted(((w.encode(), w) for w in words), key=lambda pair: len(pair[0]))
    n_short = bisect_right(spelled, SHORT, key=lambda pair: len(pair[0]))
    long = [w for _, w in spelled[n_short:]]
    found = dict(zip(long, encode_long_words(long, vocabulary)))
    for i in range(0, n_short, together):
        part = spelled[i : min(i + together, n_short)]
        found.update(zip([w for _, w in part], encode_short_words([b for b, _ in part], vocabulary)))
    return found


class Encoder:
    """Encodes the texts of a partition, each distinct piece and word once while memory lasts."""

    def __init__(self, vocabulary: Vocabulary, remember: int = 800_000):
        self.vocabulary, self.remember = vocabulary, remember
        self._words, self._known = regex.compile(WORD_PATTERN), {}

    def _cut(self, text: str) -> list[str]:
        special = self.vocabulary.special_pattern
        if special is None or not special.search(text):
            return cut_at_spaces(text)
        parts = special.split(text)  # every second one is a special token
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else cut_at_spaces(part))]

    def _learn(self, pieces: set[str]) -> None:
        """Add the ids of pieces, and of the words in them, to the known ones."""
        known = self._known
        known.update((t, np.array([i], "int32").tobytes()) for t, i in self.vocabulary.special.items())
        split = {p: self._words.findall(p) for p in pieces.difference(self.vocabulary.special)}
        known.update(encode_words(set().union(*split.values()).difference(known), self.vocabulary))
        known.update((p, b"".join(map(known.__getitem__, words))) for p, words in split.items() if len(words) != 1)

    def encode(self, batch: list[str]) -> list[np.ndarray]:
        cut = [self._cut(text) for text in batch]
        if len(self._known) > self.remember:  # the pieces met first are mostly the frequent ones
            self._known = dict(islice(self._known.items(), self.remember // 2))
        self._learn(set().union(*cut).difference(self._known))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, pieces)), "int32") for pieces in cut]


@lru_cache(maxsize=1)
def process_encoder(vocabulary: str) -> Encoder:
    """The encoder of this process, so that later tasks in it find words that are known already."""
    return Encoder(Vocabulary(vocabulary))


def encode_documents(docs: DataFrame, vocabulary: str, batch_chars: int = 1 << 22) -> DataFrame:
    """Encode every whole text and decode it again: ``doc_id``, ``ids``, ``decoded``.

    The ids are those of the ``tokenizers`` library for the same file, without added
    start or end tokens. A null or empty text has no ids. Every input row gives one
    row, repeated ones and ones without a ``doc_id`` too. ``batch_chars`` bounds the text
    whose pairs are indexed together; a longer text is indexed alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = process_encoder(vocabulary)
        for batch in batches:
            parts = np.cumsum(pc.utf8_length(batch.column("text")).to_numpy(), dtype="int64") // batch_chars
            starts = np.flatnonzero(np.diff(parts, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(parts)]):
                part = batch.slice(start, end - start)
                ids = encoder.encode(part.column("text").to_pylist())
                offsets = np.cumsum([0, *map(len, ids)], dtype="int32")
                columns = [part.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(map(encoder.vocabulary.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return texts(docs).mapInArrow(encode, "doc_id bigint, ids array<int>, decoded string")

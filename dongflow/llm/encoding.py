"""Encoding whole texts with a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache
from itertools import chain, filterfalse, islice

import numpy as np
from tokenizers import Tokenizer

#: White space as Unicode has it; Python's own class holds four control characters more.
_SPACE = "\\t-\\r " + "".join(map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_PIECE = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
#: White space other than single spaces and newlines between words.
_RARE = ["\0", "  ", " \n", "\n ", "\n\n", *"\t\x0b\x0c\r", *_SPACE[6:]]


def cut_at_spaces(text: str) -> list[str]:
    """Pieces of a text that no token of a byte-level vocabulary reaches across; some may be empty."""
    if any(c in text for c in _RARE):
        return _PIECE.findall(text)
    return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")  # the same cuts, found faster


class TextEncoder:
    """Token ids of whole texts, each distinct piece of text encoded once.

    For byte-level vocabularies that split words before the space in front of them
    and before the punctuation behind them. Texts are cut at those spaces, where no
    token can reach across, and the library encodes the pieces not met before, a word
    and the marks behind it apart. ``remember`` bounds the pieces kept in
    memory from one batch of texts to the next.
    """

    def __init__(self, vocabulary: str, remember: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._whole = set(special)
        self._bytes = np.zeros(self.tokenizer.get_vocab_size(), "int64")  # one character of a token stands for one byte
        for token, i in self.tokenizer.get_vocab().items():
            self._bytes[i] = len(token)
        self._remember, self._known = remember, {}

    def pieces(self, text: str) -> list[str]:
        if self._special is None or not self._special.search(text):
            return cut_at_spaces(text)
        parts = self._special.split(text)  # every second one is a special token
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else cut_at_spaces(part))]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece. Words with a space in front are encoded as one text, which is faster."""
        spaced = [p for p in pieces if p[:1] == " " and not p.isspace()]
        found = {"": b""}
        for i in range(0, len(spaced), 1000):
            part = spaced[i : i + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, "<u4")
            # The bytes that tokens stand for tell where a piece ends.
            ends = np.searchsorted(self._bytes[ids].cumsum(), np.cumsum([len(p.encode()) for p in part])) + 1
            raw, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
            found.update(zip(part, [raw[a:b] for a, b in zip(cuts, cuts[1:])]))
        rest = [p for p in pieces if p not in found]
        found.update(zip(rest, [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]))
        return [found[p] for p in pieces]

    def _learn(self, pieces: list[str]) -> None:
        """Add pieces to the known ones. Words before punctuation are mostly known without it."""
        marked = []
        for p in pieces:
            word = p.rstrip(string.punctuation)
            if len(word) < len(p) and word[-1:].isalnum() and p not in self._whole:
                marked.append((p, word, p[len(word) :]))
        new = set(pieces).difference(p for p, _, _ in marked)
        new.update(part for _, word, marks in marked for part in (word, marks) if part not in self._known)
        new = list(new)
        self._known.update(zip(new, self._encode_pieces(new)))
        self._known.update((p, self._known[word] + self._known[marks]) for p, word, marks in marked)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        every = []
        for i in range(0, len(texts), 32):
            split = [self.pieces(text) for text in texts[i : i + 32]]
            if len(self._known) > self._remember:  # the words met first are mostly the frequent ones
                self._known = dict(islice(self._known.items(), self._remember // 2))
            self._learn(list(set(filterfalse(self._known.__contains__, chain.from_iterable(split)))))
            every += [np.frombuffer(b"".join(map(self._known.__getitem__, pieces)), "<u4") for pieces in split]
        return every


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of this process, so that later tasks in it find pieces that are known already."""
    return TextEncoder(vocabulary)

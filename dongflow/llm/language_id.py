"""Language identification by known words, with shorter and shorter n-grams behind them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dongflow.llm.shared import checkpoint, texts

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
LENGTHS = (5, 4, 3, 2, 1)


def grams(word: str, length: int) -> list[str]:
    """Character n-grams of a word with its borders marked."""
    marked = f"<{word}>"
    return [marked[i : i + length] for i in range(max(1, len(marked) - length + 1))]


def _gram_columns(word: Column, length: int) -> Column:
    """What ``grams`` gives, as an array column."""
    marked = F.concat(F.lit("<"), word, F.lit(">"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(marked) - length + 1))
    return F.transform(starts, lambda i: F.substring(marked, i, F.lit(length)))


def _keys(items: Iterable[str]) -> np.ndarray:
    """The numbers that Spark's ``xxhash64`` gives for the items."""
    return np.fromiter((xxhash.xxh64_intdigest(item, 42) for item in items), "uint64").view("int64")


class BackoffModel:
    """Log frequencies per language of words and of the n-grams of words.

    Items are known by their 64-bit hashes, in sorted arrays with a row of logarithms
    for each.
    """

    def __init__(self, counts: pd.DataFrame, documents: dict[str, int]):
        """``counts`` has ``kind`` (0 for words, else the n-gram length), ``key``, ``lang``, ``n``."""
        self.languages = sorted(documents)
        column = {lang: i for i, lang in enumerate(self.languages)}
        total = max(1, sum(documents.values()))
        self.prior = np.log([documents[lang] / total for lang in self.languages])
        self.keys: dict[int, np.ndarray] = {}
        self.logs: dict[int, np.ndarray] = {}
        for kind, part in counts.groupby("kind"):
            keys, at = np.unique(part["key"].to_numpy("int64"), return_inverse=True)
            seen = np.zeros((len(keys), len(column)))
            np.add.at(seen, (at, part["lang"].map(column).to_numpy(int)), part["n"].to_numpy(float))
            self.keys[int(kind)] = keys
            self.logs[int(kind)] = np.log((seen + 0.1) / (seen.sum(axis=0) + 0.1 * (len(keys) + 1))).astype("float32")

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log frequencies of each word, or the mean over its longest n-grams that are known."""
        scores = np.zeros((len(words), len(self.languages)), "float32")
        left = np.arange(len(words))
        for kind in (0, *LENGTHS):
            if not len(left) or kind not in self.keys:
                continue
            parts = [grams(words[i], kind) if kind else [words[i]] for i in left]
            owner = np.repeat(np.arange(len(left)), [len(p) for p in parts])
            wanted, known = _keys(chain.from_iterable(parts)), self.keys[kind]
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            hit = known[at] == wanted
            times = np.bincount(owner[hit], minlength=len(left))
            for column, logs in enumerate(self.logs[kind].T):
                sums = np.bincount(owner[hit], logs[at[hit]], minlength=len(left))
                scores[left, column] = sums / np.maximum(1, times)
            left = left[times == 0]
        return scores


class Identifier:
    """Predicts the language of texts; scores of words are kept while memory lasts."""

    def __init__(self, model: BackoffModel, remember: int = 500_000):
        self.model, self.remember = model, remember
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._scores = np.empty((0, len(self.model.languages)), "float32")

    def _places(self, words: list[str]) -> np.ndarray:
        new = list(set(words).difference(self._place))
        if len(self._place) + len(new) > self.remember:
            self._forget()
            new = list(set(words))
        if len(self._place) + len(new) > len(self._scores):
            more = np.empty((len(self._scores) + len(new), self._scores.shape[1]), "float32")
            self._scores = np.concatenate([self._scores, more])
        self._scores[len(self._place) : len(self._place) + len(new)] = self.model.word_scores(new)
        self._place.update(zip(new, range(len(self._place), len(self._place) + len(new))))
        return np.fromiter(map(self._place.__getitem__, words), "int64", len(words))

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and probability of each text."""
        split = [_WORD.findall(text.lower()) for text in texts]
        if not self.model.languages or not any(split):
            return [("und", 0.0)] * len(texts)
        places = self._places(list(chain.from_iterable(split)))
        found, start = [], 0
        for words in split:
            log = self.model.prior + self._scores[places[start : start + len(words)]].sum(axis=0, dtype="float64")
            start += len(words)
            share = np.exp(log - log.max())
            best = int(share.argmax())
            found.append((self.model.languages[best], float(share[best] / share.sum())) if words else ("und", 0.0))
        return found


def learn_languages(docs: DataFrame, per_language: int = 2000, items: int = 50_000, seed: int = 7) -> BackoffModel:
    """Learn from documents with a ``lang``.

    Fitted on a sample of about ``per_language`` documents of each language, or all
    where there are fewer. Of the words and of each n-gram length, those are kept that
    occur so often that no language has more than ``items`` of them. That bounds the model,
    with the same least count for all languages, so none knows rarer words than another.
    """
    labelled = docs.select(docs["lang"], docs["text"]).where("lang IS NOT NULL AND text IS NOT NULL")
    documents = dict(labelled.groupBy("lang").count().collect())
    sample = labelled.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in documents.items()}, seed)

    @F.pandas_udf("array<string>")
    def words(text: pd.Series) -> pd.Series:
        return text.map(lambda t: _WORD.findall(t.lower()))

    found = sample.select("lang", F.explode(words("text")).alias("word")).groupBy("lang", "word").count()
    item = lambda kind, items: F.transform(items, lambda x: F.struct(F.lit(kind).alias("kind"), F.xxhash64(x).alias("key")))
    parts = F.concat(item(0, F.array("word")), *[item(n, _gram_columns(F.col("word"), n)) for n in LENGTHS])
    every = found.select("lang", "count", F.explode(parts).alias("p")).groupBy("lang", "p.kind", "p.key").agg(F.sum("count").alias("n"))
    every = checkpoint(every)
    spread = every.groupBy("lang", "kind", "n").agg(F.count("*").alias("size")).toPandas().sort_values("n", ascending=False)
    spread["so_far"] = spread.groupby(["lang", "kind"])["size"].cumsum()
    most = spread[spread["so_far"] > items].groupby("kind")["n"].max()  # counts up to these are too many in some language
    too_rare = F.create_map(*[F.lit(int(x)) for pair in ((-1, 0), *most.items()) for x in pair])
    frequent = every.where(F.col("n") > F.coalesce(F.try_element_at(too_rare, F.col("kind")), F.lit(0)))
    return BackoffModel(frequent.select("kind", "key", "lang", "n").toPandas(), documents)


def identify_languages(docs: DataFrame, learn: Column | None = None, per_language: int = 2000) -> DataFrame:
    """Predict the language of every whole text from the text alone.

    ``learn`` is a condition on the columns of ``docs`` that picks the documents to
    learn from. Returns ``doc_id``, ``lang_pred`` and ``score``, the probability of that
    language, for every input row. A text that is null or has no letter is ``und``
    with score 0, and so is every text where no document has a language. Repeated
    rows and rows without a ``doc_id`` are scored like any others.
    """
    model = learn_languages(docs.where(learn) if learn is not None else docs, per_language)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(model)
        for batch in batches:
            found = [f for i in range(0, len(batch), 100) for f in identifier.predict(batch["text"][i : i + 100].tolist())]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return texts(docs).mapInPandas(predict, "doc_id bigint, lang_pred string, score double")

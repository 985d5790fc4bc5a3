"""Importance resampling, source mixing and collocations against brute-force versions on made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dongflow.llm import collocations, importance, mixing

WORDS = "alpha beta gamma delta river stone cloud paper green seven window market".split()


def _ascii_lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: one large source, odd and very long texts, copies, rows without id, source or language."""
    rng = random.Random(9)
    prose = [(i, " ".join(rng.choices(WORDS, k=rng.randint(1, 80))).capitalize() + ".", "de" if i % 3 else "fr", "hot" if i % 3 else f"s{i % 5}") for i in range(120)]
    odd = ["", None, "  \t\n", "été Straße  İK 日本語 😀\t\r\n x\x1cy", "the end; the END\x0bthe end, the end", "alpha beta " * 3000, "...!!!"]
    made = prose + [(200 + i, t, None if i % 2 else "de", None if i % 2 else "") for i, t in enumerate(odd)]
    return made + prose[:4] + [(None, prose[5][1], "fr", "hot"), (None, prose[6][1], "fr", "hot")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Documents with further columns named as the operators' own."""
    made = [(*r, 1, "x", 2.0) for r in rows]
    return spark.createDataFrame(made, "doc_id bigint, text string, lang string, source string, size int, phrase string, rank double").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_brute_force(spark, docs, rows, longest):
    target = ["Alpha river river", None, "", "stone-cloud"]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text or ""))
        return len(words), [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    def buckets(texts):
        return collections.Counter(zlib.crc32(f.encode()) % 50 for t in texts for f in features(t)[1])

    of_docs, of_target = buckets(r[1] for r in rows), buckets(target)
    all_docs, all_target = sum(of_docs.values()), sum(of_target.values())
    scored = []
    for doc_id, text, *_ in rows:
        n_words, found = features(text)
        gain = [math.floor(1000 * math.log((of_target[b] + 1) * (all_docs + 50) / ((of_docs[b] + 1) * (all_target + 50)))) for b in (zlib.crc32(f.encode()) % 50 for f in found)]
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = sum(gain) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, n_words, len(found), sum(gain), score))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0, r[2]))
    drawn = len(able) * 30 // 100
    expected = collections.Counter([(*r, i + 1 if i < drawn else None) for i, r in enumerate(able)] + [(*r, None) for r in scored if r[1] < 20])
    targets = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample(docs, targets, percent=30, buckets=50, longest=longest, seed=7)
    assert collections.Counter(map(tuple, found.collect())) == expected


def test_ranks_of_many_equal_scores(spark):
    runs = spark.range(5000, numPartitions=7).select((F.col("id") % 3).alias("a"), (-F.col("id")).alias("b")).sortWithinPartitions("a", "b").checkpoint()
    ranked = importance.rank_by_regular_sampling(runs, ["a", "b"], "place").collect()
    assert [(r.a, r.b) for r in sorted(ranked, key=lambda r: r.place)] == sorted((i % 3, -i) for i in range(5000))
    assert sorted(r.place for r in ranked) == list(range(1, 5001))


def test_resampling_of_nothing(spark, docs, empty):
    assert importance.resample(empty, docs).count() == 0
    assert importance.resample(docs, empty).count() == docs.count()


def test_targets_stop_at_what_sources_hold():
    found = mixing.source_targets({"a": 10, "b": 1000, "c": 0, None: 500}, {"a": 3, "b": 1, "c": 2, None: 2}, 900, 2)
    assert found == {"a": 20.0, "b": pytest.approx(880 / 3), "c": 0.0, None: pytest.approx(1760 / 3)}


def test_mix_reaches_targets_in_an_even_order(docs, rows):
    weights = {"": 1, "hot": 3, "s0": 1, "s1": 2, "s2": 3, None: 1}
    found = mixing.mix_sources(docs, weights).collect()
    sizes = collections.Counter()
    for _, text, _, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = mixing.source_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    assert collections.Counter(r.doc_id for r in found) == collections.Counter(r[0] for r in rows)
    taken, places = collections.Counter(), []
    for r in found:
        assert (r.source_size, r.target) == (sizes[r.source], pytest.approx(targets[r.source]))
        assert 0 <= r.taken <= 2 * r.size and len(r.places) == math.ceil(r.taken / max(1, r.size))
        taken[r.source] += r.taken
        places += [(place, min(r.size, r.taken - i * r.size), r.source) for i, place in enumerate(sorted(r.places))]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1
    places.sort()
    ends = np.cumsum([words for _, words, _ in places]).tolist()
    assert [place for place, *_ in places] == [0, *ends[:-1]] and ends[-1] == sum(taken.values())
    again = mixing.mix_sources(docs.repartition(3), weights).drop("places")
    assert collections.Counter(map(tuple, again.collect())) == collections.Counter(tuple(r)[:-1] for r in found)


def test_mix_of_nothing(docs, empty):
    assert mixing.mix_sources(empty, {}).count() == 0
    assert {r.taken for r in mixing.mix_sources(docs, {}).collect()} == {0}


def _collocations(rows, least, longest, covered, top):
    counts, totals = collections.Counter(), collections.Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _ascii_lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = collections.defaultdict(list)
    able = {p: f for p, f in counts.items() if f >= least and len(p) > 2}
    around = collections.defaultdict(int)
    for (lang, *p), f in able.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                around[(lang, *p[i : i + k])] = max(around[(lang, *p[i : i + k])], f)
    for (lang, *p), a in able.items():
        if 100 * around[(lang, *p)] >= covered * a:
            continue
        n = totals[lang]
        score, _, left, right = min((1000 * a * n // (counts[(lang, *p[:k])] * counts[(lang, *p[k:])]), k, counts[(lang, *p[:k])], counts[(lang, *p[k:])]) for k in range(1, len(p)))
        found[lang].append((-score, -a, " ".join(p).encode(), left, right, n))
    return [(lang, i + 1, p.decode(), -a, left, right, n, -s) for lang, rest in found.items() for i, (s, a, p, left, right, n) in enumerate(sorted(rest)[:top])]


@pytest.mark.parametrize("least, longest, covered, top, chunk", [(3, 5, 100, 2000, 6_000_000), (2, 3, 60, 7, 100)])
def test_collocations_equal_brute_force(monkeypatch, docs, rows, least, longest, covered, top, chunk):
    monkeypatch.setattr(collocations, "_CHUNK", chunk)
    monkeypatch.setattr(collocations, "_BLOCK", chunk)
    found = collocations.collocations(docs, least, longest, covered, top).collect()
    assert sorted(map(tuple, found)) == sorted(_collocations(rows, least, longest, covered, top))


def test_collocations_with_a_full_bitmap(docs, rows):
    counts, _ = collocations.phrase_counts(docs, least=2, longest=3, bitmap_bits=64)
    expected, _ = collocations.phrase_counts(docs, least=2, longest=3)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, expected.collect()))


def test_stripes_are_unpacked_straight_to_their_entries(docs, capsys):
    """A row for each stripe on the way would add rows that grow with the tasks times the frequent phrases."""
    frequent = collocations.FrequentPhrases(np.full(1, -1, "int64").view("uint64"), np.zeros(0, "uint64"), np.zeros(0, "uint64"))
    found = collocations.extensions(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")), 2, frequent)
    found.explain()
    assert capsys.readouterr().out.count("Generate inline") == 1
    assert found.where("lang = 'und' and prefix = 'alpha' and next = 'beta'").first().f == 3000


def test_collocations_of_nothing(empty):
    assert collocations.collocations(empty).count() == 0


def test_scores_beyond_64_bits(spark):
    a, n = 3 * 10**12, 7 * 10**14
    row = spark.createDataFrame([(a, n, a + 1, a + 2)], "a bigint, n bigint, l bigint, r bigint")
    assert row.select(collocations.cut_score()).first()[0] == 1000 * a * n // ((a + 1) * (a + 2))

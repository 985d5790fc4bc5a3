"""Corpus operators against brute-force versions on small rows, with odd ones among them."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dongflow.llm import bpe, components, embedding_dedup, encoding, exact_dedup, language_id, license_scan, line_dedup, packing, quality, simhash, token_files

WORDS = "alpha beta gamma delta river stone cloud paper green seven window market".split()


def _texts() -> list[str | None]:
    """Made-up texts: random prose, copies, near copies, shared lines, odd and very long ones."""
    rng = random.Random(5)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(3, 60))).capitalize() + "." for _ in range(40)]
    shared = "This line stands in many of the documents."
    long = " ".join(rng.choices(WORDS, k=4000))
    near = [prose[0] + " " + " ".join(rng.choices(WORDS, k=300)) + tail for tail in ("", " end")]
    return [
        None, "", " ", "\n", "!!!", "été Straße  İK 日本語 😀\t\r\n x", "<|endoftext|> a<|endoftext|>", "\x00\x1c it's 'll",
        long, long, long + "x", *prose, *prose[:5], *near, *[f"{p}\n  {shared.upper()}\t\nend {i}" for i, p in enumerate(prose[:6])],
        "Released under the MIT License.\nnothing else", "Licensed under the\nApache License, Version 2.0 and CC-BY-NC", "under the mit license under the mit license",
    ]


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {7 * i + 3: t for i, t in enumerate(_texts())}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with further columns named as the operators' own."""
    rows = [(k, t, "x", 1, ["y"], 2) for k, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, name string, key int, blocks array<string>, line int").repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _ascii_lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def _components(nodes, links) -> dict:
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


@pytest.mark.parametrize("block_key", [None, lambda block: F.length(block).cast("bigint")], ids=["hashed", "clashing keys"])
def test_exact_duplicates(docs, texts, block_key):
    same = collections.defaultdict(list)
    for k, t in texts.items():
        same[t or ""].append(k)
    found = exact_dedup.exact_duplicates(docs.unionByName(docs.limit(3)), block_chars=16, block_key=block_key).collect()
    expected = {(k, max(v), len(v), k == max(v), _sha(t)) for t, v in same.items() for k in v}
    assert sorted(map(tuple, found)) == sorted(expected)


def test_exact_duplicates_without_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (1, "a"), (None, "b")], "doc_id bigint, text string")
    found = {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.exact_duplicates(rows).collect()}
    assert found == {(None, 1, False), (1, 1, True), (None, None, True)}


def test_simhash_groups(docs, texts):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text or ""))
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {k: fingerprint(t) for k, t in texts.items()}
    low = _components(prints, [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {k: (f"{v:016x}", low[k]) for k, v in prints.items()}


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("crowd", [2, 1000])
def test_close_fingerprints_connect_what_is_close(spark, max_bits, crowd):
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(30)}
    for v in list(values)[:10]:
        values |= {v ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 1, 2, 2, 3, 4)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "bits bigint")
    found = simhash.close_fingerprints(prints, max_bits, crowd=crowd).collect()
    near = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits]
    assert _components(signed, found) == _components(signed, near)


def test_components_of_paths_stars_and_null_links(spark):
    path = list(range(100, 140))
    random.Random(1).shuffle(path)
    links = [*zip(path, path[1:]), *[(5, n) for n in range(6, 90)], (200, 200), (None, 3), (6, 5)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**{n: 100 for n in path}, **{n: 5 for n in range(5, 90)}}


def test_repeated_lines(docs, texts):
    key = lambda line: _ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    held = collections.defaultdict(set)
    for k, t in texts.items():
        for line in (t or "").split("\n"):
            held[key(line)].add(k)
    expected = {}
    for k, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == k]
        expected[k] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    for batches in (1, 5):
        found = line_dedup.drop_repeated_lines(docs, batches=batches).collect()
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == expected
    assert any(n for *_, n in expected.values())


def test_license_phrases_and_notices(docs, texts):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert found.keys() == texts.keys()
    for k, t in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(t or ""))
        places = [(i, label) for p, label in license_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts, r = [i for i, _ in places], found[k]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        # Brute force: every run of words, across lines, against every notice.
        similar = set()
        for label, notice in license_scan.NOTICES:
            wanted, run = set(license_scan._words(notice)), license_scan.run_length(notice)
            runs = [set(words[i : i + run]) for i in range(max(1, len(words)))]
            others = [set(license_scan._words(n)) for other, n in license_scan.NOTICES if other != label]
            own = set().union(*[wanted - o for o in others if len(wanted & o) >= 0.9 * len(wanted)])
            similar |= {label for x in runs if own <= x and len(wanted & x) >= 0.9 * len(wanted)}
        assert r.labels == ",".join(sorted(similar | {label for _, label in places}))


@pytest.mark.parametrize("mark", ["", "# ", "REM "])
def test_license_notices_wrapped_over_lines(spark, mark):
    prose = random.Random(8)
    rows, expected = [], {}
    for i, (label, notice) in enumerate(license_scan.NOTICES):
        for width in (20, 40, 80):
            before, after = (" ".join(prose.choices(WORDS, k=prose.randint(0, 300))) for _ in range(2))
            wrapped = "\n".join(mark + line for line in textwrap.wrap(notice, width))
            rows.append((len(rows), f"{before}\n{wrapped}\n{after}"))
            expected[rows[-1][0]] = label
    # The words of a notice, but far apart.
    rows.append((len(rows), (" " + " ".join(WORDS * 10) + "\n").join(license_scan.NOTICES[7][1].split())))
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {k: (found[k].labels, found[k].score) for k in expected} == {k: (label, 1) for k, label in expected.items()}
    assert (found[len(rows) - 1].labels, found[len(rows) - 1].score) == ("", 0)


def test_scattered_words_are_no_license(spark):
    # Made-up prose that holds all words of a notice, but no notice.
    text = "The report was released on Monday. The museum said the MIT team holds a license to operate under the lake"
    found = license_scan.scan_licenses(spark.createDataFrame([(1, text), (2, "Nothing of the kind.")], "doc_id bigint, text string")).collect()
    assert [(r.labels, r.score) for r in found] == [("", 0), ("", 0)]


@pytest.mark.parametrize("width", [64, 768])
def test_trees_part_vectors_of_any_width(width):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(19_000, width))
    near = x[:1000] + rng.normal(size=(1000, width)) * 0.38  # cosine of about 0.935
    x = np.concatenate([x, near])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    forest = embedding_dedup.Forest.fit(x, len(x), 6, 400, embedding_dedup.spill(width, 0.93, 0.64), 1)
    leaves = [set(names) for names in forest.leaves(x)]
    close = [i for i in range(1000) if x[i] @ x[19_000 + i] >= 0.93]
    assert len(close) > 300
    assert sum(not leaves[i].isdisjoint(leaves[19_000 + i]) for i in close) >= 0.95 * len(close)
    sizes = collections.Counter(name for names in leaves for name in names)
    assert sum(n * n for n in sizes.values()) < 0.5 * len(x) ** 2 and max(sizes.values()) < len(x) / 20


def test_bpe_is_that_of_the_library(docs, texts, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    found = {r.doc_id: (r.ids, r.decoded) for r in bpe.encode_documents(docs, vocabulary, batch_chars=500).collect()}
    assert found == {k: (library.encode(t or "", add_special_tokens=False).ids, t or "") for k, t in texts.items()}


def test_new_words_are_merged_side_by_side(vocabulary, monkeypatch):
    from tokenizers import Tokenizer

    draw, steps, ranks = random.Random(7), [], bpe.Vocabulary.ranks
    monkeypatch.setattr(bpe.Vocabulary, "ranks", lambda *pairs: steps.append(1) or ranks(*pairs))
    made_up = {"".join(draw.choices("aaeinorst", k=draw.randint(1, 16))) for _ in range(8000)}
    library = Tokenizer.from_file(vocabulary)
    encoder = bpe.Encoder(bpe.Vocabulary(vocabulary))
    assert encoder.encode([" ".join(made_up)])[0].tolist() == library.encode(" ".join(made_up), add_special_tokens=False).ids
    assert len(steps) <= 1 + 2 * 16  # as many as the longest word needs, however many words there are


@pytest.mark.parametrize("remember", [500, 800_000])
def test_bpe_of_short_and_long_words_is_that_of_the_library(vocabulary, remember):
    from tokenizers import Tokenizer

    draw, library = random.Random(6), Tokenizer.from_file(vocabulary)
    pieces = ["it's", "dogs'", "a", "B2", "½", "é", "中文", "_", ",", ".", "!!", "'ll", " ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\u3000", "\0", "<|endoftext|>"]
    made_up = ["".join(draw.choices(pieces, k=20)) for _ in range(3000)]
    made_up += ["".join(draw.choices("aabcé", k=k)) for k in (*range(100, 140), 3000)] + ["a" * k for k in range(120, 135)] + ["-" * 1000, ""]
    encoder = bpe.Encoder(bpe.Vocabulary(vocabulary), remember)
    found = [ids for i in range(0, len(made_up), 100) for ids in encoder.encode(made_up[i : i + 100])]
    assert [ids.tolist() for ids in found] == [library.encode(t, add_special_tokens=False).ids for t in made_up]
    assert [encoder.vocabulary.decode(ids) for ids in found] == made_up


def test_encoder_with_little_memory_is_that_of_the_library(vocabulary):
    draw = random.Random(5)
    pieces = ["it's", "dogs'", "a", "B2", "½", "é", "中文", "_", ",", ".", "!!", "'ll", " ", " ", "  ", "\n", "\t", "\u3000", "<|endoftext|>"]
    made_up = ["".join(draw.choices(pieces, k=20)) for _ in range(3000)]
    encoder = encoding.TextEncoder(vocabulary, remember=500)
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in made_up]
    assert [ids.tolist() for ids in encoder.encode(made_up)] == expected


def test_token_files_round_trip(spark, docs, texts, vocabulary):
    from tokenizers import Tokenizer

    library, folder, start, expected = Tokenizer.from_file(vocabulary), token_files.new_folder(spark), 0, []
    for k in sorted(texts):
        ids = np.array([*library.encode(texts[k] or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((k, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = token_files.read_token_files(token_files.write_token_files(docs, folder, vocabulary), folder)
    assert sorted(map(tuple, found.collect())) == expected


def test_token_files_hold_rows_without_an_id(spark, vocabulary):
    rows = [(None, "river"), (2**60 + 1, "stone"), (None, "cloud"), (-4, None), (None, "river"), (0, "paper")]
    table, folder = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), token_files.new_folder(spark)
    found = token_files.read_token_files(token_files.write_token_files(table, folder, vocabulary), folder).orderBy("start").collect()
    assert [r.doc_id for r in found] == [-4, 0, 2**60 + 1, None, None, None]
    assert [r.start for r in found] == [0, *itertools.accumulate(r.n_tokens for r in found)][:-1]


def test_packing_places_every_token_once(docs, texts, vocabulary):
    from tokenizers import Tokenizer

    library, expected = Tokenizer.from_file(vocabulary), []
    for k, text in texts.items():
        ids, end = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for piece, length in enumerate([(len(ids) - 1) % 128 + 1] + [128] * ((len(ids) - 1) // 128)):
            expected.append((k, piece, end, length, zlib.crc32(ids[end:end + length].tobytes())))
            end += length
    rows = packing.pack_documents(docs, vocabulary, capacity=128).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    places = collections.defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for held in places.values():
        ends = list(itertools.accumulate(n for _, n in sorted(held)))
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(places) <= -(-sum(r.length for r in rows) // 128) * 1.1 + 1


def _held(runs):
    """The lengths in each sequence of a packing plan, in order of their places."""
    held = collections.defaultdict(list)
    for r in runs:
        for i in range(r.count):
            held[r.sequence + i // r.each].append((r.offset + i % r.each * r.length, r.length))
    return [sorted(places) for places in held.values()]


@pytest.mark.parametrize("mean", [5.0, 6.5, 7.2])
def test_packing_plan_is_close_to_the_bound(mean):
    lengths = np.clip(np.random.default_rng(0).lognormal(mean, 0.9, 20_000).astype(int), 1, 2048)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    held = _held(packing.plan_sequences(counts, 2048))
    assert collections.Counter(n for places in held for _, n in places) == counts
    assert all(o == sum(n for _, n in places[:i]) for places in held for i, (o, _) in enumerate(places))
    assert all(sum(n for _, n in places) <= 2048 for places in held)
    # A piece over half a sequence shares it with no other such piece.
    least = max(lengths.sum() / 2048, (lengths > 1024).sum())
    assert len(held) <= 1.01 * least


def test_packing_plans_of_few_pieces_need_no_more_sequences_than_any_other():
    rng = random.Random(5)

    def fewest(pieces, rooms=()):
        if not pieces:
            return len(rooms)
        first, rest = pieces[0], pieces[1:]
        tries = [fewest(rest, (*rooms, 20 - first))]
        tries += [fewest(rest, (*rooms[:i], room - first, *rooms[i + 1:])) for i, room in enumerate(rooms) if room >= first]
        return min(tries)

    extra = 0
    for _ in range(30):
        pieces = [rng.randint(1, 20) for _ in range(rng.randint(0, 7))]
        held = _held(packing.plan_sequences(dict(collections.Counter(pieces)), 20))
        assert sorted(n for places in held for _, n in places) == sorted(pieces)
        extra += len(held) - fewest(tuple(pieces))
    assert extra <= 1


def test_configurations_reach_the_least_total():
    # Two of 6 and one of 8 fill a sequence of 20; eight of each need 4 + 4 / 2 sequences.
    found = packing.optimal_configurations([8, 6], [8, 8], 20)
    assert sum(times for _, times in found) == pytest.approx(6.0)
    assert all(sum([8, 6][i] * n for i, n in uses.items()) <= 20 for uses, _ in found)


def test_languages_on_held_out_texts(spark, empty):
    rng = random.Random(3)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sche", "rung", "pfe", "zu"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(12)), lang) for i in range(200) for lang in ["aa" if i % 3 else "bb"]]
    odd = [(1000, None, "aa"), (1001, "12 !?", "bb"), (1002, "漢字", None)]
    table = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(table, F.col("doc_id") % 2 == 0).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows if i % 2)
    assert found[1000].lang_pred == found[1001].lang_pred == "und" and found[1002].lang_pred in parts
    assert {r.lang_pred for r in language_id.identify_languages(table.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_language_model_scores_a_word_by_its_longest_known_part(spark):
    rows = [(1, "straße straße", "de"), (2, "école", "fr")]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    key = lambda item: np.array(xxhash.xxh64_intdigest(item, 42), "uint64").view("int64")
    log = lambda kind, item: model.logs[kind][model.keys[kind] == key(item)][0]
    word, part, unknown = model.word_scores(["école", "straßen", "žž"])
    assert np.allclose(word, log(0, "école"))
    assert np.allclose(part, np.mean([log(5, g) for g in ("<stra", "straß", "traße")], axis=0))
    assert np.allclose(unknown, np.mean([log(1, "<"), log(1, ">")], axis=0))


def test_quality_on_held_out_texts(spark, docs, empty):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choices(WORDS, k=rng.randint(5, 80))).capitalize() + "."
    bad = lambda: "!! ".join(rng.choices(WORDS, k=rng.randint(5, 80))).upper()
    rows = [(i, bad() if i % 4 == 0 else good()) for i in range(300)]
    table = spark.createDataFrame(rows + [(900, None), (None, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(900, None)], "doc_id bigint, quality int")
    found = quality.score_quality(table, labels, F.col("doc_id") < 200).collect()
    assert len(found) == 302 and all(0 <= r.score <= 1 for r in found)
    held_out = [r.predicted == int(r.doc_id % 4 != 0) for r in found if r.doc_id is not None and 200 <= r.doc_id < 300]
    assert np.mean(held_out) >= 0.95
    assert {r.score for r in quality.score_quality(table, labels.where("quality IS NULL")).collect()} == {0.5}


def test_vector_links_and_groups(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    near = lambda c, n: [c + rng.normal(size=16) * 0.08 for _ in range(n)]
    vectors = [*centres, *near(centres[0], 80), *itertools.chain.from_iterable(near(c, 2) for c in centres[1:30])]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None), (905, [], 0), (906, [1.0, 2.0], 0), (907, [2.0, 4.0], 0)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id bigint, embedding array<double>, label int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    links = [(a, b) for a, b in itertools.combinations(unit, 2) if a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93] + [(906, 907)]
    count = collections.Counter(itertools.chain.from_iterable(links))
    low = _components([r[0] for r in rows + odd], links)
    found = embedding_dedup.near_duplicate_vectors(table, n_trees=8, leaf_rows=20, block_rows=15, overlap=0.1).collect()
    assert {r.vec_id for r in found} == set(low) and len(found) == len(low)
    assert all(r.n_links <= count[r.vec_id] for r in found)
    assert sum(r.n_links for r in found) >= 0.9 * sum(count.values())
    assert np.mean([r.component_id == low[r.vec_id] and r.kept == (r.vec_id == low[r.vec_id]) for r in found]) >= 0.9


@pytest.mark.parametrize("sample_rows, split_rows", [(100, 20_000), (1, 20_000), (1, 1000)])
def test_vector_links_with_a_small_sample(spark, sample_rows, split_rows):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(8000, 64))
    x = np.concatenate([x, x[0] + rng.normal(size=(600, 64)) * 0.25])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>, label int")
    crowd = x[8000:] / np.linalg.norm(x[8000:], axis=1, keepdims=True)
    links = (crowd @ crowd.T >= 0.93).sum() - len(crowd)
    found = embedding_dedup.near_duplicate_vectors(table, n_trees=2, leaf_rows=20, sample_rows=sample_rows, split_rows=split_rows).where("vec_id >= 8000")
    assert found.agg(F.sum("n_links")).first()[0] >= 0.97 * links


def test_vectors_of_one_label_meet_once(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 16))
    x[2000:] = x[:1000] + rng.normal(size=(1000, 16)) * 0.3
    x = x.astype("float32")
    unit = x.astype("float64") / np.linalg.norm(x.astype("float64"), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id bigint, embedding array<float>, label int")
    usable = table.select("vec_id", "embedding", F.lit("1/").alias("own"))
    for block_rows, blocks in ((25_000, 1), (1100, 3)):
        copies = embedding_dedup.meetings(usable, 0.93, 6, 25_000, 0.64, 20_000, 20_000, block_rows, 1)
        assert copies.count() == blocks * len(x)
        found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table, block_rows=block_rows).collect()}
        assert [found[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
        low = _components(range(len(x)), zip(*(at.tolist() for at in np.nonzero(np.triu(linked, 1)))))
        assert all(found[i].component_id == low[i] for i in range(len(x)))


def test_empty_tables_give_empty_results(spark, empty, vocabulary):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    folder = token_files.new_folder(spark)
    for found in (
        exact_dedup.exact_duplicates(empty), simhash.near_duplicates(empty), line_dedup.drop_repeated_lines(empty), license_scan.scan_licenses(empty),
        quality.score_quality(empty, labels), language_id.identify_languages(empty), bpe.encode_documents(empty, vocabulary),
        packing.pack_documents(empty, vocabulary), token_files.read_token_files(token_files.write_token_files(empty, folder, vocabulary), folder),
        embedding_dedup.near_duplicate_vectors(vectors),
    ):
        assert found.collect() == []

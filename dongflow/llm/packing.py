"""Packing documents into as few training sequences as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dongflow.llm.encoding import text_encoder
from dongflow.llm.shared import checkpoint, texts, with_positions


@dataclass(frozen=True)
class Run:
    """Pieces ``first`` to ``first + count - 1`` of the order by length, all equally long.

    ``each`` of them lie side by side in one sequence, from ``offset`` on; the next
    ``each`` lie in the next sequence.
    """

    first: int
    count: int
    length: int
    each: int
    sequence: int
    offset: int


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenised documents, each closed by ``end_id``, cut where longer than ``capacity``.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``. All
    pieces of a document but the first are ``capacity`` long.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch["doc_id"], encoder.encode(batch["text"].tolist())):
                ids = np.append(found, np.uint32(end_id)).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start = end
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return texts(docs).mapInPandas(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def _fullest(room: int, sizes: list[int], left: list[int]) -> dict[int, int]:
    """Counts by index into ``sizes`` that fill ``room`` best, with at most ``left`` of each.

    The sums that can be reached are the bits of an integer; one per size is kept to
    trace back the way to the largest.
    """
    reached, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for i, size in enumerate(sizes):
        for _ in range(min(left[i], room // size)):
            wider = reached | (reached << size & mask)
            if wider == reached:
                break
            steps.append((i, reached))
            reached = wider
        if reached >> room:
            break
    at, chosen = reached.bit_length() - 1, {}
    for i, before in reversed(steps):
        if not before >> at & 1:
            chosen[i] = chosen.get(i, 0) + 1
            at -= sizes[i]
    return chosen


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pieces that are worth most together among those that fit one sequence, as counts by size."""
    wanted = np.flatnonzero(worth > 1e-12)
    held, gain, best = sizes[wanted], worth[wanted], np.zeros(capacity + 1)
    added = np.full(capacity + 1, -1)
    for room in range(int(held.min(initial=capacity + 1)), capacity + 1):
        fits = held <= room
        values = np.where(fits, gain + best[np.where(fits, room - held, 0)], 0.0)
        i = int(values.argmax())
        best[room] = best[room - 1]
        if values[i] > best[room]:
            best[room], added[room] = values[i], i
    uses, room = np.zeros(len(sizes)), capacity
    while room:
        if added[room] < 0:
            room -= 1
        else:
            uses[wanted[added[room]]] += 1
            room -= int(held[added[room]])
    return float(best[capacity]), uses


def optimal_configurations(sizes: list[int], counts: list[int], capacity: int, excess: float = 0.0005) -> list[tuple[dict[int, int], float]]:
    """How often to use which configuration so that the fewest sequences hold all pieces.

    ``counts`` pieces of each of a few ``sizes`` are covered by at most as many different
    configurations (pieces by index into ``sizes``), used a fractional number of times.
    The linear program starts from sequences of one size each; the configuration that
    its prices favour most comes in, until the total is within ``excess`` of the least.
    """
    size, number = np.array(sizes), len(sizes)
    chosen = np.diag((capacity // size).astype(float))
    for _ in range(100 * number):
        inverse = np.linalg.inv(chosen)
        times = np.maximum(inverse @ np.array(counts, float), 0.0)
        value, uses = _best_configuration(size, inverse.sum(axis=0), capacity)
        if value <= 1 + excess:
            break
        change = inverse @ uses
        lasts = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1.0), np.inf)
        chosen[:, int(lasts.argmin())] = uses
    return [({int(i): int(column[i]) for i in np.flatnonzero(column)}, float(n)) for column, n in zip(chosen.T, times)]


def plan_sequences(counts: dict[int, int], capacity: int, groups: tuple[int, ...] = (4, 8, 16, 64), small: float = 0.45) -> list[Run]:
    """Where the pieces of each length go, from the number of pieces of each length.

    Of the plans with each number of ``groups``, the one with the fewest sequences. Few groups
    leave wide gaps that small pieces fill well; a corpus of mostly large pieces needs more.
    """
    plans = [_grouped_plan(counts, capacity, number, small) for number in groups]
    return min(plans, key=lambda runs: max((r.sequence - (-r.count // r.each) for r in runs), default=0))


def _grouped_plan(counts: dict[int, int], capacity: int, groups: int, small: float) -> list[Run]:
    """A plan by linear grouping with up to ``groups`` groups of large pieces.

    Lengths over ``small * capacity`` are sorted and dealt into groups of equal
    cardinality, and each length is rounded up to the largest of its group. For these
    few sizes the best configurations are found, and each is used as often as it goes in
    whole. Then actual lengths take the place of rounded ones. The few large pieces that
    fractions leave over are combined by their actual lengths, and the small pieces go,
    longest first, where they leave the least room. The work depends on ``capacity``
    and ``groups``, not on the number of pieces.
    """
    position, firsts = 0, {}
    for length in sorted(counts):
        firsts[length] = position
        position += counts[length]
    runs: list[Run] = []
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: first sequence, how many
    sequences = 0

    def use(members: list[list[list[int]]], uses: dict[int, int], times: int) -> None:
        """Fill ``times`` sequences with the longest pieces left of each group that ``uses`` names."""
        nonlocal sequences
        slots = [i for i, n in uses.items() for _ in range(n)]
        while times:  # stretches over which every slot gets pieces of one length
            # A slot at the end of a length may need single pieces of the next.
            stretch = min(times, *(max(1, members[i][0][1] // n) for i, n in uses.items()))
            offset = 0
            for i in slots:
                length = members[i][0][0]
                runs.append(Run(firsts[length], stretch, length, 1, sequences, offset))
                firsts[length] += stretch
                members[i][0][1] -= stretch
                if not members[i][0][1]:
                    members[i].pop(0)
                offset += length
            gaps[capacity - offset].append((sequences, stretch))
            sequences += stretch
            times -= stretch

    large = [[n, counts[n]] for n in sorted(counts, reverse=True) if n > small * capacity]
    per_group = max(1, -(-sum(c for _, c in large) // groups))
    members: list[list[list[int]]] = []
    room = 0
    for length, count in large:
        while count:
            if not room:
                members.append([])
                room = per_group
            taken = min(room, count)
            members[-1].append([length, taken])
            count, room = count - taken, room - taken
    if members:
        left = [sum(c for _, c in m) for m in members]
        for uses, times in optimal_configurations([m[0][0] for m in members], left, capacity):
            whole = min(int(times + 1e-6), *(left[i] // n for i, n in uses.items()))
            use(members, uses, whole)
            for i, n in uses.items():
                left[i] -= n * whole

    over: dict[int, int] = {}
    for length, count in (m for group in members for m in group):
        over[length] = over.get(length, 0) + count
    while over:
        sizes = sorted(over, reverse=True)
        left = [over[n] - (n == sizes[0]) for n in sizes]
        uses = _fullest(capacity - sizes[0], sizes, left)
        uses[0] = uses.get(0, 0) + 1
        times = min(over[sizes[i]] // n for i, n in uses.items())
        use([[[n, over[n]]] for n in sizes], uses, times)
        over = {n: c for i, n in enumerate(sizes) if (c := over[n] - uses.get(i, 0) * times)}

    for length in sorted((n for n in counts if n <= small * capacity), reverse=True):
        count, gap = counts[length], length
        while count:
            while gap <= capacity and not gaps[gap]:
                gap += 1
            each = min(gap, capacity) // length
            if gap > capacity:
                first, many, gap_here = sequences, -(-count // each), capacity
                sequences += many
            else:
                (first, many), gap_here = gaps[gap].pop(), gap
            full = min(many, count // each)
            if full:
                runs.append(Run(firsts[length], full * each, length, each, first, capacity - gap_here))
                gaps[gap_here - each * length].append((first, full))
            rest = count - full * each if full < many else 0
            if rest:
                runs.append(Run(firsts[length] + full * each, rest, length, rest, first + full, capacity - gap_here))
                gaps[gap_here - rest * length].append((first + full, 1))
            if many > full + bool(rest):
                gaps[gap_here].append((first + full + bool(rest), many - full - bool(rest)))
            firsts[length] += full * each + rest
            count -= full * each + rest
    return sorted(runs, key=lambda r: r.first)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Returns the rows of ``token_pieces`` with ``sequence_id`` and ``offset``, the
    piece's place in its sequence; places follow each other without gaps from 0. A null
    or empty text is a document of the end id alone. Repeated rows and rows without a
    ``doc_id`` are packed like any others. An empty table gives an empty result.

    Only the number of pieces of each length, ``capacity`` numbers at most, reaches the
    driver. Its plan names pieces by their position in the order of length.
    """
    order = ["length", "doc_id", "piece", "ids_crc32"]
    pieces = checkpoint(token_pieces(docs, vocabulary, capacity, end_id))
    runs = plan_sequences(dict(pieces.groupBy("length").count().collect()), capacity)
    table = np.array([[r.first, r.each, r.length, r.sequence, r.offset] for r in runs], "int64").reshape(-1, 5)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch.pop("position").to_numpy("int64")
            first, each, length, sequence, offset = table[np.searchsorted(table[:, 0], at, "right") - 1].T
            yield batch.assign(sequence_id=sequence + (at - first) // each, offset=offset + (at - first) % each * length)

    ordered = checkpoint(pieces.repartitionByRange(*order).sortWithinPartitions(*order))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return with_positions(ordered, "position").mapInPandas(place, schema)

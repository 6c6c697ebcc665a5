"""Document fingerprints that still match after edits.

A text is cut where its own content says so: a gear hash over the last 32 bytes marks the places, so an
inserted or deleted passage moves no cut beyond its surroundings. Places are rarer before the wanted
chunk size and more frequent after it, which keeps sizes close together. The fingerprint is the set of
chunk digests with their lengths. How much of the shorter text lies in the other, by length, is the
likeness of two documents; it also finds a document inside a longer one.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.shingles import RollingHash
from larder.llm.staging import in_slices

#: Bytes of a chunk: at least, wanted, at most. The most must fit one byte.
LEAST, WANTED, MOST = 12, 32, 160
#: One place in 2 ** bits ends a chunk before and after the wanted size.
BITS_BEFORE, BITS_AFTER = 6, 4
#: Bytes that the gear hash looks back; texts are hashed together with as many zeros between them.
WINDOW = 32
#: Text hashed at once.
GROUP_BYTES = 1 << 19

GEAR = np.random.default_rng(20_240_915).integers(0, 2**32, 256, dtype=np.uint32)
LENGTH_BITS = np.uint64(0xFF)


def gear_hash(text: np.ndarray) -> np.ndarray:
    """At each byte the hash ``h = 2 * h + gear[byte]`` modulo 2 ** 32, which covers the last 32 bytes."""
    h = GEAR[text]
    for span in (1, 2, 4, 8, 16):
        h[span:] += h[:-span] << np.uint32(span)
    return h


def chunk_ends(rare: list[int], frequent: list[int], start: int, end: int) -> Iterator[int]:
    """Where the chunks of a text from ``start`` to ``end`` stop, given the sorted places to cut."""
    while end - start > LEAST:
        i = bisect_left(rare, start + LEAST)
        if i < len(rare) and rare[i] < start + WANTED:
            start = rare[i]
        else:
            i = bisect_left(frequent, start + WANTED)
            start = min(frequent[i] if i < len(frequent) else end, start + MOST)
        if start >= end:
            break
        yield start
    yield end


class Fingerprinter:
    """Fingerprints of many texts; equal texts have equal ones."""

    def __init__(self):
        self.rolling = RollingHash()

    def _group(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        gap = bytes(WINDOW)
        buf = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
        hashes = gear_hash(buf)
        frequent = np.flatnonzero(hashes >> np.uint32(32 - BITS_AFTER) == 0)
        rare = frequent[hashes[frequent] >> np.uint32(32 - BITS_BEFORE) == 0]
        rare, frequent = (rare + 1).tolist(), (frequent + 1).tolist()
        ends, first, start = [], [0], WINDOW
        starts: list[int] = []
        for text in texts:
            if text:
                cuts = list(chunk_ends(rare, frequent, start, start + len(text)))
                starts += [start, *cuts[:-1]]
                ends += cuts
            first.append(len(ends))
            start += len(text) + WINDOW
        begin, stop = np.array(starts, np.int64), np.array(ends, np.int64)
        self.rolling.load(buf)
        chunks = (self.rolling.part(begin, stop) & ~LENGTH_BITS) | (stop - begin).astype(np.uint64)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(chunks[a:b])

    def sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Each text's distinct chunks, sorted: 56 bits of digest and 8 bits of length."""
        group: list[bytes] = []
        held = 0
        for text in texts:
            group.append(text)
            held += len(text) + WINDOW
            if held >= GROUP_BYTES:
                yield from self._group(group)
                group, held = [], 0
        if group:
            yield from self._group(group)


def encode(chunks: np.ndarray) -> str:
    """A chunk set as text."""
    return base64.b64encode(chunks.astype(">u8").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    """The chunk set behind a fingerprint."""
    return np.frombuffer(base64.b64decode(fingerprint), ">u8").astype(np.uint64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of the shorter chunk set, by length, that the other holds as well, from 0 to 1. Two
    empty sets are alike, an empty and another one are not."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    shared = np.intersect1d(a, b, assume_unique=True) & LENGTH_BITS
    return float(shared.sum() / min((a & LENGTH_BITS).sum(), (b & LENGTH_BITS).sum()))


def _fingerprint_rows(kept: int, columns: int, pairs: list[tuple[int, int]]):
    """Replaces the last ``columns`` columns of a batch, texts, by their fingerprints and likenesses."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker = Fingerprinter()
        for batch in in_slices(batches):
            texts = [[t or b"" for t in c.to_pylist()] for c in batch.columns[kept:]]
            distinct = list(dict.fromkeys(t for column in texts for t in column))  # copies are cut once
            sets = dict(zip(distinct, maker.sets(distinct)))
            prints = [pa.array([encode(sets[t]) for t in column], pa.string()) for column in texts]
            alike = [pa.array([likeness(sets[a], sets[b]) for a, b in zip(texts[i], texts[j])], pa.float64()) for i, j in pairs]
            arrays = [*batch.columns[:kept], *prints, *alike]
            yield pa.RecordBatch.from_arrays(arrays, [f"c{i}" for i in range(len(arrays))])

    return rows


def fingerprint_texts(docs: DataFrame, texts: dict[str, str], alike: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with fingerprints in place of texts.

    ``texts`` names the columns that hold texts and, for each, the column of its fingerprint. ``alike``
    names columns for the likeness of two of these texts. All other columns of ``docs`` stay. A null text
    counts as empty; an empty text has an empty fingerprint. Equal texts have equal fingerprints, in any
    row, column and run. Fingerprints grow with their texts (about a third of the size); whole texts are
    covered.
    """
    alike = alike or {}
    others = [c for c in docs.columns if c not in texts]
    order = list(texts)
    pairs = [(order.index(a), order.index(b)) for a, b in alike.values()]
    fields = [(c, docs.schema[c].dataType.simpleString()) for c in others]
    fields += [(c, "string") for c in texts.values()] + [(c, "double") for c in alike]
    found = docs.select(*[F.col(f"`{c}`") for c in others], *[F.col(f"`{c}`").cast("binary") for c in order]).mapInArrow(
        _fingerprint_rows(len(others), len(order), pairs), ", ".join(f"c{i} {kind}" for i, (_, kind) in enumerate(fields))
    )
    return found.toDF(*[name for name, _ in fields])

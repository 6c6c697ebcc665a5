"""Packing token streams into training sequences of fixed length, in order.

Documents follow each other as one stream of tokens. Where to cut it is chosen by dynamic
programming over document and sentence ends: the best way to reach a cut is the best earlier cut
within one sequence length, plus the padding in between and a penalty for cutting a document. With
a queue that keeps earlier cuts in rising order of cost, each cut costs one step.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from larder.llm.staging import in_slices

#: Token that ends every document.
END = 1
#: Costs in padding tokens: a sequence, a cut at a sentence end, a cut within a sentence.
SEQUENCE_COST, SENTENCE_COST, WORD_COST = 8, 1, 8
#: Longest stretch without a place to cut.
STRIDE = 256
#: Tokens cut at a time by one task, and new words between which it forgets those not used again.
STREAM_TOKENS = 1 << 20
REMEMBERED_WORDS = 250_000


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself where it prints, else the
    next free one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    free = iter(range(256, 512))
    return [chr(b if b in prints else next(free)) for b in range(256)]


class WordCoder(dict):
    """Token ids, as little-endian 32-bit numbers, of words between white space.

    The tokenizer drops white space and never joins across it, so a text's ids are those of its
    words in order. Plain words skip the tokenizer's normalising and splitting. Ids of recent words are
    remembered, in two generations: only words used again outlive the next one.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.older: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        if word in self.older:
            self[word] = self.older[word]
            return self[word]
        core = word[:-1] if word[-1] in ".," else word
        if core.isalpha() and max(core) < "Ā":
            plain = core.lower()
            if plain == word:
                spelled = word if word.isascii() else "".join(self.letters[b] for b in word.encode())
                ids = np.array([t.id for t in self.model.tokenize(spelled)], "<u4").tobytes()
            else:
                ids = self[plain] if core == word else self[plain] + self[word[-1]]
        else:
            ids = self._whole(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python, not to the tokenizer
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.split()))

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether it ends a sentence."""
        vocab = self.tokenizer.get_vocab()
        ends = np.zeros(max(vocab.values()) + 1, bool)
        ends[[i for t, i in vocab.items() if t.removesuffix("</w>")[-1:] in {".", "!", "?"}]] = True
        return ends


_CODERS: dict[str, tuple[WordCoder, np.ndarray]] = {}


def _coder(definition: str) -> tuple[WordCoder, np.ndarray]:
    """The coder of this worker process, kept from task to task."""
    if definition not in _CODERS:
        coder = WordCoder(definition)
        _CODERS[definition] = coder, coder.sentence_ends()
    return _CODERS[definition]


def choose_cuts(places: np.ndarray, costs: np.ndarray, length: int, last: bool) -> list[int]:
    """The cheapest cuts of a stream, as indices into ``places``.

    ``places`` are the positions where it may be cut, rising from 0, at most ``length`` apart;
    ``costs`` what a cut there costs. A sequence costs its padding to ``length``, none when its own
    length is a power of two. Unless this is the ``last`` part of the stream, its end may stay uncut.
    """
    n = len(places)
    short = [(p, np.searchsorted(places, places - p)) for p in (1 << k for k in range(length.bit_length())) if p < length]
    exact: dict[int, list[int]] = {}
    for p, at in short:
        for j in np.flatnonzero(places[at] == places - p).tolist():
            exact.setdefault(j, []).append(int(at[j]))
    where, extra = places.tolist(), (costs + SEQUENCE_COST).tolist()
    best, before = [0.0] * n, [0] * n
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])  # (cost + position, cut), rising
    for j in range(1, n):
        at = where[j]
        while where[queue[0][1]] < at - length:
            queue.popleft()
        cost, i = queue[0]
        cost += length - at
        for k in exact.get(j, ()):
            if best[k] < cost:
                cost, i = best[k], k
        cost += extra[j]
        best[j], before[j] = cost, i
        key = cost + at
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    j = n - 1
    if not last:
        j = min((k for k in range(n) if where[k] >= where[-1] - length), key=lambda k: best[k] - where[k] / length)
    cuts = [j]
    while j:
        j = before[j]
        cuts.append(j)
    return cuts[::-1]


def _places(stream: np.ndarray, ends: np.ndarray, sentence_end: np.ndarray, length: int, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream may be cut, and the cost of each cut."""
    total = len(stream)
    cost = np.full(total + 1, np.inf)
    cost[::STRIDE] = WORD_COST
    if last:  # every token, so that the rest can split into powers of two
        tail = cost[max(0, total - 2 * length) :]
        tail[tail == np.inf] = WORD_COST
    cost[1:][sentence_end[stream]] = SENTENCE_COST
    cost[ends] = 0
    cost[[0, total]] = 0
    places = np.flatnonzero(cost < np.inf)
    return places, cost[places]


def _piece_rows(definition: str, length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, sentence_end = _coder(definition)
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple[int, int, bytes, int]] = []  # doc_id, tokens already placed, ids left, all its tokens
        waiting = 0

        def place(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, waiting, sequence
            ids = b"".join(h[2] for h in held)
            ends = np.cumsum([len(h[2]) // 4 for h in held])
            places, costs = _places(np.frombuffer(ids, "<u4"), ends, sentence_end, length, last)
            cuts = places[choose_cuts(places, costs, length, last)]
            stop = int(cuts[-1])
            first = np.append(0, ends[:-1])
            edges = np.unique(np.concatenate([cuts, ends[ends < stop]]))
            doc = np.searchsorted(ends, edges[:-1], side="right")
            window = np.searchsorted(cuts, edges[:-1], side="right") - 1
            size = np.diff(edges)
            placed = np.array([h[1] for h in held], np.int64)
            spans = zip((edges[:-1] * 4).tolist(), (edges[1:] * 4).tolist())
            view = memoryview(ids)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array([held[d][0] for d in doc.tolist()], pa.int64()),
                    "start": pa.array(edges[:-1] - first[doc] + placed[doc]),
                    "length": pa.array(size),
                    "ids_crc32": pa.array([zlib.crc32(view[a:b]) for a, b in spans], pa.int64()),
                    "doc_tokens": pa.array([held[d][3] for d in doc.tolist()], pa.int64()),
                    "sequence_id": pa.array(sequence + window),
                    "offset": pa.array(edges[:-1] - cuts[window]),
                }
            )
            sequence += len(cuts) - 1
            rest = []
            for (doc_id, done, own, tokens), a, b in zip(held, first.tolist(), ends.tolist()):
                if b > stop:
                    skip = max(0, stop - a)
                    rest.append((doc_id, done + skip, own[4 * skip :], tokens))
            held, waiting = rest, len(ids) // 4 - stop

        end = np.array([END], "<u4").tobytes()
        for batch in in_slices(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = coder.encode(text or "") + end
                held.append((doc_id, 0, ids, len(ids) // 4))
                waiting += len(ids) // 4
                if waiting >= STREAM_TOKENS:
                    yield from place(last=False)
        if held:
            yield from place(last=True)

    return rows


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048) -> DataFrame:
    """Packs all documents into sequences of at most ``length`` tokens, with little padding.

    A document's tokens are its text's ids and the token ``END``. Returns one row per piece of a
    document: ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of
    its ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. Each partition of ``docs`` is packed in its own order; sequences are padded to ``length``
    unless theirs is a power of two.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts have only
    the end token. Repeated rows are packed each. No rows give no pieces. ``tokenizer_file`` is read on
    the driver; its vocabulary must be byte-level, mark word ends and drop white space.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.selectExpr("CAST(doc_id AS LONG) doc_id", "text").mapInArrow(_piece_rows(definition, length), schema)

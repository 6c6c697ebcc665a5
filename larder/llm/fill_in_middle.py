"""Fill-in-the-middle training texts, cut between lines.

A model that only reads forward learns to fill gaps when a text's middle is moved to its end, behind
marks that name the parts. Texts are first stored as independent zstandard frames, with the lines and
characters that end before each frame. Where a text is cut then follows from the counts: only the
frames that hold a cut are decompressed, all others move as they are, and the result is again a list
of frames that can be read one after another. The stored frames serve any number of passes, with other
seeds or rates, over the same texts.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import in_slices, staged

#: The marks in front of the parts.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
#: Text in one frame, before compression.
FRAME_BYTES = 1 << 16
#: Rows of one Arrow batch that are handled together.
SLICE_ROWS = 256

FRAMES_SCHEMA = "doc_id long, n long, marked boolean, frames array<binary>, lines array<long>, chars array<long>"
RESULT_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, frames array<binary>"


def count_chars(text: bytes) -> int:
    """Code points of UTF-8 text."""
    return len(text.decode("utf-8", "replace"))


def frame_cuts(text: bytes, size: int) -> list[bytes]:
    """The text in pieces of about ``size`` bytes; no code point is split."""
    pieces, start = [], 0
    while start < len(text):
        end = min(start + size, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        pieces.append(text[start:end])
        start = end
    return pieces


def _frame_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in in_slices(batches, SLICE_ROWS):
            out = {c: [] for c in ("doc_id", "n", "marked", "frames", "lines", "chars")}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                text = text or b""
                lines, chars, frames = [0], [0], []
                for piece in frame_cuts(text, size):
                    frames.append(pack(piece))
                    lines.append(lines[-1] + piece.count(b"\n"))
                    chars.append(chars[-1] + count_chars(piece))
                n = lines[-1] + (1 if text and not text.endswith(b"\n") else 0)
                for column, value in zip(out.values(), (doc_id, n, any(m in text for m in MARKS), frames, lines, chars)):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds)], list(out))

    return rows


def store_frames(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """The texts of ``docs`` (``doc_id``, ``text``; other columns are ignored) as stored frames.

    Returns ``doc_id``, ``n`` (lines; the last may lack its line break), ``marked`` (the text holds one
    of the marks), ``frames``, and ``lines`` and ``chars``: line breaks and code points before each frame and
    in all. Null and empty texts have no frames.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return staged(texts.mapInArrow(_frame_rows(frame_bytes), FRAMES_SCHEMA), "text_frames")


class _Cutter:
    """Cuts one stored text after any of its lines."""

    def __init__(self, frames: list[bytes], lines: list[int], chars: list[int], pack, unpack):
        self.frames, self.lines, self.chars, self.pack = frames, lines, chars, pack
        self.open = lru_one(lambda i: unpack(frames[i]))

    def after(self, line: int) -> tuple[int, int, int]:
        """Frame, byte in it, and code points before the end of the given line (0: the start)."""
        if line == 0:
            return 0, 0, 0
        if line > self.lines[-1]:  # the last line has no line break
            return len(self.frames), 0, self.chars[-1]
        frame = bisect_left(self.lines, line) - 1
        text, at = self.open(frame), 0
        for _ in range(line - self.lines[frame]):
            at = text.index(b"\n", at) + 1
        return frame, at, self.chars[frame] + count_chars(text[:at])

    def between(self, start: tuple[int, int, int], end: tuple[int, int, int]) -> list[bytes]:
        """The frames of the text between two cuts; whole frames are taken as they are."""
        (first, a, _), (last, b, _) = start, end
        if first == last:
            return [self.pack(self.open(first)[a:b])] if b > a else []
        head = [self.pack(self.open(first)[a:])] if a else [self.frames[first]]
        return head + self.frames[first + 1 : last] + ([self.pack(self.open(last)[:b])] if b else [])


def lru_one(load):
    """``load`` that remembers its last result: two cuts often share a frame."""
    held: dict[int, bytes] = {}

    def get(i: int) -> bytes:
        if i not in held:
            held.clear()
            held[i] = load(i)
        return held[i]

    return get


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four repeatable 32-bit draws for a document; those of a missing id are its seed's alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def _moved_rows(seed: int, fim_percent: int, spm_percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, unpack = zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress
        p_mark, s_mark, m_mark = ([pack(m)] for m in MARKS)
        for batch in in_slices(batches, SLICE_ROWS):
            out = []
            for doc_id, n, marked, frames, lines, chars in zip(*(c.to_pylist() for c in batch.columns)):
                h1, h2, h3, h4 = draws(seed, doc_id)
                if not frames or marked or h3 % 100 >= fim_percent:
                    out.append((doc_id, n, "plain", None, None, frames))
                    continue
                text = _Cutter(frames, lines, chars, pack, unpack)
                first, second = (text.after(k) for k in sorted((h1 % (n + 1), h2 % (n + 1))))
                prefix, middle = text.between((0, 0, 0), first), text.between(first, second)
                suffix = text.between(second, (len(frames), 0, chars[-1]))
                if h4 % 100 < spm_percent:
                    form, moved = "spm", s_mark + suffix + p_mark + prefix + m_mark + middle
                else:
                    form, moved = "psm", p_mark + prefix + s_mark + suffix + m_mark + middle
                out.append((doc_id, n, form, first[2], second[2] - first[2], moved))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary()))
            names = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "frames")
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*out), kinds)], names)

    return rows


def move_middles(stored: DataFrame, seed: int = 7, fim_percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Texts stored by ``store_frames`` with their middles moved to the end.

    Two draws per document, which depend on ``seed`` and ``doc_id`` only, choose the lines between which
    the middle lies; each part may be empty. Returns one row per row: ``doc_id``, ``n`` (lines), ``form``,
    ``prefix_chars`` and ``middle_chars`` (code points, null if plain) and ``frames``, the new text. Forms:
    ``psm`` has the parts in the order prefix, suffix, middle; ``spm`` suffix, prefix, middle; each behind
    its mark. ``plain`` texts stay as they are: empty ones, those that hold a mark, and all but
    ``fim_percent`` of the rest. Of the others ``spm_percent`` are ``spm``.
    """
    return stored.select("doc_id", "n", "marked", "frames", "lines", "chars").mapInArrow(_moved_rows(seed, fim_percent, spm_percent), RESULT_SCHEMA)


def restore(text: bytes, form: str) -> bytes:
    """The original of a text that was moved into ``form``."""
    if form == "plain":
        return text
    first, second = (PREFIX, SUFFIX) if form == "psm" else (SUFFIX, PREFIX)
    one, rest = text[len(first) :].split(second)
    two, middle = rest.split(MIDDLE)
    return one + middle + two if form == "psm" else two + middle + one


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in in_slices(batches, SLICE_ROWS):
        texts = pa.array([b"".join(map(unpack, frames)) for frames in batch["frames"].to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts.cast(pa.string())], [*batch.schema.names[:-1], "text"])


def as_texts(moved: DataFrame) -> DataFrame:
    """The result of ``move_middles`` with a plain ``text`` instead of ``frames``."""
    return moved.mapInArrow(_text_rows, RESULT_SCHEMA.replace("frames array<binary>", "text string"))


def _digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in in_slices(batches, SLICE_ROWS):
        moved, restored = [], []
        for form, frames in zip(batch["form"].to_pylist(), batch["frames"].to_pylist()):
            whole, pieces = hashlib.sha256(), []
            for frame in frames:
                pieces.append(unpack(frame))
                whole.update(pieces[-1])
            moved.append(whole.hexdigest())
            restored.append(hashlib.sha256(restore(b"".join(pieces), form)).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(moved), pa.array(restored)], [*batch.schema.names[:-1], "output_sha256", "restored_sha256"]
        )


def with_digests(moved: DataFrame) -> DataFrame:
    """The result of ``move_middles`` with hashes instead of ``frames``: that of the new text, and that
    of the original as rebuilt from the new text and its form."""
    return moved.mapInArrow(_digest_rows, RESULT_SCHEMA.replace("frames array<binary>", "output_sha256 string, restored_sha256 string"))

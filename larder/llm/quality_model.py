"""A quality classifier: kernel ridge regression on document statistics, with calibrated scores.

Random Fourier features stand in for a Gaussian kernel, so the fit needs nothing but sums over
rows (the normal equations), which every task adds up for itself. The sums are kept by fold:
leaving a fold out is a subtraction, and the scores of left-out rows give the isotonic curve that
turns a raw score into a chance of being good text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.rows import text_key
from larder.llm.staging import in_slices, staged

STATISTICS = (
    "log_chars", "log_words", "word_length", "distinct_words", "top_word", "repeated_words", "sentence_words", "distinct_lines",
    "upper", "digits", "marks", "symbols", "breaks", "symbol_runs",
)
FEATURES = 256
RIDGE = 1.0
FOLDS = 5
BINS = 1000
#: Width of the kernel in standard deviations of the statistics, times the root of their number.
WIDTH = 1.0

_CODES = np.arange(256)
_CLASSES = np.stack(
    [
        (_CODES >= 65) & (_CODES <= 90),
        (_CODES >= 48) & (_CODES <= 57),
        np.isin(_CODES, list(b".,;:'()-")),
        (_CODES > 32) & (_CODES < 127) & ~np.isin(_CODES, list(b".,;:'()-")) & ~np.isin(_CODES | 32, np.arange(97, 123)) & ~((_CODES >= 48) & (_CODES <= 57)),
        _CODES == 10,
    ],
    axis=1,
).astype(float)


def text_statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of one text; all zero when it is null or has no words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    upper, digits, marks, symbols, breaks = np.bincount(raw, minlength=256) @ _CLASSES / len(raw)
    seen = Counter(words)
    n = len(words)
    lines = text.split("\n")
    ends = text.count(".") + text.count("!") + text.count("?")
    return [
        np.log1p(len(text)), np.log1p(n), len(text) / n, len(seen) / n ** 0.9, max(seen.values()) / n, sum(map(str.__eq__, words, words[1:])) / n,
        np.log1p(n / (ends + 1)), len(set(lines)) / len(lines), upper, digits, marks, symbols, breaks, float(np.sqrt(symbols)),
    ]


def _statistics_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        rows = [text_statistics(t) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "text_key", "statistics"])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``statistics`` of every row of ``docs``."""
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    return columns.mapInArrow(_statistics_rows, "doc_id long, text_key long, statistics array<double>")


def is_held_out(doc_id: str | Column) -> Column:
    """Whether a document's label is kept for testing: a third of all ids, by their CRC-32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


@dataclass
class Kernel:
    """Maps statistics to random Fourier features, after scaling them to the training rows."""

    mean: np.ndarray
    deviation: np.ndarray

    def __post_init__(self):
        rng = np.random.default_rng(7)
        d = len(self.mean)
        self.directions = rng.normal(size=(d, FEATURES)) / (WIDTH * np.sqrt(d))
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.deviation, -8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(scaled), 1))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), len(STATISTICS))


@dataclass
class QualityModel:
    """A fitted classifier. ``weights`` is None when there was nothing to learn from."""

    kernel: Kernel | None = None
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(statistics), 0.5)
        return np.interp(self.kernel.features(statistics) @ self.weights, *self.curve)


def _equation_rows(kernel: Kernel):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row of the normal equations at a time: fold, row number, sums of its products."""
        sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = kernel.features(_matrix(batch["statistics"]))
            both = np.hstack([z, batch["quality"].to_numpy()[:, None]])
            fold = batch["fold"].to_numpy()
            for k in range(FOLDS):
                sums[k] += z[fold == k].T @ both[fold == k]
        fold, line = np.divmod(np.arange(FOLDS * (FEATURES + 1)), FEATURES + 1)
        yield pa.RecordBatch.from_arrays([pa.array(fold, pa.int32()), pa.array(line, pa.int32()), pa.array(list(sums.reshape(len(fold), -1)))], ["fold", "line", "sums"])

    return rows


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(r.values.to_numpy() for r in table["sums"])
    return pa.table({"fold": table["fold"][:1], "line": table["line"][:1], "sums": pa.array([total])})


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best rising step curve through weighted points sorted by ``x`` (pool adjacent violators),
    as points to interpolate between."""
    blocks: list[list[float]] = []
    for a, b, w in zip(x, y, weight):
        blocks.append([a, a, b, w])
        while len(blocks) > 1 and blocks[-2][2] >= blocks[-1][2]:
            _, high, mean, n = blocks.pop()
            last = blocks[-1]
            blocks[-1] = [last[0], high, (last[2] * last[3] + mean * n) / (last[3] + n), last[3] + n]
    return np.array([v for b in blocks for v in b[:2]]), np.repeat([b[2] for b in blocks], 2)


def fit_quality_model(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits the classifier on labelled documents.

    ``statistics`` comes from ``document_statistics``; ``labels`` has ``doc_id`` and ``quality`` (0 or
    1). Labels repeated for a document are averaged; null labels and documents without one are left
    out. The driver gets the normal equations and the binned curve, whose sizes are fixed.
    """
    target = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    rows = staged(
        statistics.join(target, "doc_id").select("statistics", "quality", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")), "labelled"
    )
    items = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    n, *moments = rows.agg(F.count("*"), *map(F.avg, items), *map(F.stddev_pop, items)).first()
    if not n:
        return QualityModel()
    kernel = Kernel(np.array(moments[: len(items)]), np.maximum(np.array(moments[len(items) :]), 1e-9))
    lines = rows.mapInArrow(_equation_rows(kernel), "fold int, line int, sums array<double>").groupBy("fold", "line").applyInArrow(_add_up, "fold int, line int, sums array<double>")
    sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    for fold, line, values in lines.collect():
        sums[fold, line] = values

    def solve(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(equations[:, :-1] + RIDGE * np.eye(FEATURES + 1), equations[:, -1])

    total = sums.sum(axis=0)
    left_out = np.stack([solve(total - s) for s in sums])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = kernel.features(_matrix(batch["statistics"]))
            score = (z * left_out[batch["fold"].to_numpy()]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.clip(score, -1, 2)), batch["quality"]], ["score", "quality"])

    width = F.floor(F.col("score") * BINS)
    bins = rows.mapInArrow(raw, "score double, quality double").groupBy(width.alias("bin")).agg(F.avg("score"), F.avg("quality"), F.count("*")).orderBy("bin").collect()
    _, x, y, weight = map(np.array, zip(*bins))
    return QualityModel(kernel, solve(total), isotonic(x, y, weight))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``text_key`` and ``score`` (0 to 1, higher is better text) of every row of ``statistics``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(model.scores(_matrix(batch["statistics"])))], ["doc_id", "text_key", "score"])

    return statistics.mapInArrow(rows, "doc_id long, text_key long, score double")


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every document after learning from the labels that are not held out.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from a
    score of 0.5) and ``text_key``, a hash of the text. Only the text is used. Null and empty texts are scored like a text without words;
    rows without an id are scored too. Without usable labels every score is 0.5.
    """
    statistics = staged(document_statistics(docs), "statistics")
    model = fit_quality_model(statistics, labels.where(~is_held_out("doc_id")))
    return score_quality(statistics, model).select("doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "text_key")

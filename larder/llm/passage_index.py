"""An index of long passages that grows batch by batch, so that a new batch never reprocesses the corpus.

The index is a logarithmic family of levels. A new batch gets its sparse suffix arrays (see
``suffix_dedup``) and is scanned against the stored levels for passages that occur in both; then its arrays
become a level of their own, which absorbs the levels that are no larger. So each suffix is rewritten a
logarithmic number of times. Of stored suffixes only those that may start like one of the batch are shuffled.

Once two copies of the text around an anchor are known, all its passages are marked and further copies tell
nothing new. Levels therefore keep two of them, however often a passage occurs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.staging import in_slices, staged
from larder.llm.suffix_dedup import (
    _RESULT_SCHEMA,
    COMPARED,
    RANGE_BYTES,
    REPEATED,
    SUFFIX,
    _around_rows,
    _deal,
    _repeated_passages,
    _result_columns,
    _shared_suffixes,
    _suffix_rows,
    _verdict,
    merge_levels,
)
from larder.sources.folders import path_exists

#: Suffixes in one fingerprint range, on average.
RANGE_SUFFIXES = 1 << 16
#: A bitmap of 2**26 bits (8 MB) tells how suffixes of a batch start; Spark's bitmaps hold 2**15 bits each.
PLACE_SHIFT, PART_BITS = np.uint64(64 - 26), 15
PARTS = 1 << 26 - PART_BITS

ENTRIES = "range int, entries binary"
SPANS = "key long, lo array<int>, hi array<int>"
STATE = "batch int, texts array<string>, spans array<string>, levels array<struct<folder: string, suffixes: long>>"


def _start_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entries in batch["entries"]:
            place = np.unique(np.frombuffer(entries.as_py(), SUFFIX)["start"] >> PLACE_SHIFT).astype(np.int64)
            parts, first = np.unique(place >> PART_BITS, return_index=True)
            bitmaps = []
            for held in np.split(place, first[1:]):
                bits = np.zeros(1 << PART_BITS, bool)
                bits[held & (1 << PART_BITS) - 1] = True
                bitmaps.append(np.packbits(bits).tobytes())
            yield pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.int32()), "bits": pa.array(bitmaps, pa.binary())})


def _deal_again(ranges: int, wanted: np.ndarray | None = None):
    """Stored arrays cut at other borders, without suffixes that start like none of those wanted."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entries in batch["entries"]:
                held = np.frombuffer(entries.as_py(), SUFFIX)
                if wanted is not None:
                    place = (held["start"] >> PLACE_SHIFT).astype(np.int64)
                    held = held[wanted[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 > 0]
                if len(held):
                    yield _deal(held, ranges)

    return rows


def _level(table: pa.Table) -> pa.Table:
    """One sorted array of a range, with at most two copies of the text around an anchor."""
    s = merge_levels(np.frombuffer(e.as_py(), SUFFIX) for e in table["entries"])
    s = s[np.lexsort((s["around"], s["start"]))]
    third = np.zeros(len(s), bool)
    third[2:] = (s["start"][2:] == s["start"][:-2]) & (s["around"][2:] == s["around"][:-2])
    return pa.table({"range": table["range"][:1], "entries": pa.array([s[~third].tobytes()], pa.binary())})


def _what_is_left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        spans = zip(*(batch[c].to_pylist() for c in ("text", "lo", "hi")))
        results = [_verdict(text.encode("utf-8", "surrogatepass"), np.array(lo or [], np.int64), np.array(hi or [], np.int64)) for text, lo, hi in spans]
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **_result_columns(results)})


class PassageIndex:
    """The index in the folder ``path``, which all executors share; a new folder is an empty index.

    A batch counts once its last small file, the new state, is written: one that stops earlier changes
    nothing and can be added again. One writer at a time is assumed. Levels that were absorbed stay on disk,
    unused, for readers that still hold an earlier state.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _state(self) -> dict:
        if not path_exists(self.spark, f"{self.path}/states"):
            return {"batch": 0, "texts": [], "spans": [], "levels": []}
        return self.spark.read.schema(STATE).parquet(f"{self.path}/states").orderBy(F.desc("batch")).first().asDict(recursive=True)

    def _write(self, df: DataFrame, kind: str) -> str:
        folder = f"{kind}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.path}/{folder}")
        return folder

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def _suffixes(self, folder: str) -> int:
        return (self._read([folder], ENTRIES).agg(F.sum(F.octet_length("entries"))).first()[0] or 0) // SUFFIX.itemsize

    def add(self, docs: DataFrame) -> None:
        """Add a batch with ``doc_id`` (long) and ``text``; other columns are ignored, null texts are empty.

        A document that is added again counts as another one, so all its long passages occur elsewhere.
        """
        state = self._state()
        docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
        texts = [*state["texts"], self._write(docs, "texts")]
        new_docs = self._read(texts[-1:], docs.schema)
        size = new_docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        arrays = self._write(new_docs.select("key", "text").mapInArrow(_suffix_rows(max(64, size // RANGE_BYTES)), ENTRIES), "arrays")
        new, n_new = self._read([arrays], ENTRIES), self._suffixes(arrays)

        # scan the stored levels for suffixes that start like those of the batch
        wanted = np.zeros((PARTS, (1 << PART_BITS) // 8), np.uint8)
        for part, bits in new.mapInArrow(_start_bits, "part int, bits binary").groupBy("part").agg(F.bitmap_or_agg("bits")).collect():  # at most 8 MB
            wanted[part] = np.frombuffer(bits, np.uint8)
        stored = sum(level["suffixes"] for level in state["levels"])
        ranges = max(64, int(n_new + stored * np.unpackbits(wanted).mean()) // RANGE_SUFFIXES)
        old = self._read([level["folder"] for level in state["levels"]], ENTRIES)
        dealt = new.mapInArrow(_deal_again(ranges), ENTRIES).union(old.mapInArrow(_deal_again(ranges, wanted.ravel()), ENTRIES))
        lists = "lo array<int>, hi array<int>, state array<int>, start array<long>"
        shared = staged(dealt.groupBy("range").applyInArrow(_shared_suffixes, f"key long, {lists}"), "shared_suffixes")

        # where texts differ around an anchor, their passages are compared one by one
        unsure = shared.where(F.exists("state", lambda s: s.bitwiseAND(COMPARED) > 0)).withColumnRenamed("key", "match_key")
        around = self._read(texts, docs.schema).join(unsure, F.col("key") == F.col("match_key")).select("key", "text", "lo", "hi", "state", "start")
        compared = around.mapInArrow(_around_rows(ranges), "range int, doc array<long>, lo array<int>, size array<int>, around binary")
        repeated = compared.groupBy("range").applyInArrow(_repeated_passages, "key long, from array<int>, to array<int>")
        sure = F.filter(F.arrays_zip("lo", "hi", "state"), lambda s: s["state"].bitwiseAND(REPEATED) > 0)
        known = shared.select("key", sure.alias("sure")).where("size(sure) > 0").select("key", "sure.lo", "sure.hi")
        spans = [*state["spans"], self._write(known.union(repeated), "spans")]

        # the batch becomes a level and absorbs those that are no larger
        levels, absorbed, suffixes = list(state["levels"]), [arrays], n_new
        while levels and levels[-1]["suffixes"] <= suffixes:
            level = levels.pop()
            absorbed.append(level["folder"])
            suffixes += level["suffixes"]
        merged = self._read(absorbed, ENTRIES).mapInArrow(_deal_again(suffixes // RANGE_SUFFIXES + 1), ENTRIES)
        level = self._write(merged.groupBy("range").applyInArrow(_level, ENTRIES), "level")
        levels.append({"folder": level, "suffixes": self._suffixes(level)})
        after = (state["batch"] + 1, texts, spans, [(level["folder"], level["suffixes"]) for level in levels])
        self.spark.createDataFrame([after], STATE).coalesce(1).write.mode("append").parquet(f"{self.path}/states")

    def remaining(self, newest_only: bool = False) -> DataFrame:
        """What is left of each text, or of those of the newest batch, without passages that occur elsewhere
        in any batch so far. Same columns and rules as ``suffix_dedup.remove_repeats``."""
        state = self._state()
        found = self._read(state["spans"], SPANS).groupBy(F.col("key").alias("match_key"))
        spans = found.agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("lo", "hi")])
        texts = self._read(state["texts"][-1:] if newest_only else state["texts"], "doc_id long, text string, key long")
        return texts.join(spans, F.col("key") == F.col("match_key"), "left").select("doc_id", "text", "lo", "hi").mapInArrow(_what_is_left, f"doc_id long, {_RESULT_SCHEMA}")

"""A passage index that is filled in batches gives what one pass over all texts gives."""

import numpy as np
import pytest

from larder.llm.passage_index import SUFFIX, PassageIndex
from larder.llm.suffix_dedup import remove_repeats
from larder.sources.tables import read_table


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_batches_equal_one_table(spark, sf, tmp_path):
    docs = read_table(spark, sf, "documents").select("doc_id", "text")
    index = PassageIndex(spark, str(tmp_path / "index"))
    shares = ["doc_id % 7 < 3", "doc_id % 7 = 3", "doc_id % 7 = 4", "doc_id % 7 > 4"]
    sizes = []
    for share in shares:
        index.add(docs.where(share))
        sizes.append([level["suffixes"] for level in index._state()["levels"]])
    expected = remove_repeats(docs)
    assert found(index.remaining()) == found(expected)
    assert found(index.remaining(newest_only=True)) == found(expected.where(shares[-1]))
    assert [len(s) for s in sizes] == [1, 2, 2, 1]  # the third batch absorbs the second, the last one all
    assert all(s == sorted(s, reverse=True) for s in sizes)


def test_edges_empty_batches_and_frequent_passages(spark, tmp_path):
    # made-up letters, so that only planted passages repeat
    rng = np.random.default_rng(5)
    def letters(n):
        return "".join(rng.choice(list("abcdefgh "), n))

    shared = letters(300)
    first = [(1, letters(500) + shared + letters(90)), (2, None), (3, ""), (None, letters(250))]
    second = [(i, shared) for i in range(10, 60)] + [(4, letters(40) + shared[20:260] + letters(400)), (5, "é" * 150)]
    batches = [spark.createDataFrame(b, "doc_id long, text string") for b in (first, second)]
    index = PassageIndex(spark, str(tmp_path / "index"))
    assert found(index.remaining()) == []
    for batch in (batches[0], batches[0].limit(0), batches[1]):
        index.add(batch)
    assert found(index.remaining()) == found(remove_repeats(batches[0].union(batches[1])))
    before = sum(level["suffixes"] for level in index._state()["levels"])
    index.add(batches[1].where("doc_id >= 10"))
    assert sum(level["suffixes"] for level in index._state()["levels"]) <= before + 2 * len(shared) // 50
    assert index.remaining(newest_only=True).where("n_removed < n_bytes").isEmpty()
    assert SUFFIX.itemsize == 32


def test_a_batch_that_stops_changes_nothing(spark, tmp_path):
    text = "".join(np.random.default_rng(6).choice(list("abcdefgh "), 400))
    index = PassageIndex(spark, str(tmp_path / "index"))
    index.add(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    before = found(index.remaining())
    with pytest.raises(Exception, match="lost"):
        index.add(spark.range(1).selectExpr("id AS doc_id", "CAST(raise_error('lost') AS STRING) AS text"))
    assert found(index.remaining()) == before

"""Results that must not depend on the machine, the file layout or an earlier stop."""

import pytest
from pyspark.sql import functions as F

from larder.errors import InvalidInput
from larder.functions.numbers import parse_number
from larder.operators import clustering as C
from larder.session import work_dir


def split_by_hand(line):
    fields, at = [], 0
    while True:
        if line[at : at + 1] == '"':
            close = line.find('"', at + 1)
            end = len(line) if close < 0 else close + 1
            fields.append(line[at:end])
            at = line.find("\t", end)
        else:
            end = line.find("\t", at)
            fields.append(line[at:] if end < 0 else line[at:end])
            at = end
        if at < 0:
            return fields
        at += 1


def test_a_number_before_a_line_break_does_not_parse(spark):
    rows = spark.createDataFrame([("1.5\n",), ("1.5",)], "v string").select(parse_number("v").alias("n")).collect()
    assert [r.n for r in rows] == [None, 1.5]


def test_kmeans_does_not_depend_on_partitions(spark):
    rows = spark.range(6000).select(F.array(*[(F.xxhash64("id", F.lit(i)) % 1000 / 250.0) for i in range(3)]).alias("scaled"))
    found = [C.sweep_k(rows.repartition(n, F.rand(n)), 2, 5) for n in (1, 3, 16)]
    for scores, centres in found[1:]:
        assert dict(scores) == pytest.approx(dict(found[0][0]))
        assert all(c == pytest.approx(d) for k in centres for c, d in zip(centres[k], found[0][1][k]))


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(InvalidInput):
        work_dir(Session())

"""Jobs that match products across tables, against their reference SQL and their laws."""

import pytest

from larder.jobs import matching as m
from tests.compare import assert_same

CASES = [
    (m.merge_delta_export, m.MERGE_DELTA_EXPORT_SQL),
    (m.labels_as_of_run, m.LABELS_AS_OF_RUN_SQL),
    (m.unify_barcodes, m.UNIFY_BARCODES_SQL),
    (m.request_drift, m.REQUEST_DRIFT_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_spellings_of_a_barcode(spark):
    codes = ["4006381333931", " 04006381333931　", "4006381333932", "96385074", "0096385074", "10012345678902", "0", "", "4006381333931x", "000004006381333931"]
    found = {r.code: r.b for r in spark.createDataFrame([(c,) for c in codes], "code string").select("code", m.barcode("code").alias("b")).collect()}
    assert [found[c] for c in codes] == ["4006381333931"] * 2 + [None] + ["0000096385074"] * 2 + ["10012345678902"] + [None] * 4

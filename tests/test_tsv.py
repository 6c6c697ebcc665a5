"""Reading raw tab-separated exports and preprocessing them straight from text."""
from larder.sources.tsv import read_tsv

HEADER = "code\tproduct_name\tenergy-kcal_100g\tfat_100g\tsaturated-fat_100g\tcarbohydrates_100g\tsugars_100g\tproteins_100g\tsalt_100g"
# made-up export lines: a clean row, a short line, a surplus field, an empty field, a quoted tab,
# an unclosed quote and junk numbers
LINES = [
    "0001\tOil\t880\t99\t14\t0\t0\t0\t0",
    "0002\tShort\t100",
    "0003\tExtra\t100\t1\t1\t10\t1\t1\t0.1\tsurplus",
    "0004\t\t 1.5 \t1\t1\t10\t1\t1\t0.1",
    '0005\t"Quoted\tname"\t250\t3\t0.5\t48\t4\t9\t1.2',
    '0006\t"Unclosed\t250\t3\t0.5\t48\t4\t9\t1.2',
    "0007\tJunk\tabc\t1,5\t1\t10\t1\t1\t0.1",
]


def write_export(tmp_path):
    p = tmp_path / "export.tsv"
    p.write_text("\n".join([HEADER] + LINES) + "\n", encoding="utf-8")
    return str(p)


def test_read_tsv_permissive(spark, tmp_path):
    df = read_tsv(spark, write_export(tmp_path))
    rows = {r["code"]: r for r in df.collect()}
    assert set(rows) == {f"000{i}" for i in range(1, 8)}
    assert rows["0002"]["fat_100g"] is None and rows["0002"]["energy-kcal_100g"] == "100"
    assert rows["0003"]["salt_100g"] == "0.1"
    assert rows["0004"]["product_name"] is None
    assert rows["0005"]["product_name"] == "Quoted\tname" and rows["0005"]["energy-kcal_100g"] == "250"
    assert sorted(rows, key=lambda c: rows[c]["row_no"]) == [f"000{i}" for i in range(1, 8)]
    assert len({r["row_no"] for r in rows.values()}) == 7

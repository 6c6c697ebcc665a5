"""Pieces of DuckDB SQL shared by the reference statements that test the jobs.

The statements run over views named after the input tables. They state what a job returns in
plain SQL, independently of the Spark plan, and the test suite compares both.
"""

from larder.schema import FEATURES

# Same grammar as larder.functions.numbers.NUMBER_PATTERN.
_NUM = r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)"


def num(col: str) -> str:
    """DuckDB expression parsing a raw text value the way ``parse_number`` does."""
    t = f"trim({col}, ' ')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_NUM}') THEN "
        f"CASE WHEN regexp_replace({t}, '^[+-]', '') = 'NaN' THEN 'NaN'::DOUBLE "
        f"WHEN regexp_replace({t}, '^[+-]', '') = 'Infinity' THEN "
        f"(CASE WHEN starts_with({t}, '-') THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END) "
        f"ELSE TRY_CAST({t} AS DOUBLE) END END)"
    )


TYPED_DUMP = "SELECT row_no, code, " + ", ".join(f"{num(f)} AS {f}" for f in FEATURES) + " FROM product_dump"

COMPLETE = " AND ".join(f"({f} IS NOT NULL AND NOT isnan({f}))" for f in FEATURES)
NON_NEGATIVE = " AND ".join(f"coalesce({f} >= 0, false)" for f in FEATURES)
ANY_POSITIVE = " OR ".join(f"coalesce({f} > 0, false)" for f in FEATURES)
SUGAR_OK = "coalesce(sugars_100g <= carbohydrates_100g, false)"
MACRO_TOTAL = "((fat_100g + carbohydrates_100g) + proteins_100g)"
MACRO_OK = f"coalesce({MACRO_TOTAL} <= 100 AND NOT isnan({MACRO_TOTAL}), false)"
RULES = f"({COMPLETE}) AND ({NON_NEGATIVE}) AND ({ANY_POSITIVE}) AND {SUGAR_OK} AND {MACRO_OK}"
VALID_KEY = "code IS NOT NULL AND length(code) <= 64"

CLEANED = (
    f"SELECT * FROM ({TYPED_DUMP}) t WHERE row_no IN "
    f"(SELECT min(row_no) FROM product_dump WHERE {VALID_KEY} GROUP BY code) AND {RULES}"
)

FEATURE_COLS = ", ".join(FEATURES)
COMPLETE_STORED = " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)

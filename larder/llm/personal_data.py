"""Personal data in text: patterns propose, checksums confirm, nearby words adjust the score."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# possessive, and never from the middle of a number: long digit runs are read once
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Length of an account number by country code.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_ID_NUMBER = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Kinds in report order, each with its score before context. The first four are always reported.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "id_number": 0.3}
BASE = ("email", "ip", "card", "phone")
#: Words near a find that speak for its kind, and words that speak for an ordinary number.
CONTEXT = {
    "email": ("mail", "contact"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "bank", "account", "transfer"),
    "id_number": ("ssn", "social", "security", "identity"),
}
AGAINST = ("version", "isbn", "order", "part", "serial")
CONTEXT_CHARS = 40
#: Finds of the added kinds are reported from this score on.
LEAST_SCORE = 0.5


class Find(NamedTuple):
    kind: int
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the digits end in their Luhn check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international account number passes its mod-97 check."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` with a name before it and a domain after it; only text near an ``@`` is read."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        else:
            free = at + 1
        at = text.find("@", free)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, cut to their country's length where words or numbers follow."""
    m = _IBAN.search(text)
    while m:
        start, end = m.span()
        places = [i for i in range(start, end) if text[i] != " "]
        length = _IBAN_LENGTHS.get(m[0][:2], len(places))
        if length <= len(places):
            end = places[length - 1] + 1
        whole = length <= len(places) and (end == m.end() or text[end] == " ")
        if whole and mod_97(text[start:end].replace(" ", "")):
            yield start, end
        else:
            end = start + 4  # another number may start within this match
        m = _IBAN.search(text, end)


def _candidates(text: str) -> Iterator[tuple[str, int, int]]:
    for span in _emails(text):
        yield "email", *span
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", *m.span()
    for span in _accounts(text):
        yield "iban", *span
    for m in _ID_NUMBER.finditer(text):
        yield "id_number", *m.span()


def find_in_text(text: str) -> list[Find]:
    """All reported finds of one text, by kind and start."""
    found = []
    for kind, start, end in _candidates(text):
        near = re.findall(r"[a-z]+", (text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]).lower())
        score = SCORES[kind] + 0.3 * any(w in CONTEXT[kind] for w in near) - 0.3 * any(w in AGAINST for w in near)
        if kind in BASE or score >= LEAST_SCORE:
            found.append(Find(list(SCORES).index(kind), start, end, round(min(1.0, max(0.0, score)), 2)))
    return found


def _listed(finds: list[Find]) -> str:
    kinds = list(SCORES)
    return ",".join(f"{kinds[f.kind]}:{f.start}:{f.end}" for f in finds)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_in_text(t or "") for t in batch["text"].to_pylist()]
        base = [[f for f in finds if f.kind < len(BASE)] for finds in found]
        counts = {f"n_{k}": pa.array([sum(f.kind == i for f in b) for b in base], pa.int64()) for i, k in enumerate(BASE)}
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch["doc_id"],
                **counts,
                "base_sha256": pa.array([hashlib.sha256(_listed(b).encode()).hexdigest() for b in base], pa.string()),
                "spans": pa.array([_listed(f) for f in found], pa.string()),
                "scores": pa.array([[x.score for x in f] for f in found], pa.list_(pa.float64())),
            }
        )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text.

    Returns one row per row of ``docs``: ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone``; ``base_sha256``, a digest of these finds as ``kind:start:end``, by kind and start;
    ``spans``, the same list with account and identity numbers that score high enough; and
    ``scores``, one for each span, raised or lowered by words within ``CONTEXT_CHARS`` characters.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Null and empty texts
    have no finds; repeated rows are reported each. Positions count code points, ends are exclusive.
    """
    schema = "doc_id long, " + ", ".join(f"n_{k} long" for k in BASE) + ", base_sha256 string, spans string, scores array<double>"
    return docs.selectExpr("CAST(doc_id AS LONG) doc_id", "text").mapInArrow(_rows, schema)

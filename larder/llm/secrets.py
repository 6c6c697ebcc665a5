"""Secret scans with corpus-wide ownership frequency.

Patterns propose credentials. One that many owners use in many texts is an example that people
copy from documentation; one that a few owners share, or that only travels with copies of a text,
looks live. Loose patterns would flag far too much on their own, so their finds are only reported
when they look live. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.rows import change_rows
from larder.llm.staging import staged

#: Kinds in report order: pattern, group that holds the credential, and its least length.
KINDS = {
    "assign": (r"""(?i)(?=[psta])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "opaque": (r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+", 0, 20),
}
#: A find of this kind needs lower case, upper case and digits, and must look live.
LOOSE = "opaque"
#: A credential is a copied example when it has spread beyond both; a leaked one seldom does.
MAX_OWNERS = 10
MAX_REPOSITORIES = 20
_BASE = [k for k in KINDS if k != LOOSE]


def _matches(text: str, kind: str) -> Column:
    """The matches of one kind: an array of (start, kind number, end, hash of the credential).

    Positions are the summed lengths of the gaps and matches before, in code points.
    """
    pattern, group, least = KINDS[kind]
    number = list(KINDS).index(kind)
    literal = "r'" + pattern.replace("'", r"\x27") + "'"
    whole, value = (f"regexp_extract_all({text}, {literal}, {g})" for g in (0, group))
    gaps = f"split({text}, {literal}, -1)"
    empty = "CAST(array() AS ARRAY<STRUCT<start: INT, kind: INT, end: INT, hash: BIGINT>>)"
    fits = f"length(m.value) >= {least}"
    if kind == LOOSE:
        fits += " AND m.value RLIKE '[a-z]' AND m.value RLIKE '[A-Z]' AND m.value RLIKE '[0-9]'"
    start = "acc.at + length(m.gap)"
    added = f"array(named_struct('start', {start}, 'kind', {number}, 'end', {start} + length(m.whole), 'hash', xxhash64(m.value)))"
    joined = f"arrays_zip({whole}, {value}, {gaps})"
    named = f"transform({joined}, m -> named_struct('whole', m['0'], 'value', m['1'], 'gap', m['2']))"
    found = (
        f"aggregate({named}, named_struct('at', 0, 'found', {empty}), "
        f"(acc, m) -> named_struct('at', {start} + coalesce(length(m.whole), 0), "
        f"'found', IF(m.whole IS NOT NULL AND {fits}, concat(acc.found, {added}), acc.found)), acc -> acc.found)"
    )
    return F.expr(f"CASE WHEN {text} RLIKE {literal} THEN {found} ELSE {empty} END")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """Credentials in every text, and who else has them.

    Returns one row per row of ``docs``: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the
    finds of the strict kinds; ``base_sha256``, a digest of their list ``kind:start:end``, ordered
    by start and kind; ``spans``, the list with loose finds that look live; ``n_live`` and
    ``n_copied``, the reported finds whose credential looks live or is a copied example; ``live``,
    the live ones as (start, end); ``repositories``, the most repositories that hold any one of its
    credentials (0 without finds); and ``text_key``, a hash of the text.

    A credential is copied when more than ``max_owners`` owners and more than ``max_repositories``
    repositories have it. Both are counted over distinct texts: copies of a text count once, for the
    first of their owners.

    ``docs`` needs ``doc_id``, ``text`` and the owner and repository columns. A null text has no
    finds, a null owner counts as one owner. Repeated rows are reported each; they are the same
    repository. Positions count code points, ends are exclusive.
    """
    text = docs.select(
        "doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"), F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text")
    )
    scanned = staged(
        text.select(F.monotonically_increasing_id().alias("row"), "doc_id", "owner", "repository", "text_key", F.sort_array(F.concat(*[_matches("text", k) for k in KINDS])).alias("found")),
        "secret_candidates",
    )
    uses = staged(scanned.where("size(found) > 0").select("row", "owner", "repository", "text_key", F.explode("found").alias("span")), "secret_uses")
    spread = staged(
        uses.groupBy(F.col("span.hash").alias("hash"), "text_key")
        .agg(F.min(F.struct("owner", "repository")).alias("home"))
        .select("hash", "home.owner", "home.repository")
        .distinct()
        .groupBy("hash", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("hash")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")),
        "secret_spread",
    )
    loose = list(KINDS).index(LOOSE)
    is_live = (F.col("owners") <= max_owners) | (F.col("repositories") <= max_repositories)
    judged = (
        uses.join(spread, uses.span.hash == spread.hash)
        .select("row", "span", "repositories", is_live.alias("is_live"))
        .where((F.col("span.kind") != loose) | F.col("is_live"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("span.start", "span.kind", "span.end", "is_live"))).alias("reported"), F.max("repositories").alias("repositories"))
    )
    out = scanned.join(staged(judged, "secrets"), "row", "left").withColumn("reported", F.coalesce("reported", F.expr("CAST(array() AS ARRAY<STRUCT<start: INT, kind: INT, end: INT, is_live: BOOLEAN>>)")))
    return out.select(
        "doc_id",
        *[F.array_size(F.expr(f"filter(reported, s -> s.kind = {list(KINDS).index(k)})")).cast("long").alias(f"n_{k}") for k in _BASE],
        F.sha2(_listed(F.filter("reported", lambda s: s["kind"] != loose)), 256).alias("base_sha256"),
        _listed(F.col("reported")).alias("spans"),
        F.array_size(F.filter("reported", lambda s: s["is_live"])).cast("long").alias("n_live"),
        F.array_size(F.filter("reported", lambda s: ~s["is_live"])).cast("long").alias("n_copied"),
        F.transform(F.filter("reported", lambda s: s["is_live"]), lambda s: F.struct(s["start"], s["end"])).alias("live"),
        F.coalesce("repositories", F.lit(0)).alias("repositories"),
        "text_key",
    )


def redact_secrets(docs: DataFrame, owner: str = "source", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every live-looking credential replaced by ``mark``, with its own columns.

    Widely copied examples and all other text stay. Rows repeated under one ``doc_id`` each lose
    the finds of their own text; a null text stays null.
    """
    live = find_secrets(docs, owner).where("n_live > 0").select("doc_id", "text_key", "live").dropDuplicates(["doc_id", "text_key"])
    # overlapping finds share one mark
    text = F.expr(
        f"""aggregate(live, named_struct('at', 0, 'out', ''),
            (acc, s) -> named_struct(
                'at', greatest(acc.at, s.end),
                'out', IF(s.start < acc.at, acc.out, concat(acc.out, substring(row.text, acc.at + 1, s.start - acc.at), '{mark}'))),
            acc -> concat(acc.out, substring(row.text, acc.at + 1)))"""
    )

    def redact(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("row").withField("text", F.when(F.col("listed"), text).otherwise(F.col("row.text"))).alias("row"))

    return change_rows(docs, live, redact)

"""Personal data: patterns, and terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form. A
term near such an entity may reveal it as well, as a name beside a phone number does
when it hardly occurs elsewhere. How much of an entity e a term t discloses is their
pointwise mutual information over the corpus, as a share of the entity's own
information: PMI(e; t) / -log p(e). It is 1 if the term never occurs without the
entity, and about 0 for common words. Terms above one threshold are generalised to
their kind, those above a higher one removed, wherever they stand: a name gives its
phone number away in texts without the number, too.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tradelake.llm.columns import stored, with_text_columns

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The look-behind skips starts inside a run of digits, which could match nothing that the run's start does not.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W_]+")
NOT_DIGIT = re.compile(r"[^0-9]")


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str):
    at, free = text.find("@"), 0
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(LOCAL_PART))
        match = DOMAIN.match(text, at) if start < at else None
        free = match.end() if match else at + 1
        if match:
            yield start, free
        at = text.find("@", free)


def entities(text: str) -> list[tuple[int, int, int]]:
    """(start, position in KINDS, end) of all personal data found by form, in code points, by start and kind.

    Matches of one kind do not overlap, the leftmost counts, and one that fails its
    check (IP parts at most 255; 14 to 19 card digits with a right check digit; 10 to 15
    phone digits) is dropped.
    """
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(part.lstrip("0")[:4] or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def _hash(value: str) -> int:
    """Spark's ``xxhash64`` of a string: entities and terms are stored and compared as hashes only."""
    number = xxhash.xxh64_intdigest(value.encode(), 42)
    return number - (1 << 64) if number >> 63 else number


def _outside(found: list[tuple[int, int, int]]) -> Callable[[re.Match], bool]:
    """Tells whether a term lies outside all entities."""
    starts = [start for start, _, _ in found]
    ends = list(accumulate((end for _, _, end in found), max))  # the last end of the entities so far

    def free(m: re.Match) -> bool:
        before = bisect_left(starts, m.end())
        return not before or ends[before - 1] <= m.start()

    return free


def _nearby(text: str, found: list[tuple[int, int, int]], window: int) -> list[tuple]:
    """(entity, term, context, first) of the ``window`` terms on either side of each entity."""
    if not found:
        return []
    rows, seen = [], set()
    free = _outside(found)
    matches = list(TERM.finditer(text))
    starts, ends = [m.start() for m in matches], [m.end() for m in matches]
    for start, _, end in found:
        before, after = bisect_right(ends, start), bisect_left(starts, end)
        terms = [m for m in matches[max(0, before - window) : before] + matches[after : after + window] if free(m)]
        entity, context = _hash(text[start:end]), _hash(" ".join(m[0] for m in terms).lower())
        for m in terms:
            term = _hash(m[0].lower())
            rows.append((entity, term, context, (entity, term) not in seen))
            seen.add((entity, term))
    return rows


FOUND = "base array<struct<start:int,rank:int,end:int,entity:bigint>>, near array<struct<entity:bigint,term:bigint,context:bigint,first:boolean>>"
SPANS = ArrayType(StructType([StructField(name, IntegerType()) for name in ("start", "rank", "end")]))


@F.pandas_udf(SPANS)
def _places(text: pd.Series, disclosing: pd.Series) -> pd.Series:
    """(start, rank, end) of every occurrence of the disclosing terms, given as (term, rank), outside all entities."""

    def places(value: str, terms) -> list[dict]:
        ranks = {t["term"]: t["rank"] for t in terms}
        free = _outside(entities(value))
        found = ((m, ranks.get(_hash(m[0].lower()))) for m in TERM.finditer(value))
        return [{"start": m.start(), "rank": rank, "end": m.end()} for m, rank in found if rank and free(m)]

    return pd.Series([places(v, t) for v, t in zip(text, disclosing, strict=True)], dtype=object)


def find_personal_data(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 5, min_contexts: int = 3, generalise_from: float = 0.8, remove_from: float = 0.95, least_together: float = 0.5
) -> DataFrame:
    """(doc_id, text_hash, base, terms) for every row: personal data found by form, and the terms that disclose it.

    ``base`` and ``terms`` are arrays of (start, rank, end), in code points; ranks
    count KINDS, then 4 for a term to generalise and 5 for one to remove. What a term
    discloses is judged by its occurrences within ``window`` terms of an entity. They must
    have different surroundings in ``min_contexts`` documents, so that neither copies of
    one text nor repetition within it prove anything. Of all documents with the term, at
    least the share ``least_together`` must have it beside the entity, however large the
    corpus is. A term that discloses an entity is
    then listed wherever it stands, in every text, with or without the entity.
    Frequencies are counted over all rows. A null text is an empty one; a repeated row
    is returned as often as it comes.
    """
    docs = df.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))

    def start():
        def scan(texts):
            spans = [(text, entities(text)) for text in ((t or "") for t in texts)]
            return [([(s, k, e, _hash(text[s:e])) for s, k, e in found], _nearby(text, found, window)) for text, found in spans]

        return scan

    found = stored(with_text_columns(docs, "text", FOUND, start, keep_text=False), "personal-data")
    near = found.select(F.explode("near").alias("near")).select("near.*")
    together = near.groupBy("entity", "term").agg(F.count_if("first").alias("together"), F.count_distinct(F.when(F.col("first"), F.col("context"))).alias("contexts"))
    together = together.where(F.col("contexts") >= min_contexts)
    holders = found.select(F.explode(F.array_distinct(F.transform("base", lambda b: b["entity"]))).alias("entity")).groupBy("entity").agg(F.count("*").alias("with_entity"))
    # Cut first, then lowered: a few capitals become a letter and a mark, which would split the term.
    terms = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), lambda t: F.xxhash64(F.lower(t))))
    held = docs.select("doc_id", "text_hash", F.explode(terms).alias("term"))
    holding = held.groupBy("term").agg(F.count("*").alias("with_term"))
    # PMI(e; t) / -log p(e), with an entity that every document holds disclosed by nothing.
    share = 1 - F.try_divide(F.log(F.greatest(F.col("with_term") / F.col("together"), F.lit(1.0))), F.log(F.lit(found.count()) / F.col("with_entity")))
    disclosing = together.join(holders, "entity").join(holding, "term").where((share >= generalise_from) & (F.col("together") >= least_together * F.col("with_term")))
    disclosing = stored(disclosing.groupBy("term").agg(F.max(F.when(share >= remove_from, 5).otherwise(4)).alias("rank")), "disclosing-terms")

    hits = held.join(disclosing, "term").groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text")).agg(F.collect_set(F.struct("term", "rank")).alias("hits"))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text"))
    marked = docs.join(hits, same).dropDuplicates(["of", "of_text"]).select("of", "of_text", _places("text", "hits").alias("terms"))
    base = F.transform("base", lambda b: F.struct(b["start"].alias("start"), b["rank"].alias("rank"), b["end"].alias("end")))
    rows = found.join(marked, same, "left")
    return rows.select("doc_id", "text_hash", base.alias("base"), F.coalesce("terms", F.array().cast(SPANS)).alias("terms"))


def span_text(spans):
    """An array of spans as text: kind:start:end, joined by commas."""
    names = F.array(*(F.lit(name) for name in (*KINDS, "generalised", "removed")))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


@F.pandas_udf(StringType())
def _redact(text: pd.Series, spans: pd.Series) -> pd.Series:
    def clean(value: str, listed: str) -> str:
        parts, at = [], 0
        for kind, start, end in (s.split(":") for s in listed.split(",")):
            if int(start) < at:  # overlaps what was just replaced
                at = max(at, int(end))
                continue
            old = value[int(start) : int(end)]
            general = "NUMBER" if old.isdigit() else "NAME" if old[:1].isupper() else "WORD"
            new = {"removed": "", "generalised": f"[{general}]"}.get(kind, f"[{kind.upper()}]")
            parts += [value[at : int(start)], new]
            at = int(end)
        return "".join(parts) + value[at:]

    return pd.Series([clean(t, s) if t and s else t for t, s in zip(text, spans, strict=True)], dtype=object)


def sanitise(df: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``df`` with personal data in the text replaced by its kind, and disclosing terms generalised or removed.

    All rows and columns stay, in the input's order of columns; texts without findings
    are unchanged. ``settings`` are those of :func:`find_personal_data`.
    """
    found = find_personal_data(df, doc_id, text, **settings)
    spans = F.array_sort(F.concat("base", "terms"))
    found = found.where((F.size("base") > 0) | (F.size("terms") > 0)).select(F.col("doc_id").alias("__of"), F.col("text_hash").alias("__text"), span_text(spans).alias("__spans"))
    found = found.dropDuplicates(["__of", "__text"])
    joined = df.join(found, df[doc_id].eqNullSafe(F.col("__of")) & (F.xxhash64(df[text]) == F.col("__text")), "left")
    clean = F.when(F.col("__spans").isNull(), df[text]).otherwise(_redact(df[text], F.col("__spans")))
    return joined.select(*(clean.alias(c) if c.lower() == text.lower() else df[c] for c in df.columns))

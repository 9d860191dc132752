"""Collocations: the phrases of two or three words that hold together best, per language.

A phrase grows from its prefix, and the prefix bounds what can come of it: no phrase that
begins with the words x y is seen more often than x y, so none scores above
count(x y) / count(x). Pairs of words are counted first. Then the most promising prefixes
are extended, and the texts are read for these alone, until no prefix left could bring a
phrase into the best of its language or decide whether one of them stays.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.columns import stored

_PIECE_END = re.compile(r"[.,;:!?\x0A-\x0D]+")

#: Different phrases that a task counts before it passes them on.
HELD = 1 << 19
#: Bits of the filter that tells tasks which prefixes to extend: 4 MB for a corpus of any size.
FILTER_BITS = 1 << 25


def pieces(text: str | None) -> Iterator[list[str]]:
    """The words of each piece of a text; only A-Z are lower-cased, and no phrase crosses from piece to piece."""
    # Lower-casing bytes leaves all letters but A-Z alone.
    for piece in _PIECE_END.split((text or "").encode().lower().decode()):
        words = [word for word in piece.replace("\t", " ").split(" ") if word]
        if words:
            yield words


def _count(texts: DataFrame, phrases_of: Callable[[str, list[str]], Iterable[str]]) -> DataFrame:
    """(lang, phrase, count) of what ``phrases_of(lang, words)`` gives for all pieces of all texts.

    The empty phrase stands for every word.
    """

    def passed_on(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            columns = [pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "count"])
        counts.clear()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                for words in pieces(text.as_py()):
                    found = counts.setdefault(lang, Counter())
                    found.update(phrases_of(lang, words))
                    found[""] += len(words)
                if sum(map(len, counts.values())) > HELD:
                    yield from passed_on(counts)
        yield from passed_on(counts)

    # Tasks have added up what they can; a second attempt before the shuffle would find little.
    partial = texts.mapInArrow(run, "lang string, phrase string, count bigint").repartition("lang", "phrase")
    return partial.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _words_and_pairs(lang: str, words: list[str]) -> Iterable[str]:
    """Words and pairs of neighbours."""
    return chain(words, map(" ".join, zip(words, words[1:], strict=False)))


class _Filter(dict):
    """Whether a prefix of one language is wanted; answers are kept for the next time."""

    def __init__(self, lang: str, bits: bytes):
        self.start, self.bits = zlib.crc32(f"{lang} ".encode()), bits

    def __missing__(self, prefix: str) -> int:
        at = zlib.crc32(prefix.encode(), self.start) % FILTER_BITS
        if len(self) > HELD:
            self.clear()
        self[prefix] = wanted = self.bits[at >> 3] >> (at & 7) & 1
        return wanted


def _extensions_of(prefixes: DataFrame) -> Callable[[str, list[str]], Iterable[str]]:
    """Function for ``_count`` that names the phrases of three words that begin with one of ``prefixes``.

    Tasks get a bit for the hash of each prefix instead of the prefixes, so now and then
    another one passes.
    """
    slot = F.crc32(F.concat_ws(" ", "lang", "phrase").cast("binary")) % FILTER_BITS + 1
    slots = prefixes.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, some in slots.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot"))).collect():
        bits[(part - 1) * len(some) : part * len(some)] = np.frombuffer(some, np.uint8)
    sent = prefixes.sparkSession.sparkContext.broadcast(bits.tobytes())
    filters: dict[str, _Filter] = {}

    def extended(lang: str, words: list[str]) -> Iterable[str]:
        if lang not in filters:
            filters[lang] = _Filter(lang, sent.value)
        prefixes = list(map(" ".join, zip(words, words[1:], strict=False)))
        return map(" ".join, compress(zip(prefixes, words[2:], strict=False), map(filters[lang].__getitem__, prefixes)))

    return extended


def _words(start: int, end: int) -> Column:
    """The words of ``phrase`` from ``start`` to before ``end``, both counted from 0."""
    return F.array_join(F.slice(F.split("phrase", " "), start + 1, end - start), " ")


def _scored(phrases: DataFrame, counts: DataFrame, words: int) -> DataFrame:
    """(lang, phrase, words, a, l, r, score) of phrases of ``words`` words, by their worst cut."""
    cuts = []
    for cut in range(1, words):
        for part, (start, end) in {f"l{cut}": (0, cut), f"r{cut}": (cut, words)}.items():
            known = counts.select("lang", F.col("phrase").alias(f"phrase_{part}"), F.col("count").alias(part))
            phrases = phrases.withColumn(f"phrase_{part}", _words(start, end)).join(known, ["lang", f"phrase_{part}"])
        left, right, a = (f"cast({name} as decimal(18,0))" for name in (f"l{cut}", f"r{cut}", "count"))
        # Whole-number division of decimals: the products may be longer than 64 bits.
        cuts.append(F.struct(F.expr(f"{a} * {a} * 1000000BD div ({left} * {right})").alias("score"), F.lit(cut).alias("cut"), F.col(f"l{cut}").alias("l"), F.col(f"r{cut}").alias("r")))
    worst = F.least(*cuts) if len(cuts) > 1 else cuts[0]
    return phrases.withColumn("worst", worst).select("lang", "phrase", F.lit(words).alias("words"), F.col("count").alias("a"), "worst.l", "worst.r", "worst.score")


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of every language.

    A phrase counts ``a`` times, overlaps included, and is left out below ``least``. Cutting
    it in two parts that count l and r times gives floor(1000000 * a * a / (l * r)), of which
    the lowest holds. A phrase inside a longer one that is seen at least ``covered`` per cent
    as often is dropped. Ties go to the more frequent phrase, then to the first in byte order.
    ``n`` is the number of words of the language. A null text is empty, and a null language
    is ``und``; other columns are ignored. A language without such phrases gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts = stored(_count(texts, _words_and_pairs).where((F.col("count") >= least) | (F.col("phrase") == "")), "phrase-counts")
    pairs = stored(_scored(counts.where("phrase like '% %'"), counts, 2), "word-pairs")
    first, last = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
    extended: list[DataFrame] = []
    longer = pairs.where("false")
    while True:
        inner = F.explode(F.array(_words(0, 2), _words(1, 3))).alias("phrase")
        cover = longer.select("lang", inner, F.col("a").alias("cover")).groupBy("lang", "phrase").agg(F.max("cover").alias("cover"))
        kept = pairs.join(cover, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("cover") < covered * F.col("a"), F.lit(True)))
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = kept.drop("cover").unionByName(longer).withColumn("rank", F.row_number().over(order))
        # Twice as many as asked for are looked after, so that fewer readings of the texts are needed.
        best = stored(best.where(F.col("rank") <= 2 * top), "best-phrases")

        def worst_score(rank: int, best: DataFrame = best) -> Column:
            return F.coalesce(F.max(F.when(F.col("rank") == rank, F.col("score"))), F.lit(0))

        limits = best.groupBy("lang").agg(worst_score(top).alias("settled"), worst_score(2 * top).alias("watched"))
        # A pair y z may be dropped for x y z, which is seen no more often than x y.
        doubted = best.where("words = 2").groupBy("lang", first.alias("next")).agg(
            F.min(F.when(F.col("rank") <= top, F.col("a"))).alias("a_settled"), F.min("a").alias("a_watched")
        )
        waiting = reduce(lambda left, done: left.join(done, ["lang", "phrase"], "left_anti"), extended, pairs)
        waiting = waiting.withColumn("next", last).join(limits, "lang").join(doubted, ["lang", "next"], "left")
        bound = F.floor(F.lit(1_000_000) * F.col("a") / F.col("l")) + 1  # the first word's count is l; one more for rounding

        def matters(name: str, bound: Column = bound) -> Column:
            return (bound >= F.col(name)) | F.coalesce(100 * F.col("a") >= covered * F.col(f"a_{name}"), F.lit(False))

        frontier = stored(waiting.where(matters("watched")).select("lang", "phrase", matters("settled").alias("needed")), "frontier")
        if frontier.where("needed").isEmpty():
            break
        grown = _count(texts, _extensions_of(frontier)).where((F.col("count") >= least) & (F.col("phrase") != ""))
        grown = grown.withColumn("prefix", _words(0, 2)).join(frontier.select("lang", F.col("phrase").alias("prefix")), ["lang", "prefix"], "left_semi")
        longer = longer.unionByName(stored(_scored(grown.drop("prefix"), counts, 3), "longer-phrases"))
        extended.append(frontier.select("lang", "phrase"))
    total = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return best.where(F.col("rank") <= top).join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Language identification by cross-parsing.

A text is parsed against labelled text of every language: from left to right,
each phrase is the longest match that the language's sample contains. The text's
own language has long matches and so few phrases. A phrase costs the logarithm of
the sample's size (the bits that point to its place), which makes samples of
different sizes comparable; the language with the lowest cost wins.

Phrases end at word boundaries (and every 60 bytes within longer words), so the
phrases of a word are counted once and looked up when the word comes again. New
words walk through the automata together, one byte of each at a time.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.columns import with_text_columns

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
#: A letter, in Spark's expressions.
LETTER = r"\p{L}"
#: Bytes of a word that are parsed as one, and words whose phrase counts a task keeps before it starts anew.
PIECE, KEPT_WORDS = 60, 500_000


def suffix_automaton(text: bytes) -> np.ndarray:
    """The automaton of all substrings of ``text`` as rows (state, byte, next state); it starts in state 0."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for char in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and char not in steps[at]:
            steps[at][char] = new
            at = link[at]
        if at < 0:
            continue
        target = steps[at][char]
        if length[target] == length[at] + 1:
            link[new] = target
            continue
        clone = len(steps)
        steps.append(dict(steps[target]))
        length.append(length[at] + 1)
        link.append(link[target])
        link[target] = link[new] = clone
        while at >= 0 and steps[at].get(char) == target:
            steps[at][char] = clone
            at = link[at]
    return np.array([(state, char, target) for state, out in enumerate(steps) for char, target in out.items()], np.int32).reshape(-1, 3)


@dataclass
class LanguageSamples:
    """Per language, in code point order: its name, its automaton and the bits of one phrase."""

    names: list[str]
    automata: list[np.ndarray]
    phrase_bits: list[float]


class PhraseCounter:
    """Counts the longest matches with an automaton's text that make up each of many words."""

    def __init__(self, automaton: np.ndarray):
        state, char, target = automaton.T
        used = np.unique(char)
        self.column = np.zeros(256, np.int64)  # column 0: bytes that the sample lacks
        self.column[used] = np.arange(1, len(used) + 1)
        self.width = len(used) + 1
        table = np.zeros((max(target.max(initial=0), 0) + 1, self.width), np.int32)
        table[state, self.column[char]] = target
        self.next = table.ravel()  # 0: no such match, as no step leads back to the start

    def count(self, columns: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases of each row of bytes; rows come longest first. A byte the sample lacks is a phrase of its own."""
        phrases, state = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for at in range(lengths[0] if len(lengths) else 0):
            active = np.searchsorted(-lengths, -at)  # rows longer than ``at``
            char, before = self.column[columns[:active, at]], state[:active]
            after = self.next[before * self.width + char]
            ended = after == 0
            phrases[:active] += ended & (before > 0)
            after = np.where(ended, self.next[char], after)
            phrases[:active] += after == 0
            state[:active] = after
        return phrases + (state > 0)


class _WordCosts:
    """Phrase counts in all languages of the words that a task has met."""

    def __init__(self, automata: list[np.ndarray]):
        self.counters = [PhraseCounter(a) for a in automata]
        self.row: dict[str, int] = {}
        self.counts = np.zeros((0, len(automata)), np.int64)

    def totals(self, texts: list[str | None]) -> np.ndarray:
        """Phrases of each text in each language."""
        words = [LETTERS.findall(text.lower()) if text else [] for text in texts]
        fresh = list(set().union(*words).difference(self.row))
        if fresh:
            if len(self.row) + len(fresh) > KEPT_WORDS:
                self.row, self.counts, fresh = {}, self.counts[:0], list(set().union(*words))
            self.row.update(zip(fresh, range(len(self.row), len(self.row) + len(fresh)), strict=True))
            self.counts = np.concatenate([self.counts, self._parse(fresh)])
        rows = np.fromiter(map(self.row.__getitem__, chain.from_iterable(words)), np.int64)
        sums = np.concatenate([np.zeros((1, len(self.counters)), np.int64), self.counts[rows].cumsum(axis=0)])
        ends = np.cumsum([0, *map(len, words)])
        return sums[ends[1:]] - sums[ends[:-1]]

    def _parse(self, words: list[str]) -> np.ndarray:
        # Fractions and raised digits count as word characters, but they are no letters.
        spelled = (word if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).strip() for word in words)
        encoded = [f" {word} ".encode() if word else b"" for word in spelled]
        pieces = [(i, e[at : at + PIECE]) for i, e in enumerate(encoded) for at in range(0, len(e), PIECE)]
        if not pieces:
            return np.zeros((len(words), len(self.counters)), np.int64)
        pieces.sort(key=lambda p: -len(p[1]))
        lengths = np.array([len(p) for _, p in pieces])
        columns = np.array([p for _, p in pieces], f"S{lengths[0]}").view(np.uint8).reshape(len(pieces), -1)
        of = np.array([i for i, _ in pieces])
        return np.stack([np.bincount(of, counter.count(columns, lengths), len(words)) for counter in self.counters], 1).astype(np.int64)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_chars: int = 400_000, excerpt_chars: int = 2_000) -> LanguageSamples:
    """Fit on a bounded sample: about ``sample_chars`` characters of labelled text, shared equally by the languages.

    Each language's share is filled with its texts of lowest hash, so the sample is the
    same in every run, and copies of a text count once. Of a long text, the
    ``excerpt_chars`` from its first letter on are taken. Every language with a labelled
    text that has letters is learned; without such texts no language is known.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    size = F.sum(F.least(F.length("text"), F.lit(excerpt_chars)))
    sizes = {r["lang"]: r["chars"] for r in known.groupBy("lang").agg(size.alias("chars")).collect()}
    if not sizes:
        return LanguageSamples([], [], [])
    each = max(1, sample_chars // len(sizes))
    order = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    excerpt = F.substring("text", F.regexp_instr("text", F.lit(LETTER)), F.lit(excerpt_chars))
    words: dict[str, dict[str, None]] = {}
    # Twice the share is asked for, as the hash decides text by text; languages that still fall short are asked for more.
    shares = {name: min(1.0, 2 * each / chars) for name, chars in sizes.items()}
    while shares:
        share = F.create_map(*(F.lit(x) for item in shares.items() for x in item))
        rows = known.where(order < share[F.col("lang")]).select("lang", order.alias("order"), excerpt.alias("text")).distinct().collect()
        left = dict.fromkeys(shares, each)
        words |= {name: {} for name in shares}
        for row in sorted(rows, key=lambda r: (r["order"], r["text"])):
            if left[row["lang"]] > 0:
                left[row["lang"]] -= len(row["text"])
                words[row["lang"]].update(dict.fromkeys(LETTERS.findall(row["text"].lower())))
        shares = {name: min(1.0, 8 * share) for name, share in shares.items() if left[name] > 0 and share < 1}
    names = sorted(name for name in sizes if words[name])
    samples = [f" {' '.join(words[name])} ".encode() for name in names]
    return LanguageSamples(names, [suffix_automaton(s) for s in samples], [math.log2(len(s)) for s in samples])


def identify_language(df: DataFrame, samples: LanguageSamples, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the winner's share of the probability, 0 to 1) to every row.

    Whole texts are parsed. A text that is null or has no letter is ``und`` with score
    0, as is every text when no language is known. Equal costs go to the first name in
    code point order. Columns of the input named like the new ones are
    replaced, and the text itself is left out without ``keep_text``.
    """
    shared = df.sparkSession.sparkContext.broadcast(samples)

    def start():
        model = shared.value
        costs = _WordCosts(model.automata)

        def predict(texts: list[str | None]) -> list[tuple[str, float]]:
            if not model.names:
                return [(UNKNOWN, 0.0)] * len(texts)
            phrases = costs.totals(texts)
            bits = phrases * np.array(model.phrase_bits)
            best = bits.argmin(axis=1)
            score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            return [(model.names[b], s) if n else (UNKNOWN, 0.0) for b, s, n in zip(best, score.tolist(), phrases[:, 0], strict=True)]

        return predict

    return with_text_columns(df, text, "lang_pred string, score double", start, keep_text)

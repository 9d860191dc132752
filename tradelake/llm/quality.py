"""Quality rules: fixed limits, then robust outliers of each language and source.

Every text is described by a few statistics. What is usual for a language and source
is the minimum-covariance-determinant estimate of their mean and covariance: those of
the half of the documents that lie closest together. A document whose Mahalanobis
distance from it is too large is rejected.

The estimate starts from medians and quartiles and is improved by concentration steps:
keep the half with the smallest distances, estimate again. Each step is two
aggregations over the table of statistics, so no group is ever gathered in one task.
"""

from __future__ import annotations

import math
from itertools import count
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tradelake.llm.columns import stored, with_text_columns

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\x0b\x0c\r"
STATISTICS = "n_words bigint, word_chars bigint, n_symbols bigint, n_capitals bigint, n_lines bigint, n_dup_lines bigint, n_repeat_words bigint"
#: Differences that never count as unusual, by feature: they keep the estimate of a uniform group from being infinitely strict.
FLOORS = (0.06, 0.25, 0.12, 0.12, 0.06)


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The STATISTICS of a text, all 0 for null.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in three-word windows
    that occur twice or more, their first occurrence included.
    """
    raw = text.encode() if text else b""
    words = raw.split()
    if not words:
        return (0,) * 7
    characters = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [line for line in raw.split(b"\n") if line.strip(SPACE)]
    numbers: dict[bytes, int] = {}
    ids = np.fromiter(map(numbers.setdefault, words, count()), np.int64, len(words))
    repeated = 0
    if len(words) > 3:
        # Numbers are below the word count, so a pair fits; pairs are numbered anew before the third word joins.
        pairs = np.unique(ids[:-1] * len(words) + ids[1:], return_inverse=True)[1]
        _, window, times = np.unique(pairs[:-1] * len(words) + ids[2:], return_inverse=True, return_counts=True)
        again = np.concatenate([[False, False], times[window] > 1, [False, False]])
        repeated = int((again[2:] | again[1:-1] | again[:-2]).sum())
    chars = len(text) - int(characters[list(SPACE)].sum())
    return len(words), chars, int(characters[list(SYMBOLS)].sum()), int(characters[65:91].sum()), len(lines), len(lines) - len(set(lines)), repeated


def features() -> list[Column]:
    """Statistics transformed so that those of ordinary texts lie about evenly around their middle."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log(F.greatest("word_chars", F.lit(1)) / words),
        F.log1p(100 * F.col("n_symbols") / words),
        F.sqrt(F.col("n_capitals") / F.greatest("word_chars", F.lit(1))),
        F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        F.col("n_repeat_words") / words,
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def _precision(covariance: pd.Series) -> pd.Series:
    """Inverses of covariance matrices, given and returned row by row."""
    least = np.diag(np.square(FLOORS))
    return pd.Series([np.linalg.inv(np.reshape(c, least.shape) + least).ravel().tolist() for c in covariance], dtype=object)


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of array ``x`` by ``centre`` and ``precision``."""
    away = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    return sum((away[i] * away[j] * F.col("precision")[i * size + j] for i in range(size) for j in range(size)), F.lit(0.0))


def robust_distances(rows: DataFrame, fitting: DataFrame, groups: list[str], size: int, steps: int = 3) -> DataFrame:
    """``rows`` with ``distance``: squared Mahalanobis distance of array ``x`` from its group, to chi-square scale.

    The rows of ``fitting`` shape the estimate of the group that they name.
    """
    same = [F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in groups]

    def quartile(i: int, share: float) -> Column:
        return F.percentile_approx(F.col("x")[i], share, 1000)

    def renamed(models: DataFrame) -> DataFrame:
        return stored(models.withColumnsRenamed({g: f"of_{g}" for g in groups}), "estimates")

    spread = [((quartile(i, 0.75) - quartile(i, 0.25)) / 1.349) for i in range(size)]
    models = fitting.groupBy(*groups).agg(F.array(*(quartile(i, 0.5) for i in range(size))).alias("centre"), F.array(*spread).alias("spread"))
    diagonal = F.array(*(F.col("spread")[i] * F.col("spread")[i] if i == j else F.lit(0.0) for i in range(size) for j in range(size)))
    models = renamed(models.select(*groups, "centre", _precision(diagonal).alias("precision")))
    middle = size * (1 - 2 / (9 * size)) ** 3  # median of the chi-square distribution
    for _ in range(steps):
        measured = fitting.join(models, same).withColumn("distance", _distance(size)).select(*groups, "x", "distance")
        half = measured.groupBy(*(F.col(g).alias(f"of_{g}") for g in groups)).agg(F.percentile_approx("distance", 0.5, 1000).alias("half"))
        core = measured.join(half, same).where(F.col("distance") <= F.col("half"))
        x = [F.col("x")[i] for i in range(size)]
        covariance = F.array(*(F.covar_pop(x[min(i, j)], x[max(i, j)]) for i in range(size) for j in range(size)))
        models = core.groupBy(*groups).agg(F.array(*map(F.avg, x)).alias("centre"), covariance.alias("covariance"))
        # The closest half varies less than all do: its covariance is that of the whole times a constant.
        models = models.withColumn("covariance", F.transform("covariance", lambda c: c * CORE_SCALE[size]))
        models = renamed(models.select(*groups, "centre", _precision("covariance").alias("precision")))
    scale = fitting.join(models, same).groupBy(*groups).agg(F.greatest(F.lit(1.0), F.percentile_approx(_distance(size), 0.5, 1000) / middle).alias("scale"))
    models = renamed(models.join(scale, same).select(*groups, "centre", "precision", "scale"))
    return rows.join(models, same, "left").withColumn("distance", _distance(size) / F.col("scale")).drop(*(f"of_{g}" for g in groups), "centre", "precision", "scale")


#: 0.5 / P(chi-square with size + 2 degrees of freedom < median with size), by the number of features.
CORE_SCALE = {5: 1.914}


def farthest(size: int, outliers: float, texts: int | None = None) -> float:
    """The squared distance that the share ``outliers`` of ordinary texts exceeds, by Wilson and Hilferty's approximation.

    An estimate from only a few ``texts`` is itself uncertain, so the limit is then that
    of the F distribution; it is infinite where no distance is that unlikely.
    """
    z, a = NormalDist().inv_cdf(1 - outliers), 2 / (9 * size)
    if texts is None:
        return size * (1 - a + z * a**0.5) ** 3
    if texts <= size:
        return math.inf
    b = 2 / (9 * (texts - size))
    below = (1 - b) ** 2 - z * z * b
    if below <= 0:
        return math.inf
    root = ((1 - a) * (1 - b) + z * ((1 - a) ** 2 * b + (1 - b) ** 2 * a - z * z * a * b) ** 0.5) / below
    return size * (texts**2 - 1) / (texts * (texts - size)) * root**3


def rate_quality(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source", min_words: int = 50, most_repeated: float = 0.5, outliers: float = 1e-6, min_group: int = 200
) -> DataFrame:
    """(doc_id, STATISTICS, base_failed, distance, kept) for every row of ``docs``.

    A text fails the base rules with fewer than ``min_words`` words, or if more than the
    share ``most_repeated`` of its words lies in repeated windows. Others are kept unless
    they lie where a share of at most ``outliers`` of ordinary documents would. A source
    with fewer than ``min_group`` usable texts in a language is judged by what is usual
    for all usable texts of the language, and if those are fewer as well, for all of the
    table. If even the table has fewer, the limit allows for the uncertain estimate.
    A null text has no words; null languages and sources are
    values of their own; repeated rows are judged as often as they come.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).cast("string").alias("lang"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    rows = stored(with_text_columns(rows, "text", STATISTICS, lambda: lambda texts: [text_statistics(t) for t in texts], keep_text=False), "statistics")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    x = features()
    rows = rows.withColumns({"base_failed": failed, "x": F.array(*x), "fits": ~failed})

    sizes = rows.groupBy("lang", "source").agg(F.count_if("fits").alias("own"))
    by_lang = sizes.groupBy(F.col("lang").alias("in_lang")).agg(F.sum("own").alias("of_lang"))
    pools = sizes.join(by_lang, F.col("lang").eqNullSafe(F.col("in_lang")))
    # A pool is named by what its documents have in common; the names are those of ever wider ones.
    names = [F.to_json(F.array("lang", "source")), F.to_json(F.array("lang")), F.lit("[]")]
    pool = F.when(F.col("own") >= min_group, names[0]).when(F.col("of_lang") >= min_group, names[1]).otherwise(names[2])
    pools = stored(pools.select(F.col("lang").alias("in_lang"), F.col("source").alias("in_source"), "own", pool.alias("pool"), F.array(*names).alias("member_of")), "pools")
    same = F.col("lang").eqNullSafe(F.col("in_lang")) & F.col("source").eqNullSafe(F.col("in_source"))

    # A text shapes every estimate around it that judges any group, also if its own source has one for itself.
    shaped = pools.select("in_lang", "in_source", F.explode("member_of").alias("pool")).join(pools.select("pool").distinct(), "pool")
    fitting = rows.where("fits").join(shaped, same).select("pool", "x")
    measured = robust_distances(rows.join(pools.select("in_lang", "in_source", "pool"), same), fitting, ["pool"], len(x))
    usable = pools.agg(F.sum("own")).first()[0] or 0
    most = farthest(len(x), outliers, usable if usable < min_group else None)
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= most, F.lit(True))
    return measured.select("doc_id", *(c.split()[0] for c in STATISTICS.split(", ")), "base_failed", "distance", kept.alias("kept"))

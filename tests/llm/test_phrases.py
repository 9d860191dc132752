import random
import re
from collections import Counter, defaultdict

from tradelake.llm.phrases import mine_phrases


def _brute(rows, least, top, covered=50):
    """The same phrases from counts of everything."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                for at in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[at : at + size])] += 1
    result = []
    for lang, seen in counts.items():
        n = sum(c for p, c in seen.items() if len(p) == 1)
        phrases = {p: c for p, c in seen.items() if len(p) > 1 and c >= least}
        found = []
        for phrase, a in phrases.items():
            inside = [c for p, c in phrases.items() if len(p) > len(phrase) and phrase in (p[:-1], p[1:])]
            if any(100 * c >= covered * a for c in inside):
                continue
            cuts = [(1000000 * a * a // (seen[phrase[:k]] * seen[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), seen[phrase[:k]], seen[phrase[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(result)


def _texts(seed, count, vocabulary):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)] + ["New", "Été", "a b"]
    fixed = ["new york city", "once upon a time", "w1 w2", "NEW  york", "kind\tof like"]
    rows = []
    for _ in range(count):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else words[min(int(rng.expovariate(0.2)), len(words) - 1)] for _ in range(rng.randint(0, 40))]
        rows.append((" ".join(p + rng.choice(["", "", "", ".", ",", "\n"]) for p in parts), rng.choice(["en", "en", "de", None])))
    return rows


def test_equals_counting_everything(spark):
    rows = _texts(1, 400, 40) + [(None, "en"), ("", "fr"), ("x " * 3000, "one"), (" \t\n", None)]
    table = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as phrase", "'x' as count", "2 as score").repartition(5)
    for least, top in ((10, 2000), (3, 12), (2, 1)):
        assert sorted(map(tuple, mine_phrases(table, least=least, top=top).collect())) == _brute(rows, least, top)


def test_best_first_reads_on_until_the_last_rank_is_settled(spark):
    # Chains of three words drop their pairs one after the other, so lower ranks move up.
    rows = [(f"p{i} q{i} r{i}. " * (40 - i) + f"q{i}. " * i, "en") for i in range(30)] + _texts(2, 200, 300)
    table = spark.createDataFrame(rows, "text string, lang string")
    for top in (3, 20):
        assert sorted(map(tuple, mine_phrases(table, least=4, top=top).collect())) == _brute(rows, 4, top)


def test_scores_are_exact_beyond_64_bits(spark):
    from tradelake.llm.phrases import _scored

    a, left, right = 10**12 + 7, 10**12 + 9, 10**12 + 39
    counts = spark.createDataFrame([("en", "x", left), ("en", "y", right), ("en", "x y", a)], "lang string, phrase string, count long")
    row = _scored(counts.where("phrase = 'x y'"), counts, 2).first()
    assert row["score"] == 1000000 * a * a // (left * right)


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0

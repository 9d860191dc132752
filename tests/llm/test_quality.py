import random
import re

from tradelake.llm.quality import rate_quality, text_statistics


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    if not words:
        return (0,) * 7
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols, capitals = re.findall(r"[#*$%&|<>]", text), re.findall("[A-Z]", text)
    return len(words), sum(map(len, words)), len(symbols), len(capitals), len(lines), len(lines) - len(set(lines)), len(again)


def test_statistics_follow_their_definitions():
    rng = random.Random(1)
    texts = [None, "", " \n\t", "one", "a b c", "a b c a b c", "x x x x", "é É ñ", "l\nl\n l\n\nl"]
    texts += ["".join(rng.choice(["a", "b", "#", "É", "<", " ", " ", "\n", "\x0b", "aa bb"]) for _ in range(rng.randint(1, 80))) for _ in range(500)]
    for text in texts:
        assert text_statistics(text) == _plain(text), repr(text)


def _prose(rng, n):
    return " ".join(rng.choice(["of", "the", "river", "mountain", "walks", "slowly", "between", "houses", "a", "green"]) + str(rng.randint(0, 99)) for _ in range(n))


def test_outliers_of_a_source_go_and_ordinary_texts_stay(spark):
    rng = random.Random(2)
    rows = [(i, _prose(rng, rng.randint(60, 400)), "en", "s") for i in range(400)]
    rows += [(1000 + i, " ".join("### $$$ " + w for w in _prose(rng, 80).split()), "en", "s") for i in range(120)]
    rows += [(2000, "too short", "en", "s"), (2001, "again and " * 100, "en", "s"), (2002, None, None, None), (None, _prose(rng, 90), "en", None), (2003, "###" * 100_000, "xx", "s"), (3, rows[3][1], "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "'clash' as x", "1 as kept", "2 as pool")
    got = rate_quality(docs, min_group=100).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None or r.doc_id < 1000:
            assert r.kept and not r.base_failed
        else:
            assert not r.kept and r.base_failed == (r.doc_id >= 2000)
    # Fewer texts than a group needs are judged all the same.
    assert all(r.kept == (r.doc_id is None or r.doc_id < 1000) for r in rate_quality(docs, min_group=10_000).collect())
    assert rate_quality(docs.where("false")).count() == 0


def test_small_groups_are_judged_by_their_language_or_the_whole_table(spark):
    rng = random.Random(3)

    def junk():
        return " ".join("### $$$ " + w for w in _prose(rng, 80).split())

    rows = [(i, _prose(rng, rng.randint(60, 400)), "en", "large") for i in range(300)]
    rows += [(300 + i, _prose(rng, 90), "en", None) for i in range(20)] + [(320 + i, _prose(rng, 90), None, None) for i in range(5)]
    rows += [(1000 + i, junk(), "en", "small") for i in range(40)] + [(1100 + i, junk(), None, "small") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for table in (docs, docs.where("doc_id < 100 or doc_id between 1000 and 1019"), docs.where("doc_id < 30")):
        got = rate_quality(table).collect()
        assert len(got) == table.count()
        assert all(r.distance is not None and r.kept == (r.doc_id < 1000) for r in got)

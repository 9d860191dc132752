import random

import numpy as np

from tradelake.llm.language import PhraseCounter, identify_language, learn_languages, suffix_automaton


def _greedy_phrases(sample, word):
    count = at = 0
    while at < len(word):
        length = 1
        while at + length < len(word) and word[at : at + length + 1] in sample:
            length += 1
        count, at = count + 1, at + length
    return count


def test_phrases_equal_a_search_for_longest_matches():
    rng = random.Random(5)
    sample = bytes(rng.choice(b"abc") for _ in range(300))
    words = [bytes(rng.choice(b"abcd") for _ in range(rng.randint(1, 30))) for _ in range(200)]
    words.sort(key=len, reverse=True)
    columns = np.array(words, f"S{len(words[0])}").view(np.uint8).reshape(len(words), -1)
    counted = PhraseCounter(suffix_automaton(sample)).count(columns, np.array([len(w) for w in words]))
    assert counted.tolist() == [_greedy_phrases(sample, w) for w in words]


def _texts(rng, syllables, n):
    return [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(40)) for _ in range(n)]


def test_held_out_texts_get_their_language(spark):
    # Two made-up languages with syllables of their own.
    rng = random.Random(1)
    rows = [(i, t, "aa") for i, t in enumerate(_texts(rng, ["ka", "lo", "mi", "ten"], 60))]
    rows += [(100 + i, t, "bb") for i, t in enumerate(_texts(rng, ["sch", "ung", "er", "ich"], 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = learn_languages(docs.where("doc_id % 5 != 0"), sample_chars=20_000)
    found = identify_language(docs.where("doc_id % 5 = 0"), samples).collect()
    assert len(found) == 24 and all(r.lang_pred == r.lang and r.score > 0.9 for r in found)


def test_odd_rows(spark):
    rows = [(1, "kalo mi kalo", "aa", "x"), (1, "kalo mi kalo", "aa", "x"), (2, None, "aa", "y"), (3, "", None, None), (None, "12 + 7 !", "bb", "z"), (5, "KALO" * 50_000, None, "y"), (6, "word", "bb", None), (7, "ßßß ñ", None, "q"), (8, "½ ² 12", None, None), (9, "½kalo²", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    samples = learn_languages(docs)
    assert samples.names == ["aa", "bb"]
    out = identify_language(docs, samples)
    assert out.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    got = {r.doc_id: r.lang_pred for r in out.collect()}
    assert out.count() == 10 and got[8] == "und" and got[9] == "aa"
    assert got[1] == "aa" and got[2] == got[3] == got[None] == "und" and got[5] == "aa" and got[6] == "bb"
    assert got[7] in samples.names  # nothing matches, but there are letters
    nothing = learn_languages(docs.where("false"))
    assert {r.lang_pred for r in identify_language(docs, nothing).collect()} == {"und"}
    assert identify_language(docs.where("false"), samples).count() == 0


def test_every_labelled_language_is_learned_from_long_and_few_texts(spark):
    rng = random.Random(6)
    syllables = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["sch", "ung", "er", "ich"], "cc": ["owa", "zy", "prz"]}
    rows = [(" ".join(_texts(rng, syllables["aa"], 90)), "aa") for _ in range(30)]  # each text longer than the sample
    rows += [(_texts(rng, syllables["bb"], 1)[0], "bb")] * 300 + [("7 " * 3000 + _texts(rng, syllables["cc"], 1)[0], "cc")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    samples = learn_languages(docs, sample_chars=9_000)
    assert samples.names == ["aa", "bb", "cc"]
    assert all(r.lang_pred == r.lang for r in identify_language(docs, samples).collect())

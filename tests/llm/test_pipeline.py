import random

import pytest

import corpus_pipeline

# Documents in this file are made up for the tests, with the personal data in them.

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string, simhash string, terms int"
SYLLABLES = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["sch", "ung", "er", "ich"]}


def _text(rng, lang, n=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(n))


def _rows():
    rng = random.Random(4)
    texts = [(i, _text(rng, "ab"[i % 2] * 2), "ab"[i % 2] * 2, f"s{i % 3}") for i in range(60)]
    texts += [(100 + i, texts[0][1], "aa", "s0") for i in range(20)]  # copies of document 0
    texts += [texts[5], texts[5], (200, _text(rng, "aa") + " write to x@y.org now", "aa", None), (201, _text(rng, "bb", 9000), None, "s1")]
    texts += [(None, _text(rng, "bb"), "bb", "s2"), (202, None, "aa", "s0"), (203, "", None, None), (204, "12 + 7", "bb", "s1"), (None, None, None, None)]
    return [(i, text, lang, source, len(text) if text else None, "own score", "own size", None, 7) for i, text, lang, source in texts]


@pytest.fixture(scope="module")
def results(spark):
    """The documents and what each stage makes of them, by its name."""
    docs = spark.createDataFrame(_rows(), SCHEMA)
    found = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), name)
        found[name] = docs
    return found


def test_stages_keep_all_columns(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert results[name].dtypes == results["documents"].dtypes
        assert {(r.score, r["size"], r.simhash, r.terms) for r in results[name].collect()} == {("own score", "own size", None, 7)}


def test_each_stage_does_its_work_and_no_more(results):
    def ids(name):
        return sorted((r.doc_id for r in results[name].collect()), key=str)

    readable = [r[0] for r in _rows() if r[1] and r[0] != 204]
    assert ids("language") == sorted(readable, key=str)
    assert ids("near_duplicates") == sorted([*range(60), 200, 201, None], key=str)
    before, after = ({r.doc_id: r.text for r in results[name].collect()} for name in ("near_duplicates", "personal_data"))
    assert after == before | {200: before[200].replace("x@y.org", "[EMAIL]")}

    words, most = {}, {i: 3 * len(t.split()) for i, t in after.items()}
    for r in results["mixing"].collect():
        assert after[r.doc_id].startswith(r.text) and r.n_chars == len(r.text)
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert all(n <= most[i] for i, n in words.items())
    packed = {}
    for r in results["packing"].collect():
        packed[r.doc_id] = packed.get(r.doc_id, 0) + r.n_words
        assert r.bin_offset + r.n_words <= r.bin_size
    assert packed == words


def test_whole_run_equals_its_stages_and_takes_an_empty_table(spark, results, tmp_path):
    results["documents"].write.parquet(f"{tmp_path}/full/documents.parquet")
    results["documents"].where("false").write.parquet(f"{tmp_path}/empty/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/full")
    assert sorted(map(str, packed.collect())) == sorted(map(str, results["packing"].collect()))
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0


def test_without_labels_all_documents_with_letters_stay(spark):
    docs = spark.createDataFrame([(*r[:2], None, *r[3:]) for r in _rows()], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.dtypes == docs.dtypes
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted((r[0] for r in _rows() if r[1] and r[0] != 204), key=str)

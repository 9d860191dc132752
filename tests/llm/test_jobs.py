"""The jobs over whole tables, against plain recomputation on small made-up rows."""

import hashlib
import random
import re
import string
import zlib
from collections import Counter

import pytest
import xxhash

from tradelake.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, kind string"

# All made up for the test, the addresses and numbers too.
TEXTS = [
    None,
    "",
    " \n\t ",
    "Write to ann.lee+x@mail.example.org or 10.20.30.40, not 10.20.30.400.",
    "é Card 4111 1111 1111 1111 and 4111 1111 1111 1112; call +1 (212) 555-0199 or +12 34.",
    "The same line\nThe same line\n\nanother * line & more\nThe same line",
    "one two three",
    "One TWO three",
    "a b c d e f g " * 20,
]


def _documents():
    rng = random.Random(4)
    words = ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))) for _ in range(400)]
    long = [rng.choices(words, k=120) for _ in range(25)]
    texts = TEXTS + [" ".join(w) for w in long] + [" ".join([*w[:60], "changed", *w[61:]]) for w in long[:8]]
    return [(i + 1, t, ["en", "de", None][i % 3], ["web", "news", None, "wiki"][i % 4 if i % 5 else 0], None if t is None else len(t), "clash", "clash") for i, t in enumerate(texts)]


ROWS = _documents()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(ROWS, DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    rng = random.Random(5)
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(0, 300, 2)]
    vectors += [(400, None), (500, [1.0, None] * 3), (600, [float("nan")] * 6), (700, vectors[3][1]), (701, vectors[3][1])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


def _by_id(df):
    rows = df.collect()
    assert len(rows) == len(ROWS)
    return {r["doc_id"]: r for r in rows}


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _personal(text):
    """(start, rank, kind, end) of everything found by form."""
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(re.sub(r"\D", "", s)) <= 19 and _luhn(re.sub(r"\D", "", s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.sub(r"\D", "", s)) <= 15),
    ]
    return sorted((m.start(), rank, kind, m.end()) for rank, (kind, form, good) in enumerate(kinds) for m in re.finditer(form, text or "") if good(m.group()))


def test_personal_data_counts_and_digest(spark, folder):
    got = _by_id(jobs.find_personal_data_spans(spark, folder))
    assert [got[4][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [1, 1, 0, 0]
    assert [got[5][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [0, 0, 1, 1]
    for doc_id, text, *_ in ROWS:
        found = _personal(text)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in found)
        assert got[doc_id]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert set(filter(None, joined.split(","))) <= set(got[doc_id]["spans"].split(","))
        assert Counter(f[2] for f in found) == {k: n for k in ("email", "ip", "card", "phone") if (n := got[doc_id][f"n_{k}"])}


def test_mix_reports_sizes_and_reshared_targets(spark, folder):
    got = _by_id(jobs.mix_documents(spark, folder))
    sizes = {r[0]: len(WORD.findall(r[1] or "")) for r in ROWS}
    source_of = {r[0]: r[3] for r in ROWS}
    total = Counter()
    for doc_id, size in sizes.items():
        total[source_of[doc_id]] += size
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight, full = {s: 1 + i % 3 for i, s in enumerate(order)}, set()
    while True:
        left = sum(total.values()) - sum(3 * total[s] for s in full)
        level = left / sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and level * weight[s] > 3 * total[s]}
        if not over:
            break
        full |= over
    taken = Counter()
    for doc_id, row in got.items():
        source = source_of[doc_id]
        assert (row["size"], row["source_size"]) == (sizes[doc_id], total[source])
        assert row["target"] == pytest.approx(3 * total[source] if source in full else level * weight[source])
        assert 0 <= row["taken"] <= 3 * row["size"]
        taken[source] += row["taken"]
    assert all(abs(taken[r["source"]] - r["target"]) <= 130 for r in got.values())  # about one document
    assert {i: r["taken"] for i, r in _by_id(jobs.mix_documents(spark, folder)).items()} == {i: r["taken"] for i, r in got.items()}


def _fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_have_the_smallest_id_in_reach(spark, folder):
    got = _by_id(jobs.group_near_duplicates(spark, folder))
    prints = {r[0]: _fingerprint(r[1]) for r in ROWS}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert group[8] == 7 and group[2] == group[3] == 1


def test_languages_are_predicted_without_learning_from_held_out_rows(spark, folder):
    got = _by_id(jobs.identify_languages(spark, folder))
    for doc_id, text, *_ in ROWS:
        row = got[doc_id]
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0) and 0 <= row["score"] <= 1
        assert row["lang_pred"] in (("en", "de") if text and text.strip() else ("und",))


def test_quality_statistics(spark, folder):
    got = _by_id(jobs.rate_documents(spark, folder))
    for doc_id, text, *_ in ROWS:
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        row = got[doc_id]
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == want
        assert not (failed and row["kept"])


def _vectors(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    return {r[0]: r[1] for r in rows if r[1] and all(x is not None and x == x for x in r[1])}


def test_best_products_of_whole_components(spark, folder):
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in _vectors(spark, folder).items()}
    want = []
    for q in (i for i in whole if i % 100 == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    assert sorted(tuple(r)[:4] for r in jobs.nearest_vectors(spark, folder).collect()) == sorted(want)


def test_nearest_by_cosine(spark, folder):
    vectors, got = _vectors(spark, folder), {}
    for r in jobs.near_embeddings(spark, folder).collect():
        got[r["query_id"], r["rank"]] = (r["vec_id"], r["score"])
    asked = [i for i in vectors if i % 50 == 0]
    assert len(got) == 5 * len(asked)
    for q in asked:
        norm = {i: sum(x * x for x in v) ** 0.5 for i, v in vectors.items()}
        best = sorted(((sum(a * b for a, b in zip(vectors[q], v, strict=True)) / norm[q] / norm[i], -i) for i, v in vectors.items() if i != q), reverse=True)
        for rank in range(1, 6):
            assert got[q, rank][1] == pytest.approx(best[rank - 1][0], abs=1e-12)


def test_manifest_notices_lost_line_feeds(spark, folder):
    got = _by_id(jobs.verify_documents(spark, folder))

    def digest(*values):
        return hashlib.sha256("".join(values).encode()).hexdigest()

    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    def leaf(row, text):
        return digest(*map(field, (row[0], row[3], row[2], row[4], text)))

    def top(nodes):
        while len(nodes) > 1:
            nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        return nodes[0]

    sources = sorted({r[3] for r in ROWS}, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: top([leaf(r, r[1]) for r in ROWS if r[3] == s]) for s in sources}
    root = top([subroots[s] for s in sources])
    for row in ROWS:
        harmed = zlib.crc32(str(row[0]).encode()) % 2 == 0 and "\n" in (row[1] or "")
        found = got[row[0]]
        assert (found["leaf"], found["subroot"], found["root"]) == (leaf(row, row[1]), subroots[row[3]], root)
        assert found["verified"] == (not harmed) == (found["folded_root"] == root)

"""Operators that compare or count over all documents, against plain versions."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np

import corpus_pipeline
from tessera.llm import fingerprints, language_model, near_duplicates


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()


def components(docs, percent):
    sets, parent = [shingles(t) for _, t in docs], list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    ids = {}
    for i, (doc_id, _) in enumerate(docs):
        ids.setdefault(root(i), []).append(doc_id)
    return sorted((d, len(sets[i]), min(ids[root(i)])) for i, (d, _) in enumerate(docs))


def test_components_equal_all_pairs(spark, monkeypatch):
    rnd = random.Random(4)
    base = [f"w{rnd.randrange(5000)}" for _ in range(200)]
    docs = []
    for i in range(160):  # made-up copies with up to ten words changed, on both sides of the threshold
        words = list(base) if i % 4 else [f"w{rnd.randrange(5000)}" for _ in range(rnd.randrange(0, 60))]
        for _ in range(rnd.randrange(10)):
            if words:
                words[rnd.randrange(len(words))] = f"new{rnd.randrange(9999)}"
        docs.append((i, " ".join(words)))
    docs += [(500, docs[1][1].upper()), (501, "a b"), (502, "A  b"), (503, "a b c"), (504, None), (505, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    want = components(docs, near_duplicates.MIN_PERCENT)
    for block in (1000, 20):  # whole groups, then groups cut into blocks
        monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", block)
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300 * block)
        got = near_duplicates.near_duplicate_components(table).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_a_large_cluster_meets_its_hub_only(spark, monkeypatch):
    """Each text of a cluster of many blocks is compared in one meeting, not in one for every other block."""
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join([*words[:i], f"own{i}", *words[i + 1:]]) for i in range(0, 300, 2)]  # made-up near copies
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000)
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 10)
    met, whole = [], near_duplicates.connect_members

    def counted(members, group, connect):
        return whole(members, group, lambda rows: met.append((group, rows.count())) or connect(rows))

    monkeypatch.setattr(near_duplicates, "connect_members", counted)
    got = near_duplicates.near_duplicate_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}
    assert [n for group, n in met if group == "cluster"] == [150 + 14]


def test_near_copies_at_lower_thresholds(spark):
    texts = []
    for i in range(60):  # made-up pairs that overlap by 85%, 80% and 65%
        words = [f"p{i}w{j}" for j in range(404)]
        cut = (344, 324, 264)[i % 3]
        texts += [" ".join(words), " ".join(words[:cut])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for percent, pairs in ((80, 40), (65, 60)):
        assert near_duplicates.keep_one_of_each(table, percent).count() == 120 - pairs
    for percent in range(10, 101):
        assert near_duplicates.scheme_for(percent).miss_chance(percent) <= near_duplicates.MISS_CHANCE


def test_pipeline_drops_near_copies_from_80_percent(spark):
    words = [f"w{i}" for i in range(204)]
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:168]))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.near_dedup(spark, table, "").collect()] == [1]


def test_the_whole_pipeline_on_odd_and_on_no_documents(spark, odd_documents, tmp_path):
    rnd = random.Random(12)
    words = "the river ran along an old road where people walked their dogs in the morning and talked about the weather of that day".split()
    prose = [" ".join(rnd.choice(words) for _ in range(150)) for _ in range(60)]
    docs = spark.createDataFrame([(100 + i, t, "en", "web") for i, t in enumerate(prose)] + [(160, prose[0], "en", "web")], "doc_id long, text string, lang string, source string")
    odd = odd_documents.select("doc_id", "text", "lang", "source", "_bucket")
    table = docs.unionByName(odd, allowMissingColumns=True).selectExpr("*", "bigint(length(text)) AS n_chars")
    table.write.parquet(f"{tmp_path}/some/documents.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/some").collect()}
    assert len(packed & set(range(100, 160))) > 50 and not packed & {None, 1, 2, 3, 160}
    table.where("false").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_one_of_each_group_stays(odd_documents, no_documents):
    kept = near_duplicates.keep_one_of_each(odd_documents)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 8, 9, 10]
    assert kept.columns == odd_documents.columns
    assert near_duplicates.near_duplicate_components(no_documents).count() == 0


def test_fingerprints_with_the_next_document(spark, odd_documents, no_documents):
    docs = [(r.doc_id, r.text or "") for r in odd_documents.where("doc_id is not null and doc_id != 6").orderBy("doc_id").collect()]
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(odd_documents.where("doc_id is not null and doc_id != 6")).collect()}
    assert len(got) == len(docs)
    for i, (doc_id, text) in enumerate(docs):
        n = len(text) // 4
        edited = text[:len(text) - n] + docs[(i + 1) % len(docs)][1][:n]
        assert (got[doc_id].n_chars, got[doc_id].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[doc_id].near_next <= 1 and 0 <= got[doc_id].near_edited <= 1
    assert fingerprints.compare_with_edits(odd_documents).count() == odd_documents.count()
    assert fingerprints.compare_with_edits(no_documents).count() == 0
    assert fingerprints.fingerprint_texts(odd_documents).count() == odd_documents.count()


def test_fingerprints_add_up_in_any_order():
    sums = fingerprints.paragraph_sums(["a b c\nd e f g", "d e f g\na b c", "a b c", "d e f g", "other words here"])
    row = lambda i: tuple(s[i:i + 1] for s in sums)
    assert fingerprints.likeness(row(0), row(1)) == 1
    whole = fingerprints.add(row(2), row(3))
    assert all((x == y).all() for x, y in zip(whole, row(0)))
    assert all((x == y).all() for x, y in zip(fingerprints.add(whole, row(3), -1), row(2)))
    assert fingerprints.likeness(row(2), row(4)) < 0.7


def test_fingerprints_of_a_line_repeated_very_often():
    sums = fingerprints.paragraph_sums(["a b c\n" * 40_000, "a b c\n" * 30_000])
    assert fingerprints.likeness(*(tuple(s[i:i + 1] for s in sums) for i in (0, 1))) > 0.99


def test_language_model_scores(spark, odd_documents, no_documents):
    rnd = random.Random(2)
    pairs = ["red apple", "green pear", "blue plum", "old tree"]
    docs = [(i, " ".join(rnd.choice(pairs) for _ in range(60))) for i in range(300)]
    docs += [(r.doc_id, r.text) for r in odd_documents.collect() if r.doc_id and r.doc_id < 5]
    got = sorted(language_model.document_scores(spark.createDataFrame(docs, "doc_id long, text string")).collect())
    tokens = [(i, [*(t or "").encode().lower().split(), None]) for i, t in docs]
    counts = Counter(w for i, t in tokens if zlib.crc32(str(i).encode()) % 10 for w in t)
    n, v = sum(counts.values()), len(counts)
    base = lambda t: sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t)
    want = sorted((i, zlib.crc32(str(i).encode()) % 10 == 0, len(t), sum(counts[w] > 0 for w in t), n, base(t)) for i, t in tokens)
    assert [tuple(r)[:5] for r in got] == [w[:5] for w in want]
    assert np.allclose([r.base_score for r in got], [w[5] for w in want])
    held_out = [r for r in got if r.held_out and r.n_tokens > 50]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)  # the second word of a pair follows the first
    assert language_model.document_scores(no_documents).count() == 0


def test_language_model_learns_word_order_from_long_texts(spark):
    rnd = random.Random(3)
    pairs = ["red apple", "green pear", "blue plum", "old tree"]
    docs = [(i, " ".join(rnd.choice(pairs) for _ in range(2500))) for i in range(30)]  # over 20,000 characters each
    got = language_model.document_scores(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    held_out = [r for r in got if r.held_out]
    assert held_out and sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)


def test_token_numbers_take_no_more_bytes_than_they_need():
    for below, width in ((1, 1), (256, 1), (257, 2), (500_000, 3), (1 << 24, 3), ((1 << 24) + 1, 4)):
        numbers = np.array([0, below // 2, below - 1])
        packed = language_model.packed_numbers(numbers, below)
        assert len(packed) == 3 * width and language_model.unpacked_numbers(packed, 3).tolist() == numbers.tolist()

"""Exact and near copies against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
from corpus_rows import empty_docs, odd_docs, odd_rows, sentence, SCHEMA

from wardline.llm import exact_dedup, near_copies
from wardline.llm.exact_dedup import combine, drop_exact_copies, exact_copies, fingerprint


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def expected_links(rows):
    """(number of linked rows, smallest doc_id of the class) of every row, by comparing all pairs."""
    sets = [shingle_set(text) for _, text in rows]
    links, root = [0] * len(rows), list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and both >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    ids = {}
    for r, (doc_id, _) in zip(root, rows):
        ids.setdefault(r, []).append(doc_id)
    return [(n, min((x for x in ids[r] if x is not None), default=None)) for n, r in zip(links, root)]


def test_fingerprints_of_pieces_combine():
    data = random.Random(3).randbytes(3_000_000)
    for cut in (0, 1, 4096, 5000, len(data) - 1, len(data)):
        assert combine(fingerprint(data[:cut]), fingerprint(data[cut:])) == fingerprint(data)
    prime, value = exact_dedup.PRIMES[0], 0
    for byte in data[:9000]:
        value = (value * exact_dedup.BASE + byte) % prime
    assert fingerprint(data[:9000])[0] == value


def check_exact(found, rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(squeezed(text), []).append((-len(text or ""), doc_id is not None, doc_id or 0))
    wanted = []
    for doc_id, text in rows:
        group = groups[squeezed(text)]
        best = min(group)
        sha = hashlib.sha256(squeezed(text).encode()).hexdigest()
        wanted.append((str(doc_id), str(best[2] if best[1] else None), len(group), sha))
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == sorted(wanted)
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_exact_copies_of_odd_rows(spark):
    check_exact(exact_copies(odd_docs(spark)).collect(), [r[:2] for r in odd_rows()])


def test_equal_fingerprints_of_different_texts_are_told_apart(spark, monkeypatch):
    rows = [(1, "ab"), (2, "cd"), (3, "a b"), (4, "ef"), (5, "cd "), (6, "longer")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    plain = exact_dedup.fingerprint_rows(docs).toPandas()
    plain[["fp1", "fp2"]] = 7
    monkeypatch.setattr(exact_dedup, "fingerprint_rows", lambda _: spark.createDataFrame(plain))
    check_exact(exact_copies(docs).collect(), rows)


@pytest.mark.parametrize("drop", [drop_exact_copies, near_copies.drop_near_copies])
def test_dropping_copies_keeps_columns(spark, drop):
    docs = odd_docs(spark)
    kept = drop(docs)
    assert kept.columns == docs.columns
    rows = [tuple(r) for r in kept.collect()]
    assert rows and set(rows) <= {tuple(r) for r in docs.collect()}
    assert drop(empty_docs(spark)).collect() == []


def test_one_document_of_each_group_stays(spark):
    docs = odd_docs(spark)
    texts = [squeezed(r.text) for r in drop_exact_copies(docs).collect()]
    assert sorted(texts) == sorted({squeezed(r[1]) for r in odd_rows()})
    sets = [shingle_set(r.text) for r in near_copies.drop_near_copies(docs).collect()]
    with_words = [s for s in sets if s]
    assert all(len(a & b) < 0.8 * len(a | b) for i, a in enumerate(with_words) for b in with_words[:i])
    assert len(sets) - len(with_words) == len({(r[0], r[1]) for r in odd_rows() if not shingle_set(r[1])})


def varied_rows():
    """Texts with 0 to 12 changed words, so that similarities lie on both sides of the threshold."""
    rows = [r[:2] for r in odd_rows() if r[0] is not None]
    for base in range(12):
        words = sentence(120, 100 + base).split()
        for changes in range(12):
            new = list(words)
            for k in range(changes // 2):
                new[(k * 31 + changes * 7) % 120] = f"new{changes}x{k}"
            rows.append((1000 * base + 100 + changes, " ".join(new)))
    return rows


@pytest.mark.parametrize("block", [400, 5])
def test_near_copies_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
    rows = varied_rows()
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    wanted = sorted((doc_id, n, c) for (doc_id, _), (n, c) in zip(rows, expected_links(rows)))
    assert sorted((r.doc_id, r.n_links, r.class_id) for r in found) == wanted
    firsts = [r.class_id for r in found if r.first_in_class]
    assert set(firsts) == {c for _, _, c in wanted}


def test_chained_texts_are_divided_before_pairs_are_compared(spark, monkeypatch):
    """Texts that share a passage agree in bands by chance, which chains most of them; none are similar."""
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 20)
    rows = [(i, sentence(68, 1) + " " + sentence(45, 100 + i)) for i in range(300)]
    rows.append((500, rows[0][1].rsplit(" ", 1)[0]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    signatures = spark.createDataFrame([(i, near_copies.minhash(near_copies.shingles(text.encode())).tobytes()) for i, text in rows],
                                       "node long, signature binary")
    assert near_copies._candidate_groups(signatures).groupBy("root").count().agg({"count": "max"}).first()[0] > 150
    compared, plain = spark.sparkContext.accumulator(0), near_copies._compare

    def counted(batches):
        for batch in batches:
            compared.add(batch.num_rows)
            yield from plain([batch])

    monkeypatch.setattr(near_copies, "_compare", counted)
    assert {r.doc_id for r in near_copies.near_copies(docs).collect() if r.n_links} == {0, 500}
    # Whole groups would give over 150 texts times 8 blocks.
    assert 2 <= compared.value < 1000, compared.value


def test_near_copies_of_odd_and_no_rows(spark):
    found = near_copies.near_copies(odd_docs(spark)).collect()
    wanted = [n for n, _ in expected_links([r[:2] for r in odd_rows()])]
    assert sorted(r.n_links for r in found) == sorted(wanted)
    assert near_copies.near_copies(empty_docs(spark)).collect() == []


def test_pruning_keeps_pairs_at_the_threshold():
    draw = np.random.default_rng(5)
    for similarity in (0.8, 0.85, 0.95):
        size = 400
        common = round(2 * size * similarity / (1 + similarity)) + 1
        missed = 0
        for _ in range(50):
            values = np.unique(draw.integers(0, 1 << 63, 2 * size, dtype=np.int64).astype(np.uint64))
            one, other = np.sort(values[:size]), np.sort(np.concatenate([values[:common], values[size:2 * size - common]]))
            missed += len(near_copies.similar_pairs([one, other])[0]) == 0
        assert missed == 0

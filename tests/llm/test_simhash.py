"""SimHash fingerprints and their components against plain loops over all pairs."""

import random
import re

import pytest
import xxhash
from corpus_rows import empty_docs, odd_docs, odd_rows, sentence

from wardline.llm import components as graph, simhash


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(rows):
    """The smallest id that each row of (id, fingerprint) reaches."""
    names = list(range(len(rows)))
    for i, (_, one) in enumerate(rows):
        for j in range(i):
            if (one ^ rows[j][1]).bit_count() <= 2 and names[i] != names[j]:
                names = [names[j] if name == names[i] else name for name in names]
    return [min((row[0] for row, other in zip(rows, names) if other == name and row[0] is not None), default=None)
            for name in names]


def test_fingerprints(monkeypatch):
    texts = [None, "", "\t ", "One", "one TWO", "É One two", sentence(500, 1), "a b c " * 40_000, "x" * 300_000]
    wanted = [plain_print(text) for text in texts]
    assert [simhash.simhash((text or "").encode()) for text in texts] == wanted
    monkeypatch.setattr(simhash, "PIECE", 7)
    assert [simhash.simhash((text or "").encode()) for text in texts] == wanted


def test_every_pair_within_two_bits_has_a_chain():
    pairs = [1 << i | 1 << j for i in range(64) for j in range(i + 1)]
    known = [0]
    for chains in simhash.CHAINS:
        for at, equal_before in enumerate(known):
            finer = chains[6 * at:6 * at + 6]
            for differing in pairs:
                if not differing & equal_before:
                    assert any(not differing & equal and (differing & then).bit_count() <= 1 for equal, then in finer)
        known = [equal for equal, _ in chains]


@pytest.mark.parametrize("group", [2048, 4])
def test_links_equal_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(simhash, "GROUP", group)
    draw, prints = random.Random(group), {0, 1, 1 << 63, (1 << 64) - 1}
    for _ in range(12):
        base = draw.getrandbits(64)
        prints |= {base ^ sum(1 << draw.randrange(24) for _ in range(draw.randrange(6))) % (1 << 64) for _ in range(40)}
    rows = [(p - (p >> 63 << 64), p) for p in prints]
    links = simhash.similar_prints(spark.createDataFrame([(row[0],) for row in rows], "print long"))
    found = {r.node: r.root for r in simhash.connected_components(links).collect()}
    assert [found.get(row[0], row[0]) for row in rows] == components(rows)


def test_documents(spark):
    rows = [r[:2] for r in odd_rows()]
    found = simhash.similar_documents(odd_docs(spark)).collect()
    prints = [(doc_id, plain_print(text)) for doc_id, text in rows]
    wanted = [(str(doc_id), f"{p:016x}", name) for (doc_id, p), name in zip(prints, components(prints))]
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in found) == sorted(wanted)
    assert simhash.similar_documents(empty_docs(spark)).collect() == []


def test_components_of_a_small_graph_need_no_shuffle(spark, monkeypatch):
    """A chain, a star and a loop: the same components in one partition and over many."""
    edges = [(k, k + 1) for k in range(10, 40)] + [(50, k) for k in range(51, 90)] + [(7, 7)]
    links = spark.createDataFrame(edges, "a long, b long").repartition(5)
    expected = {k: 10 for k in range(10, 41)} | {k: 50 for k in range(50, 90)}
    small = graph.connected_components(links)
    assert "Exchange" not in small._jdf.queryExecution().executedPlan().toString()
    assert {r.node: r.root for r in small.collect()} == expected
    monkeypatch.setattr(graph, "SMALL_GRAPH", 0)
    assert {r.node: r.root for r in graph.connected_components(links).collect()} == expected

"""Source mixing against its targets worked out step by step."""

import re
from collections import defaultdict

import numpy as np
import pytest
from corpus_rows import empty_docs, odd_docs, odd_rows, sentence, SCHEMA

from wardline.llm.mixing import fly, land, mix_sources, mixed_documents


def stepwise_targets(sizes):
    """Share by weight, cap at three times the size and share the excess again, until nothing is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    capped, free = {}, set(names)
    while free:
        left = sum(sizes.values()) - sum(capped.values())
        shares = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if shares[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return capped | shares
        capped |= {s: 3 * sizes[s] for s in over}
        free -= over
    return capped


def check_targets(found):
    sizes = defaultdict(int)
    for row in found:
        sizes[row.source] += row.size
    wanted = stepwise_targets(sizes)
    for row in found:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(wanted[row.source])
        assert row.taken == row.times * row.size and 0 <= row.times <= 3


@pytest.mark.parametrize("block_rows", [5000, 40])
def test_sources_come_near_their_targets(spark, block_rows):
    draw = np.random.default_rng(8)
    rows, n = [], 0
    for source, many in {"a": 900, "b": 300, "c": 30, "d": 300, "Z": 120, None: 200}.items():
        for _ in range(many):
            n += 1
            rows.append((n, sentence(int(draw.integers(1, 60)), n), "en", source, 0))
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(docs.repartition(4), block_rows=block_rows).collect()
    check_targets(found)
    taken = defaultdict(int)
    for row in found:
        taken[row.source, row.target] += row.taken
    for (source, target), words in taken.items():
        assert abs(words - target) <= 40, source
    again = mix_sources(docs.repartition(7), block_rows=block_rows).collect()
    assert sorted((r.doc_id, r.times) for r in again) == sorted((r.doc_id, r.times) for r in found)


def test_draws_keep_both_sums():
    draw = np.random.default_rng(1)
    size = draw.integers(1, 500, 3000)
    drawn = np.array(fly([0.37] * 3000, size.tolist(), 5))
    assert ((drawn > 1e-9) & (drawn < 1 - 1e-9)).sum() <= 2
    assert drawn.sum() == pytest.approx(0.37 * 3000)
    assert drawn @ size == pytest.approx(0.37 * size.sum())
    assert set(land(drawn, size)) <= {0.0, 1.0}


def test_odd_and_no_rows(spark):
    docs = odd_docs(spark)
    found = mix_sources(docs).collect()
    assert sorted(r.size for r in found) == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in odd_rows())
    check_targets(found)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}
    assert mix_sources(empty_docs(spark)).collect() == mixed_documents(empty_docs(spark)).collect() == []

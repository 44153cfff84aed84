"""The dataset manifest against a hash tree built row by row."""

import hashlib
import random

import pytest
from corpus_rows import empty_docs, odd_docs, odd_rows, SCHEMA
from pyspark.sql import functions as F

from wardline.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    shown = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in shown))


def climb(nodes):
    """The root of ``nodes`` and the siblings of each, level by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, above_members = [], []
        for i in range(0, len(nodes), 2):
            run = nodes[i:i + 2]
            for k in range(len(run)):
                for leaf_ in members[i + k]:
                    paths[leaf_] += run[:k] + run[k + 1:]
            above.append(digest(*run))
            above_members.append([x for group in members[i:i + 2] for x in group])
        nodes, members = above, above_members
    return nodes[0], paths


def expected(rows):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        leaves = sorted((row[0] is not None, row[0] or 0, leaf(row)) for row in by_lang[lang])
        trees.append((leaves, *climb([x[2] for x in leaves])))
    root, tops = climb([subroot for _, subroot, _ in trees])
    return sorted((str(doc_id if known else None), digest_, subroot, root, digest(*path, *top))
                  for (leaves, subroot, paths), top in zip(trees, tops)
                  for (known, doc_id, digest_), path in zip(leaves, paths))


def found(docs):
    paths = manifest.dataset_manifest(docs)
    rows = paths.select("*", manifest.proof_digest(F.col("steps")).alias("proof"),
                        manifest.folded(F.col("leaf"), F.col("steps")).alias("folded")).collect()
    assert all(r.folded == r.root for r in rows)
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in rows)


def test_odd_rows(spark):
    assert found(odd_docs(spark)) == expected(odd_rows())
    assert found(empty_docs(spark)) == []


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_trees_of_several_rounds(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "WIDTH", 2 ** levels)
    draw = random.Random(levels)
    langs = [None, "", "a", "é", "abcdefgh", "abcdefgi", "b", "zz"]
    rows = [(i * 3, f"text {i}", draw.choice(langs) if i % 2 else "en", None, i) for i in range(40 if levels == 1 else 700)]
    rows.append((-5, "alone", "yy", "s", 1))
    assert found(spark.createDataFrame(rows, SCHEMA).repartition(5)) == expected(rows)


def test_changed_rows_do_not_lead_to_the_root(spark):
    docs = odd_docs(spark)
    paths = manifest.dataset_manifest(docs, manifest.document_digest(F.col("n_chars") + 1))
    checked = paths.select("doc_id", (manifest.folded(F.col("received"), F.col("steps")) == F.col("root")).alias("same"))
    changed = {str(r[0]): r[4] is None for r in odd_rows()}
    assert all(r.same == changed[str(r.doc_id)] for r in checked.collect() if r.doc_id is not None)

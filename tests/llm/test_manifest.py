"""The hash tree against one built in plain Python. All documents are made up for the test."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from wagepulse.llm.manifest import field_digest, manifest
from wagepulse.llm.queries import document_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, tree string"
LOWER = {code: code + 32 for code in range(65, 91)}


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars, *_):
    fields = [None if f is None else str(f) for f in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if f is None else f"{len(f.encode())}:{f}" for f in fields))


def climb(nodes):
    """The top digest of some nodes, and each node's siblings up to it."""
    siblings = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    siblings[leaf] += [nodes[j] for j in run if j != i]
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


def expected(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        leaves = sorted((r[0] if r[0] is not None else -1, leaf_of(*r), r[0]) for r in rows if r[3] == source)
        trees.append((leaves, *climb([leaf for _, leaf, _ in leaves])))
    root, above = climb([subroot for _, subroot, _ in trees])
    return sorted(
        ((doc_id, leaf, subroot, root, digest(*own, *upper)) for (leaves, subroot, siblings), upper in zip(trees, above) for (_, leaf, doc_id), own in zip(leaves, siblings)),
        key=repr,
    )


def made_up(n, sources, seed=1):
    rng = random.Random(seed)
    ids = rng.sample(range(10 * n), n)
    texts = [None, "", "Some Words", "Ünïcode ÀÉ Words", "quiet", "Long text " * 20_000]
    picks = [rng.choice(texts[:5]) for _ in ids[1:]] + texts[5:]
    return [(i, t, rng.choice([None, "en"]), rng.choice(sources), rng.choice([None, 7]), 1, "x") for i, t in zip(ids, picks)]


@pytest.mark.parametrize("n, sources", [(1, ["a"]), (40, [None, "", "a", "B", "é", "z"]), (300, [f"s{i}" for i in range(40)]), (4500, ["hot", "hot", "hot", "b"])])
def test_matches_a_tree_in_plain_python(spark, tmp_path, n, sources):
    rows = made_up(n, sources)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_manifest(spark, str(tmp_path)).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got), key=repr) == expected(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        changed = (texts[r.doc_id] or "").translate(LOWER) != (texts[r.doc_id] or "") and zlib.crc32(str(r.doc_id).encode()) % 5 == 0
        assert r.verified is (not changed) and (r.folded_root == r.root) is r.verified


def test_folded_root_is_the_root_of_the_changed_table(spark):
    rows = made_up(90, ["a", "b", "c"], seed=2)
    docs = spark.createDataFrame(rows, SCHEMA)
    victim = rows[17]
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = F.when(F.col("doc_id") == victim[0], field_digest(*fields[:4], F.lit("another text")))
    got = {r.doc_id: r for r in manifest(docs, F.col("source"), field_digest(*fields), changed).collect()}
    root = expected([r if r is not victim else (r[0], "another text", *r[2:]) for r in rows])[0][3]
    assert got[victim[0]].folded_root == root
    assert all((r.folded_root == r.root) is (r.doc_id != victim[0]) for r in got.values())


def test_rows_without_or_with_repeated_id_and_empty_table(spark):
    rows = [(None, "a", None, None, None, 1, "x"), (None, "b", None, None, None, 1, "x"), (3, "c", None, None, None, 1, "x"), (3, "c", None, None, None, 1, "x"), (3, "d", None, "s", None, 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    whole = manifest(docs, F.col("source"), field_digest(*fields), F.lit(None).cast("string"))
    got = sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in whole.collect()), key=repr)
    assert got == expected(rows)
    assert manifest(docs.limit(0), F.col("source"), field_digest(*fields), F.lit(None).cast("string")).count() == 0

"""The Merkle manifest against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from casetrail.llm.manifest import folded, merkle_manifest

SCHEMA = "doc_id bigint, text string, source string, node string, item bigint"
FIELDS = ["doc_id", "source", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(row):
    values = (row[0], row[2], row[1])
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.mark.parametrize("n", [1, 17, 9000])
def test_manifest_equals_a_tree_built_by_hand(spark, n):
    rows = [(k * 7919 % 100_003, f"té {k}", None if k % 5 == 0 else f"s{min(k % 40, 3)}", "x", k) for k in range(n)]
    if n > 1:
        rows += [rows[0]] * 3 + [(None, None, None, None, None), (None, "", "s1", "x", 0)]
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0], leaf_digest(row)))
    subroots = {name: top([leaf for *_, leaf in sorted(leaves, key=lambda x: (x[0], x[1] or 0, x[2]))])
                for name, leaves in groups.items()}
    root = top([subroots[name] for name in sorted(subroots, key=lambda s: (s is not None, s or ""))])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    manifest = merkle_manifest(docs, FIELDS, keep=["item"])
    found = manifest.withColumn("reached", folded(F.col("leaf"), F.col("proof"))) \
        .withColumn("forged", folded(F.sha2("leaf", 256), F.col("proof"))).collect()
    expected = sorted((str(row[0]), str(row[2]), leaf_digest(row), str(row[4])) for row in rows)
    assert sorted((str(r.doc_id), str(r.source), r.leaf, str(r["item"])) for r in found) == expected
    assert all(r.root == r.reached == root != r.forged and r.subroot == subroots[r.source] for r in found)


def test_manifest_of_an_empty_table(spark):
    found = merkle_manifest(spark.createDataFrame([], SCHEMA), FIELDS)
    assert found.columns == ["doc_id", "source", "leaf", "subroot", "root", "proof"] and found.count() == 0

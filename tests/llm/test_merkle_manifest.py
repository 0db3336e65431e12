import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lanewise.llm.merkle_manifest import folded, proof, prove, row_digest
from lanewise.llm.queries import checked_documents

SCHEMA = "source string, doc_id long, leaf string, path int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root of a list of digests and the sibling pairs of each leaf, level by level."""
    paths, owners, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(s, min(s + 16, len(level))) for s in range(0, len(level), 16)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    paths[leaf].append(("".join(level[run.start : i]), "".join(level[i + 1 : run.stop])))
        level, owners = [sha("".join(level[i] for i in run)) for run in runs], [[x for i in run for x in owners[i]] for run in runs]
    return level[0], paths


def by_hand(rows):
    groups = {}
    for source, doc_id, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1], r[2])):
        groups.setdefault(source, []).append((doc_id, leaf))
    trees = {source: tree([leaf for _, leaf in members]) for source, members in groups.items()}
    root, tops = tree([subroot for subroot, _ in trees.values()])
    for (source, members), top in zip(groups.items(), tops, strict=True):
        subroot, paths = trees[source]
        for (doc_id, leaf), path in zip(members, paths, strict=True):
            yield source, doc_id, leaf, subroot, root, "".join(a + b for a, b in path + top)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 17, "": 1, "é": 2, "Z": 256, "b": 257}, {"hot": 5000, **{f"s{i}": i % 3 + 1 for i in range(300)}}])
def test_paths_equal_a_tree_built_by_hand(spark, sizes):
    rng = random.Random(5)
    rows = [(source, i * 7 % 4099, sha(f"{source}{i}"), 0) for source, n in sizes.items() for i in range(n)]
    rows.append(rows[0])
    rng.shuffle(rows)
    proven = prove(spark.createDataFrame(rows, SCHEMA).drop("path"), "source", "doc_id", "leaf")
    found = proven.select("source", "doc_id", "leaf", "subroot", "root", proof(F.col("path")).cast("string"), folded(F.col("leaf"), F.col("path"))).collect()
    assert sorted((str(r[0]), *r[1:6]) for r in found) == sorted((str(r[0]), *r[1:]) for r in by_hand([r[:3] for r in rows]))
    assert all(r[6] == r[4] for r in found)


def test_altered_copies_are_found(spark):
    docs = spark.createDataFrame([(i, f"Text {i}", None if i % 4 else "en", "s", 6, f"{'text' if i in (3, 40) else 'Text'} {i}", "x") for i in range(50)] + [(90, None, None, None, None, None, None), (91, "", None, None, 0, None, "")], "doc_id long, text string, lang string, source string, n_chars long, received_text string, leaf string")
    found = {r.doc_id: r for r in checked_documents(docs).collect()}
    assert {i for i, r in found.items() if not r.verified} == {3, 40, 91}
    assert found[3].leaf == sha("1:31:s-1:66:Text 3") and found[90].leaf == sha("2:90----")
    assert checked_documents(docs.where("false")).count() == 0


def test_values_are_kept_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("-", None), (None, "-")], "a string, b string")
    assert rows.select(row_digest("a", "b").alias("d")).distinct().count() == 4

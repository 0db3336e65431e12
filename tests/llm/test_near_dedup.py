import random

import numpy as np
import pyarrow as pa

from lanewise.llm.components import connected_components
from lanewise.llm.near_dedup import CHUNK, MAX_DISTANCE, join_groups, near_duplicates, signature
from tests.llm.samples import documents, frame, sentence


def by_hand(rows, words, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        found = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    root = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {doc_id: new if r == old else r for doc_id, r in root.items()}
    return sorted((doc_id, len(found), root[doc_id], root[doc_id] == doc_id) for doc_id, found in sets.items())


def variants(n):
    """A chain of texts, each a few words away from the one before."""
    rng = random.Random(7)
    words = sentence(rng, 120).split()
    for i in range(n):
        words[rng.randrange(len(words))] = f"word{i}"
        yield 1000 + i, " ".join(words), "en", "made"


def test_groups_equal_a_full_comparison(spark):
    rows = [*documents(5, 80), *variants(40), (2000, "One two", "", ""), (2001, "one  TWO", "", ""), (2002, "one", "", "")]
    expected = by_hand(rows, 4, 80)
    docs = frame(spark, rows)
    assert sorted(tuple(r) for r in near_duplicates(docs, words=4).collect()) == expected
    # Groups cut into many pieces give the same result.
    assert sorted(tuple(r) for r in near_duplicates(docs, words=4, signatures_per_piece=5, text_bytes_per_piece=2000).collect()) == expected


def test_large_groups_are_sent_a_few_times_only(spark):
    members = spark.range(1, 4001).selectExpr("id as doc_id", "id % 2 as group", "1 as weight")
    sent = spark.sparkContext.accumulator(0)

    def join_cells(table):
        sent.add(table.num_rows)
        rows = table.to_pandas()
        # Members are alike if they have the same kind.
        rows["root"] = rows.groupby(["cell", "kind"])["doc_id"].transform("min")
        return pa.Table.from_pandas(rows[["doc_id", "root"]], preserve_index=False)

    contents = members.selectExpr("doc_id", "if(doc_id > 3990, doc_id div 4, group) as kind")
    found = {r.node: r.least for r in join_groups(members, contents, 100, 8, join_cells).collect()}
    alike = {}
    for doc_id, group, kind in members.join(contents, "doc_id").select("doc_id", "group", "kind").collect():
        alike.setdefault((group, kind), []).append(doc_id)
    assert found == {doc_id: min(ids) for ids in alike.values() for doc_id in ids if doc_id != min(ids)}
    assert 4000 <= sent.value < 4 * 4000


def test_pairs_at_the_threshold_are_proposed():
    rng = np.random.default_rng(3)
    for _ in range(20_000):
        pool = rng.integers(0, 2**63, 10, dtype=np.uint64)
        one, other = signature(pool[:9]), signature(pool[1:])
        differ = (one != other).reshape(-1, CHUNK).sum(axis=1)
        assert differ.sum() <= MAX_DISTANCE and differ.min() <= 1


def test_rows_with_the_same_id_are_one_document(spark):
    rows = [(1, "a b c d e f", "", ""), (1, "a b c d e f", "", ""), (2, "A b c d e f", "", "")]
    assert sorted(tuple(r) for r in near_duplicates(frame(spark, rows)).collect()) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]


def test_empty_table(spark):
    assert near_duplicates(frame(spark, [])).count() == 0


def test_components_of_chains_and_cycles(spark):
    links = [(i + 1, i) for i in range(1, 60)] + [(100, 101), (101, 102), (102, 100), (7, 7), (200, 300), (300, 200)]
    found = {r.node: r.least for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {101: 100, 102: 100, 300: 200}

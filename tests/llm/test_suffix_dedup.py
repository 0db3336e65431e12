import random

import numpy as np

from lanewise.llm.suffix_dedup import WINDOW_BYTES, remove_repeats
from lanewise.llm.suffix_sort import blind_trie_order, sort_suffixes
from tests.llm.samples import documents, frame


def by_hand(rows):
    first = {}
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    for doc_id, text in texts:
        for i in range(len(text) - WINDOW_BYTES + 1):
            window = text[i : i + WINDOW_BYTES]
            first[window] = min(first.get(window, doc_id), doc_id)
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - WINDOW_BYTES + 1):
            if first[text[i : i + WINDOW_BYTES]] < doc_id:
                gone[i : i + WINDOW_BYTES] = True
        spans = sum(b and not a for a, b in zip([False, *gone], gone, strict=False))
        yield doc_id, len(text), int(gone.sum()), spans, bytes(b for b, g in zip(text, gone, strict=False) if not g)


def result(found):
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect())


def test_suffixes_are_in_order():
    rng = random.Random(1)
    data = bytes(rng.choice(b"ab") for _ in range(2000)) + b"ab" * 300
    starts = np.array([rng.randrange(2500) for _ in range(1500)])
    order, classes = sort_suffixes(data, starts, 50)
    suffixes = [data[i : i + 50] for i in starts[order]]
    assert suffixes == sorted(suffixes)
    assert len(set(suffixes)) == classes[-1] + 1
    assert all((a == b) == (i == j) for a, b, i, j in zip(suffixes, suffixes[1:], classes, classes[1:], strict=False))


def test_blind_trie_groups_equal_strings():
    assert blind_trie_order([b"bb", b"ab", b"bb", b"aa"]) == [[3], [1], [0, 2]]


def test_repeats_are_cut(spark):
    rows = [*documents(4, 50), (500, "ab" * 300, "", ""), (501, "ba" * 200, "", ""), (502, "é" * 80, "", ""), (503, "x" + "é" * 60, "", "")]
    expected = sorted(by_hand(rows))
    assert sum(row[2] > 0 for row in expected) > 5
    docs = frame(spark, rows).repartition(5)
    assert result(remove_repeats(docs)) == expected
    # Small blocks and anchors dealt out window by window give the same result.
    assert result(remove_repeats(docs, block_bytes=500, spread_blocks=2)) == expected
    # So do relay tasks between the blocks.
    assert result(remove_repeats(docs, block_bytes=2000, spread_blocks=2, direct_blocks=1)) == expected


def test_odd_rows(spark):
    text = "twice the same words in a text of more than fifty bytes"
    found = remove_repeats(frame(spark, [(1, text, "", ""), (1, text, "", ""), (None, text, "", "")]), carry=("lang",)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, len(text)), (1, 0), (1, 0)]
    assert remove_repeats(frame(spark, [])).count() == 0

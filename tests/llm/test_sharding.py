import random
import zlib
from itertools import combinations

from lanewise.llm.sharding import assign_shards, minimax_cuts
from tests.llm.samples import documents, frame


def test_cuts_are_the_best_possible():
    rng = random.Random(3)
    for _ in range(60):
        sizes = [rng.choice([0, 1, 2, 3, 50]) for _ in range(rng.randrange(1, 9))]
        cuts = minimax_cuts(sizes, 3)
        parts = [sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts, strict=False)]
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a, b in combinations([*range(len(sizes) + 1)] * 2, 2) if a <= b)
        assert cuts[-1] == len(sizes) and max(parts) == best


def test_shards_of_documents(spark):
    rows = documents(6, 200) + documents(6, 200)[:5]
    found = assign_shards(frame(spark, rows), 4).collect()
    assert len(found) == len(rows)
    shards, texts = {}, {}
    by_id = {doc_id: text for doc_id, text, *_ in rows}
    for r in found:
        text = by_id[r.doc_id]
        assert r.size == len((text or "").encode()) + 1
        assert r.text_crc32 == (None if text is None else zlib.crc32(text.encode()))
        shards.setdefault(r.shard, []).append(r)
        assert texts.setdefault(text, r.shard) == r.shard
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    sizes = [sum(r.size for r in members) for members in shards.values()]
    assert sorted(shards) == [0, 1, 2, 3] and max(sizes) < 1.2 * sum(sizes) / 4


def test_few_or_no_rows(spark):
    assert {r.shard for r in assign_shards(frame(spark, [(1, "a", "", ""), (2, "a", "", "")]), 8).collect()} < set(range(8))
    assert assign_shards(frame(spark, []), 8).count() == 0

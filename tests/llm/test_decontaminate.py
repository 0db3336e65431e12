import random
import re

from lanewise.llm.decontaminate import find_benchmark_passages
from tests.llm.samples import documents, frame, sentence

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(docs, items):
    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[i : i + 10]), set()).add(item)
    for doc_id, text, *_ in docs:
        found, hit, ids = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    ids |= owners
        yield doc_id, len(found), len(hit), sorted(str(i) for i in ids - {None})


def result(found):
    return sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect())


def test_every_window_is_found(spark):
    rng = random.Random(2)
    passage = sentence(rng, 30)
    unnamed = sentence(rng, 12)
    items = [(1, passage), (10, passage.upper()), (2, sentence(rng, 15)), (2, sentence(rng, 11)), (None, unnamed)]
    items += [(3, "Été, ÉTÉ"), (4, ""), (5, None), (6, "other-thing")]
    cut = " ".join(passage.split()[3:14])
    texts = [f"x {passage} {passage} y", cut.replace(" ", " -- ").title(), "été ÉTÉ", unnamed, f"{sentence(rng, 3000)} {passage}"]
    docs = [*documents(3, 30), *((900 + i, text, "en", "") for i, text in enumerate(texts))]
    docs += [docs[-1], (docs[-2][0], *docs[-1][1:])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(by_hand(docs, items))
    assert sum(row[2] > 0 for row in expected) > 3
    assert result(find_benchmark_passages(frame(spark, docs), benchmark)) == expected
    # The benchmark in several parts gives the same result.
    assert result(find_benchmark_passages(frame(spark, docs), benchmark, max_broadcast_bytes=200)) == expected


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(frame(spark, []), benchmark).count() == 0
    assert {r.n_hit for r in find_benchmark_passages(frame(spark, documents()), benchmark).collect()} == {0}

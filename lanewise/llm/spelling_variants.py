"""Spelling variants: each word's near words, and the common form it belongs to.

Two words are near if one letter inserted, deleted or replaced turns one into the
other.  Such an edit changes a word's letter counts by two in total at most, so near
words lie close together in the space of letter counts.  K-d trees over the counts
find them: a range search skips every box that is too far from the word.  Words are
searched per pair of lengths, equal ones and those one apart, and the order of the
letters is checked last.

A tree over a sample of the words cuts the space into cells for the tasks.  A word is
sent to its own cell, and to be looked up to all cells within reach.  Each task
builds the rest of the tree for its cell.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.batches import portions
from lanewise.plans_support import materialize

WORD = re.compile("[A-Za-zÀ-ÿ]+")
SAMPLE = 65_536
WORDS_PER_CELL = 16_384
WORDS_PER_BOX = 256
COUNTED_AT_ONCE = 200_000
PAIRS_AT_ONCE = 4_000_000
NEAR = "word string, n_near long, best_n long, best string"

# A tree is a box with a number, or the bit that it is split on and its two halves.
Tree = int | tuple[int, "Tree", "Tree"]


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def count_words(docs: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """`word` and its number of occurrences `n` over the whole of every `text`.

    A word is a run of letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.
    Words under `shortest` letters or `fewest` occurrences are left out.  Null texts
    have no words; repeated rows count again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in portions(batches):
            for text in batch["text"]:
                counts.update(WORD.findall(lower_ascii(text.as_py() or "")))
                if len(counts) >= COUNTED_AT_ONCE:
                    yield counted(counts)
                    counts = Counter()
        yield counted(counts)

    def counted(counts: Counter[str]) -> pa.RecordBatch:
        long = {word: n for word, n in counts.items() if len(word) >= shortest}
        return pa.record_batch({"word": pa.array(long.keys(), pa.string()), "n": pa.array(long.values(), pa.int64())})

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def letters(words: list[str]) -> np.ndarray:
    """Words of one length as a matrix of letters, one byte each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(words: np.ndarray) -> np.ndarray:
    """Letter counts up to two as bits: one if a letter occurs, one more if it recurs.

    Letters that are alike modulo 32 share a count.  Neither that nor the limit of two
    ever moves two words further apart.
    """
    once, twice = np.zeros((2, len(words)), np.uint64)
    for column in words.T:
        bit = np.uint64(1) << (column & 31).astype(np.uint64)
        twice |= once & bit
        once |= bit
    return once | twice << np.uint64(32)


def split(counts: np.ndarray, largest: int, boxes: list[np.ndarray], members: np.ndarray | None = None) -> Tree:
    """A k-d tree over letter counts; `boxes` receives the members of each box.

    A box is split on the bit that halves it best, until it holds `largest` words or
    their counts are all alike.
    """
    members = np.arange(len(counts)) if members is None else members
    if len(members) > largest:
        own = counts[members]
        shares = np.array([np.count_nonzero(own >> np.uint64(bit) & np.uint64(1)) for bit in range(64)])
        bit = int(np.argmax(np.minimum(shares, len(own) - shares)))
        if 0 < shares[bit] < len(own):
            is_set = (own >> np.uint64(bit) & np.uint64(1)).astype(bool)
            return bit, split(counts, largest, boxes, members[~is_set]), split(counts, largest, boxes, members[is_set])
    boxes.append(members)
    return len(boxes) - 1


def within_reach(tree: Tree, counts: np.ndarray, losses: int) -> Iterator[tuple[int, np.ndarray]]:
    """Boxes that hold words one edit away, each with the words that must look there.

    An edit adds one letter and takes away `losses`, so it crosses at most as many
    splits in either direction.
    """
    everyone = np.arange(len(counts))
    open_ = [(tree, everyone, np.ones(len(counts), np.int8), np.full(len(counts), losses, np.int8))]
    while open_:
        node, asking, gains, left = open_.pop()
        if not len(asking):
            continue
        if isinstance(node, int):
            yield node, asking
            continue
        bit, low, high = node
        is_set = (counts[asking] >> np.uint64(bit) & np.uint64(1)).astype(bool)
        down, up = ~is_set | (left > 0), is_set | (gains > 0)
        open_.append((low, asking[down], gains[down], (left - is_set)[down]))
        open_.append((high, asking[up], (gains - ~is_set)[up], left[up]))


def one_letter_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of `short` becomes the row of `long` by one letter replaced, or inserted."""
    width = short.shape[1]
    if width == long.shape[1]:
        return np.count_nonzero(short != long, axis=1) == 1
    head, tail = short != long[:, :width], short != long[:, 1:]
    same_head = np.where(head.any(axis=1), head.argmax(axis=1), width)
    same_tail = np.where(tail.any(axis=1), tail[:, ::-1].argmax(axis=1), width)
    return same_head + same_tail >= width


class Words:
    """Words of one length with their counts, and what was found near them."""

    def __init__(self, words: list[str], n: list[int]):
        self.words, self.n = words, np.array(n, np.int64)
        self.letters = letters(words)
        self.counts = letter_counts(self.letters)
        order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
        self.by_rank, self.rank = np.array(order, np.int64), np.argsort(order)
        self.n_near = np.zeros(len(words), np.int64)
        self.best = np.full(len(words), np.iinfo(np.int64).max)

    def meet(self, own: np.ndarray, others: "Words", theirs: np.ndarray) -> None:
        """Note that words `theirs` of `others` are near to the words `own`."""
        self.n_near += np.bincount(own, minlength=len(self.words))
        np.minimum.at(self.best, own, others.rank[theirs])

    def report(self, others: "Words") -> Iterator[tuple[str, int, int, str]]:
        for i in np.flatnonzero(self.n_near):
            best = others.by_rank[self.best[i]]
            yield self.words[i], int(self.n_near[i]), int(others.n[best]), others.words[best]


def compare(asking: Words, held: Words) -> None:
    """Find all pairs of an asking and a held word that are near, with a k-d tree of the held ones."""
    longer = held.letters.shape[1] > asking.letters.shape[1]
    boxes: list[np.ndarray] = []
    tree = split(held.counts, WORDS_PER_BOX, boxes)
    for box, everyone in within_reach(tree, asking.counts, losses=0 if longer else 1):
        members = boxes[box]
        for start in range(0, len(everyone), step := max(1, PAIRS_AT_ONCE // len(members))):
            some = everyone[start : start + step]
            distance = np.bitwise_count(asking.counts[some, None] ^ held.counts[members])
            i, j = np.nonzero(distance <= (1 if longer else 2))
            i, j = some[i], members[j]
            near = one_letter_apart(asking.letters[i], held.letters[j])
            asking.meet(i[near], held, j[near])
            if longer:
                held.meet(j[near], asking, i[near])


def _search_cell(table: pa.Table) -> pa.Table:
    rows = list(zip(table["asks"].to_pylist(), table["word"].to_pylist(), table["n"].to_pylist(), strict=True))
    found: list[tuple[str, int, int, str]] = []
    if held := [(word, n) for asks, word, n in rows if not asks]:
        length = len(held[0][0])
        for asked in (length, length - 1):
            if asking := [(word, n) for asks, word, n in rows if asks and len(word) == asked]:
                one, other = Words(*map(list, zip(*asking, strict=True))), Words(*map(list, zip(*held, strict=True)))
                compare(one, other)
                found += [*one.report(other), *other.report(one)]
    columns = zip(*found, strict=True) if found else [()] * 4
    types = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.table([pa.array(values, kind) for values, kind in zip(columns, types, strict=True)], names=["word", "n_near", "best_n", "best"])


def near_words(words: DataFrame) -> DataFrame:
    """`word`, `n_near`, and of its near words the most frequent one, `best`, and its `best_n`.

    `words` holds distinct words and their `n`.  Words without near ones are left out.
    The sample only decides where the space is cut, never what is found.
    """
    total = words.count()
    sample: dict[int, list[str]] = {}
    for row in words.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE).collect():
        sample.setdefault(len(row["word"]), []).append(row["word"])
    largest = max(8, WORDS_PER_CELL * min(SAMPLE, total) // max(total, 1))
    trees = words.sparkSession.sparkContext.broadcast({length: split(letter_counts(letters(some)), largest, []) for length, some in sample.items()})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            lengths = np.array([len(word) for word in batch["word"].to_pylist()])
            for length in np.unique(lengths):
                same = batch.take(pa.array(np.flatnonzero(lengths == length)))
                counts = letter_counts(letters(same["word"].to_pylist()))
                for target, losses, asks in ((length, 0, False), (length, 1, True), (length + 1, 0, True)):
                    reached = within_reach(trees.value.get(int(target), 0), counts, losses)
                    for box, members in reached if asks else own_boxes(trees.value.get(int(target), 0), counts):
                        some = same.take(pa.array(members))
                        cell = np.full(len(members), (int(target) << 32) + box)
                        yield pa.record_batch({"cell": pa.array(cell, pa.int64()), "asks": pa.array(np.full(len(members), asks)), "word": some["word"], "n": some["n"]})

    found = words.select("word", "n").mapInArrow(deal, "cell long, asks boolean, word string, n long").groupBy("cell").applyInArrow(_search_cell, NEAR)
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select("word", "n_near", (-F.col("b.less")).alias("best_n"), "b.best")


def own_boxes(tree: Tree, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The box that each word lies in."""
    open_ = [(tree, np.arange(len(counts)))]
    while open_:
        node, members = open_.pop()
        if isinstance(node, int):
            if len(members):
                yield node, members
            continue
        bit, low, high = node
        is_set = (counts[members] >> np.uint64(bit) & np.uint64(1)).astype(bool)
        open_ += [(low, members[~is_set]), (high, members[is_set])]


def last_forms(forms: DataFrame) -> DataFrame:
    """`word` and `root`, where following `form` from word to word ends.

    Each round doubles the number of steps taken.
    """
    steps = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def group_variants(words: DataFrame) -> DataFrame:
    """For each word its common `form`, the `root` that forms lead to, and its number of near words.

    `words` holds distinct words of letters up to U+00FF with their frequency `n`, as
    `count_words` returns them.  A word's form is its most frequent near word (ties: the
    first in code-point order) if that is at least twice as frequent, else null.
    Returns `word`, `form`, `root` (the word itself without a form), `n`, `n_near` and
    `form_n`.  An empty table gives an empty result; other columns are ignored.
    """
    words = materialize(words.select("word", "n"))
    is_form = F.col("best_n") >= 2 * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best_n")).alias("form_n")
    )
    found = materialize(found)
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

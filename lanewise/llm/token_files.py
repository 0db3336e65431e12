"""Token ids of a corpus in compressed files with random access to each document.

Documents are encoded in ascending order of their ids and stored in blocks of about a
million tokens.  A block is compressed by Re-Pair: frequent pairs of symbols are
replaced by new symbols, again and again.  The rules are stored with the number of
tokens that each new symbol stands for, so a document's symbols are found and expanded
without the rest of the block.
"""

import functools
import os
import re
import struct
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lanewise.llm.batches import portions

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
TOKENS_PER_BLOCK = 2**20
CACHED_WORDS = 2**20
LATIN = "A-Za-zÀ-ÖØ-öø-ž"
WORDS_AT_ONCE = 100
TABLE_BITS = 18
LEAST_USES = 4
LEAST_SAVING = 0.02
# One row is one block: `doc_ids` and `n_tokens` describe its documents, the others are
# little-endian unsigned 32-bit integers.
BLOCK = "shard int, block int, doc_ids array<long>, n_tokens array<long>, n_ids int, rules binary, lengths binary, symbols binary"


class WordEncoder:
    """Encodes texts with a tokenizer, each distinct word only once.

    The tokenizer never joins a space to the character before it, unless that is white
    space too.  So texts are cut in front of such spaces and the pieces encoded alone.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.n_ids = self.tokenizer.get_vocab_size()
        self.known: dict[str, bytes | None] = {}
        # A space and Latin letters are always one piece, which the model takes as it is.
        self.one_piece = re.compile(f"[{LATIN}]+").fullmatch
        spelled = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.alphabet = {code: spelled(char)[0][0] for code in range(0xC0, 0x17F) if self.one_piece(char := chr(code))}
        self.space = spelled(" a")[0][0][0]
        self.starts_word = np.zeros(self.n_ids, bool)
        self.starts_word[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(self.space)]] = True

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with the ids of the word after a space.

        Words of several pieces are encoded many at a time, as one text.  They hold no
        spaces, so an id that starts with one is the first of a word.
        """
        others = []
        for word in words:
            if self.one_piece(word):
                ids = [token.id for token in self.tokenizer.model.tokenize(self.space + (word if word.isascii() else word.translate(self.alphabet)))]
                yield word, struct.pack(f"<{len(ids)}I", *ids)
            else:
                others.append(word)
        groups = [others[i : i + WORDS_AT_ONCE] for i in range(0, len(others), WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._encode([" " + " ".join(group) for group in groups]), strict=True):
            starts = 4 * np.flatnonzero(self.starts_word[np.frombuffer(ids, "<u4")])
            yield from zip(group, (ids[a:b] for a, b in pairwise([*starts.tolist(), len(ids)])), strict=True)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (x.ids for x in found)]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHED_WORDS:
            # Common words come early, so the older half is the more useful one.
            self.known = dict(islice(self.known.items(), CACHED_WORDS // 2))
        words = [text.split(" ") for text in texts]
        new = set().union(*words).difference(self.known)
        # A word that is empty or ends in white space can't be cut from the next one.
        self.known.update((word, None) for word in new if not word or word[-1].isspace())
        self.known.update(self._encode_words([word for word in new if word not in self.known]))
        heads = self._encode([some[0] for some in words])
        for text, head, some in zip(texts, heads, words, strict=True):
            ids = [self.known[word] for word in some]
            yield b"".join([head, *ids[1:]]) if None not in ids else b"".join(self._encode(pieces(text)))


def pieces(text: str) -> list[str]:
    """Cut a text before each space that doesn't follow white space."""
    cut = [""]
    for i, word in enumerate(text.split(" ")):
        if i and cut[-1] and not cut[-1][-1].isspace():
            cut.append(" " + word)
        else:
            cut[-1] += " " * bool(i) + word
    return cut


@functools.lru_cache(maxsize=1)
def load_encoder(content: str) -> WordEncoder:
    return WordEncoder(content)


def replace_pairs(symbols: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs by symbols from `first` on; returns the new text and the pairs.

    Pairs are counted in a hash table in which each slot counts one of its pairs; the
    others have their turn later.  Where pairs overlap, the more frequent one wins.
    """
    pair = symbols[:-1] << np.uint64(32) | symbols[1:]
    slot = (pair * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)
    owner = np.zeros(2**TABLE_BITS, np.uint64)
    owner[slot] = pair
    counted = owner[slot] == pair
    count = np.bincount(slot[counted], minlength=2**TABLE_BITS).astype(np.int32)
    count[count < LEAST_USES] = 0
    weight = count[slot] * counted
    chosen = weight > 0
    chosen[1:] &= weight[1:] > weight[:-1]
    # In a run of one symbol all pairs are alike, and every other one is taken.
    alike = np.flatnonzero(pair[1:] == pair[:-1]) + 1
    starts = np.r_[True, np.diff(alike) > 1]
    offset = alike - alike[np.maximum.accumulate(np.where(starts, np.arange(len(alike)), 0))] if len(alike) else alike
    chosen[alike[(offset % 2 == 1) & (weight[alike] > 0)]] = True
    chosen[:-1] &= weight[:-1] >= weight[1:]
    at = np.flatnonzero(chosen)
    used = np.bincount(slot[at], minlength=2**TABLE_BITS) >= LEAST_USES
    at = at[used[slot[at]]]
    number = first + np.cumsum(used) - 1
    shorter = symbols.copy()
    shorter[at] = number[slot[at]]
    kept = np.ones(len(symbols), bool)
    kept[at + 1] = False
    return shorter[kept], owner[used]


class Grammar:
    """A run of ids as symbols: ids below `n_ids`, and others that stand for a pair of symbols."""

    def __init__(self, n_ids: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray):
        self.n_ids, self.rules, self.lengths, self.symbols = n_ids, rules, lengths, symbols

    @classmethod
    def compress(cls, ids: np.ndarray, n_ids: int) -> "Grammar":
        """Replace frequent pairs until a round saves less than two per cent."""
        symbols, rules, lengths = ids.astype(np.uint64), np.zeros((0, 2), np.uint32), np.ones(n_ids, np.uint32)
        while len(symbols) > 1:
            before = len(symbols)
            symbols, pairs = replace_pairs(symbols, len(lengths))
            new = np.stack([pairs >> np.uint64(32), pairs & np.uint64(2**32 - 1)], axis=1).astype(np.uint32)
            rules, lengths = np.concatenate([rules, new]), np.concatenate([lengths, lengths[new].sum(axis=1, dtype=np.uint32)])
            if before - len(symbols) <= LEAST_SAVING * before:
                break
        return cls(n_ids, rules, lengths[n_ids:], symbols.astype(np.uint32))

    @functools.cached_property
    def ends(self) -> np.ndarray:
        """How many ids the symbols up to each one stand for."""
        return np.cumsum(np.concatenate([np.ones(self.n_ids, np.int64), self.lengths])[self.symbols])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from `start` up to `stop`; only the symbols that cover them are expanded."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        low, high = np.searchsorted(self.ends, [start, stop - 1], side="right")
        skipped = start - (self.ends[low - 1] if low else 0)
        symbols = self.symbols[low : high + 1]
        while (made := symbols >= self.n_ids).any():
            places = np.cumsum(made + 1) - 1
            longer = np.empty(places[-1] + 1, np.uint32)
            longer[places] = symbols
            pairs = self.rules[symbols[made] - self.n_ids]
            longer[places[made] - 1], longer[places[made]] = pairs[:, 0], pairs[:, 1]
            symbols = longer
        return symbols[skipped : skipped + stop - start]


def encode_blocks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every `text` as compressed blocks, ready to be written as Parquet.

    Documents follow each other in ascending order of `doc_id`, an integer, null first,
    within a block, from block to block and from shard to shard.  Each ends with the id
    2, so a null or empty text has one id.  Repeated rows are stored repeatedly.  Other
    columns are ignored, and an empty table gives no blocks.  The tokenizer is read from
    `tokenizer_dir`, by default the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = load_encoder(tokenizer.value), np.array([END_ID], "<u4").tobytes()
        doc_ids, texts, size, block, shard = [], [], 0, 0, 0

        def packed() -> pa.RecordBatch:
            grammar = Grammar.compress(np.frombuffer(b"".join(texts), "<u4"), encoder.n_ids)
            arrays = (x.astype("<u4").tobytes() for x in (grammar.rules, grammar.lengths, grammar.symbols))
            row = (shard, block, doc_ids, [len(ids) // 4 for ids in texts], encoder.n_ids, *arrays)
            types = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), *[pa.binary()] * 3)
            return pa.record_batch([pa.array([value], kind) for value, kind in zip(row, types, strict=True)], names=["shard", "block", "doc_ids", "n_tokens", "n_ids", "rules", "lengths", "symbols"])

        for batch in portions(batches):
            shard = batch["shard"][0].as_py()
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode([text or "" for text in batch["text"].to_pylist()]), strict=True):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= TOKENS_PER_BLOCK:
                    yield packed()
                    doc_ids, texts, size, block = [], [], 0, block + 1
        if texts:
            yield packed()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(run, BLOCK)


def read_documents(blocks: DataFrame) -> DataFrame:
    """`doc_id`, `start`, `n_tokens` and `token_ids` of every document in stored blocks.

    `start` counts the ids of all documents before, over all blocks.  `token_ids` are
    little-endian unsigned 32-bit integers, the end id included.
    """
    sizes = blocks.select("shard", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size")).select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(shards, "shard").select("shard", "block", (F.col("start") + F.col("shard_start")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules, lengths, symbols = (np.frombuffer(row[name], "<u4") for name in ("rules", "lengths", "symbols"))
                grammar = Grammar(row["n_ids"], rules.reshape(-1, 2), lengths, symbols)
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                ids = grammar.ids(0, int(ends[-1])).astype("<u4")
                texts = [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(row["n_tokens"], pa.int64()), pa.array(texts, pa.binary())], names=["doc_id", "start", "n_tokens", "token_ids"])

    return blocks.join(starts, ["shard", "block"]).mapInArrow(run, "doc_id long, start long, n_tokens long, token_ids binary")

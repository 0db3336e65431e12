"""Byte-level BPE encoding and decoding with a public rank file.

A text is split by the rank file's pattern, and every distinct piece of a batch
is encoded once.  Pieces of similar byte length form padded numpy matrices with
one token id per cell.  In each round every row merges its leftmost pair of
minimum rank; rows without a mergeable pair leave the matrix.  As each remaining
row loses exactly one token a round, the matrix shrinks by a column.
"""

import base64
import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lanewise.llm.batches import portions

RANK_FILE = "byte_bpe_50k.tiktoken"

# The split pattern published with the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_RANK = np.iinfo(np.int32).max  # rank of a pair that does not merge
PAD = np.iinfo(np.int32).max  # id in the cells after a row's last token
EMPTY = np.uint64(2**64 - 1)
LONG_PIECE = 2048  # bytes from which a piece is merged on its own
MATRIX_CELLS = 1 << 20
CACHED_PIECES = 300_000  # encoded pieces a worker keeps between chunks
CHUNK_CHARS = 4_000_000  # text encoded at once; bounds a worker's memory


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        bits = max(4, int(len(merged) * 4).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, EMPTY)
        self.values = np.full(1 << bits, NO_RANK, np.int32)
        keys = self._key(left, right)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == EMPTY
            self.keys[slots[free]] = keys[free]  # of rows meeting in a slot the last one stays
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], (slots[~placed] + 1) & self.mask

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id of each pair, or NO_RANK."""
        keys = self._key(left, right).ravel()
        slots = self._slot(keys)
        out = self.values[slots]
        found = self.keys[slots]
        open_ = np.flatnonzero((found != keys) & (found != EMPTY))
        out[found != keys] = NO_RANK
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (found != EMPTY)]
        return out.reshape(left.shape)


class ByteBPE:
    """Encoder and decoder for one vocabulary, given as token bytes by rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = dict(zip(ranks.values(), ranks, strict=True))
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.pairs = PairTable(*np.array(pairs, np.int32).reshape(-1, 3).T)
        self.cache: dict[str, bytes] = {}
        self.split_any = regex.compile(SPLIT_PATTERN).findall
        self.split_common = _common_pattern().findall

    def split(self, text: str) -> list[str]:
        """Pieces of a text.

        Texts within the basic multilingual plane, nearly all, take the
        standard library's matcher, which is three times as fast.
        """
        common = len(text.encode("utf-16-le")) == 2 * len(text)
        return self.split_common(text) if common else self.split_any(text)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        out = [b""] * len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(lengths, kind="stable")
        order = order[np.searchsorted(lengths[order], 1) :]
        first_long = np.searchsorted(lengths[order], LONG_PIECE)
        for i in order[first_long:]:
            out[i] = self._merge_long(pieces[i])
        start = 0
        while start < first_long:
            # A bucket holds lengths up to a quarter above its shortest.
            shortest = lengths[order[start]]
            stop = min(np.searchsorted(lengths[order], shortest + shortest // 4 + 1), first_long)
            stop = min(stop, start + max(1, MATRIX_CELLS // int(shortest)))
            self._merge_matrix(pieces, order[start:stop], lengths, out)
            start = stop
        return out

    def _merge_matrix(self, pieces: list[bytes], rows: np.ndarray, lengths: np.ndarray, out: list[bytes]) -> None:
        width = int(lengths[rows].max())
        ids = np.full((len(rows), width), PAD, np.int32)
        ids[np.arange(width) < lengths[rows, None]] = self.byte_ids[np.frombuffer(b"".join([pieces[i] for i in rows]), np.uint8)]
        ranks = np.full((len(rows), width), NO_RANK, np.int32)  # of the pair that starts in a cell
        ranks[:, :-1] = self.pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            best = ranks[every, at]
            live = best != NO_RANK
            if not live.all():
                done = ids[~live]
                sizes = (done != PAD).sum(axis=1).tolist()
                for i, row, size in zip(rows[~live].tolist(), done, sizes, strict=True):
                    out[i] = row[:size].tobytes()
                rows, ids, ranks, at, best = rows[live], ids[live], ranks[live], at[live], best[live]
                every = every[: len(rows)]
                if not len(rows):
                    break
            ids[every, at] = best
            keep = np.ones(ids.shape, bool)
            keep[every, at + 1] = False
            shape = (len(rows), ids.shape[1] - 1)
            ids, ranks = ids[keep].reshape(shape), ranks[keep].reshape(shape)
            after = np.where(at + 1 < shape[1], ids[every, np.minimum(at + 1, shape[1] - 1)], PAD)
            ranks[every, at] = self.pairs.ranks(best, after)
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self.pairs.ranks(ids[inner, at[inner] - 1], best[inner])

    def _merge_long(self, piece: bytes) -> bytes:
        """The same rounds for one very long piece.

        Its cells stay in place, linked to their neighbours, and are laid out
        as blocks whose least ranks are kept, so that a round reads one row of
        blocks instead of the whole piece.
        """
        n = len(piece)
        block = int(n**0.5) + 1
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = np.full((-(-n // block), block), NO_RANK, np.int32)
        flat = ranks.reshape(-1)
        flat[: n - 1] = self.pairs.ranks(ids[:-1], ids[1:])
        least = ranks.min(axis=1)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        alive = np.ones(n, bool)

        def update(i: int) -> None:
            j = after[i]
            flat[i] = self.pairs.ranks(ids[i : i + 1], ids[j : j + 1])[0] if j < n else NO_RANK
            least[i // block] = ranks[i // block].min()

        while (best := least[b := int(least.argmin())]) != NO_RANK:
            i = b * block + int(ranks[b].argmin())
            gone = after[i]
            ids[i], alive[gone], flat[gone] = best, False, NO_RANK
            least[gone // block] = ranks[gone // block].min()
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            update(i)
            if before[i] >= 0:
                update(before[i])
        return ids[alive].tobytes()

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text, as `encode_pieces` returns them."""
        for chunk in _chunks(texts):
            split = [self.split(text) for text in chunk]
            if len(self.cache) > CACHED_PIECES:
                self.cache.clear()
            new = list(set().union(*split) - self.cache.keys())
            self.cache.update(zip(new, self.encode_pieces([piece.encode() for piece in new]), strict=True))
            for pieces in split:
                yield b"".join(map(self.cache.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        """Bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _common_pattern() -> re.Pattern:
    """The split pattern for `re`, its character classes spelled out as ranges."""
    plane = [chr(c) for c in (*range(0xD800), *range(0xE000, 0x10000))]

    def spelled(name: str) -> str:
        codes = np.array([ord(c) for c in regex.findall(name, "".join(plane))])
        breaks = np.flatnonzero(np.diff(codes) > 1)
        first, last = codes[np.r_[0, breaks + 1]], codes[np.r_[breaks, len(codes) - 1]]
        return "".join(f"\\u{a:04x}-\\u{b:04x}" for a, b in zip(first, last, strict=True))

    letter, number, space = spelled(r"\p{L}"), spelled(r"\p{N}"), spelled(r"\s")
    pattern = SPLIT_PATTERN.replace(r"(?!\S)", f"(?![^{space}])").replace(r"[^\s\p{L}\p{N}]", f"[^{space}{letter}{number}]")
    return re.compile(pattern.replace(r"\p{L}", f"[{letter}]").replace(r"\p{N}", f"[{number}]").replace(r"\s", f"[{space}]"))


def _chunks(texts: Iterable[str]) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    yield chunk


@functools.lru_cache(maxsize=2)
def load_ranks(content: bytes) -> ByteBPE:
    """The encoder for a rank file's content: a base64 token and its rank a line."""
    return ByteBPE({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())})


def rank_file(tokenizer_dir: str | None = None) -> bytes:
    """Content of the rank file in `tokenizer_dir`, by default TOKENIZER_DIR.

    The driver reads it; a vocabulary is at most a few megabytes.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode the `text` of each row and decode it again.

    Returns `doc_id`, `n_tokens`, `token_ids` (little-endian unsigned 32-bit
    integers) and `decoded` (the bytes of the decoded ids).  A null text counts
    as empty and has no ids.  Rows are independent: repeated rows give repeated
    results, an empty table an empty one, and other columns are ignored.
    Letters and digits newer than Unicode 16 follow the `regex` library.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file(tokenizer_dir))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(ranks.value)
        for batch in portions(batches):
            ids = list(bpe.encode(text or "" for text in batch["text"].to_pylist()))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "token_ids": pa.array(ids, pa.binary()),
                    "decoded": pa.array([bpe.decode(x) for x in ids], pa.binary()),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, token_ids binary, decoded binary")


import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lanewise.llm import token_files
from tests.llm.samples import documents, frame, sentence

# Made up to hold white space of all kinds next to words, marks and names of special tokens.
ODD_TEXTS = ["", " ", "  two  spaces ", "line\n next\n\n  one\t tab", "no break   it's  5 o'clock!", "a\x1c b\x85 c", "<|endoftext|> end <|endoftext|>", "ÀÉ ÿŽ ×÷ ß", "漢字 かな 🙂 🙂", "x" * 5000, " lead", "trail "]


@pytest.fixture(scope="module")
def tokenizer():
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    own.encode_special_tokens = True
    return own


def test_words_encode_as_whole_texts(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 50)
    encoder = token_files.WordEncoder(tokenizer.to_str())
    rng = random.Random(2)
    texts = ODD_TEXTS + [" ".join(rng.choices(ODD_TEXTS, k=3)) for _ in range(50)] + [sentence(rng, 30, rng.choice(["en", "fr"])) for _ in range(50)]
    for some in (texts[:40], texts[40:], texts):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(some)] == [tokenizer.encode(text, add_special_tokens=False).ids for text in some]


def test_words_of_several_pieces_are_encoded_together(tokenizer, monkeypatch):
    encoder = token_files.WordEncoder(tokenizer.to_str())
    texts, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda some: texts.extend(some) or encode(some))
    # Made-up words with marks, digits, white space and letters of other scripts inside.
    words = [f"{start}{i}" for i in range(60) for start in ("a,", "\n", "5", "é.\nB", "漢", "Ġ", "<|endoftext|>", "\xa0x")]
    found = dict(encoder._encode_words(words))
    assert {word: np.frombuffer(ids, "<u4").tolist() for word, ids in found.items()} == {word: tokenizer.encode(" " + word, add_special_tokens=False).ids for word in words}
    assert len(texts) == 5


@pytest.mark.parametrize("kind", ["words", "one", "random", "runs", "single", "none"])
def test_grammar_gives_every_range_back(kind):
    rng = np.random.default_rng(1)
    words = [rng.integers(0, 90, 7) for _ in range(40)]
    ids = {
        "words": np.concatenate([words[i] for i in rng.integers(0, 40, 900)]),
        "one": np.full(5000, 3),
        "random": rng.integers(0, 90, 3000),
        "runs": np.repeat(rng.integers(0, 3, 500), rng.integers(1, 30, 500)),
        "single": np.array([5]),
        "none": np.array([], int),
    }[kind]
    packed = token_files.Grammar.compress(ids.astype(np.uint32), 90)
    assert packed.lengths.sum() >= 2 * len(packed.rules)
    if kind in ("words", "one", "runs"):
        assert len(packed.symbols) < len(ids) / 3
    for start, stop in [(0, len(ids)), *rng.integers(0, len(ids) + 1, (200, 2))]:
        assert packed.ids(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("per_block", [token_files.TOKENS_PER_BLOCK, 100])
def test_files_hold_all_documents_in_order(spark, tokenizer, scratch, monkeypatch, per_block):
    monkeypatch.setattr(token_files, "TOKENS_PER_BLOCK", per_block)
    rows = [*documents(8, 150), (9001, "again", None, None), (9001, "again", None, None), (None, "no id", None, None)]
    random.Random(1).shuffle(rows)
    path = f"{scratch}/tokens-{per_block}"
    token_files.encode_blocks(frame(spark, rows).withColumn("shard", F.lit("own"))).write.parquet(path)
    found = token_files.read_documents(spark.read.parquet(path)).select("doc_id", "start", "n_tokens", F.crc32("token_ids")).collect()
    expected, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected


def test_no_documents(spark):
    assert token_files.read_documents(token_files.encode_blocks(frame(spark, []))).count() == 0

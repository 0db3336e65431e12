import random

import numpy as np
import pytest
import tiktoken

from lanewise.llm import byte_bpe
from tests.llm.samples import documents, frame


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.load_ranks(byte_bpe.rank_file())


@pytest.fixture(scope="module")
def library(bpe):
    return tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in bpe.tokens.items()}, special_tokens={})


def odd_texts():
    rng = random.Random(5)
    return [
        "", " ", "\n\n \t x", "it's we'll I'd", "<|endoftext|>", "\x00\x1c\x85\xa0 a", "naïve 123abc ½ ²", "日本語のテキスト", "🙂🙃 👩‍👩‍👧 " * 50,
        "a" * 5000, "ab" * 4000, "".join(rng.choice("thein aox") for _ in range(20000)), "".join(rng.choice("theinaox") for _ in range(9000)),
        "".join(chr(rng.randrange(1, 0xD7FF)) for _ in range(3000)),
    ]


def test_ids_equal_the_tokenizer_library(bpe, library):
    texts = odd_texts()[:-1] + [text or "" for _, text, _, _ in documents()]
    for text, ids in zip(texts, bpe.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)


def test_decoding_returns_the_text(bpe):
    texts = odd_texts()
    assert [bpe.decode(ids).decode() for ids in bpe.encode(texts)] == texts


def test_both_matchers_split_alike(bpe):
    for text in odd_texts():
        assert bpe.split_any(text) == bpe.split(text)


def test_encode_documents(spark, bpe):
    rows = documents() + documents()[:3]
    found = byte_bpe.encode_documents(frame(spark, rows)).collect()
    assert sorted((r.doc_id, bytes(r.decoded).decode()) for r in found) == sorted((d, text or "") for d, text, _, _ in rows)
    assert all(r.n_tokens * 4 == len(r.token_ids) for r in found)
    assert byte_bpe.encode_documents(frame(spark, [])).count() == 0

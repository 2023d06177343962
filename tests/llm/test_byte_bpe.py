"""Token ids against the tiktoken library, and the round trip back to text."""

import base64
import os
import random
import struct

import pytest
import tiktoken

from rentscope.llm.byte_bpe import decode, encode, load_vocabulary

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    rnd = random.Random(6)
    parts = ["'", "s", "t", "re", "ll", "'ve", " ", "  ", "\n", "\t", "\u3000", "\xa0", "é", "日本", "1", "٣", "!", "#", "The", "\r\n", "\x1c", "\x85", "😀", "<|endoftext|>", "aaaa"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(30))) for _ in range(2000)] + ["a" * 3000, " " * 300, "#" * 500 + "é" * 300]
    vocabulary = load_vocabulary()
    found = decode(encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary), vocabulary).collect()
    for row in found:
        ids = list(struct.unpack(f"<{row.n_tokens}I", row.ids))
        assert ids == library.encode_ordinary(texts[row.doc_id])
        assert row.decoded.decode() == texts[row.doc_id]


def test_odd_rows(odd_docs, no_docs):
    vocabulary = load_vocabulary()
    found = decode(encode(odd_docs, vocabulary), vocabulary).collect()
    assert sorted(r.decoded.decode() for r in found) == sorted(r.text or "" for r in odd_docs.collect())
    assert encode(no_docs, vocabulary).count() == 0

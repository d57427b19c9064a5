"""Words of many thousand letters get the same tokens as from the tiktoken library, in seconds."""

import os
import random
import time

import tiktoken

from chainframe.llm import bpe


def test_long_words_equal_tiktoken():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("plain", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(7)
    words = ["".join(draw.choices(letters, k=n)) for letters in ("acgt", "abcdefghijklmnopqrstuvwxyz", "aé漢") for n in (150, 900, 2500, 5000)]
    words += ["a" * 5001, "ab" * 2000 + "c"]
    got = {w: list(memoryview(ids).cast("i")) for w, ids in bpe.WordEncoder(ranks)(words)}
    assert got == {w: library.encode_ordinary(w) for w in words}


def test_a_hundred_thousand_letters_take_seconds():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encode = bpe.WordEncoder(ranks)
    word = "".join(random.Random(1).choices("acgt", k=100_000))
    began = time.process_time()
    (_, ids), = encode([word])
    assert b"".join(bytes_of[i] for bytes_of in [{r: t for t, r in ranks.items()}] for i in memoryview(ids).cast("i")) == word.encode()
    assert time.process_time() - began < 20

"""Encoding against the tokenizer library on whole texts, and decoding back."""

from __future__ import annotations

import numpy as np
import tiktoken

from starload.llm import bpe

from .conftest import passage

#: A made-up vocabulary: all bytes and a few merges.
MERGES = [b"er", b" t", b"th", b"in", b" a", b"iv", b"  ", b" the", b"the", b"river", b"\xc3\xbc", b"11", b"111"]
RANKS = {bytes([i]): i for i in range(256)} | {token: 256 + i for i, token in enumerate(MERGES)}


def test_encodes_like_the_tokenizer_library_across_chunk_borders(corpus):
    texts = [None, "", " ", "a" * 900, passage(1, 300), "the river's  in\n\n  über 111111 " * 40, "x " + " " * 700 + "y",
             "…!?" * 300, "one " * 90 + "b" * 400 + " the" * 90]
    rows = bpe.encode_documents(corpus(texts), RANKS, decode=True, chunk_chars=200, overlap=40).collect()
    whole = tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=RANKS, special_tokens={})
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = whole.encode_ordinary(text)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.n_tokens == len(ids)
        assert bytes(row.decoded) == text.encode()

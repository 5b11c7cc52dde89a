"""Token ids against the public libraries, and exact round trips."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from riskforge.llm import bpe, packed
from riskforge.llm.jobs import SPLIT_PATTERN
from riskforge.llm.wordids import WordEncoder


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_equal_the_library(odd_docs, ranks):
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = Counter((r["doc_id"], tuple(library.encode_ordinary(r["text"] or ""))) for r in odd_docs.collect())
    got = bpe.encode_documents(odd_docs, ranks, SPLIT_PATTERN).join(
        odd_docs.select("doc_id", "text").distinct(), "doc_id").collect()
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in got) == \
        Counter({k: n for k, n in want.items() if k[0] is not None})
    assert all(bytes(r["decoded"]) == (r["text"] or "").encode() for r in got)


def test_appends_and_edits_are_exact(ranks):
    own, rng = bpe.PrefixEncoder(ranks), random.Random(2)
    piece = bytes(rng.choice(b"abcde the") for _ in range(60))
    last = own.extend(piece[:40], [])
    assert own.tokens(own.extend(piece, list(last))) == own.encode(piece)
    edited = piece[:30] + b"X" + piece[31:]
    assert own.tokens(own.extend(edited, last[:30])) == own.encode(edited)
    assert [own.bytes_of[i] for i in own.encode(edited)] == own.merged(edited)


def test_only_needed_prefixes_are_looked_at(ranks):
    own, rng = bpe.PrefixEncoder(ranks), random.Random(5)
    seen = size = 0
    for _ in range(300):  # made-up words
        piece = bytes(rng.choice(b"abcde then\xc3\xa9") for _ in range(rng.randint(2, 40)))
        last = {}
        own._last(piece, len(piece), last)
        seen, size = seen + len(last), size + len(piece)
        assert own.tokens(own.extend(piece, [])) == [ranks[t] for t in own.merged(piece)]
        assert own.encode(piece) == ([ranks[piece]] if piece in ranks else own.tokens(own.extend(piece, [])))
    assert seen < 0.8 * size


@pytest.mark.parametrize("ids", [[0], [5] * 4096, [2**32 - 1, 0, 7], list(range(300)) + [10**9]])
def test_block_round_trip(ids):
    ids = np.array(ids, dtype=np.uint32)
    assert (packed.unpack_block(b"xx" + packed.pack_block(ids), 2) == ids).all()


def test_files_hold_what_the_library_encodes(spark, odd_docs, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        own = file.read()
    files = packed.write_ids(odd_docs, lambda: WordEncoder(own, end_id=1), scratch)
    got = packed.read_ids(spark, scratch, files).orderBy("start").collect()
    library, start = Tokenizer.from_file(path), 0
    rows = sorted(odd_docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or ""))
    want = []
    for r in rows:
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        want.append((r["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [(r["doc_id"], r["start"], r["n_tokens"], r["ids_crc32"]) for r in got] == want


def test_no_rows_make_no_files(spark, no_docs, ranks, scratch):
    files = packed.write_ids(no_docs, lambda: str.encode, scratch)
    assert packed.read_ids(spark, scratch, files).count() == 0
    assert bpe.encode_documents(no_docs, ranks, SPLIT_PATTERN).count() == 0

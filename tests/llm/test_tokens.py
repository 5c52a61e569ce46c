"""Encoding, token files and token totals against the public libraries."""

import base64
import os
import random

import numpy as np
import tiktoken

from reviewguard.llm.bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts, tokenizer_json
from reviewguard.llm.token_counts import TokenTotals
from reviewguard.llm.token_files import pack, read_token_files, unpack, write_token_files


def reference(folder):
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_the_rank_library(tokenizers):
    random.seed(2)
    texts = ["".join(random.choices(" \n\tab'sé\xa0\x1c1.½日", k=random.randint(0, 30))) for _ in range(3000)]
    scripts = " \n'sAé²½\u0250\u2019\u2003日ж한\u0378𐐀😀\U0001fbf3\u3000"
    texts += ["".join(random.choices(scripts[:n], k=random.randint(0, 20))) for n in (10, 12, 17, 23) for _ in range(1000)]
    texts += ["a\x1c b\u2028\u2003 " * 20_000, "", "<|endoftext|> it's", "word " * 40_000, "y" * 100 + " " + "z" * 100]
    want = reference(tokenizers)
    for name in ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken"):
        codec = ByteBpe(tokenizer_json(os.path.join(tokenizers, name)))
        for text, ids in zip(texts, codec.encode(texts)):
            assert ids.tolist() == want.encode_ordinary(text)
            assert codec.decode(ids) == text.encode()


def test_starts_point_to_characters(odd, none, tokenizers):
    definition = tokenizer_json(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    rows = decode_ids(encode_texts(odd, definition), definition).collect()
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    codec = ByteBpe(definition)
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        assert bytes(row.decoded) == text.encode()
        for number, start in list(zip(row.ids, row.starts))[:50]:
            token = codec.token_bytes[number].decode(errors="ignore")
            assert text.startswith(token, start)
    assert encode_texts(none, definition).count() == 0


def test_packed_values_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    one, other = pack(values), pack(values[:2])
    control, data = (np.frombuffer(a + b, np.uint8) for a, b in zip(one, other))
    assert unpack(control, data, np.array([9, 2])).tolist() == values.tolist() + [0, 255]


def test_token_files_hold_all_documents_in_order(shared, odd, none, tokenizers):
    definition = tokenizer_json(os.path.join(tokenizers, "byte_bpe_50k.json"))
    want = reference(tokenizers)
    folder = write_token_files(odd, definition, 2, shard_tokens=10_000, block_tokens=5)
    rows = sorted(read_token_files(shared, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(odd.count() - 1)]
    texts, before = {r.doc_id: r.text or "" for r in odd.collect()}, 0
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == want.encode_ordinary(texts[row.doc_id]) + [2]
        assert row.start == before
        before += row.n_tokens


def test_totals_count_a_repeated_batch_once(shared, tmp_path):
    totals = TokenTotals(shared, str(tmp_path))
    change = lambda *rows: shared.createDataFrame(rows, "source string, lang string, tokenizer string, before long, after long")
    totals.commit(1, change(("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, None, "v1", None, 0)))
    for _ in range(2):
        totals.commit(2, change(("a", "en", "v1", 10, 12), ("a", "en", "v1", 5, None)))
    assert {tuple(r) for r in totals.totals().collect()} == {("a", "en", "v1", 1, 12), (None, None, "v1", 1, 0)}

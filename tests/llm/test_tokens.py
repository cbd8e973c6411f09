"""Byte-pair encoding, decoding and packing against the tokenizers library."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadflow.llm import bpe, packing


def _library(name):
    spec = bpe.read_tokenizer(name)
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return spec, lambda t: tokenizer.encode(t, add_special_tokens=False).ids, tokenizer


def test_words_of_any_length_encode_alike_in_small_windows():
    spec, encode, _ = _library(bpe.WORD_TOKENIZER)
    own, r = bpe.Bpe(spec), random.Random(1)
    for n in range(300):
        word = "".join(r.choice("aethnior") for _ in range(r.randint(1, 700)))
        assert own.encode_word(word.encode()) == encode(word)
        assert own.encode_word(word.encode(), own.lookahead + 9) == encode(word)


def test_encode_and_decode_equal_the_library(docs, by_id):
    spec, encode, tokenizer = _library(bpe.WORD_TOKENIZER)
    ids = bpe.encode(F.col("text"), spec)
    for r in docs.select("doc_id", ids.alias("ids"), bpe.decode(ids, spec).alias("back")).collect():
        wanted = encode(by_id[r["doc_id"]] or "")
        assert r["ids"] == wanted
        assert r["back"] == tokenizer.decode(wanted, skip_special_tokens=False)


def test_streamed_text_comes_back_whole():
    own = bpe.Bpe(bpe.read_tokenizer(bpe.WORD_TOKENIZER))
    assert "".join(own.decode_text(own.encode("grüße 語 😀 ok"))) == "grüße 語 😀 ok "


def test_layout_holds_every_token_once(docs, by_id, empty):
    _, encode, _ = _library(packing.BYTE_TOKENIZER)
    rows = packing.pack_documents(docs.unionByName(docs.limit(0))).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert set(pieces) == set(by_id)
    for doc, own in pieces.items():
        ids = encode(by_id[doc] or "") + [packing.END_ID]
        own.sort(key=lambda r: r["piece"])
        assert [r["start"] for r in own] == np.cumsum([0] + [r["length"] for r in own]).tolist()[:-1]
        assert sum(r["length"] for r in own) == len(ids)
        assert all(r["length"] == packing.CAPACITY for r in own[1:])
        for r in own:
            part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4")
            assert r["ids_crc32"] == zlib.crc32(part.tobytes())
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert packing.pack_documents(empty).count() == 0


@pytest.mark.parametrize("longest", [30, 99])
def test_packs_are_complete_and_close_to_the_least(longest):
    r = random.Random(longest)
    for _ in range(30):
        # Pieces cut from sixty full sequences, so that sixty are enough.
        lengths = []
        for _ in range(60):
            left = 100
            while left:
                lengths.append(min(left, r.randint(1, longest)))
                left -= lengths[-1]
        r.shuffle(lengths)
        bins = packing.pack(lengths, 100)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= 100 for b in bins)
        assert len(bins) <= 62


def test_words_are_forgotten_when_a_task_ends(spark):
    spec = bpe.read_tokenizer(packing.BYTE_TOKENIZER)
    packing.cut_pieces(spark.createDataFrame([(1, "some words to remember")], "doc_id long, text string"), spec).collect()

    def remembered(batches):
        for batch in batches:
            yield batch.assign(id=len(packing._fast_ids(spec)))

    assert {r["id"] for r in spark.range(20).mapInPandas(remembered, "id long").collect()} == {0}

"""Byte-pair encoding and decoding of whole texts, streamed with a bounded lookahead.

A word is encoded from left to right in windows.  Whether a token at the start of a window
is final depends only on the next few bytes; how many suffice follows from the merge list
(:meth:`Bpe.sufficient_lookahead`).  Tokens that lie that far from the window's end are
emitted and the next window starts behind them, so a word of any length needs constant
memory.  Decoding turns ids back into text piece by piece and holds back the bytes of an
unfinished character.

Null texts count as empty; empty texts have no ids.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

WORD_TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 500_000  # words whose ids a Python worker remembers; then it starts anew
NO_IDS = np.empty(0, np.int32)
NO_SPACE, SEPARATORS = regex.compile(r"\S+"), regex.compile("[\x1c-\x1f]")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, read where the job is planned and sent to its tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or the next one from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class KnownWords(dict):
    """Ids of each run of characters without white space, as 32-bit numbers; new ones are encoded
    when first asked for."""

    def __init__(self, bpe: Bpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, run: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        words = self.bpe.words.findall(run)
        self[run] = ids = np.array([i for w in words for i in self.bpe.encode_word(w.encode())], np.int32).tobytes()
        return ids


class Bpe:
    """Encoder and decoder for one tokenizer file with word-end tokens."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.tokens = {i: t for t, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens.update({i: t for t, i in self.special.items()})
        self.letters = byte_letters()
        self.letter_bytes = {c: b for b, c in enumerate(self.letters)}
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.joined = [self.ids[a + b] for a, b in model["merges"]]
        self.inner = [self.ids[c] for c in self.letters]
        self.last = [self.ids[c + self.end] for c in self.letters]
        self.lookahead = self.sufficient_lookahead()
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.words = regex.compile(splits[0])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known = KnownWords(self)

    def sufficient_lookahead(self) -> int:
        """How many bytes behind a token decide whether it is final.

        A token may be taken by the token to its right, if that one comes to exist, which
        in turn hangs on what stands to its right.  Such chains run through merges of
        falling rank only, so one pass in rank order finds the longest.
        """
        size = {i: len(t.removesuffix(self.end) if self.end else t) for i, t in self.tokens.items()}
        formed, kept = dict.fromkeys(size, 0), dict.fromkeys(size, 0)
        for (a, b), joined in zip(self.ranks, self.joined):
            behind = max(formed[b], kept[b])
            formed[joined] = max(formed[joined], behind)
            kept[a] = max(kept[a], size[b] + behind)
        return max(map(max, formed.values(), kept.values()))

    def _merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to the ids in place: lowest rank first, leftmost among equals."""
        rank_of, joined, never = self.ranks.get, self.joined, len(self.joined)
        ranks = [rank_of(pair, never) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            ids[i] = joined[best]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), never)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), never)
        return ids

    def encode_word(self, word: bytes, window: int | None = None) -> list[int]:
        """Ids of one word, in windows of constant size."""
        window = max(window or 4 * self.lookahead, self.lookahead + 1)
        out: list[int] = []
        start = 0
        while len(word) - start > window:
            size, found = 0, self._merge([self.inner[b] for b in word[start:start + window]])
            stable = []
            for i in found:
                size += len(self.tokens[i])
                if size > window - self.lookahead and stable:
                    break
                stable.append(i)
            out += stable
            start += sum(len(self.tokens[i]) for i in stable)
        rest = word[start:]
        return out + self._merge([self.inner[b] for b in rest[:-1]] + [self.last[rest[-1]]])

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, control tokens in it included."""
        out: list[bytes] = []
        for k, part in enumerate(self.specials.split(text) if "<|" in text else [text]):
            if k % 2:
                out.append(np.int32(self.special[part]).tobytes())
                continue
            if not part.isascii():
                # Capital sigma has one lower-case form here, wherever it stands.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            # Python also splits at four control characters that are no white space here.
            runs = NO_SPACE.findall(part) if SEPARATORS.search(part) else part.split()
            out.extend(map(self.known.__getitem__, runs))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The tokens as the vocabulary writes them, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def decode_text(self, ids):
        """Yield readable text for a stream of ids: word ends become spaces, and the bytes of
        a character that the next token completes are held back until then."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            token = self.tokens[i]
            ends = bool(self.end) and token.endswith(self.end) and token not in self.special
            raw = token.encode() if token in self.special else bytes(
                self.letter_bytes[c] for c in (token.removesuffix(self.end) if ends else token))
            yield state.decode(raw + b" " if ends else raw)
        yield state.decode(b"", True)


@lru_cache(maxsize=2)
def _bpe(tokenizer_json: str) -> Bpe:
    return Bpe(tokenizer_json)


def encode(text: Column, tokenizer_json: str) -> Column:
    """Token ids (array of int) of a text column."""
    @F.arrow_udf(ArrayType(IntegerType(), False))
    def ids(texts: pa.Array) -> pa.Array:
        bpe = _bpe(tokenizer_json)
        found = [bpe.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([NO_IDS, *found])))

    return ids(text)


def decode(ids: Column, tokenizer_json: str) -> Column:
    """The text of a column of token ids, as the vocabulary writes it."""
    @F.arrow_udf(StringType())
    def text(lists: pa.Array) -> pa.Array:
        tokens = _bpe(tokenizer_json).tokens
        names = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        ends = pa.array(np.cumsum([0, *sizes]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(ends, names.take(lists.flatten())), " ")

    return text(ids)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; return its token count and digests of both results."""
    spec = read_tokenizer(WORD_TOKENIZER, tokenizer_dir)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    coded = docs.select("doc_id", encode(F.col("text"), spec).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), spec).cast("binary"), 256).alias("decoded_sha256"))

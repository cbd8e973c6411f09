"""Language identification from averaged subword embeddings.

A text is the mean of the embeddings of its hashed byte n-grams; a linear softmax turns that
mean into languages.  Both are trained together by stochastic gradient descent on snippets
of a bounded sample of labelled texts.  A part of the sample that training doesn't see fits
the temperature of the probabilities and the score below which a text is rejected.

Null texts and texts without a letter are ``und`` with score 0 and are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.grams import blocks, window_hashes

UNDETERMINED = "und"
GRAMS = (2, 3, 4)
SLOT_BITS = 16
WIDTH = 16
PER_LANGUAGE = 3000  # labelled texts of each language to learn from, at most about this many
KEPT_SHARE = 0.999  # of correctly recognised texts, the rejection threshold keeps this share

# Letters in lower case, bytes of other alphabets as they are, everything else a space.
_PLAIN = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
                   for b in range(256)], np.uint8)


def _slots(data: np.ndarray) -> np.ndarray:
    """Embedding slots of all n-grams that start at each byte, one row per n-gram size."""
    padded = np.concatenate([_PLAIN[data], np.full(max(GRAMS), 32, np.uint8)])
    return np.stack([(window_hashes(padded, n)[:len(data)] >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
                     for n in GRAMS])


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # slot x language: what each n-gram adds to each language's mean
    bias: np.ndarray
    threshold: float = 0.0
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        out = np.tile(self.bias, (len(texts), 1))
        for row, data, at in blocks(texts):
            filled = np.flatnonzero(np.diff(at))
            if len(filled):
                each = sum(self.scores[s] for s in _slots(data)) / len(GRAMS)
                sums = np.add.reduceat(each, at[filled], axis=0, dtype=np.float64)
                out[row + filled] += sums / np.diff(at)[filled, None]
        return out

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _softmax(self.logits(texts) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], steps: int = 1500, batch: int = 64, rate: float = 20.0,
          seed: int = 1) -> LanguageModel:
    """Fit a model; a fifth of the texts is kept for calibration."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    order = rng.permutation(len(texts))
    held, learnt = order[:len(texts) // 5], order[len(texts) // 5:]
    raw = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    of_language = [[i for i in learnt if target[i] == k and len(raw[i])] for k in range(len(languages))]
    usable = [k for k, members in enumerate(of_language) if members]
    embeddings = rng.normal(0, 0.1, (1 << SLOT_BITS, WIDTH)).astype(np.float32)
    weights = rng.normal(0, 0.1, (WIDTH, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages))
    for step in range(steps if usable else 0):
        # As many snippets of each language, of one length a step, from a word to a paragraph.
        length = int(2 ** rng.uniform(3, 8))
        picked = [of_language[usable[k]][rng.integers(len(of_language[usable[k]]))]
                  for k in rng.integers(len(usable), size=batch)]
        snippets = []
        for i in picked:
            start = rng.integers(max(1, len(raw[i]) - length + 1))
            snippets.append(np.resize(raw[i][start:start + length], length))
        slots = np.stack([_slots(s).ravel() for s in snippets])
        mean = embeddings[slots].mean(axis=1)
        error = _softmax(mean @ weights + bias)
        error[np.arange(batch), target[picked]] -= 1
        pace = rate * (1 - step / steps) / batch
        back = (error @ weights.T * (pace / slots.shape[1])).astype(np.float32)
        weights -= (pace / 10 * mean.T @ error).astype(np.float32)
        bias -= pace / 100 * error.sum(axis=0)
        flat = slots.ravel()
        for d in range(WIDTH):
            np.subtract.at(embeddings[:, d], flat, np.repeat(back[:, d], slots.shape[1]))
    model = LanguageModel(languages, (embeddings @ weights).astype(np.float32), bias)
    if len(held):
        whole = [texts[i] for i in held]
        shown = whole + [t[:int(2 ** rng.uniform(2, 6))] for t in whole]  # short texts must be calibrated too
        logits = model.logits(pa.array(shown, pa.string()))
        right = np.tile(target[held], 2)

        def loss(t: float) -> float:
            return -np.log(_softmax(logits / t)[np.arange(len(shown)), right] + 1e-12).mean()

        model.temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
        found = _softmax(logits / model.temperature)
        known = found.max(axis=1)[:len(whole)][(found.argmax(axis=1) == right)[:len(whole)]]
        if len(known):
            model.threshold = float(min(np.quantile(known, 1 - KEPT_SHARE), 0.5))
    return model


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Train on a sample of ``labelled`` rows, chosen by a hash of their key: about
    ``per_language`` rows of each language, or all if there are fewer."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not counts:
        return LanguageModel([UNDETERMINED], np.zeros((1 << SLOT_BITS, 1), np.float32), np.zeros(1), 1.0)
    share = F.create_map(*chain.from_iterable(
        (F.lit(k), F.lit(int(1_000_000 * per_language / n))) for k, n in counts.items()))
    sample = (rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < share[F.col(lang)])
              .select(text, lang).toArrow().sort_by([(text, "ascending"), (lang, "ascending")]))
    return train(sample[0].to_pylist(), sample[1].to_pylist())


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` (probability) and ``rejected`` for a text column."""
    @F.arrow_udf("lang string, score double")
    def best(texts: pa.Array) -> pa.Array:
        p = model.probabilities(texts)
        names = pa.array(model.languages).take(pa.array(p.argmax(axis=1)))
        return pa.StructArray.from_arrays([names, pa.array(p.max(axis=1))], ["lang", "score"])

    found = best(text)
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.struct(
        F.when(lettered, found["lang"]).otherwise(UNDETERMINED).alias("lang"),
        F.when(lettered, found["score"]).otherwise(0.0).alias("score"),
        (~lettered | (found["score"] < model.threshold)).alias("rejected"))


def drop_unrecognised(docs: DataFrame) -> DataFrame:
    """Keep the documents whose language is recognised; learns from those that have a label."""
    model = learn(docs)
    return docs.where(~predict(F.col("text"), model)["rejected"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of the labelled ones.

    The other third, by checksum of the id, is held out to measure accuracy."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"))

"""Identifying the language of texts from runs of one to four characters.

Texts are lower-cased and everything but letters becomes single spaces. The
shares of the character runs in a text, weighted by how few documents hold
them, are the features of a multinomial logistic regression. It is trained with
the follow-the-regularised-leader method, whose elastic-net penalty leaves most
weights at zero, and its probabilities are calibrated with a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import settle
from tidemark.llm.words import mix

LONGEST_RUN = 4
# Character runs are told apart by this many bits of their hash.
HASH_BITS = 18
BUCKETS = 1 << HASH_BITS
# Characters handled at a time.
PIECE = 1 << 20
SPACE = ord(" ")
UNKNOWN = "und"
# Labelled texts that the classifier is fitted on, in equal parts from all languages; one in five sets the temperature.
SAMPLE_TEXTS = 4000
CALIBRATION_SHARE = 5
EPOCHS = 3
LEARNING_RATE, SMOOTHING, L1, L2 = 200.0, 1e-2, 1e-5, 1e-6


@cache
def _letters() -> np.ndarray:
    """Per code point, its lower-case letter, or a space if it is no letter."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else SPACE for c in map(chr, range(0x110000))], np.uint64)


def runs(text: bytes | None) -> Iterator[np.ndarray]:
    """Buckets of all character runs of a UTF-8 text, piece by piece; nothing for a text without letters."""
    codes = _letters()[np.frombuffer((text or b"").decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)]
    is_letter = codes != SPACE
    if not is_letter.any():
        return
    codes = np.concatenate([[SPACE], codes, [SPACE]]).astype(np.uint64)
    is_letter = codes != SPACE
    keep = is_letter.copy()
    keep[0] = True
    keep[1:] |= is_letter[:-1]
    codes = codes[keep]
    for at in range(0, len(codes), PIECE):
        part = codes[at:at + PIECE + LONGEST_RUN - 1]
        found, hashes = [], np.zeros(len(part) + 1, np.uint64)
        for length in range(1, LONGEST_RUN + 1):
            hashes = hashes[:-1] * np.uint64(0x110001) + part[length - 1:]
            found.append(hashes[:PIECE] + np.uint64(length << 60))
        yield (mix(np.concatenate(found)) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    for batch in batches:
        yield batch, batch["text"].cast(pa.binary()).to_pylist()


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a task each bucket occurs; bucket -1 counts the texts."""
    counts, last_text, texts = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64), 0
    for _, column in _texts(batches):
        for text in column:
            texts += 1
            for buckets in runs(text):
                new = buckets[last_text.take(buckets) != texts]
                last_text[new] = texts
                # Repeated buckets get the same new count, so each text counts once.
                counts[new] = counts.take(new) + 1
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1)), pa.array(np.append(counts[held], texts))],
                                     ["bucket", "texts"])


def _features(rarity):
    """Buckets and weighted shares of each text, for the training sample."""
    def run(batches):
        for batch, texts in _texts(batches):
            buckets, values = [], []
            for text in texts:
                held, counts = np.unique(np.concatenate(list(runs(text))), return_counts=True)
                buckets.append(held.astype(np.int32))
                values.append((counts / counts.sum() * rarity.value[held]).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], batch["place"], pa.array(buckets, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))],
                ["lang", "place", "buckets", "values"])
    return run


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


class Leader:
    """Multinomial logistic regression by follow-the-regularised-leader, one text at a time."""

    def __init__(self, features: int, classes: int):
        self.pull, self.squares = np.zeros((2, features, classes))

    def weights(self, at: np.ndarray | None = None) -> np.ndarray:
        pull, squares = (x if at is None else x.take(at, axis=0) for x in (self.pull, self.squares))
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(squares)) / LEARNING_RATE + L2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        error = _softmax(values @ weights)
        error[label] -= 1
        slope = values[:, None] * error
        squares = self.squares.take(at, axis=0)
        grown = squares + slope * slope
        self.pull[at] += slope - (np.sqrt(grown) - np.sqrt(squares)) / LEARNING_RATE * weights
        self.squares[at] = grown


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.02, 50, 200)
    losses = [-np.log(np.maximum(_softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


def fit(sample: pa.Table) -> pa.Table:
    """Weights per language and bucket, already divided by the temperature."""
    sample = sample.sort_by("place")
    names, labels = np.unique(np.array(sample["lang"].to_pylist(), object).astype(str), return_inverse=True)
    buckets, values = (sample[c].combine_chunks() for c in ("buckets", "values"))
    ends = buckets.offsets.to_numpy()[1:-1] - buckets.offsets[0].as_py()
    known, places = np.unique(buckets.flatten().to_numpy(), return_inverse=True)
    at, values = np.split(places, ends), np.split(values.flatten().to_numpy(), ends)
    held_back = np.arange(len(labels)) % CALIBRATION_SHARE == CALIBRATION_SHARE - 1
    model = Leader(len(known), len(names))
    for _ in range(EPOCHS):
        for i in np.flatnonzero(~held_back):
            model.learn(at[i], values[i], labels[i])
    weights = model.weights()
    scores = np.array([values[i] @ weights[at[i]] for i in np.flatnonzero(held_back)])
    weights /= temperature(scores, labels[held_back])
    used = weights != 0
    used[0] = True  # names every language, also one without weights
    feature, lang = np.nonzero(used)
    return pa.table({"lang": pa.array(names[lang].tolist(), pa.string()), "bucket": known[feature].astype(np.int64),
                     "weight": weights[feature, lang]})


def _predict(names, weights):
    """Language and probability per text: the mean weight of its character runs, by language."""
    def run(batches):
        for batch, texts in _texts(batches):
            found, sure = [], []
            for text in texts:
                total, count = np.zeros(len(names)), 0
                for buckets in runs(text):
                    total += np.ones(len(buckets), np.float32) @ weights.value.take(buckets, axis=0)
                    count += len(buckets)
                if count and len(names):
                    odds = _softmax(total / count)
                    best = int(np.argmax(odds))
                    found.append(names[best])
                    sure.append(float(odds[best]))
                else:
                    found.append(UNKNOWN)
                    sure.append(0.0)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.string()), pa.array(sure, pa.float64())],
                                             ["id", "lang_pred", "score"])
    return run


def training_sample(texts: DataFrame, size: int = SAMPLE_TEXTS) -> DataFrame:
    """At most ``size`` of the labelled ``texts`` (lang, text), equally many of each language, with a random ``place``."""
    counts = texts.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.lit(size) / F.greatest(F.lit(1), F.count("*").over(Window.partitionBy(F.lit(0))))
    quotas = settle(counts.withColumn("quota", F.greatest(F.lit(1), F.floor(share))), "quotas")
    # Twice the quota is drawn first, so that few texts are moved; the least random numbers of them fill the quota.
    drawn = texts.withColumn("place", F.rand(11)).join(quotas, "lang").filter("place * n < 2 * quota + 20")
    order = Window.partitionBy("lang").orderBy("place")
    return drawn.withColumn("k", F.row_number().over(order)).filter("k <= quota").select("lang", "text", "place")


def identify(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
             lang_col: str = "lang") -> DataFrame:
    """The id of each document with its language ``lang_pred`` and the probability ``score`` of that.

    Rows that fulfil ``learn_from`` and have a language teach the model; how
    common character runs are is counted over all of them, and the classifier
    is fitted on at most ``SAMPLE_TEXTS``. Predictions use the text alone. A
    text that is null or has no letter is ``und`` with score 0, as is every text
    when there is nothing to learn from. Each row is judged by itself, so ids
    may repeat or be null.
    """
    spark = docs.sparkSession
    has_letter = F.col(text_col).rlike(r"\p{L}")
    known = docs.filter(learn_from & F.col(lang_col).isNotNull() & has_letter).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    counted = (known.select("text").mapInArrow(_document_counts, "bucket long, texts long")
               .groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow())
    held = np.zeros(BUCKETS + 1)  # the last place holds the number of texts, under bucket -1
    held[counted["bucket"].to_numpy()] = counted["texts"].to_numpy()
    rarity = spark.sparkContext.broadcast((np.log((1 + held[-1]) / (1 + held[:-1])) + 1).astype(np.float32))
    features = settle(training_sample(known).mapInArrow(
        _features(rarity), "lang string, place double, buckets array<int>, values array<float>"), "features")
    model = features.groupBy(F.lit("all")).applyInArrow(fit, "lang string, bucket long, weight double").toArrow()
    names, lang = np.unique(np.array(model["lang"].to_pylist(), object).astype(str), return_inverse=True)
    weights = np.zeros((BUCKETS, len(names)), np.float32)
    weights[model["bucket"].to_numpy(), lang] = model["weight"].to_numpy()
    weights *= rarity.value[:, None]
    ids = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _predict(names.tolist(), spark.sparkContext.broadcast(weights)), f"id {ids}, lang_pred string, score double")
    return found.withColumnRenamed("id", id_col)

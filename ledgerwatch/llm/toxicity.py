"""Toxicity scores learnt from confirmed toxic documents and unlabelled text.

Few documents are confirmed as toxic and nobody has confirmed the others as
clean, so an ordinary classifier would learn that unreported abuse is fine.
This one minimises the non-negative positive-unlabelled risk: the loss of the
toxic class comes from confirmed examples, and the loss of the clean class from
unlabelled text less the share that the toxic class must have in it.  The risk
of the clean class is kept from falling below zero, where it would over-fit.

``fit`` trains several small NumPy classifiers as one Spark job.  All see the
same confirmed examples, each leaves out another part of the unlabelled text, and
their averaged weights form one linear model over the words of a document.
At most about ``max_positives`` confirmed and ``max_unlabelled`` other documents
are used for training; every document is scored.

Null and empty texts get the score of a text without any telling word.  With no
confirmed example the scores are the class prior.  Repeated documents score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerwatch.llm.words import LOWER_CODES, NOT_LETTERS, TextBlock, find_words, mix, row_of, span_hashes, text_blocks
from ledgerwatch.session import ship_package

FEATURE_BITS = 20
STEM_BYTES = 4
CLASSIFIERS = 4
MAX_POSITIVES = 2_000
MAX_UNLABELLED = 12_000
# A word is worth a weight when at least this share and number of toxic texts have it, when that
# share stands out by so many standard errors, and when a text with the word is toxic
# with at least this chance.
MIN_SHARE = 0.03
MIN_EXAMPLES = 3
MIN_POSTERIOR = 0.5
MIN_EVIDENCE = 5.0
MAX_FEATURES = 512
STEPS = 400
LEARNING_RATE = 0.1
DECAY = 1e-4


class ToxicityModel(NamedTuple):
    """Weights of the telling words by feature number, and the score's offset."""

    features: np.ndarray
    weights: np.ndarray
    offset: float


def word_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words (runs of letters in lower case) and of the stems of longer ones, and their rows.

    The stem is a word's first ``STEM_BYTES`` bytes, which its inflected and compound forms share.
    """
    words = find_words(block, NOT_LETTERS)
    row = row_of(words.bounds)
    longer = words.ends - words.starts > STEM_BYTES
    starts = words.starts[longer]
    hashes = np.concatenate([span_hashes(block.data, words.starts, words.ends, LOWER_CODES),
                             ~span_hashes(block.data, starts, starts + STEM_BYTES, LOWER_CODES)])
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate([row, row[longer]])


def _sample(df: DataFrame, key: str, at_most: int) -> DataFrame:
    """About ``at_most`` rows chosen by a hash of ``key``, the same ones on every run."""
    share = min(1.0, at_most / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("training")), F.lit(1 << 30)) < int(share * (1 << 30)))


def _risk_weights(features: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled risk of a linear model, with the bounded sigmoid loss."""
    weights, offset = np.zeros(features.shape[1], np.float32), float(np.log(prior / (1 - prior)))
    mean, spread = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    confirmed, other = features[toxic], features[~toxic]
    for step in range(1, STEPS + 1):
        p, u = (1 / (1 + np.exp(-(x @ weights + offset))) for x in (confirmed, other))
        steep_p, steep_u = prior * p * (1 - p) / len(p), u * (1 - u) / len(u)
        if u.mean() >= prior * p.mean():
            on_p, on_u = -2 * steep_p, steep_u
        else:
            on_p, on_u = steep_p, -steep_u
        slope = np.append(on_p @ confirmed + on_u @ other + DECAY * weights, on_p.sum() + on_u.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        change = LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        weights, offset = weights - change[:-1].astype(np.float32), offset - float(change[-1])
    return weights, offset


def _first_of_copies(rows: pd.DataFrame) -> np.ndarray:
    """Drop near copies, whose common words would look telling: rows that share two min-hashes with an earlier one of their kind."""
    keep = np.ones(len(rows), bool)
    for pair in range(3):
        least = pd.DataFrame({side: [int(mix(f.astype(np.uint64) + np.uint64((2 * pair + side + 1) << 32)).min()) if len(f) else 0
                                     for f in rows["features"]] for side in (0, 1)})
        keep &= ~least.assign(toxic=rows["toxic"].to_numpy()).duplicated().to_numpy()
    return keep


def train_classifier(rows: pd.DataFrame, prior: float) -> pd.DataFrame:
    """One classifier from rows of ``toxic`` and ``features``: a weight per telling word, the offset as feature -1."""
    rows = rows[_first_of_copies(rows)]
    toxic = rows["toxic"].to_numpy(bool)
    if not toxic.any() or toxic.all():
        return pd.DataFrame({"feature": [-1], "weight": [float(np.log(prior / (1 - prior)))]})
    owner = np.repeat(np.arange(len(rows)), rows["features"].map(len))
    number = np.concatenate(rows["features"].to_numpy())
    in_toxic = np.bincount(number[toxic[owner]], minlength=1 << FEATURE_BITS) / toxic.sum()
    in_others = np.bincount(number[~toxic[owner]], minlength=1 << FEATURE_BITS) / (~toxic).sum()
    evidence = (in_toxic - in_others) / np.sqrt((in_others * (1 - in_others) + 1 / len(rows)) / toxic.sum())
    common = (in_toxic >= np.maximum(MIN_SHARE, MIN_EXAMPLES / toxic.sum())) & (prior * in_toxic >= MIN_POSTERIOR * in_others)
    telling = np.argsort(-evidence, kind="stable")[:MAX_FEATURES]
    telling = np.sort(telling[(evidence[telling] >= MIN_EVIDENCE) & common[telling]])
    at = np.minimum(np.searchsorted(telling, number), max(len(telling) - 1, 0))
    hit = telling[at] == number if len(telling) else np.zeros(len(number), bool)
    table = np.zeros((len(rows), len(telling)), np.float32)
    table[owner[hit], at[hit]] = 1
    weights, offset = _risk_weights(table, toxic, prior)
    return pd.DataFrame({"feature": np.append(telling, -1), "weight": np.append(weights, offset).astype(float)})


def fit(docs: DataFrame, labels: DataFrame, usable: Column, max_positives: int = MAX_POSITIVES,
        max_unlabelled: int = MAX_UNLABELLED) -> ToxicityModel:
    """Learn from ``labels.toxic`` = 1 and from unlabelled documents, in both only rows where ``usable`` holds.

    ``usable`` is a condition on ``doc_id``, the one column that both tables share.
    """
    ship_package(docs.sparkSession)
    known = labels.where(usable & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    prior = min(max(share or 0.0, 1e-3), 0.5)
    # Bounded by max_positives, so every task can hold it.
    confirmed = F.broadcast(_sample(known.where("toxic = 1").select("doc_id"), "doc_id", max_positives)
                            .select("doc_id", F.lit(True).alias("_confirmed")))
    texts = docs.where(usable).select("doc_id", "text")
    toxic = texts.join(confirmed, "doc_id").select("text", F.explode(F.sequence(F.lit(0), F.lit(CLASSIFIERS - 1))).alias("part"),
                                                   F.lit(True).alias("toxic"))
    others = _sample(texts, "doc_id", max_unlabelled).select(
        "text", F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(CLASSIFIERS - 1)),
                                         F.pmod(F.xxhash64("doc_id"), F.lit(CLASSIFIERS)).cast("int"))).alias("part"),
        F.lit(False).alias("toxic"))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for block in text_blocks(batch.column("text")):
                feature, row = word_features(block)
                keys = np.unique((row << FEATURE_BITS) | feature)
                cuts = np.searchsorted(keys >> FEATURE_BITS, np.arange(1, len(block.offsets) - 1))
                lists += np.split((keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32), cuts)
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("toxic"), pa.array(lists, pa.list_(pa.int32()))],
                                             ["part", "toxic", "features"])

    sample = toxic.unionByName(others).mapInArrow(featured, "part int, toxic boolean, features array<int>")
    trained = (sample.groupBy("part").applyInPandas(lambda rows: train_classifier(rows, prior), "feature long, weight double")
               .groupBy("feature").agg((F.sum("weight") / CLASSIFIERS).alias("weight")).toPandas().sort_values("feature"))
    words = trained[trained.feature >= 0]
    offset = trained.weight[trained.feature < 0].sum() if len(trained) else float(np.log(prior / (1 - prior)))
    return ToxicityModel(words.feature.to_numpy(np.int64), words.weight.to_numpy(float), float(offset))


def score(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns of ``keep`` with ``score``, the chance that the text is toxic."""
    ship_package(docs.sparkSession)
    chosen = docs.select(*keep, F.col(text).alias("_text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling = np.zeros(1 << FEATURE_BITS, bool)
        telling[model.features] = True
        for batch in batches:
            scores = np.full(batch.num_rows, model.offset)
            for block in text_blocks(batch.column("_text")):
                feature, row = word_features(block)
                hit = telling[feature]
                keys = np.unique((row[hit] << FEATURE_BITS) | feature[hit])
                weight = model.weights[np.searchsorted(model.features, keys & ((1 << FEATURE_BITS) - 1))]
                np.add.at(scores, block.first + (keys >> FEATURE_BITS), weight)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), pa.array(1 / (1 + np.exp(-scores)))], [*keep, "score"])

    return chosen.mapInArrow(scored, StructType([*chosen.schema.fields[:-1], StructField("score", DoubleType())]))


def held_out() -> Column:
    """A fixed fifth of all documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and prediction of every document, by a model that has not seen the held-out fifth."""
    scores = score(docs, fit(docs, labels, ~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

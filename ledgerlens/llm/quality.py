"""A quality classifier trained on weak labels.

Simple labellers vote on four kinds of fault: symbol junk, repetition, shouting
and toxicity. Those of one kind overlap and make mistakes. From their agreement
alone, expectation-maximisation finds how reliable each is and how likely each
document has the fault. These posterior labels then train a linear scorer on
hashed features, which judges all documents, also where labellers abstain.

No fixed list of insults covers every language. Where some documents have been
marked as toxic by hand, one more labeller learns the word stems that toxic
texts share.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import bounded, texts_of
from ledgerlens.sources.intermediate import stored

# Words that insult a person or a group.
INSULTS = frozenset("""
abruti arschloch asshole bastard bitch cabrón clown connard crétin cunt dickhead
disgusting dumbass dummkopf estúpido gilipollas hurensohn idiot idiota idiote
imbecile imbécil loser miststück moron pathetic pendejo putain salaud salope
scum scumbag shithead slut stupid stupide trash trottel versager whore wichser
worthless
""".split())

FAULTS = ("symbols", "repetition", "shouting", "toxicity")
UNFIT, FIT, ABSTAIN = 2, 1, 0
FEATURES = 1 << 18
# At most about this many documents of either class train the scorer.
TRAINING_ROWS = 10_000
# At most about this many marked documents teach stems, of these lengths.
MARKED_ROWS = 20_000
STEM_LENGTHS = (4, 5, 6, 7)
STEMS = 20_000
ALPHANUMERIC = re.compile(r"[^\W_]+")


def _vote(value: float, fit: float, unfit: float) -> int:
    """Unfit from one bound on, fit up to the other, and no vote between them."""
    return UNFIT if value >= unfit else FIT if value <= fit else ABSTAIN


def stems_of(word: str) -> list[str]:
    return [word[:n] for n in STEM_LENGTHS if n <= len(word)]


def measure(text: str | None, toxic_stems: frozenset[str] = frozenset(),
            ) -> tuple[list[list[int]], np.ndarray]:
    """The votes on each fault and the hashed features of a whole text."""
    words = (text or "").split()
    count = len(words)
    if not count:
        return [[ABSTAIN] * 3] * len(FAULTS), np.empty(0, np.int32)
    cores = ALPHANUMERIC.findall(text)
    visible = sum(map(len, words))
    signs = 1 - sum(map(len, cores)) / visible
    odd = sum(not w.isalnum() and not w.strip(".,;:!?\"'()").isalnum() for w in words) / count
    again = sum(map(str.__eq__, words, words[1:])) / count
    pairs = 1 - len(set(zip(words, words[1:]))) / max(1, count - 1)
    capitals = sum(c.isupper() and len(c) > 1 for c in cores) / max(1, len(cores))
    lower = set(map(str.lower, cores))
    insults = len(lower & INSULTS)
    stems = sum(not toxic_stems.isdisjoint(stems_of(w)) for w in lower) if toxic_stems else 0
    long_enough = count >= 8

    votes = [
        [_vote(signs, .06, .2), _vote(odd, .05, .25), _vote(text.count("|") / count, .01, .1)],
        [_vote(again, .02, .2), _vote(pairs, .4, .8) if long_enough else ABSTAIN,
         _vote(1 - len(set(words)) / count, .6, .85) if long_enough else ABSTAIN],
        [_vote(capitals, .1, .5), _vote(text.count("!") / count, .1, .5),
         _vote(text.count("!!") / count, .01, .2)],
        [_vote(insults, 0, 1), _vote(stems, 0, 2) if toxic_stems else ABSTAIN,
         _vote((insults + stems) / max(1, len(lower)), .002, .01)],
    ]
    # Shares go in by tenths, so that the scorer can weigh them like words.
    shares = (signs, odd, again, pairs, capitals)
    named = [f"{i}:{int(10 * s)}" for i, s in enumerate(shares)]
    named += [f"vote {i}:{v}" for i, v in enumerate(chain.from_iterable(votes))]
    hashed = np.fromiter(map(xxhash.xxh32_intdigest, chain(lower, named)), np.uint32)
    return votes, np.unique(hashed % FEATURES).astype(np.int32)


def learn_toxic_stems(docs: DataFrame, marked: DataFrame) -> frozenset[str]:
    """Word stems that mark toxic texts, from about ``MARKED_ROWS`` marked documents.

    ``docs`` has an id and a text, ``marked`` an id and ``toxic`` (1 or 0). A
    stem counts if at least three toxic texts hold it and at most a quarter of
    the texts that do are clean.
    """
    marked = marked.toDF("id", "toxic").where("toxic IS NOT NULL").dropDuplicates(["id"])
    share = int(1e6 * min(1.0, MARKED_ROWS / max(1, marked.count())))
    drawn = marked.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            held = (Counter(), Counter())
            for text, toxic in zip(texts_of(batch.column(0)), batch.column(1).to_pylist()):
                words = set(map(str.lower, ALPHANUMERIC.findall(text or "")))
                held[toxic > 0].update(set(chain.from_iterable(map(stems_of, words))))
            stems = list(held[0] | held[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(stems, pa.string()), pa.array([held[1][s] for s in stems], pa.int64()),
                 pa.array([held[0][s] for s in stems], pa.int64())],
                names=["stem", "toxic", "clean"])

    found = (docs.toDF("id", "text").join(F.broadcast(drawn), "id").select("text", "toxic")
             .mapInArrow(count, "stem string, toxic bigint, clean bigint")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where("toxic >= 3 AND toxic >= 3 * clean")
             .orderBy(F.desc("toxic"), "stem").limit(STEMS))
    return frozenset(row.stem for row in found.collect())


def measured(docs: DataFrame, toxic_stems: frozenset[str] = frozenset()) -> DataFrame:
    """The votes and features of each document; ``docs`` has an id and a text."""
    shared = docs.sparkSession.sparkContext.broadcast(toxic_stems)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems = shared.value
        for batch in bounded(batches):
            if batch.num_rows:
                votes, features = zip(*(measure(t, stems) for t in texts_of(batch.column(1))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(v, pa.list_(pa.int32())) for v in zip(*votes)),
                     pa.array(features, pa.list_(pa.int32()))], names=["id", *FAULTS, "features"])

    id_type = docs.schema[0].dataType.simpleString()
    votes = ", ".join(f"{fault} array<int>" for fault in FAULTS)
    return docs.mapInArrow(look, f"id {id_type}, {votes}, features array<int>")


def estimate_posteriors(votes: np.ndarray, times: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of the fault for each pattern of votes, seen ``times`` times.

    Labellers are taken as independent given the truth; each has its own chance
    of accusing documents with and without the fault. No vote is no evidence.
    """
    accused = (votes == UNFIT).sum(1) / np.maximum(1, (votes != ABSTAIN).sum(1))
    belief = np.clip(accused, .01, .99)
    for _ in range(rounds):
        weights = np.stack([(1 - belief) * times, belief * times])
        logs = np.log((weights.sum(1) + 1) / (times.sum() + 2))[:, None] + np.zeros(len(votes))
        for labeller in votes.T:
            # A labeller starts from one mistake in twenty.
            seen = np.stack([np.bincount(labeller, w, 3) for w in weights])[:, 1:]
            seen += [[19, 1], [1, 19]]
            told = np.log(seen / seen.sum(1, keepdims=True))
            logs += np.concatenate([np.zeros((2, 1)), told], axis=1)[:, labeller]
        updated = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
        if np.abs(updated - belief).max() < 1e-6:
            break
        belief = updated
    return belief


def _with_posteriors(table: DataFrame) -> DataFrame:
    """Replace the votes on each fault by its posterior; a fault has at most 27 patterns of votes."""
    def pattern(fault: str) -> Column:
        return F.concat_ws(" ", F.col(fault).cast("array<string>"))

    cells = F.array(*[F.struct(F.lit(f).alias("fault"), pattern(f).alias("votes")) for f in FAULTS])
    times = {(r.fault, r.votes): r["count"] for r in
             table.select(F.inline(cells)).groupBy("fault", "votes").count().collect()}
    posteriors = {}
    for fault in FAULTS:
        seen = sorted(votes for of, votes in times if of == fault)
        if not seen:
            posteriors[fault] = F.lit(None).cast("double")
            continue
        found = estimate_posteriors(np.array([list(map(int, votes.split())) for votes in seen]),
                                    np.array([times[fault, votes] for votes in seen]))
        known = F.create_map(*[F.lit(x) for pair in zip(seen, found.tolist()) for x in pair])
        posteriors[fault] = known[pattern(fault)]
    return table.withColumns(posteriors)


def train(judged: DataFrame, training_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float] | None:
    """Fit the scorer on ``posterior``, with about ``training_rows`` of either class.

    Returns the weight of every feature and the intercept, or None if the
    posteriors know one class only.
    """
    unfit = F.col("posterior") >= .5
    sizes = dict(judged.groupBy(unfit.alias("unfit")).count().collect())
    if len(sizes) < 2:
        return None
    share = F.when(unfit, training_rows / sizes[True]).otherwise(training_rows / sizes[False])
    drawn = F.pmod(F.xxhash64("id", "features"), F.lit(1_000_000)) < share * 1_000_000
    sides = F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("posterior").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("posterior")).alias("weight"))))
    rows = stored(judged.where(drawn).select("features", sides.alias("side"))
                  .select("features", "side.*").where("weight > 0.01"), "training-rows")
    # A feature that no training row has would keep the weight 0, so it is left out of the fit.
    held = np.sort(rows.select(F.explode("features")).distinct().toArrow().column(0).to_numpy())
    if not len(held):
        return None

    @F.udf(VectorUDT())
    def vector(features):
        return SparseVector(len(held), np.searchsorted(held, features), np.ones(len(features)))

    model = LogisticRegression(featuresCol="vector", weightCol="weight", regParam=1e-3, maxIter=30,
                               standardization=False).fit(rows.withColumn("vector", vector("features")))
    weights = np.zeros(FEATURES)
    weights[held] = model.coefficients.toArray()
    return weights, model.intercept


def unfit_probability(weights: np.ndarray, intercept: float) -> Column:
    """The scorer's probability that a document with these ``features`` is unfit."""
    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        owner = np.repeat(np.arange(len(features)), features.map(len))
        found = np.concatenate([np.empty(0, np.int32), *features])
        return pd.Series(1 / (1 + np.exp(-intercept - np.bincount(
            owner, weights[found], minlength=len(features)))))

    return score("features")


def classify(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             marked: DataFrame | None = None, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Judge every document.

    ``marked`` may give documents that people have judged: an id and ``toxic``.
    Returns one row per input row: the id, the posterior of each fault, the
    scorer's ``unfit`` probability and ``kept``. Texts without words are unfit.
    Null and repeated ids pass through; other columns are not read. If all
    documents seem to be of one class, the posteriors decide alone.
    """
    docs = docs.select(id_column, text_column)
    stems = learn_toxic_stems(docs, marked) if marked is not None else frozenset()
    judged = stored(measured(docs, stems), "votes")
    judged = _with_posteriors(judged).withColumn("posterior", F.greatest(*FAULTS))
    model = train(judged, training_rows)
    unfit = F.col("posterior") if model is None else unfit_probability(*model)
    scored = judged.withColumn("unfit", F.when(F.size("features") == 0, 1.0).otherwise(unfit))
    return scored.select(F.col("id").alias(id_column), *FAULTS, "unfit",
                         (F.col("unfit") < .5).alias("kept"))

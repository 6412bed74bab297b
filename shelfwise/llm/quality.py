"""Text quality from weak labels.

Simple heuristics vote good or bad on each document, or abstain.  None of them is right always, and
no document is labelled by hand: expectation-maximisation finds how often each heuristic votes what
on good and on bad texts, from how the votes of the whole corpus agree.  The resulting posterior
labels train a linear scorer over hashed three-byte sequences, which judges all documents and can
find what the heuristics only hint at.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import bound, saved

GOOD, ABSTAIN, BAD = 1, 0, -1
BUCKETS = 4096
CHUNK = 4096
#: Words among which repeated ones are counted; their share grows with the number of words looked at.
STRETCH = 400
#: A heuristic that calls a smaller share of all texts bad than this looks for one rare fault.
RARE = 0.2
#: Texts of each posterior class that the scorer learns from.
TEXTS_PER_CLASS = 1500
FREQUENT_WORDS = r"(?i)\b(the|of|and|to|in|is|la|le|les|de|des|et|un|que|en|el|los|der|die|und|das|von|zu|ein)\b"


def repeated_words(words: Column) -> Column:
    """The share of repeated words in the stretch that has most of them.

    Stretches of equal length cover all words; the last one ends with the text.
    """
    def fewest_distinct(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words), F.lit(1)) - 1, F.lit(STRETCH))
        last = F.greatest(F.size(words) - STRETCH, F.lit(0))
        return F.array_min(F.transform(starts, lambda at: F.size(F.array_distinct(F.slice(words, F.least(at, last) + 1, STRETCH)))))

    return 1 - bound(words, fewest_distinct) / F.least(F.greatest(F.size(words), F.lit(1)), F.lit(STRETCH))


def heuristic_votes(text: Column) -> dict[str, Column]:
    """Votes by name; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    count = F.greatest(F.size(words), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / size

    def vote(value: Column, good_to: float, bad_from: float) -> Column:
        return F.when(value <= good_to, GOOD).when(value >= bad_from, BAD).otherwise(ABSTAIN)

    return {
        "symbols": vote(share(r"[^\p{L}\p{N}\s.,;:!?'\"()/-]"), 0.01, 0.04),
        "capitals": vote(share(r"\p{Lu}"), 0.1, 0.3),
        "shouting": vote(share(r"!"), 0.005, 0.03),
        "repetition": F.when(count < 20, ABSTAIN).otherwise(
            bound(repeated_words(words), lambda share: vote(share, 0.6, 0.75))),
        "frequent_words": F.when(count < 20, ABSTAIN).otherwise(
            vote(-F.regexp_count(text, F.lit(FREQUENT_WORDS)) / count, -0.12, -0.03)),
    }


@dataclass(frozen=True)
class VoteModel:
    """What heuristics vote on texts of each class: bad in general (0), good (1), bad for one rare fault (from 2).

    ``chance[c, k, v + 1]`` tells how often heuristic k votes v on texts of class c, and ``finds[c, k]``
    whether it can find such texts: a text belongs to a bad class only if one of these votes bad.
    """

    prior: np.ndarray
    chance: np.ndarray
    finds: np.ndarray

    def classes(self, votes: np.ndarray) -> np.ndarray:
        """The posterior probability of each class for each row of votes."""
        heuristics = np.arange(votes.shape[1])
        log = np.log(self.prior) + np.log(self.chance[:, heuristics, votes + 1]).sum(axis=2).T
        log[~possible_classes(votes, self.finds)] = -np.inf
        likely = np.exp(log - log.max(axis=1, keepdims=True))
        return likely / likely.sum(axis=1, keepdims=True)

    def good(self, votes: np.ndarray) -> np.ndarray:
        """The posterior probability of a good text for each row of votes."""
        return self.classes(votes)[:, 1]


def possible_classes(votes: np.ndarray, finds: np.ndarray) -> np.ndarray:
    """Whether each row of votes can belong to each class (see ``VoteModel``); any can be good."""
    possible = (votes == BAD).astype(int) @ finds.T.astype(int) > 0
    possible[:, 1] = True
    return possible


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> VoteModel:
    """Expectation-maximisation over the distinct rows of ``votes`` and how often each occurs.

    A heuristic that calls few texts bad looks for one fault, which the others don't see.  Such texts
    form a class of their own; in one with all bad texts the others' good votes would outweigh the bad
    one.  Votes alone can't tell a fault that nobody else sees from a mistake, so as many good votes on
    good texts as there are texts are added for such a heuristic: in doubt it is right.  It starts from
    the guess that a text with any bad vote is bad.
    """
    rare = counts @ (votes == BAD) < RARE * counts.sum()
    finds = np.vstack([~rare, np.zeros_like(rare), np.eye(len(rare), dtype=bool)[rare]])
    share = possible_classes(votes, finds).astype(float)
    share[:, 1] = 0
    share *= 0.9 / np.maximum(share.sum(axis=1, keepdims=True), 1)
    share[:, 1] = 1 - share.sum(axis=1)
    for _ in range(rounds):
        weight = share.T * counts
        chance = np.stack([[[w[votes[:, k] == v].sum() + 0.1 for v in (BAD, ABSTAIN, GOOD)]
                            for k in range(votes.shape[1])] for w in weight])
        chance[1, rare, GOOD + 1] += counts.sum()
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + len(weight))
        model = VoteModel(prior, chance / chance.sum(axis=2, keepdims=True), finds)
        share = model.classes(votes)
    return model


def hashed_features(text: str) -> np.ndarray:
    """A row for each chunk of the text: shares of hashed byte triples, and of repeated ones."""
    data = np.frombuffer(text.encode() + b"\n\n\n", "u1").astype("u4")
    rows = []
    for at in range(0, len(data) - 2, CHUNK):
        part = data[at:at + CHUNK + 2]
        triples = part[:-2] | part[1:-1] << 8 | part[2:] << 16
        counts = np.bincount((triples * np.uint32(2654435761)) >> 20, minlength=BUCKETS)
        rows.append(np.append(counts * (10 / len(triples)), 1 - np.count_nonzero(counts) / min(len(triples), BUCKETS)))
    return np.array(rows, "f4")


@dataclass(frozen=True)
class LinearScorer:
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """The mean chance of a good text over its chunks."""
        return float((1 / (1 + np.exp(-np.clip(hashed_features(text) @ self.weights + self.bias, -50, 50)))).mean())


def fit_scorer(texts: list[str], good: np.ndarray, steps: int = 300, rate: float = 0.05) -> LinearScorer:
    """Logistic regression on posterior labels, each text's first chunk as one example (Adam)."""
    x = np.stack([hashed_features(t)[0] for t in texts])
    w, m, v = (np.zeros(x.shape[1] + 1, "f4") for _ in range(3))
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -50, 50))) - good) / len(good)
        g = np.append(error @ x + 1e-5 * w[:-1], error.sum())
        m += 0.1 * (g - m)
        v += 0.001 * (g * g - v)
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return LinearScorer(w[:-1], float(w[-1]))


def smallest_keys(rows: DataFrame, group: str, wanted: int) -> DataFrame:
    """Rows with about the ``4 * wanted`` smallest of each group's 64-bit hash keys, in column ``key``.

    They are found by the groups' sizes alone, so that ranking them never gathers a whole group in one task.
    """
    shares = rows.groupBy(group).agg((4.0 * wanted / F.approx_count_distinct("key")).alias("_share"))
    return (rows.join(F.broadcast(shares), group)
            .where(F.col("key") / float(1 << 64) + 0.5 <= F.col("_share")).select(*rows.columns))


def score_quality(docs: DataFrame, per_class: int = TEXTS_PER_CLASS, threshold: float = 0.5) -> DataFrame:
    """Add ``weak_label`` (posterior of the votes), ``quality`` (the scorer's, 0 to 1) and ``kept``.

    ``docs`` needs ``text``.  The votes of all documents are counted; the scorer learns from at most
    ``per_class`` texts each of those the votes call good and bad, chosen by a hash, of which one
    chunk comes to the driver.  An empty or null text has quality 0.  If the corpus has only one
    class, the weak label is the quality.  Existing columns of the new names are replaced.
    """
    docs = docs.drop("weak_label", "quality", "kept")
    pattern = F.array(*heuristic_votes(F.col("text")).values())
    written = docs.where("length(text) > 0").select("text", F.xxhash64("text").alias("key"))
    voted = saved(written.select("key", pattern.alias("votes")), "votes")
    counted = voted.groupBy("votes").count().toPandas()  # at most 3 to the power of the heuristics' number
    if counted.empty:
        return docs.withColumns({"weak_label": F.lit(0.0), "quality": F.lit(0.0), "kept": F.lit(False)})
    votes = np.array(counted["votes"].tolist())
    model = fit_votes(votes, counted["count"].to_numpy("f8"))
    good = model.good(votes)
    label = F.create_map(*[F.lit(x) for v, g in zip(votes, good, strict=True) for x in (",".join(map(str, v)), float(g))])

    def posterior(votes: Column) -> Column:
        return F.element_at(label, F.array_join(votes.cast("array<string>"), ","))

    judged = voted.select("key", posterior(F.col("votes")).alias("good")).withColumn("is_good", F.col("good") >= 0.5)
    chosen = (smallest_keys(judged, "is_good", per_class).distinct()
              .withColumn("n", F.row_number().over(Window.partitionBy("is_good").orderBy("key")))
              .where(F.col("n") <= per_class).select("key", "good"))
    start = F.pmod("key", F.greatest(F.length("text") - CHUNK, F.lit(1))).cast("int") + 1
    sample = (written.join(F.broadcast(chosen), "key")
              .groupBy("key").agg(F.first("good").alias("good"), F.first(F.substring(F.col("text"), start, F.lit(CHUNK))).alias("text"))
              .orderBy("key").toPandas())
    one_class = (sample["good"] >= 0.5).nunique() < 2
    scorer = None if one_class else fit_scorer(sample["text"].tolist(), sample["good"].to_numpy("f4"))

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series([scorer.score(t) if t else 0.0 for t in texts], dtype="f8")

    weak = F.when(F.length("text") > 0, posterior(pattern)).otherwise(0.0)
    scored = docs.withColumn("weak_label", weak)
    scored = scored.withColumn("quality", F.col("weak_label") if one_class else quality("text"))
    return scored.withColumn("kept", F.col("quality") >= threshold)

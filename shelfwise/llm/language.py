"""Language identification with a small convolutional network over bytes.

Filters of two, three and four bytes' width slide over windows of 256 bytes; the best response of
each filter in the window feeds a softmax over the languages.  The network is trained in numpy on
a bounded sample of labelled texts.  A text is judged by all its windows, which overlap so that no
run of four bytes is missed; the mean of their probabilities decides.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import own_names

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256
#: Places of a filter in a window, and the distance between windows.
SPAN = STEP = WINDOW - max(WIDTHS) + 1
#: Texts that the model learns from, for each language.
TEXTS_PER_LANGUAGE = 1000
WINDOWS_AT_ONCE = 8
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """One-hot bytes make a filter a table with a row of weights for each byte at each of its places."""

    languages: list[str]
    seed: int = 0
    tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        self.tables = {(w, k): rng.normal(0, 0.3, (256, FILTERS)).astype("f4") for w in WIDTHS for k in range(w)}
        self.bias = np.zeros(len(WIDTHS) * FILTERS, "f4")
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(self.languages))).astype("f4")
        self.out_bias = np.zeros(len(self.languages), "f4")

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01) -> ByteNetwork:
        """Adam on the cross-entropy; the gradient reaches a filter only at its best place."""
        rng = np.random.default_rng(self.seed)
        weights = [*self.tables.values(), self.bias, self.out, self.out_bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                x, y = windows[order[at:at + batch]], labels[order[at:at + batch]]
                rows, best, peaks = np.arange(len(x))[:, None], [], []
                for w in WIDTHS:
                    response = sum(self.tables[w, k][x[:, k:k + SPAN]] for k in range(w))
                    best.append(response.argmax(axis=1))
                    peaks.append(np.take_along_axis(response, best[-1][:, None], axis=1)[:, 0])
                pooled = np.concatenate(peaks, axis=1) + self.bias
                active = np.maximum(pooled, 0)
                error = _softmax(active @ self.out + self.out_bias)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = (error @ self.out.T) * (pooled > 0)
                gradients = []
                for n, w in enumerate(WIDTHS):
                    part = back[:, n * FILTERS:(n + 1) * FILTERS]
                    for k in range(w):
                        gradients.append(np.zeros((256, FILTERS), "f4"))
                        np.add.at(gradients[-1], (x[rows, best[n] + k], np.arange(FILTERS)[None]), part)
                gradients += [back.sum(axis=0), active.T @ error, error.sum(axis=0)]
                step += 1
                for w, g, m, v in zip(weights, gradients, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """All filters' weights added up for pairs of bytes: at a place, and two places on."""
        none, t = np.zeros((256, FILTERS), "f4"), self.tables
        here = [(t[2, 0], t[2, 1]), (t[3, 0], t[3, 1]), (t[4, 0], t[4, 1])]
        later = [(none, none), (t[3, 2], none), (t[4, 2], t[4, 3])]
        return tuple(np.concatenate([a[:, None] + b[None] for a, b in pairs], axis=2).reshape(1 << 16, -1)
                     for pairs in (here, later))

    def predict(self, windows: np.ndarray, pairs: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """The probability of every language for each window (rows of WINDOW bytes)."""
        here, later = pairs or self.pair_tables()
        found = []
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            x = windows[at:at + WINDOWS_AT_ONCE].astype("i8")
            two = x[:, :-1] * 256 + x[:, 1:]
            response = here.take(two[:, :SPAN], axis=0, mode="clip")
            response += later.take(two[:, 2:], axis=0, mode="clip")
            active = np.maximum(response.max(axis=1) + self.bias, 0)
            found.append(_softmax(active @ self.out + self.out_bias))
        return np.concatenate(found)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def text_windows(text: str) -> np.ndarray:
    """The text's bytes in overlapping windows; the last is filled up with zeros."""
    data = text.encode()
    count = max(1, -(-(len(data) - min(WIDTHS) + 1) // STEP))
    full = np.zeros((count - 1) * STEP + WINDOW, "u1")
    full[:len(data)] = np.frombuffer(data, "u1")
    return np.lib.stride_tricks.sliding_window_view(full, WINDOW)[::STEP]


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train_language_model(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork | None:
    """Learn from ``text`` and ``lang``; None if no row has both.

    One window from each of at most ``per_language`` different texts of every language comes to the
    driver, chosen by a hash of the text.
    """
    by_hash = F.xxhash64("text")
    first = F.pmod(by_hash, F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    known = (labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
             .select("lang", F.substring(F.col("text"), first, F.lit(WINDOW)).alias("text"), by_hash.alias("order")))
    # One row per language.  Its share lets about four times the wanted texts through, so that the
    # ranking below never gathers a whole language in one task.
    shares = known.groupBy("lang").agg((4.0 * per_language / F.approx_count_distinct("order")).alias("share"))
    sample = (known.join(F.broadcast(shares), "lang")
              .where(F.shiftrightunsigned("order", 11) / float(1 << 53) < F.col("share"))
              .select("lang", "text", "order").distinct()
              .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("order", "text")))
              .where(F.col("n") <= per_language).orderBy("lang", "n").toPandas())
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    windows = np.stack([text_windows(text)[0] for text in sample["text"]])
    return ByteNetwork(languages).fit(windows, np.searchsorted(languages, sample["lang"]))


@own_names
def identify_language(docs: DataFrame, model: ByteNetwork | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over the text's windows.

    A text that is null or has no letter gets ``und`` with score 0, as does every text if there is
    no model.  Existing columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    @F.pandas_udf("lang string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        pairs, rows = model.pair_tables(), []
        for text in texts:
            if text is None:
                rows.append((UNKNOWN, 0.0))
                continue
            chance = model.predict(text_windows(text), pairs).mean(axis=0, dtype="f8")
            rows.append((model.languages[int(chance.argmax())], min(float(chance.max()), 1.0)))
        return pd.DataFrame(rows, columns=["lang", "score"])

    known = has_letter(F.col("text"))
    judged = docs.withColumn("_judged", judge(F.when(known, F.col("text"))))
    return judged.select(*docs.columns, F.col("_judged.lang").alias("lang_pred"), F.col("_judged.score").alias("score"))

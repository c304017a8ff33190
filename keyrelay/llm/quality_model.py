"""Document quality from a Gaussian-kernel ridge model over text statistics.

Random Fourier features turn the Gaussian kernel into a plain inner product,
so fitting is one sum of small matrices over the labelled rows and scoring is
one matrix product per batch.  An isotonic step maps raw scores to the share
of good documents among labelled rows with such a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from keyrelay.sources.workspace import materialize

#: Names of the statistics, in the order ``text_statistics`` returns them.
STATISTICS = ("log_words", "log_distinct_words", "distinct_share", "log_word_length",
              "upper_share", "digit_share", "space_share", "non_ascii_share",
              "stops_per_word", "symbols_per_word", "log_lines", "repeated_line_share")
FEATURES, RIDGE, SEED, SCORE_BINS = 256, 1.0, 7, 2000
#: Scores of at least this much count as good.
THRESHOLD = 0.3


def text_statistics(text: str | None) -> list[float]:
    """Fixed-length statistics of a whole text; a NULL text counts as empty."""
    data = (text or "").encode()
    words, lines = data.split(), data.split(b"\n")
    size, count, distinct = max(1, len(data)), max(1, len(words)), len(set(words))
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, digits, high = seen[65:91].sum(), seen[48:58].sum(), seen[128:].sum()
    spaces = seen[9:14].sum() + seen[32]
    stops = seen[[44, 46]].sum()
    symbols = seen[33:128].sum() - upper - seen[97:123].sum() - digits - stops
    return [np.log1p(len(words)), np.log1p(distinct), distinct / count,
            np.log1p((size - spaces) / count), upper / size, digits / size, spaces / size,
            high / size, stops / count, symbols / count, np.log1p(len(lines)),
            1 - len(set(lines)) / len(lines)]


@F.pandas_udf(ArrayType(DoubleType()))
def statistics(texts: pd.Series) -> pd.Series:
    """Column form of :func:`text_statistics`."""
    return pd.Series([text_statistics(t) for t in texts])


@dataclass(frozen=True)
class FourierMap:
    """Standardised statistics mapped to random cosine features and a constant."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    phases: np.ndarray

    @staticmethod
    def draw(mean: np.ndarray, deviation: np.ndarray) -> FourierMap:
        rng = np.random.default_rng(SEED)
        width = len(mean)
        return FourierMap(mean, np.where(deviation > 1e-9, deviation, 1.0),
                          rng.normal(0, 1 / np.sqrt(width), (width, FEATURES)),
                          rng.uniform(0, 2 * np.pi, FEATURES))

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        x = np.clip((rows - self.mean) / self.scale, -6, 6)
        z = np.sqrt(2 / FEATURES) * np.cos(x @ self.weights + self.phases)
        return np.hstack([z, np.ones((len(z), 1))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted model; ``score`` is the estimated probability of a good document."""

    features: FourierMap
    ridge: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        raw = self.features(rows) @ self.ridge
        return np.interp(raw, self.knots, self.levels)

    def score(self, stats: Column) -> Column:
        """Calibrated score of a statistics column."""
        model = self

        @F.pandas_udf("double")
        def of_rows(rows: pd.Series) -> pd.Series:
            if rows.empty:
                return pd.Series([], dtype="float64")
            return pd.Series(model.scores(np.stack(rows.to_numpy())))
        return of_rows(stats)


def isotonic(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Non-decreasing means closest to the given group means (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for n, s in zip(counts, sums, strict=True):
        blocks.append([n, s, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], last, strict=True)]
    return np.concatenate([np.full(int(k), s / n) for n, s, k in blocks])


def fit(examples: DataFrame) -> QualityModel:
    """Fit on ``examples`` with columns ``stats`` and ``good`` (0 or 1).

    Every row counts.  Each task adds up its own normal equations; Spark sums
    them row by row, so the driver receives one matrix of fixed size and one
    histogram of raw scores, however many examples there are.  Without
    examples of both kinds the model gives every text their share of good
    ones, or one half if there are none.
    """
    width = len(STATISTICS)
    moments = examples.agg(
        F.count("*"), F.avg("good"),
        *(F.avg(F.col("stats")[i]) for i in range(width)),
        *(F.stddev_pop(F.col("stats")[i]) for i in range(width))).first()
    count, share = moments[0], moments[1]
    if not count or share in (0, 1):
        flat = np.full(1, 0.5 if share is None else float(share))
        return QualityModel(FourierMap.draw(np.zeros(width), np.ones(width)),
                            np.zeros(FEATURES + 1), np.zeros(1), flat)
    features = FourierMap.draw(np.array(moments[2:2 + width]), np.array(moments[2 + width:]))

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = features(np.stack(batch["stats"].to_numpy()))
                total += z.T @ np.hstack([z, batch[["good"]].to_numpy(float)])
        yield pd.DataFrame({"line": range(len(total)), "sums": list(total)})

    def added(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": [key[0]], "sums": [np.sum(list(part["sums"]), axis=0)]})

    schema = "line int, sums array<double>"
    lines = examples.mapInPandas(equations, schema).groupBy("line").applyInPandas(added, schema)
    total = np.array([r.sums for r in lines.orderBy("line").collect()])
    ridge = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])

    raw = QualityModel(features, ridge, np.array([-1.0, 2.0]), np.array([-1.0, 2.0]))
    bins = (examples.select(F.floor((raw.score(F.col("stats")) + 1) * SCORE_BINS / 3)
                            .alias("bin"), "good")
            .groupBy("bin").agg(F.count("*").alias("n"), F.sum("good").alias("s"))
            .orderBy("bin").toPandas())
    levels = isotonic(bins["n"].to_numpy(float), bins["s"].to_numpy(float))
    return QualityModel(features, ridge, (bins["bin"].to_numpy() + 0.5) * 3 / SCORE_BINS - 1,
                        levels)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, never used for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_documents(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on documents (``doc_id, stats``) labelled by ``quality``, without the held-out fifth."""
    marks = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select(
        "doc_id", F.col("quality").alias("good"))
    return fit(materialize(stats.join(marks, "doc_id").select("stats", "good"), "examples"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id, held_out, score, predicted``.

    Only texts are scored: labels, source and language are never inputs.  NULL
    texts count as empty ones, rows with a NULL id are scored but never
    learned from, repeated rows are scored each, and an empty table gives no
    rows.
    """
    stats = materialize(docs.select("doc_id", statistics(F.col("text")).alias("stats")),
                        "statistics")
    model = fit_documents(stats, labels)
    scored = stats.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                          model.score(F.col("stats")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those scored below the threshold; all columns as given."""
    model = fit_documents(
        docs.select("doc_id", statistics(F.col("text")).alias("stats")), labels)
    return docs.where(model.score(statistics(F.col("text"))) >= THRESHOLD)

"""Toxicity grades by ordinal regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fleetpulse.llm.letters import letters, word_hashes
from fleetpulse.llm.store import stored
from fleetpulse.llm.training import balanced_sample

SAMPLE_ROWS = 6000
FEATURES = 512
# Standard deviations by which the mean grade of a feature's texts must differ from the overall mean.
LEAST_PULL = 4.5
LEAST_TEXTS = 10
STEPS = 600


def text_features(text: str | None) -> np.ndarray:
    """Hashes of all words of a whole text, and of their first four and five letters."""
    words, four, five = word_hashes(letters(text), 4, 5)
    return np.concatenate([words, four + np.uint64(1), five + np.uint64(2)]).view(np.int64)


def severity_from_words(toxic: np.ndarray, telltale: np.ndarray) -> np.ndarray:
    """Grades for yes-or-no labels: 0 for fine texts, then by the number of telltale features.

    Toxic texts up to the median number get grade 1, the others grade 2.
    """
    return np.where(toxic > 0, 1 + (telltale > np.median(telltale[toxic > 0])), 0)


@dataclass(frozen=True)
class SeverityModel:
    """Cumulative-link (proportional odds) model: one weight per feature, ordered thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, seen: np.ndarray, grades: np.ndarray, share: np.ndarray,
            penalty: float = 1e-4) -> "SeverityModel":
        """Fit to ``seen`` (texts by ``features``, 0 or 1) and integer ``grades`` from 0 up.

        The chance of a grade up to ``k`` is the logistic function of threshold ``k`` minus the
        text's weighted features. Adam minimises the mean negative log-likelihood plus a squared
        penalty; thresholds stay ordered as sums of exponentials. ``share`` is each text's weight; they sum to 1.
        """
        top = int(grades.max())
        weights, steps = np.zeros(len(features)), np.zeros(top)
        state = [np.zeros(len(features) + top) for _ in range(2)]
        seen = seen.astype(np.float32)
        for step in range(1, STEPS + 1):
            cuts = np.concatenate([[-np.inf], steps[0] + np.cumsum(np.append(0, np.exp(steps[1:]))), [np.inf]])
            at = seen @ weights.astype(np.float32)
            high, low = _logistic(cuts[grades + 1] - at), _logistic(cuts[grades] - at)
            chance = np.maximum(high - low, 1e-9)
            by_cut = np.zeros(top + 2)
            np.add.at(by_cut, grades + 1, -high * (1 - high) / chance * share)
            np.add.at(by_cut, grades, low * (1 - low) / chance * share)
            by_cut = by_cut[1:-1]
            later = np.cumsum(by_cut[::-1])[::-1]
            slope = np.concatenate([
                seen.T @ ((1 - high - low) * share).astype(np.float32) + penalty * weights,
                np.append(later[0], later[1:] * np.exp(steps[1:]))])
            state[0] = 0.9 * state[0] + 0.1 * slope
            state[1] = 0.999 * state[1] + 0.001 * slope ** 2
            move = 0.05 * (state[0] / (1 - 0.9 ** step)) / (np.sqrt(state[1] / (1 - 0.999 ** step)) + 1e-8)
            weights, steps = weights - move[:len(weights)], steps - move[len(weights):]
        order = np.argsort(features)
        return cls(features[order], weights[order], steps[0] + np.cumsum(np.append(0, np.exp(steps[1:]))))

    def chances(self, texts: pd.Series) -> np.ndarray:
        """The chance of each grade for each whole text."""
        at = np.zeros(len(texts))
        for n, text in enumerate(texts):
            found = text_features(text)
            place = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            at[n] = self.weights[np.unique(place[self.features[place] == found])].sum()
        up_to = _logistic(self.thresholds - at[:, None])
        return np.diff(up_to, axis=1, prepend=0, append=1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_severity_model(docs: DataFrame, grades: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel | None:
    """Learn severity from at most ``sample_rows`` graded documents, in equal parts from each grade.

    ``grades`` has ``doc_id`` and ``label``, an integer from 0 up. Labels that only say yes or no are
    refined by ``severity_from_words``. Of all features in the sample,
    those enter the model whose texts' mean grade differs from the overall mean by ``LEAST_PULL``
    standard errors, ``FEATURES`` at most; chance alone or a few noisy labels don't get there. Equal
    texts count once. None unless there are two grades to tell apart.
    """
    @pandas_udf("array<long>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.unique(text_features(t)))

    sample = stored(balanced_sample(grades, docs, sample_rows)
                    .withColumn("row", F.xxhash64("text")).dropDuplicates(["row"])
                    .select("row", F.col("label").cast("int").alias("grade"), features("text").alias("features")),
                    "graded_features")
    overall = sample.agg(F.count("*").alias("n"), F.avg("grade").alias("mean"), F.stddev_pop("grade").alias("spread")).first()
    if not overall["spread"]:
        return None
    each = sample.select("row", "grade", F.explode("features").alias("feature"))
    pull = (F.sum("grade") - F.count("*") * overall["mean"]) / F.sqrt(F.count("*")) / overall["spread"]
    found = (each.groupBy("feature").agg(F.count("*").alias("texts"), pull.alias("pull"))
             .filter((F.col("texts") >= LEAST_TEXTS) & (F.abs("pull") >= LEAST_PULL))
             .orderBy(F.desc(F.abs("pull")), "feature").limit(FEATURES).toPandas().sort_values("feature"))
    if found.empty:
        return None
    chosen = found["feature"].to_numpy()
    known = sample.sparkSession.createDataFrame(pd.DataFrame({"feature": chosen}))
    rows = (sample.select("row", "grade").join(
        each.join(F.broadcast(known), "feature").groupBy("row").agg(F.collect_set("feature").alias("found")),
        "row", "left").orderBy("row", "grade").toPandas())
    seen = np.zeros((len(rows), len(chosen)), bool)
    for n, own in enumerate(rows["found"]):
        if own is not None:
            seen[n, np.searchsorted(chosen, own)] = True
    grade = rows["grade"].to_numpy()
    # the sample has as many texts of each label as it can; weights bring back their real shares
    real = {r["label"]: r["count"] for r in grades.groupBy("label").count().collect()}
    share = np.array([real[g] for g in grade]) / np.bincount(grade)[grade]
    if grade.max() == 1:
        grade = severity_from_words(grade, seen[:, found["pull"].to_numpy() > 0].sum(axis=1))
    return SeverityModel.fit(chosen, seen, grade, share / share.sum())


def grade_toxicity(docs: DataFrame, grades: DataFrame, toxic_from: int = 1,
                   sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Severity of every document of ``docs`` (``doc_id, text``), learned from ``grades`` (``doc_id, label``).

    Returns ``doc_id, severity`` (the expected grade), ``grade`` (the most probable one) and
    ``toxic``: whether a grade of ``toxic_from`` or more is likelier than not. Whole texts are read. A
    null or empty text, or one without letters, has the severity of a text without any
    known feature. Without two grades to learn from, severity is 0 and nothing is toxic.
    """
    model = fit_severity_model(docs, grades, sample_rows)

    @pandas_udf("severity double, grade int, toxic boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        if model is None:
            return pd.DataFrame({"severity": np.zeros(len(texts)), "grade": 0, "toxic": False})
        chance = model.chances(texts)
        return pd.DataFrame({"severity": chance @ np.arange(chance.shape[1]), "grade": chance.argmax(axis=1),
                             "toxic": chance[:, toxic_from:].sum(axis=1) > 0.5})

    return docs.select("doc_id", judge("text").alias("judged")).select("doc_id", "judged.*")

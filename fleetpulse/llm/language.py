"""Language identification with string kernels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fleetpulse.llm.letters import letters
from fleetpulse.llm.training import balanced_sample

UNKNOWN = "und"
BUCKETS = 1 << 15
LONGEST = 3
LANDMARKS = 128
SAMPLE_ROWS = 2000
RIDGE = 1e-3
BATCH = 256


def presence(text: str | None) -> np.ndarray | None:
    """Which n-grams of one to ``LONGEST`` letters a whole text has, as a boolean vector of hash buckets.

    None where the text has no letter.
    """
    codes = letters(text)
    if len(codes) < 3:
        return None
    found = np.zeros(BUCKETS, bool)
    gram = np.zeros(len(codes), np.uint32)
    for n in range(LONGEST):
        gram = (gram[:len(codes) - n] + codes[n:]) * np.uint32(0x9E3779B1)
        mixed = gram ^ (gram >> np.uint32(15))
        found[(mixed * np.uint32(0x85EBCA77)) >> np.uint32(17)] = True
    return found


def kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Blended-spectrum presence kernel: n-grams that two texts share, over the geometric mean of their own."""
    seen = landmarks.any(axis=0)
    shared = texts[:, seen].astype(np.float32) @ landmarks[:, seen].T.astype(np.float32)
    return shared / np.sqrt(np.outer(texts.sum(axis=1), landmarks.sum(axis=1)))


@dataclass(frozen=True)
class LanguageModel:
    """One-versus-rest kernel ridge regression on Nyström landmarks."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: np.ndarray, labels: np.ndarray) -> "LanguageModel":
        """Fit to presence vectors and their languages; the first rows serve as landmarks."""
        languages = sorted(set(labels))
        landmarks = texts[:LANDMARKS]
        with_landmarks = np.concatenate([kernel(texts[at:at + BATCH], landmarks)
                                         for at in range(0, len(texts), BATCH)]).astype(np.float64)
        among = with_landmarks[:len(landmarks)]
        targets = np.where(labels[:, None] == np.array(languages), 1.0, -1.0)
        weights = np.linalg.lstsq(
            with_landmarks.T @ with_landmarks + RIDGE * len(texts) * (among + 1e-6 * np.eye(len(landmarks))),
            with_landmarks.T @ targets, rcond=None)[0]
        return cls(languages, np.packbits(landmarks, axis=1), weights)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang_pred`` and ``score`` for each text, by matrix products over batches of texts."""
        landmarks = np.unpackbits(self.landmarks, axis=1).astype(bool)
        best, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for at in range(0, len(texts), BATCH):
            found = [presence(t) for t in texts.iloc[at:at + BATCH]]
            known = np.array([n for n, f in enumerate(found) if f is not None], int)
            if len(known):
                value = kernel(np.array([found[n] for n in known]), landmarks) @ self.weights
                odds = np.exp(6 * (value - value.max(axis=1, keepdims=True)))
                best[at + known] = np.array(self.languages, object)[value.argmax(axis=1)]
                score[at + known] = 1 / odds.sum(axis=1)
        return pd.DataFrame({"lang_pred": best, "score": score})


def has_letter(text: Column) -> Column:
    """Whether a text has a letter, so that its language can be told."""
    @pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([len(letters(t)) >= 3 for t in texts], dtype=bool)
    return found(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, which training never reads; a null id is held out as well."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit_language_model(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Learn the values of ``lang`` from the texts of at most ``sample_rows`` documents outside ``held_out``.

    The sample takes as many documents of each language where it can. Only presence
    vectors reach the driver, 4 kB for a text of any length. None if no row can be learned from.
    """
    @pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        found = map(presence, texts)
        return pd.Series([None if f is None else np.packbits(f).tobytes() for f in found])

    labels = docs.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("lang").alias("label"))
    sample = (balanced_sample(labels, docs, sample_rows)
              .select("label", packed("text").alias("found")).toPandas().dropna())
    if sample.empty:
        return None
    sample = sample.sort_values(["label", "found"])
    turn = sample.groupby("label").cumcount().to_numpy()
    sample = sample.iloc[np.argsort(turn, kind="stable")]  # landmarks come from all languages alike
    bits = np.frombuffer(b"".join(sample["found"]), np.uint8).reshape(len(sample), -1)
    return LanguageModel.fit(np.unpackbits(bits, axis=1).astype(bool), sample["label"].to_numpy(str))


def identify_language(docs: DataFrame, model: LanguageModel | None) -> Column:
    """The language of the whole ``text``: a struct of ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter, or any text when there is no model, is ``und``
    with score 0.
    """
    @pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if model is None:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        return model.predict(texts)
    return predict(docs["text"])


def predict_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Learn languages from labelled documents and predict that of every document.

    ``docs`` has ``doc_id, text, lang``; returns ``doc_id, held_out, lang_pred, score``, one
    row per row. Labels, sources and ids are no input of a prediction. Repeated rows
    get equal predictions; an empty table gives no rows; other columns are ignored.
    """
    model = fit_language_model(docs, sample_rows)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        identify_language(docs, model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))

"""Predicts languages with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit weighs
the byte n-grams of a text for or against the bit; a text gets the language
whose codeword loses least against the classifiers' weighted answers, and is
flagged when another codeword is about as close. The classifiers come from
n-gram counts per language over all labelled texts, so training is one
aggregation whose result is one row of counts per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import runtime
from starmart.llm import text_arrays as ta

runtime.ship_with_tasks(__name__)

# N-grams of four bytes are hashed to this many features.
FEATURES = 1 << 14
UNKNOWN = "und"
# A text is ambiguous when its best language scores less than this.
AMBIGUOUS = 0.6


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (-1 or 1 per bit) and each bit's weight per feature."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(count: int) -> np.ndarray:
    """Codewords of -1 and 1 for ``count`` languages, far from one another.

    Up to five languages get every way to divide them in two; more get the
    best of several draws of random codes.
    """
    if count <= 5:
        splits = np.arange(1, max(2 ** (count - 1), 2))
        return np.where((splits[None, :] >> np.arange(count)[:, None]) & 1, 1, -1)
    rng, bits, best, widest = np.random.default_rng(7), int(np.ceil(10 * np.log2(count))), None, -1
    for _ in range(50):
        codes = rng.choice([-1, 1], (count, bits))
        apart = (bits - codes @ codes.T) // 2
        near = apart[~np.eye(count, dtype=bool)].min()
        if near > widest:
            best, widest = codes, near
    return best


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the bit classifiers on every row with a text and a language.

    Without such rows the model knows no language and predicts ``UNKNOWN``.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = (
        rows.mapInArrow(_counts, "lang string, feature int, n long")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("feature", "n")).alias("grams"))
        .orderBy("lang")
        .toArrow()
    )
    languages = tuple(counts.column("lang").to_pylist())
    if not languages:
        return LanguageModel((), np.zeros((0, 0)), np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    share = np.full((len(languages), FEATURES), 0.5)
    for k, grams in enumerate(counts.column("grams")):
        flat = grams.values
        share[k, flat.field("feature").to_numpy()] += flat.field("n").to_numpy()
    share /= share.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights, trust = [], []
    for bit in codes.T:
        if (bit > 0).any() and (bit < 0).any():
            yes, no = share[bit > 0].mean(axis=0), share[bit < 0].mean(axis=0)
        else:
            yes = no = share.mean(axis=0)
        weights.append(np.log(yes / no))
        # A bit counts by how far apart its two sides are.
        trust.append(((yes - no) * weights[-1]).sum() + 1e-9)
    return LanguageModel(
        languages, codes, np.stack(weights, axis=1).astype(np.float32), np.array(trust) / np.sum(trust)
    )


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every row.

    A text that is null or has no letter is ``UNKNOWN`` with score 0. Only
    the text is looked at; all columns of ``docs`` but the text are kept.
    """
    answer = F.arrow_udf(
        lambda text, letters: _predictions(text, letters, model), "lang_pred string, score double, ambiguous boolean"
    )
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    others = [c for c in docs.columns if c != text_col]
    # Only texts go to Python. Non-deterministic, so that no filter asks for the answer again.
    answered = docs.select(*others, answer.asNondeterministic()(F.col(text_col), letters).alias("__answer"))
    return answered.select(*others, "__answer.*")


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature of every four-byte n-gram; shorter texts are padded with spaces."""
    rows = len(offsets) - 1
    text = np.full(len(data) + 4 * rows, 32, np.uint8)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    text[np.arange(len(data)) + 4 * row + 2] = ta.LOWER[data]
    four = np.ndarray((max(len(text) - 3, 0),), "<u4", text, strides=(1,))
    feature = (four * np.uint32(2654435761)) >> np.uint32(32 - 14)
    return np.repeat(np.arange(rows), np.diff(offsets) + 4)[: len(four)], feature


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for first, last, data, offsets in ta.slices(batch.column("text")):
            row, feature = _grams(data, offsets)
            names = sorted(set(langs[first:last]))
            code = np.array([names.index(x) for x in langs[first:last]], dtype=np.int64)
            found = np.bincount(code[row] * FEATURES + feature, minlength=len(names) * FEATURES)
            for name, n in zip(names, found.reshape(len(names), FEATURES)):
                totals[name] = totals.get(name, 0) + n
    for name, n in totals.items():
        there = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(there)), pa.array(there, pa.int32()), pa.array(n[there])],
            ["lang", "feature", "n"],
        )


def _predictions(text: pa.Array, letters: pa.Array, model: LanguageModel) -> pa.StructArray:
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    best = np.full(len(text), len(names) - 1)
    score, close = np.zeros(len(text)), np.ones(len(text), dtype=bool)
    for first, last, data, offsets in ta.slices(text) if model.languages else ():
        row, feature = _grams(data, offsets)
        rows, length = last - first, np.diff(offsets) + 4
        begin = np.cumsum(length) - length
        answer = np.empty((rows, model.codes.shape[1]))
        for bit in range(answer.shape[1]):
            weight = model.weights[:, bit][feature]
            weight = np.append(weight, np.zeros(len(row) and 3, np.float32))
            answer[:, bit] = np.add.reduceat(weight, begin)
        # Logistic loss of each codeword against the answers per n-gram root.
        margin = (answer / np.sqrt(length)[:, None])[:, None, :] * model.codes[None]
        loss = (np.logaddexp(0, -margin) * model.trust).sum(axis=2)
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance /= chance.sum(axis=1, keepdims=True)
        best[first:last] = chance.argmax(axis=1)
        score[first:last] = chance.max(axis=1)
        close[first:last] = (score[first:last] < AMBIGUOUS) & (len(model.languages) > 1)
    letters = letters.to_numpy(zero_copy_only=False)
    best[~letters], score[~letters], close[~letters] = len(names) - 1, 0, True
    return pa.StructArray.from_arrays(
        [pa.array(names[best], pa.string()), pa.array(score), pa.array(close)], ["lang_pred", "score", "ambiguous"]
    )

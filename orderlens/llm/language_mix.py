"""Language identification of texts that may mix several languages.

Letter trigrams of labelled texts give each language a likelihood. For a text,
expectation maximisation estimates the share of every language; languages are
then admitted one by one while the likelihood gain outweighs a penalty, and the
largest remaining share names the text's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text_io import slices, utf8

# Trigrams are hashed to this many slots, so the model's size is fixed.
SLOTS = 1 << 16
UNDETERMINED = "und"
ITERATIONS = 12


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point -> itself for letters, 0 for everything else."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint32, 0x110000)


def trigrams(text: str) -> np.ndarray:
    """Slots of the text's letter trigrams, word edges included; empty if it
    has no letter."""
    points = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")]
    if not points.any():
        return np.zeros(0, np.int64)
    first, second, third = points[:-2], points[1:-1], points[2:]
    # A trigram counts where its middle is a letter.
    mixed = (first * np.uint32(0x9E3779B1) + second) * np.uint32(0x85EBCA6B) + third
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE35)
    return (mixed >> np.uint32(16))[second > 0].astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    likelihood: np.ndarray  # SLOTS x languages


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Trigram likelihoods per language from all rows with text and lang.

    Each task sums its trigrams into one fixed table per language, so only
    (language, slot, count) rows are shuffled. Null texts or languages are
    skipped; without any labelled row the model knows no language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            found: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                found.setdefault(lang, []).append(trigrams(text.decode()))
            for lang, slots in found.items():
                total = totals.setdefault(lang, np.zeros(SLOTS, np.int64))
                total += np.bincount(np.concatenate(slots), minlength=SLOTS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(total[used])],
                names=["lang", "slot", "n"],
            )

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = (
        rows.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.full((SLOTS, len(languages)), 0.5)
    column = {lang: k for k, lang in enumerate(languages)}
    np.add.at(table, (counts["slot"].to_numpy(), [column[x] for x in counts["lang"].to_pylist()]), counts["n"].to_numpy())
    return LanguageModel(languages, (table / table.sum(axis=0, keepdims=True)).astype(np.float32))


def _mixture(likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Language shares by expectation maximisation, and their log-likelihood."""
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1], np.float32)
    for _ in range(ITERATIONS):
        shares = shares * ((1 / (likelihood @ shares)) @ likelihood) / len(likelihood)
    return shares, float(np.log(likelihood @ shares).sum())


def language_shares(slots: np.ndarray, model: LanguageModel, penalty: float) -> tuple[np.ndarray, float]:
    """Share of each language in a text, zero for languages not admitted, and
    the mean log-likelihood of its trigrams under that mixture.

    Languages enter in order of their share in the full mixture; each must
    raise the log-likelihood by more than ``penalty`` per trigram of the text
    and half the log of the text's length.
    """
    likelihood = model.likelihood[slots]
    shares, _ = _mixture(likelihood)
    order = np.argsort(-shares, kind="stable")
    chosen, best = order[:1], float(np.log(likelihood[:, order[0]]).sum())
    found = np.ones(1, np.float32)
    needed = penalty * len(slots) + 0.5 * np.log(len(slots))
    for k in range(2, len(order) + 1):
        if shares[order[k - 1]] < 0.02:
            break
        trial, fit = _mixture(likelihood[:, order[:k]])
        if fit - best <= needed:
            break
        chosen, best, found = order[:k], fit, trial
    result = np.zeros(len(order))
    result[chosen] = found
    return result, best / len(slots)


def detect_languages(docs: DataFrame, model: LanguageModel, penalty: float = 0.02) -> DataFrame:
    """doc_id, lang_pred, score (its share of the text), languages (all
    admitted languages with their shares) and fit (how well they explain the
    text: the mean log-likelihood of its trigrams) per row.

    Needs doc_id and text; other columns are ignored. A null text, one without
    letters, or an empty model gives ``und`` with score 0 and no fit. Ties go to the
    language that sorts first; repeated rows get equal answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            names, scores, mixes, fits = [], [], [], []
            for text in utf8(batch.column(1)):
                slots = trigrams(text.decode())
                if len(slots) and model.languages:
                    shares, fit = language_shares(slots, model, penalty)
                    fits.append(fit)
                    top = int(shares.argmax())
                    names.append(model.languages[top])
                    scores.append(min(1.0, float(shares[top])))
                    mixes.append([(model.languages[k], float(shares[k])) for k in np.flatnonzero(shares)])
                else:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    mixes.append([])
                    fits.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(names, pa.string()),
                    pa.array(scores, pa.float64()),
                    pa.array(mixes, pa.map_(pa.string(), pa.float64())),
                    pa.array(fits, pa.float64()),
                ],
                names=["doc_id", "lang_pred", "score", "languages", "fit"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        detect, "doc_id long, lang_pred string, score double, languages map<string,double>, fit double"
    )


def lowest_fits(labelled: DataFrame, model: LanguageModel) -> dict[str, float]:
    """Per language, a fit far below what labelled texts reach that the model
    has not learned from: as far below their lowest hundredth as that is below
    their median, and at least 1. Languages without such texts are left out."""
    found = detect_languages(labelled.where("text is not null and lang is not null"), model).where("fit is not null")
    low, middle = (F.percentile_approx("fit", F.lit(share), F.lit(1000)) for share in (0.01, 0.5))
    rows = found.groupBy("lang_pred").agg(low.alias("low"), middle.alias("middle")).collect()
    return {r.lang_pred: r.low - max(1.0, r.middle - r.low) for r in rows}

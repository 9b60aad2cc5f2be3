"""Language identification in two steps: the language family first, then the language within it.

The families are learned: a language belongs with the one whose texts look most like its own. One
linear support vector machine per family tells it from the others, and within a family one machine
per pair of languages votes. All of them read how often short runs of characters occur in a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 2048
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"
CHARS_AT_A_TIME = 1 << 20


def features(text: str) -> np.ndarray:
    """Square roots of the shares of a text's runs of one to three characters, hashed to a fixed width.

    Letter case does not count, and neither does anything but letters and the gaps between words.
    The vector has length one, or is zero for a text without letters.
    """
    counts = np.zeros(FEATURES)
    for start in range(0, len(text), CHARS_AT_A_TIME):
        part = " ".join(["", *text[start:start + CHARS_AT_A_TIME].lower().split(), ""])
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = np.where((codes < 0x41) | ((codes > 0x5A) & (codes < 0x61)) | ((codes > 0x7A) & (codes < 0xAA)),
                           np.uint32(0), codes)
        run, width = letters, 1
        while len(run):
            counts += np.bincount((run * np.uint32(2654435769)) >> np.uint32(21), minlength=FEATURES) * width
            if width == 3:
                break
            run, width = run[:-1] * np.uint32(16777619) + letters[width:], width + 1
    counts[0] = 0  # gaps alone
    roots = np.sqrt(counts)
    return (roots / max(np.linalg.norm(roots), 1e-9)).astype(np.float32)


def linear_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 100) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; the last one is the bias.

    Both sides count alike, however many rows they have. Fitted by accelerated gradient descent.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = np.where(positive, 1, -1).astype(x.dtype)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.25 * (penalty * ahead - 2 * (share * slack * y) @ x)
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


class LanguageModel(NamedTuple):
    """Families of languages, a machine for each family and one for each pair within a family."""

    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and the confidence in it, from 0 to 1."""
        if not text or not self.families or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        x = np.append(features(text), 1.0)
        margins = self.family_weights @ x
        family = self.families[int(margins.argmax())]
        sure = margins.max() - np.partition(margins, -2)[-2] if len(margins) > 1 else np.inf
        votes = {lang: [0, 0.0, sure] for lang in family}
        for pair, weights in self.pair_weights.items():
            if pair[0] in votes:
                margin = float(weights @ x)
                for lang, m in zip(pair, (margin, -margin)):
                    won, total, least = votes[lang]
                    votes[lang] = [won + (m > 0), total + m, min(least, 2 * m)]
        best = max(votes, key=lambda lang: votes[lang][:2])
        return best, float(1 / (1 + np.exp(-2 * np.clip(votes[best][2], -20, 20))))


def group_languages(centres: dict[str, np.ndarray]) -> list[list[str]]:
    """Put every language in a family with the one it is most alike, leaving aside what all have in common."""
    names = sorted(centres)
    common = np.mean([centres[n] for n in names], axis=0)
    centres = {n: (centres[n] - common) / max(np.linalg.norm(centres[n] - common), 1e-9) for n in names}
    families = {name: {name} for name in names}
    for name in names:
        others = [n for n in names if n != name]
        if others:
            joined = families[name] | families[max(others, key=lambda n: float(centres[n] @ centres[name]))]
            families.update(dict.fromkeys(joined, joined))
    return sorted({tuple(sorted(f)) for f in families.values()})


def fit_languages(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows that have a text with letters and a ``lang``.

    Of every language, about ``sample_per_language`` different texts are used, chosen by their hash;
    this bounds what the driver holds. Copies of a text count once. A language that has fewer texts
    gives all of them. A table without labelled texts gives a model that knows no language.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.rlike("text", F.lit(r"\p{L}"))).select("lang", "text")
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)
    sizes = {row.lang: row.n for row in labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, FEATURES + 1)), {})
    wanted = F.create_map(*(F.lit(v) for lang, n in sizes.items() for v in (lang, sample_per_language / n)))
    vectors = labelled.where(share < F.get(F.map_values(F.map_filter(wanted, lambda k, v: k == F.col("lang"))), F.lit(0))).distinct()

    def to_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(
                [features(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary())], ["lang", "x"])

    rows = vectors.mapInArrow(to_features, "lang string, x binary").orderBy("lang", "x").toArrow()
    langs = np.array(rows["lang"].to_pylist())
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, FEATURES)
    known = sorted(set(langs.tolist()))
    families = group_languages({lang: x[langs == lang].mean(0) for lang in known})
    return LanguageModel(
        [list(f) for f in families],
        np.array([linear_machine(x, np.isin(langs, f)) for f in families]),
        {(a, b): linear_machine(x[np.isin(langs, [a, b])], langs[np.isin(langs, [a, b])] == a)
         for f in families for a, b in combinations(f, 2)})


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` for a text column.

    ``lang`` is ``und`` with score 0 for a null text, one without a letter, and an empty model.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()),
                                           pa.array([score for _, score in found], pa.float64())], ["lang", "score"])

    return predict(text)

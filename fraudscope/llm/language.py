"""Language identification from averaged subword embeddings.

Every run of three and of four bytes of the lower-cased text is a subword, hashed
to a row of an embedding table. A text's vector is the mean of its subwords'
rows, and a linear softmax over it gives the languages' probabilities. Both parts
are trained together by stochastic gradient descent in numpy, on a sample that
takes about ``per_language`` texts of each language; a temperature and a
rejection threshold are then set on sampled texts that training did not see.
For prediction, table and softmax are multiplied out to one row of scores per subword.

A text that is null or has no letter gets ``und`` with score 0. Rows without a
language teach nothing. With no labelled row at all every text gets ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoding import slices

BUCKET_BITS = 16
UNDETERMINED = "und"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32
_LATIN = re.compile("[A-Za-z]")


def subwords(text: bytes) -> np.ndarray:
    """Table rows of all subwords of a text."""
    letters = _LOWER[np.frombuffer(b" " + text + b" ", np.uint8)].astype(np.uint32)
    three = letters[:-2] | letters[1:-1] << 8 | letters[2:] << 16
    four = three[:-1] | letters[3:] << 24
    return np.concatenate([(three * np.uint32(2654435761)) >> (32 - BUCKET_BITS),
                           (four * np.uint32(2246822519)) >> (32 - BUCKET_BITS)])


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter of any script."""
    return bool(text) and (bool(_LATIN.search(text)) or any(map(str.isalpha, text)))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """One row of scores per subword, a bias, and what calibration found."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        """Scores of a whole text, averaged over pieces that fit in memory."""
        data, total, n = text.encode(), np.zeros(len(self.languages)), 0
        for at in range(0, len(data), 1 << 20):
            rows = subwords(data[at:at + (1 << 20) + 3])
            total += np.bincount(rows, minlength=len(self.scores)) @ self.scores if len(rows) > 1 << 17 \
                else self.scores[rows].sum(axis=0)
            n += len(rows)
        return total / n + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its calibrated probability."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        p = _softmax(self.logits(text) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def fit(texts: list[str], languages: list[str], dimensions: int = 16, steps: int = 16_000, rate: float = 0.5,
        accepted_share: float = 0.99, seed: int = 3) -> LanguageModel:
    """Train on four fifths of the texts and calibrate on the rest.

    The threshold is the score that ``accepted_share`` of the rightly labelled
    calibration texts reach.
    """
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    rows = [np.unique(subwords(t.encode()), return_counts=True) for t in texts]
    wanted = np.array([names.index(x) for x in languages], int)
    table = random.normal(0, 0.1, (1 << BUCKET_BITS, dimensions))
    linear, bias = np.zeros((dimensions, len(names))), np.zeros(len(names))
    order = random.permutation(len(texts))
    held, seen = order[:len(order) // 5], order[len(order) // 5:]
    epochs = -(-steps // len(seen))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(seen):
            index, count = rows[i]
            share = count / count.sum()
            mean = share @ table[index]
            error = _softmax(mean @ linear + bias)
            error[wanted[i]] -= 1
            back = linear @ error
            linear -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            # A row moves by its share of the text, scaled up so that rare subwords learn as well.
            table[index] -= step * np.outer(np.sqrt(share), back)
    model = LanguageModel(names, (table @ linear).astype(np.float32), bias)
    if len(held):
        logits = np.array([(rows[i][1] / rows[i][1].sum()) @ model.scores[rows[i][0]] + bias for i in held])
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), wanted[held]] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 5, 41), key=loss))
        p = _softmax(logits / model.temperature)
        right = p.max(axis=1)[p.argmax(axis=1) == wanted[held]]
        model.threshold = float(np.quantile(right, 1 - accepted_share)) if len(right) else 0.0
    return model


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          per_language: int = 1000, max_languages: int = 200) -> LanguageModel:
    """Fit on about ``per_language`` labelled texts of each of the ``max_languages`` most frequent languages.

    Texts are drawn by a hash of their id, so the sample does not depend on partitions.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & (F.length(text) > 0))
    counts = known.groupBy(lang).count().orderBy(F.desc("count"), lang).limit(max_languages).collect()
    if not counts:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0))
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_language / r[1]))])
    sample = sorted(tuple(r) for r in known.where(draw < share[F.col(lang)]).select(key, text, lang).collect())
    return fit([r[1] for r in sample], [r[2] for r in sample])


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, accepted) of every row; not ``accepted`` below the calibrated threshold."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shipped.value.predict(x) for x in batch.column(1).to_pylist()]
            langs, scores = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                pa.array([x != UNDETERMINED and s >= shipped.value.threshold for x, s in found])],
                names=["doc_id", "lang_pred", "score", "accepted"])

    return (docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(predict, "doc_id bigint, lang_pred string, score double, accepted boolean"))

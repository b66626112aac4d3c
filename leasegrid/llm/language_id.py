"""Language of texts: first the family, then the language within it.

Texts become counts of byte trigrams over letters. A linear support vector machine
per family picks the family; within one, machines for each two of its languages
vote, as these differ in other trigrams than families do. All are trained here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasegrid.llm import words
from leasegrid.llm.samples import sampled

#: Families of common languages by ISO 639-1 code. A code not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "austronesian": "id jv ms tl",
}
UNDETERMINED = "und"
BUCKETS = 4096
#: Documents that training reads of each language. Their features come to the driver.
TRAINING_DOCUMENTS = 400
#: Rows whose counts are held at a time.
ROWS = 256

_LETTER = words.byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def family(language: str) -> str:
    code = language.lower().split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), language)


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """Unit vectors of trigram counts, some rows at a time; a text without letters has zeros.

    Everything but letters is one gap. Upper case counts as lower case in ASCII
    and in the Latin letters of two bytes that start with 0xC3.
    """
    fold = np.where(_LETTER, np.arange(256), 0x20).astype(np.uint8)
    fold[ord("A"):ord("Z") + 1] += 32
    for chunk in words.chunks(column):
        data = fold[chunk.data]
        accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
        data[accented] += 0x20
        row = np.repeat(np.arange(len(chunk.offsets) - 1), np.diff(chunk.offsets))
        keep = np.ones(len(data), bool)
        keep[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
        data, row = data[keep].astype(np.uint32), row[keep]
        mixed = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D))
        mixed = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        whole = row[2:] == row[:-2]
        bucket, row = mixed[whole], row[:-2][whole]
        for first in range(0, len(chunk.offsets) - 1, ROWS):
            many = min(ROWS, len(chunk.offsets) - 1 - first)
            part = slice(*np.searchsorted(row, [first, first + many]))
            counts = np.bincount((row[part] - first) * BUCKETS + bucket[part], minlength=many * BUCKETS)
            counts = np.sqrt(counts.reshape(many, BUCKETS).astype(np.float32))
            yield counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def support_vector_machine(x: np.ndarray, positive: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights (the last is the bias) of a linear machine with squared hinge loss.

    Both sides weigh the same. Accelerated gradient descent, no randomness.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    weights = np.zeros(x.shape[1], np.float32)
    ahead = weights
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.24 * (1e-4 * ahead - 2 * x.T @ (share * y * slack))
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return weights


class Classifier:
    """Machines for families, and for each two languages of a family."""

    def __init__(self, x: np.ndarray, languages: list[str]) -> None:
        known = np.array(languages, object)
        families = np.array([family(name) for name in languages], object)
        self.families = {f: sorted(set(known[families == f])) for f in sorted(set(families))}
        self.first = {f: support_vector_machine(x, families == f) for f in self.families} if len(self.families) > 1 else {}
        self.second = {}
        for members in self.families.values():
            for a, b in combinations(members, 2):
                rows = (known == a) | (known == b)
                self.second[a, b] = support_vector_machine(x[rows], known[rows] == a)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Languages and scores from 0 to 1: the least certain of the decisions on the way."""
        certain = lambda margin: 1 / (1 + np.exp(-4 * margin))
        names, score = list(self.families), np.ones(len(x))
        chosen = np.zeros(len(x), int)
        if self.first:
            margins = np.stack([x @ w[:-1] + w[-1] for w in self.first.values()], 1)
            chosen, score = margins.argmax(1), certain(margins.max(1))
        out = np.empty(len(x), object)
        for number, name in enumerate(names):
            rows, members = np.flatnonzero(chosen == number), self.families[name]
            votes = np.zeros((len(rows), len(members)))
            for (i, a), (j, b) in combinations(enumerate(members), 2):
                margin = x[rows] @ self.second[a, b][:-1] + self.second[a, b][-1]
                # A vote each; margins only decide between equal numbers of votes.
                votes[:, i] += (margin > 0) + 1e-3 * np.tanh(margin)
                votes[:, j] += (margin <= 0) - 1e-3 * np.tanh(margin)
                score[rows] = np.minimum(score[rows], certain(np.abs(margin)))
            out[rows] = np.array(members, object)[votes.argmax(1)]
        return out, score


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row.astype(np.float16).tobytes() for part in features(batch["text"]) for row in part]
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(rows, pa.binary())], ["lang", "features"])


def train(docs: DataFrame) -> Classifier | None:
    """A classifier of the languages in ``lang``, from ``TRAINING_DOCUMENTS`` of each.

    Null languages and texts are skipped; without any others there is none.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang")
    sample = sampled(known, "lang", TRAINING_DOCUMENTS)
    rows = docs.select("doc_id", "lang", "text").join(F.broadcast(sample.distinct()), ["doc_id", "lang"])
    rows = sorted(map(tuple, rows.select("lang", "text").mapInArrow(_trigrams, "lang string, features binary").collect()))
    if not rows:
        return None
    x = np.stack([np.frombuffer(f, np.float16) for _, f in rows]).astype(np.float32)
    return Classifier(x, [lang for lang, _ in rows])


def _has_letter(column: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    ascii_letter = words.byte_class((0x41, 0x5A), (0x61, 0x7A))
    found = []
    for chunk in words.chunks(column):
        sums = np.concatenate([[0], np.cumsum(ascii_letter[chunk.data])])
        found.append(np.diff(sums[chunk.offsets]) > 0)
    found = np.concatenate([np.zeros(0, bool), *found])
    for row in np.flatnonzero(~found):
        found[row] = any(map(str.isalpha, column[int(row)].as_py() or ""))
    return found


def _predict(classifier: Classifier | None) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = _has_letter(batch["text"])
            names, scores = np.full(len(known), UNDETERMINED, object), np.zeros(len(known))
            if classifier and len(known):
                found = [classifier.predict(x) for x in features(batch["text"])]
                names[known] = np.concatenate([f[0] for f in found])[known]
                scores[known] = np.concatenate([f[1] for f in found])[known]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return predict


def languages(docs: DataFrame, classifier: Classifier | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    A text that is null or has no letter is ``und`` with score 0.
    """
    return docs.select("doc_id", "text").mapInArrow(_predict(classifier), "doc_id long, lang_pred string, score double")


def languages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the ``documents`` table; every fourth document or so is held out of training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = languages(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

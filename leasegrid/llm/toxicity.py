"""Toxic documents by a bidirectional gated recurrent network.

The network reads windows of ``WINDOW`` words that overlap by half and cover the
whole text. Each word enters with learned vectors, one for the word and one for each
short run of characters in its beginning, and with rates: how much more often the
word, and the runs of characters in all of it, stand in toxic documents. So altered
spellings and compounds count. Attention weighs the states of both directions into
one score per window; a document scores as its worst window.

Training is plain numpy on a bounded sample, all of which trains the network. It is
dealt into parts, and each part's rates come from the other parts, so that the
network sees rates as they will be for new texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from leasegrid.llm import words
from leasegrid.llm.samples import hash_order, sampled

WINDOW = 32
STRIDE = WINDOW // 2
STATES = 8
#: Bytes in short and long runs of characters.
RUNS = (4, 7)
RATES = 2 + len(RUNS)
#: Length of the learned vectors, and how many a word has: its own and those of its first runs.
VECTOR = 4
PIECES = 8
VECTOR_BITS = 16
INPUTS = RATES + VECTOR
BUCKET_BITS = 18
#: Strength of the assumption that a word or run says nothing, in documents.
DOUBT = 4
#: Parts of the sample that take their rates from the others.
PARTS = 5
#: Labelled documents that training reads of either class, and bytes of text after which it takes no more.
TRAINING_DOCUMENTS = 2500
TRAINING_BYTES = 12_000_000
EPOCHS = 30
#: Step size of the learned vectors.
VECTOR_RATE = 0.001
TOXIC_FROM = 0.7
#: Windows scored at a time.
BATCH = 8192


def _texts(column: pa.Array) -> Iterator[words.Chunk]:
    """Chunks of a text column with a space after every text, so that no run goes on into the next."""
    return words.chunks(pc.binary_join_element_wise(pc.fill_null(column, ""), "", " "))


def _buckets(chunk: words.Chunk) -> tuple[words.Words, list[np.ndarray]]:
    """A chunk's words, with the buckets of the words and of the runs from before every byte.

    A run ends with its word.
    """
    found = words.words(chunk, words.ALPHANUMERIC)
    letters = np.where(words.ALPHANUMERIC[chunk.data], chunk.data | 0x20, 0).astype(np.uint32)
    padded = np.concatenate([[np.uint32(0)], letters, np.zeros(max(RUNS), np.uint32)])
    run, inside, out = np.zeros(len(letters), np.uint32), np.ones(len(letters), np.uint32), []
    for i in range(max(RUNS)):
        letter = padded[i:i + len(letters)]
        if i:
            inside = inside * (letter > 0)
        run = (run + letter * inside) * np.uint32(0x9E3779B1)
        run ^= run >> np.uint32(15)
        if i + 1 in RUNS:
            out.append((run * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS))
    return found, [(found.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), *out]


def _pieces(found: words.Words, own: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Numbers of the learned vectors of every word; 0 stands for none."""
    at = found.starts[:, None] + np.arange(PIECES - 1)
    runs = np.where(at < found.ends[:, None], runs[np.minimum(at, len(runs) - 1)] >> (BUCKET_BITS - VECTOR_BITS), 0)
    return np.hstack([own[:, None] >> (BUCKET_BITS - VECTOR_BITS), runs]).astype(np.uint16)


def occurrences(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Clean and toxic documents that each word and run stands in."""
    seen = np.zeros((1 + len(RUNS), 2, 1 << BUCKET_BITS), np.float32)
    for text, label in zip(texts, toxic, strict=True):
        for chunk in _texts(pa.array([text])):
            for table, buckets in zip(seen, _buckets(chunk)[1], strict=True):
                table[int(label), np.unique(buckets)] += 1
    return seen


class Tables:
    """How much more often words and runs stand in toxic documents, as log ratios."""

    def __init__(self, seen: np.ndarray, toxic: np.ndarray) -> None:
        totals = np.bincount(toxic.astype(int), minlength=2)[:, None] + 1e-9
        rates = (seen + DOUBT * totals / totals.sum()) / totals
        self.words, *self.runs = np.log(rates[:, 1] / rates[:, 0]).astype(np.float32)

    def inputs(self, chunk: words.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rates and pieces of every word of a chunk, and each row's first word."""
        found, (own, *runs) = _buckets(chunk)
        out = np.zeros((len(own), RATES), np.float32)
        if not len(own):
            return out, np.zeros((0, PIECES), np.uint16), found.offsets
        out[:, 0] = self.words[own]
        edges = np.stack([found.starts, found.ends], 1).ravel()
        for i, (table, buckets) in enumerate(zip(self.runs, runs, strict=True)):
            values = np.append(table[buckets], np.float32(0))
            out[:, 1 + i] = np.maximum.reduceat(values, edges)[::2]
        out[:, -1] = np.add.reduceat(values, edges)[::2] / (found.ends - found.starts)
        return out, _pieces(found, own, runs[0]), found.offsets


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words, ends and rows of overlapping windows that cover each row's words.

    The last words stand in two windows as well, the second one a short one.
    """
    many = -(-np.diff(offsets) // STRIDE)
    row = np.repeat(np.arange(len(many)), many)
    number = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
    starts = offsets[row] + number * STRIDE
    return starts, np.minimum(starts + WINDOW, offsets[row + 1]), row


def gather(inputs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and presence of words, by place in the window, then window."""
    at = starts + np.arange(WINDOW)[:, None]
    there = (at < ends)[..., None]
    return inputs[np.minimum(at, len(inputs) - 1)] * there, there.astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Two gated recurrent layers in opposite directions with attention pooling."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.4, shape).astype(np.float32)
        self.weights = {f"{part}{way}": draw(*shape) for way in (0, 1) for part, shape in (
            ("input", (INPUTS, 3 * STATES)), ("state", (STATES, 3 * STATES)), ("bias", (3 * STATES,)))}
        self.weights |= {"attention": draw(2 * STATES), "output": draw(2 * STATES), "offset": draw(1)}

    def _read(self, way: int, x: np.ndarray, there: np.ndarray, kept: list | None) -> np.ndarray:
        """States after each word, reading forwards (0) or backwards (1)."""
        own, recurrent, bias = (self.weights[f"{part}{way}"] for part in ("input", "state", "bias"))
        entering = x @ own + bias
        state = np.zeros((x.shape[1], STATES), np.float32)
        states = np.empty((len(x), *state.shape), np.float32)
        for t in range(len(x))[::-1 if way else 1]:
            from_state = state @ recurrent
            gates = _sigmoid(entering[t, :, :2 * STATES] + from_state[:, :2 * STATES])
            keep, reset = gates[:, :STATES], gates[:, STATES:]
            new = np.tanh(entering[t, :, 2 * STATES:] + reset * from_state[:, 2 * STATES:])
            if kept is not None:
                kept.append((t, state, keep, reset, new, from_state[:, 2 * STATES:]))
            state = state + there[t] * (1 - keep) * (new - state)
            states[t] = state
        return states

    def _attend(self, states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = states @ self.weights["attention"] - 1e9 * (1 - there[..., 0])
        share = np.exp(share - share.max(0))
        share /= share.sum(0)
        return share, np.einsum("tw,tws->ws", share, states)

    def score(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Log-odds of each window."""
        states = np.concatenate([self._read(way, x, there, None) for way in (0, 1)], 2)
        return self._attend(states, there)[1] @ self.weights["output"] + self.weights["offset"]

    def gradients(self, x: np.ndarray, there: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over windows, by weight and for the ``words`` that enter."""
        kept: tuple[list, list] = ([], [])
        states = np.concatenate([self._read(way, x, there, kept[way]) for way in (0, 1)], 2)
        share, pooled = self._attend(states, there)
        error = (_sigmoid(pooled @ self.weights["output"] + self.weights["offset"]) - toxic) / len(toxic)
        out = {"output": error @ pooled, "offset": error.sum(keepdims=True)}
        back = error[:, None] * self.weights["output"]
        pull = share * np.einsum("tws,ws->tw", states - pooled, back)
        out["attention"] = np.einsum("tw,tws->s", pull, states)
        onto = share[..., None] * back + pull[..., None] * self.weights["attention"]
        out["words"] = np.zeros_like(x)
        for way in (0, 1):
            own, recurrent = self.weights[f"input{way}"], self.weights[f"state{way}"]
            to_input, to_state = np.zeros((INPUTS, 3 * STATES)), np.zeros((STATES, 3 * STATES))
            to_bias, behind = np.zeros(3 * STATES), np.zeros((x.shape[1], STATES))
            for t, state, keep, reset, new, proposed in reversed(kept[way]):
                behind = behind + onto[t, :, way * STATES:(way + 1) * STATES]
                moved = there[t] * behind
                d_new = moved * (1 - keep) * (1 - new * new)
                d_keep = moved * (state - new) * keep * (1 - keep)
                d_reset = d_new * proposed * reset * (1 - reset)
                entering = np.hstack([d_keep, d_reset, d_new])
                recurred = np.hstack([d_keep, d_reset, d_new * reset])
                to_input += x[t].T @ entering
                out["words"][t] += entering @ own.T
                to_state += state.T @ recurred
                to_bias += entering.sum(0)
                behind = behind - moved * (1 - keep) + recurred @ recurrent.T
            out |= {f"input{way}": to_input, f"state{way}": to_state, f"bias{way}": to_bias}
        return out


class Adam:
    """Steps down a gradient, scaled by its usual size."""

    def __init__(self, weight: np.ndarray, rate: float) -> None:
        self.weight, self.rate, self.steps = weight, rate, 0
        self.mean, self.square = np.zeros_like(weight), np.zeros_like(weight)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient * gradient - self.square)
        size = np.sqrt(self.square / (1 - 0.999**self.steps)) + 1e-8
        self.weight -= (self.rate * (self.mean / (1 - 0.9**self.steps)) / size).astype(self.weight.dtype)


class Classifier:
    """Rates, learned vectors and a trained network."""

    def __init__(self, texts: list[str], toxic: np.ndarray, prior: float) -> None:
        self.prior, self.network = prior, Network()
        self.vectors = np.zeros((1 << VECTOR_BITS, VECTOR), np.float32)
        part = np.where(toxic, np.cumsum(toxic), np.cumsum(1 - toxic)) % PARTS  # each has its share of either class
        members = [np.flatnonzero(part == i) for i in range(PARTS)]
        seen = [occurrences([texts[i] for i in rows], toxic[rows]) for rows in members]
        total = sum(seen)
        self.tables = Tables(total, toxic)
        read, first = [], 0
        for rows, own in zip(members, seen, strict=True):
            others = Tables(total - own, toxic[part != part[rows[0]]]) if len(rows) else self.tables
            for chunk in _texts(pa.array([texts[i] for i in rows], pa.string())):
                rates, pieces, offsets = others.inputs(chunk)
                starts, ends, row = windows(offsets)
                read.append((rates, pieces, starts + first, ends + first, rows[row + chunk.first]))
                first += len(rates)
        if first:
            self._train(*map(np.concatenate, zip(*read, strict=True)), toxic)

    def _train(self, rates: np.ndarray, pieces: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> None:
        weights = {k: Adam(w, 0.01) for k, w in self.network.weights.items()}
        vectors, rng = Adam(self.vectors, VECTOR_RATE), np.random.default_rng(1)
        by_row = np.argsort(row, kind="stable")
        starts, ends, row = starts[by_row], ends[by_row], row[by_row]
        last = np.append(np.flatnonzero(np.diff(row)), len(row) - 1)
        # The window with the highest rates stands for its document at first,
        # later the one that the network itself finds worst.
        sums = np.concatenate([[0], np.cumsum(np.maximum(rates.sum(1), 0), dtype=float)])
        worst = sums[ends] - sums[starts]
        for epoch in range(EPOCHS):
            if epoch and epoch % 10 == 0:
                worst = self._score(self._inputs(rates, pieces), starts, ends)
            best = np.lexsort((worst, row))[last]
            for part in np.array_split(rng.permutation(best), max(8, len(best) // 256)):
                at = np.minimum(starts[part] + np.arange(WINDOW)[:, None], len(rates) - 1).ravel()
                # Half of the words go without their vectors, as words that training never saw.
                numbers = pieces[at] * (rng.random((len(at), 1)) < 0.5)
                words_there = self._inputs(rates[at], numbers)
                x, there = gather(words_there.reshape(WINDOW, -1, INPUTS).swapaxes(0, 1).reshape(-1, INPUTS),
                                  np.arange(len(part)) * WINDOW, np.arange(len(part)) * WINDOW + ends[part] - starts[part])
                # Mirrored windows count too: a word tells as much at either end.
                found = self.network.gradients(*(np.concatenate([v, v[::-1]], 1) for v in (x, there)), np.tile(toxic[row[part]], 2))
                onto = found.pop("words")[..., RATES:]
                onto = ((onto[:, :len(part)] + onto[::-1, len(part):]) * there).reshape(-1, VECTOR)
                for name, gradient in found.items():
                    weights[name].step(gradient)
                vectors.step(np.stack([np.bincount(numbers.ravel(), np.repeat(g, PIECES), 1 << VECTOR_BITS) for g in onto.T], 1))
                self.vectors[0] = 0

    def _inputs(self, rates: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Rates of words, and the sum of their learned vectors."""
        return np.hstack([rates, sum(self.vectors[piece] for piece in pieces.T)])

    def _score(self, inputs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.concatenate([self.network.score(*gather(inputs, starts[i:i + BATCH], ends[i:i + BATCH]))
                               for i in range(0, len(starts), BATCH)])

    def rate(self, column: pa.Array) -> np.ndarray:
        """Scores from 0 to 1 of whole texts; a text without words scores the labels' share of toxic ones."""
        out = np.full(len(column), self.prior)
        for chunk in _texts(column):
            rates, pieces, offsets = self.tables.inputs(chunk)
            inputs = self._inputs(rates, pieces)
            starts, ends, row = windows(offsets)
            worst = np.full(len(offsets) - 1, -np.inf)
            for i in range(0, len(row), BATCH):
                part = slice(i, i + BATCH)
                x, there = gather(inputs, starts[part], ends[part])
                for order in (1, -1):  # as trained: a word tells as much at either end
                    np.maximum.at(worst, row[part], self.network.score(x[::order], there[::order]))
            read = np.flatnonzero(worst > -np.inf)
            out[chunk.first + read] = _sigmoid(worst[read])
        return out


def train(docs: DataFrame, labels: DataFrame) -> Classifier | None:
    """A classifier of ``labels.toxic`` (0 or 1); none if either class is missing."""
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    sample = sampled(known, "toxic", TRAINING_DOCUMENTS)
    # Texts of any length take part, until the class has its share of bytes.
    sizes = docs.select("doc_id", F.octet_length("text").alias("bytes")).join(F.broadcast(sample), "doc_id")
    so_far = F.coalesce(F.sum("bytes").over(hash_order("toxic").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sample = sizes.withColumn("_before", so_far).where(F.col("_before") < TRAINING_BYTES).select("doc_id", "toxic").distinct()
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text IS NOT NULL")
    rows = sorted(map(tuple, rows.select(F.xxhash64("doc_id"), "doc_id", "text", "toxic").collect()))
    toxic = np.array([r[3] for r in rows], np.float32)
    if len(set(toxic)) < 2:
        return None
    return Classifier([r[2] for r in rows], toxic, counts[1] / sum(counts.values()))


def _rate(classifier: Classifier | None, score: str) -> Callable:
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = classifier.rate(batch["text"]) if classifier else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, score])

    return rate


def rated(docs: DataFrame, classifier: Classifier | None, score: str = "score") -> DataFrame:
    """``docs`` (``text`` and any other columns) with the new column ``score``; without a classifier it is 0."""
    schema = StructType([*docs.schema.fields, StructField(score, DoubleType())])
    return docs.mapInArrow(_rate(classifier, score), schema)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score as toxic."""
    score = "score"
    while score in docs.columns:
        score += "_"
    found = rated(docs, train(docs.where(~_held_out()), labels), score)
    return found.where(F.col(score) < TOXIC_FROM).drop(score)


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the ``documents`` table; every third document or so is held out of training."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    classifier = train(docs.where(~_held_out()), labels.where(~_held_out()))
    return rated(docs.select("doc_id", "text"), classifier).select(
        "doc_id", _held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))

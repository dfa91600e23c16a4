"""Toxic texts, found by a small recurrent network that reads every stretch of a text.

A word enters the network as the evidence that it and its character sequences gave
in labelled texts, so that a new form of a known insult is understood too.  Gated
recurrent units read a window of words in both directions, attention picks the words
that matter, and the worst window decides about the text.  The network is trained
here with numpy on a bounded sample of the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studiobook.llm.tables import read, whole_text

#: Labelled texts that the network learns from at most, about: toxic and other ones.
TOXIC_TEXTS, OTHER_TEXTS = 1500, 3000
#: A longer text teaches by one stretch of so many characters; scoring reads all of it.
TAUGHT_CHARACTERS = 20_000
#: Words in a window, and between the starts of two windows.
WINDOW, STEP = 48, 32
#: Recurrent units in each direction, and size of the attention layer.
UNITS, ATTENTION = 12, 8
#: Slots for the hashes of words and of their character sequences.
SLOTS = 1 << 19
#: Character sequences of these lengths are looked at, word ends marked.
SEQUENCES = (3, 4, 5)
INPUTS = len(SEQUENCES) + 4
#: Words whose inputs a task remembers.
REMEMBERED_WORDS = 300_000
#: Parts into which the sample is dealt: a text's inputs come from the other parts.
FOLDS = 4
PREDICTED_FROM = 0.5

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F], dtype=np.uint64)


def word_slots(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the character sequences that start at each byte of the words.

    Returns one row per length in SEQUENCES and a last row for whole words, -1 where
    a sequence would leave its word, and the place where each word starts.
    """
    marked = [b"<" + w.strip(".,;:!?\"'()").encode("utf-8", "surrogatepass")[:200] + b">>>" for w in words]
    sizes = np.array([len(m) for m in marked])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    data = np.frombuffer(b"".join(marked) + bytes(max(SEQUENCES)), np.uint8).astype(np.uint64) + np.uint64(1)
    left = np.repeat(ends, sizes) - np.arange(len(data) - max(SEQUENCES))
    out = np.full((len(SEQUENCES) + 1, len(left)), -1, dtype=np.int64)
    rolled = np.zeros(len(left), dtype=np.uint64)
    for i in range(max(SEQUENCES)):
        rolled = rolled + data[i:i + len(left)] * _FACTORS[i]
        if i + 1 in SEQUENCES:
            slots = ((rolled ^ (rolled >> np.uint64(29))) * _FACTORS[0] >> np.uint64(40)) % np.uint64(SLOTS)
            row = SEQUENCES.index(i + 1)
            out[row] = np.where(left > i, slots, -1)
    place = (np.arange(len(left)) - np.repeat(starts, sizes)).astype(np.uint64)
    mixed = (data[:len(left)] + place * _FACTORS[1]) * _FACTORS[2]
    whole = np.add.reduceat(mixed ^ (mixed >> np.uint64(31)), starts)
    out[-1, starts] = (whole * _FACTORS[3] >> np.uint64(40)) % np.uint64(SLOTS)
    return out, starts


def word_inputs(words: list[str], evidence: np.ndarray) -> np.ndarray:
    """What the network sees of each word."""
    if len(words) > 10_000:
        return np.concatenate([word_inputs(words[i:i + 10_000], evidence) for i in range(0, len(words), 10_000)])
    if not words:
        return np.zeros((0, INPUTS), np.float32)
    slots, starts = word_slots(words)
    values = np.where(slots >= 0, evidence[slots], np.float32(-9))
    strongest = np.maximum.reduceat(values, starts, axis=1)
    known = np.where(slots[0] >= 0, values[0], 0)
    count = np.maximum(1, np.add.reduceat((slots[0] >= 0).astype(np.float32), starts))
    length = np.diff(np.append(starts, slots.shape[1])) - 4
    return np.stack([*strongest, np.add.reduceat(known, starts) / count, np.minimum(length, 20) / 20,
                     np.ones(len(words))], axis=1).astype(np.float32)


def evidence_of(with_toxic: np.ndarray, with_other: np.ndarray, share: float) -> np.ndarray:
    """How many more toxic texts hold a slot than chance explains, in deviations."""
    expected = (with_toxic + with_other) * share
    return (np.clip((with_toxic - expected) / np.sqrt(expected + 1), -3, 9) / 3).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def new_network(rng: np.random.Generator) -> dict[str, np.ndarray]:
    def start(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    net = {}
    for way in ("f", "b"):
        net |= {f"W{way}": start(INPUTS, 3 * UNITS), f"U{way}": start(UNITS, 3 * UNITS),
                f"c{way}": np.zeros(3 * UNITS, np.float32)}
    return net | {"A": start(2 * UNITS, ATTENTION), "a": np.zeros(ATTENTION, np.float32),
                  "v": start(ATTENTION), "w": start(2 * UNITS), "o": np.zeros(1, np.float32)}


def _read_one_way(x: np.ndarray, real: np.ndarray, w: np.ndarray, u: np.ndarray, c: np.ndarray,
                  tape: list | None = None) -> np.ndarray:
    """States after each word; x is (words, windows, inputs).  Padding leaves the state empty."""
    length, n, _ = x.shape
    gates = x @ w
    state = np.zeros((n, UNITS), x.dtype)
    states = np.empty((length, n, UNITS), x.dtype)
    for t in range(length):
        back = state @ u + c
        both = _sigmoid(gates[t, :, :2 * UNITS] + back[:, :2 * UNITS])
        keep, reset = both[:, :UNITS], both[:, UNITS:]
        new = np.tanh(gates[t, :, 2 * UNITS:] + reset * back[:, 2 * UNITS:])
        if tape is not None:
            tape.append((state, keep, reset, new, back[:, 2 * UNITS:]))
        state = (new + keep * (state - new)) * real[t]
        states[t] = state
    return states


def read_windows(net: dict, x: np.ndarray, real: np.ndarray, tape: dict | None = None) -> np.ndarray:
    """One number per window, higher for toxic ones."""
    ways = {"f": [], "b": []} if tape is not None else {"f": None, "b": None}
    ahead = _read_one_way(x, real, net["Wf"], net["Uf"], net["cf"], ways["f"])
    back = _read_one_way(x[::-1], real[::-1], net["Wb"], net["Ub"], net["cb"], ways["b"])[::-1]
    states = np.concatenate([ahead, back], axis=2)
    hidden = np.tanh(states @ net["A"] + net["a"])
    weight = np.where(real[..., 0] > 0, hidden @ net["v"], -30)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnk->nk", weight, states)
    if tape is not None:
        tape.update(ways, states=states, hidden=hidden, weight=weight, pooled=pooled)
    return pooled @ net["w"] + net["o"][0]


def _learn_one_way(x, real, u, tape, d_states) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    d_u, d_c = np.zeros_like(u), np.zeros(3 * UNITS, x.dtype)
    d_gates = np.empty((*x.shape[:2], 3 * UNITS), x.dtype)
    carried = np.zeros_like(d_states[0])
    for t in range(len(x) - 1, -1, -1):
        before, keep, reset, new, back_new = tape[t]
        d = (d_states[t] + carried) * real[t]
        d_new = d * (1 - keep) * (1 - new * new)
        d_keep = d * (before - new) * keep * (1 - keep)
        d_reset = d_new * back_new * reset * (1 - reset)
        d_gates[t] = np.concatenate([d_keep, d_reset, d_new], axis=1)
        d_back = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
        d_u += before.T @ d_back
        d_c += d_back.sum(axis=0)
        carried = d * keep + d_back @ u.T
    return np.einsum("tni,tnk->ik", x, d_gates), d_u, d_c


def gradients(net: dict, x: np.ndarray, real: np.ndarray, toxic: np.ndarray) -> tuple[float, dict]:
    """Mean logistic loss over the windows, and its gradient for every part of the network."""
    tape: dict = {}
    score = read_windows(net, x, real, tape)
    loss = float(np.mean(np.logaddexp(0, score) - toxic * score))
    d_score = ((_sigmoid(score) - toxic) / len(toxic)).astype(x.dtype)
    states, hidden, weight = tape["states"], tape["hidden"], tape["weight"]
    d_pooled = d_score[:, None] * net["w"]
    d_weight = np.einsum("tnk,nk->tn", states, d_pooled)
    d_raw = weight * (d_weight - (weight * d_weight).sum(axis=0))
    d_hidden = d_raw[..., None] * net["v"] * (1 - hidden * hidden)
    d_states = weight[..., None] * d_pooled + d_hidden @ net["A"].T
    out = {"w": tape["pooled"].T @ d_score, "o": np.array([d_score.sum()]),
           "v": np.einsum("tnk,tn->k", hidden, d_raw), "A": np.einsum("tns,tnk->sk", states, d_hidden),
           "a": d_hidden.sum(axis=(0, 1))}
    for way, turned in (("f", 1), ("b", -1)):
        part = d_states[..., :UNITS] if way == "f" else d_states[..., UNITS:]
        out[f"W{way}"], out[f"U{way}"], out[f"c{way}"] = _learn_one_way(
            x[::turned], real[::turned], net[f"U{way}"], tape[way], part[::turned])
    return loss, out


def fit_network(x: np.ndarray, real: np.ndarray, toxic: np.ndarray, rounds: int = 12,
                batch: int = 128, seed: int = 1) -> dict[str, np.ndarray]:
    """Train on windows (words, windows, inputs) by gradient steps of adapted size."""
    rng = np.random.default_rng(seed)
    net = new_network(rng)
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    step = 0
    for _ in range(max(rounds, min(200, -(-400 * batch // len(toxic))))):
        order = rng.permutation(len(toxic))
        for start in range(0, len(order), batch):
            rows, step = order[start:start + batch], step + 1
            for name, d in gradients(net, x[:, rows], real[:, rows], toxic[rows])[1].items():
                mean[name] += 0.1 * (d - mean[name])
                square[name] += 0.001 * (d * d - square[name])
                rate = 0.01 * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                net[name] -= (rate * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
    return net


def windows_of(ids: np.ndarray) -> np.ndarray:
    """Overlapping windows over a text's word numbers, -1 behind its end."""
    count = max(1, -(-(len(ids) - WINDOW) // STEP) + 1)
    padded = np.full((count - 1) * STEP + WINDOW, -1, np.int64)
    padded[:len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP]


class _Words(dict):
    """Numbers of words; new ones wait in a list until their inputs are computed."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


@dataclass(frozen=True)
class ToxicityModel:
    """The trained network, the evidence behind its inputs, and the final scale."""

    net: dict
    evidence: np.ndarray
    scale: tuple[float, float]

    def scores(self, batches: Iterator[list[str]]) -> Iterator[list[float]]:
        """Score every text of every batch from 0 to 1; a text without words scores 0."""
        words, inputs = _Words(), np.zeros((0, INPUTS), np.float32)
        for texts in batches:
            if len(words) > REMEMBERED_WORDS:
                words, inputs = _Words(), inputs[:0]
            ids = [np.fromiter(map(words.__getitem__, t.lower().split()), np.int64) for t in texts]
            inputs = np.concatenate([inputs, word_inputs(words.new, self.evidence)])
            words.new = []
            out = np.zeros(len(texts))
            spoken = [i for i, found in enumerate(ids) if len(found)]
            if spoken:
                windows = [windows_of(ids[i]) for i in spoken]
                worst = np.maximum.reduceat(self._read(np.concatenate(windows), inputs), np.cumsum(
                    [0, *map(len, windows[:-1])]))
                out[spoken] = _sigmoid(self.scale[0] * worst + self.scale[1])
            yield out.tolist()

    def _read(self, windows: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        return np.concatenate([read_windows(self.net, *_network_input(part, inputs))
                               for part in np.array_split(windows, -(-len(windows) // 512))])


def _network_input(windows: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    turned = windows.T
    real = (turned >= 0)[..., None].astype(np.float32)
    return inputs[turned] * real, real


def _fit_scale(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn the worst window into a probability for the text."""
    slope, offset = 1.0, 0.0
    for _ in range(500):
        miss = _sigmoid(slope * worst + offset) - toxic
        slope = min(5.0, max(0.05, slope - 0.3 * float(np.mean(miss * worst)) / (1 + float(np.mean(worst ** 2)))))
        offset -= 1.0 * float(np.mean(miss))
    return slope, offset


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel | None:
    """Train on labelled texts; None unless there are texts of both kinds.

    The inputs of a text rest on the evidence of the other texts only.  A toxic
    text is first taught by its window of most evidence, then by the one that the
    network finds worst; other texts by their worst and by further windows.
    """
    said = [(t.lower().split(), int(y)) for t, y in zip(texts, toxic, strict=True)]
    said = [(w, y) for w, y in said if w]
    marks = np.array([y for _, y in said], np.float32)
    if len(set(marks.tolist())) < 2:
        return None
    words = _Words()
    ids = [np.fromiter(map(words.__getitem__, w), np.int64) for w, _ in said]
    counts = np.zeros((FOLDS, 2, SLOTS), np.float32)
    for i, (said_words, _) in enumerate(said):
        held = np.unique(word_slots(sorted(set(said_words)))[0])
        counts[i % FOLDS, int(marks[i]), held[held >= 0]] += 1
    total, share = counts.sum(axis=0), float(marks.mean())
    inputs = np.concatenate([word_inputs(words.new, evidence_of(total[1] - c[1], total[0] - c[0], share))
                             for c in counts])
    # A text's words are looked up among the inputs that leave out its own part.
    cut = [windows_of(found) for found in ids]
    sizes = np.array([len(c) for c in cut])
    fold = np.repeat(np.arange(len(cut)) % FOLDS, sizes)[:, None]
    windows = np.concatenate(cut)
    windows = np.where(windows >= 0, windows + fold * len(words), -1)
    first = np.cumsum(sizes) - sizes
    text_of = np.repeat(np.arange(len(cut)), sizes)
    rng = np.random.default_rng(7)

    def rank_windows(net: dict | None) -> np.ndarray:
        found = []
        for part in np.array_split(windows, -(-len(windows) // 512)):
            x, real = _network_input(part, inputs)
            found.append(read_windows(net, x, real) if net
                         else x[..., :len(SEQUENCES) + 1].max(axis=2).sum(axis=0))
        return np.concatenate(found)

    def lesson(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        worst = np.lexsort((-rank, text_of))[first]
        others = np.flatnonzero(marks == 0)
        further = first[others] + rng.integers(0, sizes[others], (2, len(others)))
        chosen = np.unique(np.concatenate([worst, further.ravel()]))
        return *_network_input(windows[chosen], inputs), marks[text_of[chosen]]

    net = fit_network(*lesson(rank_windows(None)), rounds=5)
    net = fit_network(*lesson(rank_windows(net)))
    worst = np.maximum.reduceat(rank_windows(net), first)
    return ToxicityModel(net, evidence_of(total[1], total[0], share), _fit_scale(worst, marks))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Train on a bounded sample of the documents that ``labels`` marks (doc_id, toxic).

    The sample is drawn by a hash of doc_id, toxic and other documents apart.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias(
        "toxic")).where("toxic IN (0, 1)")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    bound = F.when(F.col("toxic") == 1, TOXIC_TEXTS / max(1, counts.get(1, 0))).otherwise(
        OTHER_TEXTS / max(1, counts.get(0, 0)))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(10 ** 6)) < bound * 10 ** 6)
    spare = F.greatest(F.length("text") - TAUGHT_CHARACTERS, F.lit(0))
    stretch = F.substring("text", (F.pmod(F.xxhash64("doc_id"), spare + 1) + 1).cast("int"),
                          F.lit(TAUGHT_CHARACTERS))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).join(
        F.broadcast(drawn), "doc_id").select("doc_id", stretch.alias("text"), "toxic").toPandas().sort_values(
            ["doc_id", "text"])
    return fit(rows["text"].tolist(), rows["toxic"].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Score every whole text: doc_id, score, predicted.

    ``score`` is the probability that the text is toxic.  Null texts and texts without
    words score 0, and so do all texts without a ``model``.  Each row stands for
    itself, copies score alike, and other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Array] = []

        def texts() -> Iterator[list[str]]:
            for batch in batches:
                for start in range(0, batch.num_rows, 200):
                    part = batch.slice(start, 200)
                    held.append(part.column("doc_id"))
                    yield part.column("text").to_pylist()

        found = model.scores(texts()) if model else ([0.0] * len(t) for t in texts())
        for scores in found:
            yield pa.RecordBatch.from_arrays([held.pop(), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).mapInArrow(
        score, "doc_id long, score double").withColumn(
            "predicted", (F.col("score") >= PREDICTED_FROM).cast("int"))


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of the documents, chosen by a hash of their id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, from a model that learned from the labels not held out."""
    docs = read(spark, root, "documents")
    model = train(docs, read(spark, root, "labels").where(~is_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted")

"""A text quality classifier trained on the votes of weak labellers.

Several rules of thumb vote on every document or abstain.  Expectation
maximisation over the counts of all vote patterns estimates how reliable each
rule is and how likely a document with a given pattern is good; no labels are
needed.  These probabilities train a linear scorer on hashed text features, which
then scores every document, also those on which the rules disagree or abstain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studiobook.llm.shingles import mixed
from studiobook.llm.tables import read, stored, whole_text

#: Documents on which the linear scorer is trained at most, about.
TRAINING_DOCS = 10_000
#: Length of the hashed feature vector.
FEATURES = 1024
#: A document is kept when its probability of being good is at least this.
KEEP_FROM = 0.5
#: Below so many words, a share of words says little and its rule abstains.
FEW_WORDS = 20


def _byte_classes() -> np.ndarray:
    """Letters by case, digits, spaces and line ends as classes; each mark is one of its own."""
    classes = np.arange(256, dtype=np.int64)
    classes[ord("a"):ord("z") + 1] = classes[128:] = ord("a")
    classes[ord("A"):ord("Z") + 1] = ord("A")
    classes[ord("0"):ord("9") + 1] = ord("0")
    classes[[9, 11, 12]] = ord(" ")
    classes[13] = ord("\n")
    return classes


_CLASSES = _byte_classes()
_LETTERS = [ord("a"), ord("A")]
_CLOSING = [ord("."), ord("!"), ord("?")]
_PLAIN = [ord("a"), ord("A"), ord("0"), ord(" "), ord("\n")]

#: A word as prose has it: letters, then one closing mark at most.
_PROSE_WORD = re.compile(rb"(?<!\S)[A-Za-z\x80-\xff]+[.,;:!?]?(?!\S)")

#: Each rule: what it measures, good up to the first bound, bad from the second on.
#: The rules overlap, so that a poor text of any kind offends several.
RULES = (
    ("share of marks among all characters", 0.06, 0.12),
    ("share of capitals among letters", 0.10, 0.30),
    ("share of words that repeat the word before", 0.05, 0.20),
    ("share of words that repeat any earlier word, beyond what their number explains", 0.35, 0.50),
    ("share of lines that repeat an earlier line", 0.10, 0.40),
    ("share of words that don't look like prose", 0.10, 0.25),
    ("share of words that are a single mark", 0.03, 0.10),
    ("hundreds of words per closing mark", 0.40, 0.80),
)


def measure(text: str) -> tuple[list[float], int, np.ndarray]:
    """The measures of all rules, the number of words, and the byte classes."""
    data = text.encode("utf-8", "surrogatepass")
    classes = _CLASSES[np.frombuffer(data, np.uint8)]
    count = np.bincount(classes, minlength=256)
    size, letters = max(1, len(data)), max(1, count[_LETTERS].sum())
    words = data.split()
    n = max(1, len(words))
    lines = [x for x in data.split(b"\n") if x.strip()]
    expected = 1 - min(1.0, 12 / n ** 0.5)
    return [
        (size - count[_PLAIN].sum()) / size if data else 0.0,
        count[ord("A")] / letters,
        sum(map(eq, words, words[1:])) / n,
        max(0.0, 1 - len(set(words)) / n - expected),
        1 - len(set(lines)) / max(1, len(lines)),
        1 - len(_PROSE_WORD.findall(data)) / n,
        sum(len(w) == 1 and not w.isalnum() for w in words) / n,
        n / 100 / max(1, count[_CLOSING].sum()),
    ], len(words), classes


def votes(measures: list[float], words: int) -> str:
    """One character a rule: + good, - bad, 0 abstains."""
    if words < FEW_WORDS:
        return "0" * len(RULES)
    return "".join("+" if x <= good else "-" if x >= bad else "0"
                   for x, (_, good, bad) in zip(measures, RULES, strict=True))


def features(measures: list[float], words: int, classes: np.ndarray) -> np.ndarray:
    """Hashed shares of byte class trigrams, and the measures in steps.

    They fade for texts of few words, which say little either way.
    """
    out = np.zeros(FEATURES, np.float32)
    if len(classes) > 2:
        codes = (classes[:-2] << 16) | (classes[1:-1] << 8) | classes[2:]
        out += np.bincount(_trigram_slots(codes), minlength=FEATURES) / np.float32(len(codes))
    steps = np.array([(i + 1) * 1000 + min(9, int(x * 20)) for i, x in enumerate(measures)], np.uint64)
    np.add.at(out, (mixed(steps) % np.uint64(FEATURES)).astype(np.int64), np.float32(1))
    return out * np.float32(min(1.0, words / FEW_WORDS))


def _trigram_slots(codes: np.ndarray) -> np.ndarray:
    return ((codes * 0x9E3779B1) >> 12) % FEATURES


@dataclass(frozen=True)
class LabelModel:
    """What expectation maximisation learned: the probability of good per vote
    pattern, and each rule's accuracy on good and on bad documents."""

    posterior: dict[str, float]
    accuracy: np.ndarray


def fit_label_model(patterns: dict[str, int], rounds: int = 100) -> LabelModel:
    """Estimate the rules' accuracies from how often they agree.

    ``patterns`` counts the vote patterns of all documents; there are at most
    3 ** (number of rules) of them.  Rules err independently, given whether a
    document is good.  The start assumes that a
    good document offends hardly any rule, and a bad one about a third of them.
    """
    names = sorted(patterns)
    votes_of = np.array([[{"+": 1, "-": -1, "0": 0}[v] for v in p] for p in names]).reshape(
        len(names), len(RULES))
    weight = np.array([patterns[p] for p in names], float)
    good, bad = votes_of == 1, votes_of == -1
    prior, right = 0.7, np.repeat([[0.98], [0.35]], len(RULES), axis=1)  # on good, on bad ones
    for _ in range(rounds):
        log_good = np.log(prior) + good @ np.log(right[0]) + bad @ np.log(1 - right[0])
        log_bad = np.log(1 - prior) + bad @ np.log(right[1]) + good @ np.log(1 - right[1])
        p = 1 / (1 + np.exp(np.clip(log_bad - log_good, -500, 500)))
        w_good, w_bad = weight * p, weight * (1 - p)
        prior = np.clip((w_good.sum() + 1) / (weight.sum() + 2), 0.01, 0.99)
        right = np.clip(np.array([
            (w_good @ good + 9) / (w_good @ (good | bad) + 10),
            (w_bad @ bad + 3) / (w_bad @ (good | bad) + 10)]), 0.01, 0.999)
    return LabelModel(dict(zip(names, p.tolist(), strict=True)), right)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))


def _vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [votes(*measure(t.as_py())[:2]) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())],
                                         ["doc_id", "votes"])


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            read_ = [measure(t.as_py()) for t in part.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([votes(*m[:2]) for m in read_], pa.string()),
                 pa.array([features(*m) for m in read_], pa.list_(pa.float32()))],
                ["votes", "features"])


@dataclass(frozen=True)
class LinearScorer:
    weights: np.ndarray
    intercept: float

    def score(self, text: str) -> float:
        """Probability that a text is good; 0 for a text without words."""
        m = measure(text)
        if not m[1]:
            return 0.0
        return float(1 / (1 + np.exp(-(features(*m) @ self.weights + self.intercept))))


def train(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> LinearScorer:
    """Fit the label model on the votes of all documents, then the linear scorer.

    The scorer learns from about ``training_docs`` documents drawn by a hash of
    doc_id, each once as good and once as bad, weighted by its probabilities.
    Documents on which every rule abstains teach it nothing and are left out.
    """
    counted = _texts(docs).mapInArrow(_vote_batches, "doc_id long, votes string").groupBy(
        "votes").count().collect()
    counts = {r["votes"]: r["count"] for r in counted}
    silent = "0" * len(RULES)
    heard = {v: n for v, n in counts.items() if v != silent}
    if not heard:
        return LinearScorer(np.zeros(FEATURES), 1.0)
    model = fit_label_model(heard)
    share = min(1.0, training_docs / sum(counts.values()))
    drawn = _texts(docs).where(
        F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(10 ** 6)) < int(share * 10 ** 6) + 1)
    known = docs.sparkSession.createDataFrame(list(model.posterior.items()), "votes string, p double")
    rows = drawn.mapInArrow(_feature_batches, "votes string, features array<float>").join(
        F.broadcast(known), "votes")
    rows = stored(rows, "quality-training").select(
        array_to_vector("features").alias("features"),
        F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("p").alias("weight")),
                          F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("weight"))))
        .alias("as")).select("features", "as.*").where("weight > 0.001").cache()
    if rows.select("label").distinct().count() < 2:
        return LinearScorer(np.zeros(FEATURES), 1.0)
    fitted = LogisticRegression(maxIter=40, regParam=1e-4, weightCol="weight").fit(rows)
    rows.unpersist()
    return LinearScorer(fitted.coefficients.toArray(), float(fitted.intercept))


def classify(docs: DataFrame, scorer: LinearScorer | None = None) -> DataFrame:
    """Score every document: doc_id, score, kept.

    ``score`` is the probability that the text is good.  Null texts and texts
    without words score 0 and are not kept.  Each row stands for itself; other
    columns are ignored.  Without a ``scorer``, one is trained on ``docs``.
    """
    scorer = scorer or train(docs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([scorer.score(t.as_py()) for t in batch.column("text")], pa.float64())],
                ["doc_id", "score"])

    return _texts(docs).mapInArrow(score, "doc_id long, score double").withColumn(
        "kept", F.col("score") >= KEEP_FROM)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with all their columns."""
    scorer = train(docs)

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        return pa.array([scorer.score(t.as_py()) >= KEEP_FROM for t in texts], pa.bool_())

    return docs.where(good(whole_text()))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its quality score and whether it is kept."""
    return classify(read(spark, root, "documents"))

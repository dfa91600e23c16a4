"""Personal data in texts: exact patterns, and candidates judged by boosted trees.

Four patterns with checks (e-mail, IP address, payment card, phone number) are
certain.  Generators with high recall then propose further spans, which may overlap:
numbers with separators, and long keys of letters and digits.  Gradient-boosted trees
score a candidate by its format and the words before it; a threshold per kind, set for
a target precision on examples the trees have not seen, selects the spans to redact.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studiobook.llm.tables import read, whole_text

Span = tuple[int, int, str]

#: The certain kinds, in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
#: The kinds that candidates can add.
ADDED_KINDS = ("number", "secret")
#: Share of selected candidates that must be personal on examples held out from training.
PRECISION = 0.98
#: Made-up examples for training and calibration.
EXAMPLES = 4000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    """The leftmost matches of local@domain.tld, found from each @ outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done, "email"
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def certain_spans(text: str) -> list[Span]:
    """All matches of the four patterns that pass their checks, by start and kind."""
    found = list(_emails(text))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") or "0" for p in m.group().split(".")]
            if all(len(p) <= 3 and int(p) <= 255 for p in parts):
                found.append((m.start(), m.end(), "ip"))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m.group())) <= 19 and _luhn(d):
                found.append((m.start(), m.end(), "card"))
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m.group())) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


_NUMBER_START = re.compile(r"(?<![\w.+-])\(?[0-9]")
_NUMBER_RUN = re.compile(r"[0-9 ()./-]{1,32}")
_NUMBER_END = re.compile(r"[0-9](?![\w-])")
_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+")
_SECRET_WORDS = ("password", "passwd", "secret", "token", "key", "auth", "credential")
_PERSON_WORDS = ("phone", "tel", "call", "mobile", "fax", "card", "account", "iban", "passport", "ssn")
_PLAIN_WORDS = ("order", "version", "page", "chapter", "isbn", "part", "item", "build", "figure", "total")


def _numbers(text: str) -> Iterator[Span]:
    """Every span of 7 to 32 digits and separators with paired brackets, so also
    each number of a list."""
    ends = [m.end() for m in _NUMBER_END.finditer(text)]
    for m in _NUMBER_START.finditer(text):
        digit = m.end() - 1
        last = _NUMBER_RUN.match(text, digit).end()
        for end in ends[bisect_left(ends, digit + 7):bisect_right(ends, last)]:
            for start in {m.start(), digit}:
                if text.count("(", start, end) == text.count(")", start, end):
                    yield start, end, "number"


def candidates(text: str) -> list[Span]:
    """Spans that may be personal; they may overlap each other."""
    if not _DIGIT.search(text):
        return []
    return ([*_numbers(text)]
            + [(m.start(), m.end(), "secret") for m in _KEY.finditer(text)
               if _DIGIT.search(m.group())])


def features(text: str, start: int, end: int, kind: str) -> list[float]:
    """Format of a span and the words just before it."""
    span, before = text[start:end], text[max(0, start - 24):start].lower()
    size = len(span)
    share = {c: span.count(c) / size for c in set(span)}
    digits = sum(c.isdigit() for c in span)
    steps = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:], strict=False))
    groups = re.split("[^0-9]+", span.strip("()"))
    return [
        float(ADDED_KINDS.index(kind)), float(size), digits / size,
        sum(c.isupper() for c in span) / size,
        sum(c in "abcdef0123456789" for c in span) / size,
        -sum(p * math.log2(p) for p in share.values()), steps / size,
        float(len(groups)), float(max(map(len, groups))), float(min(map(len, groups))),
        float("(" in span), float("/" in span), float("." in span),
        float(before[-1:] in ("=", ":", '"', "'")),
        float(any(w in before for w in _SECRET_WORDS)),
        float(any(w in before for w in _PERSON_WORDS)),
        float(any(w in before for w in _PLAIN_WORDS)),
    ]


def made_up_examples(count: int = EXAMPLES, seed: int = 7) -> list[tuple[str, str, bool]]:
    """Texts that end in one candidate, its kind, and whether it is personal.

    All numbers and keys are invented at random; none belongs to anybody.
    """
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    some = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    letters, capitals = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    word = lambda: some(letters, rng.randint(2, 9))
    personal = (
        lambda: ("number", rng.choice(["call ", "tel ", "phone: ", ""]) + f"({digits(3)}) {digits(3)}-{digits(4)}"),
        lambda: ("number", rng.choice(["mobile ", "fax ", "phone "]) + f"{digits(3)}-{digits(3)}-{digits(4)}"),
        lambda: ("number", rng.choice(["ssn ", "passport ", "account "]) + f"{digits(3)}-{digits(2)}-{digits(4)}"),
        lambda: ("secret", rng.choice(["password=", "secret=", "auth: "]) + some("abcdef0123456789", rng.randint(16, 24)) + "7"),
        lambda: ("secret", rng.choice(['token = "', 'key: "', "token="]) + some("abcdef0123456789", rng.randint(32, 64)) + "4"),
        lambda: ("secret", rng.choice(["", "key ", "AWS "]) + some(capitals, 4) + some(capitals + "0123456789", 15) + "5"),
        lambda: ("secret", rng.choice(["", "token "]) + some(letters + capitals + "0123456789", rng.randint(24, 48)) + "3"),
        lambda: ("secret", rng.choice(["", "token=", 'key: "']) + some(letters + capitals + "0123456789+/_-", rng.randint(65, 900)) + "8"),
    )
    plain = (
        lambda: ("number", rng.choice(["order ", "item ", "", "total "]) + digits(rng.randint(7, 13))),
        lambda: ("number", f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}"),
        lambda: ("number", f"{rng.randint(10, 28)}/{rng.randint(10, 12)}/{rng.randint(1900, 2030)}"),
        lambda: ("number", "isbn " + f"978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}"),
        lambda: ("number", " ".join(digits(rng.randint(1, 4)) for _ in range(rng.randint(3, 8)))),
        lambda: ("number", f"{digits(2)}.{digits(2)}.{digits(3)}"),
        lambda: ("number", f"{rng.randint(1900, 1999)} - {rng.randint(2000, 2030)}"),
        lambda: ("secret", "-".join(word() for _ in range(5)) + "-" + digits(1)),
        lambda: ("secret", word() + "/" + "/".join(word() for _ in range(4)) + digits(2)),
        lambda: ("secret", "_".join(word() for _ in range(4)) + "_v" + digits(1) + "000"),
        lambda: ("secret", word() + word() + word() + word() + digits(rng.randint(1, 4))),
        lambda: ("number", digits(rng.randint(14, 19))),
    )
    out = []
    while len(out) < count:
        good = rng.random() < 0.5
        kind, text = rng.choice(personal if good else plain)()
        text = f"{word()} {word()} {text}"
        spans = [s for s in candidates(text) if s[2] == kind and s[1] == len(text)]
        if spans:
            out.append((text, kind, good))
    return out


@dataclass(frozen=True)
class SpanJudge:
    """Boosted trees as nested tuples (feature, threshold, left, right) with
    numbers as leaves, their weights, and the lowest accepted score per kind."""

    trees: tuple
    weights: tuple[float, ...]
    thresholds: dict[str, float]

    def score(self, values: list[float]) -> float:
        total = 0.0
        for tree, weight in zip(self.trees, self.weights, strict=True):
            while isinstance(tree, tuple):
                tree = tree[2] if values[tree[0]] <= tree[1] else tree[3]
            total += weight * tree
        return total

    def select(self, text: str) -> list[Span]:
        """The certain spans, and the best accepted candidates that overlap no other span."""
        taken = certain_spans(text)
        scored = [(score, c) for c in candidates(text)
                  if (score := self.score(features(text, *c))) >= self.thresholds[c[2]]]
        covered = bytearray(len(text) if scored else 0)
        if scored:
            for a, b, _ in taken:
                covered[a:b] = b"\1" * (b - a)
        for _, (a, b, kind) in sorted(scored, key=lambda x: (-x[0], x[1][0], -x[1][1])):
            if 1 not in covered[a:b]:
                covered[a:b] = b"\1" * (b - a)
                taken.append((a, b, kind))
        return sorted(taken, key=lambda s: (s[0], (*KINDS, *ADDED_KINDS).index(s[2])))


def _nested(node) -> tuple | float:
    """A fitted tree as plain tuples, so that tasks can score without the JVM."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return (int(split.featureIndex()), float(split.threshold()),
            _nested(node.leftChild()), _nested(node.rightChild()))


def train_judge(spark: SparkSession, examples: list[tuple[str, str, bool]] | None = None,
                precision: float = PRECISION) -> SpanJudge:
    """Fit the trees on three quarters of the examples and set thresholds on the rest.

    Parts of a personal number, and spans that reach over two numbers, count as
    wrong, so that each whole number wins.
    """
    rows = []
    for text, kind, good in examples or made_up_examples():
        spans = [c for c in candidates(text) if c[2] == kind]
        whole = min(c for c in spans if c[1] == len(text))
        rows.append((features(text, *whole), float(good)))
        if good:
            rows += [(features(text, *c), 0.0) for c in spans if c != whole]
        if good and kind == "number":
            listed = f"{text} {text[whole[0]:]}"
            second = (len(text) + 1, len(listed), kind)
            rows += [(features(listed, *c), float(c == second)) for c in candidates(listed)
                     if c[2] == kind and c[1] > len(text)]
    cut = len(rows) * 3 // 4
    frame = spark.createDataFrame(rows[:cut], "f array<double>, label double").coalesce(1).select(
        array_to_vector("f").alias("features"), "label").cache()
    model = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=1).fit(frame)
    frame.unpersist()
    trees = tuple(_nested(t._call_java("rootNode")) for t in model.trees)
    judge = SpanJudge(trees, tuple(model.treeWeights), {})
    thresholds = {}
    for i, kind in enumerate(ADDED_KINDS):
        held = sorted(((judge.score(f), y) for f, y in rows[cut:] if f[0] == i), reverse=True)
        right, lowest = 0.0, math.inf
        for n, (score, y) in enumerate(held, 1):
            right += y
            if right >= precision * n and (n == len(held) or held[n][0] < score):
                lowest = score
        thresholds[kind] = max(lowest, 0.0)
    return SpanJudge(trees, judge.weights, thresholds)


def find_spans(docs: DataFrame, judge: SpanJudge | None = None) -> DataFrame:
    """All personal spans of every text: doc_id, spans.

    ``spans`` lists start, end (exclusive, in code points), kind and whether a
    pattern is certain of it, in text order.  Null and empty texts have none.  Each
    row stands for itself; other columns are ignored.
    """
    judge = judge or train_judge(docs.sparkSession)
    span = "struct<start:int,end:int,kind:string,certain:boolean>"
    arrow = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()),
                                ("certain", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"start": a, "end": b, "kind": k, "certain": k in KINDS}
                     for a, b, k in judge.select(t.as_py())] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, arrow)],
                                             ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")) \
        .mapInArrow(find, f"doc_id long, spans array<{span}>")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts of certain spans, their digest, and all its spans."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    certain = F.filter("spans", lambda s: s["certain"])
    return find_spans(read(spark, root, "documents")).select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

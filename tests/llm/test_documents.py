"""Text operators against brute-force versions on small made-up documents."""

import hashlib
import os
import random
import zlib

import pytest
import sentencepiece
from pyspark.sql import functions as F

from studiobook.llm import (
    exact_dedup,
    mixing,
    near_duplicates,
    passages,
    personal_data,
    pieces,
    quality,
    sharding,
)
from studiobook.llm.shingles import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component long, key string"


def _words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7)))
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, odd rows, and columns with clashing names."""
    rng = random.Random(11)
    texts = [None, "", "  \n", "one", "ONE", "two words", "é 漢字 \U0001f600", "a" * 30_000]
    for i in range(60):
        base = _words(rng, rng.randint(4, 200))
        texts += [base] * (1 + i % 3)
        words = base.split()
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), base.upper(), base.replace(" ", "\n ")]
    return [(i * 3, t, None, f"s{i % 4}" if i % 5 else None, None, 1, "k")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, rows, nothing):
    groups = {}
    for r in rows:
        groups.setdefault((r[1] or "").translate(str.maketrans("", "", " \t\n\x0b\f\r")), []).append(r)
    expected = {}
    for body, members in groups.items():
        keep = min(members, key=lambda r: (-len(r[1] or ""), r[0]))[0]
        for r in members:
            expected[r[0]] = (keep, len(members), r[0] == keep, hashlib.sha256(body.encode()).hexdigest())
    for capacity in (3, 100_000):  # with and without bucket splits
        found = exact_dedup.deduplicate(docs, capacity).collect()
        assert {r[0]: tuple(r)[1:] for r in found} == expected and len(found) == len(rows)
    assert exact_dedup.keep_one_copy(docs.unionByName(docs)).count() == len(groups)
    assert exact_dedup.deduplicate(nothing).count() == 0


def _shingles(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in (text or "").split()]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups(docs, rows, nothing, monkeypatch):
    sets = {r[0]: _shingles(r[1]) for r in rows}
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    expected = {i: (len(s), find(i)) for i, s in sets.items()}
    # Groups in one task and dealt over many; no key counts as full, and every shared one.
    for block, sample, full in ((4_000, 64, 50), (2, 1, 2)):
        monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block)
        monkeypatch.setattr(near_duplicates, "FULL_SAMPLE", sample)
        monkeypatch.setattr(near_duplicates, "FULL_COUNT", full)
        found = near_duplicates.near_duplicate_groups(docs).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {find(i) for i in sets}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_only_few_rows_are_broadcast(spark, monkeypatch):
    """A group of made-up near copies is dealt over blocks that repeat its members."""
    sent = []
    broadcast = near_duplicates.F.broadcast
    monkeypatch.setattr(near_duplicates.F, "broadcast", lambda df: sent.append(df.count()) or broadcast(df))
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 4)
    monkeypatch.setattr(near_duplicates, "BROADCAST_IDS", 100)
    base = _words(random.Random(4), 100)
    rows = spark.createDataFrame([(i, f"{base} end{i}") for i in range(40)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(rows).collect()
    assert {r["component_id"] for r in found} == {0} and max(sent) <= 100


def test_mix_meets_its_targets(docs, nothing):
    plan = mixing.fair_queue(docs).toPandas()
    by_source = plan.assign(taken=plan["size"] * plan["epochs"]).groupby(
        ["source_size", "target"]).agg(taken=("taken", "sum"), largest=("size", "max"))
    for (size, target), row in by_source.iterrows():
        assert target <= 3 * size + 1e-6 and abs(row["taken"] - target) <= row["largest"]
    assert abs(sum(t for _, t in by_source.index) - plan["size"].sum()) < 1e-3
    assert mixing.mix(docs).count() == plan["epochs"].sum()
    assert mixing.fair_queue(nothing).count() == 0 and mixing.mix(nothing).count() == 0
    # The servings in order of finish time fill the budget, and the next one would not fit.
    turns = sorted((r.finish_time + i * r.epoch_time, r.size, i < r.epochs)
                   for r in plan[plan["source_size"] > 0].itertuples() for i in range(mixing.MAX_EPOCHS))
    taken = [size for _, size, served in turns if served]
    assert all(served for _, _, served in turns[:len(taken)])
    assert sum(taken) - taken[-1] / 2 <= plan["size"].sum() < sum(taken) + turns[len(taken)][1] / 2


def test_shards_are_even_and_gapless(docs, rows, nothing):
    found = sharding.shard(docs, shards=7).toPandas()
    slots = found.groupby("shard")["slot"]
    assert slots.count().max() - slots.count().min() <= 1
    assert (slots.max() == slots.count() - 1).all() and (slots.nunique() == slots.count()).all()
    checks = {r[0]: zlib.crc32((r[1] or "").encode()) for r in rows}
    assert dict(zip(found["doc_id"], found["text_crc32"], strict=True)) == checks
    place = sharding.permute(found["row_number"].to_numpy(), len(rows), 0)
    assert (sharding.permute(place, len(rows), 0, inverse=True) == found["row_number"]).all()
    assert sharding.shard(nothing).count() == 0


def test_piece_ids_equal_the_library(docs, rows, nothing):
    model = pieces.default_model()
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    for r in pieces.encode_documents(docs, model).collect():
        text = next(x[1] for x in rows if x[0] == r["doc_id"]) or ""
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert b"".join(i.to_bytes(4, "little") for i in ids) == bytes(r["ids"])
        assert r["decoded"] == library.decode(ids)
    assert pieces.encode_documents(nothing, model).count() == 0


def test_a_pasted_passage_is_found_wherever_it_stands(spark, nothing):
    rng = random.Random(3)
    shared = _words(rng, 60).split()
    rows = []
    for i in range(80):
        words = _words(rng, 150).split()
        if i < 20:
            at = rng.randrange(len(words))
            words[at:at] = shared
        rows.append((i, " ".join(words)))
    rows += [(100, None), (101, ""), (None, " ".join(shared))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == set(range(20))
    assert 0 in {r["keep_doc_id"] for r in found}
    assert all(r["kept"] == (r["doc_id"] == r["keep_doc_id"]) for r in found)
    assert passages.repeated_passages(nothing).count() == 0


def test_a_passage_is_found_by_its_full_run_of_words(spark):
    """Made-up texts; the passages have 51 words, but few of them in whole paragraphs."""
    rng = random.Random(8)
    rows, n = [], 20
    while len(rows) < 2 * n:
        shared = _words(rng, 51)
        cuts = [c for c in passages.borders(word_hashes(shared)) if 6 <= c <= 45]
        if len(cuts) > 1 and cuts[-1] - cuts[0] < passages.PASSAGE_WORDS:
            i = len(rows) // 2
            rows += [(doc, f"{_words(rng, 30)} {shared} {_words(rng, 30)}") for doc in (i - n, i)]
    customary = _words(rng, 14)
    rows += [(2 * n + i, f"{_words(rng, 60)} {customary} {_words(rng, 60)}") for i in range(30)]
    found = {r["doc_id"]: r["kept"] for r in passages.repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i < 0 for i in range(-n, n)}


def test_all_paragraphs_of_a_band_are_compared(spark, monkeypatch):
    """Made-up paragraphs; an unrelated one has the smallest print of the band."""
    rng = random.Random(5)
    base = _words(rng, 40)
    texts = spark.createDataFrame([(1, _words(rng, 40)), (2, base), (3, base + " more"), (4, _words(rng, 40))],
                                  "doc_id long, text string")
    classes = spark.createDataFrame(
        [(p, (d, 0), 41, 7, 7, 7, 7) for p, d in ((-9, 1), (5, 2), (6, 3), (8, 4))],
        "print long, at struct<doc_id:long,first_word:int>, end_word int, "
        "band0 long, band1 long, band2 long, band3 long")
    for block in (4_000, 1):
        monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block)
        found = passages._similar_classes(texts, classes).collect()
        assert {tuple(sorted(r)) for r in found} == {(5, 6)}


def test_personal_data(spark, nothing):
    """The addresses, numbers and the key are made up for this test."""
    text = ("\U0001f600 mail a.b@example.com or 10.0.0.255, not 10.0.0.256; card 4111 1111 1111 1111, "
            'not 4111 1111 1111 1112; call +1 (555) 010-2222. token = "0123456789abcdef0123456789abcdef01234567"')
    rows = spark.createDataFrame([(1, text), (2, None), (3, "nothing here")], "doc_id long, text string")
    judge = personal_data.train_judge(spark)
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_spans(rows, judge).collect()}
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in found[1] if s["certain"]] == [
        ("email", "a.b@example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-2222")]
    assert "0123456789abcdef0123456789abcdef01234567" in [
        text[s["start"]:s["end"]] for s in found[1] if s["kind"] == "secret"]
    assert found[2] == found[3] == []
    assert personal_data.find_spans(nothing, judge).count() == 0


def test_long_keys_and_each_of_several_numbers_are_found(spark):
    """The numbers and the keys are made up for this test."""
    judge = personal_data.train_judge(spark)
    rng = random.Random(9)
    for size in (201, 700):
        key = "".join(rng.choice("abcdefghijkABCDEFGHIJK0123456789") for _ in range(size))
        assert (9, 9 + size, "secret") in judge.select(f'token = "{key}"')
    for numbers in (["555-123-4567", "555-987-6543"], ["(555) 123-4567", "(555) 987-6543", "(555) 222-3434"]):
        text = "phone " + " ".join(numbers)
        assert [text[a:b] for a, b, _ in judge.select(text)] == numbers


def test_quality_agrees_with_held_out_labels(spark, nothing):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality is not null")
    rows = quality.quality_scores(spark, root).join(labels, "doc_id").collect()
    right = sum(r["kept"] == (r["quality"] == 1) for r in rows)
    assert right >= 0.95 * len(rows)
    assert quality.classify(nothing).count() == 0


def test_stages_accept_columns_named_like_their_helpers(docs):
    """The columns that a stage adds for itself never clash with those of the table."""
    names = ["_id", "_hash", "_dropped", "_finish", "kept_id", "digest", "dropped_id", "served_id", "finish",
             "keep_id", "kept", "epochs", "size", "prints", "path", "depth", "bits", "hash", "f", "e", "n", "pos"]
    few = docs.where("doc_id < 90")
    wide = few.select("*", *[F.lit("x").alias(n) for n in names if n not in few.columns])
    for stage in (exact_dedup.keep_one_copy, near_duplicates.keep_one_of_each_group, mixing.mix):
        out = stage(wide)
        assert out.columns == wide.columns
        assert out.count() == stage(few).count() > 0

"""Similar documents and repeated passages against brute force over all pairs."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.llm.repeated_passages import LEAST_WORDS, drop_repeats, repeated_passages, without_words
from logweave.llm.similar_documents import similar_documents

WORDS = [f"w{k}" for k in range(5000)]


def prose(rng: random.Random, n: int) -> list[str]:
    """Made-up text for these tests."""
    return [rng.choice(WORDS) for _ in range(n)]


def shingle_set(text):
    words = (text or "").encode().split()
    size = min(5, len(words))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()


@pytest.fixture(scope="module")
def documents():
    """Made-up documents: copies, near copies with changed words, short and empty ones."""
    rng = random.Random(3)
    texts = [None, None, "", " \n", "one", "one", "two words", "a b c d e", "a b c d e f"]
    for _ in range(60):
        base = prose(rng, rng.randint(20, 400))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 3])):
            changed = [rng.choice(WORDS) if rng.random() < rng.choice([0, 0.01, 0.03]) else w for w in base]
            texts.append(" ".join(changed))
    group = prose(rng, 150)
    for _ in range(300):
        at = rng.randrange(150)
        texts.append(" ".join([*group[:at], rng.choice(WORDS), *group[at + 1 :]]))
    return [(k * 3, t, "x") for k, t in enumerate(texts)]


def test_similar_documents_equal_brute_force(spark, documents):
    sets = {i: shingle_set(t) for i, t, _ in documents}
    links = defaultdict(set)
    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and both >= 0.8 * (len(sets[a]) + len(sets[b]) - both) - 1e-9:
                links[a].add(b)
                links[b].add(a)
    label = {}
    for i in ids:  # in order, so that the label is the smallest id
        todo = [] if i in label else [i]
        while todo:
            if (j := todo.pop()) not in label:
                label[j] = i
                todo += links[j]
    docs = spark.createDataFrame(documents, "doc_id long, text string, label string")
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar_documents(docs).collect()}
    assert found == {i: (label[i], len(links[i])) for i in ids}


def test_similar_documents_of_empty_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(empty).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, None)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1), (1, 1, 1), (2, 2, 0)]


def repeated_words(texts: dict[int, str | None]) -> dict[int, set[int]]:
    """Places of all words that lie in a run of LEAST_WORDS words which occurs twice or more."""
    split = {i: (t or "").encode().split() for i, t in texts.items()}
    where = defaultdict(list)
    for i, words in split.items():
        for k in range(len(words) - LEAST_WORDS + 1):
            where[tuple(words[k : k + LEAST_WORDS])].append((i, k))
    covered = defaultdict(set)
    for places in where.values():
        if len(places) > 1:
            for i, k in places:
                covered[i].update(range(k, k + LEAST_WORDS))
    return covered


@pytest.fixture(scope="module")
def shared_texts():
    """Made-up documents that share passages of 50 to 120 words amid other text."""
    rng = random.Random(5)
    passages = [prose(rng, n) for n in (50, 51, 55, 64, 80, 120, 49, 30)]
    texts = {}
    for i in range(120):
        text = prose(rng, rng.randint(0, 90))
        for p in rng.sample(passages, rng.choice([0, 0, 1, 2])):
            text += p + prose(rng, rng.randint(0, 60))
        texts[i] = "  ".join(text) if i % 2 else "\n".join(text)
    return texts | {200: None, 201: "", 202: "short"}


@pytest.mark.parametrize("partitions", [1, 7])
def test_repeated_passages_equal_brute_force(spark, shared_texts, partitions):
    docs = spark.createDataFrame([*shared_texts.items()], "doc_id long, text string").repartition(partitions)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = repeated_passages(docs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    found = defaultdict(set)
    for r in rows:
        found[r["doc_id"]].update(range(r["from_word"], r["to_word"]))
    assert found == repeated_words(shared_texts)


@pytest.mark.parametrize("partitions", [1, 7])
def test_passages_of_filled_in_templates_equal_brute_force(spark, partitions):
    """Made-up boilerplate: many texts share 42 to 49 words, fewer the words beside them; some start in a run of one word."""
    rng = random.Random(6)
    texts = {}
    for common in (42, 44, 46, 48, 49):
        template, fillings = prose(rng, common), [prose(rng, 4) for _ in range(12)]
        for _ in range(60):
            texts[len(texts)] = " ".join(prose(rng, 9) + rng.choice(fillings) + template + rng.choice(fillings) + prose(rng, 9))
    ending = prose(rng, 30)
    for n in range(20, 70, 7):
        texts[len(texts)] = " ".join(prose(rng, 5) + ["la"] * n + ending + prose(rng, 5))
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = repeated_passages(docs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    found = defaultdict(set)
    for r in rows:
        found[r["doc_id"]].update(range(r["from_word"], r["to_word"]))
    assert found == repeated_words(texts)


def test_dropping_repeats_keeps_each_passage_once(spark, shared_texts):
    docs = spark.createDataFrame([*shared_texts.items()], "doc_id long, text string")
    spans = defaultdict(list)
    for r in repeated_passages(docs).where("repeats").orderBy("from_word").collect():
        spans[r["doc_id"]].append((r["from_word"], r["to_word"]))
    left = {i: without_words(t, spans[i]) if t else t for i, t in shared_texts.items()}
    assert not repeated_words(left)
    windows = lambda texts: Counter(
        tuple(w[k : k + LEAST_WORDS]) for t in texts.values() for w in [(t or "").split()] for k in range(len(w) - LEAST_WORDS + 1))
    kept = windows(left)
    assert all(w in kept for w, n in windows(shared_texts).items() if n > 1)


def test_rows_that_share_an_id_are_cut_as_different_documents(spark):
    """Made-up texts: a row that occurs twice, two texts under one id, and rows without an id."""
    rng = random.Random(7)
    twice, passage, clean, none = (" ".join(prose(rng, n)) for n in (60, 70, 200, 80))
    rows = [(1, twice), (1, twice), (2, passage), (3, clean), (3, f"start {passage} end"), (None, none), (None, none)]
    left = drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(1, twice), (2, passage), (3, clean), (3, "start end"), (None, none)]
    assert sorted(map(tuple, left), key=str) == sorted(expected, key=str)


def test_without_words_keeps_the_rest_as_it_was():
    assert without_words("a  b\nc d", [(1, 2)]) == "a  c d"
    assert without_words(" a b ", [(0, 2)]) == " "
    assert without_words("a b c", [(0, 1), (2, 3)]) == "b "


def test_repeated_passages_of_long_repetition_and_no_rows(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(1, "la " * 20000), (2, None)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where(F.col("doc_id") == 1)
    assert found.agg(F.max("to_word")).first()[0] == 20000

"""Text measures, tokenizing, classifiers, mixing, sharding and search against plain versions."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from math import floor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm import queries
from logweave.llm.compression_bands import compression_bands
from logweave.llm.language import identify_languages
from logweave.llm.merge_dropout import DocumentEncoder, MergeSegmenter, decode_documents, encode_documents, packed
from logweave.llm.mixing import mix_sources, mixed_documents
from logweave.llm.sharding import divided, shard_by_bytes
from logweave.llm.texts import map_texts, worker_state
from logweave.llm.token_counts import token_counts
from logweave.llm.top_scores import top_scores
from logweave.llm.toxicity import score_toxicity

# Made-up texts with nulls, odd white space, symbols, repeats and characters outside the vocabularies.
ODD = [
    None, "", " ", "\n\n", "a", "  a  b\n\nc\t ", "I'll don't\r\n\r\n x 12½ ²x _a __ b\u00a0\u00a0c \u3000d", "<|endoftext|>a <s>",
    "a\x1c b\x85c\u200b d", "x ▁y é \x00z 😀", "漢字" * 60, "la la la " * 300, "same line\nsame line\n\nsame line", "#$ a|b <c> &",
    "\t\tif x:\n    y = 1\n\n\n", "word " * 60, "word " * 60,
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, f"clash{i}", i) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, _text string, size int").repartition(3)


def test_base_measures_equal_plain_version(odd_docs):
    for r in compression_bands(odd_docs).collect():
        text = ODD[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k : k + 3])] > 1}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(r)[1:6] == expected, text
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_noise_and_repetition_are_rejected_and_prose_is_kept(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(800)]
    texts = [" ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(800)], k=900)),
             " ".join("".join(chr(rng.randint(33, 126)) for _ in range(40)) for _ in range(200))]
    found = compression_bands(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    assert [r["kept"] for r in found.orderBy("doc_id").collect()] == [True, False]


def test_token_counts_equal_the_library(odd_docs):
    vocabulary = queries.tokenizer_file(queries.BYTE_VOCABULARY)
    library = Tokenizer.from_str(vocabulary.decode())
    for r in token_counts(odd_docs, vocabulary, limit=100).collect():
        text = ODD[r["doc_id"]] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert tuple(r)[1:] == (len(text.encode()), n, n > 100), text


def test_pieces_decode_to_the_text_and_vary_by_seed(odd_docs):
    model = queries.tokenizer_file(queries.PIECE_MODEL)
    made = {}
    for seed in (1, 2):
        encoded = encode_documents(odd_docs, model, dropout=0.3, seed=seed)
        texts = {r["doc_id"]: r["text"] for r in decode_documents(encoded, model).collect()}
        assert texts == {i: t or "" for i, t in enumerate(ODD)}
        made[seed] = {r["doc_id"]: r["piece_ids"] for r in encoded.collect()}
    assert made[1] != made[2]


def test_each_occurrence_of_a_word_is_cut_on_its_own(spark):
    """Made-up rows: copies of one row, and a text that repeats one word."""
    model = queries.tokenizer_file(queries.PIECE_MODEL)
    rows = [(1, "internationalization " * 40)] * 2 + [(2, "some other words " * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    made = [sorted(map(tuple, encode_documents(docs.repartition(n), model, dropout=0.2, seed=1).collect())) for n in (1, 5)]
    assert made[0] == made[1] and all(r[3] for r in made[0])
    assert made[0][0][1] != made[0][1][1]
    encoder, keys = DocumentEncoder(MergeSegmenter(model, 0.2, 1)), np.arange(300)
    words = [" internationalization", " word", " tokens"] * 100
    found = encoder.pieces_of(words, keys)
    assert found == [packed(encoder.segmenter.one(w, k)) for w, k in zip(words, keys.tolist(), strict=True)]
    assert len(set(found[::3])) > 20


def test_pieces_without_dropout_equal_the_library():
    model = queries.tokenizer_file(queries.PIECE_MODEL)
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), MergeSegmenter(model, 0.0, 0)
    text = "Merging pieces, one by one: tokenization's unbelievable internationalization."
    words = text.split()
    assert [x for w in words for x in own.one(" " + w, 0)] == library.encode(text)
    dropped = MergeSegmenter(model, 0.4, 3)
    assert dropped.segment(words, 1) == [packed(dropped.one(w, 1)) for w in words]


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_classifiers_on_held_out_documents(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    docs, labels = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("documents", "labels"))
    scored = queries.toxicity_scores(spark, path).where("held_out").join(labels, "doc_id").groupBy("toxic").agg(
        F.avg("predicted")).collect()
    called = {r[0]: r[1] for r in scored}
    assert called[1] > 0.85 and called[0] < 0.01
    right = queries.document_languages(spark, path).where("held_out").join(docs, "doc_id").agg(
        F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_classifiers_without_anything_to_learn(spark, odd_docs):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    model = queries.tokenizer_file(queries.PIECE_MODEL)
    assert {tuple(r)[1:] for r in identify_languages(odd_docs, nothing, model).collect()} == {("und", 0.0)}
    assert {r["predicted"] for r in score_toxicity(odd_docs, odd_docs, nothing).collect()} == {0}


def test_mix_meets_targets(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and rows and sorted(map(str, rows)) == sorted(map(str, mix_sources(docs).collect()))
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sorted(sizes))}
    full: set = set()
    while True:  # share what full sources can't take among the others
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        level = rest / sum(w for s, w in weight.items() if s not in full)
        new = {s for s in sizes if s not in full and level * weight[s] > 2 * sizes[s]}
        if not new:
            break
        full |= new
    for s in sizes:
        assert target[s] == pytest.approx(2 * sizes[s] if s in full else level * weight[s])
        assert abs(taken[s] - target[s]) <= 0.02 * target[s]


def test_mix_of_odd_rows(spark):
    rows = [(1, None, None), (2, "a b", None), (2, "a b", None), (3, "", "s"), (4, "c", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mix_sources(docs).count() == 5
    assert mixed_documents(docs).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("copies", [1, 4000])
def test_shards_are_even_and_keep_copies_together(spark, copies):
    rng = random.Random(2)
    rows = [(i, f"{rng.randint(0, 2999)}" + "x" * (i % 2)) for i in range(6000)] + [(10_000 + i, "copy" * 3) for i in range(copies)] + [(9999, None)]
    found = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    text = dict(rows)
    size, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        data = (text[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        shards[r["text_crc32"]].add(r["shard"])
    assert len(found) == len(rows) and set(size) == set(range(8))
    assert max(size.values()) < 1.1 * min(size.values())
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())
    assert sum(len(s) > 1 for s in shards.values()) <= (copies > 1)


def test_an_overfull_last_range_is_divided():
    cuts = np.array([1 << 61, 3 << 61], np.int64)
    assert divided(cuts, {2: 2}).tolist() == [1 << 61, 3 << 61, (7 << 60) - (1 << 31)]


def test_top_scores_equal_brute_force(spark):
    rng = random.Random(4)
    vectors = [[rng.gauss(0, 0.2) for _ in range(12)] for _ in range(300)]
    vectors += vectors[:80] + [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    df = spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<double>").repartition(4)
    ints = {i: [floor(64 * x) for x in v] for i, v in enumerate(vectors[:380])} | {385: [64, 128]}
    expected = set()
    for q in [i for i in ints if i % 20 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q and len(v) == len(ints[q]))
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])}
    assert {tuple(r) for r in top_scores(df, F.col("vec_id") % 20 == 0, k=5).collect()} == expected


def test_repeated_rows_take_one_rank(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 0.5) for _ in range(6)]) for i in range(60)]
    once, twice = (top_scores(spark.createDataFrame(r, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10)
                   for r in (rows, rows + rows[:25]))
    found = sorted(map(tuple, twice.collect()))
    assert len(found) == 30 and found == sorted(map(tuple, once.collect()))


def test_tokenizer_folder_can_be_given():
    folder = os.environ["TOKENIZER_DIR"]
    assert queries.tokenizer_file(queries.PIECE_MODEL, folder) == Path(folder, queries.PIECE_MODEL).read_bytes()


def test_rows_repeated_often_keep_gapless_slots_and_even_shards(spark):
    rows = [(i, f"text {i} " + "x" * 40) for i in range(3000)] + [(5000 + i, f"copied {i} " + "y" * 40) for i in range(25) for _ in range(60)]
    placed = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    slots, loads = defaultdict(list), Counter()
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
    assert len(placed) == len(rows)
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())
    assert max(loads.values()) < 1.2 * min(loads.values())


def test_repeated_rows_do_not_overshoot_the_target(spark):
    rows = [(i, "w " * (20 + i % 7), "a") for i in range(40) for _ in range(200)] + [(100 + i, "w " * 30, "b") for i in range(400)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in "ab":
        own = [r for r in mixed if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 30


def test_texts_are_measured_by_bounded_amounts(spark):
    sizes = [0, 100_000, 90_000, 80_000, 700_000, 5, 200_000, 7]
    docs = spark.createDataFrame([(i, "é" * (n // 2) + "a" * (n % 2) if n else None) for i, n in enumerate(sizes)], "id long, text string").coalesce(1)

    def together(texts):
        total = sum(len((t or "").encode()) for t in texts)
        return [pa.array([len(texts)] * len(texts), pa.int64()), pa.array([total] * len(texts), pa.int64())]

    found = map_texts(docs, ["id"], "text", "n long, bytes long", together).orderBy("id").collect()
    assert [r["id"] for r in found] == [*range(len(sizes))]
    assert all(r["n"] == 1 or r["bytes"] <= 1 << 18 for r in found)
    assert [r["n"] for r in found] == [3, 3, 3, 1, 1, 3, 3, 3]


@pytest.mark.parametrize("keep_state", [True, False])
def test_workers_drop_their_state_after_a_task_if_asked(spark, keep_state):
    docs = spark.range(12).select("id", F.lit("text").alias("text")).repartition(12)

    def count_tasks(texts):
        seen = worker_state("seen", list)
        seen.append(1)
        return [pa.array([len(seen)] * len(texts), pa.int64())]

    found = map_texts(docs, ["id"], "text", "seen long", count_tasks, keep_state=keep_state).collect()
    assert len(found) == 12
    assert keep_state or {r["seen"] for r in found} == {1}

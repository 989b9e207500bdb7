"""The pipeline from raw documents to training data, on rows with every oddity at once and on none."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [f"w{k}" for k in range(4000)]
#: `documents` with columns named like those that the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, row string, n int, copies int, _text string, _copy int"


def write_tables(spark, folder, rows, labels):
    full = [(i, t, "xx", s, len(t) if t else None, 7, "r", 1, 3, "t", None) for i, t, s in rows]
    spark.createDataFrame(full, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """What each stage keeps of made-up documents; `insultN` stands for toxic words."""
    rng = random.Random(5)

    def prose(n):
        return rng.choices(WORDS, k=n)

    rows = [(k, " ".join(prose(80)), f"s{k % 3}") for k in range(300)]
    rows += [(k, " ".join(prose(40) + [f"insult{rng.randrange(6)}" for _ in range(12)]), "s0") for k in range(300, 360)]
    labels = [(k, 1, int(k >= 300)) for k in range(0, 360, 2)] + [(None, None, None), (1, None, None)]
    copied, passage = prose(200), prose(70)
    rows += [(k, " ".join(copied[:199] + [f"end{k}"]), "s1") for k in range(400, 410)]
    rows += [(k, " ".join(prose(60) + passage + prose(60)), "s2") for k in range(500, 505)]
    rows += [(600, "the same row twice", "s1")] * 2 + [(601, "one id", None), (601, "for two texts", None)]
    rows += [(None, "no id", "s0"), (None, "no id", "s0"), (None, "none either", None)]
    rows += [(700, None, "s0"), (701, None, None), (702, "", "s1"), (703, " \n ", "s1"), (704, " ".join(prose(60_000)), "s2")]
    folder = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage{k}")
        docs = kept[name] = spark.read.parquet(f"{folder}/stage{k}")
    return rows, " ".join(passage), kept


def texts(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def test_all_but_the_last_stage_keep_the_columns(stages):
    for docs in [*stages[2].values()][:-1]:
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]


def test_toxic_documents_go_and_no_others(stages):
    rows, _, kept = stages
    found = texts(kept["toxicity"])
    clean = [(i, t) for i, t, _ in rows if i is None or not 300 <= i < 360]
    left = [i for i, _ in found if i is not None and 300 <= i < 360]
    assert sorted([r for r in found if r[0] not in left], key=str) == sorted(clean, key=str)
    assert len(left) <= 3, left


def test_one_of_each_group_of_near_copies_stays(stages):
    before, after = texts(stages[2]["toxicity"]), texts(stages[2]["near duplicates"])
    assert sorted(after, key=str) == sorted({(i, t) for i, t in before if i is None or not 400 < i < 410}, key=str)


def test_a_repeated_passage_stays_once(stages):
    _, passage, kept = stages
    before, after = texts(kept["near duplicates"]), texts(kept["repeated passages"])
    assert [i for i, t in after if t and passage in t] == [500]
    assert {i for i, _ in after} == {i for i, _ in before}
    assert kept["repeated passages"].where("n_chars <> length(text)").isEmpty()


def test_the_mix_takes_whole_documents_at_most_twice(stages):
    before, after = texts(stages[2]["repeated passages"]), texts(stages[2]["source mix"])
    assert set(after) <= set(before)
    assert all(after.count(row) <= 2 * before.count(row) for row in set(after))


def test_encoded_texts_decode_to_what_was_mixed(stages):
    mixed, encoded = stages[2]["source mix"], stages[2]["piece encoding"]
    assert encoded.count() == mixed.count()
    assert encoded.where("not lossless").isEmpty()


def test_no_documents_give_no_rows(spark, tmp_path):
    folder = write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, folder).isEmpty()
    assert spark.read.parquet(f"{folder}/documents.parquet").agg(F.count("*")).first()[0] == 0

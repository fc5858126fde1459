"""Each stage from raw documents to packed sequences, on made-up documents."""

import random

import corpus_pipeline
import pytest
from paddock.llm.packing import default_tokenizer
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def talk():
    pick = random.Random(11)
    words = [a + b for a in ("ba", "lo", "mi", "tu", "sen", "kor") for b in ("ra", "del", "vin", "po", "sa", "ten", "gu")]
    return lambda n: " ".join(pick.choices(words, k=n))


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", "site", None if t is None else len(t)) for k, t in texts.items()], SCHEMA)


def kept(df):
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    return {r.doc_id: (r.text, r.n_chars) for r in df.collect()}


def test_toxic_documents_go(spark, talk, tmp_path):
    texts = {k: talk(30) + (" vile scum, you vile scum" if k % 4 == 0 else "") for k in range(400)} | {400: None, 401: ""}
    spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    left = kept(corpus_pipeline.drop_toxic(spark, documents(spark, texts), str(tmp_path)))
    assert set(left) == {k for k in texts if k % 4 or k == 400}


def test_one_of_each_group_of_near_copies_stays(spark, talk):
    long = talk(100)
    texts = {1: talk(60), 5: long, 3: long + " end", 9: long.upper(), 10: None, 11: None, 12: "", 13: long[: len(long) // 2]}
    assert set(kept(corpus_pipeline.drop_near_copies(spark, documents(spark, texts), ""))) == {1, 3, 10, 11, 12, 13}


def test_benchmark_passages_are_cut_out(spark, talk, tmp_path):
    item = talk(15)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = {1: f"Before, {item.upper()} after.", 2: item, 3: "nothing of it", 4: None}
    left = kept(corpus_pipeline.cut_benchmarks(spark, documents(spark, texts), str(tmp_path)))
    assert left == {1: ("Before,  after.", 15), 3: (texts[3], 13), 4: (None, None)}


def test_personal_data_is_replaced(spark):
    texts = {1: "Write to Mr Karl Example or k.example@mail.example.org", 2: "no one", 3: None}
    left = kept(corpus_pipeline.replace_personal_data(spark, documents(spark, texts), ""))
    assert left[2] == ("no one", 6) and left[3] == (None, None)
    assert "Karl" not in left[1][0] and "xample" not in left[1][0].split("@")[0] and left[1][1] == len(left[1][0])


def test_every_token_is_packed_once(spark, talk):
    texts = {1: talk(3000), 2: talk(40), 3: None, 4: "", 5: talk(900)}
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = {k: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for k, t in texts.items()}
    pieces = corpus_pipeline.pack_sequences(spark, documents(spark, texts), "").collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        want[p.doc_id] -= p.length
    assert not any(want.values())
    for places in sequences.values():
        ends = [sum(p) for p in sorted(places)]
        assert [p[0] for p in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096

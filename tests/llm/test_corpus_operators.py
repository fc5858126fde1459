"""The corpus operators against brute force, on small invented rows with odd cases."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from paddock.llm import (decontaminate, language, outliers, packing, sharding, shingle_join, substring_dedup,
                         surrogates, toxicity, warc)
from paddock.llm.fm_index import FMIndex
from paddock.llm.stage import stage_path

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def some_texts(seed=1, n=60):
    """Invented texts: random words, copies, near copies, shared passages and odd rows."""
    pick = random.Random(seed)
    words = [f"w{k}é" if k % 7 == 0 else f"Word{k}" for k in range(400)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 90))) for _ in range(n)]
    texts += [texts[3], texts[3].upper(), texts[5] + " tail", "\n".join(texts[7].split(" "))]
    passage = " ".join(pick.choices(words, k=30))
    texts += [f"{texts[k]} {passage} {texts[k + 1]}" for k in range(6)]
    return texts + [None, "", " \n\t", "one", "x" * 5000 + " y", "same line\n" * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", "a", "extra") for k, text in enumerate(some_texts())]
    return spark.createDataFrame(rows + [rows[0]], "doc_id long, text string, lang string, source string, n_words string").repartition(3)


def test_repeated_passages(docs):
    rows = [(r.doc_id, SPLIT.findall(r.text or "")) for r in docs.collect()]
    first = {}
    for doc, words in rows:
        for at in range(len(words) - 12):
            window = tuple(words[at : at + 13])
            first[window] = min(first.get(window, doc), doc)
    want = []
    for doc, words in rows:
        gone = {at + k for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < doc for k in range(13)}
        want.append((doc, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted(map(tuple, substring_dedup.remove_repeats(docs).collect())) == sorted(want)


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(docs, length, percent):
    rows = []
    for r in docs.collect():
        words = SPLIT.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        rows.append((r.doc_id, {tuple(words[at : at + length]) for at in range(max(1, len(words) - length + 1))} if words else set()))
    root = {k: doc for k, (doc, _) in enumerate(rows)}
    for _ in rows:
        for a, (_, x) in enumerate(rows):
            for b, (_, y) in enumerate(rows):
                if x and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = min(root[a], root[b])
    want = sorted((doc, len(x), root[k]) for k, (doc, x) in enumerate(rows))
    assert sorted(map(tuple, shingle_join.similar_documents(docs, length, percent).collect())) == want


def test_index_finds_every_phrase():
    text = np.random.default_rng(2).integers(0, 4, 300)
    index = FMIndex(text, 3)
    phrases = np.array([[1, 2, 0], [3, 3, 1], [1, 0, 0], [2, 2, 2]])
    lengths = np.array([2, 3, 1, 3])
    low, high = index.search(phrases, lengths)
    for k, n in enumerate(lengths):
        want = [at for at in range(300 - n + 1) if (text[at : at + n] == phrases[k, :n]).all()]
        assert sorted(index.locate(np.arange(low[k], high[k]))) == want


@pytest.mark.parametrize("block", [1, 1 << 20])
def test_benchmark_passages_are_cut(spark, docs, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    texts = some_texts()
    items = spark.createDataFrame([(1, " ".join(texts[60 + 5].split()[2:20])), (2, None), (3, "!"), (4, "ONE")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_leaks(docs, items).withColumn("clean", decontaminate.without_spans("text", "spans")).collect()}
    one = next(k for k, t in enumerate(texts) if t == "one")
    assert found[one].item_ids == ["4"] and found[one].clean == ""
    assert "1" in {item for r in found.values() for item in r.item_ids}
    assert all(r.clean == r.text for r in found.values() if not r.item_ids)


def test_archive_round_trip(spark):
    long = "é" * 80
    pages = spark.createDataFrame([(1, "u", "a\r\n\r\nWARC/1.1"), (2, None, None), (3, "x\r\ny", long), (4, "z", long), (5, "z", "a"), (6, "z", "a")],
                                  "page_id long, url string, html string")
    path = stage_path(pages, "test-archive")
    warc.write_archive(pages, path)
    headers, payloads = warc.import_archive(spark, path)
    assert payloads.count() == payloads.select("payload_digest").distinct().count() == 4
    rows = {int(r.record_id): r for r in warc.original_records(headers, payloads).collect()}
    for page in pages.collect():
        body = (page.html or "").encode()
        assert bytes(rows[page.page_id].payload) == body
        assert rows[page.page_id].payload_digest == hashlib.sha256(body).hexdigest()
    assert rows[4].record_type == "revisit" and rows[4].refers_to == "3" and rows[6].record_type == "response"
    parsed = list(warc.parse_archive(bytes(rows[1].record)))
    assert parsed[0].block.endswith(b"a\r\n\r\nWARC/1.1")


def test_a_page_given_twice_is_stored_once(spark):
    pages = spark.createDataFrame([(1, "u", "x" * 200), (1, "u", "x" * 200), (2, "v", "x" * 200)], "page_id long, url string, html string")
    path = stage_path(pages, "test-archive")
    warc.write_archive(pages, path)
    headers, payloads = warc.import_archive(spark, path)
    rows = warc.original_records(headers, payloads).collect()
    assert payloads.count() == 1 and sorted((r.record_id, r.record_type) for r in rows) == [("1", "response"), ("1", "response"), ("2", "revisit")]
    assert {bytes(r.payload) for r in rows} == {b"x" * 200}


def test_shards_are_contiguous_and_even(spark):
    items = spark.createDataFrame([(k // 2, k % 9) for k in range(500)] + [(None, 3)], "key long, size long")
    rows = sharding.cut_by_bytes(items, "key", "size", 7).collect()
    total = Counter()
    for r in rows:
        total[r.shard] += r["size"]
    assert len(rows) == 501 and max(total.values()) - min(total.values()) <= 2 * 8
    for shard in range(7):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert sharding.cut_by_bytes(items.limit(0), "key", "size", 7).count() == 0


@pytest.mark.parametrize("counts", [{}, {4096: 3}, {2049: 5, 2047: 5}, {k: 1 + k % 3 for k in range(1, 4097, 13)}, {7: 100_000}])
def test_packing_plan(counts):
    places, sequences = packing.plan_packing(counts)
    used, taken = Counter(), Counter()
    for length, _, number, first, offset in sorted(places, key=lambda p: p[4]):
        taken[length] += number
        for s in range(first, first + number):
            assert used[s] == offset
            used[s] += length
    assert taken == Counter(counts) and max(used.values(), default=0) <= 4096
    assert sequences <= 1.05 * sum(k * v for k, v in counts.items()) / 4096 + 2


def test_quality_statistics(docs):
    for r in outliers.text_statistics(docs).collect():
        words = SPLIT.findall(r.text or "")
        windows = Counter(tuple(words[at : at + 5]) for at in range(len(words) - 4))
        covered = {at + k for at in range(len(words) - 4) if windows[tuple(words[at : at + 5])] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


def test_outliers_are_rejected(spark):
    pick = random.Random(4)
    rows = [(k, " ".join(pick.choices(["alpha", "be", "gamma", "delta"], k=60)) + f" {k}", "en", None) for k in range(80)]
    rows = [(k, " ".join(f"{pick.choice('abcdefgh')}{pick.randint(0, 9999)}" for _ in range(60)), "en", None) for k, *_ in rows]
    rows.append((99, " ".join(f"x{k}$$$###" for k in range(60)), "en", None))
    kept = {r.doc_id: r.kept for r in outliers.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [k for k, v in kept.items() if not v] == [99]


def test_outliers_of_small_groups_are_rejected(spark):
    pick = random.Random(8)
    rows = [(k, " ".join(f"{pick.choice('abcdefgh')}{pick.randint(0, 9999)}" for _ in range(60)), "en", f"site {k % 9}") for k in range(90)]
    odd = " ".join(f"x{k}$$$###" for k in range(60))
    rows += [(100, odd, "en", "site 1"), (101, odd + " y", "fi", None), (102, rows[0][1], "fi", None), (103, odd + " z", None, "site 2")]
    found = outliers.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(found) == len(rows) and {r.doc_id for r in found if not r.kept} == {100, 101, 103}


def test_surrogates_are_consistent_and_distinct(spark):
    # Invented personal data.
    rows = [(1, "Mr John Smith, a.b1@x.example.com, A.B1@X.EXAMPLE.COM"), (2, "+1 (743) 555-3824 and +1-743-555-3824"), (3, None),
            (4, "v4.0. since 2019"), (5, "Frau Anna Weber wrote a.b1@x.example.com")] + [(k, f"call +1 (200) 555-{k}") for k in range(1000, 1200)]
    out = {r.doc_id: r for r in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    assert out[3].text is None and out[4].text == "v4.0. since 2019"
    mail = out[5].text.split()[-1]
    assert mail in out[1].text and mail.upper() in out[1].text and "John" not in out[1].text
    first, second = (re.sub(r"\D", "", t) for t in out[2].text.split(" and "))
    assert first == second != "17435553824"
    assert len({out[k].text for k in range(1000, 1200)}) == 200


def test_persons_keep_one_surrogate_in_all_forms(spark):
    # Invented persons.
    rows = [(1, "Mr John Smith met Mr Smith. John Smith, or SMITH, left; Smithers stayed."), (2, "Prof. Dr. Anna Weber and Miss Jones saw Weber and Dr Smith"),
            (3, "John Smith has no title here")]
    out = {r.doc_id: r.text for r in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    first, last = re.match(r"Mr (\w+) (\w+) met", out[1]).groups()
    assert out[1] == f"Mr {first} {last} met Mr {last}. {first} {last}, or {last.upper()}, left; Smithers stayed."
    assert {first, last}.isdisjoint({"John", "Smith"}) and out[3] == rows[2][1]
    weber = re.match(r"Prof\. Dr\. \w+ (\w+) and Miss (\w+) saw (\w+) and Dr (\w+)$", out[2]).groups()
    assert weber[0] == weber[2] != "Weber" and weber[1] != "Jones" and weber[3] == last


@pytest.mark.parametrize(("text", "want"), [
    # Invented persons and numbers.
    ("Mr John Paul Smith met Smith.", r"Mr (\w+) (\w+) (\w+) met \3\."),
    ("Mrs Smith-Jones and Ms Jones", r"Mrs (\w+)-(\w+) and Ms \2"),
    ("Mr O'Brien's dog, O’Brien", r"Mr (\w+)'s dog, \1"),
    ("Mr James T. Kirk, or J. T. Kirk", r"Mr (\w+) [A-SU-Z]\. (\w+), or [A-IK-Z]\. [A-SU-Z]\. \2"),
    ("Dear Mr\nJohn\nSmith,\nThe dog and the cat", r"Dear Mr\n(\w+)\n(\w+),\nThe dog and the cat"),
    ("I saw Mr Smith\nThe dog and the cat", r"I saw Mr (\w+)\nThe dog and the cat"),
    ("Herr Karl von der Heide", r"Herr (\w+) von der (\w+)"),
    ("Mr Γιώργος Παππάς", r"Mr ([\u0370-\u03ff]+) ([\u0370-\u03ff]+)"),
    ("call 555-123-4567 or 123-45-6789", r"call \d{3}-\d{3}-\d{4} or \d{3}-\d\d-\d{4}"),
])
def test_whole_names_and_numbers_are_replaced(spark, text, want):
    got = surrogates.replace_entities(spark.createDataFrame([(text,)], "text string"), "k").first()
    assert re.fullmatch(want, got.text), got.text
    for secret in ("John", "Paul", "Smith", "Jones", "Brien", "James", "Kirk", "Heide", "Παππάς", "123-4567", "45-6789"):
        assert secret not in text or secret not in got.text


def test_gender_stays_with_the_person(spark):
    docs = spark.createDataFrame([(1, "Mr Andrea Rossi"), (2, "Frau Andrea Weber")], "doc_id long, text string")  # invented
    got = {r.doc_id: r.text.split()[1] for r in surrogates.replace_entities(docs, "k").collect()}
    first = {gender: tuple(surrogates._NAMES["latin", gender].split()) for gender in ("male", "female")}
    assert got[1].startswith(first["male"]) and got[2].startswith(first["female"])


def test_surrogates_suffice_for_any_number_of_names(spark):
    names = spark.range(70_000).selectExpr("'surname' AS kind", "translate(cast(id AS string), '0123456789', 'qwrtpsdfgh') AS identity", "false AS female")
    found = surrogates.distinct_surrogates(names, "k")
    assert found.count() == found.select("surrogate").distinct().count() == 70_000


def test_toxicity_chain(spark):
    pick = random.Random(5)
    plain = [" ".join(pick.choices(["sun", "tree", "river", "stone", "bird"], k=12)) + f" n{k}" for k in range(300)]
    rows = [(k, t + (" idiot scum" if k % 5 == 0 else "")) for k, t in enumerate(plain)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(200)], "doc_id long, toxic int")
    found = toxicity.predict_chain(docs, toxicity.toxicity_chain(docs, labels)).filter("p_toxic >= 0.5").collect()
    assert {r.doc_id for r in found} == {k for k in range(300) if k % 5 == 0}


def test_toxic_stems_of_a_small_language(spark):
    # Invented words; those of the language "bb" are only ever toxic by their stem.
    pick = random.Random(7)
    rows = []
    for k in range(1200):
        lang, toxic = ("bb" if k % 4 == 0 else "aa"), k % 5 == 0
        words = pick.choices(["sun", "tree", "river", "stone"] if lang == "aa" else ["zon", "boom", "stroom", "steen"], k=12)
        ends = "".join(pick.choices("abcdefgh", k=6))
        rows.append((k, " ".join(words + ([f"vrééd{ends}" if lang == "bb" else "idiot"] if toxic else [f"good{ends}"])), lang, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    chain = toxicity.toxicity_chain(docs.drop("toxic"), docs.filter("doc_id < 800"))
    found = toxicity.predict_chain(docs.filter("doc_id >= 800"), chain).filter("p_toxic >= 0.5").collect()
    assert {r.doc_id for r in found} == set(range(800, 1200, 5))


def test_languages(spark):
    sounds = {"aa": "ta ra la ma", "bb": "zik vik tik mik", "cc": "éou çoi ùne èle"}
    pick = random.Random(6)
    rows = [(k, "".join(pick.choices(sounds[lang].split(), k=2)) + " " + " ".join(pick.choices(sounds[lang].split(), k=20)), lang)
            for k in range(90) for lang in sounds]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.filter("doc_id < 60"))
    assert language.identify_language(docs.filter("doc_id >= 60"), model).filter("lang <> lang_pred").count() == 0
    odd = spark.createDataFrame([(1, None), (2, "12 !")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify_language(odd, model).collect()} == {"und"}
    assert len({tuple(c) for c in language.codewords(40).tolist()}) == 40


def test_token_ids_equal_the_tokenizer():
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    encoder, tokenizer = packing.WordEncoder(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    texts = [t or "" for t in some_texts()] + ["don't 100 <|endoftext|> a<|endoftext|>b x́  é"]
    for _ in range(2):
        ids, first = encoder(pa.array(texts), 1)
        for k, text in enumerate(texts):
            assert ids[first[k] : first[k + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [1]

"""Corpus operators on small made-up texts, against brute force where one exists."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyrelay.llm import line_chunks, line_frequency, mixing, quality_model, repeated_strings
from keyrelay.llm import sharding, simhash, templates, token_files, url_lists

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string"
RNG = np.random.default_rng(1)
WORDS = ["".join(RNG.choice(list("abcdefghij"), 6)) for _ in range(300)]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


BASE = prose(400, 1)
TEXTS = [BASE, BASE, BASE.replace(WORDS[0], "changed"), prose(60, 2), "", None, "   \n\t", "one",
         prose(5000, 3), prose(40, 4) + "\n" + BASE[:900] + "\n" + prose(30, 5), "a" * 350]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s" if i % 2 else None, None, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [(None, BASE, None, None, 1, None), rows[3]], SCHEMA)


def test_fingerprint_groups_match_all_pairs(spark, docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    near = spark.createDataFrame([(0,), (7,), (56,), (63,), (-1,), (1 << 62,), (0b111 << 40,)],
                                 "fingerprint long")
    for distance in (0, 1, 2, 3):
        linked = simhash.connected_components(simhash.fingerprint_links(near, distance)).collect()
        values = [r[0] for r in near.collect()]
        want = {a for a in values for b in values
                if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
        assert {r["node"] for r in linked} == want
    by_id = {r["doc_id"]: r["component_id"] for r in rows}
    assert by_id[1] == by_id[0] == by_id[None] == 0 and by_id[5] == by_id[6] == 4


def test_every_group_keeps_a_document_when_ids_repeat(spark):
    a, b = prose(60, 8), prose(60, 9)
    docs = spark.createDataFrame([(5, a), (6, a), (5, b), (3, b)], "doc_id long, text string")
    assert {tuple(r) for r in simhash.keep_first_of_each(docs).collect()} == {(5, a), (3, b)}


def test_repeated_strings_match_brute_force(docs):
    got = {r["doc_id"]: (r["n_removed"], bytes(r["kept"]))
           for r in repeated_strings.remove_repeated_strings(docs).collect()}
    seen = set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            gone[k:k + 100] |= data[k:k + 100] in seen
            seen.add(data[k:k + 100])
        assert got[i] == (gone.sum(), np.frombuffer(data, np.uint8)[~gone].tobytes())
    assert got[None][0] == 0


def test_multikey_order_sorts_by_all_columns():
    keys = np.random.default_rng(2).integers(0, 3, (500, 4)).astype(np.uint64)
    assert (keys[repeated_strings.multikey_order(keys)]
            == keys[np.lexsort(keys.T[::-1])]).all()


def test_token_files_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    got = {r["doc_id"]: r for r in token_files.encode_documents(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[i]["n_tokens"], got[i]["ids_crc32"]) == (len(ids), zlib.crc32(ids.tobytes()))


def test_any_token_can_be_read_alone():
    ids = np.random.default_rng(3).choice([0, 200, 255, 256, 50_000, 70_000, 2**31], 3000)
    file = token_files.TokenFile(token_files.pack(ids, [1000, 3000], [5, None]))
    assert [file.token(i) for i in range(3000)] == ids.tolist() and file.doc_ids == [5, None]
    assert (file.tokens(777, 2345) == ids[777:2345]).all()


def test_questions_with_other_values_are_found(spark):
    asked = "Every morning our neighbour Anna buys 12 kg of apples and gives Anna 12 kg of them away"
    texts = [asked, asked.replace("Anna", "Peter").replace("12 kg", "7 pounds"),
             asked.replace("gives Anna", "gives Peter"), prose(50, 6), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = templates.leaked_items(docs, docs.limit(1).withColumnRenamed("doc_id", "item_id"))
    assert {r["doc_id"]: r["changed_values"] > 0 for r in found.collect()} == {0: False, 1: True}


def test_mixing_follows_the_weights(spark):
    docs = spark.range(20_000).selectExpr(
        "id doc_id", "repeat('x', 10) text", "if(id % 10 = 0, 'small', null) source")
    weights = spark.createDataFrame([("small", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 10_000) < 500 for n in counts.values()) and len(counts) == 2


@pytest.mark.parametrize("job", [simhash.keep_first_of_each, mixing.mix_sources], ids=lambda f: f.__name__)
def test_input_columns_come_back_whatever_their_names(spark, job):
    names = ["text_hash", "fingerprint", "component_id", "mixed_source", "distribution", "copies",
             "place", "row"]
    docs = spark.createDataFrame([(i, prose(30, 2000 + i), "s") for i in range(50)],
                                 "doc_id long, text string, source string")
    named = docs.select("*", *(F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names))
    rows = job(named).collect()
    assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)


def test_rows_without_ids_are_spread(spark):
    docs = spark.range(400).selectExpr("cast(null as long) doc_id", "concat('text ', id) text", "'s' source")
    mixed = mixing.mix_sources(docs).select(F.spark_partition_id().alias("p")).distinct()
    assert mixed.count() > 1


def test_shards_are_gapless_and_grow_into_the_new_one(docs):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == docs.count()
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 4) for r in rows)


def test_repeated_chunks_go_and_the_rest_stays(spark):
    passage = "\n".join(prose(8, s) for s in range(20, 50))
    texts = [passage, "first\n" + passage + "\nlast", None, "same\nsame"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert got[0]["text"] == passage and got[2]["text"] == "" and got[3]["text"] == "same\nsame"
    assert got[1]["n_removed_lines"] > 10 and got[1]["text"].startswith("first")


def test_every_repeated_run_of_lines_goes(spark):
    lines = [prose(8, s) for s in range(100, 160)]
    runs = ["\n".join(lines[i:i + 2 + i % 3]) for i in range(0, 60, 4)]
    texts = ["\n".join(lines), *(f"own {i}\n{run}\n\nend {i}" for i, run in enumerate(runs)),
             lines[0] + "\n\nalone", "\n".join(["same"] * 4), *runs]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_chunks.drop_repeated_chunks(docs).collect()}
    want = [texts[0], *(f"own {i}\nend {i}" for i in range(len(runs))), texts[len(runs) + 1],
            "same\nsame", *[""] * len(runs)]
    assert [got[i] for i in range(len(texts))] == want


def test_texts_that_lose_no_lines_are_not_shuffled(spark):
    passage = "\n".join(prose(8, s) for s in range(20, 24))
    texts = [passage, *(f"{prose(9, i)}\n{prose(9, -i % 997)}" for i in range(60, 1000)), passage]
    rows = [*enumerate(texts), (3, texts[3]), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marked = line_chunks._marked(line_chunks._with_lines(docs), line_chunks._with_lines(
        docs.where("doc_id = 3 or doc_id is null")), len(rows)).where("marked").collect()
    assert [r["doc_id"] for r in marked].count(3) == 2 and len(marked) < len(rows) / 4
    got = line_chunks.drop_repeated_chunks(docs).collect()
    assert sorted((r["doc_id"] or -1, r["text"]) for r in got) == sorted(
        [(-1, ""), *((i or -1, t) for i, t in enumerate(texts[:-1])), (len(texts) - 1, "")])


def test_text_rules_count_whole_texts(spark):
    texts = ["a b c d e f a b c d e", "x # $ y\n\nx # $ y", None, " ".join(WORDS)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in line_frequency.judge_documents(docs).collect()}
    assert [got[i]["n_repeat_words"] for i in range(4)] == [10, 0, 0, 0]
    assert (got[1]["n_symbols"], got[1]["n_dup_lines"], got[2]["n_words"]) == (4, 1, 0)
    assert got[3]["kept"] and not got[2]["kept"]


def test_common_lines_go_however_large_the_source_is(spark):
    own = [prose(20, 1000 + i) for i in range(200)]
    texts = [f"{own[i]}\n\n  Share this  PAGE{chr(13) * (i % 2)}\nend {i}" if i < 19 else own[i] for i in range(200)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in line_frequency.judge_documents(docs).collect()}
    assert [got[i]["text"] for i in range(200)] == [
        f"{t}\n\nend {i}" if i < 19 else t for i, t in enumerate(own)]
    assert [got[i]["boilerplate_words"] for i in (0, 18, 19)] == [3, 3, 0]


def test_captures_are_judged_by_the_list_of_their_time(spark):
    entries = spark.sql("""SELECT * FROM VALUES
        ('bad.com', 'x', true, timestamp'2026-01-10'), ('bad.com', 'x', false, timestamp'2026-03-01')
        AS t(domain, category, listed, changed_at)""")
    captures = spark.sql("""SELECT * FROM VALUES
        (1, 'http://www.BAD.com/a', timestamp'2026-01-09'), (2, 'http://www.bad.com:80/', timestamp'2026-01-10'),
        (3, 'https://bad.com', timestamp'2026-02-28'), (4, 'https://bad.com', timestamp'2026-03-01'),
        (5, 'https://notbad.com', timestamp'2026-02-01'), (6, NULL, NULL) AS t(page_id, url, fetched_at)""")
    got = {r["page_id"]: r["blocked"] for r in url_lists.judge_captures(captures, entries).collect()}
    assert got == {1: False, 2: True, 3: True, 4: False, 5: False, 6: False}


def test_held_out_documents_are_classified(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = quality_model.score_documents(spark.read.parquet(f"{tables}/documents.parquet"), labels)
    seen = scored.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert sum(p == q for p, q in seen) >= 0.95 * len(seen)


@pytest.mark.parametrize("job", [
    simhash.near_duplicates, repeated_strings.remove_repeated_strings, sharding.shard_documents,
    line_chunks.drop_repeated_chunks, line_frequency.judge_documents, mixing.mix_sources],
    ids=lambda f: f.__name__)
def test_empty_tables_give_no_rows(docs, job):
    assert job(docs.limit(0)).count() == 0

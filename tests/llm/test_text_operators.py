"""Corpus operators on small rows against brute force, round trips and held-out accuracy.

All texts, credentials and pages here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketlake.llm import html, packing, quality, secrets, sharding, simhash, tokens, toxicity
from marketlake.llm.common import components, without_listed

DOCS = "doc_id long, text string, lang string, source string, n_chars long, text_key string, shard string"
LONG = "many words of a very long text " * 4000


def documents(spark, texts, first=0):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(first + n if t != "no id" else None, t, "en", "s", len(t or ""), "k", "x")
                                  for n, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, [None, "", " \n\t", "one", "Ünïcode wörds, <|endoftext|> it's 3.5 km\x1cnext", LONG, LONG, "no id",
                             "A B c", "a b C"])


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokens.tokenizer_path())


def test_token_files_hold_every_text(spark, odd, tokenizer, tmp_path):
    tokens.write_tokens(odd, str(tmp_path / "ids"), tokens.tokenizer_path(), partitions=3)
    rows = tokens.read_tokens(spark, str(tmp_path / "ids")).withColumn("crc", tokens.ids_crc32("ids")).orderBy("start").collect()
    texts = odd.orderBy("doc_id", "text").collect()
    start = 0
    for row, doc in zip(rows, texts, strict=True):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [tokens.END_OF_TEXT]
        assert (row.doc_id, row.start, row.ids, row.n_tokens) == (doc.doc_id, start, ids, len(ids))
        assert row.crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_word_store_that_overflows_gives_the_same_ids(tokenizer):
    texts = [" ".join(f"Wörd{chr(97 + n % 26)}{chr(97 + k)}, x{k}" for k in range(26)) for n in range(30)]
    small = tokens.WordEncoder(tokens.tokenizer_path(), limit=60)
    for text in texts:
        ids, ends = small.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids and ends.tolist() == [len(ids)]


def test_word_store_on_odd_words(tokenizer):
    """Letters of every case and kind, marks on either side, control characters and other white space."""
    rng = random.Random(11)
    signs = ["a", "Z", "é", "É", "ß", "ª", "µ", "ÿ", "Ÿ", "e\u0301", "中", "İ", "1", "'s", ".", ",", "\"", "-", "(", "\x1c", "\x85",
             "\u00a0", "\u2028", "\n", " ", " ", "\t", "<s>", "\u200b", "😀"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(4000)]
    encoder = tokens.WordEncoder(tokens.tokenizer_path())
    ids, ends = encoder.encode(pa.array([None, *texts]), (2,))
    assert ids[:1].tolist() == [2]
    for text, start, end in zip(texts, ends, ends[1:]):
        assert ids[start:end].tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [2], repr(text)


def test_packing_is_gapless_and_whole(spark, odd):
    cut = packing.pieces(odd, tokens.tokenizer_path(), size=64)
    rows = packing.pack(spark, cut, size=64, group=500).collect()
    assert sorted((r.doc_id or -1, r.piece, r.length) for r in rows) == sorted(
        (r.doc_id or -1, r.piece, r.length) for r in cut.collect())
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 64
    assert not packing.pack(spark, cut.limit(0)).collect()


def test_two_documents_replace_the_smallest_where_they_fit_better():
    assert sorted(packing.best_two_fit(np.array([6, 3, 2, 2]), 10)) == [[3], [6, 2, 2]]


def test_shards_differ_by_one_slot_and_few_slots_move():
    names = tuple(f"s{n}" for n in range(7))
    before, after = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    sizes = np.bincount(before)
    assert sizes.max() - sizes.min() <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 6) < 0.25 * 1009


def test_every_row_gets_the_shard_of_its_key(spark, odd, tmp_path):
    rows = sharding.place(odd, "doc_id").collect()
    assert len(rows) == odd.count() and all(r.shard for r in rows)
    sharding.write_shards(odd, "text", str(tmp_path / "shards"), ("a", "b"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == odd.count() and back.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1").isEmpty()


def test_all_documents_are_stored_by_shard(spark, odd, tmp_path):
    odd.write.parquet(str(tmp_path / "documents.parquet"))
    got = sharding.document_shards(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, sharding.place(odd, "doc_id").select("doc_id", "shard").collect()), key=str)


ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def plain_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_one_pass_finds_what_separate_expressions_find():
    scan, rng = secrets.Scanner(secrets.BASE_RULES), random.Random(3)
    parts = ["token", "secret", "Password", "API_KEY", ":", "=", " ", "'", '"', "abc", "0123456789abcdef", "AKIA", "ABCDEFGHIJKLMNO",
             "é", "-", "secre", "\n", "zzzzzzzzzzzz"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert scan.spans(text) == plain_spans(text), text


def test_secrets_are_masked_and_other_texts_stay(spark):
    rows = secrets.without_secrets(documents(spark, [None, "", "ü token = abcdefghijklmnop!", "clean"])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [None, "", "ü [assign]!", "clean"]
    assert rows[2].n_chars == 11
    assert secrets.scanner().spans("ghp_" + "a1B2" * 9)[-1] == ("github", 0, 40)


def plain_print(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[n:n + 3]), 42) for n in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd):
    for row in simhash.fingerprints(odd).join(odd.select("doc_id", "text"), "doc_id").collect():
        assert row.fingerprint % 2 ** 64 == plain_print(row.text)


@pytest.mark.parametrize("crowd", [0, 6000])
def test_close_fingerprints_are_linked_as_by_brute_force(spark, crowd):
    rng = np.random.default_rng(5)
    points = rng.integers(0, 2 ** 63, 3000, dtype=np.uint64)
    for _ in range(3):  # chains of near ones
        points = np.concatenate([points, points[:800] ^ (np.uint64(1) << rng.integers(0, 64, 800, dtype=np.uint64))])
    dense = rng.integers(0, 2 ** 13, crowd, dtype=np.uint64)  # so close that no split helps
    points = np.unique(np.concatenate([points, dense]))
    near = [np.nonzero(np.bitwise_count(p ^ points) <= 2)[0] for p in points]
    a, b = np.repeat(np.arange(len(points)), list(map(len, near))), np.concatenate(near)
    least = simhash._least_linked(len(points), a, b)
    tree = simhash.plan_shards(points[::3], len(points), shard=1000)
    rows, shards = simhash.shards_of(points, tree)
    links = [], []
    for shard in range(shards.max() + 1):
        own = rows[shards == shard]
        for side, found in zip(links, simhash.close_links(points[own])):
            side.append(own[found])
    assert np.array_equal(simhash._least_linked(len(points), *map(np.concatenate, links)), least)


def test_components_of_long_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(5, n) for n in range(6, 40)] + [(7, 7), (300, 200), (300, 200)]
    found = {r.node: r.component for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 100 for n in range(101, 161)} | {n: 5 for n in range(6, 40)} | {300: 200}


def test_one_document_of_each_group_stays(spark, odd):
    twice = odd.unionAll(odd)
    kept = simhash.one_per_group(spark, twice).select("doc_id", "text").collect()
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept) == [-1, 0, 3, 4, 5, 8]
    assert simhash.one_per_group(spark, odd.limit(0)).isEmpty()


QUESTION = "A train leaves at 9 with 120 people, and Anna counts 120 km until it stops near the old town of Bern in the rain"


def test_listed_rows_go_and_null_ids_compare_equal(spark, odd):
    listed = odd.where("doc_id is null or doc_id = 3").select("doc_id", F.xxhash64("text").alias("text_key"))
    left = without_listed(odd, listed)
    assert left.columns == odd.columns and left.count() == odd.count() - 2


def held_out(model, rows):
    scores = np.array([model.score(text) for text, _ in rows])
    return scores, np.array([label for _, label in rows])


def test_quality_separates_held_out_texts():
    rng, rows = random.Random(1), []
    for n in range(300):
        words = [rng.choice(["stone", "river", "walks", "under", "green", "light"]) for _ in range(60)]
        rows.append((" ".join(words), 1) if n % 3 else ("!! ".join(words).upper(), 0))
    scores, labels = held_out(quality.train(*map(list, zip(*rows[:200]))), rows[200:])
    assert ((scores >= 0.3) == labels).mean() > 0.95
    assert 0 <= quality.train([], np.array([])).score("") <= 1


def test_toxicity_learns_new_words_and_spares_clean_texts():
    rng, rows = random.Random(2), []
    for n in range(900):
        words = [rng.choice("the a stone river walks under green light house".split()) for _ in range(40)]
        rows.append((" ".join(words + ["grobnak", "zwirtel"] * (n % 5 == 0)), int(n % 5 == 0)))
    scores, labels = held_out(toxicity.train(*map(list, zip(*[(f"{t} {n}", y) for n, (t, y) in enumerate(rows[:600])]))), rows[600:])
    assert ((scores >= 0.7) == labels).mean() > 0.95
    assert toxicity.train([], np.array([])).score("You pathetic idiot") > 0.5 > toxicity.train([], np.array([])).score("")


def page(n, body):
    return (f"<html><head><title>T{n}</title><script>var a='<p>';</script></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>"
            f"<article><h1>Title {n}</h1>{body}</article><footer>&copy; site {n}</footer></body></html>")


def test_pages_give_their_article(spark):
    rows = [(n, "u", page(n, f"<p>First &amp;  <b>bold</b>\n text {n}.</p><p>And some more of it, number {n}.")) for n in range(120)]
    pages = spark.createDataFrame([*rows, (200, None, None), (None, "u", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html.extract_text(pages).collect()}
    assert found == {n: f"Title {n}\nFirst & bold text {n}.\nAnd some more of it, number {n}." for n in range(120)} | {200: "", None: ""}


def test_captions_of_an_article_stay(spark):
    figure = "<figure><img src=a.png><figcaption>The river seen from bridge {0}.</figcaption></figure>"
    rows = [(n, "u", page(n, f"<p>First text {n}.</p>{figure.format(n)}<p>And some more of it, number {n}.</p>")) for n in range(120)]
    found = {r.page_id: r.text for r in html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {n: f"Title {n}\nFirst text {n}.\nThe river seen from bridge {n}.\nAnd some more of it, number {n}."
                     for n in range(120)}


def test_pipeline_runs_over_odd_rows(spark, odd_dir):
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.columns == packing.PACKED_SCHEMA.names and packed.count() > 100

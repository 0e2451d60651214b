"""Corpus operators against brute force, exact round trips and held-out texts.

All texts, credentials and conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yardline.llm import chat, decontaminate, jobs, languages, neighbours, packing, repeats, secrets, simhash, tokens, warc
from yardline.llm.components import connected_components
from yardline.llm.template import Template

TEXT = "doc_id long, text string"
ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "a b c"), (4, "a b c"), (4, "a b c"), (5, "é" * 50_000 + " x")]


def texts(spark, rows, schema=TEXT):
    return spark.createDataFrame(rows, schema)


# -- secrets ---------------------------------------------------------------
def expected_spans(text: str) -> list[tuple]:
    assign = re.compile(secrets.RULES[0].head + r"([A-Za-z0-9+/_.=-]+)")
    found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def test_one_automaton_finds_what_each_pattern_finds():
    parts = ["password", "PassWd", "secret", "token", "api_key", ":", "=", " ", "'", '"', "a1b2c3", "ABC", "AKIA", "é",
             "0123456789abcdef", "\n"]
    choose, scan = random.Random(1), secrets.scanner(secrets.RULES[:3])
    for _ in range(5000):
        text = "".join(choose.choices(parts, k=choose.randint(0, 14)))
        assert [(s["kind"], s["start"], s["end"]) for s in scan.spans(text)] == expected_spans(text), text


def test_secret_digests_of_stored_documents(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).select("doc_id", "text").collect()
    rows = {r.doc_id: r for r in jobs.secrets_in_documents(spark, sf_mid).collect()}
    for doc, text in docs:
        spans, row = expected_spans(text or ""), rows[doc]
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(kind == k for k, _, _ in spans) for kind in ("assign", "access", "hex")]
        told = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(told.encode()).hexdigest()
    assert sum(r.n_assign + r.n_access + r.n_hex for r in rows.values()) > 0


def test_redaction_keeps_rows_and_columns(spark):
    docs = texts(spark, [(*r, "kept") for r in [*ODD, (6, "é token = abcdefghijkl1 end")]], TEXT + ", secrets string")
    clean = secrets.redact_secrets(docs)
    assert clean.columns == docs.columns and clean.count() == len(ODD) + 1
    assert clean.where("doc_id = 6").first().text == "é [assign] end"
    assert secrets.find_secrets(docs).where("size(secrets) > 0").count() == 1


# -- near duplicates -------------------------------------------------------
def test_near_duplicate_groups_equal_all_pairs(spark):
    choose = random.Random(2)
    base = [choose.getrandbits(64) for _ in range(40)]
    prints = list({b ^ sum(1 << choose.randrange(64) for _ in range(choose.randint(0, 3))) & (2**64 - 1)
                   for b in base for _ in range(8)})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame(list(enumerate(signed)), "first long, fingerprint long").select("fingerprint", "first")
    found = {r.node: r.root for r in connected_components(simhash.near_links(rows)).collect()}
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2 and root[j] < root[i]:
                    root[i], changed = root[j], True
    assert [found.get(i, i) for i in range(len(prints))] == root


def test_fingerprints_of_odd_texts(spark):
    rows = simhash.near_duplicate_groups(texts(spark, ODD)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows if r.doc_id != 5) == [
        (0, None), (1, 1), (2, 1), (3, 1), (4, 4), (4, 4)]
    assert simhash.near_duplicate_groups(texts(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {
        **{i: 0 for i in range(61)}, 99: 99, 100: 99}


# -- benchmark passages ----------------------------------------------------
def words_of(text):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))


def test_contamination_equals_a_search_of_every_place(spark):
    choose = random.Random(3)
    word = lambda: choose.choice(["the", "The", "of", "É", "é", "x1", "dog"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([1, 2, 4, 6, 9])] + [(9, None), (10, "--")]
    docs = [(i, ", ".join(word() for _ in range(choose.randint(0, 30)))) for i in range(60)] + [(99, None)]
    found = {r.doc_id: r for r in decontaminate.find_contamination(
        texts(spark, docs), texts(spark, items, "item_id long, text string"), width=4).collect()}
    for doc, text in docs:
        words, hit, which = words_of(text), set(), set()
        for item, passage in items:
            wanted = words_of(passage)
            for at in range(max(1, len(wanted) - 3) if wanted else 0):
                window = wanted[at:at + 4]
                for start in range(len(words) - len(window) + 1):
                    if words[start:start + len(window)] == window:
                        hit.update(range(start, start + len(window)))
                        which.add(item)
        row = found[doc]
        assert (row.n_words, row.n_hit, set(row.items)) == (len(words), len(hit), which), (doc, text)


def test_contamination_of_repeated_rows(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = [(1, f"see {passage} end")] * 2 + [(2, "nothing here"), (2, f"{passage} again")]
    found = decontaminate.find_contamination(texts(spark, docs), texts(spark, [(7, passage)], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 12, 10, [7]), (2, 13, 10, [7])]


def test_contamination_of_documents_without_an_id(spark):
    docs = [(None, "a b c d"), (None, "x a b c"), (None, "x y"), (None, None)]
    found = decontaminate.find_contamination(texts(spark, docs), texts(spark, [(7, "a b c")], "item_id long, text string"))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.fillna(0, "doc_id").collect()) == [
        (0, 0, 0, []), (0, 2, 0, []), (0, 4, 3, [7]), (0, 4, 3, [7])]


def test_contamination_by_items_that_share_an_id(spark):
    items = [(7, "a b c"), (7, "d e f g"), (7, "a b c"), (None, "h i")]
    docs = [(1, "x a b c"), (2, "d e f g"), (3, "a e c"), (4, "h i x")]
    found = decontaminate.find_contamination(texts(spark, docs), texts(spark, items, "item_id long, text string"))
    assert sorted((r.doc_id, r.n_hit, r["items"]) for r in found.collect()) == [
        (1, 3, [7]), (2, 4, [7]), (3, 0, []), (4, 2, [])]


def test_terms_near_each_other(spark):
    docs = texts(spark, [(1, "cat a b dog"), (2, "dog cat"), (3, "cat a b c dog")])
    pairs = spark.createDataFrame([("cat", "dog")], "left string, right string")
    index = decontaminate.build_index(docs, spark.createDataFrame([("cat",), ("dog",)], "term string"))
    assert sorted((r.id, r.place) for r in decontaminate.find_near(index, pairs, 3).collect()) == [(1, 0), (2, 1)]


# -- repeated passages -----------------------------------------------------
@pytest.mark.parametrize("width", [3, 13])
def test_repeats_equal_a_search_of_every_window(spark, width):
    choose = random.Random(4)
    docs = [(i, " ".join(choose.choices("abc", [8, 1, 1], k=choose.randint(0, 50)))) for i in range(80)] + [(99, None)]
    rows, first = {r.doc_id: r for r in repeats.remove_repeats(texts(spark, docs), width=width).collect()}, {}
    for doc, text in docs:
        words, gone = (text or "").split(), set()
        for at in range(len(words) - width + 1):
            if first.setdefault(tuple(words[at:at + width]), doc) < doc:
                gone.update(range(at, at + width))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (rows[doc].n_words, rows[doc].n_removed, rows[doc].text) == (len(words), len(gone), kept)


def test_shared_keys_are_told_apart_to_the_last_bit():
    key = 1 << 63
    answers = pa.table({"bucket": [0], "keys": [np.array([key], np.uint64).tobytes()], "low": [np.array([4]).tobytes()]})
    asked = np.array([key - 1, key, key + 1], np.uint64)
    assert repeats._Shared(answers)(asked).tolist() == [False, True, False]


# -- languages -------------------------------------------------------------
def test_languages_of_unseen_texts(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.learn_languages(docs.where(~held_out))
    told = languages.identify_languages(docs.where(held_out), model, keep=("doc_id", "lang"))
    assert told.where("spoken.language = lang").count() >= 0.97 * told.count()
    odd = languages.identify_languages(texts(spark, [(1, None), (2, "12 ½ !"), (3, "")]), model).collect()
    assert {(r.spoken.language, r.spoken.score) for r in odd} == {("und", 0.0)}
    parts = [docs.where(F.col("lang") == x).orderBy("doc_id").first().text[:1500] for x in ("de", "fr")]
    mixed = languages.identify_languages(texts(spark, [(1, " ".join(parts))]), model).first().spoken
    assert {s.language for s in mixed.shares if s.share > 0.2} == {"de", "fr"}


# -- neighbours ------------------------------------------------------------
def test_neighbours_recall_and_odd_vectors(spark):
    choose = np.random.default_rng(5)
    centres = choose.standard_normal((20, 16))
    points = centres[choose.integers(0, 20, 1500)] + 0.3 * choose.standard_normal((1500, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [
        (2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, None]), (2004, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id % 50 = 0"), 5).toPandas()
    unit, hits = points / np.linalg.norm(points, axis=1)[:, None], 0
    for query, near in found.groupby("query_id"):
        away = -(unit * unit[query]).sum(1)
        away[query] = 9
        hits += len({*np.argsort(away)[:5]} & {*near.vec_id})
    assert found.query_id.nunique() == 30 and len(found) == 150 and hits >= 0.9 * 150


def test_neighbours_stored_twice_count_once(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0])] + [(i, [1.0, i / 10]) for i in (1, 2, 3) for _ in range(3)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id = 0"), 5)
    assert sorted((r["rank"], r.vec_id) for r in found.collect()) == [(1, 1), (2, 2), (3, 3)]
    assert neighbours.nearest_neighbours(frame.limit(0), frame.limit(0)).count() == 0


def test_search_stops_before_it_has_seen_most_points():
    choose = np.random.default_rng(8)
    points = np.repeat(choose.standard_normal((400, 48)), 10, 0) + 0.4 * choose.standard_normal((4000, 48))
    found, verified = neighbours.search(points[:100], np.arange(100), points, np.arange(4000), 5,
                                        neighbours.DIMS, neighbours.CERTAINTY)
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    cosine = unit[:100] @ unit.T
    cosine[np.arange(100), np.arange(100)] = -9
    wanted = {(q, i) for q, row in enumerate(cosine) for i in np.argsort(-row)[:5]}
    assert len(wanted & {(q, i) for q, i, _ in found}) >= 0.9 * len(wanted)
    assert verified < 0.2 * 100 * 4000


# -- conversations ---------------------------------------------------------
def test_conversations_read_back_whatever_they_say():
    parts = ["<", "|", "start", "end", "text", "|>", "\\", "</s>", "[INST]", "é", "\n", "<|start|>", "<\\|end|>"]
    choose, render = random.Random(6), Template(chat.CHAT, {"escape": chat.escape}).render
    for _ in range(3000):
        turns = [{"role": choose.choice(["user", "assistant", "<|text|>"]),
                  "text": "".join(choose.choices(parts, k=choose.randint(0, 6)))} for _ in range(choose.randint(0, 4))]
        text, loss = render(turns=turns)
        assert chat.read_turns(text) == [(t["role"], t["text"]) for t in turns]
        assert [chat.unescape(text[a:b]) for a, b in loss] == [
            t["text"] for t in turns if t["role"] == "assistant" and t["text"]]


def test_templates_fold_constants_and_refuse_code():
    assert Template("{{ 'a' + 'b' }}{% if 1 > 2 %}x{% elif y %}y{% else %}z{% endif %}").render(y=0) == ("abz", [])
    for source in ("{{ open('x') }}", "{{ ().__class__() }}", "{% for a in b %}", "{% endif %}"):
        with pytest.raises(ValueError):
            Template(source)


# -- tokens and packing ----------------------------------------------------
def test_words_encode_as_whole_texts_do():
    path = tokens.default_tokenizer()
    quick, whole = tokens.Encoder(tokens.tokenizer_source(path)), Tokenizer.from_file(path)
    letters = "abcABC'sStTreRE0129²½ªµ .,!?\n\t\x1c\x85\xa0_-éÉßİıſΣσςΩЖ中文é​ɐɏ"
    choose = random.Random(7)
    for _ in range(3000):
        text = "".join(choose.choices(letters, k=choose.randint(0, 12))) + choose.choice(["", "", "<|endoftext|>"])
        assert np.frombuffer(quick.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_files_hold_documents_in_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    tokens.write_token_files(texts(spark, [(3, "one two"), (1, None), (2, "three")]), tokens.default_tokenizer(), path)
    rows = tokens.read_token_files(spark, path).orderBy("doc_id").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(1, 0, 1), (2, 1, 2), (3, 3, 3)]


def test_pieces_fill_sequences_without_gaps(spark):
    choose = random.Random(8)
    docs = [(i, "word " * int(choose.lognormvariate(3, 1))) for i in range(600)] + ODD[:4]
    rows = packing.pack_documents(texts(spark, docs), tokens.default_tokenizer(), 128).toPandas()
    rows = rows.sort_values(["sequence_id", "offset"])
    sizes = rows.groupby("sequence_id").length
    assert (rows.offset == sizes.cumsum() - rows.length).all() and sizes.sum().max() <= 128
    assert rows.length.sum() == sum(len((t or "").split()) + 1 for _, t in docs[:600]) + 1 + 1 + 1 + 4
    assert sizes.sum().sum() > 0.95 * 128 * sizes.ngroups


# -- archives --------------------------------------------------------------
def test_archives_read_back_and_notice_damage(spark, scratch_dir):
    pages = spark.createDataFrame([(5, "http://a/ b", "<p>é"), (2, None, "<p>é"), (3, "x", None), (4, "y", "")],
                                  "page_id long, url string, html string")
    listed = warc.write_archives(pages, os.path.join(scratch_dir, "warc"))
    rows = {r.page_id: r for r in warc.read_archives(listed, payload=True).collect()}
    assert {i: (r.record_type, r.refers_to, bytes(r.payload), r.payload_bytes) for i, r in rows.items()} == {
        2: ("response", None, "<p>é".encode(), 5), 5: ("revisit", 2, b"", 5),
        3: ("response", None, b"", 0), 4: ("revisit", 3, b"", 0)}
    member = next(warc.members(io.BytesIO(warc.record(1, "u", b"abc", None, "now"))))
    assert warc.parse(member)["payload_digest"] == warc.base64.b32encode(hashlib.sha1(b"abc").digest()).decode()
    with pytest.raises(ValueError):
        warc.parse(member.replace(b"abc", b"abd"))


def test_archives_are_read_side_by_side(spark, scratch_dir):
    pages = spark.range(40).selectExpr("id page_id", "'u' url", "string(id) html").repartition(6)
    archives = warc.write_archives(pages, os.path.join(scratch_dir, "warc")).where("records > 0")
    rows = warc.read_archives(archives)
    assert rows.count() == 40
    assert rows.select(F.spark_partition_id().alias("task")).distinct().count() >= min(archives.count(), 3) > 1


def test_archives_of_other_writers(spark, scratch_dir):
    """Records made up for the test, as other tools write them."""
    def made(kind: str, block: bytes, *fields: str) -> bytes:
        head = "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", *fields, f"Content-Length:{len(block)}", "", ""])
        return warc.zlib.compress(head.encode() + block + b"\r\n\r\n", wbits=31)

    path = os.path.join(scratch_dir, "other.warc.gz")
    with open(path, "wb") as out:
        out.write(made("warcinfo", b"software: x\r\n"))
        out.write(made("request", b"GET / HTTP/1.1\r\n\r\n", "WARC-Target-URI: http://a.example/"))
        out.write(made("response", b"HTTP/1.1 200 OK\r\nX-Name: \xe9\r\n\r\nabc", "WARC-Record-ID: <urn:uuid:1>",
                       "WARC-Target-URI: http://a.example/", "WARC-Block-Digest: sha256:00"))
        out.write(made("revisit", b"HTTP/1.1 200 OK\r\n\r\n"))
    rows = warc.read_archives(spark.createDataFrame([(path,)], "path string"), payload=True).collect()
    digest = warc.sha1_name(b"abc")
    assert sorted(map(tuple, rows), key=lambda r: r[2]) == [
        (None, "http://a.example/", "response", None, 3, digest, b"abc"), (None, None, "revisit", None, None, None, b"")]

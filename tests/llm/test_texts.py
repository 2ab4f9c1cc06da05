"""Operators on single texts: token files, packing, totals, leaks, personal data and classifiers.

Texts, addresses and card numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillroll.llm import encoding, language, toxicity
from tillroll.llm.decontamination import find_leaks
from tillroll.llm.encoding import TokenCounter
from tillroll.llm.packing import Packer, Piece, pack
from tillroll.llm.personal_data import KINDS, LIKELY, find_personal_data, luhn, personal_data_by_document, spans_of
from tillroll.llm.token_counts import TokenTotals, corpus_token_totals
from tillroll.llm.token_files import EliasFano, read_token_files, write_token_files

TEXTS = [
    "Plain words, plain words.", "", None, "  two  spaces \n\n and\tlines ", "it's '! x's <|endoftext|>", "J̌ é è ≠ ≮ 漢字　テスト",
    "one <|endoftext|> two", "a  <|endoftext|><|endoftext|>b <|startoftext|>\n<|endoftext", "|>",
    "»,« '’s 12 345a6 DON'T", "ΣΑΣ ab\x85 c\x1c d", "long " * 3000,
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i * 7, t, "other") for i, t in enumerate(TEXTS)] + [(None, "no id", "x")], "doc_id long, text string, ids string")


def encoded(path: str, end: int) -> dict:
    own = Tokenizer.from_file(path)
    rows = [(None, "no id"), *((i * 7, t) for i, t in enumerate(TEXTS))]
    return {i: [*own.encode(t or "", add_special_tokens=False).ids, end] for i, t in rows}


def test_elias_fano():
    rng = np.random.default_rng(2)
    for numbers in ([], [5], [-3, -3, 0, 9], np.sort(rng.integers(0, 10**12, 3000)), np.repeat(7, 600)):
        packed = EliasFano(EliasFano.pack(np.array(numbers, np.int64)))
        assert packed.numbers().tolist() == list(numbers)
        assert [packed[i] for i in range(0, len(numbers), 97)] == list(numbers)[::97]


def test_token_files_round_trip(documents, tokenizers_folder, tmp_path):
    path = os.path.join(tokenizers_folder, "word_bpe_49k.json")
    rows = read_token_files(write_token_files(documents, str(tmp_path / "files"), path, 1)).orderBy("start").collect()
    at = 0
    for row, (doc, ids) in zip(rows, encoded(path, 1).items(), strict=True):
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc, at, ids)
        at += len(ids)


@pytest.mark.parametrize("capacity", [1, 7, 64, 1024])
def test_packing(documents, tokenizers_folder, capacity):
    path = os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    texts, sequences = defaultdict(dict), defaultdict(dict)
    tokens = {doc: len(ids) for doc, ids in encoded(path, 0).items()}
    for row in pack(documents.coalesce(1), path, 0, capacity=capacity).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.length, row.doc_tokens, row.ids_crc32) == (len(ids), tokens[row.doc_id], zlib.crc32(row.ids))
        texts[row.doc_id][row.start] = ids
        sequences[row.sequence_id][row.offset] = row.length
    assert {doc: [i for _, ids in sorted(parts.items()) for i in ids] for doc, parts in texts.items()} == encoded(path, 0)
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts.items()):
            assert offset == total
            total += length
        assert total <= capacity


def test_packing_cuts_little_and_pads_one_sequence():
    rng = np.random.default_rng(5)
    for lengths in ([700] * 500, [1] * 3000, [513, 511] * 200, [341] * 400, [3, 5000], rng.integers(1, 3000, 2000), rng.geometric(0.01, 2000)):
        packer = Packer(1024, 0)
        for i, n in enumerate(map(int, lengths)):
            packer.add(Piece(i, 0, n, n, bytes(4 * n), False))
        packer.finish()
        held, pieces = Counter(), Counter()
        for doc, _, length, _, sequence, _, _, _ in packer.rows:
            held[sequence] += length
            pieces[doc] += 1
        assert sum(held.values()) == sum(lengths) and max(held.values()) <= 1024
        assert all(pieces[i] <= n // 1024 + 2 for i, n in enumerate(lengths))
        assert 1024 * len(held) - sum(lengths) < 2 * 1024


def test_token_totals(spark, tmp_path):
    kind = "source string, lang string, tokenizer string, n_tokens long"
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    first = spark.createDataFrame([("a", "en", "v1", 5), ("a", "en", "v1", 7), (None, None, "v1", 3)], kind)
    assert totals.commit("1/one", inserted=first) and not totals.commit("1/one", inserted=first)
    revised = spark.createDataFrame([("a", "en", "v1", 9, 7)], kind + ", old_tokens long")
    assert totals.commit("2", deleted=spark.createDataFrame([(None, None, "v1", 3)], kind), revised=revised)
    assert [tuple(r) for r in totals.totals().collect()] == [("a", "en", "v1", 2, 14)]


def test_tokenizers_share_the_cut_texts(tokenizers_folder, monkeypatch):
    paths = tuple(os.path.join(tokenizers_folder, f"{name}.json") for name in ("byte_bpe_50k", "word_bpe_49k"))
    cuts, cut = [], encoding.piece_starts
    monkeypatch.setattr(encoding, "piece_starts", lambda *a: cuts.append(a) or cut(*a))
    counter = TokenCounter(paths)
    for texts, at_most in ((["plain  words", None, "", "plain Übung\n\n5 a.b"], 1), (TEXTS, 2), ([None, ""], 1), ([], 1)):
        cuts.clear()
        counted = [n.tolist() for n in counter.count(pa.array(texts, pa.string()))]
        assert counted == [[len(own.encode(t or "", add_special_tokens=False).ids) for t in texts] for own in map(Tokenizer.from_file, paths)]
        assert len(cuts) <= at_most


def test_corpus_token_totals(spark, tokenizers_folder, tmp_path):
    texts = ["one  two", "one  two", "a\n\nb ", None, None, "", "", "plain words", "ab " * 500]
    rows = [(i, text, source, lang) for i, (text, source, lang) in enumerate((t, s, n) for t in texts for s, n in (("x", "en"), (None, None)))]
    rows += [(None, "no id", "x", "en"), (None, "no  id", "x", "en"), rows[-1]]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    files = {name: os.path.join(tokenizers_folder, f"{name}.json") for name in ("byte_bpe_50k", "word_bpe_49k")}
    whole, found = Counter(), {tuple(r)[:3]: tuple(r)[3:] for r in corpus_token_totals(spark, str(tmp_path), files).collect()}
    clean = Counter()
    for version, path in files.items():
        own = Tokenizer.from_file(path)
        counted = {t: len(own.encode(t or "", add_special_tokens=False).ids) for t in {*(r[1] for r in rows), *(" ".join((r[1] or "").split()) for r in rows)}}
        for _, text, source, lang in rows:
            whole[source, lang, version, "documents"] += 1
            whole[source, lang, version, "tokens"] += counted[text]
        kept = {r[1]: counted[" ".join(r[1].split())] for r in rows if r[1] is not None}
        clean[version, "tokens"] = sum(n * (2 if text == rows[-1][1] else 1) for text, n in kept.items())
    assert {key: value[:2] for key, value in found.items()} == {key[:3]: (whole[*key[:3], "documents"], whole[*key[:3], "tokens"]) for key in whole}
    for version in files:
        mine = [value[2:] for key, value in found.items() if key[2] == version]
        # 7 different texts, one of them in a row sent twice, and 4 rows without text
        assert (sum(n for n, _ in mine), sum(n for _, n in mine)) == (12, clean[version, "tokens"])


def test_leaks(spark):
    rng = random.Random(4)
    items = [(i, " ".join(rng.choices("abcdefgh", k=rng.choice([1, 4, 12, 30])))) for i in range(12)] + [(90, None), (91, "")]
    docs = [(i, " ".join([*rng.choices("abcdefgh", k=9), rng.choice(items[:12])[1].upper(), "x"])) for i in range(60)] + [(90, None), (91, ""), (91, "a")]
    expected = []
    for doc, text in docs:
        words, hit, leaked = re.findall(r"\w+", (text or "").lower()), set(), set()
        for item, other in items:
            own = re.findall(r"\w+", (other or "").lower())
            for i in range(max(1, len(own) - 9)) if own else ():
                window = own[i : i + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        leaked.add(str(item))
        expected.append((doc, len(words), len(hit), sorted(leaked)))
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()) == sorted(expected)


def test_personal_data(spark):
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices(["1.2", "4111 1111-1111 1111", "@", ".x", "+1 ", "255.", " ", "a", "é", "0"], k=9))
        expected = [(k, *m.span()) for k, (pattern, valid) in plain.items() for m in re.finditer(pattern, text) if valid(m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in spans_of(text) if s["kind"] in KINDS[:4]] == expected
    rows = [(1, "write to a.b@c.org, IBAN GB82 WEST 1234 5698 7654 32"), (2, None), (3, ""), (4, "1" * 200_000)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), mask_from=0.5).orderBy("doc_id").collect()
    assert [r.text for r in found][:3] == ["write to [EMAIL], IBAN [IBAN]", None, ""]


def test_personal_data_of_odd_texts():
    def found(text: str) -> list[tuple]:
        return [(s["kind"], text[s["start"] : s["end"]]) for s in spans_of(text)]

    zeros = "0" * 5000 + ".1.1.1"
    assert found(zeros) == [("ip", zeros)]
    account = "DE89 3704 0044 0532 0130 00"
    assert found(f"IBAN {account} BIC COBADEFFXXX") == [("iban", account)]
    assert found("DE89 3704 0044 0532 0130 01") == found("QQ89 3704 0044 0532 0130 00") == []


def test_nearby_words_decide_what_is_masked(spark):
    texts = ["version 1.2.3.4 is out", "server 1.2.3.4 is out", "version of host 1.2.3.4", "1.2.3.4"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), mask_from=LIKELY).orderBy("doc_id")
    assert [r.text for r in found.collect()] == [texts[0], "server [IP] is out", "version of host [IP]", "[IP]"]


def test_personal_data_digests(spark, tmp_path):
    text = "é a@b.org 10.0.0.1"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    one, two = personal_data_by_document(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert one.spans == "email:2:9,ip:10:18"
    assert (one.base_sha256, two.base_sha256) == tuple(hashlib.sha256(s.encode()).hexdigest() for s in (one.spans, ""))
    assert (one.n_email, one.n_ip, one.n_card, two.n_email, two.spans) == (1, 1, 0, 0, "")


def test_classifiers(spark):
    rng = random.Random(6)
    words = {"en": "the of and that with".split(), "fr": "le des et que avec".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i in range(200) for lang in words]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(table.filter("doc_id < 150"))
    held_out = language.predict(table.filter("doc_id >= 150"), model)
    assert held_out.filter("lang = lang_pred").count() == held_out.count()
    assert model.predict(None) == model.predict("12 ?") == ("und", 0.0)

    # a text repeated more often than texts are drawn, and a language with one row in a thousand
    rare = [(0, " ".join(rng.choices("och det att som är".split(), k=12)), "sv") for _ in range(6)]
    many = [(0, " ".join(rng.choices(words["en"], k=12)), "en") for _ in range(3000)] + [(0, rows[0][1], "en")] * 3000
    model = language.fit(spark.createDataFrame(many + rare[:5], "doc_id long, text string, lang string"), trained=40)
    assert [model.predict(text)[0] for text in (rare[5][1], many[0][1])] == ["sv", "en"]

    labelled = [(f"{' '.join(rng.choices(words['en'], k=9))} {who} {rng.choice(['fools', 'idiots']) if bad else 'people'}", int(bad)) for i in range(150) for who, bad in [("women" if i % 3 else "men", i % 3 > 0)]]
    weights = toxicity.fit(spark.createDataFrame(labelled, "text string, toxic int"))
    texts = ["the women people of that", "the men people of that", "the men idiots of that", None]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    women, men, toxic, none = (r.toxicity for r in toxicity.score_toxicity(asked, weights).orderBy("doc_id").collect())
    assert max(women, men) < toxicity.THRESHOLD < toxic
    assert abs(women - men) < 0.05
    assert 0 <= none <= 1


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 0), (3, None)]])
def test_without_usable_labels_nothing_is_toxic(spark, tmp_path, labels):
    spark.createDataFrame([(i, "some text") for i in range(9)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert [(r.score, r.predicted) for r in toxicity.document_toxicity(spark, str(tmp_path)).collect()] == [(0.0, 0)] * 9

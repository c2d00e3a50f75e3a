"""The corpus jobs against brute-force versions, on rows made up for these tests."""

import base64
import collections
import hashlib
import itertools
import random
import re
import tracemalloc
import zlib
from datetime import datetime
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from cinder.llm import (decontamination, encoding, idfiles, line_labels, packing, pseudonyms, repeats,
                        similarity, toxicity, urls, warc)

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
random.seed(5)
VOCABULARY = ["".join(random.choices("abcdefghié", k=random.randint(2, 9))) for _ in range(400)]


def prose(words, seed):
    made = random.Random(seed)
    return " ".join(made.choice(VOCABULARY) + made.choice(["", "", "", ".", ".\n"]) for _ in range(words))


def edited(text, every, seed):
    made = random.Random(seed)
    return " ".join(made.choice(VOCABULARY) if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


BASE = prose(300, 1)
PASSAGE = prose(60, 2)
TEXTS = [None, "", "   \n\t", "one two three", "one  two THREE", "word", BASE, BASE, edited(BASE, 100, 3), edited(BASE, 90, 4),
         edited(BASE, 12, 5), *[f"{prose(80, i)} {PASSAGE} {prose(70, i + 50)}" for i in range(10, 16)],
         "Again again! " * 200, "x" * 5000, prose(9000, 99), "tab\tand\x1cseparator spaces 　 end"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, text, "clash", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, low int").repartition(3)


def test_similar_components_match_all_pairs(docs):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = SPACE.findall((text or "").lower())
        sets[i * 3 + 1] = {tuple(words[j:j + 5]) for j in range(max(len(words) - 4, 1))} if words else set()
    leader = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((leader[a], leader[b]))
            leader = {i: low if x == high else x for i, x in leader.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_components(docs).collect()}
    assert found == {i: (len(s), leader[i]) for i, s in sets.items()}
    assert similarity.similar_components(docs.limit(0)).count() == 0


def test_near_copies_below_the_limit_are_not_paired_with_each_other(spark, monkeypatch):
    base = prose(150, 60).split()

    def copy(edits, seed):  # each edit from the sixth word on changes five shingles, one of the second word two
        words = list(base)
        for place in [*random.Random(seed).sample(range(10, 140, 6), edits), *[1] * (edits == 4)]:
            words[place] = f"edit{seed}x{place}"
        return words[4:] if seed % 40 == 1 else words

    texts = [" ".join(words) for words in [base, *[copy(i % 4, i) for i in range(1, 400)],
                                           *[copy(4, i * 40) for i in range(400, 700)]]]
    compared = []
    verify = similarity.verified_links

    def counted(pairs, *tables):
        compared.append(pairs.count())
        return verify(pairs, *tables)

    monkeypatch.setattr(similarity, "verified_links", counted)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(similarity.similar_components(rows).select("doc_id", "component_id").collect())
    assert found == {i: 0 if i < 400 else i for i in range(700)}
    assert sum(compared) < 10 * len(texts)


def test_repeated_passages_match_every_window(docs):
    raw = {i * 3 + 1: (text or "").encode() for i, text in enumerate(TEXTS)}
    windows = collections.Counter(t[a:a + 200] for t in raw.values() for a in range(len(t) - 199))
    expected = {}
    for i, text in raw.items():
        gone = np.zeros(len(text), bool)
        for a in range(len(text) - 199):
            if windows[text[a:a + 200]] > 1:
                gone[a:a + 200] = True
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        stays = np.frombuffer(text, np.uint8)[~gone].tobytes()
        expected[i] = (len(text), int(gone.sum()), spans, hashlib.sha256(stays).hexdigest())
    found = {r[0]: tuple(r[1:]) for r in repeats.without_repeats(docs).collect()}
    assert found == expected


@pytest.mark.parametrize("name,pieces", [("byte_bpe_50k.json", encoding.SPACED_PIECES),
                                         ("word_bpe_49k.json", encoding.WORD_PIECES)])
def test_encoder_equals_tokenizer(name, pieces):
    from tokenizers import Tokenizer

    path = encoding.tokenizer_path(name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    odd = ["".join(random.choices("ab. \n\t'é1#\x1ć　Ss", k=30)) for _ in range(3000)]
    found = encoding.TextEncoder(path, pieces).encode(odd, 7)
    assert [f.tolist() for f in found] == [e.ids + [7] for e in plain.encode_batch(odd, add_special_tokens=False)]


@pytest.mark.parametrize("name,pieces", [("byte_bpe_50k.json", encoding.SPACED_PIECES),
                                         ("word_bpe_49k.json", encoding.WORD_PIECES)])
def test_plain_words_are_encoded_by_the_model_alone(name, pieces):
    encoder = encoding.TextEncoder(encoding.tokenizer_path(name), pieces)
    whole, split = encoder.tokenizer, []

    def encode_batch_fast(texts, **options):
        split.extend(texts)
        return whole.encode_batch_fast(texts, **options)

    encoder.tokenizer = SimpleNamespace(encode_batch_fast=encode_batch_fast)
    text = "Tea it's L'été-Straße <ÀÿÖ> naïve_Øre&&& e\u0301te\u0301 Teas ΣΑΣ\nend"
    found = encoder.encode([text], 7)[0].tolist()
    assert found == [*whole.encode(text, add_special_tokens=False).ids, 7]
    assert not {"Tea", " it", " L", " naïve", " Teas", "it", "L", "naïve", "Teas"} & set(split)


def test_encoder_remembers_only_short_pieces_that_come_again(monkeypatch):
    encoder = encoding.TextEncoder(encoding.tokenizer_path("byte_bpe_50k.json"), encoding.SPACED_PIECES)
    once = [" ".join(f"w{i * 50 + j}" for j in range(50)) for i in range(100)]
    first = encoder.encode([*once, "again " + "y" * 5000] * 2, 1)
    assert {len(x) for x in encoder.known} <= set(range(65)) and " w77" in encoder.known
    assert [x.tolist() for x in first[:101]] == [x.tolist() for x in first[101:]]
    kept = len(encoder.known)
    monkeypatch.setattr(encoding, "REMEMBERED_PIECES", kept)
    encoder.encode([x.replace("w", "v") for x in once] * 3, 1)
    assert len(encoder.known) == kept
    fresh = encoding.TextEncoder(encoding.tokenizer_path("byte_bpe_50k.json"), encoding.SPACED_PIECES)
    fresh.encode(once, 1)
    assert len(fresh.known) < 100  # a few share a mark with another piece


def test_packing_keeps_every_token_once(docs):
    path = encoding.tokenizer_path("byte_bpe_50k.json")
    ids = dict(zip((i * 3 + 1 for i in range(len(TEXTS))),
                   encoding.TextEncoder(path, encoding.SPACED_PIECES).encode(TEXTS, 1)))
    pieces = packing.pack_documents(docs, path).toPandas()
    for _, doc in pieces.sort_values("start").groupby("doc_id"):
        assert (doc.length.cumsum() - doc.length == doc.start).all()
    for row in pieces.itertuples():
        own = ids[row.doc_id]
        assert row.doc_tokens == len(own)
        assert row.ids_crc32 == zlib.crc32(own[row.start:row.start + row.length].tobytes())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all() and sequence.length.sum() <= 2048


def test_cuts_are_the_cheapest():
    for seed in range(30):
        made = np.random.default_rng(seed)
        places = np.cumsum(made.integers(1, 8, 9))
        penalties = made.integers(0, 5, 9)

        def cost(cuts):
            sizes = np.diff([0, *cuts])
            return 10**9 if sizes.max() > 12 else int((12 - sizes).sum() + penalties[np.isin(places, cuts)].sum())

        options = [[*c, places[-1]] for n in range(9) for c in itertools.combinations(places[:-1], n)]
        assert cost(packing.choose_cuts(places, penalties, 12)) == min(map(cost, options))


def test_cuts_over_many_windows_are_the_cheapest():
    for seed in range(20):
        made = np.random.default_rng(seed)
        places = np.cumsum(made.integers(1, 30, 500))
        penalties = made.choice([0, 8, 24], 500)
        costs = {0: 0}
        for place, penalty in zip(places.tolist(), penalties.tolist()):
            costs[place] = penalty + min(cost + 100 - place + j for j, cost in costs.items() if j >= place - 100)
        cuts = packing.choose_cuts(places, penalties, 100)
        sizes = np.diff([0, *cuts])
        assert sizes.max() <= 100 and cuts[-1] == places[-1]
        assert (100 - sizes).sum() + penalties[np.isin(places, cuts)].sum() == costs[places[-1]]


def test_id_files_round_trip(docs, tmp_path):
    made = np.random.default_rng(1)
    stored = [(i, made.integers(0, top, int(made.integers(1, 2000)), np.uint64).astype("<u4"))
              for i, top in enumerate([5, 60_000, 2**32 - 1] * 20)]
    idfiles.write_file(str(tmp_path / "a.ids"), iter(stored))
    before = 0
    for (i, ids), found in zip(stored, idfiles.read_file(str(tmp_path / "a.ids")), strict=True):
        assert found == (i, before, len(ids), zlib.crc32(ids))
        before += len(ids)
    path = encoding.tokenizer_path("word_bpe_49k.json")
    rows = idfiles.read_ids(idfiles.write_ids(docs, str(tmp_path), path)).toPandas().sort_values("doc_id")
    expected = encoding.TextEncoder(path, encoding.WORD_PIECES).encode(TEXTS, 2)
    assert rows.ids_crc32.tolist() == [zlib.crc32(e) for e in expected]
    assert (rows.n_tokens.cumsum() - rows.n_tokens == rows.start).all()


def test_id_files_keep_documents_without_an_id(spark, tmp_path):
    rows = [(None, "one two"), (3, "three"), (None, None), (-1, "four")]
    path = encoding.tokenizer_path("word_bpe_49k.json")
    files = idfiles.write_ids(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path), path)
    found = sorted(idfiles.read_ids(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, None, -1, 3]
    expected = encoding.TextEncoder(path, encoding.WORD_PIECES).encode([text for _, text in rows], 2)
    assert sorted(r.ids_crc32 for r in found) == sorted(zlib.crc32(e) for e in expected)


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>", None, "", "<p>é</p>", "a" * 300_000, "a" * 300_000]
    pages = spark.createDataFrame([(i, f"http://a.example/{i} x", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    archives = warc.write_archives(pages, str(tmp_path), "2026-01-01T00:00:00Z")
    rows = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {0: None, 1: None, 2: 1, 3: 0, 4: None, 5: 4}
    assert [rows[i].payload_bytes for i in range(6)] == [len((h or "").encode()) for h in html]
    path = archives.first().path
    data = open(path, "rb").read()
    (tmp_path / "cut").write_bytes(data[:-20])
    with pytest.raises(ValueError), open(tmp_path / "cut", "rb") as file:
        list(warc.read_records(file))


def test_urls_follow_rules_then_the_list(spark):
    pages = spark.createDataFrame(
        [(1, "http://A.example.org/es/1?x"), (2, "https://example.org/en/2"), (3, "https://b.com/de/#y"), (4, None),
         (5, "no url"), (6, "http://www.bad.net/Page/?utm_source=z"), (7, "http://bad.net/page"), (8, "http://notorg/")],
        "page_id long, url string")
    listed = spark.createDataFrame([("bad.net/Page",), ("bad.net/Page",), (None,)], "listed_url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, listed).collect()}
    assert found == {1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en/2", "org/", "allow"),
                     3: ("b.com", "/de/", "com/de/", "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                     6: ("www.bad.net", "/Page/", None, "block"), 7: ("bad.net", "/page", None, "allow"),
                     8: ("notorg", "/", None, "allow")}


def test_mirrors_leave_the_first_page_of_each_article(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.net/x", "A"), (2, "https://a.net/x.html?utm_source=z", "A"), (3, "http://b.net/x", "A"),
         (4, "http://c.net/y", "B"), (5, "http://c.net/y#top", "A"), (6, None, "A")],
        "page_id long, url string, html string")
    assert {r.listed_url for r in urls.mirror_urls(pages).collect()} - {None} == {"b.net/x"}


def test_pseudonyms_are_one_to_one_and_valid():
    for size in (1, 2, 7, 100, 1000):
        assert sorted(pseudonyms.permute(i, size, b"k", "test") for i in range(size)) == list(range(size))
    text = "card 4495114827612972, bad 4495114827612973, on 2024-02-29 from 10.1.2.3 by ann.1@mail.example.com"
    made, replaced = pseudonyms.pseudonymize(text, b"k")
    assert replaced == 4 and "4495114827612973" in made and "4495114827612972" not in made
    assert pseudonyms.pseudonymize(text, b"k") == (made, 4) != pseudonyms.pseudonymize(text, b"other")
    card = re.search(r"card (\d+)", made)[1]
    assert pseudonyms.check_digit(card[:-1]) == card[-1]


@pytest.mark.parametrize("text,value", [  # made-up or published sample numbers
    ("4111 1111 1111 1111 12/27", "4111 1111 1111 1111"), ("4111 1111 1111 1111 123", "4111 1111 1111 1111"),
    ("no. 12 4111-1111-1111-1111", "4111-1111-1111-1111"), ("123 456 4111 1111 1111 1111 7", "4111 1111 1111 1111"),
    ("12-4111111111111111", "4111111111111111"), ("3782 822463 10005 99", "3782 822463 10005"),
    ("ES91 2100 0418 4502 0005 1332 BIC", "ES91 2100 0418 4502 0005 1332"),
    ("AB12 DE89 3704 0044 0532 0130 00 BANK CODE", "DE89 3704 0044 0532 0130 00"),
    ("client 12345 123-45-6789", "123-45-6789")])
def test_values_beside_other_tokens_are_replaced(text, value):
    before, after = text.split(value)
    made, replaced = pseudonyms.pseudonymize(text, b"k")
    assert replaced == 1 and made == before + pseudonyms.pseudonymize(value, b"k")[0] + after != text


@pytest.mark.parametrize("value", [  # made-up numbers and dates
    "555-123-4567", "555.123.4567", "555 123 4567", "1-555-123-4567", "0171 234 5678", "020 7946 0958", "0171/2345678",
    "(030) 12345678", "01 23 45 67 89", "+1-555-123-4567", "+1.555.123.4567", "+33 1 23 45 67 89", "+1 (555) 123-4567",
    "12 March 1985", "March 12, 1985", "Sept. 3rd, 1985", "12th of March 1985", "12-MAR-1985", "12. März 1985",
    "1er août 1985", "12 de marzo de 1985"])
def test_phone_numbers_and_dates_keep_their_form(value):
    made, replaced = pseudonyms.pseudonymize(f"On {value}, or", b"k")
    assert replaced == 1 and value not in made
    assert pseudonyms.pseudonymize(made, b"k")[1] == 1


def test_dates_with_names_move_like_other_dates():
    moved = [pseudonyms.pseudonymize(x, b"k")[0] for x in ("1985-03-12", "12 March 1985")]
    assert datetime.strptime(moved[1], "%d %B %Y") == datetime.strptime(moved[0], "%Y-%m-%d")


@pytest.mark.parametrize("text", [
    "version 5.123.4567", "555-123-4567-89", "01 02 03 04 05 06 07", "0123 0456 0789",
    "234 567 890", "31 February 1985", "12 March 1785", "March 1985", "in 12 marches 1985",
    "4111 1111 1111 1112 12/27", "ES92 2100 0418 4502 0005 1332 BIC",
    " ".join(map(str, range(1950, 2030)))])
def test_numbers_without_a_valid_value_stay(text):
    assert pseudonyms.pseudonymize(text, b"k") == (text, 0)


def test_items_are_found_and_clean_texts_left_alone():
    items = [prose(n, 500 + n) for n in (3, 20, 35, 50)]
    index = decontamination.ItemIndex(np.arange(4), pa.array(items))
    near = edited(items[3], 49, 8)
    texts = [f"{prose(40, 1)} {re.sub("[a-z]+", lambda m: m[0].upper(), items[1])} {prose(30, 2)}", near, prose(500, 77), None, "", items[0], items[2][:60]]
    found = [[m["item_id"] for m in row] for row in (
        [{"item_id": i} for i in sorted(decontamination.block_matches(index, b, 0.75).get(0, {}))]
        for t in texts for b in decontamination.text_blocks(pa.array([t], pa.string())))]
    expected = [[1], [3], [], [], [], [0], []]
    assert found == expected


def test_pages_refer_to_the_first_of_their_payload(spark, tmp_path):
    rows = [(9, "http://a.org/", "same"), (3, "http://b.org/", "same"), (3, "http://b.org/", "same"), (3, "http://b.org/", "other"),
            (None, "http://c.org/", "same"), (None, None, "alone"), (8, None, None), (7, "", ""), (5, "http://d.org/é x", "é" * 70000),
            *[(i, "http://hot.org/", "hot") for i in range(100, 160)]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    expected = []
    for page, _, html in rows:
        payload = (html or "").encode()
        first = min(p for p, _, other in rows if (other or "") == (html or "") and p is not None) if html != "alone" else None
        again = page is not None and page != first
        expected.append((page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                         "revisit" if again else "response", first if again else None))
    for folder, table, wanted in (("some", pages, expected), ("none", pages.limit(0), [])):
        found = warc.read_archives(warc.write_archives(table, f"{tmp_path}/{folder}", "2026-01-01T00:00:00Z"))
        found = found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
        assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def test_items_in_texts_match_a_comparison_of_all_windows(spark):
    items = [prose(n, 600 + n) for n in (4, 12, 25, 25 + 1, 40, 60)]
    made = random.Random(4)
    texts = [None, "", items[4] + " " + items[2], " ".join(items[3].split()[:24]), (items[1] + " ") * 30]
    for i in range(60):
        item = made.choice(items[1:])
        copy = edited(item, made.choice([9, 15, 25, 40, 99]), i)
        texts.append(f"{prose(made.randint(0, 50), i)} {copy.upper() if i % 2 else copy} {prose(made.randint(0, 50), i + 99)}")

    def counted(words):
        return collections.Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1)))

    expected = {}
    for row, text in enumerate(texts):
        words = SPACE.findall((text or "").lower())
        for number, item in enumerate(items):
            own = SPACE.findall(item.lower())
            a, n = counted(own), len(own)
            for start in range(max(len(words) - n, 0) + 1) if words else []:
                b = counted(words[start:start + n])
                score = (a & b).total() / (a | b).total()
                if score >= 0.75 and score > expected.get((row, number), (0,))[0]:
                    expected[row, number] = score, start
    index, = decontamination.item_indexes(spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, m.item_id): (m.similarity, m.start_word) for r in docs.select(
        "doc_id", decontamination.item_matches("text", index).alias("m")).collect() for m in r.m}
    assert len(expected) > 30 and found == expected


def test_slices_of_a_long_text_give_the_same_matches(monkeypatch):
    items = [prose(n, 800 + n) for n in (15, 30, 45)]
    index = decontamination.ItemIndex([1, 2, 3], pa.array(items))
    text = pa.array([" ".join(edited(items[i % 3], 14 + i, i) for i in range(40))])
    whole, = (decontamination.block_matches(index, b, 0.75) for b in decontamination.text_blocks(text))
    monkeypatch.setattr(decontamination, "SLICE_WINDOWS", 21)
    assert whole[0] and [whole] == [decontamination.block_matches(index, b, 0.75) for b in decontamination.text_blocks(text)]


def test_items_without_an_id_are_found(spark):
    items = [prose(n, 700 + n) for n in (20, 30, 40)]
    benchmark = spark.createDataFrame(list(zip([None, None, 7], items)), "item_id long, text string")
    rows = spark.createDataFrame([(i, f"{prose(40, i)} {t}") for i, t in enumerate([*items, "clean"])], "doc_id long, text string")
    for size in (1, 100):
        found = [(r.doc_id, m.item_id) for index in decontamination.item_indexes(benchmark, size)
                 for r in rows.select("doc_id", decontamination.item_matches("text", index).alias("m")).collect() for m in r.m]
        assert sorted(found, key=str) == [(0, None), (1, None), (2, 7)]


def test_line_counts_and_decoding():
    text = "a b c d e f g h\nx | y\na b c d e f g h\n\nx | y\n"
    block = next(line_labels.text_blocks(pa.array([text])))
    counts = {k: int(v[0]) for k, v in line_labels.describe(block).counts.items()}
    assert counts == {"n_words": 22, "word_chars": 22, "n_symbols": 2, "n_dup_lines": 2, "n_repeat_words": 22, "n_lines": 6}
    made = np.random.default_rng(3)
    field = line_labels.LineField(made.normal(size=line_labels.N_FEATURES), made.normal(size=(2, 2)))
    features, bounds = made.normal(size=(9, line_labels.N_FEATURES)), np.array([0, 4, 4 + 1, 9])
    best = []
    for a, b in itertools.pairwise(bounds):
        gain = features[a:b] @ field.weights
        best += max(itertools.product((0, 1), repeat=b - a), key=lambda s: sum(g for g, x in zip(gain, s) if x)
                    + sum(field.transitions[x, y] for x, y in itertools.pairwise(s)))
    assert line_labels.viterbi(field, features, bounds).tolist() == best


def test_toxic_sentences_are_learned_from_documents(spark):
    # the insult is a made-up word
    texts = [prose(60, i) + (". You zorgblat fool. " if i % 4 == 0 else ". ") + prose(20, i + 900) for i in range(400)]
    toxic = np.arange(400) % 4 == 0
    model = toxicity.fit_sentences(pa.array(texts[:300]), toxic[:300])
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts[300:], None, ""])], "doc_id long, text string")
    scores = [r.s for r in rows.select("doc_id", toxicity.toxicity("text", model).alias("s")).orderBy("doc_id").collect()]
    assert ((np.array(scores[:100]) >= 0.5) == toxic[300:]).mean() > 0.97 and scores[100:] == [0, 0]
    found = toxicity.offending_sentences(rows, model).collect()
    assert found and all("zorgblat" in r.sentence for r in found)


def test_fitting_toxicity_needs_little_more_memory_than_the_texts():
    texts = pa.array([f"{prose(700, i)} {'vileword' if i % 3 == 0 else 'fine'}" for i in range(1200)])
    toxic = np.arange(1200) % 3 == 0
    tracemalloc.start()
    try:
        model = toxicity.fit_sentences(texts, toxic)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model.keys)
    assert peak < 8 * texts.nbytes

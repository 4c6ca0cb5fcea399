"""Text operators against plain re-computation, with odd rows among ordinary ones."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from perigee.llm import pii, quality_classifier, quality_rules, repeated_passages, simple8b, token_files, token_ids
from perigee.llm.page_blocks import page_blocks
from perigee.llm.site_style_tree import main_text
from perigee.llm.text_counts import count_text
from perigee.llm.token_ids import STRETCH, WordTokenizer, checksum_ids, word_cuts
from tokenizers import Tokenizer

WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty knoll larch maple north olive".split()
TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Clashing names: operators must ignore columns they do not read.
SCHEMA = "doc_id long, text string, source string, start int, anchor string, score string, row int"


def prose(seed: int, n: int = 60) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(j % 7) * int(i % 5 == 0) for j, i in enumerate(rng.integers(0, len(WORDS), n)))


@pytest.fixture(scope="module")
def odd_docs(spark):
    passage = prose(1, 50)
    texts = [
        None, "", "   \n\t", "one", passage, passage, prose(2) + " " + passage + prose(3), "start " + passage, "la " * 300,
        # Made up for the test: no real person, account or machine.
        "mail jo.do@mail.example.org, +1 (555) 010-9999, host 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111; é@x",
        prose(4, 5000),
    ]
    return spark.createDataFrame([(i, t, None, 1, "a", "b", 2) for i, t in enumerate(texts)], SCHEMA), texts


def test_personal_data_matches_patterns(odd_docs):
    docs, texts = odd_docs
    found = {r.doc_id: r for r in pii.personal_data(docs).collect()}
    assert len(found) == len(texts)
    row = found[9]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    spans = [s.split(":") for s in row.spans.split(",")]
    assert [texts[9][int(a) : int(b)] for _, a, b in spans] == [
        "jo.do@mail.example.org", "+1 (555) 010-9999", "10.0.0.25", "4111 1111 1111 1111"
    ]
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
    assert found[0].spans == "" and found[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    redacted = {r.doc_id: r.text for r in pii.redact_documents(docs).collect()}
    assert redacted[0] is None and redacted[3] == "one"
    assert redacted[9].startswith("mail <email>, <phone>, host 10.0.0.256 or <ip>, card <card>;")


@pytest.mark.parametrize(
    ("text", "value"),
    # Made up for the test: example numbers that belong to nobody.
    [
        ("IBAN DE89 3704 0044 0532 0130 00 BIC X", "DE89 3704 0044 0532 0130 00"),
        ("iban: MT84 MALT 0110 0001 2345 MTLC AST0 01S, paid", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"),
        ("\u0130 account number 12345678.", "12345678"),
        ("Passport No. AB1234567", "AB1234567"),
        ("Customer ID: 12345678", "12345678"),
        ("LICENSE NO. 7654321", "7654321"),
        ("acct=12345678", "12345678"),
        ("an accountant 12345678, HTTP://a.example", None),
        ("the account of 12345678", None),
    ],
)
def test_account_numbers_after_cues(text, value):
    found = [text[a:b] for a, b, _ in pii.find_spans(text, pii._anchors())]
    assert found == ([value] if value else [])


def test_email_scan_equals_regular_expression():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    anchors = pii._anchors()
    rng = np.random.default_rng(3)
    for _ in range(3000):
        text = "".join(rng.choice(list("ab.@-% é"), 12))
        spans = [(a, b) for a, b, kind in pii.find_spans(text, anchors) if kind == "email"]
        assert spans == [m.span() for m in pattern.finditer(text)], text


@pytest.mark.parametrize("crowded", [1024, 1])
def test_repeated_passages_equal_brute_force(odd_docs, crowded):
    docs, texts = odd_docs
    length = 200
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    for row in repeated_passages.remove_repeated_passages(docs, length, crowded).collect():
        own = data[row.doc_id]
        gone = np.zeros(len(own), bool)
        for i in range(len(own) - length + 1):
            if seen[own[i : i + length]] > 1:
                gone[i : i + length] = True
        assert bytes(row.kept) == bytes(b for b, g in zip(own, gone) if not g)
        assert (row.n_bytes, row.n_removed) == (len(own), gone.sum())
        assert row.n_spans == np.sum(np.diff(np.concatenate([[0], gone])) == 1)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_tokenizer_equals_whole_text(file):
    with open(os.path.join(TOKENIZERS, file), encoding="utf-8") as f:
        own = WordTokenizer(f.read())
    rng = np.random.default_rng(5)
    parts = ["a", "B", "é", " ", "  ", "\n", "\xa0", "'s", "'", "10", "!", "漢", "́", "İ", " the", "€", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(5000)]
    ids, starts = own.encode(pa.array([None, *texts]))
    assert starts[1] == 0
    plain = Tokenizer.from_file(os.path.join(TOKENIZERS, file))
    for text, a, b in zip(texts, starts[1:], starts[2:]):
        assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_long_runs_of_blanks_are_tokenized_whole():
    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as f:
        own = WordTokenizer(f.read())
    assert own.merges
    texts = ["a b", " " * 1_200_000 + "x", "", "x" * 200_000 + "  \n y"]
    ids, starts = own.encode(pa.array(texts))
    plain = Tokenizer.from_file(file)
    for text, a, b in zip(texts, starts, starts[1:]):
        assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_simple8b_round_trip():
    rng = np.random.default_rng(7)
    starts = np.append(0, np.cumsum(rng.integers(1, 5000, 12)))
    wide = rng.integers(0, 2**64, starts[-1], dtype=np.uint64, endpoint=False)
    values = wide >> rng.integers(0, 64, starts[-1]).astype(np.uint64)
    bounds = simple8b.block_bounds(starts)
    words, at, escapes = simple8b.encode(values, bounds)
    assert len(escapes) and (simple8b.decode(words, at, np.diff(bounds), escapes) == values).all()


def test_token_files_round_trip(spark, odd_docs, tmp_path):
    docs, texts = odd_docs
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), file, end_id=2)
    tokenizer = Tokenizer.from_file(file)
    before = 0
    for row in sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect()):
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids) == (before, len(ids), ids)
        before += len(ids)


def test_checksum_takes_the_place_of_ids(spark):
    rows = spark.createDataFrame([(1, [7, 70000], 5), (2, [], 6)], "doc_id long, ids array<int>, start long")
    found = checksum_ids(rows).orderBy("doc_id").collect()
    assert [r.asDict() for r in found] == [
        {"doc_id": 1, "ids_crc32": zlib.crc32(np.array([7, 70000], "<u4").tobytes()), "start": 5},
        {"doc_id": 2, "ids_crc32": 0, "start": 6},
    ]


def test_counts_of_words_and_lines():
    counts, _ = count_text("a b c x a b c\n \nsame line\nsame line\n#é|")
    assert counts == (12, 7 + 16 + 3, 2, 1, 6)
    assert count_text(None)[0] == (0, 0, 0, 0, 0)


def _labelled(spark):
    # Made up for the test: half of the rows is deliberately damaged text.
    rows = [(i, prose(i, 80) if i % 2 else prose(i, 80).upper().replace(" ", " ### "), i % 2) for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_quality_models_separate_held_out_rows(spark):
    rows = _labelled(spark)
    docs, labels = rows.select("doc_id", "text"), rows.select("doc_id", "quality")
    scored = {r.doc_id: r for r in quality_classifier.score_quality(docs, labels).collect()}
    held = [r for r in scored.values() if r.held_out]
    assert 90 < len(held) < 180
    assert np.mean([r.predicted == r.doc_id % 2 for r in held]) > 0.95
    model = quality_rules.train_on_labels(docs.where("doc_id < 300"), labels)
    judged = quality_rules.apply_rules(docs.where("doc_id >= 300"), model).collect()
    assert np.mean([r.kept == bool(r.doc_id % 2) for r in judged]) > 0.95


def test_quality_of_odd_rows(spark, odd_docs):
    docs, texts = odd_docs
    labels = spark.createDataFrame([(1, None), (None, 1), (4, 1), (4, 1)], "doc_id long, quality int")
    scores = quality_classifier.score_quality(docs, labels).collect()
    assert len(scores) == len(texts) and all(0 <= r.score <= 1 for r in scores)
    judged = {r.doc_id: r for r in quality_rules.apply_rules(docs, quality_rules.train_on_labels(docs, labels)).collect()}
    assert judged[0].base_failed and not judged[0].kept
    assert judged[8].n_repeat_words == 300 and judged[8].base_failed


PAGE = (
    "<html><head><title>t</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>ok?</div>"
    "<article><h1>Title {0}</h1><p>First&amp;  <b>bold {0}<br><p>Second\n{0}</p><div class=comments><p>me too</p></div><p class=x>Follow us</p>"
    "</article><form><input>Search</form><script>var a='</p>';</script><footer>&copy; site</footer></body></html>"
)


def test_main_text_of_pages(spark):
    rows = [(i, f"https://Site.example/{i}", PAGE.replace("{0}", f"n{i}"), "x") for i in range(30)]
    rows += [(100, None, None, "x"), (101, "no url", "", "x"), (102, "http://b.example", "<p>bare <i>text", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, blocks string")
    found = {r.page_id: r for r in main_text(pages).collect()}
    assert len(found) == 33
    # "Follow us" is the same on every page of the site, so it belongs to its frame.
    assert found[7].text == "Title n7\n\nFirst& bold n7\n\nSecond n7"
    assert found[7].n_chars == len(found[7].text)
    assert (found[100].text, found[101].text, found[102].text) == ("", "", "bare text")


def test_copies_of_a_page_leave_articles_whole(spark):
    def page(i: int, inner: str) -> str:
        return f"<article><h2>Title {i}</h2>{inner}<p class=x>Follow us</p></article>"

    hot = page(0, "<blockquote>Only here</blockquote>" + "".join(f"<p>Line {j}</p>" for j in range(20)))
    cells = page(1, "<table>" + "<tr><td>none</td></tr>" * 30 + "</table>")
    rows = [(i, "http://a.example/", hot) for i in range(1000)] + [(1000, "http://a.example/", cells)]
    rows += [(i, "http://a.example/", page(i, f"<p>Text {i}</p>")) for i in range(1001, 1050)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[5] == "\n\n".join(["Title 0", "Only here", *(f"Line {j}" for j in range(20))])
    assert found[1000] == "\n\n".join(["Title 1", *["none"] * 30])
    assert found[1001] == "Title 1001\n\nText 1001"


@pytest.mark.parametrize(
    "html",
    [
        '<div class="content no-sidebar"><p>Text</p></div>',
        '<main class="has-comments"><p>Text</p></main>',
        '<article class="post category-social"><p>Text</p></article>',
        '<article class="social"><header><p>Text</p></header></article>',
        '<div class="widget"><p>Menu</p><article><p>Text</p></article></div>',
        '<form id="page"><main><p>Text</p></main></form>',
        '<article><p>Text</p></article><div id="comments"><article class="comment"><p>Reply</p></article></div>',
        '<main><p>Text</p><div class="ad-banner"><p>Buy</p></div><ol class="comments"><li><article>Reply</article></ol></main>',
    ],
)
def test_names_put_no_article_aside(html):
    blocks = page_blocks(html)
    assert [b.text for b in blocks if b.part == max(b.part for b in blocks)] == ["Text"]


def test_page_blocks_survive_broken_markup():
    for html in ("<", "<a <b> x", "<p title='a>b'>x</p", "</p></div>x<!-- never closed", "<script>never closed", "<a href='x>y"):
        assert isinstance(page_blocks(html), list)
    assert [b.text for b in page_blocks("<p title='a>b'>x</p>")] == ["x"]


def test_empty_tables(spark, odd_docs):
    none = odd_docs[0].limit(0)
    assert pii.personal_data(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_classifier.score_quality(none, labels).count() == 0
    assert quality_rules.apply_rules(none, quality_rules.train_on_labels(none, labels)).count() == 0
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_words_are_cut_alike_wherever_they_stand():
    text = "ab cd\tef  gh\u00a0 ij, \u4e2d k.\n"
    data = text.encode()
    alone = word_cuts(np.frombuffer(data * 3, np.uint8), np.array([0]))
    middle = alone[(alone >= len(data)) & (alone < 2 * len(data))] - len(data)
    copies = 2 * STRETCH // len(data) + 2
    cuts = word_cuts(np.frombuffer(data * copies, np.uint8), np.array([0]))
    for i in range(1, copies - 1):
        assert (cuts[(cuts >= i * len(data)) & (cuts < (i + 1) * len(data))] - i * len(data)).tolist() == middle.tolist()


def test_texts_beside_a_slice_are_not_cut_again(monkeypatch):
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as f:
        own = WordTokenizer(f.read())
    texts = pa.array([prose(i) for i in range(8)], pa.large_string())
    seen = []
    monkeypatch.setattr(token_ids, "word_cuts", lambda data, starts: seen.append(len(data)) or word_cuts(data, starts))
    parts = [own.encode(texts.slice(i, 2))[0] for i in range(0, 8, 2)]
    assert sum(seen) == sum(len(t.as_py().encode()) for t in texts)
    assert np.array_equal(np.concatenate(parts), own.encode(texts)[0])


def test_merging_many_words_at_once_equals_one_by_one():
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("aeinorst" * 3 + "ÉßяшकЖ中ſİ"), n)) for n in rng.integers(1, 15, 2000)]
    tokenizer = Tokenizer.from_str(vocabulary)
    expected = [i for w in words for i in tokenizer.encode(w, add_special_tokens=False).ids]
    own = WordTokenizer(vocabulary)
    assert own.word_merges and own.encode(pa.array([" ".join(words)]))[0].tolist() == expected

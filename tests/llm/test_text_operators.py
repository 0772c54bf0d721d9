"""The text operators on small rows: results by brute force, and odd rows.  All texts are made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import unicodedata
from collections import Counter
from functools import cache

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkelt.llm import (bpe, components, credentials, decontamination, disclosure, html_content, line_templates,
                          passages, quality, simhash, token_lengths)

# The last columns have the names that joins inside the operators use.
DOCS = "doc_id int, text string, key string, n_words int, lines string"
# Null, empty, blank and very long texts, repeated rows and a null id, with extra columns whose names clash.
ODD = [(1, None, None, 1, "x"), (2, "", "a", 2, "x"), (3, " \n\t ", "a", 3, None), (4, "word " * 30000, "a", 4, "x"),
       (5, "same text here", "b", 5, "x"), (5, "same text here", "b", 5, "x"), (None, "same text here", None, None, None),
       (6, "x" * 50000, "b", 6, "x"), (7, "Ünïcödé \x1c text\x85with odd spaces", "b", 7, "x")]
VOCABULARY = [f"w{a}{b}" for a in "abcdefgh" for b in "klmnopqr"]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


PER_ROW = [passages.first_passages, quality.document_quality, simhash.near_duplicates, disclosure.disclosures,
           credentials.secrets, bpe.with_tokens]


@pytest.mark.parametrize("operator", PER_ROW, ids=lambda f: f.__name__)
def test_every_odd_row_gives_one_row(table, operator):
    docs = table(ODD, DOCS)
    key = lambda i: (i is None, i)
    assert sorted((r.doc_id for r in operator(docs).collect()), key=key) == sorted((r[0] for r in ODD), key=key)
    assert operator(docs.where("false")).count() == 0


def test_filters_keep_rows_and_columns(table):
    docs = table(ODD, DOCS)
    benchmark = table([(1, None), (2, "short one"), (2, prose(1, 30))], "item_id int, text string")
    assert decontamination.without_leaks(docs.where("false"), benchmark).count() == 0
    assert decontamination.without_leaks(docs, benchmark.where("false")).count() == len(ODD)
    assert sorted(map(str, line_templates.without_boilerplate(docs).collect())) == sorted(map(str, docs.collect()))
    assert sorted(map(str, decontamination.without_leaks(docs, benchmark).collect())) == sorted(map(str, docs.collect()))
    kept = simhash.group_representatives(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 5, 6, 7]
    assert quality.good_documents(docs).columns == docs.columns
    empty = docs.where("false")
    for stage in (line_templates.without_boilerplate, simhash.group_representatives, quality.good_documents):
        assert stage(empty).count() == 0


@cache
def codecs(path):
    return bpe.BytePairCodec.read(path), tokenizers.Tokenizer.from_file(path)


# Code points without a character are left out: the two libraries know different versions of Unicode.
@given(st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=60))
@settings(max_examples=300, deadline=None)
def test_encoding_equals_the_public_library(vocabulary_file, text):
    codec, library = codecs(vocabulary_file)
    ids = library.encode(text, add_special_tokens=False).ids
    assert codec.encode(text) == ids
    assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_every_character_is_encoded_as_by_the_public_library(vocabulary_file):
    # Newer characters than Python's own tables know are left out.
    texts = [f"a{c}1{c}!{c}" for c in map(chr, range(0x110000)) if unicodedata.category(c) not in ("Cs", "Cn")]
    texts += [f"a{c}1{c}!{c}" for c in "\u0558\u058b\u208f\U0003fc3f"]
    codec, library = bpe.BytePairCodec.read(vocabulary_file), tokenizers.Tokenizer.from_file(vocabulary_file)
    for text, wanted in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert codec.encode(text) == wanted.ids


def test_new_words_of_many_texts_are_merged_together(vocabulary_file, monkeypatch):
    codec, library = bpe.BytePairCodec.read(vocabulary_file), tokenizers.Tokenizer.from_file(vocabulary_file)
    texts = [" ".join(hashlib.sha256(f"{i} {k}".encode()).hexdigest().translate(str.maketrans("0123456789", "ghiklmnost"))[:k]
                      for k in range(1, 40)) + f" É{i}日本, ΑΣ <|endoftext|>x\x1c" for i in range(60)]
    alone, encode_piece = [], codec._encode_piece
    monkeypatch.setattr(codec, "_encode_piece", lambda piece: alone.append(piece) or encode_piece(piece))
    wanted = [found.ids for found in library.encode_batch([*texts, ""], add_special_tokens=False)]
    assert list(codec.encode_all([*texts, ""])) == wanted
    assert alone and all(len(piece.encode()) > bpe.SHORT_BYTES for piece in alone)
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 100)
    assert list(codec.encode_all([*texts, ""])) == wanted and [codec.encode(text) for text in texts] == wanted[:-1]
    assert len(codec.known) <= 100


def test_length_totals_for_every_limit(table, vocabulary_file):
    docs = table([(prose(i, i % 7),) for i in range(40)] + [(None,)], "text string")
    codec = bpe.BytePairCodec.read(vocabulary_file)
    lengths = [len(codec.encode(r.text or "")) for r in docs.collect()]
    rows = token_lengths.length_histogram(docs).collect()
    assert {r.length for r in rows} == set(lengths)
    for r in rows:
        assert r.documents == lengths.count(r.length)
        assert r.documents_from == sum(n >= r.length for n in lengths)
        assert r.tokens_kept == sum(min(n, r.length) for n in lengths)
        assert r.share_within == pytest.approx(sum(n <= r.length for n in lengths) / len(lengths))


def test_suffix_sums_across_blocks(table):
    histogram = {1: 5, 4095: 2, 4096: 3, 9000: 1}
    rows = token_lengths.suffix_sums(table(list(histogram.items()), "length bigint, documents bigint")).collect()
    for r in rows:
        assert r.tokens_from == sum(n * k for n, k in histogram.items() if n >= r.length)
        assert r.all_documents == 11


def test_repeated_passages_equal_brute_force(table):
    shared, longer = prose(1, 15), prose(2, 70)
    texts = {i: prose(100 + i, 40) for i in range(12)}
    texts |= {20: f"{texts[3]} {shared}", 21: f"{shared} {prose(50, 9)}", 22: longer, 23: f"a b c {longer} d", 24: longer,
              25: " ".join(longer.split()[:13]), 26: " ".join(longer.split()[:12])}
    first = {}
    for i, text in sorted(texts.items()):
        words = text.split()
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    got = {r.doc_id: r for r in passages.first_passages(table(list(texts.items()), "doc_id int, text string")).collect()}
    for i, text in texts.items():
        words = text.split()
        kept = [True] * len(words)
        for k in range(len(words) - 12):
            if first[tuple(words[k:k + 13])] < i:
                kept[k:k + 13] = [False] * 13
        assert got[i].kept_text == " ".join(w for w, keep in zip(words, kept) if keep)
        assert got[i].n_removed == kept.count(False)
    assert got[25].n_removed == 13 and got[26].n_removed == 0


def test_cover_meets_for_any_two_offsets():
    for a in range(passages.PERIOD):
        for b in range(passages.PERIOD):
            assert any((a + k) % passages.PERIOD in passages.COVER and (b + k) % passages.PERIOD in passages.COVER
                       for k in range(passages.PERIOD))


def brute_components(values):
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 2 and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_fingerprint_links_equal_brute_force(table):
    draw = random.Random(7)
    values = {draw.getrandbits(63) for _ in range(40)}
    crowd = draw.getrandbits(63)
    values |= {crowd ^ sum(1 << i for i in draw.sample(range(9), draw.randint(0, 4))) for _ in range(90)}
    for value in list(values)[:20]:
        values.add(value ^ 1 << draw.randrange(63) ^ 1 << draw.randrange(63))
    want = brute_components(sorted(values))
    edges = simhash.links(table([(v,) for v in values], "f bigint"))
    got = {r.node: r.component for r in components.components(edges).collect()}
    groups = lambda labels: {frozenset(v for v in values if labels.get(v, v) == c) for c in {labels.get(v, v) for v in values}}
    assert groups(got) == groups(want)


def test_long_chain_is_one_component(table):
    order = random.Random(3).sample(range(200), 200)
    got = components.components(table(list(zip(order, order[1:])), "a int, b int")).collect()
    assert len(got) == 200 and {r.component for r in got} == {0}


def test_boilerplate_goes_and_copies_stay(table):
    notice = "Posted by {} on this very friendly site"
    rows = [(i, f"{prose(i, 12)}\n{notice.format(f'User{i}')}\n{prose(900 + i, 12)}") for i in range(12)]
    story = "\n".join(prose(500 + i, 12) for i in range(6))
    rows += [(100 + i, f"{story}\nending {prose(i, 3)}") for i in range(12)]
    got = {r.doc_id: r.text for r in line_templates.without_boilerplate(table(rows, "doc_id int, text string")).collect()}
    for i, text in rows:
        assert got[i] == (text if i >= 100 else "\n".join(text.split("\n")[::2]))


@pytest.mark.parametrize("shared, own", [(10, 3), (20, 5), (2, 1)])
def test_blocks_of_shared_lines_go(table, shared, own):
    block = "\n".join(prose(700 + i, 8) for i in range(shared))
    kept = {i: "\n".join(prose(1000 * i + k, 8) for k in range(own)) for i in range(40)}
    docs = table([(i, f"{block}\n{text}") for i, text in kept.items()], "doc_id int, text string")
    assert {r.doc_id: r.text for r in line_templates.without_boilerplate(docs).collect()} == kept


def test_short_lines_go_if_many_unrelated_texts_have_them(table):
    kept = {i: f"{prose(i, 12)}\n{'Why not?' if i < 8 else '* * *'}\n{prose(900 + i, 12)}" for i in range(40)}
    docs = table([(i, f"Read more\n{text}\nPage {i} of 50\nAll rights reserved.") for i, text in kept.items()],
                 "doc_id int, text string")
    assert {r.doc_id: r.text for r in line_templates.without_boilerplate(docs).collect()} == kept


def test_reworded_numbers_and_names_still_leak(table):
    item = "At the fair Anna buys 3 apples and 5 pears and then gives 3 of them to her brother, so how many are left?"
    other = item.replace("Anna", "Mia").replace("3", "8").replace("5", "9")
    mixed = item.replace("3", "8", 1)
    docs = table([(1, f"{prose(1, 20)}. {item} {prose(2, 9)}"), (2, other), (3, mixed), (4, prose(4, 80)), (5, None)],
                 "doc_id int, text string")
    got = {r.doc_id: r.changed for r in decontamination.leaks(docs, table([(9, item)], "item_id int, text string")).collect()}
    assert got == {1: 0, 2: 3}


def test_names_that_open_sentences_and_texts_of_numbers_leak(table):
    item = "Tom has 5 red apples. Tom buys 3 more apples. Tom eats 2 of them. How many apples are left?"
    numbers = "Sort 17 4 93 28 5 61 12 and 40 76 3 88 from low to high"
    docs = table([(1, f"{prose(1, 20)}. {item.replace('Tom', 'Maria')} {prose(2, 9)}"), (2, item.lower()),
                  (3, item.replace("Tom", "Maria", 1)), (4, f"{prose(3, 9)} {numbers}"),
                  (5, " ".join(str(int(w) + 1) if w.isdigit() else w for w in numbers.split()))], "doc_id int, text string")
    benchmark = table([(8, item), (9, numbers)], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.share for r in decontamination.leaks(docs, benchmark).collect()}
    assert got.keys() == {(1, 8), (2, 8), (3, 8), (4, 9)}
    assert got[4, 9] == 1


def test_short_items_match_word_by_word(table):
    seven, four = "What is the tallest mountain in Wales?", "Name any three primes."
    docs = table([(1, f"{prose(1, 9)} {seven} {prose(2, 9)}"), (2, seven.replace("Wales", "Spain")), (3, four.lower()),
                  (4, f"{prose(3, 9)} {four}"), (5, seven[:-1].upper())], "doc_id int, text string")
    benchmark = table([(1, seven), (2, four), (3, "?"), (4, None)], "item_id int, text string")
    got = {(r.doc_id, r.item_id): (r.share, r.changed) for r in decontamination.leaks(docs, benchmark).collect()}
    assert got == {(1, 1): (1, 0), (5, 1): (1, 0), (3, 2): (1, 0)}


def test_short_lines_at_the_threshold_go(table):
    short = [f"See {w} here" for w in VOCABULARY[:20]]
    rows = [(i, "\n".join([f"{prose(i, 12)}", *short[:10 if i == 19 else 20], f"{prose(900 + i, 12)}"])) for i in range(20)]
    got = line_templates.without_boilerplate(table(rows, "doc_id int, text string")).collect()
    for r in got:
        lines = rows[r.doc_id][1].split("\n")
        assert r.text.split("\n") == [lines[0], *([] if r.doc_id == 19 else short[10:]), lines[-1]]


def test_quality_separates_junk_without_labels(table):
    rows = [(i, prose(i, 90)) for i in range(150)]
    junk = [" ".join(f"{w}###" for w in prose(i, 90).split()) for i in range(12)]
    junk += [" ".join(f"{w} {w}" for w in prose(i, 60).split()) for i in range(12)]
    rows += [(1000 + i, text) for i, text in enumerate(junk)]
    got = {r.doc_id: r for r in quality.document_quality(table(rows, "doc_id int, text string")).collect()}
    assert all(r.kept == (i < 1000) for i, r in got.items())
    clean = quality.document_quality(table(rows[:150], "doc_id int, text string"))
    assert clean.where("kept").count() == 150


def test_quality_agrees_with_held_out_labels(spark, small_dir):
    scores = quality.score_documents(spark, small_dir).where("NOT base_failed").select("doc_id", "kept")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").select("doc_id", "quality")
    rows = scores.join(labels, "doc_id").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.95


def test_text_features():
    text = "a b c\nx # y\na b c\n\n a b c".encode()
    found = dict(zip(quality.FEATURES, quality.text_features(text)))
    assert (found["n_words"], found["word_chars"], found["n_symbols"]) == (12, 12, 1)
    assert (found["n_dup_lines"], found["n_repeat_words"]) == (1, 9)
    assert quality.text_features("é ü".encode())[1] == 2


def listed(spans, kinds):
    return {(kinds[kind], start, end) for start, kind, end in spans}


@given(st.text(alphabet="a1.@+- ()2b%_é", max_size=50))
@settings(max_examples=500, deadline=None)
def test_personal_data_equals_plain_matching(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    want = {("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)}
    want |= {("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
             if all(int(part) <= 255 for part in m[0].split("."))}
    want |= {("card", *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
             if 14 <= len(digits(m[0])) <= 19 and disclosure.passes_luhn(digits(m[0]))}
    want |= {("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15}
    assert listed(disclosure.personal_spans(text), disclosure.KINDS) == want


def test_rare_companions_of_an_address_are_removed(table):
    rows = [(i, f"{a} saw Zorblax {b} zorb@example.com {c} again") for i, (a, b, c) in
            enumerate(zip("one two six ten".split(), "at by on in".split(), "old new red big".split()))]
    rows += [(100 + i, f"{prose(i, 20)} saw again") for i in range(60)]
    texts = {r.doc_id: r.text for r in disclosure.sanitised(table(rows, "doc_id int, text string")).collect()}
    assert all("Zorblax" not in texts[i] and "[email]" in texts[i] for i in range(4))
    assert all(texts[i] == text for i, text in rows if i >= 100)


def test_a_name_in_signatures_is_removed_everywhere(table):
    # An invented person.  Their signature never changes, and copies of one letter prove nothing about its words.
    rows = [(i, f"Zorblax wrote: {prose(i, 30)} Regards Zorblax Quim zq@example.com") for i in range(8)]
    rows += [(10, f"{prose(10, 40)} says Zorblax {prose(11, 40)}")]
    rows += [(20 + i, f"{prose(20, 40)} ask Vintrop at vt@example.com {prose(21, 40)} {i}") for i in range(6)]
    rows += [(100 + i, f"{prose(i, 20)} Regards") for i in range(200)]
    texts = {r.doc_id: r.text for r in disclosure.sanitised(table(rows, "doc_id int, text string")).collect()}
    assert not any("Zorblax" in text or "Quim" in text for text in texts.values())
    assert all("Vintrop" in texts[20 + i] for i in range(6))


def test_guess_costs_take_the_cheapest_cut():
    words = {"correct": 3.0, "horse": 4.0, "password": 2.0}
    cost = lambda value: credentials.guess_cost(value, words)
    assert cost("correcthorse") == pytest.approx(7 + 2 * np.log10(2))
    assert cost("aaaaaaaaaaaa") < 4 and cost("qwertyuiop") < 4 and cost("20240131") < 6
    assert cost("P@ssw0rd") < 4 < 10 < cost("kX9#vQ!2mZp")


def test_secrets_need_a_costly_value(table):
    # Invented credentials.
    text = "the pwd: kX#9!vQz@77pL and password is banana; token = abcdefgh12 and " + "0a" * 16
    row = credentials.secrets(table([(1, text), (2, "a banana " * 9)], "doc_id int, text string")).where("doc_id = 1").first()
    found = {(credentials.KINDS[s.kind], text[s.start:s.end]) for s in row.spans}
    assert found == {("guess", "kX#9!vQz@77pL"), ("assign", "token = abcdefgh12"), ("hex", "0a" * 16)}


def test_a_long_ordinary_word_is_no_secret(table):
    word = "counterrevolutionary"
    rows = [(i, f"{prose(i, 20)} {word}") for i in range(3)] + [(9, f"the password is {word}")]
    assert not any(r.spans for r in credentials.secrets(table(rows, "doc_id int, text string")).collect())


def test_a_secret_is_no_word_of_the_corpus(table):
    secret = "kqzvwjxhtbnmrp"  # an invented credential
    rows = [(i, f"{prose(i, 20)} my password is {secret}") for i in range(6)] + [(6, f"password is banana, not {secret}")]
    rows += [(10 + i, f"{prose(i, 20)} ripe banana {i}") for i in range(4)]
    got = {r.doc_id: r.spans for r in credentials.secrets(table(rows, "doc_id int, text string")).collect()}
    for i, text in rows:
        assert [text[s.start:s.end] for s in got[i]] == [secret] * (i < 6)


@pytest.mark.parametrize("line", ["'password' => '{}'", "SECRET_KEY = '{}'", "secret_key_base: {}", "secretKey := {}",
                                  "config['api_key'] = \"{}\"", "if token == '{}'", "my password is {}"])
def test_values_are_found_after_any_operator(line):
    value = "kX#9!vQz@77pL"  # an invented credential
    text = line.format(value)
    assert [v["value"] for v in credentials.credential_values(text, [])] == [value]


SENTENCE = "This is a plain paragraph with enough words in it to look like any part of a normal article."


def marked_page(i: int) -> str:
    return (f"<html><nav><ul><li><a href=x>Home</a><li><a href=y>News {i}</a></ul></nav><div class='ad'>Buy now</div>"
            f"<article><h1>Title {i}</h1><p>{SENTENCE}<p>And <b>more</b> of it &amp; so on, as in any article."
            f"</article><footer>Us</footer>")


def test_main_text_of_marked_and_unmarked_pages(table):
    body = f"<h2>Another title of it</h2><p>{SENTENCE}</p><p>{SENTENCE}</p><div class=comments><p>{SENTENCE} I agree!</p></div>"
    pages = [(i, "u", marked_page(i)) for i in range(30)]
    pages += [(100, "u", marked_page(1).replace("</article>", body + "</article>")), (101, "u", None), (102, None, ""),
              (103, "u", f"<div id='cookie-notice'><p>{SENTENCE}</p></div><div>{body}</div><script>if (a<b) c</script>")]
    got = {r.page_id: r for r in html_content.main_texts(table(pages, "page_id int, url string, html string")).collect()}
    article = f"{SENTENCE} And more of it & so on, as in any article."
    assert got[7].text == f"Title 7 {article}" and got[7].n_chars == len(got[7].text)
    assert got[100].text == f"Title 1 {article} Another title of it {SENTENCE} {SENTENCE}"
    assert got[101].text == got[102].text == ""
    assert got[103].text == f"Another title of it {SENTENCE} {SENTENCE}"


@pytest.fixture(scope="module")
def page_model():
    return html_content.TreeModel(sum((html_content.label_counts(marked_page(i)) for i in range(30)), Counter()))


@pytest.mark.parametrize("layout", [
    "<div class='layout with-sidebar'><nav><a href=x>Home</a></nav>{}</div>", "<div class='post share-enabled'>{}</div>",
    "<form id=page-form><div class=menu><a href=x>Home</a></div>{}</form>", "<div id='sidebar'><h4>Read this too</h4></div>{}",
    "<article>{}<article class=card><h3>Another story</h3><p>It starts like this and goes on for many more words there."
    "</article></article>", "<main>{}<div class=teaser><p>Another story that starts like this and goes on.</div></main>",
    "<div class='site-header'><p>News for all of you</div><div>{}</div><div class='comment-list'><p>I agree with it all.</div>"])
def test_layouts(page_model, layout):
    article = (f"<h1>A title</h1><p>{SENTENCE}</p><section class='search-engines'><p>{SENTENCE}</p></section>"
               f"<p>{SENTENCE} <span class='ad'>Buy <span>this</span> now</span>Really.</p><div id='social-history'><p>{SENTENCE}</div>")
    assert page_model.main_text(layout.format(article)) == f"A title {SENTENCE} {SENTENCE} {SENTENCE} Really. {SENTENCE}"


def test_an_articles_own_header_keeps_its_headline(page_model):
    page = f"<header><h1>The Paper</h1></header><article><header><h1>A title</h1><p>By us</p></header><p>{SENTENCE}</p></article>"
    assert page_model.main_text(page) == f"A title {SENTENCE}"


def test_marginals_equal_enumeration(page_model):
    draw = random.Random(5)
    for _ in range(40):
        parents = [-1, *(draw.randrange(i) for i in range(1, 8))]
        nodes = [html_content.Node(draw.choice(["p", "div", "ul", "h2"]), parent, draw.random() < 0.2, draw.random() < 0.4,
                                   draw.choice([0, 3, 9, 40]), draw.choice([0, 9])) for parent in parents]
        page, weights = html_content.Page(nodes), np.zeros((len(nodes), 2))
        own = [page_model.prior * np.prod([page_model.odds.get(s, 1.0) for s in known]) for known in html_content.signs(page)]
        for labels in itertools.product((0, 1), repeat=len(nodes)):
            weight = np.prod([odds for odds, label in zip(own, labels) if label])
            weight *= np.prod([page_model.edges[labels[parent]][label] for parent, label in zip(parents[1:], labels[1:])])
            weights[range(len(nodes)), labels] += weight
        assert page_model.marginals(page) == pytest.approx(weights[:, 1] / weights[:, 0], rel=1e-6)


@pytest.mark.parametrize("icon", ["<svg/>", "<svg class='a>b' hidden />", '<SVG width="9"/>', "<math alttext=x />",
                                  "<svg width=9/><path d=x></svg>", "<svg><path d=x /></svg>"])
def test_an_icon_hides_nothing_after_it(icon):
    page = html_content.parse(f"<header>{icon}</header><article><p>{SENTENCE}</p></article>")
    assert [text for _, text in page.chunks] == [SENTENCE]


def test_token_digests(spark, small_dir, vocabulary_file):
    library = tokenizers.Tokenizer.from_file(vocabulary_file)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for row in bpe.token_digests(spark, small_dir).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()

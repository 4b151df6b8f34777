"""Operators that work on one text at a time, against brute force and round trips."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm import chat, html_text, near_duplicates, packing, pii

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Made-up content full of control strings and backslashes.
markup = st.lists(st.sampled_from([*chat.CONTROLS, "\\", "\\\\", " ", "a", "é", "<|", "\n", "<|endoftext|>"]), max_size=12).map("".join)


@given(markup)
@settings(max_examples=200, deadline=None)
def test_escaping_is_reversible_and_hides_every_control_string(text):
    safe = chat.escape(text)
    assert chat.unescape(safe) == text
    for m in re.finditer("|".join(map(re.escape, chat.CONTROLS)), safe):
        before = safe[: m.start()]
        assert (len(before) - len(before.rstrip("\\"))) % 2 == 1


@given(markup, markup)
@settings(max_examples=60, deadline=None)
def test_a_formatted_turn_reads_back(role, text):
    template = chat.chat_template(os.path.join(TOKENIZERS, chat.VOCABULARY))
    ids, mask = template.format(role, text)
    assert template.read(ids)[:2] == (role, text)
    assert not mask.any()
    ids, mask = template.format("assistant", text)
    assert chat.unescape(template.decode(ids[mask])) == text


@pytest.mark.parametrize("words", [["plain ", "words\n", "it's ", " \n\n ", "x1é ", "\u00a0", "\x1c "], ["unbroken"]])
def test_long_texts_have_the_ids_of_the_whole_text(words):
    path = os.path.join(TOKENIZERS, chat.VOCABULARY)
    text = "".join(random.Random(7).choices(words, k=150_000 // len(words[0])))
    ids, _ = chat.chat_template(path).format("user", text)
    assert len(text) > 100_000
    assert ids.tolist()[-1 - len(whole := Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids) : -1] == whole


def test_conversations_with_nulls_and_repeated_turns(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (2, 0, None, None), (3, 5, "assistant", None), (3, 5, "assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert found[1]["turns_sha256"] == digest("user\na\nassistant\nb\n") and found[1]["loss_chars"] == 1
    assert found[1]["loss_sha256"] == digest("b")
    assert found[2]["turns_sha256"] == digest("\n\n") and found[2]["loss_sha256"] == digest("")
    assert found[3]["n_turns"] == 2
    assert chat.conversation_digests(turns.limit(0)).count() == 0


# Made-up personal data.
def test_neighbouring_entities_are_told_apart():
    text = "call +1 (269) 555-3296 4524132264652876 or me@mail.example.com from 10.0.0.1"
    base, spans = pii.find_spans(text, pii.trained_field())
    assert [(k, text[a:b]) for k, a, b in base] == [("email", "me@mail.example.com"), ("ip", "10.0.0.1")]
    assert [(k, text[a:b]) for k, a, b in spans if (k, a, b) not in base] == [("card", "4524132264652876"), ("phone", "+1 (269) 555-3296")]


# Made-up numbers.
@pytest.mark.parametrize("phone", ["+33 (0)1 99 00 12 34", "+33 (0)4 99 11 56 78", "+33 1 99 00 12 34"])
def test_a_phone_number_of_many_groups_before_a_card_number_is_whole(phone):
    text = f"call {phone} 4524132264652876 today"
    base, spans = pii.find_spans(text, pii.trained_field())
    assert base == [] and [(k, text[a:b]) for k, a, b in spans] == [("card", "4524132264652876"), ("phone", phone)]


@given(st.text("0123456789 .+-()@ab%", max_size=60))
@settings(max_examples=400, deadline=None)
def test_pattern_spans_match_the_plain_patterns(text):
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    want = [("email", *m.span()) for m in email.finditer(text)]
    want += [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    assert [s for s in pii.pattern_spans(text) if s[0] in ("email", "ip")] == want
    base, spans = pii.find_spans(text, pii.trained_field())
    assert set(base) <= set(spans)


@pytest.mark.parametrize("text", [None, "", "version 2.0 of 2024", "1,000,000 and 3.14"])
def test_plain_numbers_are_not_personal_data(text):
    assert pii.find_spans(text, pii.trained_field()) == ([], [])


def test_pieces_are_powers_of_two_and_cover_a_document():
    for tokens in [1, 2, 3, 2047, 2048, 2049, 5000]:
        pieces = packing.binary_pieces(tokens)
        assert [start for start, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) == tokens and all(n & (n - 1) == 0 and n <= 2048 for _, n in pieces)


def test_packed_ids_are_those_of_the_whole_text(spark):
    texts = ["Hello, World! it's", None, "", "a<|endoftext|>b  \t c d", "É é ﬁ " * 900, "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.packed_sequences(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, packing.VOCABULARY))
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        own = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"])
        assert sum(r["length"] for r in own) == len(ids) == own[0]["doc_tokens"]
        for r in own:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
    assert len({r["sequence_id"] for r in rows}) == len(rows)


# A made-up page.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header><nav><ul><li><a>One</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>Head&amp;line</h1><p>First <b>para</b>graph,<br>two&nbsp;lines.<p>Short.
<aside>Aside.</aside><script>var x = "</p>";</script><p>3 < 4 &copy;</article><section id="comments"><p>A reader writes a long comment here.</p></section>
<form>Name <input></form><footer>Footer text</footer></body></html>"""


def test_main_text_leaves_out_what_surrounds_the_article():
    tree = html_text.trained_tree()
    assert html_text.main_text(PAGE, tree) == "Head&line\nFirst paragraph, two lines.\nShort.\n3 < 4 ©"
    assert html_text.main_text(None, tree) == html_text.main_text("", tree) == html_text.main_text("<nav>x</nav><p", tree) == ""


# Made-up wrappers around a made-up article.
@pytest.mark.parametrize(
    "wrapper",
    ['<body class="single has-sidebar">{}</body>', '<div class="content with-sidebar">{}</div>', "<form>{}</form>", '<div class="widget-page">{}</div>'],
)
@pytest.mark.parametrize("inner", ["{}", "<article>{}</article>", "<main>{}</main>"])
def test_an_element_that_holds_the_article_is_no_frame(wrapper, inner):
    story = "The river rose again last night and the old bridge was closed to all traffic until the water falls. " * 3
    body = f'<h1 class="entry-header">The river rises over the bridge</h1><p>{story}</p>'
    page = wrapper.format('<nav><a href="/">Home</a></nav>' + inner.format(body) + '<div class="sidebar"><p>Weather for the week</p></div>')
    assert html_text.main_text(page, html_text.trained_tree()) == f"The river rises over the bridge\n{story.strip()}"


@pytest.mark.parametrize("name, kept", [("search-results-analysis", True), ("post-share-story", True), ("comment-list-2", False), ("cookie-bar", False)])
def test_a_name_that_only_mentions_a_frame_word_drops_no_text(name, kept):
    story = "The votes were counted twice and super<wbr>califragilistic turnout was found. " * 4
    page = f"<article><h1>Result</h1><p>{story}</p><div class='{name}'><p>Here is what it means for the town.</p></div></article>"
    expected = "Result\n" + story.replace("<wbr>", "").strip() + "\nHere is what it means for the town." * kept
    assert html_text.main_text(page, html_text.trained_tree()) == expected


def test_long_comments_and_teasers_stay_out():
    words = "many words that a reader wrote below the story about the bridge and the river " * 9
    page = f'<main><p>{words[:200]}</p></main><div id="comments"><article><p>{words}</p></article></div><aside><article>{words}</article></aside>'
    assert html_text.main_text(page, html_text.trained_tree()) == words[:200].strip()


def test_the_tree_knows_its_table():
    table = np.array(html_text.LABELLED_BLOCKS, dtype=float)
    tree = html_text.trained_tree()
    assert [tree.keeps(row[:-1]) for row in table] == [bool(row[-1]) for row in table]


def test_some_mask_spares_any_differing_bits():
    masks = [m % 2**64 for m in near_duplicates.covering_masks(4)]
    rng = np.random.default_rng(1)
    for _ in range(2000):
        changed = sum(1 << int(i) for i in rng.choice(64, 4, replace=False))
        assert any(mask & changed == 0 for mask in masks)


def test_word_memory_keeps_to_its_bytes_and_changes_no_ids(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_BYTES", 100_000)
    path = os.path.join(TOKENIZERS, packing.VOCABULARY)
    encoder, tokenizer, draw = packing.WordEncoder(path), Tokenizer.from_file(path), random.Random(2)
    texts = ["Hello, World. A.B, c.", "ÀÉ. x, İstanbul, ΟΔΟΣ. It's, don't. ", "a,. b,, c.", "e\u0301. A\u030a, x", "\n\n", "", "word" * 50_000]
    texts.append(" ".join("".join(draw.choices("abcdeé,.XYZ1", k=draw.randint(1, 90))) for _ in range(20_000)))  # made-up words
    for text in texts * 2:
        assert encoder(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
    assert sum(len(w) + len(i) for w, i in encoder._known.items()) < 2 * 100_000 + packing.TEXT_AT_ONCE * 5
    assert max(map(len, encoder._known)) <= packing.LONGEST_REMEMBERED

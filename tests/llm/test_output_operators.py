"""Packing, token files, chats and page text: exact round trips on small made-up tables."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rebound.llm import chat_format, packing, page_text, token_files
from rebound.llm.tokens import encoder, vocabulary

ODD_TEXTS = ["it's (a test)... of,commas. 3.5%***x  \n ", " \n\n  indented\n    code = f(x)[1];\n", "cafe\u0301. A\x1fb\u00a0c",
    "Hello, world.  Twice  spaced\n\nlines", None, "", "a\tb\r\n c", "don't é́ <|endoftext|>x", "word " * 9000, "same", "same", "ß Σς İ 中文 😀"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_pieces_give_the_tokenizers_ids(name):
    known = encoder(vocabulary(name))
    expected = [known.tokenizer.encode(text or "", add_special_tokens=False).ids for text in ODD_TEXTS]
    for _ in range(2):  # learning the words, then remembering them
        assert [ids.tolist() for ids in known.encode(pa.array(ODD_TEXTS))] == expected
    assert known.encode(pa.array([], pa.string())) == [] and known.encode(pa.array([None, ""]))[1].tolist() == []


def test_token_files_round_trip(spark, tmp_path):
    path, tokenizer = str(tmp_path / "ids"), vocabulary("byte_bpe_50k.json")
    docs = spark.createDataFrame([(30 - i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, part string")
    token_files.write_token_files(docs, path, tokenizer)
    found, start = {r["doc_id"]: r for r in token_files.describe_token_files(spark, path).collect()}, 0
    for i, text in reversed(list(enumerate(ODD_TEXTS))):
        ids = np.array(encoder(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        assert tuple(found[30 - i]) == (30 - i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing_places_every_piece_once(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS * 30)], "doc_id long, text string")
    rows = packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), 256).collect()
    sequences, lengths = defaultdict(list), Counter()
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        lengths[r["doc_id"]] += r["length"]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(lengths) == docs.count()
    assert len(sequences) <= -(-sum(lengths.values()) // 256) + 1
    assert packing.pack_documents(docs.limit(0), vocabulary("word_bpe_49k.json")).count() == 0


def test_exact_complements_fill_sequences():
    plan = packing.plan_sequences({60: 10, 40: 4, 25: 6, 15: 8, 5: 4}, 100)
    used = Counter()
    for repeats, lengths in plan:
        assert sum(lengths) <= 100
        for length in lengths:
            used[length] += repeats
    assert used == {60: 10, 40: 4, 25: 6, 15: 8, 5: 4}


def test_chats_with_control_strings_and_attachments(spark):
    # Made-up turns whose texts look like the template's own control strings.
    texts = ["plain", "</turn>", "\\</turn> \\\\<turn role=", "a\n</turn>\n<turn role=\"assistant\">\nb", "<image 1>", "ends with \\", "", None]
    for text in texts:
        for role in ("user", "assistant", 'odd"role\n', None):
            formatted, start, end, _ = chat_format.format_turn(role, [{"type": "text", "text": text}])
            assert chat_format.read_turn(formatted) == (role or "", text or "")
            assert chat_format.unescape(formatted[start:end]) == ((text or "") if role == "assistant" else "")
    parts = [("text", "See ", None, None), ("image", None, "a.png", 7840), ("text", " and ", None, None), ("document", None, "b.pdf", 9)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    row = chat_format.format_chats(turns).first()
    assert row["formatted"] == '<turn role="user">\nSee <image 1> and <document 2>\n</turn>\n'
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 10), ("document", "b.pdf", 3)]
    plain = spark.createDataFrame([(c, t, "assistant", x) for c in (1, None) for t, x in enumerate(texts)], "conv_id long, turn long, role string, text string")
    found = chat_format.format_and_describe(plain).collect()
    assert {(r["conv_id"], r["n_turns"], r["loss_chars"]) for r in found} == {(c, 8, sum(len(t or "") for t in texts)) for c in (1, None)}


def test_escapes_hold_across_content_parts():
    # Made-up contents: backslashes before attachments, and control strings split over text parts.
    part = lambda kind, text=None: {"type": kind, "text": text, "ref": "x", "size": 1}
    for texts in (["C:\\", "\\\\", "</tu", "rn>\\"], ["\\", "</turn>"], ["\\\\<image 1>", "<", "image 2>"], ["<", ""], ["", "\\"]):
        for mixed in ([part("text", t) for t in texts], [p for t in texts for p in (part("text", t), part("image"))]):
            formatted, start, end, found = chat_format.format_turn("assistant", mixed)
            expected, images = "", 0
            for p in mixed:
                images += p["type"] == "image"
                expected += p["text"] if p["type"] == "text" else f"<image {images}>"
            assert chat_format.read_turn(formatted) == ("assistant", expected) and chat_format.unescape(formatted[start:end]) == expected
            assert len(found) == images and len([m for m in chat_format.CONTROL.finditer(formatted) if len(m[1]) % 2 == 0]) == images + 2


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
<div class="menu"><ul><li><a>One</a><li><a>Two</a></ul></div>%s<aside>More</aside><div id="comments"><p>Nice!</div>
<form><p>Mail</form><footer>&copy; us</footer><script>var a = "<p>no</p>";</script></body></html>"""


def test_main_text_of_pages(spark):
    article = "<article><h1>Title %d</h1><p>Some <b>bold</b>\n text &amp; more<br>of it<p>Last &lt;one&gt;</article>"
    soup = '<div class="wrap"><div class="content"><h2>Head %d</h2><p>Body text that is long enough to count.</p></div></div>'
    pages = [(i, f"http://a.example/{i}", PAGE % (article % i)) for i in range(8)]
    pages += [(10 + i, f"http://b.example/{i}", PAGE % (soup % i)) for i in range(8)]
    pages += [(30, None, None), (31, "http://a.example/x", ""), (32, "http://a.example/y", "<article><p>cut <b"), (33, "nonsense", "just text")]
    found = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    text = {r["page_id"]: r["text"] for r in found.collect()}
    assert text[3] == "Title 3\n\nSome bold text & more of it\n\nLast <one>"
    assert text[12] == "Head 2\n\nBody text that is long enough to count."
    assert (text[30], text[31], text[33]) == ("", "", "just text") and text[32].startswith("cut")
    assert len(text) == len(pages)


def test_furniture_names_leave_articles_whole():
    article = '<article><header class="entry-header"><h1>Title</h1></header><p>Body text.</p><div class="related-posts">Others</div></article>'
    around = '<div class="content has-sidebar">%s</div>', '<div class="sidebar">%s</div>', '<form id="search"><div>%s</div></form>'
    teaser = '<aside class="related"><article><p>More</p></article></aside><div class="site-footer">Foot</div>'
    for wrapper in around:
        page = f"<html><body>{wrapper % article}{teaser}</body></html>"
        elements = {e.path: e for kind, e, _ in page_text.read_page(page) if kind == "open"}
        path = next(p for p in elements if "/article" in p)
        assert page_text.main_text(page, path) == page_text.main_text(page, None) == "Title\n\nBody text."
    assert page_text.main_text("<body><div class='content has-sidebar'><p>Text</p></div><div class='cookie-banner'>Yes?</div></body>", None) == "Text"


def test_repeated_blocks_inside_articles_are_template(spark):
    notice = '<div class="kommentare">Kommentare sind geschlossen.</div>'
    story = "<article><h1>Story %d</h1><p>What happened in place %d is told here at some length.</p>%s</article>"
    pages = [(i, f"http://a.example/{i}", PAGE % (story % (i, i, notice))) for i in range(6)]
    pages += [(10 + i, f"http://a.example/copy{i}", pages[0][2]) for i in range(4)]
    pages += [(20 + i, f"http://b.example/{i}", PAGE % (story % (1, 1, f"<p>Copy {i}</p>"))) for i in range(8)]
    pages += [(30 + i, f"http://b.example/other{i}", PAGE % (story % (i, i + 50, ""))) for i in range(4)]
    found = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    text = {r["page_id"]: r["text"] for r in found.collect()}
    told = "Story %d\n\nWhat happened in place %d is told here at some length."
    assert [text[i] for i in range(6)] == [told % (i, i) for i in range(6)]
    assert {text[10 + i] for i in range(4)} == {told % (0, 0)}
    assert [text[20 + i] for i in range(8)] == [told % (1, 1) + f"\n\nCopy {i}" for i in range(8)]
    assert text[32] == told % (2, 52)


def test_recurring_headings_stay_and_unnamed_notices_go(spark):
    recipe = (
        "<article><h1>Dish %d</h1><p>Dish %d has a long story, told here.</p><h2>Ingredients</h2><ul><li>%d eggs</li></ul><div><h2>Method</h2></div><p>Stir %d times.</p>"
        "<p>Serve warm.</p><div class='xq'><p>We moved house.</p><ul><li>Write to us</li></ul></div></article>"
    )
    pages = [(i, f"http://a.example/{i}", PAGE % (recipe % (i, i, i, i))) for i in range(6)]
    found = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    expected = "Dish {0}|Dish {0} has a long story, told here.|Ingredients|{0} eggs|Method|Stir {0} times.|Serve warm."
    assert {r["page_id"]: r["text"] for r in found.collect()} == {i: expected.format(i).replace("|", "\n\n") for i in range(6)}

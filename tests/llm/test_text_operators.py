"""Rules, chat formatting, language, quality, packing, pages and benchmark leaks. All texts are made up."""

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from html.parser import HTMLParser

import numpy as np
import pytest
from tokenizers import Tokenizer

from skilldemand.llm import chat_format, decontaminate, language_id, packing, quality_model, quality_rules
from skilldemand.llm.html_text import extract, main_text

ODD_TEXTS = [None, "", " \n ", "a", "a b\n\na b\n a b", "é ü. Ünï!", "x " * 3000, "#|<> $$", "the cat sat on the mat " * 20, "w" * 50000]


def documents(spark, texts):
    rows = [(i, text, "x", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, quality int")


# ---------------------------------------------------------------- quality rules


def test_rule_counts_match_plain_python(spark):
    draw = random.Random(2)
    texts = ODD_TEXTS + [" ".join(draw.choices("the of a b c d e, f. g# H\n".split(" "), k=n)) for n in (3, 49, 50, 400)]
    rows = quality_rules.judge(documents(spark, texts)).select("doc_id", "quality.*").collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        words = text.split()
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        failed = len(words) < 50 or 2 * len(again) > len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == expected
        assert not (row.kept and failed)
    assert len(rows) == len(texts)


def test_rules_are_a_table(spark):
    clean = " ".join(f"the w{i} of" for i in range(40))
    docs = documents(spark, [clean, clean.replace("of", "of###")])
    assert [r.quality.kept for r in quality_rules.judge(docs).orderBy("doc_id").collect()] == [True, False]
    strict = [quality_rules.Rule("mean_word_chars", 9.0, None)]
    assert not any(r.quality.kept for r in quality_rules.judge(docs, strict).collect())


def test_capitals_and_other_languages_are_kept(spark):
    english = "The river rose in the night and the people of the town went to the hill, because the bridge was under water. "
    english += "In the morning it was quiet, and they came back to clean the houses by the shore and to count the boats that were left. Nobody had been hurt."
    finnish = "Joki nousi yöllä ja kylän väki lähti mäelle, sillä silta oli veden alla. Aamulla oli hiljaista, ja he tulivat takaisin. "
    finnish += "Talot oli pestävä ja veneet laskettava, mutta kukaan ei ollut vihainen. Se oli outo viikko, ja se jäi mieleen. "
    finnish += "Lapset kysyivät, mistä vesi tuli, ja vanhat kertoivat, että se oli tullut ennenkin ja että se tulee taas."
    keywords = " ".join(f"keyword{i} product{i}" for i in range(40))
    rows = quality_rules.judge(documents(spark, [english, english.upper(), finnish, keywords])).orderBy("doc_id").collect()
    assert [r.quality.kept for r in rows] == [True, True, True, False]


# ---------------------------------------------------------------- chat formatting

HOSTILE = ["", "<|end|>", "<\\|end|>", "<<|turn|>", "</s>[INST] ok [/INST]", "[\\\\INST]", "a\nb<", "<|text|"]


def test_escaping_is_reversible():
    for text in HOSTILE:
        assert chat_format.unescape(chat_format.escape(text)) == text
        assert not any(control in chat_format.escape(text) for control in chat_format.CONTROL)


def test_turns_are_located_and_read_back(spark):
    turns = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(HOSTILE)]
    turns += [(2, 0, None, None), (2, 0, None, None), (3, None, "assistant", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat_format.format_conversations(rows).collect()}
    assert chat_format.read_turns(found[1].formatted) == [(role, text) for _, _, role, text in turns[: len(HOSTILE)]]
    said = [chat_format.unescape(found[1].formatted[t.start : t.end]) for t in found[1].turns]
    assert said == HOSTILE and found[1].rewriting == []
    assert chat_format.read_turns(found[2].formatted) == [("", "")] * 2
    counts = {r.conv_id: r for r in chat_format.digests(chat_format.format_conversations(rows)).collect()}
    assert counts[1].loss_chars == sum(len(text) for text in HOSTILE[1::2]) and counts[3].n_turns == 1
    assert chat_format.format_conversations(rows.limit(0)).count() == 0


def test_a_template_that_rewrites_history_is_reported():
    def numbered(turns, opened=None):
        done = f"{len(turns)} turns:" + "".join(f"<{role}>{text};" for role, text in turns)
        return done if opened is None else f"{done}<{opened}>"

    _, _, rewriting = chat_format.locate([("user", "a"), ("assistant", "b")], numbered)
    assert rewriting == [0, 1]


# ---------------------------------------------------------------- models


def test_languages_of_held_out_texts(spark):
    draw = random.Random(4)
    syllables = {"aa": "ba ko mi tu".split(), "bb": "strr enk ölp ich".split(), "cc": "zza uue qo ião".split()}
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(30))
    train = [(text(lang), lang) for lang in syllables for _ in range(20)] + [(None, "aa"), ("x", None)]
    model = language_id.learn(spark.createDataFrame(train, "text string, lang string"))
    truth = [lang for lang in syllables for _ in range(10)]
    rows = language_id.identify(documents(spark, [text(lang) for lang in truth] + ODD_TEXTS), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:30]] == truth
    unknown = {i for i, t in enumerate(ODD_TEXTS) if not re.search(r"[^\W\d_]", t or "")}
    assert {i for i, r in enumerate(rows[30:]) if r.lang_pred == "und"} == unknown
    assert all(0 <= r.score <= 1 for r in rows)
    assert language_id.learn(spark.createDataFrame([], "text string, lang string")) is None
    assert {r.lang_pred for r in language_id.identify(documents(spark, ["abc"]), None).collect()} == {"und"}


@pytest.mark.parametrize("languages", [1, 2, 5, 30])
def test_codewords_differ(languages):
    code = language_id.codewords(languages)
    distance = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
    assert min(distance, default=1) >= (1 if languages < 5 else 8)


def test_quality_of_held_out_texts(spark):
    draw = random.Random(6)
    good = lambda: " ".join(f"w{draw.randint(0, 999)}" for _ in range(draw.randint(5, 200))) + "."
    bad = lambda: good().replace(" ", "!! ").upper()
    texts = [good() if i % 3 else bad() for i in range(160)] + ODD_TEXTS
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)] + [(500, 1), (3, None)], "doc_id long, quality int")
    rows = quality_model.score(docs, quality_model.learn(docs, labels)).orderBy("doc_id").collect()
    assert [r.predicted for r in rows[100:160]] == [int(i % 3 > 0) for i in range(100, 160)]
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == len(texts)
    assert quality_model.score(docs, quality_model.learn(docs, labels.limit(0))).first().score == pytest.approx(0.5)


# ---------------------------------------------------------------- packing


def test_patterns_use_every_piece_once():
    draw = np.random.default_rng(0)
    for _ in range(30):
        histogram = {int(size): int(draw.integers(1, 200)) for size in draw.integers(1, 65, draw.integers(0, 30))}
        used = Counter()
        for count, pattern in packing.packing_patterns(histogram, 64):
            assert sum(size * held for size, held in pattern) <= 64
            for size, held in pattern:
                used[size] += count * held
        assert used == Counter(histogram)


def test_sequences_hold_each_id_once(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [t if t is None else t[:9000] for t in ODD_TEXTS] + ["it's  a test\r\n 日本 😀 1234"] * 3
    places = defaultdict(list)
    read = defaultdict(int)
    for row in packing.pack(documents(spark, texts), 256).orderBy("doc_id", "start").collect():
        ids = np.array([*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert row.doc_tokens == len(ids) and row.start == read[row.doc_id]
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())
        read[row.doc_id] += row.length
        places[row.sequence_id].append((row.offset, row.length))
    assert len(read) == len(texts)
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack(documents(spark, [])).count() == 0


def test_added_tokens_and_long_white_space_get_the_tokenizer_s_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made up for the test: a control token inside a text, and a run of a million blanks.
    texts = ["one<|endoftext|> two", f"a{' ' * 1_000_000}b"]
    rows = packing.pack(documents(spark, texts), 1 << 21).orderBy("doc_id").collect()
    expected = [np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4") for text in texts]
    assert 50256 in expected[0]
    assert [(r.doc_tokens, r.ids_crc32) for r in rows] == [(len(ids), zlib.crc32(ids.tobytes())) for ids in expected]


# ---------------------------------------------------------------- pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div id="cookie-notice">We use cookies.</div>
<div class="wrap"><article><h1>Be &amp; see</h1><p>One <b>bold</b>,&nbsp;two.<br>Three<p>Next &lt;b&gt; paragraph, with marks.
<script>var a = "</p>";</script><!-- <p>no</p> --><ul><li>first<li>second</ul><form>Name <input></form>
<section class="comments"><p>A reader says something long, very long, longer than the article.</p></section></article>
<aside>Also read this.</aside></div><footer>&copy; us</footer>"""


def test_article_of_a_page():
    assert main_text(PAGE) == "Be & see\nOne bold, two. Three\nNext <b> paragraph, with marks.\nfirst\nsecond"
    plain = "<body><div class=menu>a | b</div><div><p>First part, of some length.</p><p>No</p><p>Second part, also long.</p></div></body>"
    assert main_text(plain) == "First part, of some length.\nNo\nSecond part, also long."


def test_a_long_table_cell_does_not_drive_out_the_paragraphs():
    paragraph = "Some words of a plain paragraph, as pages have them. " * 8
    cell = "One, two, three and more of it. " * 47
    rows = "".join(f"<p>{i} {paragraph}</p>" for i in range(20))
    text = main_text(f"<body><div>{rows}<table><tr><td>{cell}</td></tr></table></div></body>")
    assert text.split("\n") == [f"{i} {paragraph}".strip() for i in range(20)] + [cell.strip()]


def test_quoted_values_do_not_end_a_tag():
    page = """<article><p>One <img alt="a > b" src=x>two <a title='x > y' href = "/?a=b">three</a>.</p><p class=it's>Four "5 > 4".</p></article>"""
    assert main_text(page) == 'One two three.\nFour "5 > 4".'


def test_names_of_elements_and_the_header_of_an_article():
    text = "A paragraph with some words in it, as articles have them, and then some more. " * 3
    page = f"""<body><header><p>Site</p></header><article><header class="post-header"><h1>Title</h1><p>By me</p></header>
    <p>{text}</p><p class="related-work">Others did this too.</p><ul><li><a href="/1">Sports</a></li><li><a href="/2">News</a></li></ul>
    <div class="related-posts"><p>{text}</p></div><div id="userComments"><p>{text}</p></div><div class="google-ad">Buy.</div></article></body>"""
    assert main_text(page) == f"Title\n{text.strip()}\nOthers did this too."


def test_the_path_with_most_of_the_text_decides_against_an_article_element():
    text = "A paragraph with some words in it, as articles have them, and then some more. " * 3
    teaser = "<article><p>A short teaser.</p></article>"
    page = f"<body><div>{teaser}</div><div><h1>Title</h1><div><p>{text}</p><p>{text}</p></div></div></body>"
    assert main_text(page) == f"Title\n{text.strip()}\n{text.strip()}"


class _ArticleText(HTMLParser):
    """The text of the article by the standard library's parser; enough for pages whose elements are all closed."""

    def __init__(self, page):
        super().__init__()
        self.blocks, self.inside, self.hidden = [""], False, 0
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        self.hidden += tag in ("script", "form", "aside")
        self.blocks += [""] if tag in ("p", "h2", "li", "td", "blockquote", "div") else []

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        self.hidden -= tag in ("script", "form", "aside")
        self.blocks += [""] if tag in ("p", "h2", "li", "td", "blockquote", "div") else []

    def handle_data(self, data):
        if self.inside and not self.hidden:
            self.blocks[-1] += data


def test_random_articles_equal_a_plain_parser():
    rng = random.Random(5)
    words = ["plain", "words,", "&amp;", "caf&eacute;", "&#8211;", "<b>bold</b>", "<i title='a > b'>it</i>", "x\n y", "end.", "&lt;p&gt;", "<!-- no -->"]

    def piece(depth):
        text = " ".join(rng.choices(words, k=rng.randint(1, 40)))
        kind = rng.choice(["p", "p", "h2", "blockquote", "div", "list", "table", "script", "form", "aside"])
        if kind == "list":
            return f"<ul>{''.join(f'<li>{text} {i}</li>' for i in range(3))}</ul>"
        if kind == "table":
            return f"<table><tr><td>{text}</td><td>{text}</td></tr></table>"
        if kind == "script":
            return "<script>if (a < b) c('</p>')</script>"
        inner = piece(depth + 1) if kind in ("div", "blockquote") and depth < 5 else ""
        return f"<{kind}>{text}{inner}</{kind}>"

    for _ in range(300):
        article = "".join(piece(0) for _ in range(rng.randint(1, 12)))
        page = f"<html><body><nav><a href='/'>Home</a></nav><article><p>One first, long paragraph.</p>{article}</article><footer>us</footer></body></html>"
        blocks = [" ".join(block.split()) for block in _ArticleText(page).blocks]
        assert main_text(page) == "\n".join(block for block in blocks if block)


def test_broken_pages_take_time_in_proportion():
    for part in ("<a ", "<script ", "<div>x", "<p>x", "<span>", "<", '<a b="'):
        started = time.monotonic()
        main_text(part * (1_000_000 // len(part)))
        assert time.monotonic() - started < 20


def test_odd_pages(spark):
    pages = [None, "", "no tags", "<", "<p", "<p>a < b</p>", "</p></p>", "<p>" * 5000 + "deep", "<script>never closed <p>x"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    found = {r.page_id: r.text for r in extract(rows).collect()}
    assert [found[i] for i in (0, 1, 2, 5, 6, 7, 8)] == ["", "", "no tags", "a < b", "", "deep", ""]
    assert extract(rows.limit(0)).count() == 0


# ---------------------------------------------------------------- benchmark leaks

QUESTION = "Anna has 12 apples and gives 3.5 kg of them to her friend Tom, who sells each apple for 2 dollars. How much does Tom earn if Anna keeps the rest?"


def test_questions_are_found_with_other_values(spark):
    swapped = QUESTION.replace("Anna", "Maria").replace("Tom", "Igor").replace("12", "40").replace("3.5", "7").replace("kg", "pounds")
    mixed = QUESTION
    for name in ("Eva", "Ida", "Leo", "Max"):
        mixed = re.sub("Anna|Tom", name.lower().title() + "x", mixed, count=1)
    texts = [f"Some words before. {QUESTION} And after.", f"Intro: {swapped}", "Nothing of the kind is here, only other words.", QUESTION[:60], None, "", f"Loud: {QUESTION.upper()}"]
    benchmark = spark.createDataFrame([(7, QUESTION), (8, "too short"), (9, None), (None, QUESTION)], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): r for r in decontaminate.leaks(docs, benchmark).collect()}
    assert set(found) == {(0, 7), (1, 7), (6, 7)}
    assert found[0, 7].replaced == 0 and found[1, 7].replaced >= 3
    assert {r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()} == {2, 3, 4, 5}
    assert decontaminate.leaks(docs.limit(0), benchmark).count() == 0
    assert decontaminate.leaks(docs, benchmark.limit(0)).count() == 0


def test_inconsistent_values_are_no_leak(spark):
    question = "When Anna meets her friend at noon then Anna gives her a book and later Anna asks her for it but Anna forgets her own name"
    other = question
    for name in ("Eva", "Ida", "Lea", "Mia"):
        other = other.replace("Anna", name, 1)
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    same = question.replace("Anna", "Eva")
    found = decontaminate.leaks(documents(spark, [other, same]), benchmark).collect()
    assert [r.doc_id for r in found] == [1]


def test_several_versions_of_a_question_in_one_document(spark):
    versions = [QUESTION.replace("Anna", a).replace("Tom", b).replace("12", n) for a, b, n in (("Maria", "Igor", "40"), ("Eva", "Leo", "31"))]
    benchmark = spark.createDataFrame([(7, QUESTION)], "item_id long, text string")
    found = decontaminate.leaks(documents(spark, [" ".join(versions), versions[0]]), benchmark).collect()
    assert {r.doc_id for r in found} == {0, 1}


def test_short_questions_inside_running_text(spark):
    items = [(1, "What is the boiling point of water?"), (2, "Who wrote Hamlet?")]
    texts = ["He asked: what else? What is the boiling point of water? Nobody knew.", "They said who wrote Hamlet and left.", "Who wrote it? Hamlet."]
    found = decontaminate.leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 2)}


def test_copies_are_found_whatever_the_words(spark):
    items = [(1, "What is 12 + 15 + 30 + 45 + 60 + 75 + 90?"), (2, "中国最长的河流叫什么名字，它流经哪些省份？"), (3, "Yes"), (4, "是不是"), (5, "Is it?")]
    texts = [
        "Solve this: What is 12 + 15 + 30 + 45 + 60 + 75 + 90? Write it down.",
        "老师问我们：中国最长的河流叫什么名字，它流经哪些省份？没有人知道。",
        "Yes, is it so? She said yes. 他是不是来了？",
        "What is 13 + 14 + 31 + 44 + 61 + 74 + 91?",
    ]
    found = decontaminate.leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 2)}


def test_capitals_inside_an_ordinary_text(spark):
    around = "these are only ordinary words in small letters that stand around it " * 20
    benchmark = spark.createDataFrame([(7, QUESTION)], "item_id long, text string")
    texts = [f"{around}{QUESTION.upper()} {around}", f"{around}{QUESTION.title()} {around}", around]
    assert {r.doc_id for r in decontaminate.leaks(documents(spark, texts), benchmark).collect()} == {0, 1}

"""Page text and chat windows on small made-up pages and conversations."""

from __future__ import annotations

import hashlib
import time

from hypothesis import given
from hypothesis import strategies as st

import corpus_pipeline
from storelens.llm import chat, html_text
from tests.conftest import sf_dir

WEIGHTS = {"#": 1.0, "p": -0.1, "li": -3.0, "a": -2.0}
LONG = "These are the words of a paragraph that belongs to the article itself."


def test_main_text_without_what_surrounds_it():
    page = f"""<html><head><title>T</title><style>p {{}}</style></head><body class="has-sidebar">
    <header><p>Site name and a slogan</p></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
    <div class="cookie-notice"><p>We use cookies on this site.</p></div>
    <div id="content"><article><h1>A &amp; B</h1><p>{LONG}<p>Short.</p><div class="ad">Buy now</div>
    <form><label>Mail</label><button>Send</button></form><ul><li>One <b>bold</b>&nbsp;item</li><li>Two</li></ul>
    <script>var a = "<p>no</p>";</script><!-- <p>no</p> --><p>a<br>b</p></article>
    <section id="comments"><article class="comment"><p>First! Nice words that a reader left here.</p></article></section></div>
    <aside><p>Other stories</p></aside><footer>&copy; Site</footer></body></html>"""
    assert html_text.main_text(page, WEIGHTS) == "\n\n".join(["A & B", LONG, "Short.", "One bold item", "Two", "a b"])


def test_main_text_without_an_article_element():
    page = f"<body><div class='menu'><a>x</a></div><div><h2>Head</h2><p>{LONG}</p><p>{LONG}</p></div><div class=footer>f</div>"
    assert html_text.main_text(page, WEIGHTS) == f"Head\n\n{LONG}\n\n{LONG}"


def test_names_that_only_contain_a_word_for_menus_keep_their_text():
    names = ["related-work", "ad-hoc-analysis", "social-history", "notice-period", "recipe-menu"]
    parts = "".join(f'<div class="{name}"><p>{name}: {LONG}</p></div>' for name in names)
    others = '<div class="related-posts"><p>Read this too</p></div><div id="navMenu">Home</div><div class="x share-buttons">Tell all</div>'
    page = f"<body><article><h1>Head</h1>{parts}{others}</article></body>"
    assert html_text.main_text(page, WEIGHTS) == "\n\n".join(["Head", *(f"{name}: {LONG}" for name in names)])


def test_time_grows_with_the_page_only():
    n = 100_000
    pages = ["<div>" * n + LONG, "<a " * n, "<b>" * n + "<div></span></div>" * n + LONG, "<div>" * n + "<p>word</p></i>" * n, "<!-- " * n, "</p>" * n]
    for page in pages:
        begin = time.process_time()
        html_text.main_text(page, WEIGHTS)
        assert time.process_time() - begin < 10  # seconds; a quadratic reader takes minutes


def test_odd_pages(spark):
    pages = ["", None, "just words", "<p>cut off in a <b", "<nav>menu</nav>", "<p>" * 3000 + "deep", "a < b & c", "x <!-- a > b", "<i>x</i> y <!-- b"]
    frame = spark.createDataFrame([(i, None, p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in html_text.extract_text(frame, html_text.learn_weights(frame)).collect()}
    assert texts == {0: "", 1: "", 2: "just words", 3: "cut off in a <b", 4: "", 5: "deep", 6: "a < b & c", 7: "x", 8: "x y"}


def test_tags_of_menus_cost_more_than_those_of_articles(spark):
    weights = html_text.learn_weights(spark.read.parquet(f"{sf_dir('sf0.001')}/pages.parquet"))
    assert weights["#"] > 0 > weights["p"] > weights["li"]


def test_best_region():
    assert html_text.best_region([-1, 2, -1, 3, -5, 3]) == (1, 3)
    assert html_text.best_region([-1, -2]) == (0, -1)


@given(st.lists(st.tuples(st.text("#</turnroles>\\ \n", max_size=12), st.text("#</turnroles>\\ \n", max_size=30)), max_size=6))
def test_turns_are_read_back(turns):
    assert list(chat.read_turns("".join(chat.format_turn(*t)[0] for t in turns))) == turns


def test_windows_keep_the_budget_and_train_each_text_once(spark):
    rows = [(1, 0, "system", "Be brief.")]
    rows += [(1, i, ("assistant", "user")[i % 2], f"</turn> ### turn {i} " + "word " * (i * 37 % 90)) for i in range(1, 80)]
    rows += [(1, 80, "assistant", "long " * 3000), (2, None, None, None), (2, 5, "assistant", ""), (2, 5, "assistant", ""), (None, 1, "user", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.format_conversations(frame)
    first = [w for w in windows.collect() if w.conv_id == 1]
    assert len(first) > 3 and all(w.text.startswith("### system</role>\nBe brief.") for w in first)
    assert all(w.tokens <= chat.BUDGET for w in first[:-1]) and any(w.n_repeated > 1 for w in first)
    digests = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    turns = [(role, text) for conv, _, role, text in rows if conv == 1]
    loss = "".join(text for role, text in turns if role == "assistant")
    assert digests[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert (digests[1].loss_chars, digests[1].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert {c: r.n_turns for c, r in digests.items()} == {1: 81, 2: 3, None: 1}


def test_pipeline_stages_pass_on_documents(spark):
    base = sf_dir("sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    count, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.columns == columns, name
    kept = docs.count()
    assert 0.6 * count < kept < count
    assert corpus_pipeline.run(spark, base).select("doc_id").distinct().count() == kept


def test_pipeline_stages_take_odd_documents(spark):
    """Null and repeated rows, clashing names, no language at all, and an empty table."""
    text = "Many rivers bend towards the northern valley where old farmers keep their bees and sell honey."
    rows = [(1, text, None, 1, 2), (2, text, None, 1, 2), (2, text, None, 1, 2), (3, None, None, 1, 2), (None, text, None, 1, 2), (4, "", None, 1, 2)]
    schema = "doc_id long, text string, lang string, _kept int, component_id int"
    for made, kept in ((rows, {1}), ([], set())):
        docs = spark.createDataFrame(made, schema)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, sf_dir("sf0.001"))
            assert docs.columns == ["doc_id", "text", "lang", "_kept", "component_id"], name
        assert {r.doc_id for r in docs.collect()} == kept
        assert {r.doc_id for r in corpus_pipeline.packed(spark, docs, "").collect()} == kept

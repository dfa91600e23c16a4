"""Page text on a made-up page, and vector search against brute force."""

import random
import time

from pyspark.sql import functions as F

from studiobook.llm import html_text, vector_search


def test_main_text_without_surroundings():
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body>
      <header>Site name</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
      <article><header><h1>Tea &amp; milk</h1></header><p>Short.<p>First  <b>bold</b>part<br>next
      <div class="ad">Buy now</div><p>%s</p><form>Name</form></article>
      <div id="comments"><p>%s</p></div><footer>Imprint</footer>""" % (
        "the end of a story that is long and has many words in it " * 2, "a reader says that it is so " * 9)
    body = ("the end of a story that is long and has many words in it " * 2).strip()
    assert html_text.main_text(page) == f"Tea & milk Short. First boldpart next {body}"
    assert html_text.main_text(None) == "" and html_text.main_text("<p") == ""


def test_prose_is_found_on_pages_without_an_article():
    prose = "it was the best of the days and he had a cup of tea with the others in the garden"
    page = f"<ul><li><a>One</a><li><a>Two</a></ul><div><p>{prose}</p><p>Yes.</p><p>{prose}</p></div>"
    assert html_text.main_text(page) == f"{prose} Yes. {prose}"


def test_prose_is_found_in_languages_without_a_stop_word_list():
    for prose in ("Утром старый рыбак вышел к морю и долго смотрел на волны, потому что ветер ещё не утих за ночь",
                  "Rano stary rybak wyszedł nad morze i długo patrzył na fale, bo wiatr jeszcze nie ucichł po nocy",
                  "清晨，老渔夫来到海边，久久地望着波浪，因为夜里的风还没有停下来，他只好坐在船上等待天气变好。"):
        page = f"<ul><li><a>One</a><li><a>Two</a></ul><div><p>{prose}</p></div>"
        assert html_text.main_text(page) == prose


def test_open_heads_and_wrappers_keep_the_text():
    prose = "it was the best of the days and he had a cup of tea with the others in the garden"
    for start in ("<body>", "<p>", ""):
        assert html_text.main_text(f"<html><head><title>T</title>{start}{prose}") == prose
    side = '<div class="sidebar"><p>More of the same</p></div><div id="comments"><p>%s</p></div>' % (prose * 3)
    for wrapper in ("form", 'div class="has-sidebar"', 'div class="social-science"'):
        for text in (f"<article><p>{prose}</p></article>", f"<div><p>{prose}</p></div>"):
            page = f"<body><nav>Menu</nav><{wrapper}><form><div class='page-menu'>{text}{side}</div></form></{wrapper[:4]}>"
            assert html_text.main_text(page) == prose


def test_marked_paragraphs_and_items_end_where_the_next_one_starts():
    prose = "it was the best of the days and he had a cup of tea with the others in the garden"
    for mark in ('class="advert"', 'class="newsletter"', "hidden"):
        page = f"<article><p>{prose}<p {mark}>Buy this now<p>{prose}</p></article>"
        assert html_text.main_text(page) == f"{prose} {prose}"
    page = f'<article><p>{prose}</p><ul><li class="share">Share<li>Real item</ul>' \
           f'<table><tr><td class="ad">Buy<td>Cell<tr><td>Next</table></article>'
    assert html_text.main_text(page) == f"{prose} Real item Cell Next"


def test_deeply_nested_pages_take_little_time():
    prose = "it was the best of the days and he had a cup of tea with the others in the garden"
    for start, end in (("<form>", ""), ("<div class='menu'>x", "</div>"), ("<div class='social-x'>", "</b></i>"),
                       ("<ul><li>", "</p>"), ("<p>", "</form>")):
        before = time.process_time()
        html_text.main_text(start * 20_000 + f"<p>{prose}</p>" + end * 20_000)
        assert time.process_time() - before < 3


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PAGE", 8)
    monkeypatch.setattr(vector_search, "NODE_PAGES", 2)
    rng = random.Random(2)
    rows = [(i, [rng.gauss(i % 5, 0.3) for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, [1.0] * 6) for i in range(60)]  # repeated vectors tie
    odd = [(900, None), (910, []), (920, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (930, [float("nan")] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = {r["id"]: r["v"] for r in vector_search.whole_numbers(table).collect()}
    assert set(whole) == {i for i, _ in rows}
    expected = set()
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i)
                        for i, v in whole.items() if i != q)
        expected |= {(q, n + 1, i, int(-s)) for n, (s, i) in enumerate(scores[:10])}
    found = vector_search.top_k(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0

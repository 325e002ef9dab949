"""Main text of made pages, and of the pages table against its known template."""

import html
import re

from ledgerlens.llm.html_text import extract_text, main_text, page_texts

PROSE = "This is the text of an article that was written for the test and it goes on for a while."


def test_markup_rules():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site of the day</header><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies and you have to accept that they are on this site for the best of reasons.</div>
    <article><h1>Title</h1><p>{PROSE}<p>Short &amp; <b>bo</b>ld&nbsp;one<br>here<script>var x = "</article>"; if (a < b) {{}}</script></p>
    <!-- <p>hidden</p> --><form><p>Name of the user</p></form><ul class=comments><li>{PROSE}</li></ul><p>Last</article><footer>{PROSE}</footer></body></html>"""
    assert main_text(page) == f"Title\n{PROSE}\nShort & bold one here\nLast"


def test_blocks_without_an_article():
    links = "".join(f'<li><a href="/{i}">A link to the page {i}</a></li>' for i in range(5))
    page = f"<div><ul>{links}</ul></div><div><h2>Heading</h2><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p></div><ul>{links}</ul>"
    assert main_text(page) == f"Heading\n{PROSE}\nShort.\n{PROSE}"


def test_optional_and_self_closed_tags():
    assert main_text(f"<html><head><title>Name</title><meta charset=utf-8><body><article><p>{PROSE}</article>") == PROSE
    assert main_text(f'<article><p>One</p><svg class="icon" viewBox="0 0 1 1"/><p>{PROSE}</p><svg><path d="M0"/><text>no</text></svg><p>Two</article>') == f"One\n{PROSE}\nTwo"
    assert main_text(f'<article><p class="notice">Read this notice<p>{PROSE}<ul><li class=ad>Buy<li>Item</ul><p>Last</article>') == f"{PROSE}\nItem\nLast"
    assert main_text(f"<article><p>{PROSE}<button>Press</button><select><option>1</select></p><p>Next</p></article>") == f"{PROSE}\nNext"


def test_marks_count_in_class_id_and_role_only():
    page = f"""<article><p>{PROSE} <a href="/x?id=12&ref=related">See also</a></p><p data-id="share">Kept</p><p title='class="ad"'>Kept too</p><p ID = sidebar>Gone</p></article>"""
    assert main_text(page) == f"{PROSE} See also\nKept\nKept too"


def test_texts_without_known_stop_words():
    russian = "Это текст статьи, которую написали для проверки, и она продолжается ещё довольно долго, до самого конца."
    links = "".join(f'<li><a href="/{i}">Ссылка на страницу {i}</a></li>' for i in range(5))
    assert main_text(f"<body><ul>{links}</ul><div><p>{russian}</p><p>{russian}</p></div><ul>{links}</ul>") == f"{russian}\n{russian}"
    code = "for (int i = 0; i &lt; n; ++i) { total += values[i] * weights[i]; } printf(total); return total;"
    assert main_text(f"<div><p>{PROSE}</p><pre>{code}</pre><p>{PROSE}</p></div>") == f"{PROSE}\n{html.unescape(code)}\n{PROSE}"


def test_time_grows_with_the_page():
    assert main_text("<article>" + "<b>" * 100_000 + "</i>" * 100_000 + "<p>" * 100_000 + PROSE) == PROSE


def test_odd_pages(spark):
    rows = [(1, "u", None, "x"), (1, "u", None, "x"), (None, None, "", "x"), (2, "u", "<p>" + PROSE + " <b" * 3, "x"), (3, "u", "<article>only this", "x"), (4, "u", "<div>" * 20_000 + PROSE, "x"), (5, "u", '<a href="' * 3000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_text(pages).collect()
    assert sorted(r.n_chars for r in got) == sorted(len(r.text) for r in got)
    assert {r.page_id: r.text for r in got if r.page_id in (1, 3, 4)} == {1: "", 3: "only this", 4: PROSE}
    assert extract_text(pages.limit(0)).count() == 0


def test_pages_table(spark, data_root):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()}
    for row in page_texts(spark, f"{data_root}/sf0.01").collect():
        article = re.search(r"<article>(.*?)</article>", pages[row.page_id], re.S)[1]
        blocks = (" ".join(html.unescape(re.sub(r"<[^>]*>", "", x)).split()) for x in re.split(r"</?(?:p|h1)>", article))
        assert row.text == "\n".join(x for x in blocks if x)

"""Main text of pages written here, and held-out accuracy on labelled layouts."""

import pytest

from hydrodam.llm import html_text
from hydrodam.llm.labelled_pages import labelled_pages

AROUND = '<nav><ul><li><a href="/a">A</a></li><li><a href="/b">B</a></li></ul></nav>', "<footer>&copy; us</footer>"


@pytest.mark.parametrize("inside, text", [
    ("<h1>A &amp; B</h1><p>one\n  two <b>th</b>ree.<br>four</p>", "A & B\none two three. four"),
    ("<p><b>unclosed<br><p>next paragraph<p>third", "unclosed\nnext paragraph\nthird"),
    ("<script>var t='</p>';</script><p>caf&eacute; &#x1F600;</p><style>p{}</style>", "café 😀"),
    ("<ul><li>first item<li>second item</ul><!-- no -->tail", "first item\nsecond item\ntail"),
    ("<h2>Title</h2><p>It says so.</p><div class=comments><p>I don't think that this is so.</p></div>", "Title\nIt says so."),
    ("", ""),
])
def test_article(inside, text):
    page = f"<html><head><title>T</title></head><body>{AROUND[0]}<div class=ad>Buy now.</div><article>{inside}</article>{AROUND[1]}"
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("unusual, share", [(0.0, 0.97), (1.0, 0.93)])
def test_held_out_pages(unusual, share):
    right = total = 0
    for page in labelled_pages(200, seed=99, unusual=unusual):
        parsed = html_text.Page(page, labelled=True)
        found = html_text.model().content(parsed.elements)
        for at, _, text in parsed.texts:
            right += len(text) * ((found[at] >= 0.5) == bool(parsed.elements[at].main))
            total += len(text)
    assert right / total > share


def test_messages_give_the_marginals_of_all_labellings():
    from itertools import product
    from math import exp
    own, page = html_text.model(), html_text.Page("<div class=menu>a<p>some text<ul><li>x</ul></div><main><p>more words</main>")
    share, total = [0.0] * len(page.elements), 0.0
    for labels in product((0, 1), repeat=len(page.elements)):
        weight = 1e-9 if labels[0] else 1.0
        for e, x in zip(page.elements[1:], labels[1:]):
            weight *= own.child[labels[e.parent]][x] * (exp(sum(own.sign.get(s, 0) for s in html_text.signs(e))) if x else 1)
        total += weight
        share = [s + weight * x for s, x in zip(share, labels)]
    assert own.content(page.elements) == pytest.approx([s / total for s in share])


def test_table(spark):
    pages = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "<<p x", 5), (4, "<main>" + "<p>word</p>" * 3000, 5)],
                                  "page_id long, html string, text int")
    assert [len(r.text) for r in html_text.extract_text(pages).orderBy("page_id").collect()][::3] == [0, 5 * 3000 - 1]
    assert html_text.extract_text(pages.limit(0)).count() == 0


FLOOD = "The river rose above its banks in the night and the keepers opened all gates of the dam."


@pytest.mark.parametrize("page, text", [
    (f"<html><head><title>t</title><meta charset=x><body>{AROUND[0]}<article><p>{FLOOD}</p></article>", FLOOD),
    (f"<html><head><title>t</title><article><p>{FLOOD}</p></article>", FLOOD),
    (f"<body><article data-main='true'><p>{FLOOD}</p></article></body>", FLOOD),
    (f"<body><h1>Flood at the dam</h1><p>{FLOOD}</p><p>{FLOOD} Again.</p></body>", f"Flood at the dam\n{FLOOD}\n{FLOOD} Again."),
    ("<body><article><header><h1>Flood</h1></header><p>Gates opened.</p><footer>Posted by K</footer></article></body>", "Gates opened."),
    (f"<body><article><h1>Flood</h1><p>{FLOOD}</p></article><section class=reactions><h3>Two reactions</h3>"
     f"<div><b>Ann</b><p>I saw it too.</p></div><div><b>Bo</b><p>{FLOOD}</p></div></section></body>", f"Flood\n{FLOOD}"),
], ids=["head left open", "no body tag", "foreign data-main", "text in the body", "own header and footer", "unnamed comments"])
def test_ordinary_pages(page, text):
    """Made-up pages without the markup that tells the most."""
    assert html_text.main_text(page) == text

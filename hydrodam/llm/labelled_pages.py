"""Labelled web pages to learn main text from, made from typical layouts.

Every part of a page is an element with a tag and class that sites use for it,
filled with invented words.  On some pages the classes tell nothing, on some the
main text lies directly in the body, and articles may have a header and footer of
their own.  An attribute ``data-main`` says whether the element and what lies in it
are main text; the learner reads it as the label.
"""

from __future__ import annotations

import random

MAIN = ["article", "main", "div class=content", "div class=post-content", "div class=entry-content", "div id=content",
        "section class=article-body", "div class=story", "div class=text"]
OTHER = ["nav", "div class=menu", "ul class=navigation", "header", "div id=header", "footer", "div class=footer", "aside",
         "div class=sidebar", "div id=sidebar", "div class=ad", "div class=ads", "div class=advert", "div class=sponsored",
         "div class=banner", "div class=cookie-notice", "div class=notice", "div class=consent", "div role=alert",
         "div role=dialog", "div class=popup", "form", "div class=newsletter", "div class=login", "div class=search",
         "div class=related", "div class=share", "div class=social", "div class=breadcrumbs", "div class=pagination",
         "div class=promo", "div class=widget", "div role=navigation", "div role=banner", "div role=contentinfo"]
COMMENTS = ["section class=comments", "div id=comments", "ol class=comment-list", "div class=comment", "div class=replies",
            "div id=disqus_thread"]


def labelled_pages(count: int = 600, seed: int = 11, unusual: float = 1.0) -> list[str]:
    """``unusual`` scales how many pages lack telling classes, a container for the main
    text, or have articles with a header and comments with names and links."""
    rng = random.Random(seed)
    words = lambda n: " ".join("".join(rng.choices("aeinorst", k=rng.randrange(2, 9))) for _ in range(n))
    text = lambda: words(rng.randrange(5, 90)) + "."

    telling = True  # whether classes and ids of the page say what they hold

    def element(kind: str, inside: str, main: int) -> str:
        tag, _, attribute = kind.partition(" ")
        if attribute and not telling:
            attribute = rng.choice(["", f"class={words(1)}"])
        return f"<{tag} {attribute} data-main={main}>{inside}</{tag}>"

    def remarks() -> str:
        """Readers' comments: a name, a short text and a link, again and again."""
        one = lambda: f"<div><b>{words(1)}</b> <time>{words(2)}</time><p>{words(rng.randrange(3, 30))}</p><a href=x>{words(1)}</a></div>"
        return f"<h3>{words(2)}</h3>" * (rng.random() < 0.8) + "".join(one() for _ in range(rng.randrange(1, 6)))

    def article() -> str:
        parts = [f"<p>{text()}</p>", f"<p>{text()}</p>", f"<h2>{words(4)}</h2>", f"<ul><li>{text()}</li><li>{words(5)}</li></ul>",
                 f"<blockquote><p>{text()}</p></blockquote>", f"<div>{text()}</div>", f"<pre>{text()}</pre>",
                 f"<figure><figcaption>{words(8)}</figcaption></figure>", f"<section><h3>{words(3)}</h3><p>{text()}</p></section>",
                 f"<table><tr><td>{words(2)}</td><td>{words(3)}</td></tr></table>", f"<p><a href=x>{words(3)}</a> {text()}</p>",
                 f"<ul><li>{words(2)}</li><li>{words(2)}</li></ul>", f"{words(3)} "]
        return rng.choice([f"<h1>{words(6)}</h1>", ""]) + "".join(rng.choices(parts, k=rng.randrange(1, 9)))

    def other() -> str:
        links = "".join(f"<li><a href=x>{words(rng.randrange(1, 4))}</a></li>" for _ in range(rng.randrange(2, 9)))
        return rng.choice([f"<ul>{links}</ul>", f"<p>{words(rng.randrange(2, 25))}</p>", words(rng.randrange(2, 15)),
                           f"<div><a href=x>{words(2)}</a></div>", f"<label>{words(2)}</label><button>{words(1)}</button>",
                           f"<h3>{words(2)}</h3><div>{words(9)}</div>"])

    pages = []
    for _ in range(count):
        telling = rng.random() >= 0.3 * unusual
        around = lambda k: "".join(element(rng.choice(OTHER), other(), 0) for _ in range(rng.randrange(k)))
        comments = "".join(element(rng.choice(COMMENTS), remarks() if rng.random() < 0.5 * unusual else f"<div><p>{text()}</p></div>" * rng.randrange(1, 4), 0)
                           for _ in range(rng.randrange(2)))
        inner = article() + (around(2) + article() if rng.random() < 0.3 else "") + (comments if rng.random() < 0.5 else "")
        if rng.random() < 0.25 * unusual:  # an article's own header and footer
            inner = (element("header", f"<h1>{words(5)}</h1>" + f"<p>{words(4)}</p>" * rng.randrange(2), 0)
                     + (inner if rng.random() < 0.5 else f"<p>{words(rng.randrange(3, 40))}</p>") + element("footer", f"<p>{words(6)}</p>", 0))
        main = element(rng.choice(MAIN), inner, 1)
        direct = rng.random() < 0.15 * unusual  # in the body, or in what wraps the whole page
        if direct:
            main = f"<h1 data-main=1>{words(5)}</h1>" + "".join(f"<p data-main=1>{text()}</p>" for _ in range(rng.randrange(1, 8)))
        body = around(5) + main + comments + around(4)
        if rng.random() < 0.4:
            body = f"<div class={rng.choice(['wrapper', 'container', 'page', 'row'])} data-main={int(direct)}>{body}</div>"
        pages.append(f"<html><body>{body}</body></html>")
    return pages

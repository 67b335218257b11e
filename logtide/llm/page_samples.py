"""Invented web pages with known main text, to train main-text extraction.

A page is a shuffled set of parts around an article.  Each part is written in
one of several ways: with an element made for it, or as a plain container with
a telling class or id, or with none.  Main text begins with :data:`MARK`.
"""

from __future__ import annotations

import random

#: A private-use character that begins every piece of main text.
MARK = "\ue000"

#: Elements and class or id tokens that name each part of a page.
PARTS: dict[str, tuple[list[str], list[str]]] = {
    "menu": (["nav"], ["menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "toc", "tabs"]),
    "header": (["header"], ["header", "masthead", "topbar", "site-header", "branding", "logo"]),
    "footer": (["footer"], ["footer", "site-footer", "copyright", "legal", "colophon"]),
    "sidebar": (["aside"], ["sidebar", "aside", "widget", "related", "recommended", "more", "trending", "tags"]),
    "advert": (["aside", "ins"], ["ad", "ads", "advert", "advertisement", "sponsored", "sponsor", "promo", "banner"]),
    "notice": (["dialog", "aside"], ["cookie", "consent", "notice", "alert", "popup", "modal", "gdpr", "newsletter"]),
    "form": (["form"], ["form", "search", "subscribe", "login", "signup", "contact"]),
    "comments": (["section"], ["comments", "comment", "replies", "discussion", "respond", "reviews", "disqus"]),
    "article": (["article", "main"], ["article", "content", "post", "entry", "story", "main", "body", "text"]),
}


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choice("aeiounrstl") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize() + rng.choice([".", ".", "", "!"])


def _open(rng: random.Random, part: str) -> tuple[str, str]:
    elements, names = PARTS[part]
    tag = rng.choice(elements) if rng.random() < 0.5 else rng.choice(["div", "div", "section"])
    plain = tag in elements and tag not in ("section", "aside")
    if rng.random() < (0.5 if plain else 0.93):
        name = rng.choice(names)
        extra = rng.choice(["", "", " box", " wide", " col-4", " clearfix"])
        return f'<{tag} {rng.choice(["class", "class", "id"])}="{name}{extra}">', f"</{tag}>"
    return f"<{tag}>", f"</{tag}>"


def _links(rng: random.Random, count: int) -> str:
    items = "".join(f'<li><a href="/{i}">{_words(rng, 1, 4)}</a></li>' for i in range(count))
    return f"<ul>{items}</ul>" if rng.random() < 0.7 else items.replace("<li>", " ").replace("</li>", " ")


def _article(rng: random.Random) -> str:
    out = []
    if rng.random() < 0.85:
        title = f"<h1>{MARK}{_words(rng, 3, 12)}</h1>"
        out.append(f"<header>{title}</header>" if rng.random() < 0.15 else title)
    for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14])):
        text = MARK + _words(rng, *rng.choice([(1, 6), (8, 40), (30, 120), (60, 200)]))
        kind = rng.random()
        if kind < 0.7:
            link = f' <a href="/x">{_words(rng, 1, 3)}</a> {_words(rng, 3, 9)}' if rng.random() < 0.2 else ""
            out.append(f"<p>{text}{link}</p>" if rng.random() < 0.8 else f"<p><b>{text}<br>")
        elif kind < 0.8:
            out.append(f"<h2>{MARK}{_words(rng, 1, 8)}</h2><p>{text}</p>")
        elif kind < 0.88:
            out.append("<ul>" + "".join(f"<li>{MARK}{_words(rng, 2, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
        elif kind < 0.94:
            out.append(f"<blockquote>{text}</blockquote>")
        else:
            out.append(f"<table><tr><td>{MARK}{_words(rng, 1, 5)}</td><td>{text}</td></tr></table>")
        if rng.random() < 0.06:
            start, end = _open(rng, rng.choice(["advert", "sidebar", "form"]))
            out.append(start + _words(rng, 3, 25) + end)
    return "".join(out)


def _other(rng: random.Random, part: str) -> str:
    if part == "menu" or part == "sidebar" and rng.random() < 0.6:
        return _links(rng, rng.randint(3, 12))
    if part == "comments":
        return "<h3>" + _words(rng, 1, 3) + "</h3>" + "".join(
            f'<div class="{rng.choice(["comment", "reply", "item"])}"><p>{_words(rng, 3, 60)}</p></div>'
            for _ in range(rng.randint(1, 8)))
    if part == "form":
        return f'<label>{_words(rng, 1, 6)}</label><input name="q"><button>{_words(rng, 1, 2)}</button>'
    text = _words(rng, 2, 40)
    return rng.choice([text, f"<p>{text}</p>", f"<h3>{_words(rng, 1, 5)}</h3><p>{text}</p>",
                       f'{text} <a href="/y">{_words(rng, 1, 4)}</a>'])


def sample_pages(count: int, seed: int = 7) -> list[str]:
    """``count`` different pages, the same for the same seed."""
    rng, pages = random.Random(seed), []
    for _ in range(count):
        before = [p for p in ("notice", "header", "menu", "advert", "form", "sidebar") if rng.random() < 0.45]
        after = [p for p in ("advert", "sidebar", "comments", "form", "notice", "footer") if rng.random() < 0.45]
        rng.shuffle(before)
        body = []
        for part in [*before, "article", *after]:
            start, end = _open(rng, part)
            body.append(start + (_article(rng) if part == "article" else _other(rng, part)) + end)
        text = "".join(body)
        for _ in range(rng.randint(0, 2)):
            text = f'<div class="{rng.choice(["wrap", "page", "container", "row"])}">{text}</div>'
        pages.append(f"<html><head><title>{_words(rng, 2, 6)}</title></head><body>{text}</body></html>")
    return pages

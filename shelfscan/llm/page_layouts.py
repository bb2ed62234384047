"""Made-up web pages of many layouts whose blocks are marked as main text or not."""

from __future__ import annotations

import random

from shelfscan.llm.html_blocks import Block, html_blocks

#: Openings of the element that holds an article; empty: it stands in the page's body.
ARTICLES = """<article>|<main>|<main><article>|<div class="content">|<div id="main-content">|<div class="post-body">|
<div class="entry-content">|<section class="story">|<div class="article-text">|<div id="article">|<div class="page"><div class="text">|
<div class="col-8">|<div>|<article class="post"><div class="entry">|<div role="main">|""".replace("\n", "").split("|")
#: Elements that hold something else than the article, wherever they stand.
ASIDES = """<nav>|<nav class="menu">|<div class="menu">|<ul class="nav">|<div id="navbar">|<div class="breadcrumb">|<div class="topbar">|
<header>|<header class="site-header">|<div id="header">|<div class="banner">|<footer>|<div class="footer">|<div id="footer">|
<aside>|<aside class="sidebar">|<div class="sidebar">|<div id="right-column" class="widget">|<div class="related">|<div class="popular">|
<div class="ad">|<div class="ads">|<div class="advert">|<div id="sponsored">|<div class="promo">|<aside class="ad">|<p class="ad">|
<div class="cookie-notice">|<div id="cookie-banner">|<div class="notice">|<div class="consent">|<div class="popup">|<div class="alert">|
<form>|<form class="search">|<form class="newsletter">|<div class="subscribe">|<div class="login">|<div class="share">|<div class="social">|
<section class="comments">|<div id="comments">|<div class="comment">|<ol class="comment-list">|<div class="comments"><div class="reply">|
<section id="comments"><article class="comment">|<div class="copyright">|<div class="tags">|<div class="byline">|<dialog>""".replace("\n", "").split("|")


def _words(rng: random.Random, least: int, most: int) -> str:
    """Invented words."""
    letters = "aeiou" * 3 + "bcdfghklmnprstvwz"
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(rng.randint(least, most))).capitalize() + "."


def _close(opening: str) -> str:
    return "".join(f"</{tag.split()[0].strip('<>')}>" for tag in reversed(opening.split("><")) if tag)


def _aside(rng: random.Random) -> str:
    opening = rng.choice(ASIDES)
    one = lambda: _words(rng, *rng.choice([(1, 3), (3, 12), (10, 60)]))
    if "<form" in opening or rng.random() < 0.1:
        inner = "".join(f"<label>{_words(rng, 1, 3)}</label><input><button>{_words(rng, 1, 2)}</button>" for _ in range(rng.randint(1, 3)))
    elif "<ul" in opening or "<ol" in opening or rng.random() < 0.4:
        items = "".join(f'<li><a href="/x">{_words(rng, 1, 4)}</a></li>' if rng.random() < 0.7 else f"<li>{one()}</li>"
                        for _ in range(rng.randint(1, 9)))
        inner = items if "<ul" in opening or "<ol" in opening else f"<ul>{items}</ul>"
    elif rng.random() < 0.5 or "<p" in opening:
        inner = one()
    else:
        inner = rng.choice(["", f"<h3>{_words(rng, 1, 4)}</h3>"]) + "".join(f"<p>{one()}</p>" for _ in range(rng.randint(1, 4)))
    return opening + inner + _close(opening)


def _article(rng: random.Random) -> list[str]:
    parts = [f"<h1>{_words(rng, 1, 12)}</h1>"] if rng.random() < 0.85 else []
    for _ in range(rng.randint(1, 14)):
        text = _words(rng, *rng.choice([(1, 3), (5, 30), (20, 90)]))
        kind = rng.random()
        if kind < 0.72:
            parts.append(rng.choice(["<p>{}</p>", "<p>{}", "<p><b>{}</b></p>", "<p><b>{}<br>", '<p>{} <a href="/y">more</a> of it</p>']).format(text))
        elif kind < 0.8:
            parts.append(f"<h2>{_words(rng, 1, 6)}</h2>")
        elif kind < 0.88:
            parts.append("<ul>" + "".join(f"<li>{_words(rng, 1, 15)}</li>" for _ in range(rng.randint(1, 5))) + "</ul>")
        elif kind < 0.92:
            parts.append(f"<blockquote>{text}</blockquote>")
        elif kind < 0.95:
            parts.append(f"<table><tr><th>{_words(rng, 1, 2)}</th><td>{_words(rng, 1, 5)}</td></tr></table>")
        else:
            parts.append(rng.choice(["<pre>{}</pre>", "<div>{}</div>", "<figure><figcaption>{}</figcaption></figure>"]).format(text))
    return parts


def labelled_pages(n: int, seed: int = 17) -> list[tuple[list[Block], list[bool]]]:
    """``n`` pages as blocks, each with a mark for main text; the same seed gives the same pages."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        opening = rng.choice(ARTICLES)
        marked: list[tuple[str, bool]] = [(f"<html><head><title>{_words(rng, 1, 9)}</title></head><body>", False)]
        marked += [(_aside(rng), False) for _ in range(rng.randint(0, 4))]
        marked.append((opening, True))
        for part in _article(rng):
            marked.append((part, True))
            if rng.random() < 0.06:
                marked.append((_aside(rng), False))
        marked.append((_close(opening) if opening else "", True))
        marked += [(_aside(rng), False) for _ in range(rng.randint(0, 4))]
        html, counts = "", []
        for part, main in marked:
            before = len(html_blocks(html)) if counts else 0
            html += part
            counts.append((before, main))
        blocks = html_blocks(html)
        marks = [False] * len(blocks)
        for (start, main), (stop, _) in zip(counts, [*counts[1:], (len(blocks), False)]):
            marks[start:stop] = [main] * (stop - start)
        out.append((blocks, marks))
    return out

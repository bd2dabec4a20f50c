"""Labelled example pages: common page layouts, filled with given texts.

``data-main`` marks what belongs to the main text. In a layout, ``T`` stands for a
title, ``P`` for a paragraph, ``S`` for a short text and ``L`` for a few links; a bar
repeats: ``<p>P</p>|6`` becomes one to six paragraphs.
"""

from __future__ import annotations

import html
import random
import re

LAYOUTS = [
    """<nav><ul>L</ul></nav><div class="ad">S</div><article data-main><h1>T</h1>
    <p>P</p>|8</article><footer>&copy; S</footer>""",
    """<div class="cookie-notice banner"><p>S</p></div><header id="masthead"><h2>S</h2><ul>L</ul></header>
    <div id="content" class="site-content"><div class="post entry"><h1 class="entry-title" data-main>T</h1>
    <p class="meta byline">S</p><div class="entry-content" data-main><p>P</p>|8</div><div class="share">L</div></div>
    <div id="comments" class="comments-area"><h3>S</h3><ol class="comment-list"><li class="comment"><p>P</p></li>|4</ol>
    <form class="comment-form"><p>S</p></form></div></div>
    <aside id="sidebar" class="widget-area"><div class="widget"><h3>S</h3><ul>L</ul><p>P</p></div></aside>
    <footer><p>S</p></footer>""",
    """<header><p>S</p></header><nav>L</nav><main><div data-main><h1>T</h1><p>P</p>|6<h2>S</h2><p>P</p>|4
    <ul><li>S</li>|4</ul></div><section class="related"><h2>S</h2>L</section></main>
    <aside><h3>S</h3><p>P</p></aside><footer>L<p>S</p></footer>""",
    """<table><tr><td class="menu">L</td><td class="text" data-main><h1>T</h1><p>P</p>|6</td>
    <td class="ads"><p>S</p></td></tr></table><div class="copyright">&copy; S</div>""",
    """<div id="nav" class="navigation">L</div><div class="breadcrumbs">L</div>
    <div id="main" class="article-body" data-main><h1>T</h1><p>P</p>|7<blockquote>P</blockquote></div>
    <div class="newsletter signup"><form><p>S</p></form></div><div id="footer" class="footer"><p>S</p></div>""",
    """<div class="popup modal notice">S</div><header class="header">L</header><article><header><h1 data-main>T</h1>
    <p class="author date">S</p></header><div data-main><p>P</p>|4</div><div class="advert sponsored"><p>P</p></div>
    <div data-main><p>P</p>|4</div><section class="comments"><h2>S</h2>
    <article class="comment"><p>P</p></article>|4</section></article>
    <aside class="sidebar"><p>P</p>L</aside><footer>S</footer>""",
    """<p>L</p><div data-main><h1>T</h1><p>P</p>|6</div><hr><p>&copy; S</p>""",
    """<div class="top menu">L</div><div class="wrapper container"><div class="content" data-main><h1>T</h1>
    <div>P</div>|6</div><div class="sidebar right"><h4>S</h4><p>P</p>|2</div></div>
    <div class="disclaimer notice"><p>P</p></div><div class="responses replies"><div class="reply user"><p>P</p></div>|3</div>
    <div class="bottom legal"><p>S</p></div>""",
]
_REPEATED = re.compile(r"(<(\w+)[^>]*>(?:(?!</\2>).)*</\2>)\|(\d)", re.S)
_SLOT = re.compile(r"(?<=[>\s;])([TPSL])(?=[<\s])")


def example_page(texts: list[str], choose: random.Random) -> str:
    """One labelled page with a random layout and random texts."""

    def repeat(match: re.Match) -> str:
        return match[1] * choose.randint(1, int(match[3]))

    def words(low: int, high: int) -> str:
        text = choose.choice(texts).split()
        size = choose.randint(low, high)
        first = choose.randint(0, max(0, len(text) - size))
        return html.escape(" ".join(text[first : first + size]))

    def fill(match: re.Match) -> str:
        if match[1] == "L":
            links = (f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(choose.randint(2, 7)))
            return "".join(links)
        low, high = {"T": (3, 12), "P": (1, 120), "S": (1, 14)}[match[1]]
        return words(low, high)

    layout = _REPEATED.sub(repeat, choose.choice(LAYOUTS))
    return f"<html><body>{_SLOT.sub(fill, layout)}</body></html>"

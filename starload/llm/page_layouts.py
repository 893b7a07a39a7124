"""Labelled pages from which the extractor of main text learns when it is given no others.

Each layout is the frame of a common kind of web page. In a layout, ``+`` before a tag marks a block of main text, and ``~``
one of the rest. Pages are made by filling the blocks with invented words.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

LAYOUTS = (
    "<header>~h1~p</header><nav>~a*</nav><main><article>+h1+p*+h2+p*<ul>+li*</ul></article></main><footer>~p~p</footer>",
    "<header class='site-header'>~div</header><main>+h1+p*+p*+blockquote+p*</main><aside class='sidebar'>~h3~li*~p</aside><footer>~</footer>",
    "<div id='menu'>~li*</div><div id='content'>+h1+p*+p*</div><div id='comments'>~h3~p*~p*~p*</div><div id='footer'>~</div>",
    "<div class='navbar'>~li*</div><div class='post-content'>+h2+p*+p*</div><section class='comments'>~h3<div class='comment'>~p~p</div><div class='comment'>~p*</div></section>",
    "<div class='cookie-notice'>~p</div><nav>~li*</nav><article>+h1+p*<div class='advert'>~p</div>+p*</article><footer>~</footer>",
    "<div role='banner'>~p</div><div class='breadcrumb'>~li*</div><div class='entry'>+h1+p*+pre+p*</div><div class='related-posts'>~h4~li*</div>",
    "<header>~</header><article><header>+h1</header>+p*+p*<aside>~p</aside>+p*<form>~p~label</form></article><footer>~p</footer>",
    "<form class='search'>~p</form><div class='article-body'>+p*+p*+p*</div><form class='newsletter'>~h3~p</form><div class='copyright'>~</div>",
    "<div class='alert'>~p</div><section>+h1+p*<table>+tr*</table>+p*</section><div class='share social'>~li*</div><div class='footer'>~</div>",
    "<div class='banner promo'>~p*</div><article>+p*+p*</article><ol class='comment-list'>~li*~li*~li*</ol><aside>~p*</aside>",
    "<div>~li*</div><div>+p*+p*+p*+p*</div><div>~</div>",
    "<nav>~li*</nav><div class='sponsored'>~p</div><article>+h1+p*+p*</article><div class='reply'>~p*</div><div class='widget'>~h3~li*</div>",
    "<nav>~li*</nav><article>+p</article><footer>~p</footer>",
)
_SYLLABLES = "an be ch de er en ge ha in ion ka la ment ne os que ra re st ta ti un ve wh zu é ñ ß".split()


def _words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count))


def labelled_pages(count: int = 420, seed: int = 5, layouts: Sequence[str] = LAYOUTS) -> list[tuple[str, list[str]]]:
    """Pages as their html and the list of their blocks of main text."""
    rng, out = random.Random(seed), []
    for number in range(count):
        html, main, layout, at = ["<html><body>"], [], layouts[number % len(layouts)], 0
        while at < len(layout):
            if layout[at] not in "+~":
                html.append(layout[at])
                at += 1
                continue
            good, end = layout[at] == "+", at + 1
            while end < len(layout) and layout[end].isalnum():
                end += 1
            tag, many = layout[at + 1 : end] or "div", layout[end : end + 1] == "*"
            at = end + many
            for _ in range(rng.randint(1, 5) if many else 1):
                long = tag in ("p", "pre", "blockquote") and (good or rng.random() < 0.3)
                text = _words(rng, rng.randint(1, 90) if long else rng.randint(1, 12))
                text = text.capitalize() + ("." if long or rng.random() < 0.3 else "")
                link = not good and tag in ("li", "a") and rng.random() < 0.8
                html.append(f"<{tag}>{'<a href=/>' if link else ''}{text}{'</a>' if link else ''}</{tag}>")
                html.append("<hr>" if tag in ("a", "label") else "")
                main += [text] if good else []
        out.append(("".join(html) + "</body></html>", main))
    return out

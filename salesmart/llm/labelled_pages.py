"""Labelled web pages for training the extraction model.

Pages are composed from the layouts below.  Each part says whether its text
belongs to the article; ``{}`` stands for made-up words.
"""

from __future__ import annotations

import random
import re

# Text of the article, as it stands inside one of the WRAPPERS.
ARTICLE = ["<h1>{3-9}</h1>", "<h2>{2-6}</h2>", "<p>{8-90}.</p>", "<p>{8-60}. <a href='/x'>{1-3}</a> {4-30}.</p>",
           "<p>{1-6}.</p>", "<p>{1}.</p>", "<p>{1}</p>",
           "<p>{1-2}</p>", "<p><b>{5-60}.<br>", "<p>{10-80}", "<blockquote>{8-30}.</blockquote>",
           "<ul><li>{3-15}</li><li>{3-15}</li></ul>", "<pre>{4-20}</pre>", "<table><tr><td>{1-3}</td><td>{1-3}</td></tr></table>",
           "<figure><figcaption>{4-12}</figcaption></figure>", "<div>{10-60}.</div>"]
WRAPPERS = ["<article>|</article>", "<main>|</main>", "<main><article>|</article></main>", "<div class='content'>|</div>",
            "<div id='article-body'>|</div>", "<div class='post entry'>|</div>", "<article class='story'><section>|</section></article>"]
# Everything around it.
ABOVE = ["<nav><ul><li><a href='/a'>{1-2}</a></li><li><a href='/b'>{1-2}</a></li><li><a href='/c'>{1-2}</a></li></ul></nav>",
         "<header><a href='/'>{1-3}</a><p>{2-6}</p></header>", "<div class='menu'><a href='/a'>{1-2}</a> <a href='/b'>{1-2}</a></div>",
         "<div class='cookie notice'><p>{6-25}.</p><button>{1-2}</button></div>", "<div class='ad'>{5-20}.</div>",
         "<div class='banner promo'><p>{4-15}!</p></div>", "<div id='breadcrumbs'><a href='/a'>{1-2}</a> / {1-3}</div>",
         "<form action='/search'><label>{1-2}</label><input name='q'><button>{1}</button></form>"]
BELOW = ["<footer>&copy; {1-3} &middot; {3-15}.</footer>", "<footer><p>{5-20}.</p><a href='/t'>{1-2}</a></footer>",
         "<aside><h3>{1-4}</h3><ul><li><a href='/a'>{3-9}</a></li><li><a href='/b'>{3-9}</a></li></ul></aside>",
         "<div class='sidebar'><p>{5-25}.</p></div>", "<div class='related'><h4>{1-3}</h4><a href='/a'>{3-9}</a></div>",
         "<section class='comments'><h3>{1-2}</h3><div class='comment'><p>{4-50}.</p></div><div class='comment'><p>{4-30}!</p></div></section>",
         "<div id='comments'><p>{5-40}.</p></div>", "<div class='newsletter'><form><p>{5-15}.</p><input><button>{1-2}</button></form></div>",
         "<div class='ads sponsored'><p>{5-25}.</p></div>", "<div class='share social'><a href='/s'>{1}</a></div>"]
# Parts that interrupt an article without belonging to it.
INSIDE = ["<div class='ad'>{5-20}.</div>", "<aside><p>{5-20}.</p></aside>", "<div class='share'><a href='/s'>{1}</a></div>",
          "<form><p>{4-12}</p><input><button>{1-2}</button></form>", "<header><p>{1-5}</p></header>",
          "<section class='comments'><p>{4-40}.</p></section>", "<footer><p>{2-8}</p></footer>", "<nav><a href='/p'>{1-3}</a></nav>"]


MARK = re.compile(r"w[0-9]+x")


def in_article(text: str, marks: set[str]) -> bool:
    """Whether a block of a composed page belongs to its article."""
    return not marks.isdisjoint(MARK.findall(text))


def make_pages(count: int, seed: int = 7) -> list[tuple[str, set[str]]]:
    """Pages and, for each, the first words of the blocks that belong to the article."""
    choice = random.Random(seed)
    pages = []
    for _ in range(count):
        number, marks = 0, set()

        def fill(part: str, wanted: bool) -> str:
            def words(match: re.Match) -> str:
                nonlocal number
                number += 1
                if wanted:
                    marks.add(f"w{number}x")
                low, _, high = match[1].partition("-")
                others = choice.randint(int(low), int(high or low)) - 1
                return " ".join([f"w{number}x"] + ["".join(choice.choices("aeinorst", k=choice.randint(2, 9)))
                                                   for _ in range(others)])
            return re.sub(r"\{([0-9-]+)\}", words, part)

        inner = []
        for part in choice.choices(ARTICLE, k=choice.randint(1, 14)):
            inner.append(fill(part, True))
            if choice.random() < 0.12:
                inner.append(fill(choice.choice(INSIDE), False))
        opening, closing = choice.choice(WRAPPERS).split("|")
        above = [fill(part, False) for part in choice.sample(ABOVE, choice.randint(0, 4))]
        below = [fill(part, False) for part in choice.sample(BELOW, choice.randint(0, 4))]
        pages.append((f"<html><head><title>{fill('{3-9}', False)}</title></head><body>{''.join(above)}{opening}"
                      f"{''.join(inner)}{closing}{''.join(below)}</body></html>", marks))
    return pages

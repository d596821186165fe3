"""Labelled pages that the content model is trained on.

The pages are made up for training: articles in many layouts, put between menus,
notices, adverts, comments and the like. An element marked ``keep`` is main text with
all that is in it, except for elements marked ``drop``; everything else is not. The
filler words mean nothing, so the model learns only the words of labels and titles.
"""

from random import Random

DRAWN = 160  # pages with a drawn layout

SMALL_WORDS = "a the of to in on for and is our we all this with more from you your".split()
SYLLABLES = "ba ko mi te su ra lo ne vi dar po gul fen".split()

ARTICLES = ["article", "article", "article", "main", "main", "div class='post'", "div class='post'",
            "div class='entry-content'", "div class='article-body text'", "div class='article'", "div id='content'",
            "section class='story'", "div class='page-content body'", "div", "section", "article class='post'",
            "div role='main'", "td"]
AROUND = ["div class='wrapper container'", "div id='page'", "div", "div class='row'"]

LINKS = {  # kinds of furniture that mostly hold links: elements and titles
    "nav": ["Menu", "Navigation", ""], "div class='menu navigation'": ["", "Menu"],
    "ul class='nav navbar'": [""], "div class='breadcrumb'": [""], "div": ["Related articles", "Popular posts"],
    "div class='related recommended'": ["Related", "You may also like"], "section": ["More stories", "Read more"],
    "div class='share social'": ["Share this", "Follow us", ""], "div class='tags pagination'": ["Tags", ""],
    "footer": ["", "Links"], "aside": ["Latest news", "Categories"],
}
TEXTS = {  # kinds of furniture that hold text
    "header": ["", ""], "div id='header' class='site-header'": [""], "footer": ["Copyright", ""],
    "div id='footer' class='footer copyright'": ["All rights reserved", ""],
    "aside": ["About the author", ""], "aside class='sidebar'": ["About", ""], "div id='sidebar' class='widget'": [""],
    "div class='ad'": [""], "div class='ad advert'": ["Advertisement", ""], "div class='sponsored ads'": ["Sponsored"],
    "div class='cookie-notice consent banner'": ["Cookies", ""], "div class='notice alert'": [""],
    "div role='dialog' class='popup modal'": [""], "div": ["Advertisement", "Subscribe", "Privacy policy"],
    "div class='newsletter subscribe promo'": ["Newsletter", "Subscribe to our newsletter"],
    "form": ["Search", "Sign up"], "form class='search'": [""],
}
COMMENTS = ["section class='comments' id='comments'", "div class='disqus reader-comments'", "section", "div",
            "section", "div class='comment-list'", "div id='respond' class='replies'"]
COMMENT_TITLES = ["Comments", "Comments", "Comments", "2 comments", "15 comments", "Reader comments", "Leave a reply", "Discussion", "Replies",
                  "Responses", "Leave a comment", "What readers say"]


class Layout:
    """Parts of a page, drawn at random but alike in every run."""

    def __init__(self, seed: int):
        self.draw = Random(seed)

    def words(self, low: int, high: int) -> str:
        return " ".join(self.draw.choice(SMALL_WORDS) if self.draw.random() < 0.3
                        else "".join(self.draw.choices(SYLLABLES, k=3))
                        for _ in range(self.draw.randint(low, high)))

    def element(self, start: str, inside: str, mark: str = "") -> str:
        return f"<{start} {mark}>{inside}</{start.split()[0]}>"

    def title(self, text: str) -> str:
        return self.element(self.draw.choice(["h2", "h3", "h4"]), text) if text else ""

    def links(self, low: int = 3, high: int = 8) -> str:
        items = [f"<a href='/x'>{self.words(1, 5)}</a>" for _ in range(self.draw.randint(low, high))]
        if self.draw.random() < 0.7:
            return "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>"
        return " ".join(items)

    def passage(self) -> str:
        """A part of an article."""
        w, kind = self.words, self.draw.randrange(23)
        if kind < 9:
            return f"<p>{w(*self.draw.choice([(1, 4), (5, 19), (20, 90), (20, 90)]))}</p>"
        return [
            lambda: f"<p>{w(5, 30)} <a class='link' href='/y'>{w(1, 4)}</a> {w(1, 20)}</p>",
            lambda: f"<h2>{w(1, 7)}</h2><p>{w(20, 60)}</p>",
            lambda: f"<h2><a href='/y'>{w(1, 7)}</a></h2><p>{w(20, 60)}</p>",
            lambda: f"<p><a href='/y'>{w(4, 45)}</a></p>",
            lambda: f"<p>{w(4, 12)}</p>{self.links()}",
            lambda: "<ul>" + "".join(f"<li>{w(2, 30)}</li>" for _ in range(4)) + "</ul>",
            lambda: f"<blockquote><p>{w(8, 40)}</p></blockquote>",
            lambda: f"<table><tr><th>{w(1, 2)}</th><th>{w(1, 2)}</th></tr><tr><td>{w(1, 9)}</td>"
                    f"<td>{w(1, 3)}</td></tr></table>",
            lambda: f"<pre>{w(5, 40)}</pre>",
            lambda: f"<figure><img src='z'><figcaption>{w(3, 15)}</figcaption></figure>",
            lambda: f"<dl><dt>{w(1, 3)}</dt><dd>{w(4, 20)}</dd></dl>",
            lambda: f"<section><h3>{w(1, 4)}</h3><p>{w(20, 60)}</p><p>{w(5, 30)}</p></section>",
            lambda: f"<div>{w(20, 90)}</div>",
            lambda: f"<div><p>{w(20, 60)}</p><div>{w(8, 40)}</div></div>",
        ][kind - 9]()

    def furniture(self, mark: str = "") -> str:
        """A menu, notice, advert, form, sidebar or list of other pages."""
        kinds, linked = (LINKS, True) if self.draw.random() < 0.5 else (TEXTS, False)
        start = self.draw.choice(list(kinds))
        title, inside = self.draw.choice(kinds[start]), self.links() if linked else self.words(2, 30)
        if not linked and self.draw.random() < 0.5:
            inside = f"<p>{inside}</p>"
        if start.startswith("form"):
            inside = f"<label>{inside}</label><select><option>{self.words(1, 2)}</option></select>"
        if not linked and self.draw.random() < 0.4:
            inside += f"<button>{self.words(1, 2)}</button>"
        return self.element(start, self.title(title) + inside, mark)

    def comments(self, mark: str = "") -> str:
        start, title = self.draw.choice(COMMENTS), self.draw.choice(COMMENT_TITLES)
        inside = [f"<p>{self.words(3, 60)}</p>" for _ in range(self.draw.randint(1, 5))]
        if self.draw.random() < 0.6:
            item = self.draw.choice(["div", "div", "li class='comment'", "article class='comment reply'"])
            inside = [self.element(item, f"<b>{self.words(1, 2)}</b>{text}") for text in inside]
        return self.element(start, self.title(title) + "".join(inside), mark)

    def page(self) -> str:
        chance = self.draw.random
        title = f"<h1>{self.words(2, 12)}</h1>"
        if chance() < 0.2:
            title = f"<header>{title}<p>{self.words(2, 12)}</p></header>"
        parts = [title] * (chance() < 0.9) + [self.passage() for _ in range(self.draw.choice([1, 1, 2, 3, 6, 12]))]
        if chance() < 0.3:
            parts.insert(self.draw.randint(1, len(parts)), self.furniture("drop"))
        if chance() < 0.4:
            parts.append(self.comments("drop"))
        main = self.element(self.draw.choice(ARTICLES), "".join(parts), "keep")
        if chance() < 0.7:
            main += self.comments()
        if chance() < 0.5:
            main = self.element(self.draw.choice(AROUND), main + self.furniture() * (chance() < 0.5))
        before, after = ("".join(self.furniture() for _ in range(self.draw.randint(0, 3))) for _ in "ab")
        return f"<body>{before}{main}{after}</body>"


def labelled_pages() -> list[str]:
    """Pages of drawn layouts, and some that are nothing but their text."""
    w = Layout(0).words
    bare = [f"<h1>{w(2, 9)}</h1><p>{w(30, 60)}</p><p>{w(9, 30)}</p>", f"<p>{w(1, 4)}</p>", f"<p>{w(5, 15)}</p>",
            w(30, 60), w(3, 9), w(1, 1), f"<div>{w(30, 60)}</div>"]
    return [f"<body keep>{text}</body>" for text in bare * 4] + [
        Layout(seed).page() for seed in range(1, DRAWN + 1)]

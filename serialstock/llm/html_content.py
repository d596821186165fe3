"""Main-text extraction with a tree-structured graphical model over a page's elements.

Every element of the page is content or not. What it is like (tag, class and id words,
length of its own text, share of links, words of a short text or title) speaks for one or
the other, and potentials
between parent and child make neighbours agree as often as they do in labelled pages.
Sum-product messages, first up and then down the tree, give each element's marginal; the
text of elements that are more likely content than not is the page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from serialstock.llm.labelled_pages import labelled_pages
from serialstock.llm.texts import map_texts, read_table

# A comment, an empty drawing, an element whose inside is no text of the page, a tag, or another
# declaration.
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<svg\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+(?<=/)>"
    r"|<(?P<raw>script|style|title|template|noscript|iframe|svg|annotation-xml|annotation|object)\b"
    r".*?(?:</(?P=raw)\s*>|\Z)|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)"
    r"(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+|[^>]*)>|<[!?/][^>]*>", re.S | re.I)
MARKS = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)|\b(keep|drop)(?=[\s>]|$)""", re.I)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+")
FORMULA = frozenset("math semantics maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded "
                    "mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable "
                    "mtd mtext mtr munder munderover".split())
INLINE = FORMULA | frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
IN_HEAD = frozenset("head base link meta".split())  # any other element ends an unclosed head
WHOLE_PAGE = ("html", "body")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when the key begins, and where the search for them stops.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}),
          "option": ({"option"}, {"select"})}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 legend summary".split())
IN_PARAGRAPH = INLINE | {"button"}
SMOOTHING = 0.5
START = 0.2  # share of the counted weights to begin with, as features that come together count twice
EPOCHS, RATE, PAIR_RATE = 25, 0.1, 0.01
LENGTHS = (1, 5, 20, 50)  # words of own text at which an element looks different
FEW = 5  # words of a text that is a label or a title at most


class Element:
    __slots__ = ("tag", "parent", "names", "keep", "words", "linked", "said", "joined")

    def __init__(self, tag: str, parent: int, names: list[str], keep: bool):
        self.tag, self.parent, self.names, self.keep = tag, parent, names, keep
        self.words = self.linked = 0
        self.said: list[str] = []  # the first words of its own text
        self.joined = tag in INLINE  # it is a part of the element around it

    def features(self) -> list[str]:
        length = sum(self.words >= n for n in LENGTHS)
        links = "linked" if self.linked * 2 > self.words else "plain"
        bare = [] if self.names else [f"<{self.tag}> bare"]
        return [f"<{self.tag}>", f"<{self.tag}> {length}", f"{length} {links}", *bare, *self.names,
                *self.label("says")]

    def label(self, role: str) -> list[str]:
        """The words of a short text, each marked with ``role``."""
        if self.words > FEW:
            return []
        return [f"{role} {word.lower()}" for word in self.said if word.isalpha()]


def count_words(elements: list[Element],
                blocks: list[list[tuple[int, str, bool]]]) -> list[list[tuple[int, str]]]:
    """Blocks as (element, text) pieces; counts the words that each element holds itself.

    An inline element stands for itself only in a block without other text. Within a
    sentence it is a part of the element around it, whatever its class.
    """
    settled = []
    for block in blocks:
        sentence = any(elements[at].tag not in INLINE and not text.isspace() for at, text, _ in block)
        settled.append([])
        for at, text, linked in block:
            while sentence and elements[at].tag in INLINE:
                at = elements[at].parent
            settled[-1].append((at, text))
            element, words = elements[at], text.split()
            element.joined &= not words
            element.said += words[:FEW - len(element.said)] if len(element.said) < FEW else []
            element.words += len(words)
            element.linked += len(words) * linked
    for i, element in enumerate(elements):
        if element.tag in HEADINGS and element.parent == i - 1:  # a title opens the element
            elements[i - 1].names += element.label("titled")
    return settled


def parse(html: str) -> tuple[list[Element], list[list[tuple[int, str]]]]:
    """Elements in page order, and the page's blocks as (element, text) pieces.

    Inline elements belong to the block element around them, unless they have a class,
    an id or a role and no text beside them. Unclosed and crossing tags are settled as
    browsers do.
    """
    elements, blocks, open_tags, at = [Element("body", -1, [], False)], [[]], [("", 0)], 0
    links, in_head = 0, False

    def add(text: str) -> None:
        if text and (text := unescape(text)):
            blocks[-1].append((open_tags[-1][1], text, links > 0))

    for token in TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        in_head = tag in IN_HEAD and (in_head or tag == "head") and not token["end"]
        if in_head or tag == "head":
            continue
        if tag == "br":
            blocks[-1].append((open_tags[-1][1], " ", False))
            continue
        if tag not in INLINE and blocks[-1]:
            blocks.append([])
        if token["end"]:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            if depth:
                links -= sum(name == "a" for name, _ in open_tags[depth:])
                del open_tags[depth:]
            continue
        ends, stops = CLOSES.get(tag, ({"p"}, set()) if tag not in IN_PARAGRAPH else ((), ()))
        for depth in range(len(open_tags) - 1, 0, -1) if ends else ():
            name = open_tags[depth][0]
            if name in ends:
                links -= sum(name == "a" for name, _ in open_tags[depth:])
                del open_tags[depth:]
                break
            if name in stops or not stops and name not in INLINE:
                break
        parent = open_tags[-1][1]
        names, keep = [], elements[parent].keep
        for attribute, value, mark in MARKS.findall(token["attributes"]):
            names += [word.lower() for word in NAME_WORDS.findall(value)] if attribute else []
            keep = mark == "keep" if mark else keep
        if tag in WHOLE_PAGE:
            own, elements[0].keep = 0, keep
        elif tag in FORMULA or tag in INLINE and not names:
            own = parent
        else:
            own = len(elements)
            elements.append(Element(tag, parent, names, keep))
        if tag not in VOID and not (tag in FORMULA and token["attributes"].endswith("/")):
            open_tags.append((tag, own))
            links += tag == "a"
    add(html[at:])
    return elements, count_words(elements, blocks)


def _bounded(odds: float) -> float:
    return max(-50.0, min(50.0, odds))


class ContentModel:
    """Potentials of single elements and of parent and child, learned from labelled pages."""

    def __init__(self, pages: list[str]):
        single, pairs, kinds = {True: Counter(), False: Counter()}, Counter(), Counter()
        for page in pages:
            elements, _ = parse(page)
            for element in elements:
                if element.joined:
                    continue
                kinds[element.keep] += 1
                single[element.keep].update(set(element.features()))
                if element.parent >= 0:
                    pairs[elements[element.parent].keep, element.keep] += 1
        self.weights = {
            feature: START * (log((single[True][feature] + SMOOTHING) / (kinds[True] + 1))
                              - log((single[False][feature] + SMOOTHING) / (kinds[False] + 1)))
            for feature in single[True] | single[False]}
        share = {kind: n / kinds.total() for kind, n in kinds.items()}
        self.agree = {(a, b): (pairs[a, b] + SMOOTHING) / (pairs.total() + 2) / share[a] / share[b]
                      for a in (True, False) for b in (True, False)}
        self._train([parse(page)[0] for page in pages])

    def _train(self, pages: list[list[Element]]) -> None:
        """Raise the likelihood of the pages' labels: the slope is label less marginal."""
        for _ in range(EPOCHS):
            for elements in pages:
                belief, sent = self.pass_messages(elements)
                slopes = Counter()
                for i, element in enumerate(elements):
                    if element.joined:
                        continue
                    miss = element.keep - 1 / (1 + exp(-_bounded(belief[i])))
                    for feature in set(element.features()):
                        self.weights[feature] += RATE * miss
                    if element.parent >= 0:
                        slopes[elements[element.parent].keep, element.keep] += 1
                        for pair, chance in self._pair(belief, sent, i, element.parent).items():
                            slopes[pair] -= chance
                for pair, slope in slopes.items():
                    self.agree[pair] *= exp(PAIR_RATE * max(-10.0, min(10.0, slope)))

    def _pair(self, belief: list[float], sent: list[float], i: int,
              parent: int) -> dict[tuple[bool, bool], float]:
        """Chance of each pair of states of an element's parent and the element."""
        above = belief[parent] - sent[i]
        below = belief[i] - self._message(above, up=False)
        joint = {(a, b): weight * exp(_bounded(above * a + below * b))
                 for (a, b), weight in self.agree.items()}
        total = sum(joint.values())
        return {pair: weight / total for pair, weight in joint.items()}

    def _message(self, odds: float, up: bool) -> float:
        """Log odds that a neighbour's log odds pass on through the pair potential."""
        ratio = exp(_bounded(odds))
        crossed = (False, True) if up else (True, False)
        return log((self.agree[True, True] * ratio + self.agree[crossed[::-1]])
                   / (self.agree[crossed] * ratio + self.agree[False, False]))

    def pass_messages(self, elements: list[Element]) -> tuple[list[float], list[float]]:
        """Marginal log odds of each element, and what it told its parent: up the tree, then down."""
        get = self.weights.get
        belief = [0.0 if e.joined else sum(get(feature, 0.0) for feature in set(e.features()))
                  for e in elements]
        sent = [0.0] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            sent[i] = belief[i] if elements[i].joined else self._message(belief[i], up=True)
            belief[elements[i].parent] += sent[i]
        for i in range(1, len(elements)):
            others = belief[elements[i].parent] - sent[i]
            belief[i] += others if elements[i].joined else self._message(others, up=False)
        return belief, sent

    def text(self, html: str) -> str:
        """Content blocks in page order, one per line, with single spaces inside."""
        elements, blocks = parse(html)
        belief, _ = self.pass_messages(elements)
        lines = (" ".join("".join(text for element, text in block if belief[element] > 0).split())
                 for block in blocks)
        return "\n".join(line for line in lines if line)


@lru_cache(maxsize=1)
def trained_model() -> ContentModel:
    return ContentModel(labelled_pages())


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page.

    ``pages`` needs page_id, url and html; other columns are ignored. A null or
    empty page, and one without content, has an empty text; text outside any
    element is judged like the page's. Repeated rows are each returned, and an empty
    table gives an empty result.
    """
    model = trained_model()

    def run(texts: list[bytes]) -> list[pa.Array]:
        found = [model.text(text.decode(errors="replace")) for text in texts]
        return [pa.array(found, pa.string()), pa.array([len(text) for text in found], pa.int64())]

    return map_texts(pages, ["page_id", "url"], "html", run,
                     "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main texts of the stored pages."""
    return extract_text(read_table(spark, root, "pages"))

"""Cutting raw web pages into blocks of text, and telling what each block is part of."""

from __future__ import annotations

import html
import re

#: What a block is part of. The main text is the article's, else the main element's, else whatever is plain.
PLAIN, MAIN, ARTICLE, ASIDE = range(4)

#: An equals sign may be followed by a quoted value, in which > is an ordinary character.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|))*+)(?:>|\Z)|<[!?/][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Elements whose content is no markup and never shown as text.
RAW = {"iframe", "noembed", "noframes", "noscript", "script", "style", "template", "textarea", "title", "xmp"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that start and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
#: Elements that are never part of an article.
ASIDES = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select", "svg"}
#: What pages call the parts around an article, as words in a class or id.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies consent disqus "
    "footer menu modal nav navbar navigation newsletter notice notices pagination popup promo related respond share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)


def _part(name: str, rest: str, around: int) -> int:
    """What an element is part of, by its name, its attributes and the element around it."""
    if around == ASIDE or name in ASIDES or (name == "header" and around != ARTICLE):
        return ASIDE
    names = " ".join(m[1].strip("\"'") for m in NAMES.finditer(rest)).lower().split() if "=" in rest else []
    if name not in ("html", "body"):
        for words in (re.split(r"[-_]+", n) for n in names):
            # "has-sidebar" and the like speak of another element.
            if words[0] not in ("has", "no", "with", "without") and not ASIDE_WORDS.isdisjoint(words):
                return ASIDE
            if words == ["header"] and around != ARTICLE:
                return ASIDE
    if name == "article" or "article" in names or "articlebody" in names:
        return ARTICLE
    return max(around, MAIN) if name == "main" or "main" in names else around


def text_blocks(page: str) -> list[tuple[int, str]]:
    """The page's blocks of text in order, each with what it is part of.

    Character references are decoded, and white space inside a block is one space.
    Unclosed elements end with the element around them, and an unclosed
    paragraph where the next block begins.
    """
    blocks: list[tuple[int, str]] = []
    texts: list[str] = []
    opened: list[tuple[str, int]] = []
    at = 0

    def finish(part: int) -> None:
        text = " ".join("".join(texts).split())
        texts.clear()
        if text:
            blocks.append((part, text))

    while True:
        tag = TAG.search(page, at)
        part = opened[-1][1] if opened else PLAIN
        text = page[at : tag.start() if tag else len(page)]
        texts.append(html.unescape(text) if "&" in text else text)
        if tag is None:
            finish(part)
            return blocks
        at = tag.end()
        if tag["name"] is None:
            continue
        name = tag["name"].lower()
        if name in BLOCKS:
            finish(part)
        elif name == "br":
            texts.append(" ")
        if tag["end"]:
            place = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == name), None)
            if place is not None:
                # What the element holds ends with it, so its text does too, if that is part of something else.
                if (opened[place - 1][1] if place else PLAIN) != part:
                    finish(part)
                del opened[place:]
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            if name in BLOCKS:
                for i in range(len(opened) - 1, -1, -1):
                    if opened[i][0] == "p":
                        del opened[i:]
                    elif opened[i][0] not in BLOCKS:
                        continue
                    break
            around = opened[-1][1] if opened else PLAIN
            inner = _part(name, tag["rest"], around)
            if inner != around:
                finish(around)
            opened.append((name, inner))

"""Generate synthetic labelled pages to bootstrap a content model for a crawl that has no labels.

Paragraphs from a bounded sample of the crawl are placed, as article text or boilerplate, in random layouts that follow
common web conventions, so the ground-truth main text of each generated page is known.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from html import escape, unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from riskloom.llm.html_extraction import sample_by_hash
from riskloom.runtime import create_local_dataframe

SYNTHETIC_PAGES = 600
SOURCE_PAGES = 300
PARAGRAPHS_PER_SOURCE_PAGE = 20

# Commonly used HTML tags and class names for each part of a page.
PAGE_PARTS = {
    "article": (
        "article article main",
        "post entry story article content main-content blog-post hentry page-content",
    ),
    "body": (
        "section",
        "entry-content article-body post-content story-body text prose body-copy articleBody",
    ),
    "title": ("header hgroup", "entry-header post-title headline article-header title"),
    "wrapper": (
        "main main section form",
        "wrapper container page layout row site col main content has-sidebar inner",
    ),
    "header": (
        "header",
        "header site-header masthead topbar top banner branding head logo",
    ),
    "menu": (
        "nav nav menu",
        "nav navbar menu main-menu navigation breadcrumb crumbs pagination pager tabs links toc",
    ),
    "footer": (
        "footer",
        "footer site-footer foot bottom copyright legal colophon contentinfo credits imprint",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail related recommended popular trending more teaser bio about",
    ),
    "notice": (
        "dialog aside",
        "cookie cookie-banner consent notice alert gdpr popup modal overlay disclaimer paywall",
    ),
    "advert": (
        "aside",
        "ad ad ads advert ad-slot adsbygoogle sponsor sponsored promo banner adbox partner offer",
    ),
    "tools": (
        "footer nav",
        "share social sharing tags meta byline toolbar actions print follow",
    ),
    "form": (
        "form",
        "newsletter subscribe signup search login form contact respond cta",
    ),
    "comments": (
        "",
        "comments comments comment-list discussion replies responses disqus_thread feedback reactions",
    ),
    "comment": (
        "article li",
        "comment comment-body reply response user-comment message review",
    ),
}

# Probabilities that a site marks up its parts with semantic tags and with class or id names. Some sites use neither.
STYLES = [(1, 0), (1, 0), (0.9, 0.9), (0.5, 1), (0, 1), (0, 1), (0, 0), (0, 0)]

BLOCK_KINDS = ["text"] * 14 + [
    "short",
    "h2",
    "h3",
    "ul",
    "ol",
    "quote",
    "pre",
    "table",
    "figure",
    "sources",
]

# Commonly used class names for inline text elements and for inline adverts.
INLINE_TEXT = "highlight term note external link mention citation emphasis math keyword dropcap title".split()
INLINE_ADVERTS = "ad ads advert adsbygoogle sponsor sponsored promo inline-ad".split()


class PageGenerator:
    """Generates one random page and records its article lines as the label."""

    def __init__(self, seed: int, paragraphs: Sequence[str]):
        self.random = random.Random(seed)
        self.paragraphs = paragraphs
        self.lines = []
        self.semantic, self.named = self.random.choice(STYLES)
        self.marked = bool(self.semantic or self.named)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def prose(self, max_words: int | None = None) -> str:
        words = self.random.choice(self.paragraphs).split()
        return " ".join(
            words[: self.random.randint(max(1, max_words // 4), max_words)]
            if max_words
            else words
        )

    def box(self, part: str, inner: str) -> str:
        tags, names = (choices.split() for choices in PAGE_PARTS[part])
        needs_name = part in ("advert", "notice") and self.chance(0.8)
        tag = (
            self.random.choice(tags)
            if tags and self.chance(self.semantic) and not needs_name
            else "div"
        )
        if (
            self.chance(self.named)
            or tag == "div"
            and self.semantic
            and part != "wrapper"
        ):
            tag = "section" if tag == "div" and self.chance(0.15) else tag
            return f'<{tag} {self.random.choice(["class", "id"])}="{self.random.choice(names)}">{inner}</{tag}>'
        return f"<{tag}>{inner}</{tag}>"

    def filler(self, max_words: int | None, tags: str = "p p div span") -> str:
        tag = self.random.choice(tags.split())
        text = escape(self.prose(max_words))
        return f"<{tag}>{self.inline(INLINE_TEXT, text) if self.chance(0.08) else text}</{tag}>"

    def inline(self, class_names: Sequence[str], inner: str) -> str:
        tag = self.random.choice(["span", "span", "ins", "em", 'a href="/x"'])
        return f'<{tag} class="{self.random.choice(class_names)}">{inner}</{tag.split()[0]}>'

    def inline_advert(self, probability: float) -> str:
        return (
            self.inline(INLINE_ADVERTS, escape(self.prose(8)))
            if self.chance(probability * self.marked)
            else ""
        )

    def links(self, max_words: int = 2) -> str:
        links = [
            f'<a href="/x">{escape(self.prose(max_words))}</a>'
            for _ in range(self.random.randint(1, 5))
        ]
        return (
            " | ".join(links)
            if self.chance(0.35)
            else f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        )

    def boilerplate(self, part: str) -> str:
        heading = self.filler(4, "h2 h3 h4") * self.chance(0.6)
        if part in ("menu", "tools"):
            inner = (
                self.links() if part == "menu" or self.chance(0.7) else self.filler(8)
            )
        elif part == "header":
            inner = self.filler(3, "h1 div span") + self.filler(15) * self.chance(0.5)
            inner += self.boilerplate("menu") * self.chance(0.6)
        elif part == "sidebar":
            inner = heading + self.random.choice(
                [self.links(8), self.filler(None), self.filler(40) + self.links(8)]
            )
        elif part == "form":
            inner = heading + self.filler(self.random.choice([25, None]), "p label")
            inner += "<input name=q><button>Go</button>"
            inner = f"<form>{inner}</form>" if self.chance(0.6) else inner
        elif part == "comments":
            count = self.random.choice([1, 2, 3, 8])
            posts = [
                self.filler(self.random.choice([30, None]), "p") for _ in range(count)
            ]
            if not self.marked or self.chance(0.8):
                posts = [
                    self.box("comment", self.filler(3, "b span div h4") + post)
                    for post in posts
                ]
            inner = heading + "".join(posts)
        else:
            inner = self.filler(
                self.random.choice([20, 50, None])
            ) + self.links() * self.chance(0.3)
        return self.box(part, inner)

    def some(self, probability: float, *parts: str) -> str:
        return "".join(
            self.boilerplate(part) for part in parts if self.chance(probability)
        )

    def line(self, tag: str, max_words: int | None = None) -> str:
        self.lines.append(self.prose(max_words))
        words = escape(self.lines[-1]).split()
        if len(words) > 5 and self.chance(0.25):
            words[1:3] = ['<a href="/x">' + " ".join(words[1:3]) + "</a>"]
        if self.chance(0.15):
            word_slice = self.random.choice([slice(None), slice(1), slice(3, 5)])
            words[word_slice] = [self.inline(INLINE_TEXT, " ".join(words[word_slice]))]
        words.insert(self.random.randint(0, len(words)), self.inline_advert(0.04))
        return (
            f"<{tag}>{' '.join(words)}</{tag}>" if tag else " ".join(words) + "<br><br>"
        )

    def sources(self, paragraph_tag: str) -> str:
        """Generate a list of links between two paragraphs, labelled as article text."""
        intro = self.line(paragraph_tag)
        tag = self.random.choice(["ul", "ul", "ol"])
        titles = [self.prose(8) for _ in range(self.random.randint(1, 5))]
        self.lines += titles
        items = "".join(
            f'<li><a href="/x">{escape(title)}</a></li>' for title in titles
        )
        return f"{intro}<{tag}>{items}</{tag}>{self.line(paragraph_tag)}"

    def passage(self, n_blocks: int) -> str:
        html = ""
        paragraph_tag = self.random.choice(["p"] * 9 + ["div", ""])
        for _ in range(n_blocks):
            kind = self.random.choice(BLOCK_KINDS)
            if kind in ("ul", "ol"):
                html += (
                    f"<{kind}>{''.join(self.line('li', 14) for _ in range(3))}</{kind}>"
                )
            elif kind == "table":
                rows = "".join(
                    f"<tr>{self.line(cell, 3)}{self.line(cell, 6)}</tr>"
                    for cell in ("th", "td")
                )
                html += self.random.choice(
                    ["<table>{}</table>", "<table><tbody>{}</tbody></table>"]
                ).format(rows)
            elif kind == "quote":
                html += (
                    f"<blockquote>{self.line('p')}</blockquote>"
                    if self.chance(0.5)
                    else self.line("blockquote")
                )
            elif kind == "figure":
                html += f"<figure><img src=x>{self.line('figcaption', 12)}</figure>"
            elif kind == "sources":
                html += self.sources(paragraph_tag)
            elif kind in ("text", "short"):
                html += self.line(paragraph_tag, 4 if kind == "short" else None)
            else:
                html += self.line(kind, 8)
            html += self.some(
                0.025 * self.marked, "advert", "advert", "sidebar", "form", "notice"
            )
            html += self.inline_advert(0.04 * bool(paragraph_tag))
        return html

    def article(self, bare: float = 0.08) -> str:
        title = (
            self.line(self.random.choice(["h1"] * 6 + ["h2"]), 14)
            if self.chance(0.85)
            else ""
        )
        title = self.box("title", title) if title and self.chance(0.2) else title
        sizes = self.random.choice(
            [[1], [1], [2], [3], [5], [8], [20], [2, 3], [4, 1, 3]]
        )
        should_wrap = len(sizes) > 1 or self.chance(0.3)
        body = "".join(
            self.box("body", self.passage(size)) if should_wrap else self.passage(size)
            for size in sizes
        )
        inner = (
            title
            + body
            + self.some(0.15 * self.marked, "tools", "form", "comments", "footer")
        )
        return inner if self.chance(bare) else self.box("article", inner)

    def column(self) -> str:
        density = self.random.choice([0.1, 0.4, 0.7])
        content = (self.article() if self.chance(0.97) else "") + self.some(
            density, "comments"
        )
        content = self.box("wrapper", content) if self.chance(0.3) else content
        content = (
            self.some(0.3, "advert")
            + self.some(density / 3, "sidebar")
            + content
            + self.some(density, "sidebar")
        )
        content = self.box("wrapper", content) if self.chance(0.3) else content
        body = (
            self.some(density / 2, "notice")
            + self.some(0.6, "header", "menu")
            + content
        )
        body += (
            self.some(density / 2, "form", "advert")
            + self.some(0.8, "footer")
            + self.some(density / 3, "notice")
        )
        return self.box("wrapper", body) if self.chance(0.15) else body

    def grid(self) -> str:
        top, bottom = (f"<tr><td>{self.filler(12)}</td></tr>" for _ in range(2))
        menu = f"<td>{self.links()}</td>"
        return f"<table>{top * self.chance(0.5)}<tr>{menu}<td>{self.article(bare=0.8)}</td></tr>{bottom}</table>"

    def page(self) -> tuple[str, str]:
        """Generate a page and return ``(html, main_text)``."""
        if self.chance(0.04):
            html = (
                self.line("span")
                if self.chance(0.3)
                else self.passage(self.random.randint(1, 3))
            )
            return self.random.choice(["{}", "<html><body>{}</body></html>"]).format(
                html
            ), "\n".join(self.lines)
        body = self.grid() if self.chance(0.05) else self.column()
        title = (
            self.lines[0] + self.random.choice(["", " | Site"])
            if self.lines and self.chance(0.7)
            else "Site"
        )
        return (
            f"<html><head><title>{escape(title)}</title></head><body>{body}</body></html>",
            "\n".join(self.lines),
        )


def generate_labelled_pages(
    pages: DataFrame, n_pages: int = SYNTHETIC_PAGES, base_seed: int = 0
) -> DataFrame:
    """Generate ``n_pages`` synthetic ``(html, main_text)`` rows using paragraphs sampled from ``pages``."""
    matches = regexp_extract_all(
        coalesce("html", lit("")), lit(r"<p(?:\s[^>]*)?>([^<]{1,3000})</p>")
    )
    sample = sample_by_hash(pages.select("html"), SOURCE_PAGES).select(
        F.slice(matches, 1, PARAGRAPHS_PER_SOURCE_PAGE)
    )
    paragraphs = {
        unescape(text).strip() for (texts,) in sample.collect() for text in texts
    }
    placeholders = {"Words made up for training. " * length for length in range(1, 30)}
    paragraphs = sorted((paragraphs | placeholders) - {""})
    rows = [PageGenerator(base_seed + i, paragraphs).page() for i in range(n_pages)]
    return create_local_dataframe(
        pages.sparkSession, rows, "html string, main_text string"
    )

"""Training data for the block labeller, generated without manual annotation.

Pages with article markup provide weak labels. They are not diverse enough to train on alone, so prose from the sample
is also rendered into synthetic layouts with known labels: with semantic tags, with descriptive class names, and with
neither.
"""

import html
import math
from collections.abc import Callable, Sequence
from random import Random

import numpy as np

from roadpulse.llm.html_blocks import Block, extract_leaf_blocks

# Maps each page part to its semantic tag and commonly used CSS class names.
PARTS = {
    "article": (
        "article",
        "article post entry story content main-content post-body entry-content article-text text",
    ),
    "frame": (
        "main",
        "page wrapper container layout row column inner site main primary grid",
    ),
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu breadcrumb breadcrumbs crumbs pagination pager links",
    ),
    "header": ("header", "header site-header masthead topbar top-bar head brand logo"),
    "footer": (
        "footer",
        "footer site-footer foot bottom copyright legal colophon contentinfo",
    ),
    "sidebar": ("aside", "sidebar side aside widget rail secondary complementary"),
    "related": (
        "aside",
        "related related-posts more-stories popular recommended trending teasers",
    ),
    "share": ("div", "share social social-share sharing tags toolbar"),
    "notice": (
        "div",
        "notice cookie cookies cookie-banner consent gdpr alert popup modal dialog paywall hidden",
    ),
    "advert": (
        "div",
        "ad ads advert advertisement ad-slot banner promo sponsor sponsored",
    ),
    "form": ("form", "newsletter subscribe signup search login contact-form"),
    "comments": (
        "section",
        "comments comment-list discussion responses replies thread reviews feedback",
    ),
    "comment": (
        "article",
        "comment reply comment-body comment-content comment-text response review",
    ),
}
# Typical boilerplate phrases for those parts.
PHRASES = {
    "link": (
        "Home",
        "News",
        "About us",
        "Contact",
        "Log in",
        "Privacy policy",
        "Next",
        "Read more",
        "Share",
        "Reply",
    ),
    "heading": (
        "Related articles",
        "Most read",
        "Categories",
        "You may also like",
        "Comments",
        "Leave a reply",
    ),
    "footer": (
        "© 2020 Example. All rights reserved.",
        "Copyright 2019 · Terms of use · Privacy",
    ),
    "notice": (
        "We use cookies to improve your experience. By using this site you accept our cookie policy.",
    ),
    "advert": (
        "Advertisement",
        "Sponsored",
        "Buy now and save 20% on your first order!",
    ),
    "form": (
        "Subscribe to our newsletter",
        "Search",
        "Your email address",
        "Accept",
        "Send",
    ),
    "comment": ("wrote:", "says:", "2 days ago", "on 3 March 2021"),
}

_BOILERPLATE_LABELS = frozenset(
    ["nav", "header", "footer", "aside", "form", "button"]
    + [
        f".{name}"
        for part, (_, names) in PARTS.items()
        if part not in ("article", "frame")
        for name in names.split()
    ]
)
_PARAGRAPH_STYLES = (
    "{}<br><br>",
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "<div><div><p>{}</p></div></div>",
)
# Non-paragraph article content, as (wrapper template, entry template, max entries, max words per text).
_DETAIL_TEMPLATES = (
    *[("{}", f"<{tag}>{{}}</{tag}>", 1, 10) for tag in ("h2", "h2", "h3")],
    *[("{}", f"<{tag}>{{}}</{tag}>", 1, 60) for tag in ("pre", "blockquote")],
    *[(f"<{tag}>{{}}</{tag}>", "<li>{}</li>", 6, 30) for tag in ("ul", "ul", "ol")],
    ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, 60),
    ("<figure>{}</figure>", "<figcaption>{}</figcaption>", 1, 20),
    ("<dl>{}</dl>", "<dt>{}</dt><dd>{}</dd>", 2, 20),
    ("<table>{}</table>", "<tr><td>{}</td><td>{}</td></tr>", 3, 6),
    ("<table><tbody>{}</tbody></table>", "<tr><th>{}</th><td>{}</td></tr>", 3, 6),
)
# Private-use character that marks article text in a synthetic page. It is stripped after parsing.
_MARKER = "\ue000"


def infer_labels_from_markup(blocks: Sequence[Block]) -> np.ndarray:
    """Label blocks 1 for ``article`` content, 0 for boilerplate, and NaN where the markup is inconclusive.

    All labels are NaN unless a single article contains most of the page's non-link text.
    """
    labels = np.full(len(blocks), np.nan)
    for i, block in enumerate(blocks):
        element, parent, _ = block.elements
        if element.path & _BOILERPLATE_LABELS or "article" not in element.path:
            labels[i] = np.nan if element.tag == "h1" else 0
        elif (
            parent.tag == "article"
            and len(element.labels) == 1
            and element.tag != "div"
            and block.link_share < 0.5
        ):
            labels[i] = 1
    non_link_chars = np.array(
        [len(block.text) * (1 - block.link_share) for block in blocks]
    )
    articles = {
        block.elements[1].number for block, label in zip(blocks, labels) if label == 1
    }
    return (
        labels
        if len(articles) == 1
        and 2 * non_link_chars[labels == 1].sum() > non_link_chars.sum()
        else labels * np.nan
    )


class PageComposer:
    """Generates synthetic pages by placing excerpts of ``prose`` in random layouts.

    Boilerplate is filled with the same prose, which forces the model to learn from page structure.
    """

    def __init__(self, prose: Sequence[str], seed: int):
        stock_phrases = [phrase for phrases in PHRASES.values() for phrase in phrases]
        self._words = " ".join([*prose, *stock_phrases]).replace(_MARKER, "").split()
        self._random = Random(seed)
        self._tag_chance = self._name_chance = self._cell_chance = 0.0

    def page(self) -> tuple[list[Block], np.ndarray]:
        """Generate a random page and return its blocks and their labels."""
        self._tag_chance, self._name_chance = (
            self._random.choice([0.0, 0.0, 0.6, 1.0, 1.0]) for _ in range(2)
        )
        self._cell_chance = 0.8 * self._happens(0.1)
        after = self._some(
            0.3, self._share, self._related, self._advert, self._form
        ) + self._some(0.5, self._comments)
        main_column = (
            self._some(0.2, self._menu, self._advert)
            + self._some(0.95, self._article)
            + after
        )
        middle = (
            self._some(0.25, self._sidebar)
            + self._framed(main_column)
            + self._some(0.4, self._sidebar)
        )
        top = (
            self._some(0.25, self._notice)
            + self._some(0.6, self._header, self._menu)
            + self._some(0.2, self._advert)
        )
        body = (
            top
            + self._framed(middle)
            + self._some(0.8, self._footer)
            + self._some(0.2, self._notice)
        )
        if self._happens(0.07):
            body = self._random.choice(
                [self._article(), self._article_content(), self._paragraphs("<p>{}", 1)]
            )
        wrapper_tag = (
            "table" if self._cell_chance else "form" if self._happens(0.03) else "span"
        )
        blocks = extract_leaf_blocks(
            f"<body><{wrapper_tag}>{self._framed(body)}</{wrapper_tag}></body>"
        )
        labels = np.array([_MARKER in block.text for block in blocks], float)
        return [
            block._replace(text=block.text.replace(_MARKER, "")) for block in blocks
        ], labels

    def _article(self) -> str:
        return self._part(
            "article",
            self._article_content(),
            "main" if self._happens(0.2 * self._tag_chance) else None,
        )

    def _article_content(self) -> str:
        title = f"<{(tag := self._random.choice(['h1'] * 5 + ['h2']))}>{self._prose(2, 14, _MARKER)}</{tag}>"
        title = (
            f"<header>{title}</header>"
            if self._happens(0.2 * self._tag_chance)
            else title * self._happens(0.85)
        )
        style = (
            self._random.choice(_PARAGRAPH_STYLES)
            if self._happens(0.35)
            else "<p>{}</p>"
        )
        wrapper = (
            self._random.choice(["<section>{}</section>", "<div>{}</div>"])
            if self._happens(0.2)
            else "{}"
        )
        sections = [wrapper.format(self._paragraphs(style, self._count(1, 12)))]
        for _ in range(self._count(1, 6) - 1):
            widgets = self._some(
                0.12,
                self._advert,
                self._advert,
                self._related,
                self._form,
                self._share,
                self._notice,
            )
            section = self._some(0.8, self._article_detail) + self._paragraphs(
                style, self._count(1, 5) - 1
            )
            sections.append(widgets + wrapper.format(section))
        body = (
            self._part("article", "".join(sections), "div")
            if self._happens(0.3)
            else "".join(sections)
        )
        footer = self._some(
            0.1, self._share, self._related, self._comments, self._footer
        )
        return title + self._some(0.1, self._share) + body + footer

    def _paragraphs(self, style: str, n_paragraphs: int) -> str:
        paragraphs = []
        for _ in range(n_paragraphs):
            text = (
                self._prose(1, 15, _MARKER)
                if self._happens(0.25)
                else self._prose(15, 200, _MARKER)
            )
            for _ in range(self._count(1, 4) * self._happens(0.2)):
                text += f' <a href="/">{self._prose(1, 6)}</a> {self._prose(2, 20)}'
            paragraphs.append(style.format(text))
        return "".join(paragraphs)

    def _article_detail(self) -> str:
        wrapper, entry, max_entries, max_words = self._random.choice(_DETAIL_TEMPLATES)
        n_entries = self._random.randint(1, max_entries)
        texts = [
            self._prose(1, max_words, _MARKER)
            for _ in range(n_entries * entry.count("{}"))
        ]
        return wrapper.format((entry * n_entries).format(*texts))

    def _menu(self) -> str:
        return self._part("menu", self._links(3))

    def _header(self) -> str:
        title = self._random.choice(
            ['<h1><a href="/">{}</a></h1>', "<div>{}</div>", '<a href="/">{}</a>']
        )
        tagline = f"<p>{self._prose(3, 14)}</p>" * self._happens(0.4)
        return self._part(
            "header",
            title.format(self._prose(1, 3))
            + tagline
            + self._some(0.3, self._menu, self._form),
        )

    def _footer(self) -> str:
        lines = "".join(self._line("footer", 40) for _ in range(self._count(1, 2)))
        return self._part("footer", self._some(0.4, lambda: self._links(3)) + lines)

    def _sidebar(self) -> str:
        paragraphs = [f"<p>{self._prose(12, 90)}</p>" for _ in range(self._count(1, 3))]
        about = self._some(0.6, self._heading) + "".join(paragraphs)
        widgets = self._some(
            0.4, lambda: about, self._advert, self._form, self._related
        )
        return self._part(
            "sidebar",
            widgets
            + self._some(0.5, self._heading)
            + self._some(0.6, lambda: self._links(8)),
        )

    def _related(self) -> str:
        teasers = [
            f'<div><a href="/">{self._prose(3, 10)}</a><p>{self._prose(8, 40)}</p></div>'
            for _ in range(3)
        ]
        content = "".join(teasers) if self._happens(0.4) else self._links(12)
        return self._part("related", self._some(0.7, self._heading) + content)

    def _share(self) -> str:
        return self._part("share", self._links(2))

    def _notice(self) -> str:
        button = self._random.choice(["", "<button>{}</button>", '<a href="/">{}</a>'])
        return self._part(
            "notice", self._line("notice", 60) + button.format(self._phrase("form", 2))
        )

    def _advert(self) -> str:
        text = self._line("advert", 40)
        return self._part(
            "advert", f'<a href="/">{text}</a>' if self._happens(0.4) else text
        )

    def _form(self) -> str:
        fields = (
            f"{self._line('form', 25)}<input><button>{self._phrase('form', 2)}</button>"
        )
        return self._part("form", self._some(0.3, self._heading) + fields, "form")

    def _comments(self) -> str:
        byline = self._random.choice(
            ["<div>{}</div>", "<b>{}</b> ", '<a href="/">{}</a> ', "<h4>{}</h4>", ""]
        )
        reply_link = f'<a href="/">{self._phrase("link", 1)}</a>' * self._happens(0.4)
        template = self._part(
            "comment",
            byline + self._random.choice(["<p>{}</p>", "<p>{}</p>", "{}"]) + reply_link,
        )
        n_comments = self._count(1, 7)
        entries = "".join(
            template.format(self._phrase("comment", 4), self._prose(4, 90))
            for _ in range(n_comments)
        )
        return self._part(
            "comments",
            self._some(0.7, self._heading) + entries + self._some(0.3, self._form),
        )

    def _heading(self) -> str:
        tag = self._random.choice(["h2", "h3", "h3", "h4", "div"])
        return f"<{tag}>{self._phrase('heading', 4)}</{tag}>"

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._phrase("link", max_words)}</a>'
            for _ in range(self._count(2, 8))
        ]
        if self._happens(0.6):
            return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self._random.choice([" ", " | ", " &gt; "]).join(links)

    def _framed(self, content: str) -> str:
        if self._happens(0.05 * self._name_chance):
            return f'<div class="content-sidebar-wrap">{content}</div>'
        return self._part("frame", content) if self._happens(0.5) else content

    def _part(self, part: str, content: str, tag: str | None = None) -> str:
        semantic_tag, class_names = PARTS[part]
        if tag is None and self._happens(self._cell_chance):
            return f"<tr><td>{f'<table>{content}</table>' if '</td></tr>' in content else content}</td></tr>"
        tag = tag or (semantic_tag if self._happens(self._tag_chance) else "div")
        if not self._happens(self._name_chance):
            class_names = PARTS["frame"][1] if self._happens(0.15) else "x"
        return f'<{tag} class="{self._random.choice(class_names.split())}">{content}</{tag}>'

    def _line(self, part: str, max_words: int) -> str:
        text = self._phrase(part, max_words, least_words=4)
        return f"<p>{text}</p>" if self._happens(0.5) else text

    def _phrase(self, part: str, max_words: int, least_words: int = 1) -> str:
        return (
            self._random.choice(PHRASES[part])
            if self._happens(0.3)
            else self._prose(least_words, max_words)
        )

    def _prose(self, least_words: int, max_words: int, marker: str = "") -> str:
        n_words = self._count(least_words, max_words)
        start = self._random.randrange(len(self._words))
        text = " ".join(
            [self._words[i % len(self._words)] for i in range(start, start + n_words)]
        )
        return (
            marker
            + html.escape(text)
            + "." * self._happens(0.8 if max_words > 14 else 0.2)
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            build()
            for build in self._random.sample(builders, len(builders))
            if self._happens(probability)
        )

    def _count(self, low: int, high: int) -> int:
        return int(
            math.exp(self._random.uniform(math.log(low), math.log(high + 1))) + 1e-9
        )

    def _happens(self, probability: float) -> bool:
        return self._random.random() < probability

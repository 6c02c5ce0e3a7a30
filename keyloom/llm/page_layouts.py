"""Synthetic training pages for the default extractor: random filler text in combinations of common page layouts.

Crawled pages have no main-text annotations. These pages have ground truth by construction, and cover semantic markup,
``div`` elements with class names, and markup with neither.
"""

from __future__ import annotations

import random
import string

# Maps each page section to its semantic HTML tag, if any, and its common CSS class names.
PAGE_SECTIONS = {
    "article": (
        "article",
        ["post", "entry-content", "article-body", "story", "content", "main-content"],
    ),
    "main": ("main", ["main", "content", "site-content", "container"]),
    "menu": (
        "nav",
        ["nav", "main-menu", "navbar", "breadcrumbs", "pagination", "site-navigation"],
    ),
    "header": ("header", ["header", "site-header", "masthead", "topbar", "banner"]),
    "footer": (
        "footer",
        ["footer", "site-footer", "copyright", "legal", "entry-footer"],
    ),
    "sidebar": (
        "aside",
        ["sidebar", "widget", "related-posts", "side-content", "share", "popular"],
    ),
    "advert": (
        "",
        [
            "ad",
            "ads",
            "advertisement",
            "sponsored-content",
            "promo",
            "ad-banner",
            "banner",
        ],
    ),
    "notice": (
        "",
        ["cookie-banner", "consent", "notice", "newsletter", "modal", "alert"],
    ),
    "comments": (
        "",
        ["comments", "comment-list", "responses", "discussion", "post-comments"],
    ),
}
WRAPPER_CLASSES = [
    "page",
    "wrapper",
    "container",
    "row",
    "has-sidebar",
    "layout with-nav",
    "site",
]


def generate_annotated_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` (HTML, main text) pairs. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    pages = (_PageGenerator(rng) for _ in range(count))
    return [(page.html(), "\n".join(page.main_blocks)) for page in pages]


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self.main_blocks: list[str] = []
        self._chance = rng
        self._style = rng.choice(
            ["semantic", "semantic", "named", "named", "mixed", "nameless", "nameless"]
        )

    def html(self) -> str:
        top = self._some(
            self._notice, self._header, self._header, self._menu, self._advert
        )
        main_column = self._some(self._menu, self._advert, share=0.15) + self._article()
        main_column += self._some(
            self._sidebar, self._advert, self._comments, self._form, share=0.3
        )
        main_column = (
            self._part("main", main_column) if self._maybe(0.5) else main_column
        )
        columns = [
            self._some(self._sidebar, share=0.2),
            main_column,
            self._some(self._sidebar),
        ]
        middle = (
            f"<table><tr><td>{'<td>'.join(columns)}</table>"
            if self._maybe(0.1)
            else "".join(columns)
        )
        bottom = self._some(self._advert, self._footer, self._notice, share=0.5)
        body = self._wrapped(top + self._wrapped(middle) + bottom)
        body = f"<form>{body}</form>" if self._maybe(0.04) else body
        return f"<html><body{self._named(WRAPPER_CLASSES) if self._maybe(0.3) else ''}>{body}</body></html>"

    def _article(self) -> str:
        headline = self._main("h1", self._words(1, 12)) if self._maybe(0.85) else ""
        if headline and self._maybe(0.2):
            template = self._chance.choice(
                ["<header>{}</header>", '<div class="entry-header">{}</div>']
            )
            headline = template.format(headline)
        make_block = self._bare_line if self._maybe(0.1) else self._block
        blocks = [
            make_block() for _ in range(self._chance.choice([1, 2, 3, 5, 8, 12, 20]))
        ]
        if self._style != "nameless":
            boilerplate = self._some(
                self._advert,
                self._sidebar,
                self._notice,
                self._form,
                self._hidden,
                share=0.15,
            )
            blocks.insert(self._chance.randint(0, len(blocks)), boilerplate)
        body = "".join(blocks)
        body = self._chance.choice(
            ["{}", "{}", "{}", "<section>{}</section>", "<div>{}</div>"]
        ).format(body)
        trailer = (
            self._some(self._menu, self._footer, self._comments, share=0.15)
            if self._style != "nameless"
            else ""
        )
        return self._part("article", headline + body + trailer)

    def _block(self) -> str:
        def make_elements(tag: str, max_words: int) -> str:
            return "".join(
                self._main(tag, self._words(1, max_words))
                for _ in range(self._chance.randint(2, 4))
            )

        block_factories = [
            lambda: self._main("p", self._prose(self._chance.choice([3, 20, 60, 150]))),
            lambda: self._main(self._chance.choice(["h2", "h3"]), self._words(1, 8)),
            lambda: self._main(
                self._chance.choice(["div", "pre", "blockquote"]), self._prose(60)
            ),
            lambda: f"<ul>{make_elements('li', self._chance.choice([2, 15]))}</ul>",
            lambda: f"<table><tr>{make_elements('th', 2)}</tr><tr>{make_elements('td', 5)}</tr></table>",
            lambda: f"<blockquote>{self._main('p', self._prose(40))}</blockquote>",
            lambda: f"<figure><img src=x>{self._main('figcaption', self._prose(12))}</figure>",
        ]
        return self._chance.choices(block_factories, [24, 3, 2, 2, 1, 1, 1])[0]()

    def _bare_line(self) -> str:
        self.main_blocks.append(self._prose(self._chance.choice([3, 20, 60, 150])))
        return f"{self.main_blocks[-1]}<br>"

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        if self._maybe(0.2):
            words = text.split(" ")
            text = " ".join([f"<a href=x>{' '.join(words[:3])}</a>", *words[3:]])
        return f"<{tag}>{text}</{tag}>"

    def _header(self) -> str:
        tag = self._chance.choice(["h1", "div", "p"])
        site_name = self._link(3) if self._maybe(0.6) else self._words(1, 3)
        return self._part(
            "header",
            f"<{tag}>{site_name}</{tag}>"
            + self._some(lambda: self._line(10), self._menu),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._some(lambda: self._links(3))
            + self._line(self._chance.choice([8, 25, 60])),
        )

    def _sidebar(self) -> str:
        widgets = self._some(
            lambda: self._line(60), lambda: self._links(9), share=0.6
        ) or self._links(9)
        return self._part("sidebar", self._some(self._heading) + widgets)

    def _advert(self) -> str:
        is_link = self._style == "nameless" or self._maybe(0.3)
        return self._part(
            "advert",
            self._link(12) if is_link else self._line(self._chance.choice([8, 25, 60])),
        )

    def _notice(self) -> str:
        return self._part("notice", self._line(40) + self._some(lambda: self._link(2)))

    def _comments(self) -> str:
        tag = self._chance.choice(
            ["div", "li", "div" if self._style == "nameless" else "article"]
        )
        class_attr = (
            self._named(["comment", "comment-content", "reply"])
            if self._maybe(0.7)
            else ""
        )
        has_author = self._style == "nameless" or self._maybe(0.6)
        comments = (
            f"<{tag}{class_attr}>{f'<div>{self._link(2)}</div>' * has_author}{self._line(90)}</{tag}>"
            for _ in range(self._chance.randint(1, 7))
        )
        return self._part(
            "comments", self._some(self._heading, share=0.6) + "".join(comments)
        )

    def _form(self) -> str:
        label = f"<label>{self._words(1, 4)}</label>"
        return f"<form>{self._some(self._heading, lambda: self._line(30), lambda: label, share=0.6)}<input></form>"

    def _hidden(self) -> str:
        return f"<div hidden>{self._line(50)}</div>"

    def _part(self, section: str, inner_html: str) -> str:
        tag, class_names = PAGE_SECTIONS[section]
        if tag and (
            self._style == "semantic" or self._style == "mixed" and self._maybe(0.5)
        ):
            return f"<{tag}{self._named(class_names) if self._maybe(0.25) else ''}>{inner_html}</{tag}>"
        omit_class = (
            self._style == "mixed"
            and section in ("article", "main")
            and self._maybe(0.5)
        )
        return (
            f"<div{'' if omit_class else self._named(class_names)}>{inner_html}</div>"
        )

    def _wrapped(self, inner_html: str) -> str:
        return (
            self._wrapped(f"<div{self._named(WRAPPER_CLASSES)}>{inner_html}</div>")
            if self._maybe(0.35)
            else inner_html
        )

    def _named(self, class_names: list[str]) -> str:
        return (
            ""
            if self._style == "nameless"
            else f' class="{self._chance.choice(class_names)}"'
        )

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._chance.randint(1, 6))]
        return (
            " | ".join(links)
            if self._maybe(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _link(self, max_words: int) -> str:
        return f"<a href=x>{self._words(1, max_words)}</a>"

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>"

    def _line(self, max_words: int) -> str:
        return self._chance.choice(["{} ", "<p>{}</p>"]).format(self._prose(max_words))

    def _prose(self, max_words: int) -> str:
        suffixes = self._chance.choice(
            [[""], [""] * 8 + [",", "."], [""] * 20 + [",", "."]]
        )
        return (
            " ".join(
                word + self._chance.choice(suffixes)
                for word in self._words(1, max_words).split()
            )
            + suffixes[-1]
        )

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._chance.choices(
            range(2, 10), k=self._chance.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._chance.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )

    def _some(self, *factories, share: float = 0.4) -> str:
        return "".join(factory() for factory in factories if self._maybe(share))

    def _maybe(self, share: float) -> bool:
        return self._chance.random() < share

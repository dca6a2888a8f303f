"""Synthetic training pages for the extractor, with varied layouts and known main text.

Crawled pages are unlabelled, and only the cleanest ones can be labelled from their markup. These
pages cover the harder cases: sections identified only by class names or not at all, adverts and
comments inside the article, wrappers with misleading class names, article-only pages and pages
with no article. Words are random strings of letters.
"""

import random
import string

# Boilerplate sections around an article, each with its semantic HTML tag and common class names.
_PAGE_PARTS = {
    "menu": ("nav", "menu navbar breadcrumbs pagination"),
    "masthead": ("header", "site-header masthead topbar"),
    "sidebar": ("aside", "sidebar widget related-posts"),
    "notice": ("dialog", "cookie-notice consent alert"),
    "advert": ("aside", "ad advert sponsored-content promo"),
    "comments": ("section", "comments discussion post-replies"),
    "footer": ("footer", "site-footer copyright legal"),
}


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and main text. Deterministic for a given seed."""
    return _PageGenerator(seed).build()


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._markup = self._random.choice(["tags", "tags", "names", "names", "none"])
        self._main_text: list[str] = []

    def build(self) -> tuple[str, str]:
        if self._markup != "none" and self._chance(0.1):
            return self._document(self._some(*_PAGE_PARTS, chance=0.25)), ""
        if self._chance(0.15):
            body = self._article() if self._chance(0.5) else self._block("p", 5)
            return self._document(body), "\n".join(self._main_text)
        content = (
            self._some("menu", "advert")
            + self._article()
            + self._some("comments", "form")
        )
        if self._chance(0.5):
            content = self._marked("main", "main main-content page", content)
        content = (
            self._some("sidebar")
            + content
            + self._some("sidebar", "advert", "comments")
        )
        wrappers = [
            "div",
            "div",
            'div class="layout has-sidebar"',
            'form id="page"',
            "section",
        ]
        for start_tag in self._random.sample(
            wrappers, self._random.choice([0, 0, 1, 2])
        ):
            content = _render_element(start_tag, content)
        header = self._some("notice", "masthead", "menu", "advert", chance=0.6)
        footer = self._some("footer", chance=0.8) + self._some("notice")
        return self._document(header + content + footer), "\n".join(self._main_text)

    def _document(self, body: str) -> str:
        return (
            _render_element("html", _render_element("body", body))
            if self._chance(0.7)
            else body
        )

    def _article(self) -> str:
        title = ""
        if self._chance(0.9):
            title = _render_element("h1" if self._chance(0.9) else "h2", self._main(7))
        if self._markup != "none" and self._chance(0.25):
            title = self._marked("header", "entry-header", title + self._byline())
        paragraph_tag = "p" if self._chance(0.85) else "div"
        median_words = self._random.choice([8, 30, 60, 150])
        body = "".join(
            self._block(paragraph_tag, median_words) + self._insert()
            for _ in range(self._random.choice([1, 1, 2, 3, 5, 8, 20]))
        )
        if self._chance(0.3):
            body = self._marked("section", "entry-content article-body text", body)
        footer = (
            self._some("footer", "comments", chance=0.2)
            if self._markup != "none"
            else ""
        )
        return self._marked(
            "article", "article post story content", title + body + footer
        )

    def _block(self, paragraph_tag: str, median_words: int) -> str:
        tag = self._random.choice(
            ["h2", "blockquote", "pre", "ul", "table", "br", *["p"] * 14]
        )
        if tag == "ul":
            return _render_element(
                tag, "".join(_render_element("li", self._main(8)) for _ in self._few())
            )
        if tag == "table":
            cells = "".join(_render_element("td", self._main(3)) for _ in self._few())
            return _render_element(tag, _render_element("tr", cells))
        if tag == "br":
            return self._main(median_words) + "<br>"
        if tag == "p":
            return _render_element(paragraph_tag, self._main(median_words))
        return _render_element(tag, self._main(5 if tag == "h2" else median_words))

    def _main(self, median_words: int) -> str:
        """Generate main text, sometimes with a link, and record it in the page's label."""
        text = self._words(median_words)
        link_text = self._words(2) if median_words > 7 and self._chance(0.2) else ""
        self._main_text.append(f"{text} {link_text}".strip())
        return f"{text} {_render_element('a', link_text)}"

    def _insert(self) -> str:
        """Randomly add in-article boilerplate. Only forms and links are detectable if unmarked."""
        marked_parts = (
            [] if self._markup == "none" else ["advert", "advert", "notice", "sidebar"]
        )
        part_name = self._random.choice(["form", "menu", *marked_parts])
        return self._part(part_name) if self._chance(0.12) else ""

    def _part(self, part_name: str) -> str:
        if part_name == "form":
            return _render_element("form", self._blurb() + "<input>")
        if part_name == "comments":
            comment_indices = range(self._random.choice([1, 2, 3, 4, 12]))
            comments = self._heading() + "".join(
                self._comment() for _ in comment_indices
            )
            return self._marked(*_PAGE_PARTS[part_name], comments, always_named=True)
        logo = _render_element(
            self._random.choice(["h1", "div", "div", "p"]), self._words(2)
        )
        links, blurb = self._links(), self._blurb()
        variants = {
            "menu": [links],
            "masthead": [logo, logo + links, logo + blurb],
            "sidebar": [self._heading() + links, blurb + links, blurb],
            "footer": [blurb, links + blurb],
        }.get(part_name, [blurb, blurb, _render_element("a", self._words(8))])
        return self._marked(*_PAGE_PARTS[part_name], self._random.choice(variants))

    def _marked(
        self, tag: str, class_names: str, content: str, always_named: bool = False
    ) -> str:
        if self._markup == "none":
            return _render_element(
                f'div class="c{self._random.randrange(100)}"', content
            )
        use_semantic_tag = self._markup == "tags" and self._chance(0.75)
        use_class = always_named or not use_semantic_tag or self._chance(0.25)
        class_attr = (
            f' class="{self._random.choice(class_names.split())}"' if use_class else ""
        )
        return _render_element(
            (tag if use_semantic_tag else "div") + class_attr, content
        )

    def _comment(self) -> str:
        author = _render_element(
            "div", _render_element(self._random.choice("ab"), self._words(2))
        )
        num_paragraphs = self._random.choice([1, 1, 1, 2, 6])
        median_words = self._random.choice([10, 30, 90])
        body = "".join(
            _render_element("p", self._words(median_words))
            for _ in range(num_paragraphs)
        )
        if self._markup != "none" and self._chance(0.4):
            return body if self._chance(0.5) else self._marked("article", "item", body)
        return self._marked("article", "comment item", author + body)

    def _byline(self) -> str:
        return (
            _render_element('p class="byline"', self._words(4))
            if self._chance(0.5)
            else ""
        )

    def _heading(self) -> str:
        return _render_element("h3", self._words(2)) if self._chance(0.6) else ""

    def _blurb(self) -> str:
        text = self._words(self._random.choice([6, 12, 12, 40, 120]))
        return _render_element("p", text) if self._chance(0.5) else text

    def _links(self) -> str:
        links = [
            _render_element("a", self._words(self._random.choice([1, 5])))
            for _ in self._few()
        ]
        if self._chance(0.3):
            return " | ".join(links)
        return _render_element(
            "ul", "".join(_render_element("li", link) for link in links)
        )

    def _some(self, *part_names: str, chance: float = 0.3) -> str:
        return "".join(self._part(name) for name in part_names if self._chance(chance))

    def _words(self, median_words: int) -> str:
        num_words = max(1, round(median_words * self._random.lognormvariate(0, 0.8)))
        word = "".join(
            self._random.choices(string.ascii_lowercase, k=self._random.randint(4, 7))
        )
        return " ".join([word] * num_words)

    def _few(self) -> range:
        return range(self._random.randint(1, 6))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _render_element(start_tag: str, content: str) -> str:
    return f"<{start_tag}>{content}</{start_tag.split()[0]}>"

"""Generate synthetic labelled pages by placing known paragraphs in random layouts.

A crawl's markup only provides labels for pages that need no model. Rendering their articles in
other layouts, with semantic tags, descriptive class names or neither, helps the model generalize
to the remaining pages.
"""

import random
from collections.abc import Sequence
from html import escape

from forecourt.llm.page_blocks import PART_NAMES

_SEMANTIC_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "header": "header",
}
_BOILERPLATE_TEXT = {
    "advert": "Advertisement",
    "notice": "This site uses cookies.",
    "form": "Subscribe",
    "footer": "© All rights reserved.",
}


class Layout:
    """A randomly generated page, with its markup in `html` and main text blocks in `article`."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self._paragraphs = paragraphs
        self._random = random.Random(seed)
        self._style = self._random.choice(["semantic", "named", "bare"])
        self.article: list[str] = []
        self.html = self._page()

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _words(self, min_words: int, max_words: int) -> str:
        words = self._random.choice(self._paragraphs).split()
        size = self._random.randint(min_words, max_words)
        start = self._random.randint(0, max(len(words) - size, 0))
        return " ".join(words[start : start + size]).rstrip(".,") or "-"

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + "." * self._chance(0.85)

    def _tagged(self, tag: str, text: str) -> str:
        return f"<{tag}>{escape(text)}</{tag}>"

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{escape(self._words(1, max_words))}</a>'

    def _links(self, max_words: int = 2) -> str:
        links = [self._link(max_words) for _ in self._times(2, 6)]
        if self._chance(0.3):
            return " | ".join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def _heading(self) -> str:
        return self._tagged(self._random.choice(["h2", "h3", "h4"]), self._words(1, 4))

    def _part(self, part: str, inner_html: str) -> str:
        if part == "form" and self._chance(0.8):
            return f"<form>{inner_html}</form>"
        if self._style == "bare":
            return f"<div>{inner_html}</div>"
        if self._style == "semantic" and part in _SEMANTIC_TAGS and self._chance(0.9):
            return f"<{_SEMANTIC_TAGS[part]}>{inner_html}</{_SEMANTIC_TAGS[part]}>"
        tag = self._random.choice(
            ["div", "div", "section", "div" if "<" in inner_html else "p"]
        )
        return f'<{tag} class="{self._random.choice(PART_NAMES[part].split())}">{inner_html}</{tag}>'

    def _blurb(self, part: str) -> str:
        text = self._prose(3, 40) + f" {_BOILERPLATE_TEXT[part]}" * self._chance(0.4)
        inner_html = self._tagged("p", text) if self._chance(0.5) else escape(text)
        return self._part(part, inner_html + self._links() * self._chance(0.3))

    def _sidebar(self) -> str:
        teasers = "".join(
            self._tagged("p", self._prose(5, 50)) for _ in self._times(0, 2)
        )
        links = self._links(8) * self._chance(0.8)
        return self._part(
            "sidebar", self._heading() * self._chance(0.7) + teasers + links
        )

    def _teasers(self) -> str:
        tag = "article" if self._style == "semantic" else "div"
        cards = [
            f"<h3>{self._link(8)}</h3><p>{escape(self._prose(5, 30))}"
            for _ in self._times(1, 4)
        ]
        return (
            "<section>"
            + "".join(f"<{tag}>{card}</{tag}>" for card in cards)
            + "</section>"
        )

    def _comments(self) -> str:
        wrappers = ["<div>{}</div>", "<ul><li>{}</li></ul>", "{}"]
        if self._style != "bare":
            wrappers += ["<article>{}</article>", '<div class="text">{}</div>']
        wrapper = self._random.choice(wrappers)
        has_author = self._chance(0.6)
        posts = [
            self._tagged("div", self._words(1, 3)) * has_author
            + self._tagged("p", self._prose(4, 60))
            for _ in self._times(1, self._random.choice([3, 12]))
        ]
        heading = self._heading() * self._chance(0.7)
        return self._part("comments", heading + "".join(map(wrapper.format, posts)))

    def _main(self, tag: str, text: str) -> str:
        self.article.append(text)
        words = escape(text).split(" ")
        if len(words) > 4 and self._chance(0.2):
            num_link_words = self._random.randint(1, len(words) // 2)
            words[:num_link_words] = [
                f'<a href="/">{" ".join(words[:num_link_words])}</a>'
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _passage(self, paragraph_tag: str) -> str:
        kinds = [
            "paragraph",
            "short",
            "heading",
            "list",
            "quote",
            "pre",
            "table",
            "insert",
        ]
        match self._random.choices(kinds, [10, 2, 2, 1, 1, 0.5, 0.4, 2])[0]:
            case "paragraph":
                return self._main(paragraph_tag, self._prose(15, 120))
            case "short":
                return self._main(
                    paragraph_tag, self._prose(1, 8) + " ©" * self._chance(0.05)
                )
            case "heading":
                return self._main(
                    self._random.choice(["h2", "h3", "h4"]), self._words(1, 7)
                )
            case "list":
                tag = self._random.choice(["ul", "ol"])
                items = "".join(
                    self._main("li", self._words(2, 15)) for _ in self._times(2, 4)
                )
                return f"<{tag}>{items}</{tag}>"
            case "quote" if self._chance(0.5):
                return f"<blockquote>{self._main('p', self._prose(5, 40))}</blockquote>"
            case "quote":
                return self._main("blockquote", self._prose(5, 40))
            case "pre":
                return self._main("pre", self._words(3, 30))
            case "table":
                tags = ["th", "th", "td", "td"]
                cells = "".join(self._main(tag, self._words(1, 4)) for tag in tags)
                return f"<table><tr>{cells}</tr></table>"
        if self._style == "bare":
            return f"<div>{self._link(12)}</div>"
        part = self._random.choice(["advert", "advert", "notice", "form", "sidebar"])
        return self._sidebar() if part == "sidebar" else self._blurb(part)

    def _article(self) -> str:
        title_tag = self._random.choices(["h1", "h2", None], [7, 2, 1])[0]
        title = self._main(title_tag, self._prose(2, 12)) if title_tag else ""
        if self._chance(0.25):
            title = self._part("header", title)
        max_passages = self._random.choice([2, 6])
        tag = "div" if self._chance(0.1) else "p"
        sections = [
            self._main(tag, self._prose(2, 120))
            + "".join(self._passage(tag) for _ in self._times(0, max_passages))
            for _ in self._times(1, 3)
        ]
        wrapper = self._random.choice(
            ["{}"] * 6 + ["<section>{}</section>", "<div>{}</div>"]
        )
        body = "".join(map(wrapper.format, sections))
        inner_html = title + (self._part("main", body) if self._chance(0.3) else body)
        inner_html += self._part("menu", self._links()) * self._chance(0.2)
        if self._style != "bare":
            inner_html += self._blurb("footer") * self._chance(0.15)
            inner_html += self._comments() * self._chance(0.2)
        if self._style == "semantic":
            tag = self._random.choice(["article", "article", "article", "main"])
            return f"<{tag}>{inner_html}</{tag}>"
        return self._part("main", inner_html)

    def _some(self, *parts: str) -> str:
        return "".join(
            part for part in self._random.sample(parts, len(parts)) if self._chance(0.4)
        )

    def _page(self) -> str:
        site_name = self._random.choice([self._link(), escape(self._words(1, 4))])
        masthead = self._random.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<p>{}</p>"]
        ).format(site_name)
        header = self._part(
            "header",
            masthead + self._tagged("p", self._prose(3, 15)) * self._chance(0.3),
        )
        header = header * self._chance(0.7) + self._part(
            "menu", self._links()
        ) * self._chance(0.9)
        before = self._some(
            self._blurb("notice"), self._blurb("advert"), self._sidebar()
        )
        content = self._article() + self._some(self._comments(), self._teasers())
        after = self._some(
            self._sidebar(), *map(self._blurb, ["advert", "form", "notice"])
        )
        wrappers = ["{}{}{}"] * 3 + ["<div>{}{}{}</div>", "{}<div>{}</div>{}"]
        wrappers += ["<table><tr><td>{}</td><td>{}</td><td>{}</td></tr></table>"]
        if self._style != "bare":
            wrappers += [
                "<main>{}{}{}</main>",
                "{}<main>{}</main>{}",
                '<div id="content">{}{}{}</div>',
            ]
            wrappers += ['<div class="with-sidebar">{}{}{}</div>']
        body = header + self._random.choice(wrappers).format(before, content, after)
        body += self._blurb("footer") * self._chance(0.9)
        return f"<html><body>{f'<form>{body}</form>' if self._chance(0.03) else body}</body></html>"

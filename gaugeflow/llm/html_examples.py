"""Generate synthetic labelled pages to train the extractor on layouts a corpus may lack.

Words are random letters, so only the page structure carries signal.
"""

from random import Random
from string import ascii_lowercase

# Common CSS class names for each page section.
_CLASS_NAMES = {
    "article": ["post", "entry-content", "article-body", "story", "content", "main"],
    "wrapper": [
        "page",
        "container",
        "row",
        "site-content",
        "layout has-sidebar",
        "main",
    ],
    "header": ["header", "site-header", "masthead", "topbar"],
    "menu": [
        "nav",
        "main-menu",
        "breadcrumbs",
        "pagination",
        "post-tags",
        "share",
        "related",
    ],
    "sidebar": ["sidebar", "widget", "rail", "popular"],
    "notice": [
        "cookie-notice",
        "ad",
        "advert",
        "promo",
        "sponsored-content",
        "newsletter",
    ],
    "comments": ["comments", "post-comments", "discussion", "responses"],
    "comment": ["comment", "comment-body", "reply", "item"],
    "footer": ["footer", "site-footer", "legal", "entry-footer"],
}
_ELEMENTS = {
    "article": ["article", "article", "main"],
    "header": ["header"],
    "menu": ["nav"],
    "sidebar": ["aside"],
    "footer": ["footer"],
}


def generate_example_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate `count` (HTML, main text) pairs."""
    return [_SyntheticPage(Random(seed * count + i)).build() for i in range(count)]


class _SyntheticPage:
    """Builder for a random page whose sections use semantic elements, CSS classes or bare markup."""

    def __init__(self, rng: Random):
        self._random, self._lines = rng, []
        self._style = rng.choice(["elements", "elements", "classes", "classes", "bare"])
        # With bare markup, only text length distinguishes the article from boilerplate.
        self._verbosity = rng.choice(
            [40, 90] if self._style == "bare" else [4, 15, 40, 90]
        )
        self._length = rng.choice(
            [3, 5, 12] if self._style == "bare" else [1, 1, 2, 4, 12]
        )

    def build(self) -> tuple[str, str]:
        main = self._article()
        if self._maybe(0.4):
            tag = "main" if self._style == "elements" else "div"
            main = f"<{tag}>{self._some(self._menu)}{main}{self._some(self._comments)}</{tag}>"
        elif self._maybe(0.5):
            main += self._comments()
        columns = self._random.sample(
            [main, self._some(self._sidebar, self._notice)], 2
        )
        if self._style != "elements" and self._maybe(0.2):
            main = f"<table><tr><td>{columns[0]}<td>{columns[1]}<tr><td>{self._loose()}</table>"
        else:
            main = self._wrapped("".join(columns))
        top = self._some(self._notice, self._header, self._menu, self._loose)
        page = self._wrapped(
            top + main + self._some(self._form, self._menu, self._footer, self._loose)
        )
        page = f"<form>{page}</form>" if self._maybe(0.04) else page
        return f"<html><body>{page}</body></html>", "\n".join(self._lines)

    def _article(self) -> str:
        if self._style == "elements" and self._maybe(0.12):
            if self._maybe(0.5):
                return f"<article>{self._other_block()}</article>"
            return f"<article><p>{self._line(self._words(1, 6))}</p></article>"
        title = (
            f"<h1>{self._line(self._words(2, 10))}</h1>" if self._maybe(0.85) else ""
        )
        if title and self._maybe(0.2):
            title = self._part("header", title, ["entry-header", "article-head"])
        body = self._blocks(self._length)
        if self._maybe(0.15):
            body += "".join(f"<section>{self._blocks(2)}</section>" for _ in range(2))
        if self._maybe(0.25):
            body = self._named("div", _CLASS_NAMES["article"], body)
        if self._style == "elements" and self._maybe(0.12):
            return f"<article>{title}{body}{self._nested_comments()}</article>"
        if self._style != "bare" and self._maybe(0.3):
            body += self._some(self._footer, self._comments)
        return self._part("article", title + body)

    def _blocks(self, count: int) -> str:
        blocks = [self._paragraph()]
        for _ in range(count - 1):
            blocks.append(
                self._paragraph() if self._maybe(0.6) else self._other_block()
            )
        if self._maybe(0.5):
            marked_builders = [self._notice, self._sidebar] * (self._style != "bare")
            build_boilerplate = self._random.choice(
                [
                    self._menu,
                    self._form,
                    self._hidden,
                    *marked_builders,
                    *marked_builders,
                ]
            )
            blocks.insert(self._random.randint(0, count), build_boilerplate())
        return "".join(blocks)

    def _paragraph(self) -> str:
        first = self._prose()
        link = self._words(1, 4)
        last = self._prose()
        if self._maybe(0.7):
            return f"<p>{self._line(first if self._maybe(0.85) else first[:-1])}</p>"
        if self._maybe(0.6):
            self._line(f"{first} {link} {last}")
            return f'<p>{first} <a href="/">{link}</a> {last}</p>'
        self._line(f"{first} {last}")
        start_tag = self._random.choice(
            ['span class="ad"', 'span aria-hidden="true"', "button"]
        )
        return f"<p>{first} <{start_tag}>{self._words(1, 4)}</{start_tag.split()[0]}> {last}</p>"

    def _other_block(self) -> str:
        def build_elements(tag: str, max_words: int) -> str:
            texts = (
                self._line(self._words(1, max_words))
                for _ in range(self._random.randint(2, 4))
            )
            return "".join(f"<{tag}>{text}</{tag}>" for text in texts)

        builders = [
            lambda: f"<h2>{self._line(self._words(1, 7))}</h2>",
            lambda: f"<ul>{build_elements('li', 12)}</ul>",
            lambda: f"<table><tr>{build_elements('th', 2)}</tr><tr>{build_elements('td', 5)}</tr></table>",
            lambda: f"<blockquote>{self._paragraph()}</blockquote>",
            lambda: f"<div>{self._line(self._prose())}<br>{self._line(self._prose())}</div>",
            lambda: f"<div>{self._paragraph()}</div>",
            lambda: f"<figure><figcaption>{self._line(self._words(3, 9))}</figcaption></figure>",
            lambda: f"{self._line(self._prose())}<br>",
        ]
        return self._random.choice(builders)()

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "p", "h2", "h1"])
        return self._part(
            "header", f"<{tag}>{self._words(1, 4)}</{tag}>{self._links()}"
        )

    def _sidebar(self) -> str:
        about = f"<p>{self._words(5, 40)}.</p>" * self._maybe(0.5)
        links = (
            self._links()
            if self._style == "bare" or not about or self._maybe(0.5)
            else ""
        )
        return self._part(
            "sidebar",
            f"<h3>{self._words(1, 3)}</h3>" * self._maybe(0.6) + about + links,
        )

    def _notice(self) -> str:
        text = self._words(2, 25) + self._random.choice(
            [".", ".", "", ". <button>ok</button>"]
        )
        if self._maybe(0.2):
            return self._named("p", _CLASS_NAMES["notice"], text)
        if self._maybe(0.15):
            tag = self._random.choice(["ins", "span", "div"])
            return self._named(tag, _CLASS_NAMES["notice"], self._words(1, 2)) + "<br>"
        return self._part("notice", f"<p>{text}</p>" if self._maybe(0.4) else text)

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._random.choice(['<a href="/">{}</a>', "<b>{}</b>"]).format(
                self._words(1, 2)
            )
            tag = "article" if self._style == "elements" and self._maybe(0.3) else "div"
            has_author = self._style == "bare" or self._maybe(0.7)
            return self._named(
                tag,
                _CLASS_NAMES["comment"],
                f"{author * has_author}<p>{self._words(4, 70)}.</p>",
            )

        comments = "".join(build_comment() for _ in range(self._random.randint(1, 5)))
        heading = f"<h3>{self._words(1, 2)}</h3>" * self._maybe(0.6)
        tag = self._random.choice(["div", "section"])
        return self._named(
            tag, _CLASS_NAMES["comments"], heading + comments + self._some(self._form)
        )

    def _nested_comments(self) -> str:
        texts = (self._words(4, 40) for _ in range(self._random.randint(1, 4)))
        comments = "".join(f"<article><p>{text}.</p></article>" for text in texts)
        return f"<section><h2>{self._words(1, 2)}</h2>{comments}</section>"

    def _footer(self) -> str:
        words = self._words(1, self._random.choice([3, 20, 20]))
        text = self._random.choice(["{}", "{}.", "<p>{}.</p>", "<p>{}</p>"]).format(
            words
        )
        return self._part("footer", text + self._some(self._links))

    def _form(self) -> str:
        description = f"<p>{self._words(3, 20)}.</p>" * self._maybe(0.6)
        label = f"<label>{self._words(1, 3)}</label>" * self._maybe(0.6)
        return f"<form>{description}{label}<input>{'<button>send</button>' * self._maybe(0.7)}</form>"

    def _hidden(self) -> str:
        tag = self._random.choice(["div", "p"])
        return f"<{tag} hidden>{self._words(3, 30)}.</{tag}>"

    def _loose(self) -> str:
        template = self._random.choice(['<a href="/">{}</a>', "<p>{}</p>", "{}", ""])
        return template.format(self._words(1, 5))

    def _links(self) -> str:
        max_words = self._random.choice([1, 2, 9])
        count = self._random.randint(2, 6)
        links = [f'<a href="/">{self._words(1, max_words)}</a>' for _ in range(count)]
        if self._maybe(0.4):
            return " | ".join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _wrapped(self, inner_html: str) -> str:
        while self._maybe(0.45):
            inner_html = self._named("div", _CLASS_NAMES["wrapper"], inner_html)
        return inner_html

    def _part(
        self, role: str, inner_html: str, class_names: list[str] | None = None
    ) -> str:
        if self._style == "elements" and role in _ELEMENTS and self._maybe(0.85):
            tag = self._random.choice(_ELEMENTS[role])
            return self._named(
                tag,
                ["", "", self._random.choice(class_names or _CLASS_NAMES[role])],
                inner_html,
            )
        return self._named("div", class_names or _CLASS_NAMES[role], inner_html)

    def _named(self, tag: str, class_names: list[str], inner_html: str) -> str:
        class_name = "" if self._style == "bare" else self._random.choice(class_names)
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _some(self, *builders) -> str:
        return "".join(builder() for builder in builders if self._maybe(0.55))

    def _line(self, text: str) -> str:
        self._lines.append(text)
        return text

    def _prose(self) -> str:
        return self._words(1, self._verbosity) + "."

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._random.choices(
            range(3, 9), k=self._random.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._random.choices(ascii_lowercase, k=length))
            for length in lengths
        )

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability

"""Generate labelled synthetic training pages by placing real text in random HTML layouts.

A classifier trained only on pages with semantic article markup learns to rely on that markup.
These layouts also cover sections identified only by a CSS class, and sections with no hints at all.
"""

import random
import string
from collections.abc import Sequence
from html import escape

from tremorgrid.llm.html_blocks import Block, extract_leaf_blocks

# Private-use character that marks main-text blocks. It is stripped after the page is parsed.
_MAIN_TEXT_MARKER = "\ue000"


def generate_synthetic_page(
    texts: Sequence[str], rng: random.Random
) -> tuple[list[Block], list[bool]]:
    """Generate a page from `texts` and return its blocks and their labels (True for main text)."""
    blocks = extract_leaf_blocks(_LayoutGenerator(texts, rng).page())
    labels = [block.text.startswith(_MAIN_TEXT_MARKER) for block in blocks]
    return [
        block._replace(text=block.text.lstrip(_MAIN_TEXT_MARKER)) for block in blocks
    ], labels


class _LayoutGenerator:
    def __init__(self, texts: Sequence[str], rng: random.Random):
        self._texts, self._draws = texts, rng
        self._named_share = rng.choice([0, 0, 0.5, 1])
        self._plain_tag = rng.choice(["div", "div", "div", "section", "td"])

    def page(self) -> str:
        top = self._some(self._header, self._menu, self._notice, self._advert)
        side_column = self._some(self._sidebar, self._advert)
        main_column = self._wrapped(
            self._article() + self._some(self._comments, self._related)
        )
        middle = "".join(self._draws.sample([side_column, main_column], 2))
        bottom = self._some(self._form, self._notice) + self._footer()
        if self._plain_tag == "td":
            body = f"<table><tr>{top}</tr><tr>{middle}</tr><tr>{bottom}</tr></table>"
        else:
            body = self._wrapped(top + self._wrapped(middle) + bottom)
        return f"<html><body>{body}</body></html>" if self._chance(0.8) else body

    def _article(self) -> str:
        builders = [self._paragraph] * 8 + [
            self._subheading,
            self._list,
            self._quote,
            self._table,
        ]
        count = self._draws.choice([0, 1, 2, 3, 5, 8, 14])
        parts = [
            self._paragraph(),
            *(self._draws.choice(builders)() for _ in range(count)),
        ]
        if self._chance(0.3):
            class_name = self._draws.choice(["ad", "share", "newsletter", "comments"])
            boilerplate = f'<div class="{class_name}"><p>{self._text(30)}</p></div>'
            parts.insert(self._draws.randint(1, len(parts)), boilerplate)
        title = (
            f"<h1>{_MAIN_TEXT_MARKER}{self._text(10)}</h1>"
            if self._chance(0.85)
            else ""
        )
        tag, class_name = self._draws.choice([("article", "post"), ("main", "content")])
        return self._part(tag, class_name, title + self._wrapped("".join(parts)))

    def _paragraph(self) -> str:
        link = f" {self._link(4)} {self._text(20)}" if self._chance(0.2) else ""
        return f"<p>{_MAIN_TEXT_MARKER}{self._text(300)}{link}</p>"

    def _subheading(self) -> str:
        tag = self._draws.choice(["h2", "h3"])
        return f"<{tag}>{_MAIN_TEXT_MARKER}{self._text(8)}</{tag}>{self._paragraph()}"

    def _list(self) -> str:
        return f"<ul>{self._repeated(lambda: f'<li>{_MAIN_TEXT_MARKER}{self._text(15)}</li>', 4)}</ul>"

    def _quote(self) -> str:
        tag = self._draws.choice(["blockquote", "pre", "div"])
        return f"<{tag}>{_MAIN_TEXT_MARKER}{self._text(40)}</{tag}>"

    def _table(self) -> str:
        cells = self._repeated(
            lambda: f"<td>{_MAIN_TEXT_MARKER}{self._text(3)}</td>", 4
        )
        return f"<table><tr>{cells}</tr></table>"

    def _header(self) -> str:
        return self._part("header", "masthead", f"{self._link(2)}{self._line(8)}")

    def _menu(self) -> str:
        return self._part("nav", "menu", self._links(2))

    def _notice(self) -> str:
        return self._part(
            "dialog", "cookie-notice", self._line(30) + self._some(self._link)
        )

    def _advert(self) -> str:
        return self._part(
            "aside", "ad", self._link(10) if self._chance(0.5) else self._text(15)
        )

    def _sidebar(self) -> str:
        parts = self._some(lambda: self._links(6), lambda: self._line(50))
        return self._part("aside", "sidebar", f"<h3>{self._text(3)}</h3>{parts}")

    def _related(self) -> str:
        return self._part(
            "aside", "related", f"<h2>{self._text(3)}</h2>{self._links(10)}"
        )

    def _comments(self) -> str:
        has_author = self._chance(0.7)
        comments = self._repeated(
            lambda: f"<div>{self._line(3) if has_author else ''}<p>{self._text(120)}</p></div>",
            5,
        )
        return self._part("aside", "comments", f"<h3>{self._text(2)}</h3>{comments}")

    def _form(self) -> str:
        return f"<form>{self._line(12)}<input><button>{self._text(2)}</button></form>"

    def _footer(self) -> str:
        notice = f"{self._draws.choice(['', '&copy; '])}{self._text(20)}"
        return self._part(
            "footer", "footer", notice + self._some(lambda: self._links(2))
        )

    def _part(self, tag: str, class_name: str, content: str) -> str:
        """Render a page section identified by a semantic tag, a CSS class or neither."""
        if not self._chance(self._named_share):
            tag = self._plain_tag
            class_name = "x" + "".join(self._draws.choices(string.ascii_lowercase, k=4))
        elif self._chance(0.5):
            return f"<{tag}>{content}</{tag}>"
        else:
            tag = "div"
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        return f"<div>{content}</div>" if self._chance(0.3) else content

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._repeated(lambda: f"{self._link(max_words)} | ", 6)
        return (
            f"<ul>{self._repeated(lambda: f'<li>{self._link(max_words)}</li>', 6)}</ul>"
        )

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._text(max_words)}</a>'

    def _line(self, max_words: int) -> str:
        tag = self._draws.choice(["p", "div"])
        return f"<{tag}>{self._text(max_words)}</{tag}>"

    def _text(self, max_words: int) -> str:
        count = self._draws.randint((max_words + 2) // 3, max_words)
        words = self._draws.choice(self._texts).split(maxsplit=count)[:count]
        return escape(" ".join(words).replace(_MAIN_TEXT_MARKER, "?"))

    def _some(self, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(0.6))

    def _repeated(self, builder, max_count: int) -> str:
        return "".join(builder() for _ in range(self._draws.randint(1, max_count)))

    def _chance(self, probability: float) -> bool:
        return self._draws.random() < probability

"""Generate synthetic labeled training pages from common web layouts, for teams with no labeled data yet.

The extractor uses only structure and lengths, so the text is filler. A page identifies its sections with HTML5
tags, with attributes, or not at all, which makes the model learn densities and positions as well as names.
"""

from collections.abc import Callable
from functools import partial
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.dom import CUES

_HTML5_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_MAIN = ' data-main="1"'
_NOT_MAIN = ' data-main="0"'


def generate_synthetic_pages(spark: SparkSession, num_pages: int = 1000) -> DataFrame:
    """Generate a deterministic set of pages with ``page_id`` and labeled ``html`` columns."""

    @F.arrow_udf("string")
    def generate_html(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [generate_page(seed) for seed in seeds.to_pylist()], pa.string()
        )

    return spark.range(num_pages).select(
        F.col("id").alias("page_id"), generate_html("id").alias("html")
    )


def generate_page(seed: int) -> str:
    return _PageGenerator(seed).page()


class _PageGenerator(Random):
    def page(self) -> str:
        self.named, self.html5 = self.choice([1, 1, 1, 0.8, 0.5, 0]), self.choice(
            [1, 0.8, 0.4, 0]
        )
        self.busy, self.paragraph_tag = self.choice([0.15, 0.3, 0.6]), self.choice(
            ["p"] * 9 + ["div"]
        )
        column = self.maybe(self.menu, 0.1) + self.story()
        column += self.some(self.comments, self.links, self.advert, self.form)
        if self.random() < 0.4:
            column = self.part(
                "content", column, tag=self.choice(["main", "div"]), mark=""
            )
        body = "".join(self.sample([column, self.some(self.sidebar)], 2))
        if self.random() < 0.05:
            return f"<table><tr><td>{self.blurb(4)}<tr><td>{self.menu()}<td>{column}<tr><td>{self.blurb(9)}</table>"
        top = (
            self.some(self.notice, self.header)
            + self.maybe(self.menu, 0.8)
            + self.maybe(self.advert, 0.4)
        )
        page_html = (
            top
            + self.wrapped(body)
            + self.maybe(self.footer, 0.9)
            + self.some(self.notice)
        )
        return f"<html><body>{self.wrapped(page_html)}</body></html>"

    def story(self) -> str:
        headline = (
            self.maybe(lambda: f"<h1{_MAIN}>{self.words(8)}</h1>", 0.85)
            or f"<h2{_MAIN}>{self.words(8)}</h2>"
        )
        blocks = [
            self.paragraph(),
            *(self.block() for _ in range(self.choice([0, 0, 1, 2, 3, 5, 8, 12, 30]))),
        ]
        if self.random() < 0.15:
            tag, size = self.choice(["section", "div"]), self.randint(1, 4)
            blocks = [
                f"<{tag}>{''.join(blocks[i : i + size])}</{tag}>"
                for i in range(0, len(blocks), size)
            ]
        body = (
            self.part("content", "".join(blocks), mark="")
            if self.random() < 0.3
            else "".join(blocks)
        )
        body += self.maybe(
            lambda: self.some(self.social, self.links, self.comments, self.footer), 0.4
        )
        tag = (
            self.choice(["article", "article", "main"])
            if self.random() < self.html5
            else "div"
        )
        if self.random() < 0.1:
            return headline + self.part("content", body, tag, _MAIN)
        if self.random() < 0.15:
            headline = self.part("header", headline, mark="")
        return self.part(
            "content", self.maybe(lambda: headline, 0.9) + body, tag, _MAIN
        )

    def block(self) -> str:
        builder_weights = {
            self.paragraph: 30,
            lambda: "<{0}>{1}</{0}>".format(
                self.choice(["h2", "h3"]), self.words(5)
            ): 3,
            lambda: f"<ul>{self.several(lambda: f'<li>{self.prose(8)}</li>')}</ul>": 2,
            lambda: f"<blockquote>{self.choice([self.paragraph(), self.words(25)])}</blockquote>": 1,
            lambda: "<{0}>{1}</{0}>".format(
                self.choice(["pre", "div"]), self.words(50)
            ): 1,
            lambda: f"<table>{self.several(lambda: '<tr>' + f'<td>{self.words(3)}' * 2, 3)}</table>": 0.5,
            lambda: f"<figure><img><figcaption>{self.words(9)}</figcaption></figure>": 0.5,
            lambda: f"{self.prose(40)}<br>": 1,
            self.interruption: 6 * self.busy,
            self.form: self.busy,
        }
        return self.choices(list(builder_weights), list(builder_weights.values()))[0]()

    def interruption(self) -> str:
        """Generate boilerplate inside the article that only its name distinguishes from the main content."""
        return self.choice(
            [self.advert, self.notice, self.sidebar, self.social, self.hidden]
        )(named=True)

    def paragraph(self) -> str:
        build_boilerplate = partial(
            self.part,
            self.choice(["advert", "social"]),
            self.words(3),
            "span",
            named=True,
        )
        text = self.prose(self.choice([2, 10, 40, 40, 120])) + self.maybe(
            build_boilerplate, 0.02
        )
        return f"<{self.paragraph_tag}>{text}</{self.paragraph_tag}>"

    def menu(self) -> str:
        return self.part("menu", self.link_list(1))

    def header(self) -> str:
        title = "<{0}>{1}</{0}>".format(
            self.choice(["h1", "div", "p"]), self.choice([self.link(2), self.words(3)])
        )
        return self.part(
            "header",
            title + self.some(lambda: f"<p>{self.words(7)}</p>", self.menu, self.form),
        )

    def footer(self) -> str:
        return self.part(
            "footer", self.blurb(12) + self.some(lambda: self.link_list(1))
        )

    def sidebar(self, named: bool = False) -> str:
        widgets = self.several(
            lambda: self.choice([self.links, self.advert, lambda: self.blurb(30)])(), 2
        )
        return self.part("sidebar", widgets, named=named)

    def links(self) -> str:
        return self.part("sidebar", self.caption() + self.link_list(6))

    def notice(self, named: bool = False) -> str:
        return self.part(
            "notice",
            self.blurb(25) + self.some(lambda: f"<button>{self.words(1)}</button>"),
            named=named,
        )

    def advert(self, named: bool = False) -> str:
        return self.part(
            "advert",
            self.choice([self.blurb(12), self.blurb(12), self.link(8)]),
            named=named,
        )

    def social(self, named: bool = False) -> str:
        return self.part(
            "social",
            self.maybe(lambda: self.words(1), 0.3) + self.link_list(1),
            named=named,
        )

    def hidden(self, named: bool) -> str:
        return self.part("hidden", self.blurb(20), named=named)

    def form(self) -> str:
        controls = (
            f"<label>{self.words(2)}</label><input><button>{self.words(1)}</button>"
        )
        return self.part("form", self.maybe(lambda: self.blurb(14), 0.5) + controls)

    def comments(self) -> str:
        tag = self.choice(["div", "div", "li", "article"])
        text_cue = self.choice(["content", "comment", None, None])
        named = self.random() < 0.7

        def build_comment() -> str:
            text = self.several(
                lambda: f"<p>{self.words(self.choice([10, 30, 90]))}</p>", 2
            )
            author = f"<div>{self.choice([self.link(2), self.words(2)])}</div>"
            return f"<{tag}>{author}{self.part(text_cue, text) if text_cue and named else text}</{tag}>"

        return self.part(
            "comment", self.caption() + self.several(build_comment, 3), named=named
        )

    def caption(self) -> str:
        return self.maybe(lambda: f"<h3>{self.words(2)}</h3>", 0.6)

    def part(
        self,
        cue: str,
        inner_html: str,
        tag: str = "",
        mark: str = _NOT_MAIN,
        named: bool = False,
    ) -> str:
        """Build an element whose tag or class attribute may indicate its role, given by ``cue``."""
        tag = tag or (
            _HTML5_TAGS.get(cue, "div") if self.random() < self.html5 else "div"
        )
        if not named and self.random() >= self.named * (1 if tag == "div" else 0.3):
            return f"<{tag}{mark}>{inner_html}</{tag}>"
        class_name = self.choice(["", "", "", "site-", "post-"]) + self.choice(
            CUES[cue].split()
        )
        return f'<{tag} class="{class_name}"{mark}>{inner_html}</{tag}>'

    def wrapped(self, inner_html: str) -> str:
        """Wrap the HTML in zero or more layout-only divs, some with misleading class names."""
        while self.random() < 0.3:
            class_name = self.choice(
                "row container page grid site-content sidebar-left menu-closed form".split()
            )
            inner_html = f'<div class="{class_name}">{inner_html}</div>'
        return inner_html

    def link_list(self, num_words: int) -> str:
        if self.random() < 0.4:
            return self.several(lambda: self.link(num_words) + " | ")
        return f"<ul>{self.several(lambda: f'<li>{self.link(num_words)}</li>')}</ul>"

    def blurb(self, num_words: int) -> str:
        return self.choice(
            ["{}", "{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]
        ).format(self.prose(num_words))

    def prose(self, num_words: int) -> str:
        return self.words(num_words) + self.maybe(
            lambda: self.link(2) + self.words(4), 0.2
        )

    def link(self, num_words: int) -> str:
        return f"<a>{self.words(num_words)}</a>"

    def words(self, median_count: int) -> str:
        return f"w{self.randrange(10**self.randint(0, 6))} " * max(
            1, int(median_count * self.lognormvariate(0, 0.6))
        )

    def maybe(self, builder: Callable[[], str], probability: float) -> str:
        return builder() if self.random() < probability else ""

    def some(self, *builders: Callable[[], str]) -> str:
        return "".join(self.maybe(builder, self.busy) for builder in builders)

    def several(self, builder: Callable[[], str], max_count: int = 6) -> str:
        return "".join(builder() for _ in range(self.randint(1, max_count)))

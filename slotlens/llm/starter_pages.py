"""Synthetic labelled pages for training an initial main-text model until real ones exist. All text is fake.

The pages vary as real sites do: in their use of semantic tags and descriptive class names, in which components appear
and where, and in article length, from a few words to many sections.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each page component to its possible HTML tags and typical class names.
_PAGE_COMPONENTS = {
    "story": (
        "article article main section",
        "post,article,entry,story,content,main-content,post comments-open,entry tags-news",
    ),
    "body": ("div section", "entry-content,article-body,post-text,content,inner"),
    "main": ("main", "main,content,container,primary"),
    "wrapper": (
        "div",
        "page,wrapper,container,row,layout has-sidebar,site-content,page nav-closed",
    ),
    "menu": ("nav", "nav,menu,main-menu,breadcrumbs,pagination,post-navigation"),
    "header": ("header", "header,site-header,masthead,topbar,main-header"),
    "title": ("header", "entry-header,post-head,title,article-header"),
    "footer": (
        "footer footer footer address",
        "footer,site-footer,bottom,copyright,entry-footer",
    ),
    "sidebar": ("aside", "sidebar,widget,related,related-content,rail,popular-post"),
    "teaser": ("article div", "post,entry,story,card,teaser"),
    "notice": ("div aside dialog", "cookie-notice,consent,alert,modal,notice"),
    "advert": (
        "div aside",
        "ad,ads,advert,sponsored-content,promo,ad-banner,article-ad",
    ),
    "form": ("form", "newsletter,search,login-form,subscribe"),
    "comments": (
        "section div ol",
        "comments,discussion,comment-list,responses,post-comments",
    ),
    "comment": ("article div li blockquote", "comment,reply,item,comment-body"),
    "social": ("div", "share,social-links,tags,post-share"),
}
_LANDMARK_TAGS = ("aside", "dialog", "footer", "form", "header")
# Words that name page components but also appear in headings, inline markup and syntax-highlighted code.
_AMBIGUOUS_NAMES = (
    "brand discussion feedback head legal popular search side social top".split()
)


def generate_synthetic_pages(
    spark: SparkSession, count: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate `count` pages for `fit_main_text_model`, with columns `html` and `blocks`."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [
                _PageGenerator(f"{seed}/{page_id}")
                for page_id in batch["id"].to_pylist()
            ]
            blocks = pa.array([page.blocks for page in pages], pa.list_(pa.string()))
            yield pa.record_batch(
                {"html": [page.html for page in pages], "blocks": blocks}
            )

    return spark.range(count).mapInArrow(
        generate_batches, "html string, blocks array<string>"
    )


class _PageGenerator:
    def __init__(self, seed: str):
        self._random = random.Random(seed)
        self._semantic, self._named = self._random.choice(
            [(1, 0), (1, 1), (0, 1), (0, 0), (0.6, 0.6), (0.9, 0.3)]
        )
        self._wordiness, self._busyness = self._random.choice(
            [4, 15, 40, 90, 200]
        ), self._random.uniform(0.2, 1)
        self._outspoken = self._random.choice([0, 0.8])
        self.blocks: list[str] = []
        self.html = (
            self._paragraphs(self._random.randint(1, 4))
            if self._chance(0.05)
            else self._layout()
        )

    def _layout(self) -> str:
        article = self._story() if self._chance(0.96) else ""
        after_article = self._some(
            self._social,
            self._sidebar,
            self._advert,
            self._comments,
            self._comments,
            self._form,
        )
        main_column = self._some(self._menu, self._advert) + article + after_article
        if self._chance(0.5):
            main_column = self._part("main", main_column)
        columns = self._random.sample(
            [main_column, self._some(self._sidebar), self._some(self._sidebar)], 3
        )
        top = self._some(
            self._header, self._menu, self._notice, self._advert, self._form
        )
        bottom = self._some(self._footer, self._footer, self._notice, self._comments)
        if self._chance(0.1):
            top = top or self._words(5)
            bottom = bottom or self._saying("©") + self._words(15)
            body = f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        else:
            body = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        return f"<html><body>{f'<form>{body}</form>' if self._chance(0.02) else body}</body></html>"

    def _story(self) -> str:
        tag = self._random.choice(["h1"] * 6 + ["h2", "", ""])
        title = f"<{tag}>{self._main(10)}</{tag}>" if tag else ""
        if title and self._chance(0.2):
            title = self._part("title", title, telling=True)
        body = self._paragraphs(
            self._random.choice([0 if title else 1, 1, 1, 2, 3, 5, 8, 12, 20, 40])
        )
        if self._chance(0.3):
            body = self._part("body", body)
        for _ in range(self._random.choice([0, 0, 0, 0, 1, 3])):
            body += self._some(self._insert) + self._part(
                "body", self._paragraphs(self._random.randint(1, 5))
            )
        if self._chance(0.12):
            body += self._sections()
        if self._chance(0.05):
            body += self._paid_text()
        if tag == "h1" and self._chance(0.08):
            title, body = (
                f'<div class="widget"><div class="widget-wrap">{part}</div></div>'
                for part in (title, body)
            )
        trailer = self._some(
            self._insert,
            lambda: self._comments(telling=True),
            lambda: self._footer(telling=True),
        )
        if self._chance(0.08):
            return title + self._part("story", body + trailer)
        return (
            title + body + trailer
            if self._chance(0.12)
            else self._part("story", title + body + trailer)
        )

    def _paid_text(self) -> str:
        """Generate paywalled article text, optionally followed by a subscription prompt with the same class name."""
        outer, inner = self._random.choice(
            [('<div class="paywall">{}</div>', "<p>"), ("{}", '<p class="paywall">')]
        )
        text = outer.format(
            self._several(lambda: f"{inner}{self._main(self._wordiness)}</p>")
        )
        call_to_action = self._random.choice(
            ["<button>ok</button>", "<p><a>Subscribe</a></p>"]
        )
        return text + self._some(
            lambda: f'<div class="paywall">{self._note(30)}{call_to_action}</div>'
        )

    def _sections(self) -> str:
        """Generate article sections whose ids are slugs of their headings."""
        template = self._random.choice(
            [
                '<section id="{}"><h2>{}</h2>{}</section>',
                '<div class="section" id="{}"><h2>{}</h2>{}</div>',
                '<section id="{}"><header><h2>{}</h2></header>{}</section>',
                '<h2 id="{}">{}</h2>{}',
                '<h3><span id="{}">{}</span></h3>{}',
            ]
        )

        def make_section() -> str:
            heading = f"{self._random.choice(_AMBIGUOUS_NAMES) if self._chance(0.5) else 'y'} {self._words(3)}"
            self.blocks.append(heading)
            return template.format(
                heading.replace(" ", "-"),
                heading,
                self._paragraphs(self._random.randint(1, 4)),
            )

        return self._several(make_section)

    def _paragraphs(self, count: int) -> str:
        if count and self._chance(0.15):
            return f"{self._main(count * self._wordiness)}<div></div>"
        template = self._random.choice(
            ["<p>{}</p>"] * 10 + ["<div>{}</div>", "{}<div></div>", "<div><p>{}</div>"]
        )
        extras = [
            lambda: f"<h2>{self._main(6)}</h2>",
            lambda: f"<ul>{self._several(lambda: f'<li>{self._main(12)}</li>')}</ul>",
            lambda: f"<table>{self._several(lambda: f'<tr><td>{self._main(4)}<td>{self._main(8)}')}</table>",
            lambda: f'<table><tr class="header"><th>{self._main(2)}<tr><td>{self._main(8)}</table>',
            lambda: f"<blockquote><p>{self._main(30)}</p>{self._some(self._attribution)}</blockquote>",
            lambda: f'<pre><span class="{self._random.choice(_AMBIGUOUS_NAMES)}">{self._main(20, plain=True)}</span></pre>',
            lambda: f"<figure><img><figcaption>{self._main(10)}</figcaption></figure>",
            self._insert,
            self._insert,
        ]
        return "".join(
            template.format(self._main(self._wordiness))
            + (self._random.choice(extras)() if self._chance(0.2) else "")
            for _ in range(count)
        )

    def _attribution(self) -> str:
        return f"<footer>{self._main(3)}</footer>"

    def _main(self, max_words: int, plain: bool = False) -> str:
        """Generate a main-text block and record it in `blocks`. Its index prefix makes it unique within the page."""
        prefix = f"{len(self.blocks)}{self._words(3)}"
        rest = self._words(max_words) if self._chance(0.9) else ""
        rest += "copyright" if self._chance(0.03) else ""
        self.blocks.append(f"{prefix} {rest}".strip())
        if plain:
            return self.blocks[-1]
        span_template = f'<span class="{self._random.choice(["text", self._random.choice(_AMBIGUOUS_NAMES)])}">{{}}</span>'
        template = self._random.choice(
            ["{}"] * 24
            + ["<a>{}</a>"] * 3
            + [span_template] * 2
            + [f"<a>{span_template}</a>"]
        )
        inline_ad = (
            f'<span class="ad">{self._words(8)}</span>'
            if template == "{}" and self._chance(0.01)
            else ""
        )
        return f"{template.format(prefix)} {inline_ad}{rest}"

    def _insert(self) -> str:
        """Generate in-article boilerplate, identifiable by its tag, class or id, or by containing only links."""
        return self._random.choice(
            [self._advert, self._notice, self._sidebar, self._form, self._social]
        )(telling=True)

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _social(self, telling: bool = False) -> str:
        return self._part("social", self._links(2), telling and self._chance(0.7))

    def _header(self) -> str:
        title_template = self._random.choice(
            ["<h1><a>{}</a></h1>", "<h1>{}</h1>", "<a>{}</a>", "<div>{}</div>", "{}"]
        )
        return self._part(
            "header",
            title_template.format(self._words(4))
            + self._some(self._menu, lambda: self._note(12)),
        )

    def _footer(self, telling: bool = False) -> str:
        return self._part(
            "footer", self._some(lambda: self._links(2)) + self._note(25, "©"), telling
        )

    def _advert(self, telling: bool = False) -> str:
        content = self._random.choice(
            [self._note(25, "Sponsored"), f"<a>{self._words(10)}</a>"]
        )
        return self._part("advert", content, telling)

    def _notice(self, telling: bool = False) -> str:
        if self._chance(0.2):
            opening_tag = self._random.choice(
                [
                    '<p class="notice">',
                    '<p class="ad">',
                    "<p hidden>",
                    '<p><ins class="ad">',
                ]
            )
            return f"{opening_tag}{self._words(30)}</p>"
        call_to_action = self._random.choice(["", "<button>ok</button>", " <a>ok</a>"])
        return self._part("notice", self._note(40, "cookies") + call_to_action, telling)

    def _form(self, telling: bool = False) -> str:
        return self._part(
            "form", self._note(15, "Subscribe") + "<input><button>ok</button>", telling
        )

    def _sidebar(self, telling: bool = False) -> str:
        def make_teaser() -> str:
            return self._part(
                "teaser", f"<h3><a>{self._words(8)}</a></h3><p>{self._words(30)}</p>"
            )

        make_content = self._random.choice(
            [
                lambda: self._links(8),
                lambda: self._several(make_teaser),
                lambda: self._note(60),
            ]
        )
        heading = self._some(
            lambda: f"<h3>{self._saying('Related')}{self._words(3)}</h3>"
        )
        return self._part("sidebar", heading + make_content(), telling)

    def _comments(self, telling: bool = False) -> str:
        author = self._random.choice(
            [
                "<div><a>{}</a></div>",
                "<b>{}</b>",
                "<h4>{}</h4>",
                "<footer>{}</footer>",
                "",
            ]
        )
        body = self._random.choice(
            ["<p>{}</p>", "<p>{}</p>", " {}", '<div class="text"><p>{}</p></div>']
        )
        body += self._saying("<a>Reply</a>")
        comment = self._part("comment", "{}")
        max_words = self._random.choice([15, 60, 150])
        entries = self._several(
            lambda: comment.format(
                author.format(self._words(3)) + body.format(self._words(max_words))
            )
        )
        heading = self._some(
            lambda: f"<h2>{self._saying('Comments')}{self._words(2)}</h2>"
        )
        return self._part(
            "comments", heading + entries + self._some(self._form), telling
        )

    def _links(self, max_words: int) -> str:
        outer, inner = self._random.choice(
            [("<ul>{}</ul>", "<li><a>{}</a></li>"), ("{}", "<a>{}</a> | ")]
        )
        return outer.format(self._several(lambda: inner.format(self._words(max_words))))

    def _note(self, max_words: int, keyword: str = "") -> str:
        template = self._random.choice(["{}", "{}", "<p>{}</p>", "<p>{}</p><p>{}</p>"])
        return template.format(
            self._saying(keyword) + self._words(max_words), self._words(max_words)
        )

    def _saying(self, keyword: str) -> str:
        return f"{keyword} " if self._chance(self._outspoken) else ""

    def _wrapped(self, html: str) -> str:
        return self._wrapped(self._part("wrapper", html)) if self._chance(0.3) else html

    def _part(self, component: str, html: str, telling: bool = False) -> str:
        tags, class_names = _PAGE_COMPONENTS[component]
        tag = (
            self._random.choice(tags.split()) if self._chance(self._semantic) else "div"
        )
        if self._chance(self._named) or (telling and tag not in _LANDMARK_TAGS):
            attribute = "id" if self._chance(0.15) else "class"
            return f'<{tag} {attribute}="{self._random.choice(class_names.split(","))}">{html}</{tag}>'
        return f'<{tag} class="c{self._random.choice([0, self._random.randrange(1000)])}">{html}</{tag}>'

    def _some(self, *factories: Callable[[], str]) -> str:
        return "".join(
            factory()
            for factory in self._random.sample(factories, len(factories))
            if self._chance(self._busyness / 2)
        )

    def _several(self, factory: Callable[[], str]) -> str:
        return "".join(factory() for _ in range(self._random.randint(1, 6)))

    def _words(self, max_words: int) -> str:
        return " ".join(
            "x" * self._random.randint(1, 10)
            for _ in range(self._random.randint(1, max_words))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

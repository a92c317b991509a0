"""Generate labelled training pages for an unlabelled crawl by inserting its paragraphs into synthetic layouts.

Layouts vary in their regions and markup style (HTML5 landmarks, semantic class names, or neither), so that a model
also has to learn from text and structure.
"""

from html import escape
from random import Random

from tableloupe.llm.page_blocks import REGION_KEYWORDS, LABEL_ATTRIBUTE

_REGION_TO_LANDMARK = {
    "header": "header",
    "masthead": "header",
    "menu": "nav",
    "sidebar": "aside",
}
_REGION_TO_LANDMARK |= {"footer": "footer", "form": "form"}
_NEUTRAL_NAMES = "box col container grid inner page row section wrap wrapper".split()
_MAIN = f' {LABEL_ATTRIBUTE}="1"'
_NOT_MAIN = f' {LABEL_ATTRIBUTE}="0"'


class SyntheticLayout:
    """A randomly generated page, populated with text from ``paragraphs``."""

    def __init__(self, paragraphs: list[str], seed: int):
        self._paragraphs = paragraphs
        self._random = Random(seed)
        self._style = self._random.choice(
            ["landmarks", "landmarks", "names", "names", "bare", "bare"]
        )
        self._in_tables = self._style == "bare" and self._chance(0.4)
        templates = [
            "<p>{0}</p>",
            '<div class="line">{0}</div>',
            "<div><p>{0}</p></div>",
            "{0}<br><br>",
        ]
        (self._paragraph,) = self._random.choices(
            templates, [7, 1, 1, 7 if self._in_tables else 1]
        )

    def html(self) -> str:
        if self._chance(0.06):
            return f"<div{_MAIN}>{self._text() if self._chance(0.3) else self._story()}</div>"
        body = self._parts(menu=0.15, advert=0.15) + self._article()
        body += self._parts(("comments", "sidebar"), comments=0.5, sidebar=0.2)
        if self._chance(0.4):
            body = (
                f"<main>{body}</main>"
                if self._style == "landmarks"
                else self._box("content", body)
            )
        top = self._parts(
            notice=0.3, header=0.45, masthead=0.2, menu=0.8, advert=0.4, sidebar=0.2
        )
        page = (
            top
            + body
            + self._parts(
                sidebar=0.4, comments=0.2, advert=0.3, form=0.3, footer=0.8, notice=0.2
            )
        )
        if self._style != "bare" and self._chance(0.06):
            return self._random.choice(
                ["<form>{}</form>", '<div class="has-sidebar">{}</div>']
            ).format(page)
        return (
            self._box("content" if self._chance(0.15) else None, page)
            if self._chance(0.4)
            else page
        )

    def _article(self) -> str:
        templates = [
            "<h1>{}</h1>",
            "<h2>{}</h2>",
            '<h1><a href="#">{}</a></h1>',
            "<div><h1>{}</h1></div>",
            "",
        ]
        title = self._random.choices(
            templates, [10, 2, 1, 2, 12 if self._in_tables else 3]
        )[0].format(self._words(12))
        if self._style != "bare" and self._chance(0.25):
            title = self._box("header", title)
        sections = [self._story() for _ in range(self._random.choice([1, 1, 1, 2, 3]))]
        if self._chance(0.3):
            region = self._random.choice(["content", None])
            sections = [self._box(region, section) for section in sections]
        region_probs = {"menu": 0.1} | (
            {}
            if self._style == "bare"
            else {"advert": 0.2, "sidebar": 0.1, "form": 0.1}
        )
        inner_html = title + "".join(
            section + self._parts(**region_probs) for section in sections
        )
        if self._style != "bare":
            inner_html += self._parts(footer=0.15, notice=0.05, comments=0.15)
        if self._style == "landmarks":
            return f"<article{_MAIN}>{inner_html}</article>"
        return self._box("content" if self._chance(0.8) else None, inner_html, _MAIN)

    def _story(self) -> str:
        default_template = self._paragraph
        variant_prob = self._random.choice([0, 0.4])
        variants = [
            "<h2>{1}</h2><p>{0}</p>",
            "<h3>{1}</h3><p>{0}</p>",
            '<p>{1} <a href="#">{2}</a> {0}</p>',
            '<p><a href="#">{1}</a> {2}</p>',
            "<ul><li>{1}</li><li>{2}</li></ul>",
            "<ol><li>{0}</li><li>{1}</li></ol>",
            "<dl><dt>{1}</dt><dd>{0}</dd></dl>",
            "<blockquote>{0}</blockquote>",
            "<blockquote><p>{0}</p></blockquote>",
            "<pre>{0}</pre>",
            "<figure><img><figcaption>{1}</figcaption></figure>",
            "<table><tr><th>{1}</th><td>{2}</td></tr></table>",
        ]
        templates = [
            (
                self._random.choice(variants)
                if self._chance(variant_prob)
                else default_template
            )
            for _ in self._some(0, 7)
        ]
        return "".join(
            template.format(self._text(), self._words(8), self._words(4))
            for template in [default_template, *templates]
        )

    def _parts(
        self, optionally_named: tuple[str, ...] = ("menu",), **region_probs: float
    ) -> str:
        """Render boilerplate regions, including each with its given probability.

        Regions in ``optionally_named`` sometimes get no semantic tag or class, even if the page's style uses them.
        """
        regions = [
            region
            for region, probability in region_probs.items()
            if self._chance(probability)
        ]
        names = [
            None if region in optionally_named and self._chance(0.3) else region
            for region in regions
        ]
        return "".join(
            self._box(name, self._fill(region), _NOT_MAIN)
            for name, region in zip(names, regions)
        )

    def _fill(self, region: str) -> str:
        heading = self._random.choice(
            ["", "<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>"]
        ).format(self._words(3))
        prose = self._random.choice(["{}", "<p>{}</p>", '<p>{} <a href="#">{}</a></p>'])
        prose = prose.format(
            self._words(25) + "." if self._chance(0.8) else self._text(), self._words(3)
        )
        match region:
            case "menu":
                return self._links()
            case "header" | "masthead":
                template = self._random.choice(
                    ["<h1>{}</h1>", '<a href="/">{}</a>', "<div>{}</div>"]
                )
                return template.format(self._words(3)) + self._random.choice(
                    ["", prose, self._links()]
                )
            case "sidebar":
                return heading + self._random.choice(
                    [prose, self._links(), prose + self._links()]
                )
            case "footer":
                return (
                    self._random.choice(["", self._links()])
                    + self._random.choice(["", "&copy; "])
                    + prose
                )
            case "form":
                return (
                    f"{heading}<label>{self._words(5)}</label><input>"
                    + self._random.choice(["", prose])
                )
            case "comments":
                return heading + self._comments()
        return prose

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "li", "article"] if self._style == "landmarks" else ["div", "li"]
        )
        class_attr = (
            ' class="comment"' if self._style != "bare" and self._chance(0.6) else ""
        )
        templates = [
            "<p>{1}</p>",
            "<b>{0}</b><p>{1}</p>",
            '<div><a href="#">{0}</a></div><p>{1}</p>',
            "{1}",
        ]
        if self._style != "bare":
            templates.append('<h4>{0}</h4><div class="text">{1}</div>')
        template = self._random.choice(templates)
        return "".join(
            f"<{tag}{class_attr}>{template.format(self._words(2), self._text())}</{tag}>"
            for _ in self._some(1, 5)
        )

    def _links(self) -> str:
        max_words = self._random.choice([1, 2, 8])
        links = [f'<a href="#">{self._words(max_words)}</a>' for _ in self._some(2, 7)]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _box(self, region: str | None, inner_html: str, label: str = "") -> str:
        """Wrap ``inner_html`` in an element whose tag or class identifies ``region``, if the page's style allows."""
        if self._in_tables:
            return f"<table><tr><td{label}>{inner_html}</table>"
        if (
            region in _REGION_TO_LANDMARK
            and (self._style == "landmarks" or region == "form")
            and self._chance(0.85)
        ):
            return f"<{_REGION_TO_LANDMARK[region]}{label}>{inner_html}</{_REGION_TO_LANDMARK[region]}>"
        class_names = (
            REGION_KEYWORDS[region].split()
            if region and self._style != "bare"
            else _NEUTRAL_NAMES
        )
        tag = "section" if self._style == "landmarks" and self._chance(0.3) else "div"
        if label == _NOT_MAIN and "<" not in inner_html and self._chance(0.2):
            tag = "p"
        return f'<{tag} class="{self._random.choice(class_names)}"{label}>{inner_html}</{tag}>'

    def _text(self) -> str:
        return escape(self._random.choice(self._paragraphs))

    def _words(self, max_words: int) -> str:
        return " ".join(self._text().split()[: self._random.randint(1, max_words)])

    def _some(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

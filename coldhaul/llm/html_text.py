"""Linear-time extraction of visible text, title, metadata and links from HTML pages."""

import html
import re
from typing import NamedTuple

# Elements that begin a new line.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th tr ul".split()
)
# The attribute containing the target URL of each linking element.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

# Unterminated markup matches to the end of the input, which avoids expensive backtracking.
_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|template|title)(?=[\s/>])({_ATTRIBUTES})>?(.*?)(?:</\1[^>]*>?|\Z)"
    rf"|(/?[a-z][^\s/>]*)({_ATTRIBUTES})>?"
    r"|[!?][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
# No code point has this many digits, and Python rejects very long string-to-int conversions.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")


class Page(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_html(source: str) -> Page:
    """Parse a page. Its text has one line for the title and one per block, with whitespace collapsed."""
    leading_text, *tokens = _MARKUP.split(source)
    line = [leading_text]
    title = None
    metas = []
    links = []
    lines = [line]
    for raw_tag, raw_attributes, content, tag, attributes, tail_text in zip(
        *[iter(tokens)] * 6
    ):
        tag = (tag or raw_tag or "").lower()
        attributes = attributes or raw_attributes
        if tag.lstrip("/") in BLOCK_TAGS:
            lines.append(line := [])
        elif raw_tag and tag == "title" and title is None:
            title = _normalise_text(content)
        elif tag == "meta" and attributes:
            metas.append(_parse_attributes(attributes))
        elif tag in LINK_ATTRIBUTES and attributes:
            if url := _parse_attributes(attributes).get(LINK_ATTRIBUTES[tag]):
                links.append(
                    {"path": f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}", "url": url}
                )
        if tail_text:
            line.append(tail_text)
    visible_lines = [
        title,
        *(_normalise_text("".join(parts)) for parts in lines if parts),
    ]
    return Page("\n".join(filter(None, visible_lines)), title, metas, links)


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate."""
    attributes: dict[str, str] = {}
    for name, *value_groups in _ATTRIBUTE.findall(text):
        attributes.setdefault(name.lower(), _unescape_entities("".join(value_groups)))
    return attributes


def _normalise_text(text: str) -> str:
    return " ".join(_unescape_entities(text).split())


def _unescape_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )

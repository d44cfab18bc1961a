"""Tokenize HTML into a stream of tags and text in linear time, even for malformed input.

Python's built-in parser rescans the rest of the page for every unclosed tag, so one small page can stall a task. This
tokenizer follows browser behaviour instead: an unclosed tag, comment or script extends to the end of the page.
"""

from __future__ import annotations

import re
from html import unescape
from typing import Protocol

# No alternative can fail after its first few characters, so backtracking never rescans the input.
_MARKUP = re.compile(
    r"""<(?:
        (/?) ([A-Za-z][^\s/>]*) ((?: [^>=]+ | =\s*(?:"[^"]*"|'[^']*')? )*) (>?)  # a tag
      | !-- (?: -?> | .*?(?:--!?>|\Z) )                                          # a comment
      | [!?/] [^>]* >?                                                           # a declaration, or junk
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SELF_CLOSING = re.compile(r"""[\s"']?/""")
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END = {
    tag: re.compile(rf"(?ai)</{tag}[\s/>]")
    for tag in ("script", "style", "textarea", "title")
}
# Truncate references to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class HtmlHandler(Protocol):
    def start_tag(self, tag: str, attributes: dict[str, str]) -> None: ...

    def end_tag(self, tag: str) -> None: ...

    def text(self, text: str) -> None: ...


def scan_html(html: str, handler: HtmlHandler) -> None:
    """Call `handler` for each tag and text node, lowercasing names and decoding character references in text."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            handler.text(_decode_references(html[pos : match.start()]))
        pos = match.end()
        is_end_tag, name, attr_text, is_complete = match.groups()
        if not is_complete:
            continue
        tag = name.lower()
        if not is_end_tag:
            handler.start_tag(
                tag,
                {
                    key.lower(): "".join(value)
                    for key, *value in _ATTRIBUTE.findall(attr_text)
                },
            )
        if is_end_tag or _SELF_CLOSING.fullmatch(attr_text[-2:]):
            handler.end_tag(tag)
        elif tag in _RAW_TEXT_END:
            end_match = _RAW_TEXT_END[tag].search(html, pos)
            pos = end_match.start() if end_match else len(html)
            handler.text(_decode_references(html[match.end() : pos]))
    handler.text(_decode_references(html[pos:]))


def _decode_references(text: str) -> str:
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text

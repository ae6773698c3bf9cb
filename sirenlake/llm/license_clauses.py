"""Split paragraphs into clauses so that each license mentioned can be classified separately."""

import re
from collections.abc import Iterator, Mapping, Sequence

from sirenlake.llm.license_notices import NOTICE_FORMATS

# When it precedes a license, this phrase is part of the copyright line rather than a separate notice.
_ALL_RIGHTS_RESERVED = " all rights reserved"
_OTHER_LICENSE_NAME = re.compile(
    r" the(?: (?!(?:the|of|this|and|or)\b)\w+){1,4} license\b|(?<= spdx license identifier) \w+"
)
# Matches the text between license names in a list: either punctuation only, or words ending in a conjunction.
_LIST_CONTINUATION = re.compile(
    r"(?:\A| or| and)(?: (?:at your option|alternatively|also|under|terms of|the|an?))*\Z"
)
_SPDX_LINE = re.compile(rb"(SPDX-License-Identifier:).*", re.IGNORECASE)


def _tag_spdx_identifiers(line: re.Match) -> bytes:
    """Prefix each identifier in an SPDX expression with the tag, so even unknown ones are detected as license names."""
    return re.sub(rb" (?:OR|AND) ", b" " + line[1], line[0])


def _normalize_text(text: bytes) -> str:
    """Normalize text to lowercase words, each preceded by a single space."""
    return (
        re.sub(rb"[^a-z0-9]+", b" ", b" " + text.lower())
        .replace(b"licenc", b"licens")
        .rstrip()
        .decode()
    )


def _extract_license_name(template: str) -> str:
    """Extract the license name from a template, or return the template unchanged if no notice format matches."""
    for prefix, suffix in (fmt.split("{}") for fmt in NOTICE_FORMATS):
        if template.startswith(prefix) and template.endswith(suffix):
            return template.removeprefix(prefix).removesuffix(suffix)
    return template


class ClauseSplitter:
    """Splits paragraphs at license names, giving precedence to the names in each family's ``templates``."""

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        texts = [
            text for family_templates in templates.values() for text in family_templates
        ]
        names = {
            _normalize_text(name.encode())
            for name in (*templates, *map(_extract_license_name, texts))
        } - {""}
        self._known_name = re.compile(
            rf"(?:{'|'.join(sorted(names, key=len, reverse=True))})(?: license)?\b"
        )
        self._longest = max(map(len, texts))

    def of(self, paragraph: bytes) -> Iterator[tuple[str, bool]]:
        """Yield each license name with the text preceding it or its list (True), and other possible notices (False)."""
        text = _normalize_text(
            _SPDX_LINE.sub(_tag_spdx_identifiers, paragraph)
        ).replace(_ALL_RIGHTS_RESERVED, "")
        position = 0
        prefix = ""
        for match in self._names(text):
            gap = text[position : match.start()]
            position = match.end()
            if not prefix or not _LIST_CONTINUATION.search(gap):
                prefix = gap[-self._longest :].removesuffix(" the")
            yield gap, False
            yield prefix + match[0], True
            if prefix.endswith(" under") and match[0].count(" ") == 1:
                # Restore "the" and "license", which a list may include only once: "the MIT and BSD licenses".
                yield f"{prefix} the{match[0]} license", False
        yield text[position:], False

    def _names(self, text: str) -> Iterator[re.Match]:
        position = 0
        for known_match in self._known_name.finditer(text):
            yield from _OTHER_LICENSE_NAME.finditer(text, position, known_match.start())
            yield known_match
            position = known_match.end()
        yield from _OTHER_LICENSE_NAME.finditer(text, position)

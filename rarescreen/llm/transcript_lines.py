"""Extract per-line features from a raw chat transcript."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

ROLES = ("system", "user", "assistant", "tool")

# Speaker names that identify a role.
ROLE_NAMES = {
    "system": ("system", "sys", "developer"),
    "user": ("user", "human", "q", "question", "customer", "prompt", "instruction"),
    "assistant": (
        "assistant",
        "ai",
        "a",
        "answer",
        "agent",
        "bot",
        "model",
        "response",
    ),
    "tool": ("tool", "function", "observation"),
}
_ROLE_INDEX_BY_NAME = {
    name: ROLES.index(role) for role, names in ROLE_NAMES.items() for name in names
}

_SPEAKER_NAME_PATTERN = r"([^\W\d_][\w.-]{0,19}(?: [\w.-]{1,20})?)"
_MARKER_STYLES = [
    rf"{_SPEAKER_NAME_PATTERN}:(?: |$)",
    rf"#{{1,4}} ?{_SPEAKER_NAME_PATTERN}(?:: ?|$)",
    rf"\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:) ?",
    rf"\[{_SPEAKER_NAME_PATTERN}\]:?(?: |$)",
    rf"<\|?{_SPEAKER_NAME_PATTERN}\|?>:? ?",
]
_MARKER = re.compile(rf"(?:\[[\d:/ T-]{{4,20}}\] )?(?:{'|'.join(_MARKER_STYLES)})")
_LIST_ITEM = re.compile(r"\s|[-*>] |\d+[.)] ")

# NONE means no marker and STRAY a spurious match. FIRST and SECOND are speakers whose names imply no
# role. The rest name a role, either following the transcript's convention (USUAL) or not (ODD).
Marker = IntEnum(
    "Marker",
    ["NONE", "STRAY", "FIRST", "SECOND"]
    + [f"{prefix}_{role.upper()}" for prefix in ("USUAL", "ODD") for role in ROLES],
    start=0,
)
# A line directly after text is GLUED if the transcript separates turns with blank lines, else TIGHT.
Context = IntEnum("Context", ["START", "AFTER_BLANK", "TIGHT", "GLUED"], start=0)
Shape = IntEnum(
    "Shape", ["BLANK", "CODE", "LIST", "QUESTION", "SHORT", "LONG"], start=0
)


class Line(NamedTuple):
    """A line's number and text, the text without its speaker marker, and its three features."""

    number: int
    text: str
    speech: str
    marker: Marker
    context: Context
    shape: Shape


def featurize_lines(transcript: str) -> list[Line]:
    """Extract features for each line of a transcript, skipping leading blank lines."""
    texts = [text.removesuffix("\r") for text in transcript.split("\n")]
    matches, shapes = zip(*_scan(texts))
    marker_lines = [line_no for line_no, match in enumerate(matches) if match]
    num_after_blank = sum(
        shapes[line_no - 1] == Shape.BLANK for line_no in marker_lines[1:]
    )
    after_text_context = (
        Context.GLUED if 2 * num_after_blank >= len(marker_lines[1:]) else Context.TIGHT
    )
    markers = dict(
        zip(
            marker_lines,
            _classify_markers([matches[line_no] for line_no in marker_lines]),
        )
    )

    lines = []
    for line_no, (text, shape) in enumerate(zip(texts, shapes)):
        if lines:
            context = (
                Context.AFTER_BLANK
                if shapes[line_no - 1] == Shape.BLANK
                else after_text_context
            )
        elif shape != Shape.BLANK:
            context = Context.START
        else:
            continue
        marker = markers.get(line_no, Marker.NONE)
        content = text[matches[line_no].end() :] if marker > Marker.STRAY else text
        lines.append(Line(line_no, text, content, marker, context, shape))
    return lines


def _scan(texts: list[str]) -> Iterator[tuple[re.Match | None, Shape]]:
    """Yield each line's marker match (None if absent or inside a code fence) and its shape."""
    matches = [_MARKER.match(text) for text in texts]
    fence_lines = [
        line_no
        for line_no, (text, match) in enumerate(zip(texts, matches))
        if text.startswith("```", match.end() if match else 0)
    ]
    code_lines = {
        n
        for start, end in zip(fence_lines[0::2], fence_lines[1::2])
        for n in range(start + 1, end + 1)
    }
    for line_no, (text, match) in enumerate(zip(texts, matches)):
        yield (
            (None, Shape.CODE)
            if line_no in code_lines
            else (match, _classify_shape(text))
        )


def _classify_shape(text: str) -> Shape:
    if not text.strip():
        return Shape.BLANK
    if _LIST_ITEM.match(text):
        return Shape.LIST
    if text.rstrip().endswith("?"):
        return Shape.QUESTION
    return Shape.SHORT if len(text) < 120 else Shape.LONG


def _classify_markers(matches: list[re.Match]) -> Iterator[Marker]:
    """Classify markers against the most frequent style and each role's first name in that style."""
    parsed_markers = [
        (match.lastindex, match[match.lastindex].lower()) for match in matches
    ]
    style_counts = Counter(style for style, _ in parsed_markers)
    dominant_style = max(style_counts, key=style_counts.get, default=None)
    names = dict.fromkeys(
        name for style, name in parsed_markers if style == dominant_style
    )
    canonical_names = {_ROLE_INDEX_BY_NAME.get(name): name for name in reversed(names)}
    speakers = [
        name for name in names if _ROLE_INDEX_BY_NAME.get(name) != ROLES.index("system")
    ]
    uses_personal_names = bool(speakers) and speakers[0] not in _ROLE_INDEX_BY_NAME
    personal_names = (
        [name for name in speakers if name not in _ROLE_INDEX_BY_NAME][:2]
        if uses_personal_names
        else []
    )
    for style, name in parsed_markers:
        if name in _ROLE_INDEX_BY_NAME:
            role = _ROLE_INDEX_BY_NAME[name]
            is_canonical = style == dominant_style and canonical_names[role] == name
            is_canonical = is_canonical and not (
                uses_personal_names and ROLES[role] in ("user", "assistant")
            )
            yield Marker(
                (Marker.USUAL_SYSTEM if is_canonical else Marker.ODD_SYSTEM) + role
            )
        elif style == dominant_style and name in personal_names:
            yield Marker(Marker.FIRST + personal_names.index(name))
        else:
            yield Marker.STRAY

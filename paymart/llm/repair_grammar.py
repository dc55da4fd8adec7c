"""The cheapest edits that make a conversation's roles well formed.

Well formed is nothing at all, or user and assistant in turns, the user first
and the assistant last, perhaps after one system message. The grammar is in
Chomsky normal form: a symbol for each pair of places in that pattern stands for
all that may come between them, and is made of the symbols from the first place
to any other and from there to the second, or of one edited turn.

A span of turns holds for each symbol the least cost and, of equally cheap
edits, the least string of their initials. Single turns come first, with any
inserted ones before them, then spans of twice the length, and so on. As symbols
exist for every place in the pattern, it doesn't matter where a span is divided,
and spans from different tasks join just like those within one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # costs; the last one for a kept truncated turn
_PLACES = range(4)
_START, _OPENED, _ASKED, _ANSWERED = _PLACES
_NEXT = {
    (_START, "s"): _OPENED,
    (_START, "u"): _ASKED,
    (_OPENED, "u"): _ASKED,
    (_ASKED, "a"): _ANSWERED,
    (_ANSWERED, "u"): _ASKED,
}
#: For each first and second place the least (cost, edits), or None.
Cells = tuple[tuple[int, str] | None, ...]

#: Marks a turn that has to go; others are marked by their role's initial, in
#: upper case when the text is cut off.
UNUSABLE = "x"


def _least(options: Sequence[tuple[int, int, int, str]]) -> Cells:
    """Cells from (first place, second place, cost, edits)."""
    return tuple(
        min(((cost, edits) for a, b, cost, edits in options if (a, b) == (first, second)), default=None)
        for first in _PLACES
        for second in _PLACES
    )


def join(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken together."""
    found = []
    for first in (0, 4, 8, 12):
        for second in _PLACES:
            best = None
            for middle in _PLACES:
                a, b = left[first + middle], right[4 * middle + second]
                if a and b and (best is None or a[0] + b[0] <= best[0]):
                    option = (a[0] + b[0], a[1] + b[1])
                    best = option if best is None else min(best, option)
            found.append(best)
    return tuple(found)


def _insertions() -> Cells:
    """What inserting turns alone leads to, at any number of them."""
    stay = [(p, p, 0, "") for p in _PLACES]
    once = _least(stay + [(a, b, INSERT, "I") for (a, role), b in _NEXT.items() if role != "s"])
    closed = join(once, once)
    while join(closed, once) != closed:
        closed = join(closed, once)
    return closed


_INSERTED = _insertions()


def _turn(code: str) -> Cells:
    edits = [(p, p, DELETE, "D") for p in _PLACES]
    if code != UNUSABLE:
        more = TRUNCATED if code.isupper() else 0
        edits += [(a, b, KEEP + more, "K") for (a, role), b in _NEXT.items() if role == code.lower()]
        edits += [(a, b, REROLE + more, "R") for (a, role), b in _NEXT.items() if role != "s"]
    return join(_INSERTED, _least(edits))


@lru_cache(50_000)
def _short(codes: str) -> Cells:
    half = len(codes) // 2
    return join(_short(codes[:half]), _short(codes[half:])) if half else _turn(codes)


def join_all(spans: list[Cells]) -> Cells:
    """The cells of neighbouring spans, joined in pairs until one is left."""
    while len(spans) > 1:
        pairs = [join(a, b) for a, b in zip(spans[::2], spans[1::2], strict=False)]
        spans = pairs + spans[len(spans) - len(spans) % 2 :]
    return spans[0]


def parse(codes: str) -> Cells:
    """The cells of a span of one or more turns."""
    return join_all([_short(codes[i : i + 8]) for i in range(0, len(codes), 8)])


def cheapest(cells: Cells) -> tuple[int, str]:
    """Cost and edits that make a whole conversation of a span."""
    whole = join(cells, _INSERTED)
    return min(whole[_START], whole[_ANSWERED])

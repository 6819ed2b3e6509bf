"""Tell a JSON file's layout from its first value, and cut it into records or cells, inside a task."""

import io
import itertools
import json
import re
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple

BLOCK_CHARACTERS = 1 << 20

_WHITESPACE_RE = re.compile(r"[ \t\n\r]*")
# A number or an escape that the end of a block cuts short is reported no further than this from there.
_TRUNCATION_MARGIN = 16
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def split_json_document(
    file: BinaryIO, reopen: Callable[[], BinaryIO] | None = None
) -> Iterator[tuple[str, str | None]]:
    """The kind and the text of each piece of a file.

    An array gives a "record" per element, and so does a lone object, unless its members are all arrays or all objects:
    then it is a table in columns, and gives a "cell" per value. That is its row's key, a tab, and `"column":value`; of
    two cells for one row and column the later holds. Several objects are "lines", which are left unread. A file that
    is none of these, or is not UTF-8, ends with a "broken" piece.

    Only its end tells what a lone object is, so it is read twice. A file that cannot seek needs `reopen` for that.
    """

    def rewind() -> BinaryIO:
        file.seek(0)
        return file

    try:
        yield from _iter_fragments(_JsonStreamReader(file), reopen or rewind)
    except (ValueError, RecursionError):
        yield "broken", None


class _MemberInfo(NamedTuple):
    """Where a member stands in its object, the first character of its value, and how many entries that has."""

    place: int
    opening: str
    size: int


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


class _JsonStreamReader:
    """The JSON values of a file in turn. Only the one at hand is held."""

    def __init__(self, file: BinaryIO):
        self._file = io.TextIOWrapper(file, encoding="utf-8-sig", newline="")
        self._decode = json.JSONDecoder(
            parse_int=len, parse_constant=_reject_constant
        ).raw_decode
        self._text, self._at = "", 0

    def peek(self) -> str:
        """The next character that is not blank, or none at the end."""
        while True:
            self._at = _WHITESPACE_RE.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_more():
                return self._text[self._at : self._at + 1]

    def skip(self, mark: str) -> bool:
        found = self.peek() == mark
        self._at += found
        return found

    def expect(self, mark: str) -> None:
        if not self.skip(mark):
            raise ValueError(f"Expected {mark}")

    def next_value(self, opening: str = "") -> tuple[object, str]:
        """The next value and its text, which must start with `opening`."""
        if not self.peek().startswith(opening):
            raise ValueError(f"Expected {opening}")
        while True:
            try:
                value, end = self._decode(self._text, self._at)
            except json.JSONDecodeError as error:
                is_cut_off = error.pos + _TRUNCATION_MARGIN > len(
                    self._text
                ) or error.msg.startswith("Unterminated")
                if not (is_cut_off and self._read_more()):
                    raise
            else:
                text = self._text[self._at : end]
                # The start of a number is a number too, so one near the end of a block is read again with the next.
                if end + _TRUNCATION_MARGIN <= len(self._text) or not self._read_more():
                    self._at += len(text)
                    return value, text

    def keys(self) -> Iterator[int | str]:
        """Step into an array or object, and give the place or name of each entry. The caller reads its value."""
        opening = self.peek()
        self.expect(opening)
        places = itertools.count()
        goes_on = self.peek() != _CLOSING_BRACKETS[opening]
        while goes_on:
            if opening == "[":
                yield next(places)
            else:
                name, _ = self.next_value('"')
                self.expect(":")
                yield name
            goes_on = self.skip(",")
        self.expect(_CLOSING_BRACKETS[opening])

    def entries(self) -> Iterator[tuple[int | str, str]]:
        """The key and the text of each entry of an array or object."""
        return ((key, self.next_value()[1]) for key in self.keys())

    def pass_over(self) -> int:
        """Read past the next value entry by entry, and give their number."""
        if self.peek() in _CLOSING_BRACKETS:
            return sum(1 for _ in self.entries())
        self.next_value()
        return 0

    def _read_more(self) -> bool:
        rest = self._text[self._at :]
        self._text, self._at = (
            rest + self._file.read(max(BLOCK_CHARACTERS, len(rest))),
            0,
        )
        return len(self._text) > len(rest)


def _iter_fragments(
    values: _JsonStreamReader, reopen: Callable[[], BinaryIO]
) -> Iterator[tuple[str, str | None]]:
    if values.peek() == "[":
        for _ in values.keys():
            yield "record", values.next_value("{")[1]
        if values.peek():
            raise ValueError("Expected the file to end")
    elif values.peek() == "{":
        members = {
            name: _MemberInfo(place, values.peek(), values.pass_over())
            for place, name in enumerate(values.keys())
        }
        if values.peek():
            yield "lines", None
            return
        with reopen() as file:
            again = _JsonStreamReader(file)
            if {member.opening for member in members.values()} in ({"["}, {"{"}):
                yield from (("cell", cell) for cell in _iter_cells(again, members))
            else:
                yield "record", again.next_value("{")[1]
    elif values.peek():
        raise ValueError("Expected an array or an object")


def _iter_cells(
    values: _JsonStreamReader, columns: dict[str, _MemberInfo]
) -> Iterator[str]:
    if len({column.size for column in columns.values() if column.opening == "["}) > 1:
        raise ValueError("Expected arrays of one length")
    is_first = True
    for place, name in enumerate(values.keys()):
        if place != columns[name].place:
            values.pass_over()
            continue
        column = json.dumps(name)
        for key, text in values.entries():
            if is_first:
                # The first row names every column in written order, even those that have no value there.
                yield from (f"{key!a}\t{json.dumps(other)}:null" for other in columns)
                is_first = False
            yield f"{key!a}\t{column}:{text}"

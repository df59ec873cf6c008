"""Plain-text layout: blocks with margins and indentation, and tables with aligned columns."""

import re
import unicodedata
from collections import defaultdict

# These limits cap padding only. Text in larger cells or deeper nesting is never truncated.
_MAX_COLUMN_WIDTH = 80
_MAX_ROW_SPAN = 1000
_MAX_INDENT = 80
_COLUMN_GAP = 2

_WHITE_SPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")


def collapse_whitespace(text: str) -> str:
    """Collapse each run of HTML whitespace to one space, preserving non-breaking spaces."""
    return _WHITE_SPACE.sub(" ", text)


class TextFlow:
    """Builds lines of text incrementally. Adjacent margins collapse to the largest."""

    def __init__(self) -> None:
        self._lines: list[list[str]] = []
        self._indent = 0
        self._marker = ""
        self._breaks = 0
        self._space = False

    def lines(self) -> list[str]:
        """Return the rendered lines, without top or bottom margins or trailing spaces."""
        return ["".join(fragments).rstrip(" ") for fragments in self._lines]

    def margin(self, num_breaks: int) -> None:
        """Start the next text on a new line (1) or after a blank line (2)."""
        self._breaks = max(self._breaks, num_breaks)

    def line_break(self) -> None:
        """End the current line, even if it is empty."""
        self._breaks += 1

    def indent(self, marker: str) -> None:
        """Indent by the width of ``marker``, which is rendered on the next line only."""
        self._indent += len(marker)
        self._marker = (self._marker + marker)[-_MAX_INDENT:]

    def dedent(self, marker: str) -> None:
        """Undo ``indent``."""
        self._indent -= len(marker)
        self._marker = self._marker.removesuffix(marker)

    def write(self, text: str) -> None:
        """Append text, collapsing whitespace."""
        text = collapse_whitespace(text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._append(stripped)
            self._space = text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        """Append text, preserving spaces and line breaks."""
        for line_index, line in enumerate(text.split("\n")):
            self._breaks += line_index > 0
            if line:
                self._append(line)

    def _append(self, text: str) -> None:
        if self._breaks or not self._lines:
            self._lines += [[] for _ in range(self._breaks - 1) if self._lines]
            self._lines.append([self._marker.rjust(min(self._indent, _MAX_INDENT))])
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._marker, self._breaks, self._space = "", 0, False


class TableGrid:
    """A table in which each cell has its own ``TextFlow``."""

    def __init__(self) -> None:
        self._rows: list[list[tuple[int, int, TextFlow]]] = []
        self._next_column = 0
        # Tracks row spans: start column -> (end column, end row), both exclusive.
        self._tall: dict[int, tuple[int, int]] = {}

    def add_row(self) -> None:
        """Start the next row."""
        self._rows.append([])
        self._next_column = 0

    def add_cell(self, colspan: int, rowspan: int) -> TextFlow:
        """Add a cell in the next column not occupied by a row span and return its ``TextFlow``."""
        start_col = self._next_column
        row = len(self._rows)
        while start_col in self._tall and self._tall[start_col][1] > row:
            start_col = self._tall[start_col][0]
        self._next_column = start_col + colspan
        self._tall[start_col] = (start_col + colspan, row + min(rowspan, _MAX_ROW_SPAN))
        self._rows[-1].append((start_col, start_col + colspan, flow := TextFlow()))
        return flow

    def lines(self) -> list[str]:
        """Render the table as lines with left-aligned columns."""
        rows = [
            [(start_col, end_col, flow.lines()) for start_col, end_col, flow in row]
            for row in self._rows
        ]
        offsets = _column_starts([cell for row in rows for cell in row])
        lines = []
        for row in rows:
            fragments, widths = defaultdict(list), defaultdict(lambda: -_COLUMN_GAP)
            for start_col, _, cell_lines in row:
                for line_index, text in enumerate(cell_lines):
                    offset = max(offsets[start_col], widths[line_index] + _COLUMN_GAP)
                    padding = min(
                        offset - max(widths[line_index], 0), 10 * _MAX_COLUMN_WIDTH
                    )
                    fragments[line_index] += [" " * padding, text]
                    widths[line_index] = offset + _display_width(text)
            lines += ["".join(line).rstrip(" ") for line in fragments.values()]
        return lines


def _column_starts(cells: list[tuple[int, int, list[str]]]) -> dict[int, int]:
    """Compute the smallest column offsets that fit each cell within its column span."""
    spans_by_end_col = defaultdict(list)
    for start_col, end_col, lines in cells:
        width = (
            min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH)
            if lines
            else -_COLUMN_GAP
        )
        spans_by_end_col[end_col].append((start_col, width + _COLUMN_GAP))
    offsets, offset = {0: 0}, 0
    for column in sorted(spans_by_end_col):
        offset = offsets[column] = max(
            offset,
            *[offsets[start_col] + w for start_col, w in spans_by_end_col[column]],
        )
    return offsets


def _display_width(text: str) -> int:
    if text.isascii():
        return len(text)
    num_wide_chars = sum(unicodedata.east_asian_width(char) in "WF" for char in text)
    return (
        len(text)
        + num_wide_chars
        - sum(unicodedata.combining(char) > 0 for char in text)
    )

"""Single-pass parser for HTML tables and links that runs inside a Spark task.

Decoding entities requires the HTML entity table, and parsing nested tags requires a stack. Spark
has no built-in expressions for either.
"""

import re
from html import unescape
from itertools import takewhile
from typing import NamedTuple

Row = list[str | None]

# Matches a closed, text-only <td> with no colspan or rowspan, excluding the leading '<'.
_PLAIN_CELL = r"""td(?:\s[\w-]++(?<!span)="[^"<>]*+")*+\s*+>[^<]*+</td>"""
_PLAIN_TEXT = re.compile(r">([^<]*+)</")
# Matches a script or style block, a comment, consecutive plain cells, a tag or a truncated tag,
# plus the trailing text. Anything inside a quoted attribute value is treated as part of the tag.
_TOKEN = re.compile(
    rf"""<(?: (script|style)[\s/>].*?(?:</\1\s*>|\Z)
           | !--((?:[^-]++|-(?!->))*+)(?:-->)?
           | ({_PLAIN_CELL}(?:\s*+<{_PLAIN_CELL})*+)
           | (/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>
           | /?[a-z].*+ )
        ((?:[^<]++|<(?!/?[a-z]|!--|/?\Z))*+)""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))""")
_THOUSANDS = re.compile(r"[0-9]{1,3}(?:,[0-9]{3})+")
# Treat spans of a million or more as invalid, since the expanded rows would not fit in memory.
_SPAN = re.compile(r"\s*0*([1-9][0-9]{0,5})(?![0-9])")
_SECTION_TAGS = {"thead", "tbody", "tfoot", "/thead", "/tbody", "/tfoot"}
_LAYOUT_TAGS = _SECTION_TAGS | {"tr", "td", "th", "/tr", "/td", "/th"}


def _get_attribute(attributes: str, target_name: str) -> str:
    for name, *value in _ATTRIBUTE.findall(attributes):
        if name.lower() == target_name:
            return unescape("".join(value))
    return ""


class _Cell(NamedTuple):
    tag: str
    attributes: str
    pieces: list[str]

    def texts(self) -> Row:
        return [" ".join(unescape("".join(self.pieces)).split()) or None]

    def span(self, name: str) -> int:
        match = name in self.attributes.lower() and _SPAN.match(
            _get_attribute(self.attributes, name)
        )
        return int(match[1]) if match else 1


class _PlainCells(_Cell):
    """Consecutive cells without spans (the common case), with one ``pieces`` entry per cell."""

    def texts(self) -> Row:
        return [" ".join(unescape(text).split()) or None for text in self.pieces]


def _expand_spans(rows: list[list[_Cell]]) -> list[Row]:
    """Return a section's text rows, repeating each cell's text across its colspan and rowspan."""
    if "span" not in "".join([cell.attributes for row in rows for cell in row]).lower():
        return [[text for cell in row for text in cell.texts()] for row in rows]
    grid: list[dict[int, str | None]] = [{} for _ in rows]
    for row_index, cells in enumerate(rows):
        col_index = 0
        for cell in cells:
            colspan = cell.span("colspan")
            rowspan = cell.span("rowspan")
            for text in cell.texts():
                while col_index in grid[row_index]:
                    col_index += 1
                for spanned_row in grid[row_index : row_index + rowspan]:
                    for spanned_col in range(col_index, col_index + colspan):
                        spanned_row.setdefault(spanned_col, text)
    return [list(map(row.get, range(max(row, default=-1) + 1))) for row in grid]


def _strip_thousands_separators(row: Row) -> Row:
    return [
        (
            text.replace(",", "")
            if text and "," in text and _THOUSANDS.fullmatch(text)
            else text
        )
        for text in row
    ]


class Table:
    """A parsed HTML table. Nested tables contribute to its ``links`` but not to its cells."""

    def __init__(self, in_comment: bool):
        self.in_comment = in_comment
        self.closed = self.nests = False
        self._sections: list[tuple[str, list[list[_Cell]]]] = [("tbody", [])]
        self._links: list[tuple[str, list[str]]] = []
        self._row = self._cell_pieces = self._link_pieces = None
        self._unclosed_tags = 0

    def take_tag(self, tag: str, attributes: str) -> None:
        """Handle a tag, implicitly closing cells and rows and opening rows as a browser does."""
        if tag in _LAYOUT_TAGS:
            self._cell_pieces = self._link_pieces = None
            if tag in _SECTION_TAGS:
                self._sections.append((tag, []))
                self._row = None
                return
            self._unclosed_tags += -1 if tag[0] == "/" else 1
            if tag in ("tr", "/tr"):
                self._row = None
            if tag[0] != "/":
                self._open_row()
            if tag in ("td", "th"):
                self._cell_pieces = []
                self._row.append(_Cell(tag, attributes, self._cell_pieces))
        elif tag == "a":
            self._link_pieces = []
            self._links.append((attributes, self._link_pieces))
        elif tag == "/a":
            self._link_pieces = None

    def take_plain_cells(self, texts: list[str]) -> None:
        """Append a closed data cell for each string."""
        self._cell_pieces = self._link_pieces = None
        self._open_row()
        self._row.append(_PlainCells("td", "", texts))

    def _open_row(self) -> None:
        if self._row is None:
            self._row = []
            self._sections[-1][1].append(self._row)

    def take_text(self, text: str) -> None:
        """Append text to the currently open cell and link, if any."""
        if self._cell_pieces is not None:
            self._cell_pieces.append(text)
        if self._link_pieces is not None:
            self._link_pieces.append(text)

    def take_table(self, nested_table: "Table") -> None:
        """Record a closed nested table and collect its links."""
        self.nests = True
        self._links += nested_table._links

    @property
    def fault(self) -> str | None:
        """The parse error: 'cut_off', 'nested' or 'unclosed_cells', or None if well formed."""
        if not self.closed:
            return "cut_off"
        if self.nests:
            return "nested"
        return "unclosed_cells" if self._unclosed_tags else None

    @property
    def cut_in_row(self) -> bool:
        """Whether the page is truncated inside the table's last row."""
        return not self.closed and self._row is not None

    def links(self) -> list[tuple[str, str]]:
        """Return (href, text) for each link, trimming each text fragment between tags."""
        return [
            (
                _get_attribute(attributes, "href"),
                "".join(unescape(text).strip() for text in fragments),
            )
            for attributes, fragments in self._links
        ]

    def grid(self) -> tuple[list[Row], list[Row]]:
        """Return the header rows and body rows (footer last), all padded to the widest row.

        Without a ``thead``, leading rows containing only ``th`` cells are used as the header.
        """
        header, body, footer, body_cells = [], [], [], []
        for tag, rows in self._sections:
            section = {"thead": header, "tfoot": footer}.get(tag, body)
            section += _expand_spans(rows)
            if section is body:
                body_cells += rows
        if not header:
            header_rows = takewhile(
                lambda row: {cell.tag for cell in row} == {"th"}, body_cells
            )
            num_header_rows = len(list(header_rows))
            header = body[:num_header_rows]
            body = body[num_header_rows:]
        body = list(map(_strip_thousands_separators, body + footer))
        width = max(map(len, header + body), default=0)
        for row in header + body:
            row += [None] * (width - len(row))
        return header, body


def parse_tables(html: str, in_comment: bool = False) -> list[Table]:
    """Parse all tables, even unclosed ones, in document order with commented-out tables last."""
    tables, commented_tables, table_stack = [], [], []
    for _, comment, plain_cells, tag, attributes, text in _TOKEN.findall(html):
        tag = tag.lower()
        if tag == "table":
            tables.append(Table(in_comment))
            table_stack.append(tables[-1])
        elif comment and not in_comment:
            commented_tables += parse_tables(comment, in_comment=True)
        elif table_stack and tag == "/table":
            closed_table = table_stack.pop()
            closed_table.closed = True
            if table_stack:
                table_stack[-1].take_table(closed_table)
        elif table_stack and plain_cells:
            table_stack[-1].take_plain_cells(_PLAIN_TEXT.findall(plain_cells))
        elif table_stack:
            table_stack[-1].take_tag(tag, attributes)
        if text and table_stack:
            table_stack[-1].take_text(text)
    return tables + commented_tables


def parse_closed_tables(html: str) -> list[Table]:
    """Return only the tables that have a closing tag."""
    return [table for table in parse_tables(html) if table.closed]

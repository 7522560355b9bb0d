"""A lexer that extracts literal assignments from source code and configuration files.

Supports syntax shared by common languages: ``name = value`` with ``=``, ``:``, ``:=`` or ``=>``,
quoted and subscripted names, type annotations, XML elements, concatenation with ``+``, and
``$NAME`` or ``${NAME}`` variable references.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

TOKEN = re.compile(
    r"""
      <(?P<tag>[A-Za-z_][\w.:-]*+)>(?P<element>[^<>\n]++)</
    | (?<!\w)[rbfu]{0,2}(?P<string>
        "{3}(?s:.*?)"{3} | '{3}(?s:.*?)'{3}
        | (?<!\\)(?:"(?:[^"\\\n]|\\.)*+" | '(?:[^'\\\n]|\\.)*+' | `[^`\n]*+`))
    | (?P<name>\$\{\w++\} | \$?\w[\w.-]*+)
    | (?P<comparison>[=!<>]==?+ | :: | ://)
    | (?P<assign>:= | => | [=:])
    | (?P<plus>\+\s*+)
    | (?P<other>[^\s\]]|\n)
    """,
    re.VERBOSE,
)
UNQUOTED = re.compile(r"""[^\s"'`,;()\[\]{}<>]++""")
VALUE_END = re.compile(r"[ \t\r]*+(?:$|[,;#)}]|//|--?\w|\w++=)", re.MULTILINE)
REFERENCE = re.compile(r"\$(\w+)|\$?\{(\w+)\}")


@dataclass(eq=False)
class Assignment:
    """An assigned name and its value parts, each a literal span or an earlier assignment."""

    name: str
    parts: list["tuple[int, int] | Assignment"]


def _string_content_span(token: re.Match) -> tuple[int, int]:
    start, end = token.span("string")
    quote_len = 3 if end - start >= 6 and token["string"][:3] in ('"""', "'''") else 1
    return start + quote_len, end - quote_len


def _extract_name(token: re.Match) -> str:
    return (
        token.string[slice(*_string_content_span(token))]
        if token["string"]
        else token[0].strip("${}")
    )


class _AssignmentParser:
    """Parser state for one text: its tokens and the latest assignment seen for each name."""

    def __init__(self, text: str):
        self.text = text
        self.tokens = list(TOKEN.finditer(text))
        self.constants: dict[str, Assignment] = {}
        self._read_to = 0

    def kind(self, index: int) -> str | None:
        return self.tokens[index].lastgroup if 0 <= index < len(self.tokens) else None

    def target(self, index: int) -> str | None:
        """Return the target name of the assignment operator at ``index``, if any."""
        if self.kind(index - 3) == "name" and self._is_annotation(index - 2):
            return _extract_name(self.tokens[index - 3])
        has_target = self.kind(index - 1) in (
            "name",
            "string",
        ) and not self._is_annotation(index)
        return _extract_name(self.tokens[index - 1]) if has_target else None

    def _is_annotation(self, index: int) -> bool:
        has_type = self.tokens[index][0] == ":" and self.kind(index + 1) == "name"
        return has_type and self.text.startswith(" = ", self.tokens[index + 1].end())

    def value(self, index: int) -> list:
        """Parse the value starting at token ``index`` and return its parts."""
        parts, start_index = [], index
        while (part := self._operand(index)) is not None:
            parts.append(part)
            if self.kind(index + 1) != "plus":
                break
            index += 2
        return parts or self._unquoted(start_index)

    def _operand(self, index: int) -> tuple[int, int] | Assignment | None:
        if self.kind(index) == "name":
            name = _extract_name(self.tokens[index])
            return self.constants.get(name) or self.constants.get(
                name.rpartition(".")[2]
            )
        if self.kind(index) != "string":
            return None
        span = _string_content_span(self.tokens[index])
        reference = REFERENCE.fullmatch(self.text, *span)
        return self.constants.get(reference[1] or reference[2]) if reference else span

    def _unquoted(self, index: int) -> list[tuple[int, int]]:
        """Parse an unquoted literal. It must end the statement, to exclude prose and calls."""
        if (
            self.kind(index) in (None, "string")
            or self.tokens[index].start() < self._read_to
        ):
            return []
        word = UNQUOTED.match(self.text, self.tokens[index].start())
        if word is None:
            return []
        self._read_to = word.end()
        return [word.span()] if VALUE_END.match(self.text, word.end()) else []


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in source order, resolving each reference to its latest assignment."""
    parser = _AssignmentParser(text)
    for index, token in enumerate(parser.tokens):
        if token.lastgroup == "element":
            assignment = Assignment(token["tag"], [token.span("element")])
        elif token.lastgroup == "assign" and (name := parser.target(index)):
            assignment = Assignment(name, parser.value(index + 1))
        else:
            continue
        parser.constants[assignment.name] = assignment
        yield assignment

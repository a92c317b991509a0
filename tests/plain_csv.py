"""A slow, character-by-character reference CSV parser used to verify the Spark jobs."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from tableloupe.functions.csv_text import MISSING_TOKENS


@dataclass
class ParsedFile:
    header: list[str]
    records: list[list[str]]
    ends_in_quotes: bool

    @property
    def is_bad(self) -> bool:
        return self.ends_in_quotes or len(set(self.header)) < len(self.header)

    @property
    def is_malformed(self) -> bool:
        return self.is_bad or any(
            len(record) > len(self.header) for record in self.records
        )

    def values(self) -> list[dict[str, str]]:
        """Return each record's non-missing fields, keyed by column name."""
        missing_tokens = {"", *MISSING_TOKENS}
        return [
            {
                name: text
                for name, text in zip(self.header, record)
                if text not in missing_tokens
            }
            for record in self.records
        ]


def parse(text: str) -> ParsedFile:
    text = text.removeprefix("\N{BOM}")
    rows = []
    fields = [""]
    line_start = 0
    pos = 0
    in_quotes = False
    at_field_start = True
    while pos <= len(text):
        char, step = text[pos : pos + 1], 1
        if in_quotes and char:
            if text.startswith('""', pos):
                fields[-1], step = fields[-1] + '"', 2
            elif char == '"':
                in_quotes = False
            else:
                fields[-1] += char
        elif char in ("", "\n") or text.startswith("\r\n", pos):
            step = 2 if char == "\r" else 1
            if text[line_start:pos].strip(" "):
                rows.append(fields)
            fields = [""]
            line_start = pos + step
            at_field_start = True
        elif char == ",":
            fields.append("")
            at_field_start = True
        else:
            in_quotes = at_field_start and char == '"'
            fields[-1] += "" if in_quotes else char
            at_field_start = False
        pos += step
    return ParsedFile(rows[0] if rows else [], rows[1:], in_quotes)


def parse_folder(contents: Mapping[str, str]) -> dict[str, ParsedFile]:
    """Parse the top-level, non-hidden CSV files in load order."""
    names = (
        name
        for name in contents
        if name.endswith(".csv") and "/" not in name and not name.startswith(".")
    )
    return {name: parse(contents[name]) for name in sorted(names)}


def cast_value(text: str | None, data_type: str) -> object:
    if text is None or data_type == "string":
        return text
    if data_type == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    if not re.fullmatch(
        r"[-+.0-9eE]+|[-+]?(?i:inf|infinity)", text.strip(" "), re.ASCII
    ):
        return None
    try:
        value = int(text) if data_type == "bigint" else float(text)
    except ValueError:
        return None
    return value if data_type == "double" or -(2**63) <= value < 2**63 else None


def infer_type(raw_values: list[str]) -> str:
    candidates = (
        dtype
        for dtype in ("bigint", "double", "boolean")
        if all(cast_value(v, dtype) is not None for v in raw_values)
    )
    return next(candidates, "string") if raw_values else "double"


def column_texts(files: Mapping[str, ParsedFile]) -> dict[str, list[str]]:
    """Return each column's non-missing raw values, with columns in order of first appearance."""
    values_by_column = {name: [] for file in files.values() for name in file.header}
    for file in files.values():
        for record in file.values():
            for name, text in record.items():
                values_by_column[name].append(text)
    return values_by_column


def typed_rows(
    files: Mapping[str, ParsedFile], types: Mapping[str, str]
) -> list[tuple]:
    return [
        (
            path,
            row_no,
            *(
                cast_value(record.get(name), data_type)
                for name, data_type in types.items()
            ),
        )
        for path, file in files.items()
        for row_no, record in enumerate(file.values(), 1)
    ]


def scanned_rows(files: Mapping[str, ParsedFile]) -> list[tuple]:
    return [
        (
            path,
            row_no,
            [text or None for text in record]
            + [None] * (len(file.header) - len(record)),
        )
        for path, file in files.items()
        for row_no, record in enumerate(file.records, 1)
    ]


def validated_rows(
    files: Mapping[str, ParsedFile], types: Mapping[str, str], key: str
) -> list[tuple]:
    rows, nulls = [], [None] * len(types)
    for path, file in files.items():
        if file.header and (file.is_bad or key not in file.header):
            rows.append((path, 0, "bad_file", *nulls))
            continue
        for row_no, (fields, record) in enumerate(zip(file.records, file.values()), 1):
            values = {
                name: cast_value(record.get(name), data_type)
                for name, data_type in types.items()
            }
            if len(fields) > len(file.header):
                rows.append((path, row_no, "too_long", *nulls))
            elif key not in record:
                rows.append((path, row_no, "no_id", *nulls))
            elif any(
                name in record and value is None for name, value in values.items()
            ):
                rows.append((path, row_no, "bad_number", *nulls))
            else:
                rows.append((path, row_no, "ok", *values.values()))
    return rows


def write_folder(folder: Path, contents: Mapping[str, str]) -> Path:
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return folder

"""Cutting JSON text into its members without rewriting them.

A parser that binds values to columns rewrites what it reads: ``1e3`` becomes ``1000.0``, repeated keys merge, white space
goes. Where the text itself matters (values as written, rejected records as received, records in front of a fault) these
functions only find out where each member begins and ends. They accept strict JSON and nothing else.
"""

from __future__ import annotations

import json
import re
import sys
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

SPACE = re.compile(r"[ \t\n\r]*")


class Member(NamedTuple):
    """A member of an object: its key, and where its value begins and ends."""

    key: str
    start: int
    end: int


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


class _Reader(json.JSONDecoder):
    """Strict decoder that keeps numbers as text; a task builds its own."""

    def __init__(self):
        super().__init__(parse_float=str, parse_int=str, parse_constant=_refuse)

    def __reduce__(self):
        return _Reader, ()


_READER = _Reader()


def _value_end(text: str, at: int) -> int | None:
    try:
        return _READER.raw_decode(text, at)[1]
    except (ValueError, RecursionError):
        return None


def members(text: str, at: int) -> tuple[list[Member], int | None]:
    """Members of the object that opens at ``at``, and where it ends.

    The end is None when the text breaks off or can't go on; members that were whole until then are returned.
    """
    found: list[Member] = []
    at = SPACE.match(text, at + 1).end()
    if text.startswith("}", at):
        return found, at + 1
    while text.startswith('"', at):
        key_end = _value_end(text, at)
        if key_end is None:
            break
        colon = SPACE.match(text, key_end).end()
        start = SPACE.match(text, colon + 1).end()
        end = _value_end(text, start) if text.startswith(":", colon) else None
        if end is None:
            break
        found.append(Member(json.loads(text[at:key_end]), start, end))
        at = SPACE.match(text, end).end()
        if text.startswith("}", at):
            return found, at + 1
        if not text.startswith(",", at):
            break
        at = SPACE.match(text, at + 1).end()
    return found, None


def objects(text: str) -> tuple[list[Member], bool, int]:
    """Members of the objects that ``text`` strings together, whether it holds nothing else, and the number of objects."""
    found, count, at = [], 0, SPACE.match(text).end()
    while text.startswith("{", at):
        inside, end = members(text, at)
        found += inside
        if end is None:
            return found, False, count
        count, at = count + 1, SPACE.match(text, end).end()
    return found, at == len(text), count


def as_text(text: str, member: Member) -> str | None:
    """A value as text: strings without quotes, null as None, anything else as written."""
    raw = text[member.start:member.end]
    return json.loads(raw) if raw[0] == '"' else None if raw == "null" else raw


RECORD = StructType([StructField("key", StringType()), StructField("raw", StringType()),
                     StructField("names", ArrayType(StringType())), StructField("values", ArrayType(StringType()))])
FRAME = StructType([StructField("accepted", BooleanType()), StructField("records", ArrayType(RECORD))])


def _record(text: str, member: Member) -> tuple[str, str, tuple, tuple]:
    raw = text[member.start:member.end]
    fields = _READER.decode(raw)
    if not all(value is None or type(value) is str for value in fields.values()):
        fields = {field.key: as_text(raw, field) for field in members(raw, 0)[0]}
    return member.key, raw, tuple(fields), tuple(fields.values())


@F.udf(FRAME, useArrow=False)
def read_frames(text: str | None) -> tuple[bool, list[tuple]]:
    """Whether a frame is exactly one object of objects, and the records (members that are objects) read from it.

    Of another frame come the records that are whole in front of the first fault. A key that a record repeats keeps its
    last value. A frame may hold thousands of records, so frames go to Python in small groups, not in Arrow batches, whose
    size in rows would let memory grow with the length of the lines.
    """
    found, whole, count = objects(text or "")
    inner = [m for m in found if text[m.start] == "{"]
    return whole and count == 1 and len(inner) == len(found), [_record(text, m) for m in inner]


# Tasks get this module by value, so executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Small per-text helpers for wiki markup that regular expressions cannot do.

Templates nest (``{{Infobox television | x = {{Start date|2010}} }}``), so
finding the end of the first infobox needs a brace counter.  These helpers
run inside Arrow-batched pandas UDFs; Spark partitions the articles.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

INFOBOX_START = re.compile(r"\{\{\s*infobox television", re.IGNORECASE)
BRACES = re.compile(r"(\{\{|\}\})")
LINK = re.compile(r"\[\[([^\[\]|]*)(?:\|([^\[\]]*))?\]\]")
PROPERTY = re.compile(r"^\s*\|\s*([^=|]+?)\s*=(.*)$")


def first_template(text: str, start: int) -> str:
    """Text of the template opening at ``start`` up to its matching ``}}``."""
    depth = 0
    for mark in BRACES.finditer(text, start):
        depth += 1 if mark.group() == "{{" else -1
        if depth == 0:
            return text[start:mark.end()]
    return text[start:]


def drop_templates(text: str | None) -> str | None:
    """``text`` without its templates, however deeply they nest; braces without a partner stay."""
    if text is None:
        return None
    levels = [[]]
    for piece in BRACES.split(text):
        if piece == "{{":
            levels.append([])
        elif piece == "}}" and len(levels) > 1:
            levels.pop()
        else:
            levels[-1].append(piece)
    return "{{".join("".join(level) for level in levels)


def _unlink(value: str) -> str:
    return LINK.sub(lambda m: m.group(2) if m.group(2) is not None else m.group(1), value)


def infobox_properties(text: str | None) -> dict[str, str] | None:
    """Top-level ``| name = value`` properties of the first television infobox."""
    if text is None:
        return None
    m = INFOBOX_START.search(text)
    if not m:
        return None
    body = first_template(text, m.start())
    props: dict[str, str] = {}
    depth = 0
    for line in body.split("\n"):
        at_top = depth == 1
        depth += line.count("{{") - line.count("}}")
        if not at_top:
            continue
        pm = PROPERTY.match(line)
        if not pm:
            continue
        name, value = pm.group(1).strip(), _unlink(pm.group(2)).strip()
        if value.endswith("}}") and depth <= 0:
            value = value[:-2].strip()
        if value:
            props[name] = value
    return props


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def infobox_udf(texts: pd.Series) -> pd.Series:
    return texts.map(infobox_properties)


@F.pandas_udf(T.StringType())
def drop_templates_udf(texts: pd.Series) -> pd.Series:
    return texts.map(drop_templates)

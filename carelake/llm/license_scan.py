"""Licences named in texts.

One automaton looks for licence phrases in the words of a text, another for
SPDX identifier tags in its characters.  The expression after a tag, such as
`(MIT OR Apache-2.0) AND CC-BY-4.0`, is put in postfix order and evaluated:
`or` leaves a choice, `and` asks for both sides, `with` adds an exception.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that place a text under a licence, with the label reported for them.
GRANTS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Further phrases of licence notices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license v2": "gpl-2",
    "gnu general public license v3": "gpl-3",
    "version 2 of the gnu general public license": "gpl-2",
    "version 3 of the gnu general public license": "gpl-3",
    "gnu general public license as published by the free software foundation either version 2": "gpl-2",
    "gnu general public license as published by the free software foundation either version 3": "gpl-3",
    "gnu general public license as published by the free software foundation version 2": "gpl-2",
    "gnu general public license as published by the free software foundation version 3": "gpl-3",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "mit license": "mit",
    "apache license": "apache",
    "apache license 2 0": "apache-2",
    "apache license version 2 0": "apache-2",
    "apache 2 0 license": "apache-2",
    "licensed under the apache license version 2": "apache-2",
    "isc license": "isc",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "zlib license": "zlib",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "creative commons zero": "cc0",
    "cc0 1 0": "cc0",
    **{f"cc by{more} {version} 0": f"cc-by{more.replace(' ', '-')}"
       for more in ("", " nc", " sa", " nd", " nc sa", " nc nd") for version in (1, 2, 3, 4)},
    "all rights reserved": "all-rights-reserved",
}

# A label that says less than those beginning with it, if one of them is found as well.
GENERAL = ("gpl", "apache", "bsd", "cc-by", "cc-by-nc")

# Labels under which a text may be reused without asking.
OPEN = frozenset({"mit", "apache-2", "bsd", "bsd-2-clause", "bsd-3-clause", "isc", "cc0", "cc-by", "unlicense", "zlib"})

TAG = "spdx-license-identifier:"

# A to Z to lower case; ASCII other than letters and digits to spaces.
WORDS = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
LOWER = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b for b in range(256))

PRIORITY = {"or": 1, "and": 2, "with": 3}


def label(identifier: str) -> str:
    """Label of an SPDX identifier: lower case, without `-only`, `-or-later` or `+`,
    a final `.0`, or the version of a Creative Commons licence."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    return re.sub(r"-[\d.]+$", "", name) if name.startswith("cc") else re.sub(r"\.0$", "", name)


def postfix(expression: str) -> list[str] | None:
    """A licence expression in postfix order (operators in lower case), read up to
    where it ends in the text; None if it isn't one."""
    output, waiting, operand = [], [], True  # operand: an identifier must come next
    for token in re.findall(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*|[^\s]", expression):
        name = token.lower()
        if operand:
            if token == "(":
                waiting.append(token)
            elif token[0].isalnum() and name not in PRIORITY:
                output.append(token)
                operand = False
            else:
                return None
        elif name in PRIORITY:
            while waiting and PRIORITY.get(waiting[-1], 0) >= PRIORITY[name]:
                output.append(waiting.pop())
            waiting.append(name)
            operand = True
        elif token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                output.append(waiting.pop())
            waiting.pop()
        else:
            break
    if operand or "(" in waiting:
        return None
    return output + waiting[::-1]


def evaluate(order: list[str], allowed: Callable[[str], bool]) -> tuple[bool, set[str]]:
    """Whether the licences that are `allowed` satisfy an expression in postfix
    order, and the labels it names.  An exception follows its licence."""
    values: list[tuple[bool, set[str]]] = []
    for token in order:
        if token in PRIORITY:
            (right, more), (left, names) = values.pop(), values.pop()
            values.append({"or": (left or right, names | more), "and": (left and right, names | more), "with": (left, names)}[token])
        else:
            values.append((allowed(label(token)), {label(token)}))
    return values[0]


@lru_cache(maxsize=4)
def automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in phrases:
        found.add_word(phrase, phrase)
    found.make_automaton()
    return found


def scan(text: str) -> dict:
    """Words, places of the granting phrases, and labels found in one text.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case;
    a place is the number of a phrase's first word.  `reusable` tells whether the
    identifier tags allow reuse (all of them must; None without a readable tag).
    `score` is 1 with a readable tag or a granting phrase, 0.8 with a notice only."""
    raw = text.encode()
    words = raw.translate(WORDS).split()
    line = b" ".join([b"", *words, b""]).decode("latin-1")  # a character for each byte
    places, granted, noticed, verdicts = [], set(), set(), []
    word, counted = 0, 1  # words before the place `counted` in the line
    for end, phrase in automaton(tuple(f" {p} " for p in (*GRANTS, *NOTICES))).iter(line):
        phrase = phrase.strip()
        if phrase in GRANTS:
            start = end - len(phrase)
            # Matches come by their ends; one may begin a few words before the last.
            word += line.count(" ", counted, start) - line.count(" ", start, counted)
            counted = start
            places.append(word)
            granted.add(GRANTS[phrase])
        else:
            noticed.add(NOTICES[phrase])
    lower = raw.translate(LOWER).decode("latin-1")
    tags = [end + 1 for end, _ in automaton((TAG,)).iter(lower)]
    for start, following in zip(tags, [*(t - len(TAG) for t in tags[1:]), len(raw)]):
        order = postfix(raw[start:following].split(b"\n", 1)[0].decode("utf-8", "replace"))
        if order:
            permitted, names = evaluate(order, OPEN.__contains__)
            verdicts.append(permitted)
            noticed |= names
    for name in GENERAL:
        if any(other.startswith(f"{name}-") for other in noticed | granted):
            noticed.discard(name)
    return {
        "n_words": len(words), "n_places": len(places),
        "first_word": min(places, default=None), "last_word": max(places, default=None),
        "granted": sorted(granted), "labels": sorted(granted | noticed),
        "reusable": all(verdicts) if verdicts else None,
        "score": 1.0 if verdicts or granted else 0.8 if noticed else 0.0,
    }


SCHEMA = ("n_words long, n_places long, first_word long, last_word long, granted array<string>, "
          "labels array<string>, reusable boolean, score double")


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The result of `scan` for every row: key and the fields as columns.

    A null text counts as empty: no words, no labels, score 0.  Repeated rows each
    give a row; an empty table gives none."""

    @F.pandas_udf(SCHEMA)
    def run(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan(t or "") for t in texts], dtype=object)
        return found.astype({"n_words": "int64", "n_places": "int64", "first_word": "Int64", "last_word": "Int64", "reusable": "boolean", "score": float})

    return docs.select(F.col(f"`{key}`"), run(F.col(f"`{text}`")).alias("found")).select(f"`{key}`", "found.*")

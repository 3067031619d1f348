"""Recognise licences by their sentences.

A text is cut into sentences without comment marks.  Each is normalised and looked up in a map of known
licence sentences: titles, grants and "licensed under ..." with any of the names.  Sentences with parts that
vary freely are tried against patterns.  Ordered rules then match the sequence of identifiers,
so a licence that takes several sentences is named only when they follow in order.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTE = r"[\"'`“”‘’]{0,2}"
#: Identifiers of known licence sentences and the pattern that a whole normalised sentence must match.
SENTENCES = {
    "mit-name": r"(?:this (?:software|work|project|file) is )?(?:released|licensed|distributed|available) under the (?:terms of the )?mit licen[cs]e",
    "mit-title": r"(?:the )?mit licen[cs]e(?: \(mit\))?",
    "mit-grant": r"permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files .*",
    "mit-notice": r"the above copyright notice and this permission notice (?:\(including the next paragraph\) )?shall be included in all copies or substantial portions of the software",
    "as-is": rf"(?:the|this) software is provided (?:by .{{1,200}} )?{_QUOTE}as is{_QUOTE}(?:\W.*)?",
    "apache-name": rf"(?:(?:this (?:software|work|project|file) is )?(?:released|licensed|distributed|available)|the asf licen[cs]es this file to you) under the (?:terms of the )?apache licen[cs]e,? (?:version )?2(?:\.0)?(?: \(the {_QUOTE}licen[cs]e{_QUOTE}\))?",
    "apache-comply": r"you may not use this file except in compliance with the licen[cs]e",
    "apache-copy": r"you may obtain a copy of the licen[cs]e at.*",
    "gpl-name": r"(?:this (?:software|work|program|file) is )?(?:released|licensed|distributed) under the (?:terms of the )?gnu general public licen[cs]e,? (?:version |v)?(?P<version>[23])(?:\.0)?(?: or later)?",
    "gpl-free": r"(?=.*version (?P<version>[23])).{1,100} is free software[:;,]? you can redistribute it and/or modify it under the terms of (?:version [23] of )?the gnu general public licen[cs]e.*",
    "lgpl-name": r"(?:this (?:software|work|library|file) is )?(?:released|licensed|distributed) under the (?:terms of the )?gnu lesser general public licen[cs]e.*|gnu lesser general public licen[cs]e version [\d.]+, .*",
    "lgpl-free": r".{1,100} is free software[:;,]? you can redistribute it and/or modify it under the terms of (?:version [\d.]+ of )?the gnu (?:lesser|library) general public licen[cs]e.*",
    "bsd-grant": r"redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.*",
    "bsd-advertise": r"(?:\W*3\W*)?all advertising materials mentioning features or use of this software must display the following acknowledge?ment.*",
    "bsd-endorse": r"(?:\W*[34]\W*)?(?:neither )?the name of .* may (?:not )?be used to endorse or promote products derived from this software.*",
    "mpl-name": r"this source code form is subject to the terms of the mozilla public licen[cs]e, v\. ?2\.0",
    "cc-name": r"(?:.{1,200} (?:is|are) )?(?:released|licensed|available) under (?:an? |the )?(?:cc|creative commons) (?P<version>(?:by|attribution)(?:-(?:nc|sa|nd|non-?commercial|share-?alike|no-?deriv(?:ative)?s))*)(?: (?P<number>[1-4]\.\d))?(?: (?:international|unported|generic))?(?:(?: [a-z]+){0,3} licen[cs]e)?",
    "cc-zero": r"(?:.{1,200} (?:is|are) )?(?:released|licensed|available) under (?:an? |the )?(?:cc|creative commons)[ -]?(?:zero|0)(?: v?(?P<number>1\.0))?(?: universal)?(?:(?: [a-z]+){0,3} licen[cs]e)?",
    "spdx": r"\W*spdx-license-identifier: ?(?P<version>[(]*[\w.+:-]+[)]*(?: (?-i:AND|OR|WITH) [(]*[\w.+:-]+[)]*)*).*",
    "reserved": r"(?:copyright .*)?all rights reserved",
}
#: Names of licences, as ``plain_words`` leaves them; ``{}`` stands for each of the versions.
NAMES = {
    "AFL-{}": (("academic free license {}",), ("2.1", "3.0")),
    "AGPL-{}": (("gnu affero general public license {}", "affero general public license {}", "agpl {}"), ("1.0", "3.0")),
    "Apache-{}": (("apache software license {}", "apache license {}"), ("1.0", "1.1")),
    "Artistic-{}": (("artistic license {}",), ("1.0", "2.0")),
    "BSD-2-Clause": (("bsd 2 clause license", "2 clause bsd license", "simplified bsd license", "bsd 2 clause simplified license"), ("",)),
    "BSD-3-Clause": (("bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license", "revised bsd license"), ("",)),
    "BSL-{}": (("boost software license {}",), ("1.0",)),
    "CDDL-{}": (("common development and distribution license {}", "common development and distribution license cddl {}"), ("1.0", "1.1")),
    "CPL-{}": (("common public license {}",), ("1.0",)),
    "ECL-{}": (("educational community license {}",), ("1.0", "2.0")),
    "EPL-{}": (("eclipse public license {}",), ("1.0", "2.0")),
    "EUPL-{}": (("european union public license {}", "european union public license eupl {}", "eupl {}"), ("1.0", "1.1", "1.2")),
    "GFDL-{}": (("gnu free documentation license {}",), ("1.1", "1.2", "1.3")),
    "ISC": (("isc license", "isc license isc"), ("",)),
    "LPPL-{}": (("latex project public license {}", "lppl {}"), ("1.0", "1.1", "1.2", "1.3a", "1.3c")),
    "MPL-{}": (("mozilla public license {}", "mpl {}"), ("1.0", "1.1", "2.0")),
    "MS-PL": (("microsoft public license", "microsoft public license ms pl"), ("",)),
    "MS-RL": (("microsoft reciprocal license", "microsoft reciprocal license ms rl"), ("",)),
    "NCSA": (("university of illinois ncsa open source license",), ("",)),
    "ODbL-{}": (("open database license {}", "open data commons open database license {}", "odc open database license odbl {}"), ("1.0",)),
    "ODC-By-{}": (("open data commons attribution license {}",), ("1.0",)),
    "OFL-{}": (("sil open font license {}",), ("1.0", "1.1")),
    "OSL-{}": (("open software license {}",), ("1.0", "2.0", "2.1", "3.0")),
    "PDDL-{}": (("open data commons public domain dedication and license {}",), ("1.0",)),
    "PostgreSQL": (("postgresql license",), ("",)),
    "PSF-{}": (("psf license {}", "python software foundation license {}"), ("2.0",)),
    "QPL-{}": (("q public license {}",), ("1.0",)),
    "Unlicense": (("unlicense",), ("",)),
    "UPL-{}": (("universal permissive license {}", "universal permissive license upl {}"), ("1.0",)),
    "WTFPL": (("do what the fuck you want to public license", "do what the fuck you want to public license 2", "wtfpl"), ("",)),
    "Zlib": (("zlib license", "zlib libpng license"), ("",)),
    "ZPL-{}": (("zope public license {}", "zope public license zpl {}"), ("2.0", "2.1")),
}
#: Sentences that grant a licence without naming it.
GRANTS = {
    "0BSD": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",),
    "BSL-1.0": (
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying"
        " documentation covered by this license the software to use reproduce display distribute execute and transmit the software and"
        " to prepare derivative works of the software and to permit third parties to whom the software is furnished to do so all"
        " subject to the following",),
    "ISC": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided"
        " that the above copyright notice and this permission notice appear in all copies",
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided"
        " that the above copyright notice and this permission notice appear in all copies"),
    "PostgreSQL": (
        "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a"
        " written agreement is hereby granted provided that the above copyright notice and this paragraph and the following two"
        " paragraphs appear in all copies",),
    "Unlicense": (
        "this is free and unencumbered software released into the public domain",),
    "Zlib": (
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and"
        " redistribute it freely subject to the following restrictions",),
}
#: Short forms of the conditions that Creative Commons licences are named by.
_CONDITIONS = (
    (re.compile(r"attribution", re.I), "by"), (re.compile(r"non-?commercial", re.I), "nc"),
    (re.compile(r"share-?alike", re.I), "sa"), (re.compile(r"no-?deriv(?:ative)?s", re.I), "nd"),
)
#: What a text says that grants nothing.  It does not count beside a licence, whose notice often opens with it.
RESERVED = "All-Rights-Reserved"
#: Rules in order of precedence: the licence, with groups of its sentences filled in, and the sentences in a row it takes.
RULES = (
    ("{version}", ("spdx",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-advertise", "bsd-endorse", "as-is")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-endorse", "as-is")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "as-is")),
    ("MIT", ("mit-title", "mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-name",)),
    ("Apache-2.0", ("apache-name", "apache-comply", "apache-copy")),
    ("Apache-2.0", ("apache-name",)),
    ("GPL-{version}.0", ("gpl-free",)),
    ("GPL-{version}.0", ("gpl-name",)),
    ("LGPL", ("lgpl-free",)),
    ("LGPL", ("lgpl-name",)),
    ("MPL-2.0", ("mpl-name",)),
    ("CC-{version}-{number}", ("cc-name",)),
    ("CC0-{number}", ("cc-zero",)),
    (RESERVED, ("reserved",)),
)


def plain_words(sentence: str) -> str:
    """Lower-case words and numbers alone, without links, dates, "version" and a closing ".0"."""
    words = _NOISE.sub(" ", sentence.lower().replace("licence", "license"))
    return _ZERO.sub("", " ".join(words.split())).removeprefix("the ")


_MONTH = "(?:january|february|march|april|may|june|july|august|september|october|november|december)"
_NOISE = re.compile(rf"https?://\S+|\b(?:\d{{1,2}} )?{_MONTH} (?:\d{{1,2}},? )?\d{{4}}\b|\bv(?:ersion)?\.?\s*(?=\d)|\.(?!\d)|[^\w.]+")
_ZERO = re.compile(r"(?<=\d)\.0\b")
#: What comes before and after the name in a sentence that puts something under a licence.
_UNDER = re.compile(
    r"(?:.* )?(?:released|licensed|distributed|(?:made )?available|covered|modify it|modify this \w+) under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?")
_ISSUED = re.compile(r" as published by the free software foundation(?: either)?(?= [\d.]+ )")
_TAIL = re.compile(r"(?<=\d)(?: of the license.*| or (?:at your option )?(?:any )?later.*| as published by.*| which .*| the license| only)$")


def _sentence_map() -> dict[str, tuple[str, dict[str, str]]]:
    """Identifier and groups of each known sentence; licences with patterns of their own keep those identifiers."""
    known = {plain_words(name.format(v)): (licence.format(v), {}) for licence, (names, versions) in NAMES.items() for name in names for v in versions}
    known |= {plain_words(grant): (licence, {}) for licence, grants in GRANTS.items() for grant in grants}
    for v in ("1", "2", "3"):
        known[f"gnu general public license {v}"] = ("gpl-name", {"version": v})
    for v in ("2", "2.1", "3"):
        known[f"gnu lesser general public license {v}"] = known[f"gnu library general public license {v}"] = ("lgpl-name", {})
    known["apache license 2"] = ("apache-name", {})
    for conditions in ("", " noncommercial", " noncommercial sharealike", " noncommercial noderivatives", " sharealike", " noderivatives"):
        for v, place in (("4.0", " international"), ("3.0", " unported"), ("2.5", " generic"), ("2.0", " generic")):
            title = plain_words(f"attribution{conditions} {v}{place}")
            for sentence in (title, f"creative commons {title}", f"creative commons {title} public license", f"creative commons {title} license"):
                known[sentence] = ("cc-name", {"version": f"attribution{conditions.replace(' ', '-')}", "number": v})
    known["cc0 1 universal"] = known["creative commons legal code cc0 1 universal"] = ("cc-zero", {"number": "1.0"})
    return known


_MAP = _sentence_map()
#: Licences known by the map alone; the disclaimer after a grant belongs to it.
_MAPPED = sorted({name for name, _ in _MAP.values()} - SENTENCES.keys())
_ALL_RULES: dict[str, list[tuple[str, tuple[str, ...]]]] = {}
for _licence, _rule in (*RULES, *((n, (n, "as-is")) for n in _MAPPED), *((n, (n,)) for n in _MAPPED)):
    _ALL_RULES.setdefault(_rule[0], []).append((_licence, _rule))
_KNOWN = [(name, re.compile(pattern, re.I)) for name, pattern in SENTENCES.items()]
#: Every known sentence holds one of these, so that other text is passed over quickly.
_HINT = re.compile(r"licen[cs]e|permi|software|redistribut|reserved|endorse|\bcc(?:\b|0)|\bcommons\b", re.I)
#: Sentences end at a full stop or semicolon before white space and a capital, digit or quote, and at blank or complete lines.
#: The "v." of a version ends none; the Apache notice joins two sentences by a semicolon.
_END = re.compile(r"(?<=[.!?;])(?<!\bv\.)\s+(?=[A-Z0-9\"'“(])|(?<=;)\s+(?=you may not use)|\n\s*\n|(?<=[.!?])(?<!\bv\.)\s*\n")
#: Comment marks that frame a licence in source code, at the start or end of a line.
_FRAME = re.compile(r"^[ \t]*(?:[#*/;!<>-]+(?:[ \t]+|$))+|[ \t]*\*/[ \t]*$", re.M)


def normalise(sentence: str) -> str:
    """Single spaces and no closing punctuation."""
    return " ".join(sentence.split()).strip(" .;!")


def _short(conditions: str) -> str:
    for pattern, short in _CONDITIONS:
        conditions = pattern.sub(short, conditions)
    return conditions.upper()


def look_up(sentence: str) -> tuple[str, dict[str, str]] | None:
    """Identifier and named groups of a licence sentence, by the map and then by the patterns."""
    words = plain_words(sentence)
    if words in _MAP:
        return _MAP[words]
    under = _UNDER.match(words)
    if under and " not " not in under[0]:
        name = _TAIL.sub("", _ISSUED.sub("", words[under.end():]))
        if name in _MAP:
            return _MAP[name]
    plain = normalise(sentence)
    return next(((name, m.groupdict()) for name, p in _KNOWN if (m := p.fullmatch(plain))), None)


def known_sentences(text: str) -> list[tuple[str, dict[str, str]]]:
    """Identifier and named groups of each known licence sentence, in order."""
    found = []
    if _HINT.search(text):
        for sentence in _END.split(_FRAME.sub("", text)):
            if _HINT.search(sentence):
                known = look_up(sentence)
                if known:
                    found.append(known)
    return found


def licences(text: str | None) -> tuple[list[str], list[str]]:
    """Licences in order of appearance, each once, and the identifiers of sentences that no rule took.

    An SPDX expression gives each of its licences, an exception staying with its own.
    """
    found = known_sentences(text or "")
    names, rest, at = [], [], 0
    while at < len(found):
        for licence, rule in _ALL_RULES.get(found[at][0], ()):
            part = found[at:at + len(rule)]
            if tuple(name for name, _ in part) == rule:
                groups = {k: _short(v) if "CC" in licence else v for _, g in part for k, v in g.items() if v}
                name = licence.format_map({"version": "", "number": ""} | groups).rstrip("-")
                names += re.split(r" (?:AND|OR) ", re.sub("[()]", "", name)) if rule == ("spdx",) else [name]
                at += len(rule)
                break
        else:
            rest.append(found[at][0])
            at += 1
    granted = [name for name in names if name != RESERVED]
    return list(dict.fromkeys(granted or names)), rest


def _scan(texts: pa.Array) -> pa.Array:
    names, rest = zip(*(licences(t.as_py()) for t in texts)) if len(texts) else ((), ())
    words = pa.list_(pa.string())
    return pa.StructArray.from_arrays([pa.array(names, words), pa.array(rest, words)], ["licences", "unmatched"])


def scan_licences(text: Column) -> Column:
    """Struct of ``licences`` and ``unmatched`` licence sentences of each text; empty lists for null or empty texts."""
    return F.arrow_udf(_scan, "struct<licences:array<string>, unmatched:array<string>>").asNondeterministic()(text)

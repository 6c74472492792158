"""Recognition of licence notices, sentence by sentence.

Texts are compared without case, punctuation and line breaks.  Each known
sentence has an identifier; a licence is an ordered sequence of identifiers.
Where several licences begin at one sentence, the longest sequence is reported.
Names of holders may be anything.  Short notices ("... is licensed under the
MIT License, see ...") are read as a verb followed by names of licences.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

HOLDER = r"(?:\S+ ){1,20}?"

# Sentences of public licence texts, in lower case without punctuation.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software",
    "apache2-text": "apache license version 2 0 january 2004",
    "apache2-use": "you may not use this (?:file|software|work|project) except in compliance with the license",
    "apache2-copy": "you may obtain a copy of the license at https? www apache org licenses license 2 0",
    "gnu-no-warranty": rf"(?:this|the) {HOLDER}is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advert": "all advertising materials mentioning features or use of this software must display the following acknowledge?ment",
    "bsd-endorse": rf"(?:neither the names? of {HOLDER}nor the names? of {HOLDER}may|the names? of {HOLDER}may not) be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted(?! provided)",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc0-text": "cc0 1 0 universal",
    "cc0-waiver": rf"to the extent possible under law {HOLDER}(?:has|have) waived all copyright and related or neighboring rights to",
    "mpl2-text": "mozilla public license version 2 0 1 definitions",
    "mpl2-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl1.1-notice": "the contents of this file are subject to the mozilla public license version 1 1",
    "zlib": "altered source versions must be plainly marked as such and must not be misrepresented as being the original software",
    "boost": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
}

# Licences by the sentences that state them, in order.
RULES = [
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["notice Apache-2.0", "apache2-use", "apache2-copy"]),
    ("Apache-2.0", ["apache2-text"]),
    ("Apache-2.0", ["apache2-text", "notice Apache-2.0", "apache2-use", "apache2-copy"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-text"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("MPL-2.0", ["mpl2-text"]),
    ("MPL-2.0", ["mpl2-text", "mpl2-notice"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("MPL-1.1", ["mpl1.1-notice"]),
    ("Zlib", ["zlib"]),
    ("BSL-1.0", ["boost"]),
]

# Licences by the names that short notices use.
NAMES = {
    "MIT": "(?:mit|expat)",
    "Apache-2.0": "apache(?: software)?(?: license)?(?: version| v)? (?:v?2)(?: 0)?",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "ISC": "isc",
    "Unlicense": "unlicense",
    "CC0-1.0": "(?:creative commons )?(?:cc0|zero)(?: v?1 0)?(?: universal)?",
    "MPL-1.1": "(?:mozilla public license|mpl)(?: mpl)?(?: version| v)? v?1 1",
    "MPL-2.0": "(?:mozilla public license|mpl)(?: mpl)?(?: version| v)? v?2(?: 0)?",
    "EPL-1.0": "(?:eclipse public license|epl)(?: version| v)? v?1 0",
    "EPL-2.0": "(?:eclipse public license|epl)(?: version| v)? v?2 0",
    "BSL-1.0": "boost software license(?: version)?(?: 1 0)?",
    "Zlib": "zlib",
}

# The GNU licences, each version alone or with all later ones.
LATER = r"(?: \+| or(?: at your option)?(?: any)? (?:later|newer)(?: versions?)?)"
for short, long, versions in (
    ("GPL", "general public license", {"2.0": "june 1991", "3.0": "29 june 2007"}),
    ("LGPL", "(?:lesser|library) general public license", {"2.0": "june 1991", "2.1": "february 1999", "3.0": "29 june 2007"}),
    ("AGPL", "affero general public license", {"3.0": "19 november 2007"}),
):
    for version, date in versions.items():
        major, minor = version.split(".")
        number = f"{major} {minor}" if minor != "0" else f"{major}(?: 0)?(?! 1)"
        name = f"(?:gnu )?(?:{long}|{short.lower()})(?: {short.lower()})?(?: version| v)? ?v?{number}"
        terms = rf"is free software you can redistribute it and or modify it under the terms of the gnu {long}"
        published = "as published by the free software foundation"
        one = rf"(?:{terms} {published} (?:either )?version {number}(?: of the license)?|{terms} version {number} {published})"
        text, grant = f"{short}-{version} text", f"{short}-{version} grant"
        SENTENCES[text] = f"gnu {long} version {number} {date}"
        for suffix, later in (("only", f"(?!(?: of the license)?{LATER})"), ("or-later", LATER)):
            licence = f"{short}-{version}-{suffix}"
            NAMES[licence] = f"{name}(?: only)?{later}"
            SENTENCES[f"{grant} {suffix}"] = rf"(?:(?:this|the) {HOLDER})?{one}{later}"
            RULES += [(licence, [f"{grant} {suffix}"]), (licence, [f"{grant} {suffix}", "gnu-no-warranty"])]
            # The full text ends with a sample of the notice.
            RULES.append((f"{short}-{version}-only", [text, f"{grant} {suffix}", "gnu-no-warranty"]))
        RULES.append((f"{short}-{version}-only", [text]))

for code, long in {
    "BY": "attribution", "BY-SA": "attribution share ?alike", "BY-ND": "attribution no ?deriv(?:ative)?s",
    "BY-NC": "attribution non ?commercial", "BY-NC-SA": "attribution non ?commercial share ?alike",
    "BY-NC-ND": "attribution non ?commercial no ?deriv(?:ative)?s",
}.items():
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        words = f"(?:(?:cc|creative commons) {code.lower().replace('-', ' ')}|(?:creative commons|cc) {long})"
        NAMES[f"CC-{code}-{version}"] = f"{words}(?: license)?(?: version| v)? {version.replace('.', ' ')}(?: international| unported| generic)?"

RULES += [(licence, [f"notice {licence}"]) for licence in NAMES]

CUES = re.compile(r"licen[sc]e|permission|redistribut|public domain|free software|under law|altered source", re.IGNORECASE)
ENDS = re.compile(r"[.!?:;]+(?=\s|$)|\n")
WORDS = re.compile(r"[^\W_]+|(?<=\d)\+")
# Sentences with a free part are searched only in texts that hold their fixed one.
FIXED = ("is free software you can redistribute", "in the hope that it will be useful", "used to endorse or promote", "waived all copyright")
KNOWN = [
    (name, next((words for words in FIXED if words in pattern), ""), re.compile(rf"(?<!\S){pattern}(?!\S)"))
    for name, pattern in SENTENCES.items()
]
NAMED = [(licence, re.compile(rf"{pattern}(?: licen[sc]e)?(?!\S)")) for licence, pattern in NAMES.items()]
NOTICE = re.compile(
    r"(?<!\S)(?:(?:licensed|released|distributed|published|provided|available|offered) under (?:either (?:of )?)?(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
    r"|(?:spdx )?licen[sc]e identifier |licen[sc]e (?=\S+(?: \S+){0,5}))"
)
# What may stand before the verb of a notice, from the start of its sentence.
SUBJECT = re.compile(r"(?:(?!(?:not?|none|nothing|never|if|that|which|when|unless|was|were)\b)\S+ ){1,8}?(?:is|are) (?:(?:dual|also|hereby|made|freely|free|open source|and) ){0,3}")
DENIED = re.compile(r"(?<!\S)(?:not|never|no longer|nothing \S+|none \S+)(?: \S+)? $")
ENDINGS = frozenset("see with you and as by for unless except copyright full refer which or please a the in c http https".split())


def _notices(words: str, starts: list[int]) -> Iterator[tuple[str, int, int]]:
    """Licences named in short notices, with the first and last character of each."""
    sentence_starts = set(starts)
    for m in NOTICE.finditer(words):
        start = m.start()
        opening = starts[bisect_right(starts, start) - 1]
        if DENIED.search(words[max(0, start - 40) : start]):
            continue
        if opening == start and opening:  # The line may have been broken before the verb.
            before = starts[bisect_right(starts, start) - 2]
            opening = before if SUBJECT.fullmatch(words[before:start]) else start
        if opening < start and not SUBJECT.fullmatch(words[opening:start]):
            continue
        listed = m[0].startswith(("licen", "spdx")) and " under " not in m[0]
        at, found = m.end(), []
        while names := [(n.end(), licence) for licence, pattern in NAMED if (n := pattern.match(words, at))]:
            end, licence = max(names)
            found.append((licence, opening if not found else at, end))
            more = re.compile(r" (?:and|or) (?:the )?").match(words, end)
            at = more.end() if more else len(words)
        if found:
            end = found[-1][2]
            ends = end == len(words) or end + 1 in sentence_starts
            if ends or (not listed and words[end + 1 :].split(" ", 1)[0] in ENDINGS):
                yield from found


def sentence_ids(text: str) -> list[tuple[str, int, int]]:
    """Known sentences in order: identifier, and the first and last of the text's sentences that it covers."""
    parts = [" ".join(WORDS.findall(part.lower())) for part in ENDS.split(text)]
    parts = [part for part in parts if part]
    starts, at = [], 0
    for part in parts:
        starts.append(at)
        at += len(part) + 1
    words = " ".join(parts)
    found = [(m.start(), m.end(), name) for name, fixed, pattern in KNOWN if fixed in words for m in pattern.finditer(words)]
    found += [(start, end, f"notice {licence}") for licence, start, end in _notices(words, starts)]
    sentence = lambda place: bisect_right(starts, place) - 1
    return [(name, sentence(start), sentence(end - 1)) for start, end, name in sorted(found)]


def licences_in(text: str) -> list[tuple[str, int, int]]:
    """Licences stated in a text, with the first and last sentence of each notice."""
    if not CUES.search(text):
        return []
    ids = sentence_ids(text)
    names = [name for name, _, _ in ids]
    found, i = [], 0
    while i < len(ids):
        matches = [(len(rule), licence) for licence, rule in RULES if names[i : i + len(rule)] == rule]
        size, licence = max(matches, key=lambda m: m[0], default=(1, None))
        if licence:
            found.append((licence, ids[i][1], ids[i + size - 1][2]))
        i += size
    return found


def find_licences(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``licences``, each with its first and last sentence.

    Null, empty and unlicensed texts have an empty list; repeated rows are scanned one by one.
    """
    item = pa.struct([("licence", pa.string()), ("first_sentence", pa.int32()), ("last_sentence", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [dict(zip(("licence", "first_sentence", "last_sentence"), one)) for one in licences_in(text or "")]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(item))], ["doc_id", "licences"])

    schema = "doc_id long, licences array<struct<licence: string, first_sentence: int, last_sentence: int>>"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)

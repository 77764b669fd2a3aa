"""Licence scan: ordered signature rules over a text's words.

Every licence has a pattern for its name; every template turns a name into a rule with a
priority. Other rules know how licences word their own terms. Rules run only on texts that
hold one of their keywords. Where detections overlap,
one that lies within another of higher priority, or within a longer one of the same, is
dropped. Plain phrases are looked up beside the rules and always count.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeferry.llm.common import ship_code
from lakeferry.llm.pretokens import batches

#: Words that must stand one after another, and the label they give.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: label; pattern of the name, over lower-case words separated by single spaces.
NAMES = r"""
0bsd; (?:0bsd|bsd zero clause|zero clause bsd)
aal; attribution assurance
afl-3; academic free(?: license)?(?: v| version)? ?3(?: 0)?
afl; academic free
agpl-3-only; agpl 3 0 only
agpl-3; (?:gnu )?affero general public(?: license)?(?: v| version)? ?3(?: 0)?(?: or later)?
agpl-3; agpl ?v?3(?: 0)?(?: or later)?
agpl; (?:gnu )?affero general public
apache-1.1; apache(?: software)?(?: license)?(?: version)? 1 1
apache-2; apache(?: software)?(?: license)?(?: v| version)? ?2(?: 0)?
apache; apache(?: software)?
apsl-2; apple public source(?: license)?(?: version)? ?2?(?: 0)?
artistic-1; artistic(?: license)?(?: version)? 1(?: 0)?
artistic-2; artistic(?: license)?(?: version)? 2(?: 0)?
artistic; artistic
beerware; beer ?ware
blueoak-1; blue oak model(?: license)?(?: 1 0 0)?
bsd-2-clause; (?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd|freebsd)
bsd-3-clause; (?:bsd 3 clause|(?:3|three) clause bsd|new bsd|revised bsd|modified bsd)
bsd-4-clause; (?:bsd 4 clause|(?:4|four) clause bsd|original bsd)
bsd; bsd(?: style)?
bsl-1; boost software(?: license)?(?: version)?(?: 1 0)?
busl-1.1; business source(?: license)?(?: 1 1)?
cc0-1; cc0(?: 1 0)?(?: universal)?
cc0-1; creative commons (?:zero|cc0)(?: 1 0)?(?: universal)?
cc-by-nc-nd; cc by nc nd(?: [1-4] [05])?
cc-by-nc-nd; creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?
cc-by-nc-sa; cc by nc sa(?: [1-4] [05])?
cc-by-nc-sa; creative commons attribution non ?commercial share ?alike
cc-by-nc; cc by nc(?: [1-4] [05])?
cc-by-nc; creative commons attribution non ?commercial
cc-by-nd; cc by nd(?: [1-4] [05])?
cc-by-nd; creative commons attribution no ?deriv(?:ative)?s?(?: works)?
cc-by-sa; cc by sa(?: [1-4] [05])?
cc-by-sa; creative commons attribution share ?alike
cc-by; cc by(?: [1-4] [05])?
cc-by; creative commons attribution
cc; creative commons
cddl-1.1; common development and distribution(?: license)?(?: version)? 1 1
cddl-1; common development and distribution
cecill-2.1; cecill(?: free software(?: license agreement)?)?(?: v| version)? ?2 1
cecill; cecill(?: [bc])?
cpal-1; common public attribution
cpl-1; common public(?: license)?(?: version)?(?: 1 0)?
ecl-2; educational community(?: license)?(?: version)? ?2?(?: 0)?
efl-2; eiffel forum(?: license)?(?: version)? ?2?
epl-1; eclipse public(?: license)?(?: v| version)? ?1(?: 0)?
epl-2; eclipse public(?: license)?(?: v| version)? ?2(?: 0)?
epl; eclipse public
eupl-1.2; european union public(?: licence)?(?: v| version)? ?1 2
eupl; european union public
gfdl-1.3; (?:gnu )?free documentation(?: license)?(?: version)? 1 3
gfdl; (?:gnu )?free documentation
gpl-1; (?:gnu )?general public(?: license)?(?: v| version)? ?1(?: 0)?
gpl-2; (?:gnu )?general public(?: license)?(?: v| version)? ?2(?: 0)?(?: or later)?
gpl-2; (?:gnu )?gpl ?v?2(?: 0)?(?: or later)?
gpl-3; (?:gnu )?general public(?: license)?(?: v| version)? ?3(?: 0)?(?: or later)?
gpl-3; (?:gnu )?gpl ?v?3(?: 0)?(?: or later)?
gpl; (?:gnu )?general public
gpl; (?:gnu )?gpl
hpnd; historical permission notice(?: and disclaimer)?
ipl-1; ibm public
isc; isc
json; json
lgpl-2.1; (?:gnu )?lesser general public(?: license)?(?: v| version)? ?2 1(?: or later)?
lgpl-2.1; (?:gnu )?lgpl ?v?2 1(?: or later)?
lgpl-2; (?:gnu )?library general public(?: license)?(?: v| version)? ?2?(?: 0)?
lgpl-3; (?:gnu )?lesser general public(?: license)?(?: v| version)? ?3(?: 0)?(?: or later)?
lgpl-3; (?:gnu )?lgpl ?v?3(?: 0)?(?: or later)?
lgpl; (?:gnu )?lesser general public
lgpl; (?:gnu )?lgpl
lppl-1.3c; latex project public(?: license)?(?: version)?(?: 1 3c)?
mit-0; mit (?:0|no attribution)
mit; (?:mit|expat|x11)(?: style)?
mpl-1.1; mozilla public(?: license)?(?: v| version)? ?1 1
mpl-2; mozilla public(?: license)?(?: v| version)? ?2(?: 0)?
mpl-2; mpl ?v?2(?: 0)?
mpl; mozilla public
ms-pl; microsoft public
ms-rl; microsoft reciprocal
mulanpsl-2; mulan p(?:ermissive )?s(?:oftware )?l?(?: v| version)? ?2
ncsa; (?:university of illinois )?ncsa(?: open source)?
odbl-1; open (?:data commons )?(?:open )?database
odc-by-1; open data commons attribution
ofl-1.1; (?:sil )?open font(?: license)?(?: version)?(?: 1 1)?
openssl; openssl
osl-3; open software(?: license)?(?: v| version)? ?3?(?: 0)?
php-3; php(?: license)?(?: version)? ?3?(?: 01?)?
postgresql; postgresql
psf-2; python(?: software foundation)?(?: license)?(?: version)? ?2?
qpl-1; q public
ruby; ruby
sleepycat; sleepycat
sspl-1; server side public(?: license)?(?: v| version)? ?1?
unicode; unicode(?: inc)?
unlicense; (?:the )?unlicense
upl-1; universal permissive
vim; vim
w3c; w3c(?: software(?: notice and)?)?
wtfpl; do what the \w+ you want to(?: public)?
wtfpl; wtfpl
zlib; zlib(?: libpng)?
zpl-2.1; zope public(?: license)?(?: version)? ?2?(?: 1)?
"""

#: What a licence says itself: label; the words it opens with; pattern of what must follow.
WORDINGS = r"""
0bsd; permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
apache-1.1; redistribution and use in source and binary forms; .{0,1500}?\bend user documentation included with the redistribution
bsd; redistribution and use in source and binary forms
bsd-2-clause; redistribution and use in source and binary forms; .{0,1500}?\bprovided with the distribution this software is provided
bsd-3-clause; redistribution and use in source and binary forms; (?:(?!all advertising materials|end user documentation).){0,1800}?\b(?:neither the names?|the names? of the authors?)
bsd-4-clause; redistribution and use in source and binary forms; .{0,1800}?\ball advertising materials mentioning
bsl-1; permission is hereby granted free of charge to any person or organization obtaining a copy of the software
hpnd; permission to use copy modify and distribute this software and its documentation for any purpose
isc; permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted; provided that
isc; permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted
json; permission is hereby granted free of charge; .{0,1200}?\bshall be used for good not evil
mit; permission is hereby granted free of charge to any person obtaining a copy of this software
mit-0; permission is hereby granted free of charge; .{0,600}?\bfurnished to do so the software is provided
ncsa; permission is hereby granted free of charge; .{0,200}?\bto deal with the software
unlicense; this is free and unencumbered software released into the public domain
zlib; this software is provided as is without any express or implied warranty in no event will the authors be held liable
"""

VERBS = "licensed|licenced|released|distributed|published|available|provided|redistributed|used"
#: Confidence, which is also the priority, and the pattern around a name.
TEMPLATES = (
    (1.0, r"spdx license identifier {}"),
    (0.9, rf"(?:{VERBS}) (?:under|by) (?:the )?(?:terms of )?(?:the )?{{}}(?: (?:license|licence))?"),
    (0.7, r"{} (?:license|licence)"),
)
WORDING_SCORE = 0.8
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

RESULT = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<struct<label:string,start:int,end:int,score:double>>"


class Rule(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    score: float
    pattern: re.Pattern


class Span(NamedTuple):
    label: str
    start: int
    end: int
    score: float


def alternatives(pattern: str) -> list[str]:
    """One text per way through a pattern's choices, with a tab for each part that may be
    missing or vary. Knows what ``NAMES`` uses: groups, ``|``, ``?``, ``[...]`` and ``\\w+``."""

    def read(at: int) -> tuple[list[str], int]:
        done, now = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                done, now, at = done + now, [""], at + 1
                continue
            if pattern.startswith("(?:", at):
                part, at = read(at + 3)
            elif pattern[at] == "[":
                part, at = ["\t"], pattern.index("]", at)
            elif pattern.startswith(r"\w+", at):
                part, at = ["\t"], at + 2
            else:
                part = [pattern[at]]
            at += 1
            if pattern.startswith("?", at):
                part, at = ["\t"], at + 1
            now = [a + b for a in now for b in part]
        return done + now, at

    return read(0)[0]


@functools.cache
def rules() -> tuple[Rule, ...]:
    """All rules, each with keywords of which a text must hold one: the longest fixed part of
    every alternative of the name, or the words that a wording opens with."""
    found = []
    names = [line.split("; ") for line in NAMES.strip().splitlines()]
    keywords = {name: tuple({max(text.split("\t"), key=len).strip() for text in alternatives(name)}) for _, name in names}
    for score, template in TEMPLATES:
        found += [Rule(label, keywords[name], score, re.compile(rf"\b{template.format(name)}(?= |$)")) for label, name in names]
    for line in WORDINGS.strip().splitlines():
        label, opening, *rest = line.split("; ")
        found.append(Rule(label, (opening,), WORDING_SCORE, re.compile(rf"\b{' '.join([opening, *rest])}(?= |$)")))
    return tuple(found)


@functools.lru_cache(8)
def gate(phrases: tuple[str, ...]) -> re.Pattern:
    """What a text must hold, in bytes, for any phrase or rule to be found in it."""
    between = rb"[^0-9a-z\x80-\xff]+"
    openings = {line.split("; ")[1] for line in WORDINGS.strip().splitlines()}
    wanted = [between.join(map(re.escape, phrase.encode().split())) for phrase in (*phrases, *sorted(openings))]
    return re.compile(b"|".join([rb"licen[sc]e", *wanted, rb"(?:" + VERBS.encode() + rb")" + between + rb"(?:under|by)"]))


def resolve(found: list[Span]) -> list[Span]:
    """Drop detections that lie within a better one: higher score first, then longer; of
    equals, the rule written first."""
    kept: list[Span] = []
    for span in sorted(found, key=lambda s: (-s.score, s.start - s.end)):
        if not any(k.start <= span.start and span.end <= k.end for k in kept):
            kept.append(span)
    return sorted(kept, key=lambda s: (s.start, s.end))


def scan(text: bytes, phrases: Mapping[str, str] = PHRASES) -> tuple[list[tuple[int, str]], list[Span]]:
    """Where phrases start, in words, with their labels; and the rules' detections."""
    if not gate(tuple(phrases)).search(text):
        return [], []
    words = WORD.findall(text)
    joined = b" ".join(words).decode("utf-8", "replace")
    starts = np.cumsum([0, *[len(w.decode("utf-8", "replace")) + 1 for w in words]])
    places = []
    for phrase, label in phrases.items():
        at = -1
        while (at := joined.find(phrase, at + 1)) >= 0:
            end = at + len(phrase)
            if (at == 0 or joined[at - 1] == " ") and (end == len(joined) or joined[end] == " "):
                places.append((int(np.searchsorted(starts, at)), label))
    found, held = [], {k: k in joined for k in {k for r in rules() for k in r.keywords}}
    for rule in rules():
        if any(held[k] for k in rule.keywords):
            for m in rule.pattern.finditer(joined):
                first, last = np.searchsorted(starts, [m.start(), m.end()], "right")
                found.append(Span(rule.label, int(first) - 1, int(last), rule.score))
    return places, resolve(found)


def count_words(texts: list[bytes]) -> np.ndarray:
    """Runs of digits, letters a to z and bytes beyond ASCII in each lower-case text."""
    inside = np.zeros(256, bool)
    inside[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
    data = inside[np.frombuffer(b" ".join([b"", *texts]), np.uint8)]
    starts = np.append(0, np.cumsum(data[1:] & ~data[:-1]))
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    return np.diff(starts[ends], prepend=0)


def scan_documents(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences named in each text, one row per row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, else null), ``base_labels`` (the
    phrases'), ``labels`` (with the rules'), ``score`` (the surest detection's; 0 without
    any) and ``spans``, the rules' detections in words. Null texts count as empty.
    """
    ship_code(docs.sparkSession)

    def rows(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in batches(frames, "text"):
            texts = [(t or "").encode().lower() for t in run.column("text").to_pylist()]
            out = []
            for doc_id, n_words, content in zip(run.column("doc_id").to_pylist(), count_words(texts).tolist(), texts, strict=True):
                places, spans = scan(content, phrases)
                starts, base = [p[0] for p in places], {p[1] for p in places}
                labels = base | {s.label for s in spans}
                best = max([s.score for s in spans] + [0.9] * bool(base), default=0.0)
                out.append((doc_id, n_words, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), best, [s._asdict() for s in spans]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    span = pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
    return docs.selectExpr(f"cast(`{key}` as long) as doc_id", f"`{text}` as text").mapInArrow(rows, RESULT)

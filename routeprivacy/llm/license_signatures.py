"""Signatures of licence notices: what each looks like in a text, from the surest to the vaguest.

A signature is a label, a priority (lower wins), a keyword that any match
contains, a pattern over lower-case text with single blanks, and how sure a match is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Signature:
    label: str
    priority: int
    keyword: str
    pattern: re.Pattern
    weight: float


GAP = r"[\s,;:()/\"'*#-]+"

# Identifier, how the licence calls itself, and a word that every such name holds.
NAMES = (
    ("0bsd", r"zero[- ]clause bsd|bsd zero[- ]clause", "bsd"),
    ("afl-3.0", r"academic free licen[sc]e(?:,? v(?:ersion|\.)? ?3(?:\.0)?)?", "academic"),
    ("agpl-3.0", r"affero general public licen[sc]e|agpl(?:[- ]?v?3(?:\.0)?)?", ("affero", "agpl")),
    ("apache-1.1", r"apache software licen[sc]e,? version 1\.1", "apache"),
    ("apache-2.0", r"apache(?: software)? licen[sc]e,?(?: version| v)? ?2(?:\.0)?|apache[- ]2\.0", "apache"),
    ("artistic-2.0", r"(?:perl )?artistic licen[sc]e(?: 2\.0)?", "artistic"),
    ("bsd-2-clause", r"(?:simplified|2-clause|two-clause|freebsd) (?:bsd )?licen[sc]e|bsd[- ]2[- ]clause", ("clause", "bsd", "simplified")),
    ("bsd-3-clause", r"(?:new|modified|revised|3-clause|three-clause) bsd(?: licen[sc]e)?|bsd[- ]3[- ]clause", "bsd"),
    ("bsd-4-clause", r"(?:original|4-clause|four-clause) bsd(?: licen[sc]e)?|bsd[- ]4[- ]clause", "bsd"),
    ("bsl-1.0", r"boost software licen[sc]e(?:[ ,-]+(?:version )?1\.0)?", "boost"),
    ("busl-1.1", r"business source licen[sc]e(?: 1\.1)?", "business"),
    ("cc0-1.0", r"cc0(?:[- ]1\.0)?|creative commons zero", ("cc0", "creative")),
    ("cddl-1.0", r"common development and distribution licen[sc]e|cddl", ("distribution", "cddl")),
    ("cecill-2.1", r"cecill(?:[- ][bc])?(?: free software)? licen[sc]e", "cecill"),
    ("cpl-1.0", r"common public licen[sc]e(?: version 1\.0)?", "common public"),
    ("ecl-2.0", r"educational community licen[sc]e", "educational"),
    ("epl-1.0", r"eclipse public licen[sc]e(?:,? ?-? ?v(?:ersion )?)? ?1\.0", "eclipse"),
    ("epl-2.0", r"eclipse public licen[sc]e(?!.{0,12}1\.0)", "eclipse"),
    ("eupl-1.2", r"european union public licen[sc]e|eupl", ("european", "eupl")),
    ("gfdl-1.3", r"free documentation licen[sc]e|gfdl", ("documentation", "gfdl")),
    ("gpl-2.0", r"(?:gnu )?(?:general public licen[sc]e|gpl)(?:,? ?(?:version |v))?[- ]?2(?:\.0)?\b", ("general", "gpl")),
    ("gpl-3.0", r"(?:gnu )?(?:general public licen[sc]e|gpl)(?:,? ?(?:version |v))?[- ]?3(?:\.0)?\b", ("general", "gpl")),
    ("isc", r"\bisc licen[sc]e", "isc"),
    ("lgpl-2.1", r"(?:lesser|library) general public licen[sc]e(?!.{0,12}3)|lgpl[- ]?v?2(?:\.1)?", ("general", "lgpl")),
    ("lgpl-3.0", r"lesser general public licen[sc]e.{0,12}3|lgpl[- ]?v?3", ("lesser", "lgpl")),
    ("lppl-1.3c", r"latex project public licen[sc]e|lppl", ("latex", "lppl")),
    ("mit", r"\b(?:mit|expat|x11) licen[sc]e", "licen"),
    ("mit-0", r"mit no attribution", "attribution"),
    ("mpl-1.1", r"mozilla public licen[sc]e(?:,? (?:version |v\.? ?))?1\.1", "mozilla"),
    ("mpl-2.0", r"mozilla public licen[sc]e(?!.{0,12}1\.)|mpl[- ]2\.0", ("mozilla", "mpl")),
    ("ms-pl", r"microsoft public licen[sc]e", "microsoft"),
    ("ms-rl", r"microsoft reciprocal licen[sc]e", "microsoft"),
    ("ncsa", r"university of illinois/ncsa|ncsa open source licen[sc]e", "ncsa"),
    ("odbl-1.0", r"open (?:data commons open )?database licen[sc]e|\bodbl\b", ("database", "odbl")),
    ("odc-by-1.0", r"open data commons attribution", "commons"),
    ("ofl-1.1", r"(?:sil )?open font licen[sc]e", "font"),
    ("ogl-uk-3.0", r"open government licen[sc]e", "government"),
    ("openssl", r"openssl licen[sc]e", "openssl"),
    ("osl-3.0", r"open software licen[sc]e(?: (?:v\.? ?)?3\.0)?", "open software"),
    ("pddl-1.0", r"public domain dedication and licen[sc]e", "dedication"),
    ("php-3.01", r"php licen[sc]e", "php"),
    ("postgresql", r"postgresql licen[sc]e", "postgresql"),
    ("psf-2.0", r"python software foundation licen[sc]e|\bpsf licen[sc]e", ("python", "psf")),
    ("qpl-1.0", r"q public licen[sc]e", "q public"),
    ("ruby", r"ruby licen[sc]e", "ruby"),
    ("sspl-1.0", r"server side public licen[sc]e|\bsspl\b", ("server side", "sspl")),
    ("unlicense", r"\bthe unlicense\b|unlicense\.org", "unlicense"),
    ("upl-1.0", r"universal permissive licen[sc]e", "permissive"),
    ("vim", r"vim licen[sc]e", "vim"),
    ("w3c", r"w3c software (?:notice and )?licen[sc]e", "w3c"),
    ("wtfpl", r"wtfpl|do what the f\S+ you want to public licen[sc]e", ("wtfpl", "do what")),
    ("zlib", r"zlib(?:/libpng)? licen[sc]e", "zlib"),
    ("zpl-2.1", r"zope public licen[sc]e", "zope"),
)

# Sentences that belong to one licence's own text.
CLAUSES = (
    ("mit", r"permission is hereby granted, free of charge, to any person obtaining a copy", "hereby granted"),
    ("isc", r"permission to use, copy, modify, and/or distribute this software for any purpose", "and/or distribute"),
    ("bsd-3-clause", r"neither the name of .{1,80}? nor the names of its contributors", "contributors"),
    ("bsd-2-clause", r"redistributions of source code must retain the above copyright notice", "redistributions"),
    ("bsd-4-clause", r"all advertising materials mentioning features", "advertising"),
    ("gpl-3.0", r"either version 3 of the license, or \(at your option\) any later version", "version 3"),
    ("gpl-2.0", r"either version 2 of the license, or \(at your option\) any later version", "version 2"),
    ("apache-2.0", r"you may not use this file except in compliance with the license", "in compliance"),
    ("mpl-2.0", r"this source code form is subject to the terms of the mozilla", "source code form"),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered"),
    ("zlib", r"altered source versions must be plainly marked as such", "altered source"),
    ("bsl-1.0", r"permission is hereby granted, free of charge, to any person or organization", "organization"),
    ("public-domain", r"(?:released|dedicated|placed) (?:in)?to the public domain", "public domain"),
    ("proprietary", r"all rights reserved\b", "reserved"),
    ("proprietary", r"proprietary and confidential", "proprietary"),
    ("proprietary", r"unauthori[sz]ed (?:copying|use|reproduction|distribution)", "unauthori"),
    ("no-training", r"may not be used (?:to train|for training)", "train"),
    ("no-commercial", r"(?:for )?non-?commercial use only", "commercial"),
)

# Creative Commons terms; every version of each exists as a name, a deed address and a tag.
CC_TERMS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _keywords(words: str | tuple[str, ...]) -> tuple[str, ...]:
    return (words,) if isinstance(words, str) else words


def signatures() -> tuple[Signature, ...]:
    """All signatures, surest first: tags, licence sentences and deed addresses, then plain names."""
    out = []
    for label, name, keywords in NAMES:
        tag = rf"spdx-license-identifier:\s*{re.escape(label)}(?:-only|-or-later|\+)?(?![\w.-])"
        out.append(Signature(label, 0, "spdx", re.compile(tag), 1.0))
        out.append(Signature(label, 1, "opensource.org", re.compile(rf"opensource\.org/licenses?/{re.escape(label)}\b"), 0.95))
        out.append(Signature(label, 1, "licen", re.compile(rf"\blicen[sc]ed? ?[:=] ?[\"']?{re.escape(label)}(?![\w.-])"), 0.9))
        for keyword in _keywords(keywords):
            out.append(Signature(label, 2, keyword, re.compile(name), 0.8))
    for label, sentence, keyword in CLAUSES:
        spaced = sentence.replace(" ", r"\s+")
        out.append(Signature(label, 1, keyword, re.compile(spaced, re.DOTALL), 0.9))
    for terms in CC_TERMS:
        plain = terms.replace("-", GAP)
        for version in CC_VERSIONS:
            label, number = f"cc-{terms}-{version}", re.escape(version)
            out.append(Signature(label, 0, "spdx", re.compile(rf"spdx-license-identifier:\s*{label}\b"), 1.0))
            out.append(Signature(label, 1, "creativecommons", re.compile(rf"creativecommons\.org/licenses/{terms}/{number}"), 0.95))
            out.append(Signature(label, 2, "cc", re.compile(rf"\bcc{GAP}{plain}{GAP}{number}"), 0.9))
        out.append(Signature(f"cc-{terms}", 3, "cc", re.compile(rf"\bcc{GAP}{plain}\b"), 0.7))
    out.append(Signature("creative-commons", 4, "creative", re.compile(r"creative\s+commons"), 0.5))
    out.append(Signature("gpl", 4, "general", re.compile(r"general\s+public\s+licen[sc]e"), 0.6))
    out.append(Signature("bsd", 4, "bsd", re.compile(r"\bbsd[- ]licen[sc]ed?"), 0.6))
    out.append(Signature("licensed", 5, "licen", re.compile(r"\blicen[sc]ed\s+under\b"), 0.3))
    return tuple(sorted(out, key=lambda s: s.priority))

"""License notices in documents, found by ordered signature rules.

Texts are compared as words: lower-case letters and digits with single spaces
between them.  Each license has a name as people write it; rules are that name
in each of the phrases in which notices use it, and the license's own texts:
its standard header, what it grants, its title line and its web addresses.  A
license given in full is one notice from its title to its last words, so other
licenses that it mentions give no label.  The most telling rules come first.  A rule runs only on texts that hold its license's keyword.  Where
notices overlap, one that lies inside another of a rule at least as strong is
dropped ("gnu general public license version 3" is not also version-less GPL).
Plain phrases are labels of their own and are never dropped.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sources.tables import read_table

#: Phrases that give a label wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_VERSION = r"(?: (?:version|v))? ?v?"
#: label, keyword, name; a group in the name adds its digits to the label.
LICENSES = [
    ("apache", "apache", rf"apache(?: software)?(?: license)?{_VERSION}(?P<v>1 0|1 1|2 0|2)"),
    ("apache", "apache", r"apache(?: software)? license"),
    ("mit", "mit", r"mit(?: x11)?(?: expat)?"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("0bsd", "bsd", r"(?:0bsd|zero clause bsd)"),
    ("bsd", "bsd", r"bsd(?: style)?"),
    ("agpl", "affero", rf"(?:gnu )?affero general public license{_VERSION}(?P<v>1|3)"),
    ("agpl", "agpl", rf"agpl{_VERSION}(?P<v>1|3)"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("lgpl", "lesser", rf"(?:gnu )?lesser general public license{_VERSION}(?P<v>2 1|2|3)"),
    ("lgpl", "lgpl", rf"lgpl{_VERSION}(?P<v>2 1|2|3)"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("gpl", "general public", rf"(?:gnu )?general public license{_VERSION}(?P<v>1|2|3)"),
    ("gpl", "gpl", rf"(?:gnu )?gpl{_VERSION}(?P<v>1|2|3)"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gfdl", "free documentation", rf"(?:gnu )?free documentation license(?:{_VERSION}(?P<v>1 1|1 2|1 3))?"),
    ("mpl", "mozilla", rf"mozilla public license(?:{_VERSION}(?P<v>1 0|1 1|2 0|2))?"),
    ("mpl", "mpl", rf"mpl{_VERSION}(?P<v>1 0|1 1|2 0|2)"),
    ("epl", "eclipse", rf"eclipse public license(?:{_VERSION}(?P<v>1 0|2 0))?"),
    ("eupl", "european union", rf"european union public licen[cs]e(?:{_VERSION}(?P<v>1 1|1 2))?"),
    ("cddl", "common development", rf"common development and distribution license(?:{_VERSION}(?P<v>1 0|1 1))?"),
    ("artistic", "artistic", rf"artistic license(?:{_VERSION}(?P<v>1 0|2 0))?"),
    ("bsl", "boost", rf"boost software license(?:{_VERSION}(?P<v>1 0))?"),
    ("busl", "business source", rf"business source license(?:{_VERSION}(?P<v>1 1))?"),
    ("isc", "isc", r"isc"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("openrail", "openrail", r"(?:creativeml |bigscience )?openrail(?: m)?"),
    ("ofl", "open font", rf"(?:sil )?open font license(?:{_VERSION}(?P<v>1 0|1 1))?"),
    ("psf", "python software", r"python software foundation(?: license)?"),
    ("odbl", "open database", r"open database license"),
    ("odc-by", "open data commons", r"open data commons attribution"),
    ("cc0", "cc0", rf"(?:creative commons )?cc0(?:{_VERSION}(?P<v>1 0))?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: (?P<v>[1-4] [015]))?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: (?P<v>[1-4] [015]))?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: (?P<v>[1-4] [015]))?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: (?P<v>[1-4] [015]))?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: (?P<v>[1-4] [015]))?"),
    ("cc-by", "cc by", r"cc by(?: (?P<v>[1-4] [015]))?"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: (?P<v>[1-4] [015]))?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?(?: (?P<v>[1-4] [015]))?"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s(?: works)?(?: (?P<v>[1-4] [015]))?"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: (?P<v>[1-4] [015]))?"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?: (?P<v>[1-4] [015]))?"),
    ("cc-by", "creative commons", r"creative commons attribution(?: (?P<v>[1-4] [015]))?"),
    ("public-domain", "public domain", r"public domain"),
]
#: How notices use a name, with how sure each makes the finding.
NOTICES = [
    (0.99, r"spdx license identifier {}"),
    (0.95, r"licensed (?:to you )?under (?:the )?(?:terms of )?(?:the |an? )?{}(?: licen[cs]e)?"),
    (0.95, r"(?:released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the |an? )?{}(?: licen[cs]e)?"),
    (0.95, r"subject to (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?{}(?: licen[cs]e)?"),
    (0.9, r"(?:dedicated to|placed in|released into) the {}"),
    (0.85, r"licen[cs]e (?:is )?(?:the )?{}"),
    (0.8, r"{} licen[cs]e"),
]

_GNU = r"(?:redistribute it and or )?modify (?:it|them) under the terms of the gnu {} (?:license )?as published by the free software foundation"
_GNU_VERSION = r"(?: either)? version (?P<v>{})"
_ISC = "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
_CC = r"creativecommons org licenses {}(?: (?P<v>[1-4] [015]))?"
#: Texts of the licenses themselves: confidence, label, keyword, text.
TEXTS = [
    # Standard headers of source files and notices.
    (0.97, "gpl", "free software foundation", _GNU.format("general public license") + _GNU_VERSION.format("1|2|3")),
    (0.97, "lgpl", "gnu lesser", _GNU.format("lesser general public license") + _GNU_VERSION.format("2 1|2|3")),
    (0.97, "lgpl", "gnu library", _GNU.format("library general public license") + _GNU_VERSION.format("2")),
    (0.97, "agpl", "gnu affero", _GNU.format("affero general public license") + _GNU_VERSION.format("3")),
    (0.96, "gpl", "gnu general", r"under the terms of the gnu general public license"),
    (0.96, "lgpl", "gnu lesser", r"under the terms of the gnu lesser general public license"),
    (0.96, "lgpl", "gnu library", r"under the terms of the gnu library general public license"),
    (0.96, "agpl", "gnu affero", r"under the terms of the gnu affero general public license"),
    (0.97, "gfdl", "free documentation", r"copy distribute and or modify this document under the terms of the gnu free documentation license version (?P<v>1 [123])"),
    (0.97, "mpl", "mozilla", r"this source code form is subject to the terms of the mozilla public license v (?P<v>2 0)"),
    (0.97, "mpl", "mozilla", r"the contents of this file are subject to the mozilla public license version (?P<v>1 [01])"),
    (0.97, "cddl", "common development", r"subject to the terms of the common development and distribution license"),
    (0.97, "epl", "eclipse", r"made available under the terms of the eclipse public license(?: v| version)? ?v?(?P<v>[12] 0)"),
    (0.97, "bsl", "boost", r"distributed under the boost software license version (?P<v>1 0)"),
    (0.97, "ofl", "sil open", r"this font software is licensed under the sil open font license version (?P<v>1 [01])"),
    (0.97, "cc0", "neighboring rights", r"(?:has )?waived all copyright and related or neighboring rights to"),
    # What the licenses grant, and on which conditions.
    (0.98, "mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    (0.98, "isc", "hereby granted", _ISC + " provided that the above copyright notice and this permission notice appear in all copies"),
    (0.98, "0bsd", "hereby granted", _ISC + "(?! provided)"),
    (0.98, "bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    (0.98, "bsd-3-clause", "endorse or promote", r"neither the names? of (?:[^ ]+ ){1,40}may be used to endorse or promote products derived from this software"),
    (0.98, "bsd-2-clause", "binary form", r"redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
     r"in the documentation and or other materials provided with the distribution this software is provided by"),
    (0.97, "bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    (0.98, "apache-2.0", "each contributor", r"subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    (0.98, "apache-1.1", "apache software foundation", r"this product includes software developed by the apache software foundation"),
    (0.98, "zlib", "as is", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software"),
    (0.98, "bsl-1.0", "hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    (0.98, "ofl", "font software", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    (0.98, "unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    (0.98, "wtfpl", "what the fuck", r"(?:you just do what the fuck you want to|do what the fuck you want to public license)"),
    (0.98, "gpl-3", "copyleft", r"the gnu general public license is a free copyleft license for software and other kinds of works"),
    (0.98, "agpl-3", "affero", r"the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    (0.98, "psf", "python software", r"psf hereby grants licensee a nonexclusive royalty free world wide license"),
    # Web addresses.
    (0.93, "apache", "apache org", r"apache org licenses license (?P<v>1 0|1 1|2 0)"),
    (0.93, "gpl", "gnu org", r"gnu org licenses (?:old licenses )?gpl (?P<v>[123])(?: 0)?"),
    (0.93, "lgpl", "gnu org", r"gnu org licenses (?:old licenses )?lgpl (?P<v>2 1|2|3)(?: 0)?"),
    (0.93, "agpl", "gnu org", r"gnu org licenses agpl (?P<v>3)(?: 0)?"),
    (0.93, "gfdl", "gnu org", r"gnu org licenses (?:old licenses )?fdl(?: (?P<v>1 [123]))?"),
    (0.93, "mpl", "mozilla org", r"mozilla org (?:en us )?mpl (?P<v>1 0|1 1|2 0)"),
    (0.93, "epl", "eclipse org", r"eclipse org (?:legal|org documents) epl (?:v10|v20|2 0)"),
    (0.93, "bsl", "boost org", r"boost org license (?P<v>1 0)"),
    (0.93, "ofl", "sil org", r"scripts sil org ofl"),
    (0.93, "unlicense", "unlicense org", r"unlicense org"),
    (0.93, "wtfpl", "wtfpl net", r"wtfpl net"),
    (0.93, "odbl", "opendatacommons", r"opendatacommons org licenses odbl"),
    (0.93, "odc-by", "opendatacommons", r"opendatacommons org licenses by"),
    (0.93, "cc0", "creativecommons", r"creativecommons org publicdomain zero(?: (?P<v>1 0))?"),
    (0.93, "public-domain", "creativecommons", r"creativecommons org publicdomain mark"),
    *((0.93, "cc-" + kind.replace(" ", "-"), "creativecommons", _CC.format(kind))
      for kind in ("by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by")),
    *((0.93, label, "opensource org", rf"opensource org licenses? {name}") for label, name in (
        ("mit", "mit"), ("isc", "isc"), ("zlib", "zlib"), ("apache-2.0", "apache 2 0"), ("bsd-2-clause", "bsd 2 clause"),
        ("bsd-3-clause", "bsd 3 clause"), ("0bsd", "0bsd"), ("mpl-2.0", "mpl 2 0"), ("epl-2.0", "epl 2 0"), ("bsl-1.0", "bsl 1 0"))),
    # Title lines, as they also stand alone.
    (0.75, "apache", "apache license", r"apache license version (?P<v>1 0|1 1|2 0)"),
    (0.75, "gpl", "gnu general", r"gnu general public license(?: version (?P<v>[123]))?"),
    (0.75, "lgpl", "gnu lesser", r"gnu lesser general public license(?: version (?P<v>2 1|3))?"),
    (0.75, "lgpl", "gnu library", r"gnu library general public license(?: version (?P<v>2))?"),
    (0.75, "agpl", "gnu affero", r"gnu affero general public license(?: version (?P<v>3))?"),
    (0.75, "gfdl", "gnu free", r"gnu free documentation license(?: version (?P<v>1 [123]))?"),
    (0.75, "mpl", "mozilla public", r"mozilla public license(?: version (?P<v>1 0|1 1|2 0))?"),
    (0.75, "epl", "eclipse public", r"eclipse public license(?: (?:version |v ?)(?P<v>[12] 0))?"),
    (0.75, "eupl", "european union public", r"european union public licen[cs]e(?: v ?(?P<v>1 [12]))?"),
    (0.75, "cddl", "common development", r"common development and distribution license"),
    (0.75, "bsl", "boost software", r"boost software license(?: version (?P<v>1 0))?"),
    (0.75, "ofl", "open font license", r"sil open font license(?: version (?P<v>1 [01]))?"),
    (0.75, "busl", "business source", r"business source license(?: (?P<v>1 1))?"),
    (0.75, "psf", "python software", r"python software foundation license(?: version 2)?"),
    (0.75, "odbl", "open database", r"open database license"),
    (0.75, "cc0", "cc0", r"cc0 (?P<v>1 0) universal"),
    *((0.75, label, keyword, pattern) for label, keyword, pattern in LICENSES if keyword == "creative commons"),
]

_GNU_TITLE = r"gnu {} license version (?P<v>{})(?: [0-9]+)? [a-z]+ [0-9]{{4}} copyright"
_BSD_START = (r"redistribution and use in source and binary forms with or without modification are permitted "
              r"provided that the following conditions are met")
_BSD_END = "possibility of such damage"
_END_OF_TERMS = r"end of terms and conditions(?: (?:appendix )?how to apply these terms to your new {} .{{0,5000}}?(?:{}))?"
#: Whole licenses: label, keyword, first words, last words, most bytes between.
#: The bound is above the license's own length, so that a title without its
#: text does not reach for the end of another license.
WHOLE_TEXTS = [
    ("gpl", "end of terms", _GNU_TITLE.format("general public", "[123]"), _END_OF_TERMS.format(
        "programs", r"instead of this license(?: but first please read https? www gnu org [a-z]+ why not lgpl html)?|that s all there is to it"), 36_000),
    ("agpl", "end of terms", _GNU_TITLE.format("affero general public", "3"),
     _END_OF_TERMS.format("programs", r"follow the gnu agpl see https? www gnu org licenses"), 36_000),
    ("lgpl", "end of terms", _GNU_TITLE.format("(?:lesser|library) general public", "2 1|2"),
     _END_OF_TERMS.format("libraries", "that s all there is to it"), 28_000),
    ("lgpl", "gnu lesser", _GNU_TITLE.format("lesser general public", "3"), "choose that version for the library", 9_000),
    ("gfdl", "free documentation", _GNU_TITLE.format("free documentation", "1 [123]"),
     "gnu general public license to permit their use in free software", 25_000),
    ("mpl", "mozilla", r"mozilla public license version (?P<v>2 0) 1 definitions",
     "incompatible with secondary licenses as defined by the mozilla public license v 2 0", 16_000),
    ("mpl", "mozilla", r"mozilla public license version (?P<v>1 [01]) 1 definitions", "original code source code for your modifications", 25_000),
    ("cc0", "cc0", r"cc0 (?P<v>1 0) universal", "with respect to this cc0 or use of the work", 8_000),
    ("artistic-1.0", "artistic", r"(?:the )?artistic license preamble", r"merchant[ai]bility and fitness for a particular purpose", 8_000),
    ("bsd-4-clause", "advertising materials", _BSD_START + r" .{0,700}?all advertising materials mentioning", _BSD_END, 2_000),
    ("bsd-3-clause", "endorse or promote", _BSD_START + r" .{0,700}?(?:neither )?the names? of [^ ]+ (?:[^ ]+ ){0,40}?"
     r"(?:may|may not) be used to endorse or promote", _BSD_END, 2_000),
]


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    pattern: re.Pattern
    confidence: float


def license_rules() -> list[Rule]:
    """Whole licenses, parts of their texts, and every license in every notice,
    strongest first."""
    whole = [(1.0, label, keyword, rf"{first} .{{0,{most}}}?{last}") for label, keyword, first, last, most in WHOLE_TEXTS]
    named = [(sure, label, keyword, notice.format(f"(?:{name})")) for sure, notice in NOTICES for label, keyword, name in LICENSES]
    return [Rule(label, keyword.encode(), re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode()), sure)
            for sure, label, keyword, pattern in sorted(whole + TEXTS + named, key=lambda r: -r[0])]


_AS_WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                  for b in range(256))


def find_licenses(words: bytes, rules: list[Rule]) -> list[tuple[str, float, int, int]]:
    """(label, confidence, start, end) of the notices that stand, by place."""
    present: dict[bytes, bool] = {}
    found: list[tuple[str, float, int, int]] = []
    for rule in rules:
        if rule.keyword not in present:
            present[rule.keyword] = rule.keyword in words
        if present[rule.keyword]:
            for m in rule.pattern.finditer(words):
                version = m.groupdict().get("v")
                label = rule.label + ("-" + version.decode().replace(" ", ".") if version else "")
                found.append((label, rule.confidence, *m.span()))
    # Outer before inner, stronger before weaker: one sweep sees what covers what.
    found.sort(key=lambda f: (f[2], -f[3], -f[1]))
    standing: list[tuple[str, float, int, int]] = []
    reach: dict[float, int] = {}  # how far notices of each confidence cover so far
    for f in found:
        if not any(end >= f[3] for sure, end in reach.items() if sure >= f[1]):
            standing.append(f)
        reach[f[1]] = max(reach.get(f[1], 0), f[3])
    return standing


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_words``, and ``phrases`` and
    ``notices``, both lists of (label, confidence, start and end in words).  A
    null or empty text has no words and no findings."""
    def run(batches):
        rules = license_rules()
        phrases = [(label, re.compile(rf"(?<![^ ]){p}(?![^ ])".encode())) for p, label in PHRASES.items()]
        for batch in batches:
            out = []
            for value in batch.column(1):
                split = (value.as_py() or "").encode().translate(_AS_WORDS).split()
                words = b" ".join(split)
                place = lambda label, sure, a, b: {
                    "label": label, "confidence": sure, "first": words.count(b" ", 0, a), "last": words.count(b" ", 0, b)}
                out.append((len(split), [place(label, 1.0, *m.span()) for label, p in phrases for m in p.finditer(words)],
                            [place(*f) for f in find_licenses(words, rules)]))
            found = pa.list_(pa.struct([("label", pa.string()), ("confidence", pa.float64()), ("first", pa.int64()), ("last", pa.int64())]))
            columns = [pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 3, (pa.int64(), found, found))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc", "n_words", "phrases", "notices"])

    kind = docs.schema[doc_id].dataType.simpleString()
    found = "array<struct<label:string,confidence:double,first:long,last:long>>"
    return docs.select(doc_id, text).mapInArrow(run, f"doc {kind}, n_words long, phrases {found}, notices {found}") \
        .withColumnRenamed("doc", doc_id)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: license phrases with their places, all labels, and how
    sure the strongest finding is."""
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    return scan_licenses(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.confidence", "notices.confidence")), F.lit(0.0)).alias("score"), "notices")

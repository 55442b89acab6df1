"""License phrases equal a plain search; notices resolve as documented."""

from __future__ import annotations

import os
import re

import pytest

from adlens.llm.licenses import PHRASES, document_licenses, find_licenses, license_rules, scan_licenses

RULES = license_rules()


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


@pytest.mark.parametrize("text,labels", [
    ("licensed under the apache license version 2 0", ["apache-2.0"]),
    ("licensed under the gnu general public license version 3", ["gpl-3"]),
    ("spdx license identifier bsd 3 clause", ["bsd-3-clause"]),
    ("licensed under cc by nc 4 0 and the mit license", ["cc-by-nc-4.0", "mit"]),
    ("this may limit us to permit the license", []),
    ("", []),
])
def test_notices(text, labels):
    assert [f[0] for f in find_licenses(text.encode(), RULES)] == labels


@pytest.mark.parametrize("text,label", [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by-4.0"),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported", "cc-by-nc-sa-3.0"),
    ("https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa-4.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
    ("Apache License, Version 2.0", "apache-2.0"),
    ("http://www.apache.org/licenses/LICENSE-2.0", "apache-2.0"),
    ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the "
     "Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", "lgpl-2.1"),
    ("you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the "
     "Free Software Foundation, either version 3 of the License, or (at your option) any later version.", "agpl-3"),
    ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
     "Free Software Foundation; either version 2 of the License, or (at your option) any later version.", "gpl-2"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     'documentation files (the "Software"), to deal in the Software without restriction', "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met:", "bsd"),
    ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
     "derived from this software without specific prior written permission.", "bsd-3-clause"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies.", "isc"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
])
def test_license_texts(text, label):
    words = " ".join(re.findall("[a-z0-9]+", text.lower())).encode()
    assert {f[0] for f in find_licenses(words, RULES)} == {label}


@pytest.mark.parametrize("name,label", [
    ("Apache-2.0", "apache-2.0"), ("Artistic", "artistic-1.0"), ("BSD", "bsd-3-clause"), ("CC0-1.0", "cc0-1.0"),
    ("GFDL-1.2", "gfdl-1.2"), ("GFDL-1.3", "gfdl-1.3"), ("GPL-1", "gpl-1"), ("GPL-2", "gpl-2"), ("GPL-3", "gpl-3"),
    ("LGPL-2", "lgpl-2"), ("LGPL-2.1", "lgpl-2.1"), ("LGPL-3", "lgpl-3"), ("MPL-1.1", "mpl-1.1"), ("MPL-2.0", "mpl-2.0"),
])
def test_whole_licenses(name, label):
    """A license in full has its own label only, whatever others it mentions."""
    path = os.path.join("/usr/share/common-licenses", name)  # where Debian keeps them
    if not os.path.exists(path):
        pytest.skip("this system has no license texts")
    with open(path, encoding="utf-8") as f:
        words = " ".join(re.findall("[a-z0-9]+", f.read().lower()))
    assert {f[0] for f in find_licenses(words.encode(), RULES)} == {label}
    both = f"{words} this file is licensed under the mit license and that one on these terms {words}"
    assert {f[0] for f in find_licenses(both.encode(), RULES)} == {label, "mit"}


def test_title_without_its_text():
    title = "gnu general public license version 2 june 1991 copyright c 1989 "
    found = find_licenses((title + "word " * 9000 + "licensed under the mit license end of terms and conditions").encode(), RULES)
    assert {f[0] for f in found} == {"gpl-2", "mit"}


def test_hundreds_of_rules():
    assert len(RULES) > 200 and all(a.confidence >= b.confidence for a, b in zip(RULES, RULES[1:]))


def test_job_on_tables(spark, sf001):
    want = {r.doc_id: expected(r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    got = document_licenses(spark, sf001).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == want
    assert any(r.n_base for r in got) and all(0 <= r.score <= 1 for r in got)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) for r in got if r.base_labels)


def test_odd_rows(spark):
    rows = [(1, None, 0), (1, None, 0), (None, "CC\n-by, ALL rights   reserved", 1), (2, "x " * 100_000 + "cc by", None), (3, "écc by cc byé", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words long")
    got = sorted(((r.doc_id, r.n_words, [(p.label, p.first) for p in r.phrases]) for r in scan_licenses(docs).collect()), key=str)
    assert got == sorted([(1, 0, []), (1, 0, []), (None, 5, [("cc-by", 0), ("reserved", 2)]), (2, 100_002, [("cc-by", 100_000)]), (3, 4, [])], key=str)
    assert scan_licenses(docs.limit(0)).count() == 0

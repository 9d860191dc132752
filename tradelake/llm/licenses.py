"""Licences of files: notices in their text, or else the licence of the nearest directory above.

Notices are compared with every stretch of a text that is as long as they are, by the
cosine of their TF-IDF vectors. Only words count, so line breaks and comment marks
within a notice make no difference. A file without a notice of its own takes the
licence that a licence file grants in its directory, or in the closest one above it
that has any.
"""

from __future__ import annotations

import math
import re
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.columns import stored, with_text_columns


def _gnu(name: str, version: str, issued: str) -> list[str]:
    """The customary notices of a GNU licence and the title of its text."""
    return [
        f"This work is licensed under the GNU {name}, version {version}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License",
        f"GNU {name} Version {version}, {issued}",
    ]


def _creative_commons(terms: str, version: str, region: str) -> list[str]:
    words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    name = "-".join(words[t] for t in terms.split("-"))
    return [f"Licensed under CC {terms} {version}", f"This work is licensed under a Creative Commons {name} {version} {region} License"]


BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission."
)
# Customary notices, and what licence texts begin with, by SPDX licence identifier.
TEMPLATES: dict[str, list[str]] = {
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Apache License Version 2.0, January 2004",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", BSD_CONDITIONS],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", f"{BSD_CONDITIONS} {BSD_NAMES}"],
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "ISC": [
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
}
for _version, _region in (("3.0", "Unported"), ("4.0", "International")):
    for _terms in ("BY", "BY-NC", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        TEMPLATES[f"CC-{_terms}-{_version}"] = _creative_commons(_terms, _version, _region)

#: Words that tell a licence from its relatives: a notice and a text must agree on them, whatever their cosine.
TELLING = frozenset("affero apache bsd cc commons endorse gnu isc lesser mit mozilla nc nd noncommercial noderivatives sa sharealike".split())
#: Names of files that grant a licence to their directory.
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"
TERM = re.compile(r"[^\W_]+")
#: A licence tag: one identifier, or several joined by operators.
TAG = re.compile(r"SPDX-License-Identifier:[ \t(]*(\w[\w.+-]*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\w[\w.+-]*)*)", re.IGNORECASE)


def _tagged(text: str, names: dict[str, str]) -> str | None:
    """The licence that a tag in the text states, without "only" and "or later"; ``names`` gives the usual spelling."""
    tag = TAG.search(text)
    if not tag:
        return None
    parts = (re.sub(r"(?i)(-only|-or-later|\+)?\.?$", "", part, count=1) for part in tag[1].split())
    return " ".join(names.get(part.lower(), part) for part in parts)


class _Notice:
    """A notice as a vector over the vocabulary, with the words that must and must not stand in a match."""

    def __init__(self, name: str, terms: list[str], number: dict[str, int], idf: np.ndarray):
        self.name, self.length = name, len(terms)
        self.weights = np.bincount([number[t] for t in terms], minlength=len(idf)) * idf
        self.weights /= np.linalg.norm(self.weights)
        self.needed = sorted({number[t] for t in terms if t in TELLING or t.isdigit()})
        self.barred = np.zeros(len(idf), np.int64)
        self.barred[[number[t] for t in TELLING.difference(terms)]] = 1


class NoticeFinder:
    """Finds the notice that a text holds.

    ``idf`` weighs the terms of all templates, other terms weigh ``rare``.
    """

    def __init__(self, templates: dict[str, list[str]], idf: dict[str, float], rare: float, least: float):
        notices = [(name, TERM.findall(notice.lower())) for name, notices in sorted(templates.items()) for notice in notices]
        vocabulary = sorted(TELLING.union(*(terms for _, terms in notices)))
        self.least, self.number = least, {t: i for i, t in enumerate(vocabulary)}
        self.idf = np.array([idf.get(t, rare) for t in vocabulary] + [rare])  # the last place is for all other terms
        self.notices = [_Notice(name, terms, self.number, self.idf) for name, terms in notices]
        self.squares = np.array([n.weights**2 for n in self.notices]).reshape(-1, len(self.idf))
        self.names = {name.lower(): name for name in templates}

    def best(self, text: str | None) -> tuple[str | None, float]:
        """Licence and cosine of a text's notice; null and 0 if none reaches the least cosine.

        A licence tag decides. Else the first notice counts, as licence texts name other
        licences further down; of notices that overlap, the longest.
        """
        lowered = (text or "").lower()
        tagged = _tagged(text, self.names) if "spdx-license-identifier:" in lowered else None
        if tagged:
            return tagged, 1.0
        terms = TERM.findall(lowered)
        ids = np.fromiter(map(self.number.get, terms, repeat(len(self.number))), np.int64, len(terms))
        present = np.zeros(len(self.idf))
        present[ids] = 1
        # No stretch has a higher cosine than the notice's own terms that the text holds.
        possible = np.flatnonzero(self.squares @ present >= self.least**2 - 1e-9)
        found = [m for m in (self._match(self.notices[i], ids) for i in possible if present[self.notices[i].needed].all()) if m]
        if not found:
            return None, 0.0
        end = min(found)[1]
        _, _, cosine, name = max((m for m in found if m[0] < end), key=lambda m: (m[1] - m[0], m[2], m[3]))
        return name, round(cosine, 9)  # so that equal matches tie

    def _match(self, notice: _Notice, ids: np.ndarray) -> tuple[int, int, float, str] | None:
        """(start, end, cosine, licence) of the stretch closest to a notice, if it is close enough."""
        width = min(notice.length, len(ids))

        def sums(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(values)])
            return total[width:] - total[:-width]

        fits = sums(notice.barred[ids]) == 0
        for term in notice.needed:
            fits &= sums(ids == term) > 0
        # Repeated terms only lengthen a stretch's vector, so this is never below its cosine.
        weights, squares = notice.weights * self.idf, self.idf**2
        fits &= sums(weights[ids]) >= (self.least - 1e-6) * np.sqrt(sums(squares[ids]))
        starts, best = np.flatnonzero(fits), None
        for at in range(0, len(starts), 1024):
            block = starts[at : at + 1024]
            cells = ids[block[:, None] + np.arange(width)] + len(self.idf) * np.arange(len(block))[:, None]
            counts = np.bincount(cells.ravel(), minlength=len(block) * len(self.idf)).reshape(len(block), -1)
            powers = counts**2
            powers[:, -1] = counts[:, -1]  # terms that no notice has are taken as different ones
            cosine = counts @ weights / np.sqrt(powers @ squares)
            top = int(cosine.argmax())
            if cosine[top] >= self.least and (best is None or cosine[top] > best[2] + 1e-9):
                best = int(block[top]), int(block[top]) + width, min(float(cosine[top]), 1.0), notice.name
        return best


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text", templates: dict[str, list[str]] | None = None, least_cosine: float = 0.75, carried: tuple[str, ...] = ()) -> DataFrame:
    """(path, license, cosine, granted_by) for every row of ``files``, after the columns ``carried`` along.

    ``granted_by`` is the file's own path for a notice or licence tag in its text (the whole
    text is compared), or the directory whose licence file it inherits from; a file with
    neither has nulls. If a directory's licence files differ, the closest match counts,
    ties by name. Terms are weighed by how many files hold them. Paths are separated by
    ``/``; a null path has no directory. Repeated rows are returned as often as they come.
    """
    templates = TEMPLATES if templates is None else templates
    vocabulary = sorted({t for notices in templates.values() for notice in notices for t in TERM.findall(notice.lower())} | TELLING)
    rows = files.select(*carried, F.col(path).alias("path"), F.col(text).alias("text"))

    # The vocabulary is that of the templates, so its counts fit the driver whatever the number of files.
    words = F.array_intersect(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), F.array(*map(F.lit, vocabulary)))
    counts = {r["term"]: r["files"] for r in rows.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("files")).collect()}
    total = rows.count()
    idf = {t: math.log((total + 1) / (counts.get(t, 0) + 1)) + 1 for t in vocabulary}

    def start():
        finder = NoticeFinder(templates, idf, math.log(total + 1) + 1, least_cosine)
        return lambda texts: [finder.best(t) for t in texts]

    own = stored(with_text_columns(rows, "text", "license string, cosine double", start, keep_text=False), "notices")
    folder = F.when(F.col("path").contains("/"), F.regexp_replace("path", "/[^/]*$", "")).when(F.col("path").isNotNull(), "")
    own = own.withColumn("folder", folder)
    granting = own.where(F.col("path").rlike(LICENSE_FILE) & F.col("license").isNotNull())
    granting = granting.groupBy(F.col("folder").alias("above")).agg(F.max_by(F.struct("license", "cosine"), F.struct("cosine", "license")).alias("grant"))

    # Every directory looks for the deepest licensed one among itself and those above it; files then take its answer.
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    folders = own.where("folder is not null").select("folder").distinct().select("folder", F.explode(F.array_distinct(ancestors)).alias("above"))
    nearest = folders.join(granting, "above").groupBy("folder").agg(F.max_by(F.struct("above", "grant"), F.length("above")).alias("from"))
    found = own.join(nearest, "folder", "left")
    has_own = F.col("license").isNotNull()
    return found.select(
        *carried,
        "path",
        F.coalesce("license", F.col("from.grant.license")).alias("license"),
        F.when(has_own, F.col("cosine")).otherwise(F.col("from.grant.cosine")).alias("cosine"),
        F.when(has_own, F.col("path")).otherwise(F.col("from.above")).alias("granted_by"),
    )

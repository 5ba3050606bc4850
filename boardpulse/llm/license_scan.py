"""Licence notices in texts, recognised sentence by sentence.

Every sentence of a text is normalised and looked up among the known licence
sentences; the sequence of identifiers found is then matched against the
licence rules, in their order.  A stretch of sentences that a rule has taken
is not matched again, so a full notice isn't also reported as its short form.

Sentences end at ``.``, ``;``, ``:``, ``!`` or ``?`` before white space, and at
blank lines.  A line end may end one as well, or just wrap it, so a known
sentence is found on a line of its own and over several lines.  Normalising
lower-cases them and turns all but letters and digits into single spaces, so
comment signs before the lines don't matter.  Null or empty texts, and texts
with no notice, have no licence.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.llm.tables import read_table

# Normalised licence sentences by identifier, each in its official wording and in usual short ones.
MIT_GRANT = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"
AS_IS = "the software is provided as is without warranty of any kind express or implied"
APACHE_COPY = "you may obtain a copy of the license at"
APACHE_BASIS = (
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
    "without warranties or conditions of any kind either express or implied"
)
GNU_TERMS = (
    "you can redistribute it and or modify it under the terms of the gnu {} public license as published by the free software foundation "
    "either version {} of the license or at your option any later version"
)
GNU_VERSION = (
    "you can redistribute it and or modify it under the terms of the gnu {} public license version {} as published by the free software foundation",
    "you can redistribute it and or modify it under the terms of version {1} of the gnu {0} public license as published by the free software foundation",
)

# GNU licences: their names there, and their versions.
GNU = {"GPL": ("general", ("2", "3")), "LGPL": ("lesser general", ("2 1", "3")), "AGPL": ("affero general", ("3",))}

# Creative Commons licences by their conditions, with the names that official texts give them.
CC_CONDITIONS = {
    "BY": ("attribution",),
    "BY-SA": ("attribution sharealike", "attribution share alike"),
    "BY-ND": ("attribution noderivatives", "attribution noderivs", "attribution no derivatives"),
    "BY-NC": ("attribution noncommercial", "attribution non commercial"),
    "BY-NC-SA": ("attribution noncommercial sharealike", "attribution non commercial share alike"),
    "BY-NC-ND": ("attribution noncommercial noderivatives", "attribution noncommercial noderivs", "attribution non commercial no derivatives"),
}
CC_VERSIONS = {"1.0": "", "2.0": "", "2.5": "", "3.0": " unported", "4.0": " international"}

# Licences that machine-readable lines name, and whether they let a text be used for training.
NAMED_LICENCES = {"MIT": True, "Apache-2.0": True, "BSD-2-Clause": True, "BSD-3-Clause": True, "ISC": True, "CC0-1.0": True, "Unlicense": True, "MPL-2.0": False}


SUBJECTS = ("this program is free software ", "this library is free software ", "this file is free software ")


def gnu_name(family: str, version: str) -> str:
    return f"{family}-{version.replace(' ', '.') if ' ' in version else version + '.0'}"


def gnu_notices() -> dict[str, tuple[str, ...]]:
    """Terms of the GNU licences by name, as in ``GPL-3.0``."""
    out = {}
    for family, (name, versions) in GNU.items():
        for version in versions:
            terms = [GNU_TERMS.format(name, version), *(t.format(name, version) for t in GNU_VERSION)]
            short = f"licensed under the gnu {name} public license version {version}"
            title = f"gnu {name} public license version {version}"
            out[gnu_name(family, version)] = (*(s + t for s in ("", *SUBJECTS) for t in terms), short, f"this work is {short}", title)
    return out


def cc_notices() -> dict[str, tuple[str, ...]]:
    """Short and official sentences of the Creative Commons licences by name, as in ``CC-BY-4.0``."""
    out = {}
    for conditions, names in CC_CONDITIONS.items():
        for version, region in CC_VERSIONS.items():
            number = version.replace(".", " ")
            works = [f"creative commons {name} {number}{place} license" for name in names for place in {region, ""}]
            works = [f"{article} {work}" for article in ("a", "the") for work in works] + [f"cc {conditions.lower().replace('-', ' ')} {number}"]
            out[f"CC-{conditions}-{version}"] = tuple(f"{start}licensed under {work}" for start in ("", "this work is ") for work in works)
    return out


FAMILIES = gnu_notices() | cc_notices()
FAMILY_RIGHTS = {name: name.startswith("CC-BY-") and name.count("-") == 2 for name in FAMILIES}

SENTENCES = {
    "apache-title": ("apache license version 2 0 january 2004",),
    "apache-short": ("licensed under the apache license version 2 0", "licensed under the apache license version 2 0 the license"),
    "apache-compliance": ("you may not use this file except in compliance with the license",),
    "apache-copy": (APACHE_COPY, *(f"{APACHE_COPY} {web} www apache org licenses license 2 0{rest}" for web in ("http", "https") for rest in ("", f" {APACHE_BASIS}"))),
    "mit-short": ("released under the mit license",),
    "mit-grant": (
        MIT_GRANT,
        f"{MIT_GRANT} including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
        "and to permit persons to whom the software is furnished to do so subject to the following conditions",
    ),
    "mit-notice": ("the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",),
    "as-is": (AS_IS, f"{AS_IS} including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"),
    "gpl3-title": ("gnu general public license version 3 29 june 2007",),
    # "v. 2.0" ends a sentence after the v
    "mpl2": tuple(f"this source code form is subject to the terms of the mozilla public license {v}" for v in ("v", "v 2 0", "version 2 0")),
    "bsd-grant": ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",),
    "bsd-names": (
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    ),
    "cc0-work": (
        "this work is dedicated to the public domain",
        "to the extent possible under law the person who associated cc0 with this work has waived all copyright and related or neighboring rights to this work",
    ),
    "reserved": ("all rights reserved",),
    "named": ("spdx license identifier",),
    **{f"name-{name}": tuple(f"{name}{rest}".lower().replace("-", " ").replace(".", " ") for rest in ("", "-only", "-or-later")) for name in [*NAMED_LICENCES, *FAMILIES]},
    # Notices with a semicolon before the version are two sentences.
    **{f"terms-{family}": tuple(s + GNU_TERMS.partition(" either")[0].format(name) for s in ("", *SUBJECTS)) for family, (name, _) in GNU.items()},
    **{f"either-{v}": (f"either version {v} of the license or at your option any later version",) for v in ("2", "2 1", "3")},
    **FAMILIES,
}

# Licence, whether it lets a text be used for training, and its sentences in a row; full notices first.
# The rights that a copyright line reserves right before a grant are those that it gives.
RULES = (
    ("Apache-2.0", True, ("reserved", "apache-short", "apache-compliance")),
    ("MIT", True, ("reserved", "mit-grant")),
    ("BSD-3-Clause", True, ("reserved", "bsd-grant", "bsd-names")),
    ("BSD-2-Clause", True, ("reserved", "bsd-grant")),
    ("Apache-2.0", True, ("apache-short", "apache-compliance", "apache-copy")),
    ("Apache-2.0", True, ("apache-short",)),
    ("Apache-2.0", True, ("apache-title",)),
    ("MIT", True, ("mit-grant", "mit-notice", "as-is")),
    ("MIT", True, ("mit-grant",)),
    ("MIT", True, ("mit-short",)),
    ("GPL-3.0", False, ("gpl3-title",)),
    ("MPL-2.0", False, ("mpl2",)),
    ("BSD-3-Clause", True, ("bsd-grant", "bsd-names")),
    ("BSD-2-Clause", True, ("bsd-grant",)),
    ("CC0-1.0", True, ("cc0-work",)),
    *((name, free, ("named", f"name-{name}")) for name, free in (NAMED_LICENCES | FAMILY_RIGHTS).items()),
    *((gnu_name(family, version), False, (f"terms-{family}", f"either-{version}")) for family, (_, versions) in GNU.items() for version in versions),
    *((name, free, (name,)) for name, free in FAMILY_RIGHTS.items()),
    ("All rights reserved", False, ("reserved",)),
)


def alternation(sentences: Iterable[str]) -> str:
    """A pattern for any of the sentences, the longest that fits.  Those with
    the same first word share it, so that most lines are ruled out at once."""
    starts: dict[str, list[str]] = {}
    for sentence in sorted(sentences, key=len, reverse=True):
        first, _, rest = sentence.partition(" ")
        starts.setdefault(first, []).append(f" {rest}" if rest else "")
    return "|".join(f"{first}(?:{'|'.join(rests)})" for first, rests in starts.items()).replace(" ", "[ \n]")


def sentence_ids(text: Column, sentences: dict[str, tuple[str, ...]] = SENTENCES) -> Column:
    """Identifiers of the known sentences of ``text``, in order."""
    names = {sentence: name for name, wordings in sentences.items() for sentence in wordings}
    # one line end may wrap a sentence, two in a row end it
    ended = F.regexp_replace(F.lower(text), r"[.;:!?]+\s+", "\n\n")
    plain = F.regexp_replace(F.trim(F.regexp_replace(ended, r"[^\p{L}\p{N}\n]+", " ")), " ?\n ?", "\n")
    known = F.regexp_extract_all(plain, F.lit(f"(?<![^\n])(?:{alternation(names)})(?![^\n])"), F.lit(0))
    named = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    return F.transform(known, lambda s: named[F.translate(s, "\n", " ")])


def licences(docs: DataFrame, sentences: dict[str, tuple[str, ...]] = SENTENCES, rules: tuple = RULES) -> DataFrame:
    """Per text: the ``sentences`` found, the ``licences`` in alphabetical order, and
    whether one of them is ``restricted``."""
    found = docs.select("doc_id", F.coalesce(sentence_ids(F.col("text"), sentences), F.array().cast("array<string>")).alias("sentences"))
    # "|a||b|" holds the sequence a, b; what a rule takes becomes its mark "<n>"
    state = F.when(F.size("sentences") == 0, "").otherwise(F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|")))
    for i, (_, _, names) in enumerate(rules):
        state = F.replace(state, F.lit("".join(f"|{name}|" for name in names)), F.lit(f"<{i}>"))
    found = found.withColumn("state", state)
    marks = [(licence, free, F.col("state").contains(f"<{i}>")) for i, (licence, free, _) in enumerate(rules)]
    named = F.array_sort(F.array_distinct(F.array_compact(F.array(*(F.when(seen, licence) for licence, _, seen in marks)))))
    restricted = F.lit(False)
    for _, free, seen in marks:
        restricted = restricted | (seen & F.lit(not free))
    return found.select("doc_id", "sentences", named.alias("licences"), restricted.alias("restricted"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return licences(read_table(spark, data_dir, "documents"))

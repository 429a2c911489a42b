"""Finding documents that carry a known licence text.

Licence texts are copied with small differences: case, line breaks, punctuation, the
copyright line, British or American spelling. :func:`canonical` removes these, so equal
licences get equal digests and one hash join against the known ones finds them all.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Known notices with their SPDX identifiers; the full texts are in ``licence_texts``.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under the CC0 1.0 license."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies.",
    ),
)

# Titles that stand above licences which have none of their own.
TITLES = {
    "MIT": ("The MIT License", "The MIT License (MIT)"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
}

# The terms of a licence without the preamble and the advice on how to apply it.
_TERMS = re.compile(r"^\W*terms and conditions\b.*^\W*end of terms and conditions\W*?$", re.I | re.M | re.S)


def _known() -> tuple[tuple[str, str], ...]:
    """The notices and full texts, the latter also in the shorter forms in which they are copied."""
    found = list(NOTICES)
    for file in sorted(resources.files("paddock.llm").joinpath("licence_texts").iterdir(), key=lambda file: file.name):
        licence, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        forms = [text]
        if terms := _TERMS.search(text):
            forms += [text[: terms.end()], terms[0]]
        if opening := re.search(r"^(Permission|Redistribution) ", text, re.M):
            body = text[opening.start() :]
            forms += [body, *(f"{title}\n{body}" for title in TITLES.get(licence, ()))]
        # List items come with numbers, or with bullets, which are no words.
        forms += [re.sub(r"(?m)^\d\. ", "", form) for form in forms if licence.startswith("BSD")]
        found += [(licence, form) for form in forms]
    return tuple(found)


KNOWN = _known()

# Spellings that mean the same in a licence: pattern on lower-case words, replacement. Words are
# separated by a space or, at the end of a line, a line feed.
SPELLINGS = (
    (r"licence", "license"),
    (r"\bsub[ \n](?=licens)", "sub"),
    (r"\bnon[ \n](?=commercial)", "non"),
    (r"\bhttps\b", "http"),
    (r"\b(?:version|v)[ \n](?=\d)|\bv(?=\d)", ""),
    (r"\bcopyright([ \n])owner\b", "copyright$1holder"),
    (r"\bneither([ \n])the[ \n]name[ \n]of[ \n][^\n]{1,80}(?:\n[^\n]{1,80})?[ \n]nor[ \n]the[ \n]names[ \n]of\b", "neither$1the names of"),
)

_COPYRIGHT_LINE = (
    r"(?m)^\W*(?:copyright|\(c\)|©)(?=.*(?:\d{4}|[\[<{](?:year|yyyy)[\]>}])).*$|^\W*all rights reserved\W*?$"
)

# Characters at either end of a known text that a passage must share to be looked up.
ENDS = 120


def _lines(text: Column) -> Column:
    """``text`` as lower-case words and numbers only, without copyright lines, in one spelling.

    Line breaks stay, so the text has the length of its :func:`canonical` form.
    """
    plain = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, " ")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    plain = F.regexp_replace(plain, r" ?\n[ \n]*", "\n")
    for pattern, same in SPELLINGS:
        plain = F.regexp_replace(plain, pattern, same)
    return F.regexp_replace(plain, r"^[ \n]+|[ \n]+\z", "")


def canonical(text: Column) -> Column:
    """``text`` as one line of lower-case words and numbers, without copyright lines, in one spelling."""
    return F.translate(_lines(text), "\n", " ")


def known_licences(spark: SparkSession, texts: tuple[tuple[str, str], ...] = KNOWN) -> DataFrame:
    """Licence texts in canonical form: ``licence``, ``plain`` and ``digest``, one row for each distinct text."""
    rows = spark.createDataFrame(list(texts), "licence string, text string")
    return (
        rows.select("licence", canonical(F.col("text")).alias("plain"))
        .groupBy("plain")
        .agg(F.min("licence").alias("licence"))
        .select("licence", "plain", F.sha2("plain", 256).alias("digest"))
    )


def _passage(plain: str) -> str:
    """A pattern for whole lines as long as ``plain`` that begin and end as it does.

    The passage is captured within a lookahead, so that passages may overlap.
    """
    size = min(ENDS, len(plain) // 2)
    start, end = (part.replace(" ", "[ \\n]") for part in (plain[:size], plain[len(plain) - size :]))
    return rf"(?m)^(?=({start}[\s\S]{{{len(plain) - 2 * size}}}{end})$)"


def licence_scan(docs: DataFrame, texts: tuple[tuple[str, str], ...] = KNOWN) -> DataFrame:
    """The known licences that each document of ``docs`` carries.

    Every run of whole lines that is as long as a known text is looked up, wherever it stands in
    the document and however its lines are broken: a licence is never matched inside a longer
    line. Returns one row per ``doc_id``: ``licences`` (sorted, distinct, empty if none) and
    ``whole_text`` (whether the document is nothing but a licence text). NULL and empty texts
    carry none. Rows that repeat a ``doc_id`` are taken as one document. Only the digests of
    ``texts`` are broadcast, a table given in code.
    """
    known = [row for row in known_licences(docs.sparkSession, texts).collect() if row.plain]
    digests = docs.sparkSession.createDataFrame(
        [(row.licence, row.digest) for row in known], "licence string, digest string"
    )
    patterns = sorted({_passage(row.plain) for row in known})
    # All known texts begin with one of these, so documents without them need no closer look.
    openings = sorted({row.plain[:20].rpartition(" ")[0] or row.plain[:20] for row in known})
    signs = "(?m)^(?:" + "|".join(opening.replace(" ", "[ \\n]") for opening in openings) + ")"
    passages = F.flatten(F.array(*[F.regexp_extract_all("plain", F.lit(pattern), 1) for pattern in patterns]))
    hits = (
        docs.select("doc_id", _lines(F.col("text")).alias("plain"))
        .where(F.col("plain").rlike(signs))
        # An outer explode, as Spark would compute the passages once more to filter by their number.
        .select("doc_id", F.length("plain").alias("size"), F.explode_outer(F.array_distinct(passages)).alias("passage"))
        .select(
            "doc_id",
            (F.length("passage") == F.col("size")).alias("whole_text"),
            F.sha2(F.translate("passage", "\n", " "), 256).alias("digest"),
        )
        .join(F.broadcast(digests), "digest")
        .select("doc_id", "licence", "whole_text")
    )
    # A hit or a document is one slim row here; the texts themselves are not shuffled.
    every = docs.select("doc_id", F.lit(None).cast("string").alias("licence"), F.lit(False).alias("whole_text"))
    return (
        every.unionAll(hits)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("licence")).alias("licences"),
            F.max("whole_text").alias("whole_text"),
        )
    )

"""Find licences by looking up canonical digests.

A text and every known licence are brought to one canonical form: copyright
notices go, case and punctuation are ignored, and equivalent spellings become one.
The digests of entire units - a document's whole text, and each of its lines -
are then hash-joined to the digests of the known wordings.  Only whole units
match; a sentence that merely mentions a licence does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.license_texts import LICENSE_NOTICES, LICENSE_TEXTS, REGENTS_TEXT, long_texts, printings

# Spellings that mean the same in a licence, as whole words after lower-casing.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "acknowledgement": "acknowledgment",
    "noninfringement": "non infringement",
    "organisation": "organization",
    "favour": "favor",
    "v2": "version 2",
    "v3": "version 3",
}
# How a copyright notice begins, as opposed to a sentence about copyright: with a sign, a year or a name in capitals.
NOTICE = (
    r"(?:(?i:copyright[^\S\n]*(?:\(c\)|©|:|[\[<{]|\d{4})|(?:\(c\)|©)[^\S\n]*(?:copyright\b|\d{4}))"
    r"|Copyright (?:by )?(?!Holder|Owner|Notice|License|Law|Interest|Disclaimer|Act\b)\p{Lu})"
)
# Where a licence goes on in the line of a notice.
LICENSE_START = (
    r"(?i:permission (?:is|to)\b|redistribution and use\b|everyone is permitted\b|(?:licen[sc]ed|released) under\b"
    r"|this (?:software|program|library|work|project|file|code) is\b|spdx-license"
    r"|(?:apache|mozilla public|boost software) license\b|gnu (?:\w+ )?general public license\b)"
)
NOTICE_BEFORE_LICENSE = rf"(?<!\p{{L}}){NOTICE}[^\n]{{0,1000}}?(?={LICENSE_START})"
# Lines that are a notice, and the line that often follows.
NOTICE_LINE = (
    r"(?m)^[^\p{L}\n]*(?:(?:(?i:copyright|\(c\)|©)[^\n]*\b\d{4}\b|" + NOTICE + r")[^\n]*"
    r"|(?i:all rights reserved)[^\p{L}\n]*)$"
)


def canonical_lines(text: Column) -> Column:
    """Lower-case words of each line of ``text``, one space apart, without copyright notices and empty lines."""
    noticed = text.rlike(r"[cC][oO][pP][yY][rR][iI][gG][hH][tT]|\([cC]\)|©|[aA][lL][lL] [rR][iI][gG][hH][tT][sS] [rR]")
    kept = F.when(
        noticed, F.regexp_replace(F.regexp_replace(text, NOTICE_BEFORE_LICENSE, ""), NOTICE_LINE, "")
    ).otherwise(text)
    words = F.trim(F.regexp_replace(F.lower(kept), r"[^\p{L}\p{N}\n]+", " "))
    spelled = r"\b(" + "|".join(EQUIVALENT_WORDS) + r")\b"
    same = words
    for word, standard in EQUIVALENT_WORDS.items():
        same = F.regexp_replace(same, rf"\b{word}\b", standard)
    return F.array_remove(F.split(F.when(words.rlike(spelled), same).otherwise(words), r" ?\n[ \n]*"), "")


def canonical(text: Column) -> Column:
    """Lower-case words of ``text``, one space apart, without copyright notices."""
    return F.array_join(canonical_lines(text), " ")


def known_licenses(spark) -> DataFrame:
    """``license_id`` and ``digest`` of every known wording; a fixed, small table."""
    full = [*LICENSE_TEXTS.items(), *long_texts().items(), ("BSD-3-Clause", REGENTS_TEXT)]
    # The title line of short texts is optional in practice, so they are known with and without it.
    full += [(k, t.split("\n", 1)[1]) for k, t in LICENSE_TEXTS.items()]
    rows = [(k, t) for k, texts in LICENSE_NOTICES.items() for t in texts]
    prints = [(k, p) for k, t in full for p in sorted(printings(t))]
    # Notices inside a long text end elsewhere if it is stored as one line.
    rows += prints + [(k, " ".join(p.split())) for k, p in prints]
    texts = spark.createDataFrame(rows, "license_id string, wording string")
    return texts.select("license_id", F.sha2(canonical(F.col("wording")), 256).alias("digest")).distinct()


def license_scan(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """One row per document and licence that it carries.

    ``whole_text`` tells whether the entire text is the licence; ``lines`` counts
    the lines that are.  Null and empty texts carry none.  Repeated rows of one
    id count together.  ``licenses`` (``license_id``, ``digest``) replaces the
    built-in wordings.
    """
    # Only the built-in table is known to be small.
    known = licenses if licenses is not None else F.broadcast(known_licenses(docs.sparkSession))
    # The lines are brought to canonical form once, for themselves and for the whole.
    texts = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"), F.col("text").contains("\n").alias("broken"))
    whole = F.array(F.struct(F.array_join("lines", " ").alias("unit"), F.lit(True).alias("whole")))
    lines = F.transform("lines", lambda line: F.struct(line.alias("unit"), F.lit(False).alias("whole")))
    # A text of one line is looked up once, as a whole.
    units = F.when(F.col("broken"), F.concat(whole, lines)).otherwise(whole)
    found = (
        texts.select("doc_id", F.explode(units).alias("u"))
        .select("doc_id", "u.whole", F.sha2("u.unit", 256).alias("digest"))
        .join(known, "digest")
    )
    return found.groupBy("doc_id", "license_id").agg(
        F.max("whole").alias("whole_text"),
        F.sum((~F.col("whole")).cast("long")).alias("lines"),
    )

"""Licence notices in texts, found with ordered rules.

Each rule is a pattern around one keyword, such as ``license``. Only texts with
a keyword are looked at, and there only the words around it; a rule is tried
when the rule's own word stands there too. Of overlapping findings, one inside
another of higher priority is dropped, so that "GNU lesser general public
license" is not also reported as the general one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licences: label, telling word, and how the words before "license" name it.
FAMILIES = [
    ("apache-family", "apache", "apache(?: software)?"),
    ("mit-family", "mit", "mit(?: x11| expat)?"),
    ("expat", "expat", "expat"),
    ("x11", "x11", "x11"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("bsd", "bsd", "bsd"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-3-clause", "bsd", "(?:(?:new|modified|revised) bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("0bsd", "0bsd", "0bsd"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public"),
    ("lgpl-library", "library", "(?:gnu )?library general public"),
    ("agpl", "affero", "(?:gnu )?affero general public"),
    ("gpl-family", "general", "(?:gnu )?general public"),
    ("gfdl", "documentation", "(?:gnu )?free documentation"),
    ("mpl", "mozilla", "mozilla public"),
    ("epl", "eclipse", "eclipse public"),
    ("edl", "eclipse", "eclipse distribution"),
    ("cpl", "common", "common public"),
    ("cddl", "cddl", "(?:cddl|common development and distribution)"),
    ("ibmpl", "ibm", "ibm public"),
    ("eupl", "european", "european union public"),
    ("cecill", "cecill", "cecill(?: free software)?"),
    ("artistic", "artistic", "(?:perl )?artistic"),
    ("boost", "boost", "boost software"),
    ("python", "python", "python(?: software foundation)?"),
    ("php", "php", "php"),
    ("ruby", "ruby", "ruby"),
    ("openssl", "openssl", "openssl"),
    ("postgresql", "postgresql", "postgresql"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "microsoft", "microsoft reciprocal"),
    ("osl", "open", "open software"),
    ("afl", "academic", "academic free"),
    ("ofl", "font", "(?:sil )?open font"),
    ("odbl", "database", "open database"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("upl", "universal", "universal permissive"),
    ("cc-by", "attribution", "(?:creative commons )?attribution(?: [1-4] 0)?(?: international| unported)?"),
    ("cc", "commons", "creative commons(?: public)?"),
    ("proprietary", "proprietary", "proprietary(?: software)?"),
    ("commercial", "commercial", "commercial"),
]

#: How a notice names a licence: priority, confidence and pattern; ``>`` follows the keyword.
FORMS = [
    (1, 0.7, " {name} licen[cs]e> "),
    (2, 0.9, " {name} licen[cs]e>(?: version| v)? [0-9]+(?: [0-9]+)? "),
    (3, 0.9, " licen[cs]ed> under (?:the )?(?:terms of (?:the )?)?{name}(?: licen[cs]e)? "),
    (3, 0.8, " licen[cs]e> {name} "),
    (4, 1.0, " (?:under|with|by|to) (?:the )?(?:terms of (?:the )?)?{name} licen[cs]e>(?: (?:version|v))?(?: [0-9]+)* "),
]

#: Notices that name no family.
OTHERS = [
    ("cc-by-nc", "nc", 5, 0.9, " licen[cs]ed> under (?:the )?cc by nc(?: [0-9]+)* "),
    ("cc-by-sa", "sa", 5, 0.9, " licen[cs]ed> under (?:the )?cc by sa(?: [0-9]+)* "),
    ("cc-by", "cc", 4, 0.8, " licen[cs]ed> under (?:the )?cc by(?: [0-9]+)* "),
    ("spdx", "spdx", 5, 1.0, " spdx licen[cs]e> identifier [a-z0-9]+(?: [0-9]+)* "),
    ("copyright", "copyright", 0, 0.4, " copyright> (?:c )?(?:[12][0-9]{3} |[a-z0-9]+ )"),
    ("all-rights-reserved", "reserved", 0, 0.6, " copyright> .*all rights reserved "),
]

#: Phrases that always count, with their labels; each ends in the keyword.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

_KEYWORD = "licen[cs]ed?|copyright"
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: Words looked at on each side of a keyword; no pattern is longer.
_REACH = 16


def _rules() -> str:
    """All rules as an SQL array, in order of priority."""
    rules = [(100, 1.0, label, "license", f" {phrase}> ", True) for phrase, label in PHRASES]
    rules += [(priority, sure, label, word, pattern, False) for label, word, priority, sure, pattern in OTHERS]
    rules += [(priority, sure, label, word, form.format(name=name), False) for label, word, name in FAMILIES for priority, sure, form in FORMS]
    rules.sort(key=lambda rule: -rule[0])
    return "array(" + ", ".join(f"struct({p} AS priority, {c}D AS sure, '{label}' AS label, '{word}' AS word, '{pattern}' AS pattern, {base} AS base)" for p, c, label, word, pattern, base in rules) + ")"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, findings) for every row.

    Words are runs of ASCII letters, digits and any other than ASCII
    characters, with A-Z lower-cased. n_base counts the places of PHRASES;
    first_word and last_word are the smallest and largest word at which one
    starts, from 0, or null. base_labels are their labels; labels adds those of
    the other findings that are not suppressed. score is the surest finding's
    confidence. A finding lies inside another only if both are near one
    keyword, so each is compared with those of the keywords around it. Null and
    empty texts have no words and score 0. Rows are judged one by one.
    """
    words = F.expr(f"""
        CASE WHEN text RLIKE '(?i){_KEYWORD}'
             THEN filter(split(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), r'[{_SEPARATORS}]+'), w -> w <> '')
             ELSE array() END""")
    near = F.expr(f"""
        transform(filter(sequence(0, size(words)), i -> get(words, i) RLIKE '^({_KEYWORD})$'), i -> struct(i AS at, concat(
            ' ', array_join(slice(words, greatest(i - {_REACH}, 0) + 1, least(i, {_REACH}) + 1), ' '), '> ',
            array_join(slice(words, i + 2, {_REACH}), ' '), ' ') AS words))""")
    found = F.expr(f"""
        transform(near, n -> transform(
            filter({_rules()}, r -> contains(n.words, r.word) AND n.words RLIKE r.pattern),
            r -> struct(r.priority, r.sure, r.label, r.base,
                n.at + 1 - size(split(trim(substring_index(regexp_substr(n.words, r.pattern), '>', 1)), ' ')) AS first,
                n.at + size(filter(split(substring_index(regexp_substr(n.words, r.pattern), '>', -1), ' '), w -> w <> '')) AS last)))""")
    kept = F.expr(f"""
        flatten(transform(found, (own, k) -> filter(own, f -> f.base OR NOT exists(
            flatten(slice(found, greatest(k - {_REACH}, 0) + 1, {2 * _REACH} + 1)),
            o -> o.priority > f.priority AND o.first <= f.first AND o.last >= f.last))))""")
    rows = docs.select("doc_id", "text", F.expr(f"regexp_count(coalesce(text, ''), r'[^{_SEPARATORS}]+')").cast("long").alias("n_words"), words.alias("words"))
    some = rows.select("doc_id", "n_words", near.alias("near"))
    some = some.select("doc_id", "n_words", found.alias("found")).select("doc_id", "n_words", kept.alias("findings"))
    base = F.filter("findings", lambda f: f["base"])
    some = some.select("doc_id", "n_words", "findings", base.alias("base"))
    return some.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first").cast("long").alias("first_word"),
        F.array_max("base.first").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("findings.label")), ",").alias("labels"),
        F.coalesce(F.array_max("findings.sure"), F.lit(0.0)).alias("score"),
        "findings",
    )


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of each document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("findings")

"""License scans: ordered signature rules over whole texts.

A text is reduced to its lower-case words. A rule's expression is tried only
on texts that hold the rule's key words. Detections may overlap: one that lies
inside another of the same or a higher rank is suppressed, so "apache license
version 2 0" leaves no second finding for "apache license".
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.llm import license_rules as data
from ctrkit.llm.rows import map_texts

# Rank and confidence of each kind of rule; the first outranks the others.
TEXT, TAG, GRANT, NAME, PHRASE = range(5)
CONFIDENCE = {TEXT: 1.0, TAG: 0.95, GRANT: 0.9, NAME: 0.7, PHRASE: 0.5}

# ASCII other than letters and digits parts words; A-Z count as a-z.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
               for c in range(256))


@dataclass(frozen=True)
class Rule:
    rank: int
    label: str
    needs: frozenset[bytes]
    expression: re.Pattern[bytes]


@dataclass
class Detection:
    label: str
    rank: int
    start: int  # in words, from 0
    stop: int
    kept: bool = True


def _rule(rank: int, label: str, needs: str, expression: str) -> Rule:
    return Rule(rank, label, frozenset(needs.encode().split()),
                re.compile(rb"(?<![^ ])(?:" + expression.encode() + rb")(?![^ ])"))


@cache
def signature_rules() -> tuple[Rule, ...]:
    """All rules in order of rank. Each named licence has three: its tag in a
    source file, a sentence that grants it, and its name alone, unless that is a
    plain phrase."""
    def lines(table: str) -> list[list[str]]:
        return [line.split(" | ") for line in table.strip().splitlines()]

    rules = [_rule(TEXT, *line) for line in lines(data.TEXTS)]
    names = lines(data.NAMES)
    for elements, name in lines(data.CC_ELEMENTS):
        for version in data.CC_VERSIONS:
            spaced = f"{elements} {version}".replace("-", " ").replace(".", " ")
            needs = " ".join(sorted({"by", *version.split(".")}))
            names.append([f"cc-{elements}-{version}", "cc " + needs, f"cc {spaced}"])
            names.append([f"cc-{elements}-{version}", "creative commons",
                          f"creative commons {name} {version.replace('.', ' ')}"])
    for label, needs, name in names:
        tag = label.replace("-", " ").replace(".", " ")
        rules.append(_rule(TAG, label, "spdx identifier " + tag.split()[0],
                           rf"spdx license identifier {tag}(?: only| or later)?"))
        rules.append(_rule(GRANT, label, needs, rf"(?:licensed|released|distributed|available) under "
                           rf"(?:the )?(?:terms of )?(?:the )?{name}"))
        if name not in data.PHRASES:
            rules.append(_rule(NAME, label, needs, name))
    rules += [_rule(PHRASE, label, phrase, phrase) for phrase, label in data.PHRASES.items()]
    return tuple(sorted(rules, key=lambda rule: rule.rank))


def scan(text: str | None) -> tuple[int, list[Detection]]:
    """Number of words and all detections by place; null counts as empty."""
    words = (text or "").encode().translate(_WORDS).split()
    rules = signature_rules()
    known = set().union(*(rule.needs for rule in rules)) if not hasattr(scan, "known") else scan.known
    scan.known = known
    found = known.intersection(words)
    tried = [rule for rule in rules if rule.needs <= found] if found else []
    if not tried:
        return len(words), []
    line = b" ".join(words)
    spans = sorted(((match.start(), match.end(), rule) for rule in tried
                    for match in rule.expression.finditer(line)), key=lambda span: span[0])
    detections, place, word = [], 0, 0
    for start, stop, rule in spans:
        word += line.count(b" ", place, start)
        place = start
        detections.append(Detection(rule.label, rule.rank, word,
                                    word + line.count(b" ", start, stop) + 1))
    suppress(detections)
    return len(words), detections


def suppress(detections: list[Detection]) -> None:
    """Marks detections inside another of the same or a higher rank. Of equal
    spans the higher rank stays, then the label that sorts first."""
    reach = [-1] * (len(CONFIDENCE))  # furthest stop so far, by rank
    for found in sorted(detections, key=lambda x: (x.start, -x.stop, x.rank, x.label)):
        found.kept = max(reach[:found.rank + 1]) < found.stop
        reach[found.rank] = max(reach[found.rank], found.stop)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The detections of every document: id, n_words, and an array of
    (label, rank, start, stop, kept) by place, in words from 0.

    An empty or null text has no words and no detections. Equal documents get
    equal rows; an empty table gives an empty one.
    """
    def make():
        def run(texts):
            return [(n, [vars(found) for found in detections])
                    for n, detections in map(scan, texts)]
        return run

    return map_texts(docs, make, "n_words bigint, detections array<struct<label:string,rank:int,"
                     "start:bigint,stop:bigint,kept:boolean>>", id_col, text_col)


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: where the plain licence phrases stand, all labels,
    and the confidence of the best detection."""
    base = F.filter("detections", lambda x: x["rank"] == PHRASE)
    kept = F.filter("detections", lambda x: x["kept"] | (x["rank"] == PHRASE))
    confidence = F.create_map(*(F.lit(x) for pair in CONFIDENCE.items() for x in pair))

    def labels(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    starts = F.transform(base, lambda x: x["start"])
    best = F.array_min(F.transform("detections", lambda x: x["rank"]))
    return scan_licenses(docs).select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(kept).alias("labels"),
        F.coalesce(confidence[best], F.lit(0.0)).alias("score"),
        F.size(F.filter("detections", lambda x: ~x["kept"])).cast("bigint").alias("n_suppressed"))

"""License notices in documents, by ordered signature rules.

A rule is a regular expression over a document's lower-case words, with the words that any
match must hold; a document is searched only by the rules whose words it has.  Rules are
ordered in ranks: identifiers, sentences of license texts, licenses named with their
version, and bare names.  A find that lies within another one of the same or a higher
rank is suppressed, so "apache license version 2.0" is not also some "apache license".
Only DataFrame operations are used.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewguard.llm.frames import ROW, written

IDENTIFIER, SENTENCE, VERSION, NAME = range(1, 5)
#: How sure a find of each rank is.
CONFIDENCE = {IDENTIFIER: 1.0, SENTENCE: 0.9, VERSION: 0.8, NAME: 0.5}

# Licenses by SPDX identifier: words that a match must hold, and how their names are written.
_VERSIONS = """
apache-1.1      | apache        | apache (software )?licen[cs]e (version |v )?1 1
apache-2.0      | apache        | apache (software )?(licen[cs]e )?(version |v ?)?2( 0)?( licen[cs]e)?
gpl-1.0         | gnu           | gnu (general public licen[cs]e|gpl) (version |v ?)?1( 0)?
gpl-2.0         | gnu           | gnu (general public licen[cs]e|gpl) (version |v ?)?2( 0)?
gpl-3.0         | gnu           | gnu (general public licen[cs]e|gpl) (version |v ?)?3( 0)?
gpl-2.0         | gpl           | gpl (version |v ?)?2( 0)?
gpl-3.0         | gpl           | gpl (version |v ?)?3( 0)?
gpl-2.0         | gplv2         | (gnu )?gplv2
gpl-3.0         | gplv3         | (gnu )?gplv3
lgpl-2.0        | library       | (gnu )?library general public licen[cs]e (version |v ?)?2( 0)?
lgpl-2.1        | lesser        | (gnu )?lesser general public licen[cs]e (version |v ?)?2 1
lgpl-3.0        | lesser        | (gnu )?lesser general public licen[cs]e (version |v ?)?3( 0)?
agpl-3.0        | affero        | (gnu )?affero general public licen[cs]e (version |v ?)?3( 0)?
agpl-3.0        | agplv3        | (gnu )?agplv3
gfdl-1.1        | documentation | (gnu )?free documentation licen[cs]e (version |v ?)?1 1
gfdl-1.2        | documentation | (gnu )?free documentation licen[cs]e (version |v ?)?1 2
gfdl-1.3        | documentation | (gnu )?free documentation licen[cs]e (version |v ?)?1 3
bsd-2-clause    | bsd           | (simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd)( licen[cs]e)?
bsd-3-clause    | bsd           | (revised bsd|modified bsd|new bsd|bsd 3 clause|3 clause bsd|three clause bsd)( licen[cs]e)?
bsd-4-clause    | bsd           | (original bsd|bsd 4 clause|4 clause bsd|four clause bsd)( licen[cs]e)?
0bsd            | bsd           | (zero clause bsd|bsd zero clause|0 clause bsd)( licen[cs]e)?
mpl-1.0         | mozilla       | mozilla public licen[cs]e (version |v ?)?1 0
mpl-1.1         | mozilla       | mozilla public licen[cs]e (version |v ?)?1 1
mpl-2.0         | mozilla       | mozilla public licen[cs]e (version |v ?)?2( 0)?
epl-1.0         | eclipse       | eclipse public licen[cs]e (version |v ?)?1( 0)?
epl-2.0         | eclipse       | eclipse public licen[cs]e (version |v ?)?2( 0)?
cpl-1.0         | common        | common public licen[cs]e (version |v ?)?1( 0)?
cddl-1.0        | distribution  | common development and distribution licen[cs]e (version |v ?)?1( 0)?
cddl-1.1        | distribution  | common development and distribution licen[cs]e (version |v ?)?1 1
eupl-1.1        | european      | european union public licen[cs]e (version |v ?)?1 1
eupl-1.2        | european      | european union public licen[cs]e (version |v ?)?1 2
artistic-1.0    | artistic      | artistic licen[cs]e (version |v ?)?1( 0)?
artistic-2.0    | artistic      | artistic licen[cs]e (version |v ?)?2( 0)?
afl-2.1         | academic      | academic free licen[cs]e (version |v ?)?2 1
afl-3.0         | academic      | academic free licen[cs]e (version |v ?)?3( 0)?
osl-2.1         | open          | open software licen[cs]e (version |v ?)?2 1
osl-3.0         | open          | open software licen[cs]e (version |v ?)?3( 0)?
apsl-2.0        | apple         | apple public source licen[cs]e (version |v ?)?2( 0)?
bsl-1.0         | boost         | boost software licen[cs]e (version |v ?)?1( 0)?
busl-1.1        | business      | business source licen[cs]e (version |v ?)?1 1
sspl-1.0        | server        | server side public licen[cs]e (version |v ?)?1( 0)?
zpl-2.1         | zope          | zope public licen[cs]e (version |v ?)?2 1
php-3.01        | php           | php licen[cs]e (version |v ?)?3 01
python-2.0      | python        | python (software foundation )?licen[cs]e (version |v ?)?2( 0)?
ofl-1.1         | sil           | sil open font licen[cs]e (version |v ?)?1 1
ecl-2.0         | educational   | educational community licen[cs]e (version |v ?)?2( 0)?
lppl-1.3c       | latex         | latex project public licen[cs]e (version |v ?)?1 3c
upl-1.0         | universal     | universal permissive licen[cs]e (version |v ?)?1( 0)?
odbl-1.0        | database      | open (data commons open )?database licen[cs]e (version |v ?)?1( 0)?
pddl-1.0        | dedication    | public domain dedication and licen[cs]e (version |v ?)?1( 0)?
cc0-1.0         | cc0           | (creative commons )?cc0( 1 0)?
"""

_NAMES = """
gpl             | gnu           | gnu general public licen[cs]e
gpl             | gpl           | gpl licen[cs]e
lgpl            | lesser        | (gnu )?lesser general public licen[cs]e
lgpl            | lgpl          | lgpl licen[cs]e
agpl            | affero        | (gnu )?affero general public licen[cs]e
gfdl            | documentation | (gnu )?free documentation licen[cs]e
apache          | apache        | apache (software )?licen[cs]e
mit             | mit           | mit licen[cs]e
mit             | expat         | expat licen[cs]e
bsd             | bsd           | bsd (style )?licen[cs]e
mpl             | mozilla       | mozilla public licen[cs]e
epl             | eclipse       | eclipse public licen[cs]e
cpl             | common        | common public licen[cs]e
cddl            | distribution  | common development and distribution licen[cs]e
eupl            | european      | european union public licen[cs]e
artistic        | artistic      | (clarified )?artistic licen[cs]e
afl             | academic      | academic free licen[cs]e
osl             | open          | open software licen[cs]e
apsl            | apple         | apple public source licen[cs]e
bsl             | boost         | boost software licen[cs]e
busl            | business      | business source licen[cs]e
sspl            | server        | server side public licen[cs]e
zpl             | zope          | zope public licen[cs]e
php             | php           | php licen[cs]e
psf             | python        | python (software foundation )?licen[cs]e
ofl             | font          | (sil )?open font licen[cs]e
isc             | isc           | isc licen[cs]e
zlib            | zlib          | zlib( libpng)? licen[cs]e
x11             | x11           | x11 licen[cs]e
curl            | curl          | curl licen[cs]e
openssl         | openssl       | openssl licen[cs]e
postgresql      | postgresql    | postgresql licen[cs]e
ncsa            | illinois      | university of illinois( ncsa)? open source licen[cs]e
wtfpl           | wtfpl         | wtfpl
unlicense       | unlicense     | the unlicense
ms-pl           | microsoft     | microsoft public licen[cs]e
ms-rl           | microsoft     | microsoft reciprocal licen[cs]e
vim             | vim           | vim licen[cs]e
ruby            | ruby          | ruby licen[cs]e
odbl            | database      | open database licen[cs]e
ogl             | government    | open government licen[cs]e
cc-by           | cc            | cc by
cc-by           | creative      | creative commons attribution
cc              | creative      | creative commons licen[cs]e
public-domain   | domain        | (in|into|to) the public domain
all-rights      | reserved      | all rights reserved
"""

# Sentences that only the license's own text or notice has.
_SENTENCES = """
mit             | hereby        | permission is hereby granted free of charge to any person obtaining a copy of this software
mit             | substantial   | shall be included in all copies or substantial portions of the software
isc             | fee           | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd             | binary        | redistribution and use in source and binary forms with or without modification are permitted
bsd-2-clause    | binary        | redistributions in binary form must reproduce the above copyright notice
bsd-3-clause    | endorse       | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause    | advertising   | all advertising materials mentioning features or use of this software must display
apache-2.0      | compliance    | you may not use this file except in compliance with the licen[cs]e
gpl             | redistribute  | you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e
lgpl            | redistribute  | you can redistribute it and or modify it under the terms of the gnu lesser general public licen[cs]e
agpl            | redistribute  | you can redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e
gpl             | merchantability | without even the implied warranty of merchantability or fitness for a particular purpose
gfdl            | invariant     | with no invariant sections no front cover texts and no back cover texts
mpl-1.1         | mozilla       | the contents of this file are subject to the mozilla public licen[cs]e version 1 1
mpl-2.0         | mozilla       | this source code form is subject to the terms of the mozilla public licen[cs]e
epl             | accompanying  | this program and the accompanying materials are made available under the terms of the eclipse public licen[cs]e
bsl-1.0         | boost         | distributed under the boost software licen[cs]e version 1 0
zlib            | misrepresented | the origin of this software must not be misrepresented
zlib            | altered       | altered source versions must be plainly marked as such
unlicense       | unencumbered  | this is free and unencumbered software released into the public domain
wtfpl           | fuck          | do what the fuck you want to public licen[cs]e
cc0-1.0         | waived        | has waived all copyright and related or neighboring rights
cc-by           | attribution   | this work is licensed under a creative commons attribution( \\d \\d)?( international| unported)? licen[cs]e
cc-by-sa        | sharealike    | creative commons attribution sharealike
cc-by-nc        | noncommercial | creative commons attribution noncommercial
cc-by-nd        | noderivatives | creative commons attribution noderivatives
cc-by-nd        | noderivs      | creative commons attribution noderivs
proprietary     | confidential  | (proprietary and confidential|confidential and proprietary)
proprietary     | prohibited    | unauthorized copying of this file via any medium is strictly prohibited
"""

_GRANT = "(licensed|released|distributed|available|published|provided) under (the )?(terms of the )?"


@dataclass(frozen=True)
class Rule:
    label: str
    rank: int
    needs: tuple[str, ...]  # words that every match holds
    pattern: str  # over words with one space between them


def _table(text: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split("|", 2)] for line in text.strip().splitlines()]


def license_rules() -> list[Rule]:
    """All rules in order: of two that find the same words, the earlier one counts."""
    versions, names = _table(_VERSIONS), _table(_NAMES)
    # Creative Commons licenses come in every version with every set of conditions.
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        for terms in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"):
            words = f"{terms} {version}".replace("-", " ").replace(".", " ")
            versions.append([f"cc-{terms}-{version}", "cc", f"cc {words}"])
    rules = []
    for label in dict.fromkeys(label for label, _, _ in versions + names):
        words = re.sub(r"\W", " ", label)
        rules.append(Rule(label, IDENTIFIER, ("spdx",), f"spdx licen[cs]e identifier {words}( only| or later)?"))
        rules.append(Rule(label, IDENTIFIER, ("opensource",), f"opensource org licenses {words}"))
    rules += [Rule(label, SENTENCE, (word,), pattern) for label, word, pattern in _table(_SENTENCES)]
    for rank, table in ((VERSION, versions), (NAME, names)):
        rules += [Rule(label, rank, (word, "under"), _GRANT + f"({pattern})") for label, word, pattern in table]
        rules += [Rule(label, rank, (word,), pattern) for label, word, pattern in table]
    return rules


def find_licenses(
    docs: DataFrame, rules: list[Rule] | None = None, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, n_words and ``found``.

    ``found`` holds every match of every rule as rule (its place in ``rules``), label, rank,
    first and last word (from 0), and whether it is kept or suppressed; it is in order of place.  Words
    are runs of ASCII letters, digits and other characters outside ASCII, in lower case.
    A null text has no words.  Rows that repeat an id stay apart, and other columns are not
    read.
    """
    rules = license_rules() if rules is None else rules
    rows = [{"rule": i, "label": r.label, "rank": r.rank, "needs": r.needs, "pattern": f" (?:{r.pattern})(?= )"} for i, r in enumerate(rules)]
    table = F.from_json(F.lit(json.dumps(rows)), "array<struct<rule: int, label: string, rank: int, needs: array<string>, pattern: string>>")
    needed = F.array_distinct(F.flatten(F.transform(table, lambda rule: rule["needs"])))

    lower = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    plain = F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    words = docs.select(F.col(id_col).alias("id"), plain.alias("plain")).withColumn("words", F.split("plain", " "))
    known = words.select(
        F.monotonically_increasing_id().alias(ROW),
        "id",
        "plain",
        F.when(F.col("plain") == "", 0).otherwise(F.size("words")).cast("long").alias("n_words"),
        F.array_intersect("words", needed).alias("present"),
    )

    def spaces(text):
        return F.length(text) - F.length(F.replace(text, F.lit(" ")))

    def parts(rule):
        """The text cut before each match, as numbers of words: in all, and in the match."""
        marked = F.regexp_replace(F.concat(F.lit(" "), "plain", F.lit(" ")), rule["pattern"], F.lit("\x01$0\x02"))
        return F.transform(
            F.split(marked, "\x01"),
            lambda part, i: F.struct(
                rule["rule"].alias("rule"),
                i.alias("part"),
                spaces(part).alias("words"),
                F.when(i > 0, spaces(F.substring_index(part, "\x02", 1))).alias("matched"),
            ),
        )

    searched = F.filter(table, lambda rule: F.size(F.array_except(rule["needs"], F.col("present"))) == 0)
    matched = F.filter(F.transform(searched, parts), lambda found: F.size(found) > 1)
    scanned = written(
        known.select(ROW, "id", "n_words", F.when(F.size("present") > 0, F.flatten(matched)).alias("parts")), "license_parts"
    )

    of_rule = F.element_at(table, F.col("rule") + 1)
    before = Window.partitionBy(ROW, "rule").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        scanned.select(ROW, F.inline("parts"))
        .repartition(ROW)
        .withColumn("first", F.sum("words").over(before))
        .where("part > 0")
        .withColumn("last", F.col("first") + F.col("matched") - 1)
        .withColumns({"label": of_rule["label"], "rank": of_rule["rank"]})
    )
    # What could hold a find comes before it in this order.
    outer = Window.partitionBy(ROW).orderBy("first", F.desc("last"), "rank", "rule").rowsBetween(Window.unboundedPreceding, -1)
    reach = [F.max(F.when(F.col("rank") <= rank, F.col("last"))).over(outer) for rank in CONFIDENCE]
    held = F.coalesce(F.element_at(F.array(*reach), F.col("rank")) >= F.col("last"), F.lit(False))
    found = places.withColumn("kept", ~held).groupBy(ROW).agg(
        F.array_sort(F.collect_list(F.struct("first", "last", "rule", "label", "rank", "kept"))).alias("found")
    )
    none = F.array().cast(found.schema["found"].dataType)
    return scanned.join(found, ROW, "left").select(F.col("id").alias(id_col), "n_words", F.coalesce("found", none).alias("found"))

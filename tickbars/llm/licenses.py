"""Find license notices by ordered signature rules, with Spark SQL functions only.

A text's words are joined by single spaces, so rules need no care for markup
or line breaks.  Each rule is a regular expression with a keyword that must
occur first, which spares most texts most rules.  A detection inside another
is dropped: "apache license" inside "apache license version 2 0" is the weaker
reading.  Where several cover the same words the surest one stays, and of
equally sure ones the rule that is listed first.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that always give their label.
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Wordings of each license, as they read without signs; words in brackets may be missing, | parts alternatives.
# First the names, in full and short.
NAMES = """
apache-2.0: apache [software] license [version|v] 2 [0]; apache license v2 [0]; apache 2 0 license; apache v2 license; asl 2 0
apache-1.1: apache [software] license [version|v] 1 1; apache 1 1 license
apache-1.0: apache [software] license [version|v] 1 0
mit: mit license; mit open source license; mit style license; expat license; x11 license; mit x11 license; mit expat license; mit licensed; mit licence
mit-0: mit no attribution; mit 0 license
isc: isc license; isc licence; isc licensed
bsd-2-clause: simplified bsd license; bsd 2 clause; 2 clause bsd; freebsd license; two clause bsd
bsd-3-clause: new bsd license; modified bsd license; revised bsd license; bsd 3 clause; 3 clause bsd; three clause bsd
bsd-4-clause: original bsd license; bsd 4 clause; 4 clause bsd; four clause bsd
0bsd: 0bsd; zero clause bsd; bsd zero clause
bsd: bsd license; bsd style license; bsd licensed; bsd licence
gpl-1.0: general public license version 1; gplv1
gpl-2.0: [gnu] general public license version 2 [0]; [gnu] general public license v 2 [0]; [gnu] general public license v2 [0]; gpl v2; gpl 2 0; gplv2; gpl version 2; gnu gpl 2; gpl2
gpl-3.0: [gnu] general public license version 3 [0]; [gnu] general public license v 3 [0]; [gnu] general public license v3 [0]; gpl v3; gpl 3 0; gplv3; gpl version 3; gnu gpl 3; gpl3
gpl: gnu gpl; gpl license; gpl licensed
lgpl-2.0: gnu library general public license version 2 [0]; [gnu] lesser general public license [version|v] 2 [0]; lgpl 2 0
lgpl-2.1: [gnu] lesser general public license [version|v] 2 1; [gnu] lesser general public license v2 1; lgpl v2 1; lgpl 2 1; lgplv2 1; lgpl version 2 1
lgpl-3.0: [gnu] lesser general public license [version|v] 3 [0]; [gnu] lesser general public license v3 [0]; lgpl v3; lgpl 3 0; lgplv3; lgpl version 3
lgpl: [gnu] lesser general public license; gnu library general public license; gnu lgpl; lgpl license
agpl-3.0: [gnu] affero general public license [version|v] 3 [0]; [gnu] affero general public license v3 [0]; agpl v3; agpl 3 0; agplv3
agpl-2.0: [gnu] affero general public license [version|v] 2 [0]
agpl-1.0: [gnu] affero general public license [version|v] 1 [0]
agpl: [gnu] affero general public license; gnu agpl; agpl license
mpl-2.0: mozilla public license [version|v] 2 [0]; mozilla public license v2 [0]; mpl 2 0; mpl v2; mplv2
mpl-1.1: mozilla public license [version|v] 1 1; mpl 1 1
epl-2.0: eclipse public license [version|v] 2 [0]; epl 2 0; epl v2
epl-1.0: eclipse public license [version|v] 1 [0]; epl 1 0; epl v1
cddl-1.0: common development and distribution license [version|v] 1 0; cddl 1 0
cddl: common development and distribution license; cddl license
cc0-1.0: cc0 [1] [0] [universal]; creative commons zero
cc-by-nc-nd: creative commons attribution noncommercial noderivatives; creative commons attribution noncommercial noderivs
unlicense: [the] unlicense
wtfpl: wtfpl; do what the fuck you want to public license
zlib: zlib license; zlib libpng license
boost-1.0: boost software license [version|v] [1] [0]; bsl 1 0
artistic-2.0: artistic license 2 [0]; artistic license version 2 0
artistic-1.0: artistic license 1 0
python-2.0: python software foundation license [version] [2]; psf license; psfl
postgresql: postgresql license
ofl-1.1: sil open font license [version|v] 1 1; ofl 1 1
ofl: sil open font license
eupl-1.2: european union public license [version|v] 1 2; european union public licence [version|v] 1 2; eupl 1 2; eupl v1 2
eupl: european union public license; european union public licence
odbl-1.0: open database license [v|version] [1] [0]; open data commons open database license; odbl
odc-by-1.0: open data commons attribution license
pddl-1.0: public domain dedication and license; pddl
ms-pl: microsoft public license
ms-rl: microsoft reciprocal license
gfdl: gnu free documentation license; gfdl
ecl-2.0: educational community license [version|v] 2 0
ecl: educational community license
upl-1.0: universal permissive license
afl-3.0: academic free license [version|v] 3 0
afl: academic free license
osl-3.0: open software license [version|v] 3 [0]
cpl-1.0: common public license
ncsa: university of illinois ncsa open source license
openssl: openssl license
php-3.01: php license [version|v] 3 01
php: php license
ruby: ruby license
vim: vim license
w3c: w3c software notice and license
busl-1.1: business source license [version|v] 1 1
busl: business source license
sspl-1.0: server side public license
elastic-2.0: elastic license 2 0
cecill: cecill free software license agreement
mulan-2.0: mulan permissive software license [version|v] 2; mulan permissive software license v2
mulan: mulan permissive software license
blueoak-1.0.0: blue oak model license
openrail: openrail license; responsible ai license
"""
# What the licenses themselves say, for those that do not give their name.
BODIES = """
mit: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
isc: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd: redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause: may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause: all advertising materials mentioning features or use of this software must display
unlicense: this is free and unencumbered software released into the public domain
zlib: altered source versions must be plainly marked as such and must not be misrepresented as being the original software
boost-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
apache-2.0: unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
gpl: this program is free software you can redistribute it and or modify it
lgpl: this library is free software you can redistribute it and or modify it
mpl-2.0: this source code form is subject to the terms of the mozilla public license v 2 0
wtfpl: you just do what the fuck you want to
cc0-1.0: has waived all copyright and related or neighboring rights
"""
# Identifiers of the SPDX list, each found after its tag and after "licensed under".
SPDX = """
0BSD AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.0 Apache-1.1 Apache-2.0 APSL-2.0
Artistic-1.0 Artistic-2.0 BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear
BSD-4-Clause BSL-1.0 BUSL-1.1 CC0-1.0 CDDL-1.0 CDDL-1.1 CECILL-2.1 CECILL-B CECILL-C CPL-1.0 ECL-2.0 EFL-2.0
Elastic-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 FTL GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-2.0-only GPL-2.0-or-later
GPL-3.0 GPL-3.0-only GPL-3.0-or-later HPND ICU IJG IPL-1.0 ISC LGPL-2.0 LGPL-2.0-only LGPL-2.0-or-later LGPL-2.1
LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later Libpng LPPL-1.3c MIT MIT-0 MPL-1.0 MPL-1.1
MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA ODbL-1.0 ODC-By-1.0 OFL-1.1 OpenSSL OSL-3.0 PDDL-1.0 PHP-3.01 PostgreSQL
PSF-2.0 Python-2.0 QPL-1.0 Ruby SSPL-1.0 Unicode-DFS-2016 Unlicense UPL-1.0 Vim W3C WTFPL X11 Zlib ZPL-2.1
"""
# Names so short that they only count where a license is granted, as in "released under the GPL".
SHORT = "agpl apache bsd cddl epl gfdl gpl isc lgpl mit mpl wtfpl zlib"
CREATIVE = {
    "by": "attribution", "by-sa": "attribution sharealike", "by-nc": "attribution noncommercial", "by-nd": "attribution noderivatives",
    "by-nc-sa": "attribution noncommercial sharealike", "by-nc-nd": "attribution noncommercial noderivatives",
}
# How a license is granted: the wording before its name, and how sure the reading is.
GRANTS = [
    # The second branch finds the further licenses of an expression such as "MIT OR Apache-2.0".
    (r"(?:spdx license identifier |(?<= spdx license identifier .{1,60} (?:or|and) ))", 1.0),
    (r"licensed (?:to you )?under (?:the |an? )?(?:terms of (?:the )?)?", 0.95),
    (r"(?:re)?distributed under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?", 0.9),
    (r"(?:released|available|published|provided|offered) under (?:the )?(?:terms of (?:the )?)?", 0.9),
    (r"subject to (?:the )?(?:terms (?:and conditions )?of (?:the )?)?", 0.8),
    (r"", 0.6),
]
# Words that say little: a rule is looked for by another of its words if it has one.
USUAL = set("a and any are as by clause commons copy data free general identifier is it license licensed mit of open or public software source the this to under use version with you".split())


def signatures() -> list[tuple[str, str, str, float]]:
    """Label, keyword, pattern and sureness of every rule; all that a pattern matches has its keyword as a word."""
    wordings = [(label, text, "", 0.6) for label, text in wordings_of(NAMES)]
    wordings += [(label, text, "", 0.9) for label, text in wordings_of(BODIES)]
    for name in SPDX.split():
        words = re.sub("[^a-z0-9]+", " ", name.lower())
        label = {"x11": "mit", "bsl-1.0": "boost-1.0", "psf-2.0": "python-2.0"}.get(name.lower(), re.sub("-(only|or-later)$", "", name.lower()))
        wordings += [(label, f"spdx license identifier {words}", GRANTS[0][0], 1.0), (label, f"licensed under {words}", GRANTS[1][0], 0.95)]
    for name in SHORT.split():
        wordings.append((name, f"licensed under {name}", f"(?:{'|'.join(g for g, _ in GRANTS[1:4])})(?:gnu )?", 0.9))
    for short, full in CREATIVE.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            number = version.replace(".", " ")
            for text in (f"cc {short.replace('-', ' ')} {number}", f"creative commons {full} {number} [international|unported|generic] [license]"):
                wordings.append((f"cc-{short}-{version}", text, "", 0.6))
    found = []
    for label, text, grant, sure in wordings:
        needed = re.sub(r"\[[^]]*\]", "", text).split()
        keyword = max(needed, key=lambda word: (word not in USUAL and not word.isdigit(), len(word)))
        if grant:
            name = text.removeprefix("spdx license identifier ").removeprefix("licensed under ")
            pattern = grant + name
        else:
            pattern = "".join(f"(?: (?:{part[1:-1]}))?" if part[0] == "[" else f" {part}" for part in text.split())
            pattern = f"(?:{'|'.join(g for g, _ in GRANTS[1:-1])})?" + (pattern[1:] if pattern[0] == " " else re.sub(r"^\(\?: (.*?)\)\? ", r"(?:\1 )?", pattern))
        found.append((label, keyword, f"(?<= ){pattern}(?= )", sure))
    return found


def wordings_of(table: str) -> list[tuple[str, str]]:
    return [(label, text.strip()) for label, texts in (line.split(": ") for line in table.strip().splitlines()) for text in texts.split(";")]


def fold(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``aggregate`` for states that grow with the items.

    Spark copies the state at each step.  So ``step`` gets a state that holds the
    last result only, and its results are added to all earlier ones in blocks.
    ``start`` and the states are structs of ``at`` and an array, ``found``.
    """
    block = 256

    def add(state: Column, part: Column) -> Column:
        results = F.aggregate(part, F.struct(state["at"].alias("at"), F.slice(state["found"], -1, 1).alias("found")), step)
        earlier = F.slice(state["found"], F.lit(1), F.greatest(F.size(state["found"]) - 1, F.lit(0)))
        joined = lambda new: F.struct(new["at"].alias("at"), F.concat(earlier, new["found"]).alias("found"))
        return F.transform(F.array(results), joined)[0]  # names the results, which are computed once

    cut = lambda all_items: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_items) / block).cast("int")), lambda i: F.slice(all_items, i * block + 1, F.lit(block))
    )
    return F.aggregate(F.transform(F.array(items), cut)[0], start, add, lambda state: state["found"])


def spans(text: Column, pattern: Column) -> Column:
    """Start, end and text of every match, in one pass over the matches and what lies between them."""
    matches, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    pairs = F.zip_with(matches, gaps, lambda match, gap: F.struct(match.alias("text"), F.length(gap).alias("gap")))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        span = F.struct(begin.alias("start"), (begin + F.length(pair["text"])).alias("end"), pair["text"].alias("text"))
        return F.struct(span["end"].alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,text:string>>").alias("found"))
    return fold(F.filter(pairs, lambda pair: pair["text"].isNotNull()), start, step)  # no match comes after the last gap


DETECTION = "struct<start:int,less_end:int,unsure:double,rule:int,label:string>"


def without_contained(found: Column) -> Column:
    """Detections that lie in no other one; of those that cover the same words, the surest, then the first rule's.

    Sorted by start, then length, sureness and rule, each only has to end after the last one kept (``at``).
    """
    step = lambda state, d: F.when(-d["less_end"] <= state["at"], state).otherwise(
        F.struct((-d["less_end"]).alias("at"), F.concat(state["found"], F.array(d)).alias("found"))
    )
    start = F.struct(F.lit(-1).alias("at"), F.array().cast(f"array<{DETECTION}>").alias("found"))
    return fold(F.array_sort(found), start, step)


def rules() -> Column:
    """All rules as an array."""
    return F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern"), F.lit(sure).alias("sure"), F.lit(i).alias("rule"))
        for i, (label, keyword, pattern, sure) in enumerate(signatures())
    ])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License notices of every document.

    Returns doc_id, n_words, n_base (places of the base phrases), first_word
    and last_word (word positions of the first and last of them, else null),
    base_labels and labels (distinct, sorted, comma-joined), score (how sure
    the best detection is, 0 without any) and detections (label, start, end
    and sure, by character of the joined words).  Only A-Z are lower-cased.  A
    null text counts as empty; repeated rows are scanned each.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    phrases = rf"(?<= )(?:{'|'.join(BASE)})(?= )"
    texts = docs.select(F.col("doc_id").cast("long"), F.translate(F.coalesce("text", F.lit("")), upper, lower).alias("text"))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    keywords = F.array(*[F.lit(k) for k in sorted({keyword for _, keyword, _, _ in signatures()} | {p.split()[0] for p in BASE})])
    joined = texts.select("doc_id", words.alias("split")).select(
        "doc_id",
        F.size("split").cast("long").alias("n_words"),
        F.array_intersect(keywords, F.col("split")).alias("present"),
        F.concat(F.lit(" "), F.array_join("split", " "), F.lit(" ")).alias("joined"),
    ).withColumn("words", F.when(F.size("present") > 0, F.col("joined"))).drop("joined")
    before = lambda end: F.length(F.regexp_replace(F.substring("words", F.lit(1), end), "[^ ]", "")).cast("long") - 1
    possible = F.filter(rules(), lambda r: F.array_contains("present", r["keyword"]))
    granted = lambda r, s: F.coalesce(*[
        F.when(s["text"].rlike(f"^{grant}"), F.greatest(r["sure"], F.lit(sure)))
        for grant, sure in GRANTS[:-1]
    ], r["sure"])
    found = F.when(F.col("words").isNotNull(), F.flatten(F.transform(possible, lambda r: F.transform(spans(F.col("words"), r["pattern"]), lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("less_end"), (-granted(r, s)).alias("unsure"), r["rule"].alias("rule"), r["label"].alias("label")
    )))))
    placed = joined.withColumn("base", spans(F.col("words"), F.lit(phrases))).withColumn("found", found)
    named = lambda d: F.struct(d["label"].alias("label"), d["start"].alias("start"), (-d["less_end"]).alias("end"), (-d["unsure"]).alias("sure"))
    kept = placed.withColumn("found", F.transform(without_contained(F.col("found")), named))
    label_of = F.create_map(*[F.lit(x) for pair in BASE.items() for x in pair])
    labelled = kept.withColumn("base_labels", F.array_distinct(F.transform("base", lambda s: label_of[s["text"]])))
    nothing = F.array().cast("array<string>")
    joined_labels = lambda labels: F.array_join(F.array_sort(F.array_distinct(F.coalesce(labels, nothing))), ",")
    return labelled.select(
        "doc_id",
        "n_words",
        F.when(F.col("base").isNull(), 0).otherwise(F.size("base")).cast("long").alias("n_base"),
        before(F.get("base", F.lit(0))["start"]).alias("first_word"),
        before(F.get("base", F.size("base") - 1)["start"]).alias("last_word"),
        joined_labels(F.col("base_labels")).alias("base_labels"),
        joined_labels(F.concat("base_labels", F.transform("found", lambda d: d["label"]))).alias("labels"),
        F.coalesce(F.greatest(
            F.array_max(F.transform("found", lambda d: d["sure"])), F.when(F.size("base") > 0, F.lit(0.6))
        ), F.lit(0.0)).cast("double").alias("score"),
        F.col("found").alias("detections"),
    )

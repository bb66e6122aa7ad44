"""License statements in documents, by ordered signature rules.

Texts are reduced to words, and every rule is a pattern over words with a
keyword that must occur before the pattern is tried. Rules have priorities:
an identifier tag or a grant outweighs a license text, which outweighs a bare
name. A detection inside a longer or better one is suppressed, so that
"licensed under the Apache License" is one grant and not also a name.
Everything runs as DataFrame functions; documents without any keyword are
passed over after one look.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.spans import bind, match_spans, no_spans, scan
from sluice.llm.tables import corpus_table

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases looked for everywhere, whatever the rules say.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: License label, a word of its name, and its name as a pattern over words.
NAMES = """
apache | apache | apache (software )?license( version)?( 2( 0)?| 1 1)?
mit | mit | mit( x11)? license
bsd | bsd | (modified |simplified |new |revised )?(2 clause |3 clause |4 clause )?bsd license
gpl | general public | (gnu )?general public license( version| v)?( [123])?
lgpl | lesser | (gnu )?lesser general public license( version| v)?( [23])?( 1)?
agpl | affero | (gnu )?affero general public license( version| v)?( 3)?
gfdl | free documentation | (gnu )?free documentation license( version)?( 1 [0-3])?
mpl | mozilla | mozilla public license( version)?( 1 [01]| 2 0)?
epl | eclipse | eclipse public license( version| v)?( [12] 0)?
edl | eclipse distribution | eclipse distribution license( version| v)?( 1 0)?
cddl | common development | common development and distribution license( version)?( 1 [01])?
cpl | common public | common public license( version)?( 1 0)?
eupl | european union | european union public licen[cs]e( version| v)?( 1 [0-2])?
artistic | artistic | (perl )?artistic license( version)?( [12] 0)?
zlib | zlib | zlib( libpng)? license
boost | boost | boost software license( version)?( 1 0)?
isc | isc | isc license
unlicense | unlicense | (the )?unlicense
wtfpl | do what the | do what the [a-z]+ you want to public license
psf | python | python( software foundation)? license( version)?( 2)?
php | php | php license( version)?( 3 01?)?
ruby | ruby | ruby license
openssl | openssl | openssl license
ofl | open font | (sil )?open font license( version)?( 1 1)?
odbl | open database | open (data commons open )?database license( version| v)?( 1 0)?
odc-by | data commons | open data commons attribution license( version| v)?( 1 0)?
ogl | open government | open government licen[cs]e( version| v)?( [123] 0)?
ms-pl | microsoft public | microsoft public license
ms-rl | reciprocal | microsoft reciprocal license
upl | universal permissive | universal permissive license( version| v)?( 1 0)?
ncsa | ncsa | (university of illinois )?ncsa( open source)? license
postgresql | postgresql | postgresql license
sspl | server side | server side public license( version| v)?( 1)?
bsl | business source | business source license( version)?( 1 1)?
elastic | elastic | elastic license( version)?( 2( 0)?)?
cc0 | cc0 | (creative commons )?cc0( 1 0)?( universal)?( license)?
cc-by-nc-nd | nc nd | (creative commons |cc )by nc nd( license)?( [1-4] [05])?
cc-by-nc-sa | nc sa | (creative commons |cc )by nc sa( license)?( [1-4] [05])?
cc-by-nc | by nc | (creative commons |cc )by nc( license)?( [1-4] [05])?
cc-by-nd | by nd | (creative commons |cc )by nd( license)?( [1-4] [05])?
cc-by-sa | by sa | (creative commons |cc )by sa( license)?( [1-4] [05])?
cc-by | commons attribution | creative commons attribution( license)?( [1-4] [05])?( international)?
"""

#: License label, a word of its short name, and short names and identifiers as a pattern over words.
SHORT_NAMES = """
apache | apache | apache( version)?( v?2( 0)?| 1 [01])?
mit | mit | mit( 0)?
bsd | bsd | ([0-4] clause )?bsd( [0-4] clause)?
gpl | gpl | (gnu )?gpl(v[123]| v?[123]| version [123])?( 0)?( only| or later)?
lgpl | lgpl | (gnu )?lgpl(v[23]| v?[23]| version [23])?( [01])?( only| or later)?
agpl | agpl | (gnu )?agpl(v[13]| v?[13]| version [13])?( 0)?( only| or later)?
gfdl | gfdl | (gnu )?gfdl( 1 [1-3])?( only| or later)?
mpl | mpl | mpl( v?[12])?( [01])?
epl | epl | epl( v?[12])?( 0)?
cddl | cddl | cddl( 1 [01])?
cpl | cpl | cpl( 1 0)?
eupl | eupl | eupl( 1 [0-2])?
artistic | artistic | artistic( [12] 0)?
zlib | zlib | zlib
boost | bsl | bsl 1 0
isc | isc | isc
unlicense | unlicense | unlicense
wtfpl | wtfpl | wtfpl
psf | psf | psf( 2 0)?
php | php | php 3 01?
openssl | openssl | openssl
ofl | ofl | (sil )?ofl( 1 [01])?
odbl | odbl | odbl( 1 0)?
odc-by | odc by | odc by( 1 0)?
ogl | ogl | ogl( uk)?( [123] 0)?
ms-pl | ms pl | ms pl
ms-rl | ms rl | ms rl
upl | upl | upl( 1 0)?
ncsa | ncsa | ncsa
postgresql | postgresql | postgresql
sspl | sspl | sspl( 1 0)?
bsl | busl | busl( 1 1)?
elastic | elastic | elastic 2 0
cc0 | cc0 | cc0( 1 0)?
cc-by-nc-nd | nc nd | cc by nc nd( [1-4] [05])?
cc-by-nc-sa | nc sa | cc by nc sa( [1-4] [05])?
cc-by-nc | by nc | cc by nc( [1-4] [05])?
cc-by-nd | by nd | cc by nd( [1-4] [05])?
cc-by-sa | by sa | cc by sa( [1-4] [05])?
cc-by | cc by | cc by( [1-4] [05])?
"""

#: Ways to state a license by its short name, which alone may mean something else. A tag may join identifiers.
SHORT_STATEMENTS = """
1 | 1.0 | spdx license identifier {name}
1 | 1.0 | (?<=spdx license identifier .{{1,60}} (or|and) ){name}
1 | 1.0 | (dual |re )?licensed (to you )?under (a |an |the )?(terms of )?(the )?{name}
1 | 0.95 | (released|distributed|published|available|provided) under (a |an |the )?(terms of )?(the )?{name}
2 | 0.9 | {name} licen[cs]ed
2 | 0.8 | licen[cs]e {name}
"""

#: Ways to state a license: priority, confidence, and a pattern around its name.
STATEMENTS = """
1 | 1.0 | spdx license identifier {name}
1 | 1.0 | (is |are )?(dual |re )?licensed (to you )?under (a |an |the )?(terms of )?(the )?{name}
1 | 0.95 | (released|distributed|published|available|made available|provided) under (a |an |the )?(terms of )?(the )?{name}
1 | 0.95 | (subject to|governed by|covered by) (a |an |the )?(terms (and conditions )?of )?(the )?{name}
3 | 0.7 | {name}
"""

#: Sentences of license texts: label, keyword and pattern.
TEXTS = """
mit | hereby granted | permission is hereby granted free of charge to any person obtaining a copy
isc | permission to use | permission to use copy modify and or distribute this software for any purpose
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd | neither the name | neither the name of [^ ]+( [^ ]+){0,8} nor the names of its contributors
gpl | free software | (is )?free software you can redistribute it and or modify it under the terms of
gpl | free software | everyone is permitted to copy and distribute verbatim copies of this license
unlicense | public domain | this is free and unencumbered software released into the public domain
public-domain | public domain | (dedicated to|released into|placed in|in) the public domain
boost | hereby granted | permission is hereby granted free of charge to any person or organization obtaining a copy
zlib | as is | this software is provided as is without any express or implied warranty
warranty | as is | (software|work|material) is provided (by [^ ]+( [^ ]+){0,8} )?as is( and any express)?
proprietary | proprietary | (proprietary and confidential|confidential and proprietary)
proprietary | permission | (reproduction|copying|redistribution|distribution) (without|requires) (prior )?(written )?permission
proprietary | prohibited | unauthori[sz]ed (copying|use|reproduction|distribution)( [^ ]+){0,8} prohibited
copyright | copyright | copyright (c )?(19|20)[0-9][0-9]( (19|20)[0-9][0-9])*
reserved | rights reserved | (all|some|no) rights reserved
"""

#: Every match of a rule or phrase holds one of these in lower case, the word "cc" or a GRANT; most documents hold none.
KEYWORDS = ("licen", "rights", "permission", "redistribution", "copyright", "verbatim", "domain", "proprietary",
            "unauthori", "contributors", "provided", "commons", "software")
#: Grants without any of the keywords, such as "released under Apache 2.0".
GRANT = "(?:released|distributed|published|available)[^a-z0-9]+under[^a-z0-9]"


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    score: float


def _rows(table: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split(" | ")] for line in table.strip().splitlines()]


def signature_rules() -> list[Rule]:
    """Every way to state every license, then the sentences of license texts, best priority first."""
    stated = [Rule(label, word, how.format(name=f"({name})"), int(priority), float(score))
              for ways, names in ((STATEMENTS, NAMES), (SHORT_STATEMENTS, SHORT_NAMES))
              for priority, score, how in _rows(ways) for label, word, name in _rows(names)]
    return sorted(stated + [Rule(label, word, text, 2, 0.9) for label, word, text in _rows(TEXTS)],
                  key=lambda rule: rule.priority)


def _gaps(piece: Column) -> Column:
    return F.char_length(piece) - F.char_length(F.replace(piece, F.lit(" "), F.lit("")))


def _word_spans(words: Column, pattern: Column | str) -> Column:
    """Matches over space-separated words; positions count words from 0."""
    found = match_spans(words, F.concat(F.lit("(?i)(?<= )(?:"), F.lit(pattern) if isinstance(pattern, str) else pattern,
                                        F.lit(")(?= )")), _gaps)
    return F.transform(found, lambda s: F.struct((s["start"] - 1).alias("start"), s["end"].alias("end"),
                                                 s["value"].alias("value")))


def _labelled(spans: Column, label: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                 F.lit(label).alias("label")))


_FOUND = "start: int, end: int, priority: int, label: string, score: double"


def _unsuppressed(detections: Column) -> Column:
    """Drop detections inside another of the same or a better priority.

    In order of start (longer first), a detection is inside an earlier one if
    it ends no later than the furthest end seen so far at its priority.
    """
    ordered = F.array_sort(F.transform(detections, lambda d: F.struct(
        d["start"].alias("start"), (-d["end"]).alias("back"), d["priority"].alias("priority"), d["label"].alias("label"),
        d["score"].alias("score"))))
    levels = (1, 2, 3)

    def reach(s: Column, d: Column) -> Column:
        return F.struct(*(F.when(d["priority"] <= p, F.greatest(s[f"reach{p}"], -d["back"])).otherwise(s[f"reach{p}"])
                          .alias(f"reach{p}") for p in levels))

    def kept(s: Column, d: Column) -> Column:
        inside = -d["back"] <= F.element_at(F.array(*(s[f"reach{p}"] for p in levels)), d["priority"])
        return F.when(~inside, F.struct(
            d["start"].alias("start"), (-d["back"]).alias("end"), d["priority"].alias("priority"),
            d["label"].alias("label"), d["score"].alias("score")))

    found = scan(ordered, F.struct(*(F.lit(-1).alias(f"reach{p}") for p in levels)), reach, kept, f"struct<{_FOUND}>")
    return F.filter(found, lambda d: d.isNotNull())


def find_licenses(docs: DataFrame, rules: list[Rule] | None = None, *, text_col: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Append what each document says about its license.

    ``n_words``; ``phrases``, every place of PHRASES, and ``licenses``, the
    unsuppressed detections of the rules, both as arrays of word ranges with a
    label (end exclusive, words from 0). Null and empty texts have no words
    and no detections; repeated rows each get their own. New columns replace input columns of the same name.
    """
    rules = signature_rules() if rules is None else rules
    table = F.from_json(F.lit(json.dumps([rule._asdict() for rule in rules])),
                        "array<struct<label: string, keyword: string, pattern: string, priority: int, score: double>>")
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    new = {"n_words", "phrases", "licenses"}
    kept = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep) if c not in new]

    # "lower" stands in a projection of its own, so that each text is converted once.
    lowered = docs.select(*kept, text.alias("__text"), F.lower(text).alias("__lower"))
    some = F.col("__lower").contains("cc") & F.col("__lower").rlike("(?<![a-z0-9])cc")
    some = some | F.col("__lower").contains("under") & F.col("__lower").rlike(GRANT)
    for keyword in KEYWORDS:
        some = some | F.col("__lower").contains(keyword)
    words = F.concat(F.lit(" "), F.regexp_replace("__text", GAP, " "), F.lit(" "))
    phrases = F.flatten(F.array(*(_labelled(_word_spans(F.col("__words"), phrase), label)
                                  for label, phrase in PHRASES.items())))
    active = bind(F.lower("__words"), lambda lower: F.filter(table, lambda r: lower.contains(r["keyword"])))
    detections = F.flatten(F.transform(active, lambda r: F.transform(
        _word_spans(F.col("__words"), r["pattern"]), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), r["priority"].alias("priority"),
            r["label"].alias("label"), r["score"].alias("score")))))
    found = F.col("__words").isNotNull()
    return (lowered.select(*kept, F.regexp_count("__text", F.lit(WORD)).cast("long").alias("n_words"),
                           F.when(some, F.regexp_replace(words, "  +", " ")).alias("__words"))
            .withColumn("phrases", F.when(found, phrases).otherwise(no_spans("start: int, end: int, label: string")))
            .withColumn("licenses", F.when(found, _unsuppressed(detections)).otherwise(no_spans(_FOUND)))
            .drop("__words"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with the number and range of the fixed phrases.

    ``score`` is the confidence of the best detection, 0 without any.
    """
    found = find_licenses(corpus_table(spark, data_dir, "documents"), keep=["doc_id"])
    names = lambda column: F.transform(column, lambda s: s["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts = F.transform("phrases", lambda s: s["start"].cast("long"))
    scores = F.concat(F.transform("licenses", lambda s: s["score"]), F.transform("phrases", lambda s: F.lit(0.6)))
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        joined(names("phrases")).alias("base_labels"),
                        joined(F.concat(names("phrases"), names("licenses"))).alias("labels"),
                        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"), "licenses")

"""Detect licenses with ordered signature rules, as one column expression.

Every rule is a pattern with a priority and a keyword.  A rule is tried only on
texts that hold its keyword.  Words of a name can be apart by any white space, as
in wrapped lines, so keywords are single words.  Where detections overlap, one that lies inside
another of the same or a higher priority is dropped: "GNU Lesser General Public
License" does not also report the plain GPL.

Three plain phrases are counted in every text besides: see ``PHRASES``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of these; everything else (ASCII signs and white space) separates words.
_WORD_CHAR = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

# Licenses by label: words of which every mention holds one, and a pattern of the name in lower case.
# A space in a pattern stands for any white space.
NAMES = {
    "0bsd": ("bsd", r"(?:zero[- ]clause bsd|0bsd)(?: license)?"),
    "afl": ("academic", r"academic free license"),
    "agpl-1.0": ("affero", r"affero general public license"),
    "agpl-3.0": ("affero", r"gnu affero general public license(?:,? (?:version |v)?3(?:\.0)?)?"),
    "apache-1.1": ("apache", r"apache (?:software )?license,? (?:version |v)?1\.1"),
    "apache-2.0": ("apache", r"apache(?: software)? license,? (?:version |v)?2(?:\.0)?"),
    "apsl": ("apple", r"apple public source license"),
    "artistic-1.0": ("artistic", r"artistic license(?: 1\.0)?"),
    "artistic-2.0": ("artistic", r"artistic license,? (?:version )?2\.0"),
    "beerware": ("beer", r"beer-?ware license"),
    "blueoak-1.0": ("oak", r"blue oak model license"),
    "bsd": ("bsd|berkeley", r"(?:berkeley software distribution|bsd)[- ]license"),
    "bsd-2-clause": ("bsd", r"(?:simplified bsd|freebsd|(?:2|two)[- ]clause bsd|bsd[- ]2[- ]clause) license"),
    "bsd-3-clause": ("bsd", r"(?:new bsd|modified bsd|revised bsd|(?:3|three)[- ]clause bsd|bsd[- ]3[- ]clause) license"),
    "bsd-4-clause": ("bsd", r"(?:original bsd|(?:4|four)[- ]clause bsd|bsd[- ]4[- ]clause) license"),
    "bsl-1.0": ("boost", r"boost software license"),
    "busl-1.1": ("business", r"business source license"),
    "cc0": ("cc0", r"cc0(?: 1\.0)?(?: universal)?"),
    "cc-by-sa": ("by-sa", r"(?:cc|creative commons)[ -]by-sa(?: [1-4]\.[05])?"),
    "cc-by-nc": ("by-nc", r"cc[ -]by-nc(?: [1-4]\.[05])?"),
    "cc-by-nc-sa": ("by-nc-sa", r"cc[ -]by-nc-sa(?: [1-4]\.[05])?"),
    "cc-by-nc-nd": ("by-nc-nd", r"cc[ -]by-nc-nd(?: [1-4]\.[05])?"),
    "cc-by-nd": ("by-nd", r"cc[ -]by-nd(?: [1-4]\.[05])?"),
    "cc-attribution": ("commons", r"creative commons attribution(?: [1-4]\.[05])?(?: international)?(?: license)?"),
    "cddl": ("distribution", r"common development and distribution license"),
    "cecill": ("cecill", r"cecill(?:-[bc])?(?: free software)? licen[cs]e"),
    "cpl-1.0": ("common", r"common public license"),
    "curl": ("curl", r"curl license"),
    "ecl-2.0": ("educational", r"educational community license"),
    "epl-1.0": ("eclipse", r"eclipse public license(?:,? (?:- )?(?:version |v ?)?1\.0)?"),
    "epl-2.0": ("eclipse", r"eclipse public license,? (?:- )?(?:version |v ?)?2\.0"),
    "eupl": ("european", r"european union public licen[cs]e"),
    "fdl": ("documentation", r"gnu free documentation license"),
    "freetype": ("freetype", r"freetype (?:project )?license"),
    "gpl-2.0": ("general", r"(?:gnu )?general public license,? (?:version |v)2(?:\.0)?"),
    "gpl-3.0": ("general", r"(?:gnu )?general public license,? (?:version |v)3(?:\.0)?"),
    "gpl-any": ("general", r"gnu general public license"),
    "hpnd": ("historical", r"historical permission notice and disclaimer"),
    "icu": ("icu", r"icu license"),
    "ijg": ("jpeg", r"independent jpeg group(?:'s)? license"),
    "ipl-1.0": ("ibm", r"ibm public license"),
    "isc": ("isc", r"isc license"),
    "json": ("json", r"json license"),
    "lgpl-2.1": ("lesser", r"gnu lesser general public license,? (?:version |v)2\.1"),
    "lgpl-3.0": ("lesser", r"gnu lesser general public license,? (?:version |v)3(?:\.0)?"),
    "lgpl-any": ("lesser", r"(?:gnu )?lesser general public license"),
    "lgpl-library": ("library", r"(?:gnu )?library general public license"),
    "lpl-1.02": ("lucent", r"lucent public license"),
    "lppl": ("latex", r"latex project public license"),
    "mit": ("mit", r"(?<![a-z])mit[- ]license"),
    "mit-0": ("mit", r"mit no attribution license"),
    "mpl-1.1": ("mozilla", r"mozilla public license,? (?:version |v ?)?1\.[01]"),
    "mpl-2.0": ("mozilla", r"mozilla public license(?:,? (?:version |v\.? ?)?2\.0)?"),
    "ms-pl": ("microsoft", r"microsoft public license"),
    "ms-rl": ("microsoft", r"microsoft reciprocal license"),
    "ncsa": ("ncsa", r"(?:university of illinois/)?ncsa open source license"),
    "odbl": ("database", r"open (?:data commons open )?database license"),
    "odc-by": ("commons", r"open data commons attribution license"),
    "ofl-1.1": ("font", r"(?:sil )?open font license"),
    "openssl": ("openssl", r"openssl license"),
    "osl-3.0": ("open", r"open software license"),
    "php-3.01": ("php", r"php license"),
    "postgresql": ("postgresql", r"postgresql licen[cs]e"),
    "psf-2.0": ("python", r"python software foundation license"),
    "qpl-1.0": ("public", r"q public license"),
    "rpl-1.5": ("reciprocal", r"reciprocal public license"),
    "ruby": ("ruby", r"ruby license"),
    "sspl-1.0": ("server", r"server side public license"),
    "unicode": ("unicode", r"unicode(?:,? inc\.?)? license agreement"),
    "unlicense": ("unlicense", r"(?:the )?unlicense"),
    "upl-1.0": ("universal", r"universal permissive license"),
    "vim": ("vim", r"vim license"),
    "w3c": ("w3c", r"w3c software (?:notice and )?license"),
    "wtfpl": ("want", r"do what the f\S+ you want to public license"),
    "x11": ("x11", r"x11 license"),
    "zlib": ("zlib", r"zlib(?:/libpng)? license"),
    "zpl-2.1": ("zope", r"zope public license"),
}
# Sentences of license texts that identify a license without naming it.
CLAUSES = {
    "apache-2.0": ("compliance", r"you may not use this file except in compliance with the license"),
    "bsd": ("redistribution", r"redistribution and use in source and binary forms"),
    "gpl-any": ("redistribute", r"this program is free software[:;,] you can redistribute it"),
    "isc": ("permission", r"permission to use, copy, modify,? and/?(?:or)? distribute this software"),
    "mit": ("hereby", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    "mpl-2.0": ("source", r"this source code form is subject to the terms"),
    "public-domain": ("domain", r"(?:released|dedicated|placed) (?:in)?to the public domain"),
    "zlib": ("as-is", r"this software is provided 'as-is', without any express or implied warranty"),
}
_NOTICE = r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?(?:gnu )?"
# Every mention that a rule can find holds all words of one of these.
GATES = ("licen", "spdx", "bsd", "cc0", "by-sa", "by-nc", "by-nd", "creative commons", "permission", "redistribut", "public domain", "as-is", "subject source")
PRIORITY_SCORE = (1.0, 0.9, 0.7, 0.6)


def _any_space(pattern: str) -> str:
    """The pattern with any white space where it has a space."""
    for plain, wide in ((r"[- ]", r"(?:-|\s+)"), (r"[ -]", r"(?:-|\s+)"), (" ?", r"\s*"), (" *", r"\s*"), (" ", r"\s+")):
        pattern = pattern.replace(plain, wide)
    return pattern


def rules() -> list[tuple[str, int, str, str]]:
    """All rules as label, priority (0 first), keyword and pattern.

    Each license has a rule for its machine-readable tag, for a notice that
    grants it, and for its bare name; clauses come last.
    """
    out = []
    for label, (keywords, name) in NAMES.items():
        tag = label.replace(".", r"\.")
        out.append((label, 0, "spdx", rf"spdx-license-identifier: *{tag}(?:-only|-or-later|-[0-9.]+)?(?![a-z0-9.-])"))
        for keyword in keywords.split("|"):
            out.append((label, 1, keyword, _NOTICE + name))
            out.append((label, 2, keyword, rf"(?<![a-z0-9]){name}"))
    out += [(label, 3, keyword, pattern) for label, (keyword, pattern) in CLAUSES.items()]
    return [(label, priority, keyword, _any_space(pattern)) for label, priority, keyword, pattern in out]


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once for all its uses in ``use``."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, rule: Column) -> Column:
    """Places of the rule's pattern, as structs that sort by start, longest and highest priority first."""
    found = F.struct(F.split(text, rule["pattern"], -1).alias("between"), F.regexp_extract_all(text, rule["pattern"], F.lit(0)).alias("hits"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,size:int,priority:int,label:string>>").alias("out"))

    def add(f: Column, a: Column, i: Column) -> Column:
        begin, size = a["at"] + F.length(f["between"][i]), F.length(f["hits"][i])
        span = F.struct(begin.alias("start"), (-size).alias("size"), rule["priority"].alias("priority"), rule["label"].alias("label"))
        return F.struct((begin + size).alias("at"), F.concat(a["out"], F.array(span)).alias("out"))

    places = lambda f: F.when(F.size(f["hits"]) > 0, F.sequence(F.lit(0), F.size(f["hits"]) - 1)).otherwise(F.array().cast("array<int>"))
    return _let(found, lambda f: F.aggregate(places(f), start, lambda a, i: add(f, a, i), lambda a: a["out"]))


def detections(text: Column) -> Column:
    """Detections that remain in each whole text: an array of start, end, priority and label, by start.

    Null and empty texts have none.
    """
    table = F.array(*(F.struct(F.lit(a).alias("label"), F.lit(b).alias("priority"), F.lit(c).alias("keyword"), F.lit(d).alias("pattern")) for a, b, c, d in rules()))
    levels = range(len(PRIORITY_SCORE))
    nothing = F.array().cast("array<struct<start:int,end:int,priority:int,label:string>>")
    start = F.struct(*(F.lit(-1).alias(f"reach{p}") for p in levels), nothing.alias("kept"))

    def step(a: Column, s: Column) -> Column:
        end = s["start"] - s["size"]
        # All detections before this one start no later, so those reaching its end contain it.
        inside = reduce(lambda x, y: x | y, ((s["priority"] >= p) & (a[f"reach{p}"] >= end) for p in levels))
        span = F.struct(s["start"].alias("start"), end.alias("end"), s["priority"].alias("priority"), s["label"].alias("label"))
        reach = (F.when(s["priority"] == p, F.greatest(a[f"reach{p}"], end)).otherwise(a[f"reach{p}"]).alias(f"reach{p}") for p in levels)
        return F.struct(*reach, F.when(inside, a["kept"]).otherwise(F.concat(a["kept"], F.array(span))).alias("kept"))

    def scan(low: Column) -> Column:
        fitting = F.filter(table, lambda r: F.contains(low, r["keyword"]))
        return F.aggregate(F.array_sort(F.flatten(F.transform(fitting, lambda r: _spans(low, r)))), start, step, lambda a: a["kept"])

    low = F.lower(text)
    gate = reduce(lambda a, b: a | b, (reduce(lambda a, b: a & b, (F.contains(low, F.lit(w)) for w in g.split())) for g in GATES))
    return F.coalesce(F.when(gate, _let(low, scan)), nothing)


def license_scan(text: Column) -> Column:
    """License phrases and licenses of each whole text, as a struct.

    n_words; n_base (places of all ``PHRASES``), first_word and last_word (their
    smallest and largest start, null without any) and base_labels; labels (the
    phrases' and the detected licenses') and score (how sure the best detection
    is, 0 without any).  A null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    count = lambda t: F.regexp_count(t, F.lit(_WORD_CHAR + "+")).cast("long")
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("last"))
    body = {label: _GAP.join(p.split()) for label, p in PHRASES.items()}

    def phrase(label: str) -> Column:
        parts = F.split(text, rf"(?i)(?<!{_WORD_CHAR}){body[label]}(?!{_WORD_CHAR})", -1)
        size = len(PHRASES[label].split())
        return _let(parts, lambda p: F.when(F.size(p) > 1, F.struct(
            (F.size(p) - 1).cast("long").alias("n"), count(p[0]).alias("first"),
            (count(text) - count(F.element_at(p, -1)) - size).alias("last"))).otherwise(none))

    gate = text.rlike("(?i)" + "|".join(body.values()))
    found = F.when(gate, F.array(*(phrase(x) for x in PHRASES))).otherwise(F.array(*(none for _ in PHRASES)))
    base = lambda f: F.filter(F.array(*(F.when(f[i]["n"] > 0, F.lit(x)) for i, x in enumerate(PHRASES))), lambda x: x.isNotNull())

    def summary(x: Column) -> Column:
        f, d = x["phrases"], x["detections"]
        best = F.array_min(F.transform(d, lambda s: s["priority"]))
        score = F.when(F.size(d) > 0, F.array(*(F.lit(s) for s in PRIORITY_SCORE))[best]).when(F.size(base(f)) > 0, 0.5).otherwise(0.0)
        return F.struct(
            x["n_words"].alias("n_words"),
            F.aggregate(f, F.lit(0).cast("long"), lambda a, p: a + p["n"]).alias("n_base"),
            F.array_min(F.transform(f, lambda p: p["first"])).alias("first_word"),
            F.array_max(F.transform(f, lambda p: p["last"])).alias("last_word"),
            F.array_sort(base(f)).alias("base_labels"),
            F.array_sort(F.array_union(base(f), F.transform(d, lambda s: s["label"]))).alias("labels"),
            score.alias("score"),
        )

    return _let(F.struct(count(text).alias("n_words"), found.alias("phrases"), detections(text).alias("detections")), summary)

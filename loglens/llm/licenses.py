"""License notices in documents, found by ordered signature rules."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.llm.hashing import letters, slices
from loglens.sources.tables import read_table

#: Phrases that name a license beyond doubt, as consecutive words.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, keywords, name as a pattern over words, versions ("-": none). Whatever the name matches holds
#: one of the keywords at the start of a word, so texts without any of them need no search.
LICENSES = """
agpl        | affero, agpl                          | (?:gnu )?(?:affero general public|agpl)                                        | 1 3
lgpl        | lesser general, library general, lgpl | (?:gnu )?(?:(?:lesser|library) general public|lgpl)                            | 2 2.1 3
gpl         | general public, gpl                   | (?:gnu )?(?:general public|gpl)                                                | 1 2 3
fdl         | free documentation, fdl, gfdl         | (?:gnu )?(?:free documentation|fdl|gfdl)                                       | 1.1 1.2 1.3
apache      | apache                                | apache(?: software)?                                                           | 1 1.1 2 2.0
mpl         | mozilla, mpl                          | (?:mozilla public|mpl)                                                         | 1 1.1 2
epl         | eclipse, epl                          | (?:eclipse public|epl)                                                         | 1 2
cddl        | common development, cddl              | (?:common development and distribution|cddl)                                   | 1 1.1
cpl         | common public                         | common public                                                                  | 1
eupl        | european union, eupl                  | (?:european union public|eupl)                                                 | 1.1 1.2
osl         | open software                         | open software                                                                  | 1 2 2.1 3
afl         | academic free                         | academic free                                                                  | 1.2 2 2.1 3
artistic    | artistic                              | artistic                                                                       | 1 2
bsd-2       | bsd                                   | (?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)                   | -
bsd-3       | bsd                                   | (?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd) | -
bsd-4       | bsd                                   | (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)                   | -
bsd         | berkeley software, bsd                | (?:berkeley software distribution|bsd)                                         | -
mit         | mit, expat                            | (?:mit|expat|mit x11)                                                          | -
mit-0       | mit                                   | (?:mit 0|mit no attribution)                                                   | -
isc         | isc                                   | isc                                                                            | -
zlib        | zlib                                  | (?:zlib|zlib libpng)                                                           | -
boost       | boost                                 | boost(?: software)?                                                            | 1
unlicense   | unlicense                             | unlicense                                                                      | -
wtfpl       | wtfpl                                 | wtfpl                                                                          | 2
python      | python, psf                           | (?:python software foundation|python|psf)                                      | 2
php         | php                                   | php                                                                            | 3 3.01
ruby        | ruby                                  | ruby                                                                           | -
openssl     | openssl                               | openssl                                                                        | -
postgresql  | postgresql                            | postgresql                                                                     | -
unicode     | unicode                               | unicode(?: data files and software)?                                           | 3
ofl         | sil open, open font, ofl              | (?:sil open font|open font|ofl)                                                | 1 1.1
odbl        | open database, odbl                   | (?:open database|odbl)                                                         | 1
cc0         | cc0                                   | (?:creative commons )?cc0                                                      | 1
cc-by-nc-nd | cc by                                 | cc by nc nd                                                                    | 2 2.5 3 4
cc-by-nc-sa | cc by                                 | cc by nc sa                                                                    | 2 2.5 3 4
cc-by-nc    | cc by                                 | cc by nc                                                                       | 2 2.5 3 4
cc-by-nd    | cc by                                 | cc by nd                                                                       | 2 2.5 3 4
cc-by-sa    | cc by                                 | cc by sa                                                                       | 2 2.5 3 4
cc-by       | cc by                                 | cc by                                                                          | 2 2.5 3 4
cc-by-nc-nd | creative commons                      | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?  | 2 2.5 3 4
cc-by-nc-sa | creative commons                      | creative commons attribution non ?commercial share ?alike                      | 2 2.5 3 4
cc-by-nc    | creative commons                      | creative commons attribution non ?commercial                                   | 2 2.5 3 4
cc-by-sa    | creative commons                      | creative commons attribution share ?alike                                      | 2 2.5 3 4
cc-by       | creative commons                      | creative commons attribution                                                   | 2 2.5 3 4
"""

#: How a name is used, most telling first: confidence, and the pattern around the name and its version.
USES = (
    (0.99, "spdx license identifier {name}{version}(?: only| or later)?"),
    (0.95, "(?:(?:licensed|released|distributed|available|published|provided|covered) under|covered by) (?:the )?(?:terms of )?(?:the )?{name}(?: international| public)*(?: licen[cs]e)?{version}"),
    # Programs that run under a language or a tool are not licensed by it.
    (0.9, "(?<! run )(?<! runs )(?<! running )(?<! works )(?<! tested )(?<! built )under (?:the )?(?:terms of )?(?:the )?{name}(?: international)?(?: licen[cs]e)?{version}"),
    (0.8, "{name}(?: international)?(?: public)? licen[cs]e{version}"),
)
#: Names that are clear on their own, without any word around them.
BARE = ("cc by", "affero, agpl", "unlicense", "wtfpl")

#: Notices that fix rights without naming a license: confidence, label, keyword, pattern.
NOTICES = (
    (0.9, "mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy"),
    (0.9, "isc", "permission", "permission to use copy modify and or distribute this software for any purpose"),
    (0.9, "bsd", "redistribution", "redistribution and use in source and binary forms"),
    (0.7, "public-domain", "domain", "(?:released|dedicated|placed|is) (?:in|into|to) the public domain"),
    (0.6, "all-rights-reserved", "reserved", "all rights reserved"),
    (0.5, "copyright", "copyright", "copyright (?:c )?(?:19|20)[0-9][0-9]"),
)

@lru_cache(maxsize=1)
def rules() -> list[tuple[float, str, frozenset[bytes], re.Pattern]]:
    """All rules, first the most telling: confidence, label, keywords, pattern over single-spaced words."""
    made = []
    for line in LICENSES.strip().splitlines():
        label, keywords, name, versions = (part.strip() for part in line.split(" | "))
        uses = USES + ((0.7, "{name}{version}"),) * (keywords in BARE)
        for version in [*reversed(versions.split()), "-"] if versions != "-" else ["-"]:
            number = "" if version == "-" else "(?: version| v)? ?v?" + version.replace(".", " ")
            for weight, use in uses:
                made.append((weight + 0.001 * (version != "-"), label + ("" if version == "-" else "-" + version), keywords, use.format(name=name, version=number)))
    made += NOTICES
    made.sort(key=lambda r: -r[0])
    return [(w, label, frozenset(f" {k}".encode() for k in keywords.split(", ")), re.compile(f"(?<= ){pattern}(?= )".encode())) for w, label, keywords, pattern in made]


@lru_cache(maxsize=1)
def all_keywords() -> frozenset[bytes]:
    """The keywords of all rules."""
    return frozenset().union(*(keywords for _, _, keywords, _ in rules()))


def detect(words: bytes) -> list[tuple[int, int, float, str]]:
    """Detections ``(start, end, confidence, label)`` in single-spaced words with a space at either end.

    Rules run in order. A detection inside the range of an earlier one is another reading of the
    same notice and is dropped, as is one that an equally sure but longer one contains.
    """
    held = {k for k in all_keywords() if k in words}
    found = [(w, m.start(), m.end(), label) for w, label, keywords, pattern in rules() if not held.isdisjoint(keywords) for m in pattern.finditer(words)]
    kept: list[tuple[int, int, float, str]] = []
    place = {start: i for i, start in enumerate(sorted({f[1] for f in found}), 1)}
    # The furthest end of kept detections up to each start, as a tree of ranges: one look tells whether any contains another.
    furthest = [0] * (len(place) + 1)
    for weight, start, end, label in sorted(found, key=lambda f: (-f[0], f[1] - f[2], f[1], f[3])):
        i, reach = place[start], 0
        while i:
            reach, i = max(reach, furthest[i]), i & (i - 1)
        if reach < end:
            kept.append((start, end, weight, label))
            i = place[start]
            while i < len(furthest):
                furthest[i], i = max(furthest[i], end), i + (i & -i)
    return sorted(kept)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    phrases = [(p.encode(), re.compile(f"(?<= ){p}(?= )".encode()), label) for p, label in PHRASES.items()]
    names = [f.split()[0] for f in FOUND.split(", ")]
    for batch in batches:
        for part, texts in slices(batch, "_text"):
            rows = []
            for text in texts:
                words = re.sub(b" {2,}", b" ", b" " + letters(text) + b" ")
                total = max(0, words.count(b" ") - 1)
                base = [(m.start(), label) for phrase, pattern, label in phrases if phrase in words for m in pattern.finditer(words)]
                more = detect(words)
                places = [words.count(b" ", 0, f(base)[0]) - 1 for f in (min, max)] if base else [None, None]
                labels = {label for _, label in base}
                unsure = 1.0
                for weight in [1.0] * bool(base) + [d[2] for d in more]:
                    unsure *= 1 - min(weight, 1.0)
                rows.append((total, len(base), *places, ",".join(sorted(labels)), ",".join(sorted(labels | {d[3] for d in more})), 1 - unsure))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()])]
            yield pa.RecordBatch.from_arrays([part.column("row"), *columns], names=["row", *names])


FOUND = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def license_notices(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``(row, <findings>)`` for every row; ``row`` is a struct of all its columns.

    Words are lower-cased runs of ASCII letters and digits and of all other characters beyond ASCII.
    ``n_base`` counts the places of the sure phrases, ``first_word`` and ``last_word`` are the least and
    largest of them (words from 0). ``labels`` adds what the signature rules find, and ``score`` is the
    chance that at least one finding is right.

    Null and empty texts have no words, no labels and score 0. An empty table gives an empty result. The
    input row stays packed, so its column names cannot clash.
    """
    packed = df.select(F.struct("*").alias("row"), F.col(text_col).alias("_text"))
    return packed.mapInArrow(_scan, StructType([packed.schema["row"], *StructType.fromDDL(FOUND)]))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return license_notices(read_table(spark, sf_dir, "documents").select("doc_id", "text")).select("row.doc_id", *[f.split()[0] for f in FOUND.split(", ")])

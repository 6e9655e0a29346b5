"""License phrases against a plain word search, and labels of typical notices. All texts are made up."""

import random
import re

from loglens.llm.licenses import LICENSES, PHRASES, detect, license_notices, rules

NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0 (the License)": "apache-2,apache-2.0",
    "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3",
    "This work is CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa-4",
    "GNU Lesser General Public License v2.1": "lgpl-2.1",
    "Released under the GPL version 3": "gpl-3",
    "distributed under the Apache 2.0": "apache-2.0",
    "available under Creative Commons Attribution 4.0": "cc-by-4",
    "the weather permits a walk": "",
}
#: Every way to write each license's name.
NAMES = {
    "agpl": "gnu affero general public, affero general public, gnu agpl, agpl",
    "lgpl": "gnu lesser general public, library general public, lgpl",
    "gpl": "gnu general public, general public, gnu gpl, gpl",
    "fdl": "gnu free documentation, free documentation, fdl, gfdl",
    "apache": "apache, apache software",
    "mpl": "mozilla public, mpl",
    "epl": "eclipse public, epl",
    "cddl": "common development and distribution, cddl",
    "cpl": "common public",
    "eupl": "european union public, eupl",
    "osl": "open software",
    "afl": "academic free",
    "artistic": "artistic",
    "bsd-2": "bsd 2 clause, bsd two clause, 2 clause bsd, two clause bsd, simplified bsd",
    "bsd-3": "bsd 3 clause, bsd three clause, 3 clause bsd, three clause bsd, new bsd, modified bsd, revised bsd",
    "bsd-4": "bsd 4 clause, bsd four clause, 4 clause bsd, four clause bsd, original bsd",
    "bsd": "berkeley software distribution, bsd",
    "mit": "mit, expat, mit x11",
    "mit-0": "mit 0, mit no attribution",
    "isc": "isc",
    "zlib": "zlib, zlib libpng",
    "boost": "boost, boost software",
    "unlicense": "unlicense",
    "wtfpl": "wtfpl",
    "python": "python software foundation, python, psf",
    "php": "php",
    "ruby": "ruby",
    "openssl": "openssl",
    "postgresql": "postgresql",
    "unicode": "unicode, unicode data files and software",
    "ofl": "sil open font, open font, ofl",
    "odbl": "open database, odbl",
    "cc0": "creative commons cc0, cc0",
    "cc-by-nc-nd": "cc by nc nd, creative commons attribution noncommercial noderivs, creative commons attribution non commercial no derivative works",
    "cc-by-nc-sa": "cc by nc sa, creative commons attribution noncommercial sharealike, creative commons attribution non commercial share alike",
    "cc-by-nc": "cc by nc, creative commons attribution noncommercial",
    "cc-by-nd": "cc by nd",
    "cc-by-sa": "cc by sa, creative commons attribution sharealike",
    "cc-by": "cc by, creative commons attribution",
}


def test_phrases_match_a_word_search(spark):
    rng = random.Random(4)
    parts = [*PHRASES, "cc", "by", "nc", "MIT", "Under the", "license", "é", "v2", ",", "--", "\n"]
    texts = [None, "", "...", "x" * 5000, "cc by nc by nc cc-by-nc"] + [" ".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(80)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = {r.row.doc_id: r for r in license_notices(df).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hits = [(p, label) for phrase, label in PHRASES.items() for p in range(len(words)) if words[p : p + len(phrase.split())] == phrase.split()]
        places = [p for p, _ in hits]
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(hits), min(places, default=None), max(places, default=None)), text
        assert r.base_labels == ",".join(sorted({label for _, label in hits}))
        assert {label for _, label in hits} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert license_notices(df.limit(0)).count() == 0


def test_typical_notices(spark):
    df = spark.createDataFrame([(t,) for t in NOTICES], "text string")
    assert {r.row.text: r.labels for r in license_notices(df).collect()} == NOTICES
    assert len(rules()) > 300


def test_each_name_is_found_without_other_words():
    assert set(NAMES) == {line.split(" | ")[0].strip() for line in LICENSES.strip().splitlines()}
    for label, names in NAMES.items():
        for name in names.split(", "):
            for use in ("spdx license identifier {}", "released under the {}", "under {}", "{} license"):
                assert {d[3] for d in detect(f" {use.format(name)} ".encode())} == {label}, (name, use)

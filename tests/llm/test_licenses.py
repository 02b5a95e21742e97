"""License signatures on made-up notices, and phrases against a plain scan."""

from __future__ import annotations

import random
import re

import pytest

from feedline.llm.licenses import PHRASES, SIGNATURES, detections, scan, signatures, with_licenses
from tests.llm.corpus import ODD, prose, table

#: Made-up notices and the labels that they should get.
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "either version 2 of the License, or later": "",
    "GNU General Public License version 2 or any later version": "gpl,gpl-2.0-or-later",
    "GNU Lesser General Public License v2.1": "lgpl-2.1",
    "the GNU Affero General Public License": "agpl",
    "Licensed under the Apache License, Version 2.0 (the \"License\")": "apache,apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "CC BY-SA": "cc-by,cc-by-sa",
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": "cc-by-nc-nd",
    "Creative Commons Attribution-ShareAlike 3.0 Unported": "cc-by-sa-3.0",
    "Released under the MIT License.": "mit",
    "wir fahren mit der Lizenz nach Hause": "",
    "BSD 3-Clause License": "bsd-3-clause",
    "a BSD-style license; also MPL 2.0": "bsd,mpl-2.0",
    "Neither the name of the owner nor the names of its contributors may be used to endorse": "bsd-3-clause",
    "GPLv3+ or the Unlicense": "gpl-3.0,unlicense",
}


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = sorted(
        (at, label)
        for phrase, label in PHRASES.items()
        for at in range(len(words))
        if words[at : at + len(phrase.split())] == phrase.split()
    )
    starts = [at for at, _ in places] or [None]
    return len(words), len(places), starts[0], starts[-1], ",".join(sorted({label for _, label in places}))


@pytest.mark.parametrize("notice", NOTICES)
def test_labels_of_notices(notice):
    assert scan(notice)[5] == NOTICES[notice]


def test_scores_follow_the_evidence():
    tag, grant, name, none = (scan(t)[6] for t in ("SPDX-License-Identifier: MIT License", "released under the MIT license", "see MIT license", "see it"))
    assert 1 > tag > grant > name > none == 0


def test_every_signature_needs_its_keyword():
    """What a signature finds always holds one of its keywords, so the keyword can't hide a match."""
    rules, woken = signatures()
    assert len(rules) == len(SIGNATURES.strip().split("\n"))
    for notice in [*NOTICES, *(line.split(" ; ")[0].replace("-", " ").replace(".", " ") for line in SIGNATURES.strip().split("\n"))]:
        words = " ".join(re.findall("[a-z0-9]+", notice.lower()))
        every = detections(words.encode(), list(range(len(rules))))
        chosen = sorted({n for k, numbers in woken.items() if k.decode() in words.split() for n in numbers})
        assert detections(words.encode(), chosen) == every


def test_phrases_match_a_plain_scan(spark):
    rng = random.Random(5)
    texts = [prose(rng, 30) + notice + prose(rng, 30) for notice in NOTICES] + ODD
    texts += ["CC\nBY cc-by ccby " * 2000, "GNU  general,PUBLIC license.mit_License", "é mit Licensé apache license"]
    found = with_licenses(table(spark, texts).withColumnRenamed("n_removed", "labels")).collect()
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found}
    assert got == {k: plain(t) for k, t in enumerate(texts)}
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.license_score <= 1 for r in found if r.base_labels)

"""Find which licenses documents name, by an ordered list of signatures.

Each signature is a regular expression over a text's words. It runs only on
texts that hold its keyword, so a text without any keyword costs one look at
its words. Where detections overlap, order decides: one that lies inside a
detection of an earlier signature is dropped, so a license with its version
hides the family name within. Each text is judged alone, without a shuffle.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.words import text_bytes

#: Phrases that are counted wherever they stand, and their labels, which always stay.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Parts that signatures share.
PARTS = {
    "<V>": "(?:version |v )?v?",
    "<L>": "licen[cs]e",
    "<0>": "(?: 0)?",
    "<later>": "(?: only)?(?: or| and)?(?: (?:at your option )?any)? (?:later|newer)(?: version)?",
    "<cc>": "(?:cc|creative commons)",
    "<by>": "(?:by|attribution)",
    "<nc>": "(?:nc|non ?commercial)",
    "<sa>": "(?:sa|share ?alike)",
    "<nd>": "(?:nd|no ?deriv(?:ative)?s?(?: works)?)",
}

#: Label, keyword (or several, of which a text needs one) and signature, earlier ones first. Signatures see
#: lower-case words with one space between them: "GPL-3.0+" is "gpl 3 0".
SIGNATURES = """
agpl-3.0-or-later ; affero ; (?:gnu )?affero general public <L> <V>3<0><later>
agpl-3.0-or-later ; agpl/agplv3 ; (?:gnu )?agpl ?<V>3<0>(?:<later>| plus)
agpl-3.0 ; affero ; (?:gnu )?affero general public <L> <V>3<0>
agpl-3.0 ; agpl/agpl3/agplv3 ; (?:gnu )?agpl ?<V>3<0>(?: only)?
agpl-1.0 ; affero ; affero general public <L> <V>1<0>
agpl ; affero ; (?:gnu )?affero general public <L>
agpl ; agpl ; (?:gnu )?agpl
lgpl-3.0-or-later ; lesser ; (?:gnu )?lesser general public <L> <V>3<0><later>
lgpl-3.0-or-later ; lgpl/lgplv3 ; (?:gnu )?lgpl ?<V>3<0>(?:<later>| plus)
lgpl-2.1-or-later ; lesser ; (?:gnu )?lesser general public <L> <V>2 1<later>
lgpl-2.1-or-later ; lgpl/lgplv2 ; (?:gnu )?lgpl ?<V>2 1(?:<later>| plus)
lgpl-3.0 ; lesser ; (?:gnu )?lesser general public <L> <V>3<0>
lgpl-3.0 ; lgpl/lgpl3/lgplv3 ; (?:gnu )?lgpl ?<V>3<0>(?: only)?
lgpl-2.1 ; lesser ; (?:gnu )?lesser general public <L> <V>2 1
lgpl-2.1 ; lgpl/lgpl2/lgplv2 ; (?:gnu )?lgpl ?<V>2 1(?: only)?
lgpl-2.0 ; library ; (?:gnu )?library general public <L>(?: <V>2<0>)?
lgpl ; lesser ; (?:gnu )?lesser general public <L>
lgpl ; lgpl ; (?:gnu )?lgpl
gfdl-1.3 ; documentation ; (?:gnu )?free documentation <L> <V>1 3(?:<later>)?
gfdl-1.2 ; documentation ; (?:gnu )?free documentation <L> <V>1 2(?:<later>)?
gfdl ; documentation ; (?:gnu )?free documentation <L>
gfdl ; gfdl ; (?:gnu )?gfdl
gpl-3.0-or-later ; general ; (?:gnu )?general public <L>(?: as published by the free software foundation)?(?: either)? <V>3<0>(?: of the <L>)?<later>
gpl-3.0-or-later ; gpl/gplv3 ; (?:gnu )?gpl ?<V>3<0>(?:<later>| plus)
gpl-2.0-or-later ; general ; (?:gnu )?general public <L>(?: as published by the free software foundation)?(?: either)? <V>2<0>(?: of the <L>)?<later>
gpl-2.0-or-later ; gpl/gplv2 ; (?:gnu )?gpl ?<V>2<0>(?:<later>| plus)
gpl-2.0-classpath ; classpath ; (?:gpl ?<V>2<0> )?with (?:the )?(?:gnu )?classpath exception
gpl-3.0 ; general ; (?:gnu )?general public <L> <V>3<0>
gpl-3.0 ; gpl/gpl3/gplv3 ; (?:gnu )?gpl ?<V>3<0>(?: only)?
gpl-2.0 ; general ; (?:gnu )?general public <L> <V>2<0>
gpl-2.0 ; gpl/gpl2/gplv2 ; (?:gnu )?gpl ?<V>2<0>(?: only)?
gpl-1.0 ; general ; (?:gnu )?general public <L> <V>1<0>
gpl ; gnu ; gnu org licenses(?: gpl(?: html| txt)?)?
gpl ; general ; gnu (?:general )?public <L>
gpl ; gpl ; (?:gnu )?gpl(?: <L>)?
apache-2.0-llvm ; llvm ; apache (?:<L> )?<V>2<0> with llvm exceptions?
apache-2.0 ; apache ; apache (?:software )?<L> <V>2<0>
apache-2.0 ; apache ; apache <V>2<0>(?: <L>)?
apache-2.0 ; apache ; (?:www )?apache org licenses <L> 2 0(?: html| txt)?
apache-2.0 ; apache2/asl2 ; (?:apache|asl)2(?: 0)?(?: <L>)?
apache-1.1 ; apache ; apache (?:software )?<L> <V>1 1
apache-1.0 ; apache ; apache (?:software )?<L> <V>1 0
apache ; apache ; apache (?:software )?<L>
cc0-1.0 ; cc0 ; cc0(?: 1 0)?(?: universal)?
cc0-1.0 ; zero ; creative commons zero(?: <V>1 0)?(?: universal)?
cc0-1.0 ; publicdomain ; creativecommons org publicdomain zero(?: 1 0)?
cc-by-nc-nd-4.0 ; cc/creative ; <cc> <by> <nc> <nd>(?: international)?(?: <L>)? <V>4<0>(?: international)?
cc-by-nc-nd-3.0 ; cc/creative ; <cc> <by> <nc> <nd>(?: unported)?(?: <L>)? <V>3<0>(?: unported)?
cc-by-nc-sa-4.0 ; cc/creative ; <cc> <by> <nc> <sa>(?: international)?(?: <L>)? <V>4<0>(?: international)?
cc-by-nc-sa-3.0 ; cc/creative ; <cc> <by> <nc> <sa>(?: unported)?(?: <L>)? <V>3<0>(?: unported)?
cc-by-nc-sa-2.0 ; cc/creative ; <cc> <by> <nc> <sa>(?: generic)?(?: <L>)? <V>2<0>(?: generic)?
cc-by-nc-4.0 ; cc/creative ; <cc> <by> <nc>(?: international)?(?: <L>)? <V>4<0>(?: international)?
cc-by-nc-3.0 ; cc/creative ; <cc> <by> <nc>(?: unported)?(?: <L>)? <V>3<0>(?: unported)?
cc-by-nc-2.0 ; cc/creative ; <cc> <by> <nc>(?: generic)?(?: <L>)? <V>2<0>(?: generic)?
cc-by-nd-4.0 ; cc/creative ; <cc> <by> <nd>(?: international)?(?: <L>)? <V>4<0>(?: international)?
cc-by-nd-3.0 ; cc/creative ; <cc> <by> <nd>(?: unported)?(?: <L>)? <V>3<0>(?: unported)?
cc-by-sa-4.0 ; cc/creative ; <cc> <by> <sa>(?: international)?(?: <L>)? <V>4<0>(?: international)?
cc-by-sa-3.0 ; cc/creative ; <cc> <by> <sa>(?: unported)?(?: <L>)? <V>3<0>(?: unported)?
cc-by-sa-2.0 ; cc/creative ; <cc> <by> <sa>(?: generic)?(?: <L>)? <V>2<0>(?: generic)?
cc-by-4.0 ; cc/creative ; <cc> <by>(?: international)?(?: <L>)? <V>4<0>(?: international)?
cc-by-3.0 ; cc/creative ; <cc> <by>(?: unported)?(?: <L>)? <V>3<0>(?: unported)?
cc-by-2.0 ; cc/creative ; <cc> <by>(?: generic)?(?: <L>)? <V>2<0>(?: generic)?
cc-by-nc-nd ; creativecommons ; creativecommons org licenses by nc nd(?: [1-4] [05])?
cc-by-nc-sa ; creativecommons ; creativecommons org licenses by nc sa(?: [1-4] [05])?
cc-by-nc ; creativecommons ; creativecommons org licenses by nc(?: [1-4] [05])?
cc-by-nd ; creativecommons ; creativecommons org licenses by nd(?: [1-4] [05])?
cc-by-sa ; creativecommons ; creativecommons org licenses by sa(?: [1-4] [05])?
cc-by ; creativecommons ; creativecommons org licenses by(?: [1-4] [05])?
cc-by-nc-nd ; cc/creative ; <cc> <by> <nc> <nd>(?: <L>)?
cc-by-nc-sa ; cc/creative ; <cc> <by> <nc> <sa>(?: <L>)?
cc-by-nc ; cc/creative ; <cc> <by> <nc>(?: <L>)?
cc-by-nd ; cc/creative ; <cc> <by> <nd>(?: <L>)?
cc-by-sa ; cc/creative ; <cc> <by> <sa>(?: <L>)?
cc-by ; cc/creative ; <cc> <by>(?: <L>)?
cc-sampling ; creative ; creative commons sampling(?: plus)?(?: <L>)?
cc ; creative ; (?:a )?creative commons <L>
mit-0 ; attribution ; mit no attribution(?: <L>)?
mit-x11 ; x11 ; (?:mit )?x11 <L>
mit-modern ; modern ; mit <L> modern variant
mit ; license/licence ; (?:the )?mit <L>
mit ; expat ; expat <L>
mit ; opensource ; (?:www )?opensource org licenses? mit(?: <L>)?(?: php| html)?
mit ; hereby ; permission is hereby granted free of charge to any person obtaining a copy
isc ; isc ; isc <L>
isc ; hereby ; permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd-4-clause ; clause ; (?:bsd )?(?:4|four) clause (?:bsd )?<L>
bsd-4-clause ; original ; original bsd <L>
bsd-3-clause-clear ; clear ; (?:bsd 3 )?clause clear bsd <L>
bsd-3-clause ; clause ; (?:bsd )?(?:3|three) clause(?: bsd)?(?: <L>)?
bsd-3-clause ; bsd ; (?:new|modified|revised) bsd <L>
bsd-3-clause ; endorse ; neither the name of (?:[^ ]+ ){1,8}nor the names of its contributors may be used to endorse
bsd-2-clause ; clause ; (?:bsd )?(?:2|two) clause(?: bsd)?(?: <L>)?
bsd-2-clause ; bsd/freebsd ; (?:simplified bsd|freebsd) <L>
0bsd ; 0bsd ; 0bsd(?: <L>)?
0bsd ; bsd ; (?:zero clause|free public) bsd <L>
bsd ; redistribution ; redistribution and use in source and binary forms with or without modification are permitted
bsd ; bsd ; bsd(?: style| type)? <L>
mpl-2.0-no-copyleft ; incompatible ; incompatible with secondary licenses as defined by the mozilla public <L>(?: <V>2 0)?
mpl-2.0 ; mozilla ; mozilla public <L> <V>2<0>
mpl-2.0 ; mpl/mplv2 ; mpl ?<V>2<0>
mpl-2.0 ; mozilla ; mozilla org (?:en us )?mpl 2 0
mpl-1.1 ; mozilla ; mozilla public <L> <V>1 1
mpl-1.1 ; mpl ; mpl <V>1 1
mpl ; mozilla ; mozilla public <L>
epl-2.0 ; eclipse ; eclipse public <L> <V>2<0>
epl-2.0 ; epl ; epl <V>2<0>
epl-1.0 ; eclipse ; eclipse public <L> <V>1<0>
epl-1.0 ; epl ; epl <V>1<0>
epl ; eclipse ; eclipse public <L>
edl-1.0 ; eclipse ; eclipse distribution <L>(?: <V>1 0)?
cddl-1.1 ; cddl ; cddl <V>1 1
cddl-1.0 ; cddl ; cddl(?: <V>1 0)?
cddl ; distribution ; common development and distribution <L>(?: <V>1 [01])?
cpl-1.0 ; common ; common public <L>(?: <V>1 0)?
cpal-1.0 ; attribution ; common public attribution <L>(?: <V>1 0)?
ipl-1.0 ; ibm ; ibm public <L>(?: <V>1 0)?
eupl-1.2 ; eupl ; eupl <V>1 2
eupl-1.1 ; eupl ; eupl <V>1 1
eupl ; european ; european union public <L>(?: <V>1 [0-2])?
cecill-2.1 ; cecill ; cecill(?: free software)?(?: <L>(?: agreement)?)? <V>2 1
cecill-b ; cecill ; cecill b(?: <L>)?
cecill-c ; cecill ; cecill c(?: <L>)?
cecill ; cecill ; cecill(?: <L>)?
odbl-1.0 ; database/odbl ; (?:odc )?(?:open database <L>|odbl)(?: odbl)?(?: <V>1 0)?
odc-by-1.0 ; commons ; (?:odc|open data commons) attribution <L>(?: <V>1 0)?
pddl-1.0 ; commons ; open data commons public domain dedication(?: and)? <L>
pddl-1.0 ; pddl ; pddl(?: <V>1 0)?
cdla-permissive-2.0 ; community ; community data <L> agreement permissive <V>2 0
cdla-permissive ; community ; community data <L> agreement permissive(?: <V>1 0)?
cdla-sharing ; community ; community data <L> agreement sharing(?: <V>1 0)?
ogl-uk-3.0 ; government ; open government <L> <V>3<0>
ogl-uk-2.0 ; government ; open government <L> <V>2<0>
ogl-canada ; canada ; open government <L> canada(?: <V>2 0)?
ogl-uk ; government ; open government <L>
etalab-2.0 ; etalab/ouverte ; (?:etalab (?:open <L>|<V>2 0)|licence ouverte(?: open <L>)?)(?: <V>[12](?: 0)?)?
dl-de-by-2.0 ; datenlizenz ; datenlizenz deutschland namensnennung(?: <V>2 0)?
dl-de-zero-2.0 ; datenlizenz ; datenlizenz deutschland zero(?: <V>2 0)?
nlod-2.0 ; norwegian ; norwegian <L> for open government data(?: <V>[12] 0)?
unlicense ; unlicense ; (?:the )?unlicense
unlicense ; unencumbered ; this is free and unencumbered software released into the public domain
wtfpl ; wtfpl ; wtfpl(?: <V>2<0>)?
beerware ; beerware ; beerware(?: <L>)?
zlib-acknowledgement ; acknowledgement ; zlib libpng <L> with acknowledgement
zlib ; zlib ; (?:zlib(?: libpng)?) <L>
libpng-2.0 ; libpng/png ; (?:lib)?png reference library <L>(?: <V>2)?
bsl-1.0 ; boost ; boost software <L>(?: <V>1 0)?
bsl-1.0 ; boost ; boost org <L> 1 0 txt
busl-1.1 ; business ; business source <L>(?: <V>1 1)?
elastic-2.0 ; elastic ; elastic <L> <V>2<0>
elastic ; elastic ; elastic <L>
sspl-1.0 ; sspl ; sspl(?: <V>1<0>)?
sspl-1.0 ; server ; server side public <L>(?: <V>1)?
polyform-noncommercial ; polyform ; polyform non ?commercial(?: <L>)?(?: 1 0 0)?
polyform-shield ; polyform ; polyform shield(?: <L>)?(?: 1 0 0)?
commons-clause ; clause ; commons clause(?: <L>)?(?: condition)?(?: <V>1 0)?
artistic-2.0 ; artistic ; artistic <L> <V>2<0>
artistic-1.0 ; artistic ; artistic <L>(?: <V>1 0)?
clarified-artistic ; clarified ; clarified artistic <L>
psf-2.0 ; python/psf ; (?:python software foundation|psf) <L>(?: agreement)?(?: <V>2)?
python-2.0 ; python ; python <L> <V>2<0>
ruby ; ruby ; ruby <L>
php-3.01 ; php ; php <L> <V>3 0?1
php ; php ; php <L>
openssl ; openssl ; openssl(?: and ssleay)? <L>
postgresql ; postgresql ; postgresql <L>
ofl-1.1 ; sil ; sil open font <L>(?: <V>1 1)?
ofl-1.1 ; ofl ; ofl(?: <V>1 1)?
ubuntu-font-1.0 ; ubuntu ; ubuntu font(?: licen[cs]e)?(?: <V>1 0)
bitstream-vera ; bitstream ; bitstream vera (?:fonts? )?<L>
ms-pl ; microsoft ; microsoft public <L>
ms-rl ; microsoft ; microsoft reciprocal <L>
afl-3.0 ; academic ; academic free <L>(?: <V>3 0)?
osl-3.0 ; open ; open software <L> <V>3 0
ecl-2.0 ; educational ; educational community <L>(?: <V>2 0)?
ncsa ; ncsa ; (?:university of illinois )?ncsa(?: open source)? <L>
upl-1.0 ; universal ; universal permissive <L>(?: <V>1 0)?
vim ; vim ; vim <L>
w3c ; w3c ; w3c software(?: notice)?(?: and(?: document)?)? <L>
mulan-psl-2.0 ; mulan ; mulan (?:psl|permissive software <L>)(?: <V>2)?
openrail-m ; openrail/openrails ; (?:[^ ]+ )?openrails?(?: m)?(?: <L>)?
rail ; responsible ; responsible ai <L>s?
llama-community ; llama ; llama(?: [234](?: [0-9])?)? community <L>(?: agreement)?
gemma-terms ; gemma ; gemma terms of use
public-domain ; domain ; (?:released|dedicated|placed) (?:in|in ?to|to) the public domain
public-domain ; domain ; public domain (?:dedication|mark(?: 1 0)?)
all-rights-reserved ; reserved ; all rights reserved
proprietary ; proprietary ; proprietary and confidential
"""

#: How sure a detection is: a machine-readable tag, words that grant the license, or its name alone.
TAG, GRANT, NAME = 0.99, 0.9, 0.5
_TAG = re.compile(rb"(?:^| )spdx license identifier $")
_GRANT = re.compile(
    rb"(?:^| )(?:licen[cs]ed|released|distributed|available|published|provided|redistributed?|shared|used?|covered)"
    rb"(?: [^ ]+){0,4} (?:under|by|to)(?: the)?(?: terms(?: and conditions)? of)?(?: the| an?)? $"
)
#: Bytes before a detection in which those words are sought.
BEFORE = 120

_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII characters other than digits and letters part words.
_WORD_BYTES = bytes(
    b + 32 if b in _UPPER else b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)

ADDED = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "license_score double"
)


def whole_words(pattern: str) -> re.Pattern:
    return re.compile(rb"(?<![^ ])(?:" + pattern.encode() + rb")(?![^ ])")


@lru_cache(maxsize=1)
def signatures() -> tuple[list[tuple[str, re.Pattern]], dict[bytes, list[int]]]:
    """The signatures in order, and the numbers of those that each keyword wakes."""
    rules, woken = [], {}
    for line in SIGNATURES.strip().split("\n"):
        label, keywords, pattern = line.split(" ; ")
        for name, part in PARTS.items():
            pattern = pattern.replace(name, part)
        for keyword in keywords.split("/"):
            woken.setdefault(keyword.encode(), []).append(len(rules))
        rules.append((label, whole_words(pattern)))
    return rules, woken


@lru_cache(maxsize=1)
def phrases() -> list[tuple[bytes, str, re.Pattern]]:
    """Each phrase's last word, label and pattern."""
    return [(phrase.split()[-1].encode(), label, whole_words(phrase)) for phrase, label in PHRASES.items()]


def detections(words: bytes, numbers: list[int]) -> list[tuple[int, int, str]]:
    """Places and labels that some signatures find, without those inside a
    place that an earlier signature found."""
    kept: list[tuple[int, int, str]] = []
    rules, _ = signatures()
    for number in numbers:
        label, pattern = rules[number]
        new = [(m.start(), m.end(), label) for m in pattern.finditer(words)]
        if new:
            kept += outside(new, kept)
    return kept


def outside(new: list[tuple[int, int, str]], kept: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The places in ``new`` that don't lie inside one of ``kept``. Both are
    gone through by start, as a text may hold very many."""
    left, furthest, at = [], -1, 0
    kept = sorted(kept)
    for start, end, label in sorted(new):
        while at < len(kept) and kept[at][0] <= start:
            furthest = max(furthest, kept[at][1])
            at += 1
        if end > furthest:
            left.append((start, end, label))
    return left


def sureness(words: bytes, start: int) -> float:
    before = words[max(0, start - BEFORE) : start]
    return TAG if _TAG.search(before) else GRANT if _GRANT.search(before) else NAME


def scan(text: str | None) -> tuple:
    """The values of ``ADDED`` for one text."""
    split = text_bytes(text).translate(_WORD_BYTES).split()
    distinct = set(split)
    _, woken = signatures()
    numbers = sorted({n for keyword in woken.keys() & distinct for n in woken[keyword]})
    sought = [(label, pattern) for last, label, pattern in phrases() if last in distinct]
    if not numbers and not sought:
        return len(split), 0, None, None, "", "", 0.0
    words = b" ".join(split)
    base = [(m.start(), label) for label, pattern in sought for m in pattern.finditer(words)]
    places = [start for start, _ in base]
    first, last = (words.count(b" ", 0, at) for at in (min(places), max(places))) if base else (None, None)
    found = detections(words, numbers)
    own = {label for _, label in base}
    score = max((sureness(words, at) for at in {*places, *(start for start, _, _ in found)}), default=0.0)
    labels = own | {label for _, _, label in found}
    return len(split), len(base), first, last, ",".join(sorted(own)), ",".join(sorted(labels)), score


def with_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``ADDED``.

    ``n_base``, ``first_word`` and ``last_word`` say how often the ``PHRASES``
    stand in the text, and at which words (from 0) the first and last begin.
    ``labels`` are those of phrases and signatures, distinct, sorted and joined
    by commas. ``license_score`` is how sure the surest detection is.

    Null and empty texts have no words, labels or places, and a score of 0.
    Every row is scanned alone, so repeated rows get equal values. Columns of
    ``docs`` with an added column's name are replaced.
    """
    names = [c.split()[0] for c in ADDED.split(", ")]

    @F.pandas_udf(ADDED)
    def licenses(texts):
        found = pd.DataFrame([scan(t) for t in texts], columns=names)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    others = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    return docs.select(*others, licenses(F.col(text)).alias("_licenses")).select(*others, "_licenses.*")

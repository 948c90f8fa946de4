"""Signature rules for software and content licences.

A rule looks at a text's words in lower case, with one blank between them; "2.0" is
the words ``2`` and ``0``.  Its keyword is a phrase that every match holds, so a rule
runs only on texts that have the phrase.  Of several detections at one place, those of
a better rank win: 1 for a certain licence, 2 for a family, 3 for a hint.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    rank: int
    keyword: str
    pattern: str
    firm: bool = False  # stays even where a better detection covers it


# Phrases that always count: label, keyword, phrase.
PHRASES = """
mit      | mit license    | under the mit license
apache-2 | apache license | apache license version 2
cc-by-nc | cc by          | cc by nc
"""

# Licences without versions: label, rank, keyword, pattern.
SINGLE = """
mit | 1 | mit license | mit license
mit | 1 | mit licence | mit licence
mit | 1 | mit expat | mit expat(?: license)?
mit | 1 | spdx license identifier | spdx license identifier mit
mit | 1 | deal in the software | permission is hereby granted free of charge to any person obtaining a copy .{0,120}deal in the software without restriction
mit | 2 | mit style | mit style(?: open source)? licen[cs]e
mit-0 | 1 | mit no attribution | mit no attribution(?: license)?
expat | 1 | expat license | expat license
x11 | 1 | x11 license | x11 license
isc | 1 | isc license | isc license
isc | 1 | and or distribute this software | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd | 1 | zero clause bsd | zero clause bsd(?: license)?
0bsd | 1 | 0bsd | 0bsd(?: license)?
bsd-2-clause | 1 | 2 clause | 2 clause (?:free)?bsd(?: license)?
bsd-2-clause | 1 | simplified bsd | simplified bsd license
bsd-2-clause | 1 | bsd 2 | bsd 2 clause(?: simplified)?(?: license)?
bsd-3-clause | 1 | 3 clause | 3 clause bsd(?: license)?
bsd-3-clause | 1 | new bsd | new bsd license
bsd-3-clause | 1 | modified bsd | modified bsd license
bsd-3-clause | 1 | bsd 3 | bsd 3 clause(?: new)?(?: license)?
bsd-3-clause | 1 | endorse or promote products | neither the name of .{0,120}may be used to endorse or promote products derived from this software
bsd-4-clause | 1 | 4 clause | 4 clause bsd(?: license)?
bsd-4-clause | 1 | original bsd | original bsd license
bsd-4-clause | 1 | advertising materials mentioning | all advertising materials mentioning features or use of this software must display
bsd | 2 | bsd license | bsd license
bsd | 2 | bsd style | bsd style(?: open source)? licen[cs]e
bsd | 2 | redistribution and use in | redistribution and use in source and binary forms with or without modification are permitted
apache | 2 | apache license | apache license
apache | 2 | apache software license | apache software license
apache | 2 | apache licence | apache licence
apache-2 | 1 | www apache org licenses | www apache org licenses license 2 0
apache-2 | 1 | compliance with the license | you may not use this file except in compliance with the license
gpl | 2 | general public license | (?:gnu )?general public license
gpl | 2 | general public licence | (?:gnu )?general public licence
gpl | 2 | gpl | (?:gnu )?gpl
gpl | 2 | gpled | gpled
lgpl | 2 | lesser general public | (?:gnu )?lesser general public licen[cs]e
lgpl | 2 | library general public | (?:gnu )?library general public licen[cs]e
lgpl | 2 | lgpl | (?:gnu )?lgpl
agpl | 2 | affero general public | (?:gnu )?affero general public licen[cs]e
agpl | 2 | agpl | (?:gnu )?agpl
gfdl | 2 | free documentation license | (?:gnu )?free documentation license
gfdl | 2 | gfdl | (?:gnu )?gfdl
gpl-exception | 1 | classpath exception | (?:with )?(?:the )?(?:gnu )?classpath exception
gpl-exception | 1 | gcc runtime library exception | gcc runtime library exception
gpl-exception | 1 | linking exception | (?:with )?(?:a |the )?(?:static |openssl )?linking exception
gnu-all-permissive | 1 | copying and distribution of | copying and distribution of this file with or without modification are permitted in any medium
mpl | 2 | mozilla public license | mozilla public license
epl | 2 | eclipse public license | eclipse public license
edl | 1 | eclipse distribution license | eclipse distribution license(?: v?1 0)?
cddl | 2 | common development and | common development and distribution license
cpl-1 | 1 | common public license | common public license(?: version)?(?: v?1 0)?
cpal-1 | 1 | common public attribution | common public attribution license(?: version)?(?: v?1 0)?
ipl-1 | 1 | ibm public license | ibm public license(?: version)?(?: v?1 0)?
apsl | 1 | apple public source | apple public source license
ms-pl | 1 | microsoft public license | microsoft public license
ms-pl | 1 | ms pl | ms pl
ms-rl | 1 | microsoft reciprocal license | microsoft reciprocal license
boost-1 | 1 | boost software license | boost software license(?: version)?(?: v?1 0)?
zlib | 1 | zlib license | zlib license
zlib | 1 | zlib libpng | zlib libpng license
zlib | 1 | as is without any | this software is provided as is without any express or implied warranty in no event will the authors be held liable
libpng | 1 | libpng license | libpng license
ijg | 1 | independent jpeg group | independent jpeg group(?: s)?(?: license)?
unlicense | 1 | unlicense | unlicense
unlicense | 1 | free and unencumbered software | this is free and unencumbered software released into the public domain
wtfpl | 1 | do what the fuck | do what the fuck you want to(?: public license)?
wtfpl | 1 | wtfpl | wtfpl
beerware | 1 | beer ware license | beer ware license
beerware | 1 | beerware license | beerware license
json | 1 | good not evil | the software shall be used for good not evil
json | 1 | json license | json license
postgresql | 1 | postgresql license | postgresql license
openssl | 1 | openssl license | openssl license
openssl | 1 | openssl toolkit | for use in the openssl toolkit
curl | 1 | curl license | curl license
php-3 | 1 | php license | php license(?: version)?(?: v?3 0?1)?
ruby | 1 | ruby license | ruby license
perl | 1 | same terms as perl | (?:under )?the same terms as perl(?: itself)?
tcl | 1 | tcl tk license | tcl tk license
vim | 1 | vim license | vim license
ncsa | 1 | university of illinois ncsa | university of illinois ncsa open source license
ntp | 1 | ntp license | ntp license
hpnd | 1 | historical permission notice | historical permission notice and disclaimer
icu | 1 | icu license | icu license
unicode | 1 | unicode license agreement | unicode license agreement
w3c | 1 | w3c software notice | w3c software notice and(?: document)? license
freetype | 1 | freetype project license | freetype project license
imagemagick | 1 | imagemagick license | imagemagick license
sleepycat | 1 | sleepycat license | sleepycat license
sqlite-blessing | 1 | in place of a legal | in place of a legal notice here is a blessing
ecl-2 | 1 | educational community license | educational community license(?: version)?(?: v?2 0)?
qpl-1 | 1 | q public license | q public license(?: version)?(?: v?1 0)?
rpl | 1 | reciprocal public license | reciprocal public license
nasa-1.3 | 1 | nasa open source agreement | nasa open source agreement
sissl | 1 | sun industry standards source | sun industry standards source license
upl-1 | 1 | universal permissive license | universal permissive license(?: version)?(?: v?1 0)?
blueoak-1 | 1 | blue oak model license | blue oak model license
mulanpsl | 1 | mulan psl | mulan psl(?: v?2)?
mulanpsl | 1 | mulan permissive software | mulan permissive software license
sspl-1 | 1 | server side public | server side public license
busl-1.1 | 1 | business source license | business source license(?: v?1 1)?
elastic-2 | 1 | elastic license | elastic license(?: v?2(?: 0)?)?
commons-clause | 1 | commons clause | commons clause(?: license condition)?
polyform | 1 | polyform | polyform (?:noncommercial|small business|shield|strict|internal use) license
prosperity | 1 | prosperity public license | prosperity public license
openrail | 1 | openrail | (?:creativeml |bigscience )?openrail(?: [ms])?(?: license)?
llama | 1 | llama | llama (?:2 |3 )?community license(?: agreement)?
odbl-1 | 1 | open database license | open (?:data commons )?database license(?: v?1 0)?
odc-by-1 | 1 | open data commons attribution | open data commons attribution license
pddl-1 | 1 | public domain dedication and | public domain dedication and license
cdla | 1 | community data license agreement | community data license agreement(?: permissive| sharing)?
ogl-uk | 1 | open government licence | open government licence(?: v?[123] 0)?
etalab-2 | 1 | licence ouverte | licence ouverte(?: open licence)?(?: version)?(?: 2 0)?
dl-de | 1 | datenlizenz deutschland | datenlizenz deutschland(?: namensnennung| zero)?(?: version)?(?: 2 0)?
cc0-1 | 1 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1 | 1 | creative commons zero | creative commons zero(?: license)?(?: v?1 0)?(?: universal)?
cc | 2 | creative commons license | (?:a )?creative commons license
cc | 3 | creative commons | creative commons
gutenberg | 1 | project gutenberg license | (?:the )?(?:full )?project gutenberg license
public-domain | 2 | public domain | (?:is |are )?(?:released |placed |dedicated )?(?:in |into |to )?the public domain
all-rights-reserved | 2 | all rights reserved | all rights reserved
all-rights-reserved | 2 | alle rechte vorbehalten | alle rechte vorbehalten
all-rights-reserved | 2 | tous droits réservés | tous droits réservés
all-rights-reserved | 2 | todos los derechos reservados | todos los derechos reservados
proprietary | 2 | proprietary and confidential | proprietary and confidential
proprietary | 2 | end user license | end user license agreement
proprietary | 2 | unauthorized copying of | unauthorized copying of this (?:file|software)(?: via any medium)? is strictly prohibited
non-commercial | 3 | non commercial use only | (?:for )?non commercial use only
non-commercial | 3 | noncommercial use only | (?:for )?noncommercial use only
licensed | 3 | licensed under | licensed under(?: the| a| an)?
licensed | 3 | terms of the license | (?:under )?the terms of the license
licensed | 3 | see license | see license(?: txt| md)?(?: file)?(?: for details)?
"""

# Licences with versions: label, versions, keyword, name; a version may follow "version" or "v".
VERSIONED = """
gpl      | 1 2 3           | general public license      | (?:gnu )?general public license
gpl      | 1 2 3           | gpl                         | (?:gnu )?gpl
lgpl     | 2 2.1 3         | lesser general public       | (?:gnu )?lesser general public license
lgpl     | 2 2.1 3         | lgpl                        | (?:gnu )?lgpl
lgpl     | 2 2.1           | library general public      | (?:gnu )?library general public license
agpl     | 1 3             | affero general public       | (?:gnu )?affero general public license
agpl     | 1 3             | agpl                        | (?:gnu )?agpl
gfdl     | 1.1 1.2 1.3     | free documentation license  | (?:gnu )?free documentation license
apache   | 1 1.1 2         | apache license              | apache license
apache   | 1 1.1 2         | apache software license     | apache software license
mpl      | 1 1.1 2         | mozilla public license      | mozilla public license
mpl      | 1 1.1 2         | mpl                         | mpl
epl      | 1 2             | eclipse public license      | eclipse public license
cddl     | 1 1.1           | common development and      | common development and distribution license
artistic | 1 2             | artistic license            | artistic license
osl      | 1 1.1 2 2.1 3   | open software license       | open software license
afl      | 1.1 1.2 2 2.1 3 | academic free license       | academic free license
eupl     | 1 1.1 1.2       | european union public       | european union public licen[cs]e
eupl     | 1 1.1 1.2       | eupl                        | eupl
cecill   | 1 1.1 2 2.1     | cecill                      | cecill(?: free software)?(?: license)?
lppl     | 1 1.1 1.2 1.3   | latex project public        | latex project public license
psf      | 2 3             | python software foundation  | python software foundation license
zpl      | 1.1 2 2.1       | zope public license         | zope public license
ofl      | 1 1.1           | sil open font               | sil open font license
cern-ohl | 1.1 1.2 2       | cern open hardware          | cern open hardware licence
"""

# Creative Commons: the words of each licence's conditions, in short and in full.
CONDITIONS = """
cc-by       | by       | attribution
cc-by-sa    | by sa    | attribution share ?alike
cc-by-nd    | by nd    | attribution no ?deriv(?:ative)?s
cc-by-nc    | by nc    | attribution non ?commercial
cc-by-nc-sa | by nc sa | attribution non ?commercial share ?alike
cc-by-nc-nd | by nc nd | attribution non ?commercial no ?deriv(?:ative)?s
"""
CC_VERSIONS = "1 2 2.5 3 4"


def _lines(table: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split("|", table.strip().split("\n")[0].count("|"))] for line in table.strip().split("\n")]


def _version(number: str) -> str:
    digits = number.replace(".", " ")
    return f"(?: version| ver| v)? v?{digits}" + ("(?: 0)?(?! [0-9] )" if "." not in number else "")


def license_rules() -> list[Rule]:
    """All rules; of equal detections the earlier rule's wins."""
    rules = [Rule(label, 1, keyword, phrase, True) for label, keyword, phrase in _lines(PHRASES)]
    for label, versions, keyword, name in _lines(VERSIONED):
        rules += [Rule(f"{label}-{v}", 1, keyword, name + _version(v) + "(?: or(?: any)? later(?: version)?)?") for v in versions.split()]
    for label, short, full in _lines(CONDITIONS):
        for keyword, name in (("cc by", f"cc {short}"), ("creative commons", f"creative commons {full}")):
            rules += [Rule(f"{label}-{v}", 1, keyword, f"{name}(?: license)?(?: international)?{_version(v)}") for v in CC_VERSIONS.split()]
            rules.append(Rule(label, 2, keyword, name))
    return rules + [Rule(label, int(rank), keyword, pattern) for label, rank, keyword, pattern in _lines(SINGLE)]

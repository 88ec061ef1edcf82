"""License signature rules, listed in tie-breaking order.

A pattern is a regular expression over lowercase words joined by single spaces, so "GPL-2.0+" is
normalized to `gpl 2 0`. It starts with a keyword or a parenthesized alternation of keywords, and is
only evaluated where a keyword occurs. The `<v>` macro matches an optional "version" prefix, and
`<lic>` matches either spelling of "license".
"""

import re
from enum import IntEnum
from typing import NamedTuple

# Maximum number of words a signature can span.
MAX_SIGNATURE_WORDS = 32

_PATTERN_MACROS = {"<v>": "(?:version |ver |v ?)?", "<lic>": "licen[cs]e"}


class Evidence(IntEnum):
    """Evidence type of a match. When matches overlap, the higher value suppresses the lower."""

    MENTION = 1
    NAME = 2
    TEXT = 3
    TAG = 4
    DENIAL = 5


CONFIDENCE = {
    Evidence.MENTION: 0.5,
    Evidence.NAME: 0.75,
    Evidence.TEXT: 0.9,
    Evidence.TAG: 1.0,
    Evidence.DENIAL: 0.0,
}


class Rule(NamedTuple):
    """A license signature rule. Denial rules have no label and only suppress overlapping matches."""

    label: str | None
    evidence: Evidence
    pattern: str

    @property
    def keywords(self) -> list[str]:
        """The keywords that a match can start with."""
        keyword_match = re.match(
            r"(?:\(([a-z0-9|]+)\)|([a-z0-9]+))(?= |\( |$)", self.pattern
        )
        if not keyword_match:
            raise ValueError(
                f"the pattern {self.pattern!r} does not start with a keyword"
            )
        return (keyword_match[1] or keyword_match[2]).split("|")

    @property
    def regex(self) -> str:
        """The macro-expanded pattern, anchored to match whole words at the start of a text."""
        pattern = re.sub(
            "<v>|<lic>", lambda macro: _PATTERN_MACROS[macro[0]], self.pattern
        )
        return f"^(?:{pattern})(?![^ ])"


# Names of license families, without a version.
_MENTIONS = """
gpl                gnu general public license
apache             apache license
cc-by              cc by
mit                mit license
gpl                gnu (general public licence|public <lic>|gpl)
gpl                gpl <lic>d?
lgpl               gnu (lesser|library) (general )?public <lic>
lgpl               lgpl
agpl               gnu affero (general )?public <lic>
agpl               agpl
gfdl               gnu free documentation <lic>
gfdl               gfdl
apache             apache (software <lic>|licence|licen[cs]ed)
mit                mit (licence|licen[cs]ed|style <lic>)
mit                expat <lic>
bsd                bsd (style )?<lic>d?
mpl                mozilla public <lic>
epl                eclipse public <lic>
eupl               european union public <lic>
cddl               common development and distribution <lic>
creative-commons   creative commons <lic>
artistic           perl artistic <lic>
afl                academic free <lic>
osl                open software <lic>
ofl                open font <lic>
lppl               latex project public <lic>
cecill             cecill (free software )?<lic>
public-domain      (released|placed|dedicated|put) (in|into|to) the public domain
proprietary        all rights reserved
proprietary        alle rechte vorbehalten
proprietary        tous droits r.serv.s
proprietary        todos los derechos reservados
proprietary        tutti i diritti riservati
proprietary        end user <lic> agreement
"""

# Names of specific licenses.
_NAMES = """
gpl-1.0            gnu (general public <lic>|gpl) (gpl )?<v>1( 0)?
gpl-2.0            gnu (general public <lic>|gpl) (gpl )?<v>2( 0)?
gpl-3.0            gnu (general public <lic>|gpl) (gpl )?<v>3( 0)?
gpl-2.0-or-later   gnu (general public <lic>|gpl) <v>2( 0)? or (any )?(later|newer|higher)
gpl-3.0-or-later   gnu (general public <lic>|gpl) <v>3( 0)? or (any )?(later|newer|higher)
gpl-2.0            gpl <v>2( 0)?
gpl-3.0            gpl <v>3( 0)?
gpl-2.0-or-later   gpl <v>2( 0)? or later
gpl-3.0-or-later   gpl <v>3( 0)? or later
gpl-2.0            (gplv2|gpl2)
gpl-3.0            (gplv3|gpl3)
gpl-2.0-or-later   (gplv2|gpl2) or later
gpl-3.0-or-later   (gplv3|gpl3) or later
gpl-2.0            version 2 of the gnu general public <lic>
gpl-3.0            version 3 of the gnu general public <lic>
lgpl-2.0           gnu library general public <lic> <v>2( 0)?
lgpl-2.1           gnu lesser general public <lic> (lgpl )?<v>2 1
lgpl-3.0           gnu lesser general public <lic> (lgpl )?<v>3( 0)?
lgpl-2.0           lgpl <v>2( 0)?
lgpl-2.1           lgpl <v>2 1
lgpl-3.0           lgpl <v>3( 0)?
lgpl-2.1           (lgplv2|lgpl2) 1
lgpl-3.0           (lgplv3|lgpl3)
agpl-1.0           affero general public <lic> <v>1( 0)?
agpl-3.0           affero general public <lic> (agpl )?<v>3( 0)?
agpl-3.0           agpl <v>3( 0)?
agpl-3.0           (agplv3|agpl3)
gfdl-1.1           gnu free documentation <lic> <v>1 1
gfdl-1.2           gnu free documentation <lic> <v>1 2
gfdl-1.3           gnu free documentation <lic> <v>1 3
apache-1.0         apache (software )?<lic> <v>1 0
apache-1.1         apache (software )?<lic> <v>1 1
apache-2.0         apache (software )?<lic> <v>2( 0)?
apache-2.0         apache <v>2( 0)? <lic>d?
mit-0              mit (no attribution|0 <lic>)
x11                x11 <lic>
0bsd               0bsd
0bsd               zero clause bsd
bsd-2-clause       bsd (2|two) clause
bsd-3-clause       bsd (3|three) clause
bsd-4-clause       bsd (4|four) clause
bsd-2-clause       (2|two) clause bsd
bsd-3-clause       (3|three) clause bsd
bsd-4-clause       (4|four) clause bsd
bsd-2-clause       simplified bsd <lic>
bsd-2-clause       freebsd <lic>
bsd-3-clause       (new|modified|revised) bsd <lic>
bsd-3-clause-clear clear bsd <lic>
bsd-4-clause       original bsd <lic>
isc                isc <lic>d?
mpl-1.0            mozilla public <lic> <v>1 0
mpl-1.1            mozilla public <lic> <v>1 1
mpl-2.0            mozilla public <lic> <v>2( 0)?
mpl-1.1            mpl <v>1 1
mpl-2.0            mpl <v>2 0
npl-1.1            netscape public <lic>
epl-1.0            eclipse public <lic> <v>1 0
epl-2.0            eclipse public <lic> <v>2 0
edl-1.0            eclipse distribution <lic>
cpl-1.0            common public <lic>
cpal-1.0           common public attribution <lic>
ipl-1.0            ibm public <lic>
cddl-1.0           cddl <v>1 0
cddl-1.1           cddl <v>1 1
eupl-1.1           eupl <v>1 1
eupl-1.2           eupl <v>1 2
eupl-1.2           european union public <lic> <v>1 2
artistic-1.0       artistic <lic> <v>1 0
artistic-2.0       artistic <lic> <v>2 0
afl-2.1            academic free <lic> <v>2 1
afl-3.0            academic free <lic> <v>3 0
osl-3.0            open software <lic> <v>3 0
ecl-2.0            educational community <lic>
bsl-1.0            boost software <lic>
busl-1.1           business source <lic>
sspl-1.0           server side public <lic>
elastic-2.0        elastic <lic> <v>2( 0)?
commons-clause     commons clause (<lic>|restriction)
polyform-nc        polyform noncommercial <lic>
polyform-shield    polyform shield <lic>
hippocratic        hippocratic <lic>
blueoak-1.0.0      blue oak model <lic>
upl-1.0            universal permissive <lic>
ms-pl              microsoft public <lic>
ms-rl              microsoft reciprocal <lic>
apsl               apple public source <lic>
qpl-1.0            q public <lic>
ncsa               ncsa open source <lic>
zlib               zlib (libpng )?<lic>
libpng             libpng <lic>
openssl            openssl <lic>
postgresql         postgresql <lic>
php                php <lic>
psf                python software foundation <lic>
psf                psf <lic>
ruby               ruby <lic>
vim                vim <lic>
zpl                zope public <lic>
sleepycat          sleepycat (public )?<lic>
w3c                w3c (software|document) (notice and |and document )?<lic>
unicode            unicode (inc )?<lic>
mulanpsl-2.0       mulan (permissive software <lic>|psl) <v>2
cecill-2.1         cecill <v>2 1
cecill-b           cecill b
cecill-c           cecill c
ofl-1.1            open font <lic> <v>1 1
lppl-1.3           latex project public <lic> <v>1 3[abc]?
wtfpl              wtfpl
unlicense          unlicense
beerware           beer ware <lic>
cc0-1.0            cc0( 1 0)?
cc0-1.0            creative commons (zero|cc0)
cc-by-2.0          cc by 2 0
cc-by-2.5          cc by 2 5
cc-by-3.0          cc by 3 0
cc-by-4.0          cc by 4 0
cc-by-sa           cc by sa
cc-by-sa-3.0       cc by sa 3 0
cc-by-sa-4.0       cc by sa 4 0
cc-by-nd           cc by nd
cc-by-nd-4.0       cc by nd 4 0
cc-by-nc           cc by nc
cc-by-nc-3.0       cc by nc 3 0
cc-by-nc-4.0       cc by nc 4 0
cc-by-nc-sa        cc by nc sa
cc-by-nc-sa-3.0    cc by nc sa 3 0
cc-by-nc-sa-4.0    cc by nc sa 4 0
cc-by-nc-nd        cc by nc nd
cc-by-nc-nd-3.0    cc by nc nd 3 0
cc-by-nc-nd-4.0    cc by nc nd 4 0
cc-by              creative commons (attribution|namensnennung|reconocimiento)
cc-by-3.0          creative commons attribution 3 0
cc-by-4.0          creative commons attribution 4 0
cc-by-sa           creative commons attribution share ?alike
cc-by-nd           creative commons attribution no ?deriv(s|atives|ative works)
cc-by-nc           creative commons attribution non ?commercial
cc-by-nc-sa        creative commons attribution non ?commercial share ?alike
cc-by-nc-nd        creative commons attribution non ?commercial no ?deriv(s|atives|ative works)
odbl-1.0           open database <lic>
odbl-1.0           odbl
odc-by-1.0         open data commons attribution <lic>
pddl-1.0           public domain dedication and <lic>
public-domain      public domain mark
cdla-permissive    community data <lic> agreement permissive
cdla-sharing       community data <lic> agreement sharing
ogl                open government <lic>
etalab             licence ouverte
dl-de              datenlizenz deutschland
fal                free art <lic>
opl                open publication <lic>
openrail           (openrail|creativeml)( open ?rail)?( m)? <lic>
"""

# Excerpts from license texts and standard notices, and license URLs.
_TEXTS = """
gpl-2.0-or-later   gnu general public <lic> as published by( [^ ]+){4} either version 2
gpl-3.0-or-later   gnu general public <lic> as published by( [^ ]+){4} either version 3
gpl-2.0            gnu general public <lic> as published by( [^ ]+){4} version 2
gpl-3.0            gnu general public <lic> as published by( [^ ]+){4} version 3
lgpl-2.1-or-later  gnu lesser general public <lic> as published by( [^ ]+){4} either version 2 1
lgpl-3.0-or-later  gnu lesser general public <lic> as published by( [^ ]+){4} either version 3
agpl-3.0-or-later  gnu affero general public <lic> as published by( [^ ]+){4} either version 3
gfdl               permission is granted to copy distribute and or modify this document
gpl-2.0            gnu org licenses (old licenses )?gpl 2 0
gpl-3.0            gnu org licenses gpl 3 0
lgpl-3.0           gnu org licenses lgpl 3 0
agpl-3.0           gnu org licenses agpl( 3 0)?
apache-2.0         apache org licenses license 2 0
apache-2.0         licensed to the apache software foundation asf under one or more contributor
mit                permission is hereby granted free of charge to any person obtaining a copy
mit                opensource org licenses? mit
bsl-1.0            permission is hereby granted free of charge to any person or organization
bsl-1.0            boost org license 1 0
isc                permission to use copy modify and( or)? distribute this software for any purpose
hpnd               permission to use copy modify (and )?distribute (and sell )?this software and its
bsd                redistribution and use in source and binary forms with or without modification
bsd-3-clause       neither the name of( [^ ]+){1,10} nor the names of its contributors may be used
bsd-4-clause       advertising materials mentioning features or use of this software must display
mpl-2.0            source code form is subject to the terms of the mozilla public <lic>
mpl-2.0            mozilla org mpl 2 0
epl-1.0            eclipse org legal epl v10
epl-2.0            eclipse org legal epl 2 0
zlib               altered source versions must be plainly marked as such
json               software shall be used for good not evil
unlicense          free and unencumbered software released into the public domain
blessing           author disclaims copyright to this source code
artistic           same terms as perl itself
fsfap              copying and distribution of this file with or without modification are permitted
cc0-1.0            waived all copyright and related or neighbou?ring rights
cc0-1.0            creativecommons org publicdomain zero
public-domain      creativecommons org publicdomain mark
cc-by              creativecommons org licenses by
cc-by-sa           creativecommons org licenses by sa
cc-by-nd           creativecommons org licenses by nd
cc-by-nc           creativecommons org licenses by nc
cc-by-nc-sa        creativecommons org licenses by nc sa
cc-by-nc-nd        creativecommons org licenses by nc nd
odbl-1.0           opendatacommons org licenses odbl
ofl-1.1            scripts sil org ofl
proprietary        (unauthorized|unauthorised) (copying|reproduction)( [^ ]+){1,10} prohibited
proprietary        proprietary and confidential
proprietary        no part of this (publication|book|work|document) may be reproduced
"""

# Machine-readable SPDX identifiers.
_TAGS = """
mit                spdx license identifier mit
mit-0              spdx license identifier mit 0
apache-2.0         spdx license identifier apache 2 0
gpl-2.0            spdx license identifier gpl 2 0
gpl-2.0-or-later   spdx license identifier gpl 2 0 or later
gpl-3.0            spdx license identifier gpl 3 0
gpl-3.0-or-later   spdx license identifier gpl 3 0 or later
lgpl-2.1           spdx license identifier lgpl 2 1
lgpl-2.1-or-later  spdx license identifier lgpl 2 1 or later
lgpl-3.0           spdx license identifier lgpl 3 0
lgpl-3.0-or-later  spdx license identifier lgpl 3 0 or later
agpl-3.0           spdx license identifier agpl 3 0
agpl-3.0-or-later  spdx license identifier agpl 3 0 or later
bsd-2-clause       spdx license identifier bsd 2 clause
bsd-3-clause       spdx license identifier bsd 3 clause
0bsd               spdx license identifier 0bsd
isc                spdx license identifier isc
mpl-2.0            spdx license identifier mpl 2 0
epl-2.0            spdx license identifier epl 2 0
bsl-1.0            spdx license identifier bsl 1 0
zlib               spdx license identifier zlib
unlicense          spdx license identifier unlicense
cc0-1.0            spdx license identifier cc0 1 0
"""

# Negations and false positives: phrases that contain a license name without granting the license.
_DENIALS = (
    "not (licen[cs]ed|released|distributed|covered) (under|by)( the)?( terms of the)? [^ ]+",
    "no longer (licen[cs]ed|released|distributed|available) under( the)? [^ ]+",
    "(compatible|incompatible) with the [^ ]+( [^ ]+){0,3}? <lic>",
    "cc by (e ?mail|mistake|accident|default)",
    "mit <lic> plates?",
)


def _parse_rules(evidence: Evidence, table: str) -> list[Rule]:
    entries = (line.split(maxsplit=1) for line in table.strip().splitlines())
    return [Rule(label, evidence, pattern) for label, pattern in entries]


RULES = (
    *(Rule(None, Evidence.DENIAL, pattern) for pattern in _DENIALS),
    *_parse_rules(Evidence.TAG, _TAGS),
    *_parse_rules(Evidence.TEXT, _TEXTS),
    *_parse_rules(Evidence.NAME, _NAMES),
    *_parse_rules(Evidence.MENTION, _MENTIONS),
)

"""License detection signatures, in descending priority order.

A signature is a regular expression matched against normalized text: lowercased words, stripped of ASCII punctuation
and joined by single spaces. For example, "Version 2.0" becomes ``version 2 0``. Each rule below has a label and a
pattern. The pattern must contain literal text outside its groups, which is used as its prefilter keyword.
"""

import re
from typing import NamedTuple

# Regex fragments shared by multiple signatures.
PATTERN_MACROS = {
    "<license>": "licen[sc]e",
    "<v>": "(version |ver |v |v)?",
    "<lv>": "(licen[sc]e )?(version |ver |v |v)?",
    "<under>": "under (the )?(terms (and conditions )?of (the )?)?(an? )?",
    "<fsf>": "as published by the free software foundation (inc )?(either )?",
    "<noncommercial>": "non ?commercial",
    "<sharealike>": "share ?alike",
    "<noderivatives>": "no ?deriv(s|atives|ative works)",
    "<name>": "([^ ]+ ){1,12}?",
}

# Statements that a license does not apply. They have no label and suppress license names matched within them.
NEGATION_RULES = """
-  not (licen[sc]ed|released|distributed|available) <under>(mit|bsd|apache|isc|mpl|[al]?gpl(v[23])?)( <license>)?
-  not (licen[sc]ed|released|distributed|available) <under>(gnu )?(lesser |affero )?general public <license>
-  not (licen[sc]ed|released|distributed|available) <under>creative commons( attribution)?( <license>)?
-  (not|no longer|never) (yet )?(been )?(placed )?in the public domain
-  incompatible with (the )?(gnu )?[al]?gpl( ?v?[23])?
"""

SPDX_TAG_RULES = """
0bsd           spdx license identifier 0bsd
agpl-3         spdx license identifier agpl 3 0( only| or later)?
apache-1.1     spdx license identifier apache 1 1
apache-2       spdx license identifier apache 2 0
artistic-2     spdx license identifier artistic 2 0
bsd-2-clause   spdx license identifier bsd 2 clause
bsd-3-clause   spdx license identifier bsd 3 clause
bsd-4-clause   spdx license identifier bsd 4 clause
boost-1        spdx license identifier bsl 1 0
busl-1.1       spdx license identifier busl 1 1
cc0            spdx license identifier cc0 1 0
curl           spdx license identifier curl
epl-1          spdx license identifier epl 1 0
epl-2          spdx license identifier epl 2 0
gpl-2          spdx license identifier gpl 2 0( only| or later)?
gpl-3          spdx license identifier gpl 3 0( only| or later)?
isc            spdx license identifier isc
lgpl-2         spdx license identifier lgpl 2 0( only| or later)?
lgpl-2.1       spdx license identifier lgpl 2 1( only| or later)?
lgpl-3         spdx license identifier lgpl 3 0( only| or later)?
mit            spdx license identifier mit
mit-0          spdx license identifier mit 0
mpl-2          spdx license identifier mpl 2 0
ncsa           spdx license identifier ncsa
openssl        spdx license identifier openssl
postgresql     spdx license identifier postgresql
psf            spdx license identifier (psf|python) 2 0
unlicense      spdx license identifier unlicense
x11            spdx license identifier x11
zlib           spdx license identifier zlib
"""

# Distinctive sentences from the license texts themselves.
LICENSE_TEXT_RULES = """
mit            permission is hereby granted free of charge to any person obtaining a copy of this software
mit            this permission notice shall be included in all copies or substantial portions of the software
ncsa           to deal with the software without restriction
x11            the name of the x consortium shall not be used in advertising
boost-1        to any person or organization obtaining a copy of the software and accompanying documentation
isc            distribute this software for any purpose with or without fee is hereby granted provided that
0bsd           distribute this software for any purpose with or without fee is hereby granted the software
bsd            redistribution and use in source and binary forms with or without modification are permitted
bsd-2-clause   other materials provided with the distribution this software is provided
bsd-3-clause   neither the name of <name>nor the names of (its|their) contributors may be used to endorse
bsd-4-clause   all advertising materials mentioning features or use of this software must display
apache-1.1     products derived from this software may not be called apache
apache-2       apache <license> version 2 0 january 2004
apache-2       licensed to the apache software foundation (asf )?under one or more contributor license agreements
gpl-1          gnu general public <license> version 1 february 1989
gpl-2          gnu general public <license> version 2 june 1991
gpl-3          gnu general public <license> version 3 29 june 2007
gpl-3          the gnu general public <license> is a free copyleft <license> for software
lgpl-2         gnu library general public <license> version 2 june 1991
lgpl-2.1       gnu lesser general public <license> version 2 1 february 1999
lgpl-3         gnu lesser general public <license> version 3 29 june 2007
agpl-3         gnu affero general public <license> version 3 19 november 2007
agpl-3         cooperation with the community in the case of network server software
gfdl           with no invariant sections (with )?no front cover texts
mpl-1.1        the contents of this file are subject to the mozilla public <license> version 1 1
mpl-2          this source code form is subject to the terms of the mozilla public <license>( <v>2 0)?
mpl-2          if a copy of the mpl was not distributed with this file
epl            the accompanying program is provided under the terms of this eclipse public <license>
cpl-1          the accompanying program is provided under the terms of this common public <license>
cddl           cddl header (start|end)
unlicense      this is free and unencumbered software released into the public domain
cc0            has waived all copyright and related or neighbou?ring rights
zlib           the origin of this software must not be misrepresented you must not claim
wtfpl          you just do what the fuck you want to
beerware       you think this stuff is worth it you can buy me a beer
json           the software shall be used for good not evil
openssl        software developed by the openssl project for use in the openssl toolkit
postgresql     for any purpose without fee and without a written agreement is hereby granted
psf            this <license> agreement is between the python software foundation
php            this source file is subject to version 3 01? of the php <license>
artistic-1     the copyright holder maintains some semblance of artistic control
ofl-1.1        neither the font software nor any of its individual components
ms-pl          this <license> governs use of the accompanying software if you use the software you accept
hpnd           and its documentation for any purpose (and )?without fee is hereby granted provided that
fsf-permissive are permitted in any medium without royalty provided the copyright notice
fsf-unlimited  gives unlimited permission to copy (and or distribute|distribute and modify) it
blessing       the author disclaims copyright to this source code in place of a legal notice
unicode        to any person obtaining a copy of (the unicode )?data files and any associated documentation
commons-clause does not grant to you the right to sell the software
elastic-2      you may not provide the software to third parties as a hosted or managed service
"""

# Statements that grant a license.
NOTICE_RULES = """
mit            (licen[sc]ed|released|distributed|published|available|provided) <under>(mit|expat)( <license>)?
mit            (is )?governed by (an?|the) mit (style )?<license>
mit            unter (der )?mit lizenz
mit            sous (la )?licence mit
mit            bajo (la )?licencia mit
apache-2       (licen[sc]ed|released|distributed|available) <under>apache (software )?<lv>2( 0)?
apache-2       apache lizenz <v>2( 0)?
apache-2       licenc(e|ia) apache (versi[^ ]+ )?2( 0)?
bsd            (is )?governed by (a|the) bsd (style )?<license>
bsd-2-clause   <under>(bsd (2|two) clause|(2|two) clause bsd|simplified bsd)( <license>)?
bsd-3-clause   <under>(bsd (3|three) clause|(3|three) clause bsd|(new|revised|modified) bsd)( <license>)?
isc            (licen[sc]ed|released|distributed|available) <under>isc( <license>)?
agpl-3         (gnu )?affero general public <license> <fsf>version 3
lgpl-3         (gnu )?lesser general public <license> <fsf>version 3
lgpl-2.1       (gnu )?lesser general public <license> <fsf>version 2 1
lgpl-2         (gnu )?(library|lesser) general public <license> <fsf>version 2
gpl-3          (gnu )?general public <license> <fsf>version 3
gpl-2          (gnu )?general public <license> <fsf>version 2
gpl-1          (gnu )?general public <license> <fsf>version 1
gpl-3          version 3 (or later )?of the gnu general public <license>
gpl-2          version 2 (or later )?of the gnu general public <license>
gfdl           modify this document <under>gnu free documentation <license>
perl           under the same terms as perl (5 )?itself
ruby           under the same terms as ruby
ofl-1.1        this font software is licen[sc]ed under the sil open font <license>( <v>1 1)?
lppl           under the conditions of the latex project public <license>
ogl            contains public sector information licensed under the open government <license>
public-domain  (released|placed|dedicated|put) (in|into|to) the public domain
public-domain  this (work|file|code|software|image|text|book) is in the public domain
gutenberg      <under>project gutenberg (tm )?<license>
proprietary    unauthori[sz]ed copying of this (file|software) (via any medium )?is strictly prohibited
proprietary    (this|the) software is licensed not sold
all-rights-reserved  no part of this (book|publication|work|document) may be reproduced
all-rights-reserved  may not be published broadcast rewritten or redistributed
"""

# URLs of the published licenses.
LINK_RULES = """
cc-by          creativecommons org licenses by( [1-4] [05])?
cc-by-sa       creativecommons org licenses by sa
cc-by-nd       creativecommons org licenses by nd
cc-by-nc       creativecommons org licenses by nc
cc-by-nc-sa    creativecommons org licenses by nc sa
cc-by-nc-nd    creativecommons org licenses by (nc nd|nd nc)
cc0            creativecommons org publicdomain zero
public-domain  creativecommons org publicdomain mark
apache-1.1     apache org licenses license 1 1
apache-2       apache org licenses license 2 0
apache-2       opensource org licenses? apache 2 0
mit            opensource org licenses? mit( license)?
mit            mit license org
isc            opensource org licenses? isc( license)?
bsd-2-clause   opensource org licenses? bsd 2 clause
bsd-3-clause   opensource org licenses? bsd 3 clause
gpl            gnu org (licenses|copyleft) gpl
gpl-2          gnu org licenses (old licenses )?gpl 2 0
gpl-3          gnu org licenses gpl 3 0
lgpl           gnu org (licenses lgpl|copyleft lesser)
lgpl-2.1       gnu org licenses (old licenses )?lgpl 2 1
lgpl-3         gnu org licenses lgpl 3 0
agpl-3         gnu org licenses agpl( 3 0)?
gfdl           gnu org (licenses|copyleft) fdl
mpl-1.1        mozilla org mpl (mpl )?1 1
mpl-2          mozilla org (en us )?mpl 2 0
epl-1          eclipse org legal epl v10
epl-2          eclipse org legal epl (2 0|v20)
boost-1        boost org license 1 0
unlicense      unlicense org
wtfpl          wtfpl net
ofl-1.1        scripts sil org ofl
odbl           opendatacommons org licenses odbl
odc-by         opendatacommons org licenses by
pddl           opendatacommons org licenses pddl
ogl            nationalarchives gov uk doc open government licence
lppl           latex project org lppl
"""

CORE_PHRASE_RULES = """
mit            under the mit license
apache-2       apache license version 2
cc-by-nc       cc by nc
"""

NAME_RULES = """
cc-by-nc-sa    (creative commons )?attribution <noncommercial> <sharealike>
cc-by-nc-nd    (creative commons )?attribution <noncommercial> <noderivatives>
cc-by-nc       (creative commons )?attribution <noncommercial>
cc-by-sa       (creative commons )?attribution <sharealike>
cc-by-nd       (creative commons )?attribution <noderivatives>
cc-by          creative commons attribution
cc-by-nc-sa    cc by nc sa
cc-by-nc-nd    cc by nc nd
cc-by-sa       cc by sa
cc-by-nd       cc by nd
cc-by          cc by ([1-4] [05]|<license>)
cc-by-sa       namensnennung weitergabe unter gleichen bedingungen
cc-by-nc       namensnennung (nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-nd       namensnennung keine bearbeitung(en)?
cc-by-nc       attribution pas d[^a-z]{1,3}utilisation commerciale
cc-by-sa       attribution partage dans les m[^ ]+mes conditions
cc-by-nc       (atribuci[^ ]+n|reconocimiento) no ?comercial
cc-by-sa       (atribuci[^ ]+n|reconocimiento) compartir ?igual
cc0            cc0( 1 0)?( universal)?( public domain dedication)?
cc0            creative commons zero
agpl-3         (gnu )?affero (general public <license>|gpl) <v>3
agpl-3         (gnu )?agpl ?<v>3
lgpl-3         (gnu )?lesser general public <license> <v>3
lgpl-2.1       (gnu )?lesser general public <license> <v>2 1
lgpl-2         (gnu )?(library|lesser) general public <license> <v>2
lgpl-3         (gnu )?lgpl ?<v>3
lgpl-2.1       (gnu )?lgpl ?<v>2 1
lgpl-2         (gnu )?lgpl ?<v>2
gpl-3          (gnu )?general public <license> (gpl )?<v>3
gpl-2          (gnu )?general public <license> (gpl )?<v>2
gpl-3          (gnu )?gpl ?<lv>3
gpl-2          (gnu )?gpl ?<lv>2
gfdl           gnu free documentation <license>
apache-2       apache (software |public )?<lv>2 0
apache-2       apache (2|v2) <license>
apache-1.1     apache (software )?<license> <v>1 1
mit            mit <license>d?
mit-0          mit no attribution
x11            (mit )?x11 <license>
isc            isc <license>d?
0bsd           (bsd zero|zero) clause (bsd )?<license>
bsd-2-clause   bsd (2|two) clause( simplified)?( <license>)?
bsd-2-clause   ((2|two) clause |simplified |free)bsd <license>
bsd-3-clause   bsd (3|three) clause( new or revised)?( <license>)?
bsd-3-clause   ((3|three) clause|new|revised|modified) bsd <license>
bsd-4-clause   bsd (4|four) clause( <license>)?
bsd-4-clause   ((4|four) clause|original) bsd <license>
mpl-2          mozilla public <license> <v>2( 0)?
mpl-1.1        mozilla public <license> <v>1 1
mpl-2          mpl ?<v>2 0
epl-2          eclipse public <license> <v>2( 0)?
epl-1          eclipse public <license> <v>1( 0)?
edl-1          eclipse distribution <license>
cpl-1          common public <license>
cddl           common development and distribution <license>
eupl           european union public <license>
eupl           eupl <v>1 [012]
cecill         cecill( [bc]| <v>[12])?
artistic-2     artistic <license> <v>2( 0)?
artistic-1     artistic <license> <v>1( 0)?
afl            academic free <license>
osl            open software <license>
ecl-2          educational community <license>
boost-1        boost software <license>
zlib           zlib (libpng )?<license>
ms-pl          microsoft public <license>
ms-rl          microsoft reciprocal <license>
apsl           apple public source <license>
ipl-1          ibm public <license>
npl            netscape public <license>
spl-1          sun public <license>
qpl-1          q public <license>
zpl            zope public <license>
upl-1          universal permissive <license>
cpal-1         common public attribution <license>
rpl            reciprocal public <license>
mulan-psl      mulan (permissive software <license>|psl)
blueoak-1      blue oak model <license>
ncsa           (university of illinois )?ncsa open source <license>
nasa-1.3       nasa open source agreement
psf            python software foundation <license>
php            php <license> <v>3( 01?)?
postgresql     postgresql <license>
openssl        openssl <license>
openldap       openldap public <license>
sleepycat      sleepycat (public )?<license>
w3c            w3c software (notice and |and document )?<license>
lppl           latex project public <license>
ofl-1.1        (sil )?open font <license>
unlicense      the unlicense
wtfpl          do what the fuck you want to public <license>
beerware       beer ?ware <license>
odbl           open database <license>
odc-by         open data commons attribution <license>
pddl           public domain dedication (and )?<license>
cdla           community data <license> agreement
ogl            open government <license>
etalab         licence ouverte (open licence|etalab|<v>[12] 0)
dl-de          datenlizenz deutschland
free-art       free art <license>
free-art       licence art libre
opl            open publication <license>
busl-1.1       business source <license>
sspl-1         server side public <license>
elastic-2      elastic <license> <v>2( 0)?
commons-clause commons clause <license> condition
polyform       polyform (noncommercial|strict|shield|perimeter|small business|internal use|free trial)
hippocratic    hippocratic <license>
openrail       (creativeml |bigscience )?open ?rail (m|<license>)
"""

# Mentions of a license family or of reserved rights that do not identify specific terms.
HINT_RULES = """
agpl           (gnu )?affero general public <license>
agpl           (gnu )?agpl
lgpl           (gnu )?(lesser|library) general public <license>
lgpl           (gnu )?lgpl
gpl            (gnu )?general public <license>
gpl            gnu (gpl|public <license>)
gpl            gpl <license>d?
gpl            licence publique g[^ ]+rale gnu
gpl            licencia p[^ ]+blica general (de )?gnu
gfdl           gfdl
bsd            bsd (style |like )?<license>d?
apache         apache (software )?<license>d?
mpl            mozilla public <license>
epl            eclipse public <license>
odbl           odbl
wtfpl          wtfpl
creative-commons     creative commons (<license>d?|lizenz)
creative-commons     licenc(e|ia) creative commons
non-commercial       for (personal (and )?)?<noncommercial> (use|purposes) only
non-commercial       not for commercial use
proprietary          proprietary and confidential
proprietary          confidential and proprietary
proprietary          end user <license> agreement
all-rights-reserved  all rights reserved
all-rights-reserved  alle rechte vorbehalten
all-rights-reserved  tous droits r[^ ]+serv[^ ]+s
all-rights-reserved  todos los derechos reservados
all-rights-reserved  todos os direitos reservados
all-rights-reserved  tutti i diritti (sono )?riservati
all-rights-reserved  alle rechten voorbehouden
"""

CORE_PHRASE_KIND = "core phrase"
# Rule kinds in descending priority order, each with the confidence that a match identifies the text's license.
RULE_KINDS = (
    ("denial", 0.0, NEGATION_RULES),
    ("spdx tag", 0.99, SPDX_TAG_RULES),
    ("license text", 0.97, LICENSE_TEXT_RULES),
    ("notice", 0.95, NOTICE_RULES),
    ("link", 0.9, LINK_RULES),
    (CORE_PHRASE_KIND, 0.85, CORE_PHRASE_RULES),
    ("name", 0.75, NAME_RULES),
    ("hint", 0.5, HINT_RULES),
)


class Signature(NamedTuple):
    label: str | None
    pattern: str
    kind: str
    confidence: float

    @property
    def keyword(self) -> str:
        """The longest literal substring required in every match, including the spaces around the match."""
        pattern, n_replaced = f" {self.pattern} ", 1
        while n_replaced:
            pattern, n_replaced = re.subn(r"\\.|\[[^]]*]|\([^()]*\)", ".", pattern)
        keyword = max(re.split(r".(?:[?*]|{[^}]*})\??|[.+^$]", pattern), key=len)
        if "|" in pattern or not keyword.strip():
            raise ValueError(f"{self.pattern!r} has no keyword")
        return keyword


def _parse_signature(line: str, kind: str, confidence: float) -> Signature:
    label, pattern = line.split(maxsplit=1)
    pattern = re.sub("<[a-z]+>", lambda match: PATTERN_MACROS[match[0]], pattern)
    return Signature(None if label == "-" else label, pattern, kind, confidence)


SIGNATURES = tuple(
    _parse_signature(line, kind, confidence)
    for kind, confidence, rules in RULE_KINDS
    for line in rules.strip().splitlines()
)

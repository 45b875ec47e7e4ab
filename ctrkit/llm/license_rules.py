"""Signature rules for licences, as data.

Rules match a text reduced to lower-case words with one space between, so
``Apache-2.0`` reads ``apache 2 0``. Each rule has a label, the words that a
text must hold before the rule's expression is tried, and the expression.
Rules are ordered: an earlier group outranks a later one.
"""

# Sentences that only stand in the licence or its standard notice.
TEXTS = r"""
apache-2.0 | apache licensed | licensed under the apache license version 2 0 the license you may not use this file except in compliance
apache-2.0 | apache terms | apache license version 2 0 january 2004 http www apache org licenses terms and conditions
mit | permission charge | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | software warranty | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
x11 | advertising consortium | except as contained in this notice the name of the x consortium shall not be used in advertising
bsd-2-clause | redistributions binary | redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer(?! in the documentation and or other materials provided with the distribution (?:3 )?neither)
bsd-3-clause | neither endorse | neither the name of (?:the )?(?:\S+ ){1,12}nor the names of (?:its|their|any) contributors may be used to endorse
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
isc | permission fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd | permission fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
gpl-2.0 | redistribute gnu | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation (?:either )?version 2
gpl-3.0 | redistribute gnu | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3
gpl-2.0 | gnu june 1991 | gnu general public license version 2 june 1991
gpl-3.0 | gnu june 2007 | gnu general public license version 3 29 june 2007
lgpl-2.1 | gnu lesser 1999 | gnu lesser general public license version 2 1 february 1999
lgpl-2.1 | gnu lesser modify | modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-3.0 | gnu lesser 2007 | gnu lesser general public license version 3 29 june 2007
agpl-3.0 | gnu affero 2007 | gnu affero general public license version 3 19 november 2007
agpl-3.0 | gnu affero modify | modify it under the terms of the gnu affero general public license as published by the free software foundation
mpl-2.0 | mozilla subject | this source code form is subject to the terms of the mozilla public license v ?2 0
mpl-1.1 | mozilla contents | the contents of this file are subject to the mozilla public license version 1 1
epl-2.0 | eclipse accompanying | accompanying materials are made available under the terms of the eclipse public license (?:v ?)?2 0
epl-1.0 | eclipse accompanying | accompanying materials are made available under the terms of the eclipse public license (?:v ?)?1 0
unlicense | unencumbered domain | this is free and unencumbered software released into the public domain
wtfpl | want public | do what the (?:fuck|f\S*) you want to public license
zlib | misrepresented origin | the origin of this software must not be misrepresented you must not claim that you wrote the original software
bsl-1.0 | boost august 2003 | boost software license version 1 0 august 17th 2003
artistic-2.0 | artistic foundation | artistic license 2 0 copyright c 2000 2006 the perl foundation
cc0-1.0 | waives affirmer | affirmer (?:hereby )?overtly fully permanently irrevocably and unconditionally waives abandons and surrenders
cc0-1.0 | dedicated worldwide | dedicated all copyright and related and neighboring rights to this software to the public domain worldwide
ofl-1.1 | font sil | this font software is licensed under the sil open font license version 1 1
postgresql | permission written agreement | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
proprietary | rights reserved confidential | (?:proprietary and )?confidential (?:\S+ ){0,12}all rights reserved
"""

# Licence names: label, words needed, name as it stands in running text.
NAMES = r"""
gpl-1.0 | gnu general | gnu general public license (?:version |v ?)?1(?: 0)?
gpl-2.0 | gnu general | gnu general public license (?:version |v ?)?2(?: 0)?
gpl-3.0 | gnu general | gnu general public license (?:version |v ?)?3(?: 0)?
gpl-2.0 | gplv2 | gplv2
gpl-2.0 | gpl | gpl (?:version |v ?)?2(?: 0)?
gpl-3.0 | gplv3 | gplv3
gpl-3.0 | gpl | gpl (?:version |v ?)?3(?: 0)?
lgpl-2.0 | gnu library | gnu library general public license (?:version |v ?)?2(?: 0)?
lgpl-2.1 | gnu lesser | gnu lesser general public license (?:version |v ?)?2 1
lgpl-3.0 | gnu lesser | gnu lesser general public license (?:version |v ?)?3(?: 0)?
lgpl | gnu lesser | gnu lesser general public license
agpl-3.0 | gnu affero | gnu affero general public license(?: (?:version |v ?)?3(?: 0)?)?
gfdl-1.1 | gnu documentation | gnu free documentation license (?:version |v ?)?1 1
gfdl-1.2 | gnu documentation | gnu free documentation license (?:version |v ?)?1 2
gfdl-1.3 | gnu documentation | gnu free documentation license (?:version |v ?)?1 3
gfdl | gnu documentation | gnu free documentation license
apache-1.0 | apache | apache (?:software )?license (?:version |v ?)?1 0
apache-1.1 | apache | apache (?:software )?license (?:version |v ?)?1 1
apache-2.0 | apache | apache (?:software )?license (?:version |v ?)?2(?: 0)?
bsd-2-clause | bsd 2 clause | (?:bsd 2 clause|2 clause bsd)(?: license)?
bsd-2-clause | simplified bsd | simplified bsd license
bsd-3-clause | bsd 3 clause | (?:bsd 3 clause|3 clause bsd)(?: license)?
bsd-3-clause | bsd new | new bsd license
bsd-3-clause | bsd modified | modified bsd license
bsd-4-clause | bsd original | original bsd license
bsd | bsd license | bsd(?: style)? license
mit | mit license | mit license
mit-0 | mit attribution | mit no attribution(?: license)?
isc | isc license | isc license
ncsa | illinois ncsa | university of illinois ncsa open source license
mpl-1.0 | mozilla | mozilla public license (?:version |v ?)?1 0
mpl-1.1 | mozilla | mozilla public license (?:version |v ?)?1 1
mpl-2.0 | mozilla | mozilla public license (?:version |v ?)?2(?: 0)?
mpl | mozilla | mozilla public license
epl-1.0 | eclipse | eclipse public license (?:version |v ?)?1(?: 0)?
epl-2.0 | eclipse | eclipse public license (?:version |v ?)?2(?: 0)?
edl-1.0 | eclipse distribution | eclipse distribution license
cddl-1.0 | cddl | cddl(?: 1 0)?
cddl-1.0 | common distribution | common development and distribution license(?: (?:version |v ?)?1 0)?
cddl-1.1 | common distribution | common development and distribution license (?:version |v ?)?1 1
cpl-1.0 | common public | common public license
ipl-1.0 | ibm public | ibm public license
eupl-1.1 | european union | european union public licen[cs]e (?:version |v ?)?1 1
eupl-1.2 | european union | european union public licen[cs]e (?:version |v ?)?1 2
eupl | european union | european union public licen[cs]e
artistic-1.0 | artistic | artistic license (?:version |v ?)?1 0
artistic-2.0 | artistic | artistic license (?:version |v ?)?2 0
artistic | artistic license | artistic license
bsl-1.0 | boost software | boost software license(?: (?:version |v ?)?1 0)?
busl-1.1 | business source | business source license(?: (?:version |v ?)?1 1)?
zlib | zlib license | zlib(?: libpng)? license
libpng | libpng license | libpng license
openssl | openssl license | openssl license
python-2.0 | python foundation | python software foundation license(?: (?:version |v ?)?2)?
php-3.01 | php license | php license(?: (?:version |v ?)?3 0?1)?
ruby | ruby license | ruby (?:s )?license
postgresql | postgresql license | postgresql license
ms-pl | microsoft public | microsoft public license
ms-rl | microsoft reciprocal | microsoft reciprocal license
osl-3.0 | open software | open software license (?:version |v ?)?3 0
afl-3.0 | academic free | academic free license(?: (?:version |v ?)?3 0)?
ofl-1.1 | sil font | sil open font license(?: (?:version |v ?)?1 1)?
odbl-1.0 | open database | open database license
odc-by-1.0 | open data attribution | open data commons attribution license
pddl-1.0 | domain dedication open | open data commons public domain dedication and license
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
sspl-1.0 | server side | server side public license
elastic-2.0 | elastic license | elastic license(?: (?:version |v ?)?2 0)?
polyform-noncommercial | polyform noncommercial | polyform noncommercial license
vim | vim license | vim license
tcl | tcl tk | tcl tk license
w3c | w3c license | w3c (?:software (?:notice and )?)?license
curl | curl license | curl license
hpnd | historical permission | historical permission notice and disclaimer
lppl-1.3c | latex public | latex project public license
qpl-1.0 | q public | q public license
sleepycat | sleepycat license | sleepycat license
upl-1.0 | universal permissive | universal permissive license
vsl-1.0 | vovida software | vovida software license
watcom-1.0 | sybase watcom | sybase open watcom public license
zpl-2.1 | zope public | zope public license
open-rail | openrail | (?:creativeml )?openrail(?: m)?(?: license)?
open-rail | open rail | (?:creativeml )?open rail(?: m)? license
open-rail | responsible ai | responsible ai license
public-domain | public domain | (?:released into|dedicated to|in) the public domain
all-rights-reserved | rights reserved | all rights reserved
"""

# Creative Commons licences: elements, long name, versions.
CC_ELEMENTS = r"""
by | attribution
by-sa | attribution share ?alike
by-nd | attribution no ?deriv(?:ative)?s?
by-nc | attribution non ?commercial
by-nc-sa | attribution non ?commercial share ?alike
by-nc-nd | attribution non ?commercial no ?deriv(?:ative)?s?
"""
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Plain phrases and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

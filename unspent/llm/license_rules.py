"""Signatures of licence names, notices and texts.

A rule is ``label: expression``.  Expressions run over words in lower case joined by single
blanks, with all punctuation gone: "GPL-3.0+" reads "gpl 3 0".  Optional words sit in
groups, so the plain words of an expression must all occur in a text for it to match.

Rules are ordered from the most to the least specific kind: wording of the licence itself,
notices that grant it, identifiers, then bare names.
"""

from __future__ import annotations

WORDING = """
mit: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: the software)? to deal in the software without restriction
mit-0: permission is hereby granted free of charge .{0,400}?to permit persons to whom the software is furnished to do so the software is provided as is
isc: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
0bsd: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is
bsd-1-clause: redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer this software is provided
bsd-2-clause: redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution this software
bsd-3-clause: neither the name of .{1,120}? nor the names of (?:its|any|other|the) contributors may be used to endorse or promote products
bsd-4-clause: all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-clear: no express or implied licenses to any party s patent rights are granted by this license
apache-1.1: the end user documentation included with the redistribution if any must include the following acknowledge?ment
apache-2.0: terms and conditions for use reproduction and distribution 1 definitions license shall mean
apache-2.0: each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
gpl-1.0: the licenses for most software companies try to keep users at the mercy of those companies
gpl-2.0: the licenses for most software are designed to take away your freedom to share and change it
gpl-3.0: the gnu general public license is a free copyleft license for software and other kinds of works
lgpl-2.0: this is the first released version of the library gpl it is numbered 2
lgpl-2.1: this is the first released version of the lesser gpl it also counts as the successor of the gnu library public license
lgpl-3.0: this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license
agpl-3.0: the gnu affero general public license is a free copyleft license for software and other kinds of works specifically designed to ensure cooperation with the community
gfdl: the purpose of this license is to make a manual textbook or other functional and useful document free in the sense of freedom
mpl-1.1: the contents of this file are subject to the mozilla public license version 1 1
mpl-2.0: this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0: incompatible with secondary licenses notice
epl-1.0: the accompanying program is provided under the terms of this eclipse public license agreement any use reproduction
epl-2.0: the accompanying program is provided under the terms of this eclipse public license agreement .{0,2000}?secondary license
cddl-1.0: the contents of this file are subject to the terms of the common development and distribution license
cpl-1.0: the accompanying program is provided under the terms of this common public license
ms-pl: if you bring a patent claim against any contributor over patents that you claim are infringed by the software your patent license from such contributor
ms-rl: for any file you distribute that contains code from the software in source code or binary format you must provide recipients the source code
artistic-1.0: the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control
artistic-2.0: this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed
zlib: this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software
zlib: altered source versions must be plainly marked as such and must not be misrepresented as being the original software
bsl-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
unlicense: this is free and unencumbered software released into the public domain
wtfpl: you just do what the fuck you want to
ofl-1.1: the fonts and derivatives however cannot be released under any other type of license
ofl-1.1: reserved font name refers to any names specified as such after the copyright statement
postgresql: permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
hpnd: permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted provided that the above copyright notice appear in all copies
x11: except as contained in this notice the name of .{1,80}? shall not be used in advertising or otherwise to promote the sale
curl: permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
openssl: this product includes software developed by the openssl project for use in the openssl toolkit
ssleay: this product includes cryptographic software written by eric young
python-2.0: psf is making python available to licensee on an as is basis
ruby: you may make and give away verbatim copies of the source form of the software without restriction
icu: permission is hereby granted free of charge .{0,400}?provided that the above copyright notice s and this permission notice appear in all copies
ncsa: redistributions of source code must retain the above copyright notice .{0,900}?may be used to endorse or promote products derived from this software without specific prior written permission
libpng: the png reference library is supplied as is
ijg: this software is based in part on the work of the independent jpeg group
w3c: by obtaining (?:using and or copying )?this work you the licensee agree that you have read understood and will comply
json: the software shall be used for good not evil
beerware: if we meet some day and you think this stuff is worth it you can buy me a beer
cc0-1.0: the person who associated a work with this deed has dedicated the work to the public domain
cc-by: you must give appropriate credit provide a link to the license and indicate if changes were made
cc-sa: if you remix transform or build upon the material you must distribute your contributions under the same license
cc-nc: you may not use the material for commercial purposes
cc-nd: if you remix transform or build upon the material you may not distribute the modified material
odbl-1.0: the open database license odbl is a license agreement intended to allow users to freely share modify and use this database
eupl-1.2: the work is a work in progress which is continuously improved by numerous contributors
bsl-1.1: the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
elastic-2.0: you may not provide the software to third parties as a hosted or managed service
sspl-1.0: making the functionality of the program or modified version available to third parties as a service
commons-clause: the grant of rights under the license will not include and the license does not grant to you the right to sell the software
openrail: you agree not to use the model or derivatives of the model
"""

NOTICES = """
apache-2.0: (?:licensed|released|distributed|available) under the apache license(?: version)? 2(?: 0)?
apache-1.1: (?:licensed|released|distributed|available) under the apache(?: software)? license(?: version)? 1 1
apache: (?:licensed|released|distributed|available) under the apache(?: software)? license
mit: (?:licensed|released|distributed|available) under the(?: terms of the)? mit license
mit: (?:licensed|released|distributed|available) under the(?: terms of the)? expat license
bsd-2-clause: (?:licensed|released|distributed|available) under (?:a|the)(?: simplified| 2 clause| two clause) bsd license
bsd-3-clause: (?:licensed|released|distributed|available) under (?:a|the)(?: new| modified| 3 clause| three clause) bsd license
bsd: (?:licensed|released|distributed|available) under (?:a|the) bsd(?: style)? license
gpl-3.0: (?:licensed|released|distributed|available) under the(?: terms of the)?(?: gnu)? general public license(?: version| v)? 3(?: 0)?
gpl-2.0: (?:licensed|released|distributed|available) under the(?: terms of the)?(?: gnu)? general public license(?: version| v)? 2(?: 0)?
gpl: (?:licensed|released|distributed|available) under the(?: terms of the)?(?: gnu)? general public license
lgpl: (?:licensed|released|distributed|available) under the(?: terms of the)?(?: gnu)? (?:lesser|library) general public license
agpl: (?:licensed|released|distributed|available) under the(?: terms of the)?(?: gnu)? affero general public license
gpl-2.0+: under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or(?: at your option)? any later version
gpl-3.0+: under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or(?: at your option)? any later version
lgpl-2.1+: under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license
lgpl-3.0+: under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license
agpl-3.0+: under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license
gfdl: permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0: (?:licensed|released|distributed|available) under the mozilla public license(?: version| v)? 2(?: 0)?
mpl: (?:licensed|released|distributed|available) under the mozilla public license
epl: (?:licensed|released|distributed|available) under the(?: terms of the)? eclipse public license
cddl: (?:licensed|released|distributed|available) under the common development and distribution license
bsl-1.0: distributed under the boost software license(?: version 1 0)?
isc: (?:licensed|released|distributed|available) under the isc license
zlib: (?:licensed|released|distributed|available) under the zlib license
artistic: same terms as perl itself
python: (?:licensed|released|distributed|available) under the(?: terms of the)? (?:python|psf) license
ofl-1.1: (?:licensed|released|distributed|available) under the sil open font license(?: version 1 1)?
public-domain: (?:released|placed|dedicated|is) (?:in|to|into) the public domain
public-domain: no copyright is claimed
cc-by-nc-nd: licensed under (?:a|the) creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?
cc-by-nc-sa: licensed under (?:a|the) creative commons attribution non ?commercial share ?alike
cc-by-nc: licensed under (?:a|the) creative commons attribution non ?commercial
cc-by-nd: licensed under (?:a|the) creative commons attribution no ?deriv(?:ative)?s(?: works)?
cc-by-sa: licensed under (?:a|the) creative commons attribution share ?alike
cc-by: licensed under (?:a|the) creative commons attribution
cc-by-nc-nd-4.0: licensed under cc by nc nd 4 0
cc-by-nc-sa-4.0: licensed under cc by nc sa 4 0
cc-by-nc-4.0: licensed under cc by nc 4 0
cc-by-nd-4.0: licensed under cc by nd 4 0
cc-by-sa-4.0: licensed under cc by sa 4 0
cc-by-4.0: licensed under cc by 4 0
cc-by-nc: licensed under cc by nc
cc-by-sa: licensed under cc by sa
cc-by: licensed under cc by
cc0-1.0: to the extent possible under law .{1,120}? has waived all copyright and related or neighboring rights
proprietary: all rights reserved
proprietary: unauthorized copying of this file via any medium is strictly prohibited
proprietary: proprietary and confidential
proprietary: may not be reproduced(?: or distributed)? without(?: the)?(?: prior)?(?: express)? written permission
proprietary: this software is the confidential and proprietary information of
"""

IDENTIFIERS = """
apache-2.0: spdx license identifier apache 2 0
apache-1.1: spdx license identifier apache 1 1
mit: spdx license identifier mit
mit-0: spdx license identifier mit 0
isc: spdx license identifier isc
0bsd: spdx license identifier 0bsd
bsd-2-clause: spdx license identifier bsd 2 clause
bsd-3-clause: spdx license identifier bsd 3 clause
bsd-4-clause: spdx license identifier bsd 4 clause
gpl-2.0: spdx license identifier gpl 2 0(?: only)?
gpl-2.0+: spdx license identifier gpl 2 0 or later
gpl-3.0: spdx license identifier gpl 3 0(?: only)?
gpl-3.0+: spdx license identifier gpl 3 0 or later
lgpl-2.1: spdx license identifier lgpl 2 1(?: only)?
lgpl-2.1+: spdx license identifier lgpl 2 1 or later
lgpl-3.0: spdx license identifier lgpl 3 0(?: only)?
lgpl-3.0+: spdx license identifier lgpl 3 0 or later
agpl-3.0: spdx license identifier agpl 3 0(?: only)?
agpl-3.0+: spdx license identifier agpl 3 0 or later
mpl-1.1: spdx license identifier mpl 1 1
mpl-2.0: spdx license identifier mpl 2 0
epl-1.0: spdx license identifier epl 1 0
epl-2.0: spdx license identifier epl 2 0
cddl-1.0: spdx license identifier cddl 1 0
bsl-1.0: spdx license identifier bsl 1 0
unlicense: spdx license identifier unlicense
zlib: spdx license identifier zlib
cc0-1.0: spdx license identifier cc0 1 0
cc-by-4.0: spdx license identifier cc by 4 0
cc-by-sa-4.0: spdx license identifier cc by sa 4 0
ofl-1.1: spdx license identifier ofl 1 1
artistic-2.0: spdx license identifier artistic 2 0
python-2.0: spdx license identifier python 2 0
apache-2.0: www apache org licenses license 2 0
gpl: www gnu org licenses(?: old licenses)? gpl
lgpl: www gnu org licenses(?: old licenses)? lgpl
agpl: www gnu org licenses agpl
gfdl: www gnu org licenses fdl
mit: opensource org licenses? mit
bsd: opensource org licenses? bsd
mpl-2.0: mozilla org mpl 2 0
cc0-1.0: creativecommons org publicdomain zero 1 0
cc-by-nc-nd: creativecommons org licenses by nc nd
cc-by-nc-sa: creativecommons org licenses by nc sa
cc-by-nc: creativecommons org licenses by nc
cc-by-sa: creativecommons org licenses by sa
cc-by-nd: creativecommons org licenses by nd
cc-by: creativecommons org licenses by
bsl-1.0: www boost org license 1 0
epl: www eclipse org legal epl
unlicense: unlicense org
"""

NAMES = """
apache-2.0: apache(?: software)? license(?: version)? 2(?: 0)?
apache-1.1: apache(?: software)? license(?: version)? 1 1
apache: apache(?: software)? license
mit: mit license
mit: expat license
isc: isc license
bsd-2-clause: (?:2 clause|two clause|simplified) bsd license
bsd-3-clause: (?:3 clause|three clause|new|modified|revised) bsd license
bsd-4-clause: (?:4 clause|four clause|original) bsd license
bsd: bsd license
gpl-2.0: general public license(?: version)? v?2(?: 0)?
gpl-3.0: general public license(?: version)? v?3(?: 0)?
gpl-2.0: gplv2
gpl-3.0: gplv3
gpl: gnu gpl
gpl: general public license
lgpl-2.1: (?:lesser|library) general public license(?: version)? v?2 1
lgpl-3.0: (?:lesser|library) general public license(?: version)? v?3(?: 0)?
lgpl: (?:lesser|library) general public license
lgpl: gnu lgpl
agpl-3.0: affero general public license(?: version)? v?3(?: 0)?
agpl: affero general public license
agpl: gnu agpl
gfdl: free documentation license
mpl-2.0: mozilla public license(?: version)? v?2(?: 0)?
mpl: mozilla public license
epl: eclipse public license
cpl: common public license
cddl: common development and distribution license
eupl: european union public licen[cs]e
bsl-1.0: boost software license
bsl-1.1: business source license
sspl: server side public license
elastic: elastic license
zlib: zlib license
artistic: artistic license
ofl: open font license
odbl: open database license
ncsa: university of illinois ncsa open source license
postgresql: postgresql license
ms-pl: microsoft public license
ms-rl: microsoft reciprocal license
wtfpl: do what the fuck you want to public license
cc0: creative commons zero
cc-by-nc-nd: creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-sa: creative commons attribution non ?commercial share ?alike
cc-by-nc: creative commons attribution non ?commercial
cc-by-sa: creative commons attribution share ?alike
cc-by-nd: creative commons attribution no ?deriv(?:ative)?s
cc-by: creative commons attribution
cc-by-nc: cc by nc
cc-by-sa: cc by sa
cc-by-nd: cc by nd
"""

#: Rules by kind, most specific first, with the score of a match.
KINDS = ((WORDING, 1.0), (NOTICES, 0.9), (IDENTIFIERS, 0.8), (NAMES, 0.6))

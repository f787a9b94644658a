"""License detection rules, ordered from the strongest evidence to the weakest.

Each line has a label, a keyword and a regex. The regex is matched against whole words of the
normalised text (lowercased, single-spaced, no ASCII punctuation), so "GPL-2.0+" becomes
``gpl 2 0``. Texts are prefiltered by keyword, so every match must contain that word.
The macro ``LICENSE`` matches both spellings, ``V`` an optional "version" prefix, and ``...`` up
to eight words. The label ``-`` marks a false positive to suppress.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float
    base: bool


# These phrases are always reported, even when they overlap other matches.
_BASE_RULES = """
gpl                 gnu             gnu general public license
apache              apache          apache license
cc-by               cc              cc by
mit                 mit             mit license
"""

_TAG_RULES = """
0bsd                spdx            spdx LICENSE identifier 0bsd
agpl-3.0            spdx            spdx LICENSE identifier agpl 3 0
apache-2.0          spdx            spdx LICENSE identifier apache 2 0
artistic-2.0        spdx            spdx LICENSE identifier artistic 2 0
bsd-2-clause        spdx            spdx LICENSE identifier bsd 2 clause
bsd-3-clause        spdx            spdx LICENSE identifier bsd 3 clause
bsl-1.0             spdx            spdx LICENSE identifier bsl 1 0
cc0-1.0             spdx            spdx LICENSE identifier cc0 1 0
epl-2.0             spdx            spdx LICENSE identifier epl 2 0
gpl-2.0             spdx            spdx LICENSE identifier gpl 2 0
gpl-2.0-or-later    spdx            spdx LICENSE identifier gpl 2 0 or later
gpl-3.0             spdx            spdx LICENSE identifier gpl 3 0
gpl-3.0-or-later    spdx            spdx LICENSE identifier gpl 3 0 or later
isc                 spdx            spdx LICENSE identifier isc
lgpl-2.1            spdx            spdx LICENSE identifier lgpl 2 1
lgpl-3.0            spdx            spdx LICENSE identifier lgpl 3 0
mit                 spdx            spdx LICENSE identifier mit
mit-0               spdx            spdx LICENSE identifier mit 0
mpl-2.0             spdx            spdx LICENSE identifier mpl 2 0
unlicense           spdx            spdx LICENSE identifier unlicense
zlib                spdx            spdx LICENSE identifier zlib
"""

_FALSE_POSITIVE_RULES = """
-                   gpl             not (?:licen[sc]ed|released|covered) (?:under|by) (?:the )?(?:gnu )?gpl
-                   gnu             not (?:licen[sc]ed|released|covered) (?:under|by) the gnu ... public LICENSE
-                   mit             not (?:licen[sc]ed|released|covered) (?:under|by) (?:the )?mit
-                   apache          not (?:licen[sc]ed|released|covered) (?:under|by) (?:the )?apache
-                   bsd             not (?:licen[sc]ed|released|covered) (?:under|by) (?:the |a )?bsd
-                   gpl             gpl (?:in)?compatib(?:le|ility)
-                   gpl             (?:in)?compatible with (?:the )?(?:gnu )?gpl
-                   domain          (?:not|never|no longer) (?:in|part of) the public domain
-                   domain          (?:information|facts|knowledge) (?:is |are )?(?:already )?in the public domain
-                   apache          apache [12] [0-9](?: [0-9]+)? (?:web |http )?server
-                   proprietary     (?:non|not) proprietary(?: software)?
"""

_LICENSE_TEXT_RULES = """
mit                 hereby          permission is hereby granted free of charge to any person obtaining a copy of this
mit                 substantial     this permission notice shall be included in all copies or substantial portions
x11                 consortium      the name of the x consortium shall not be used in advertising
isc                 fee             with or without fee is hereby granted provided that the above copyright notice
0bsd                fee             with or without fee is hereby granted the software is provided as is
hpnd                supporting      that copyright notice and this permission notice appear in supporting documentation
bsd                 redistribution  redistribution and use in source and binary forms with or without modification
bsd-3-clause        endorse         may (?:not )?be used to endorse or promote products derived from this software
bsd-4-clause        advertising     all advertising materials mentioning features or use of this software must display
bsd-3-clause-clear  patent          no express or implied licenses to any party s patent rights are granted
apache-2.0          apache          (?:www )?apache org licenses license 2 0
apache-2.0          asf             licensed to the apache software foundation asf under one or more contributor
apache-1.1          apache          products derived from this software may not be called apache
gpl-2.0-or-later    gnu             gnu general public LICENSE as published by ... version 2 ... any later version
gpl-3.0-or-later    gnu             gnu general public LICENSE as published by ... version 3 ... any later version
gpl-1.0             1989            gnu general public LICENSE version 1 february 1989
gpl-2.0             1991            gnu general public LICENSE version 2 june 1991
gpl-3.0             2007            gnu general public LICENSE version 3 29 june 2007
lgpl-2.0-or-later   library         library general public LICENSE as published by ... version 2 ... any later version
lgpl-2.1-or-later   lesser          lesser general public LICENSE as published by ... version 2 1 ... any later version
lgpl-3.0-or-later   lesser          lesser general public LICENSE as published by ... version 3 ... any later version
agpl-3.0-or-later   affero          affero general public LICENSE as published by ... version 3 ... any later version
gfdl                invariant       with no invariant sections no front cover texts and no back cover texts
classpath-exception independent     give you permission to link this library with independent modules
mpl-2.0             mpl             if a copy of the mpl was not distributed with this file
mpl-1.1             mozilla         the contents of this file are subject to the mozilla public LICENSE V1 1
epl                 eclipse         the accompanying program is provided under the terms of this eclipse public LICENSE
cddl                cddl            when distributing covered code include this cddl header in each file
zlib                misrepresented  the origin of this software must not be misrepresented
bsl-1.0             organization    granted free of charge to any person or organization obtaining a copy
unlicense           unencumbered    this is free and unencumbered software released into the public domain
cc0-1.0             waived          has waived all copyright and related or neighbou?ring rights
cc0-1.0             dedicated       dedicated all copyright and related and neighbou?ring rights ... public domain
beerware            beer            you think this stuff is worth it you can buy me a beer in return
json                evil            the software shall be used for good not evil
ofl                 font            neither the font software nor any of its individual components
postgresql          agreement       for any purpose without fee and without a written agreement is hereby granted
psf-2.0             psf             this license agreement is between the python software foundation psf
openssl             openssl         this product includes software developed by the openssl project
ncsa                deal            to deal with the software without restriction
artistic            perl            under the same terms as perl(?: 5)? itself
ruby                ruby            under the same terms as ruby(?: itself)?
blessing            blessing        in place of a legal notice here is a blessing
fsfap               royalty         are permitted in any medium without royalty provided the copyright notice
commons-clause      sell            does not grant to you the right to sell the software
elastic-2.0         managed         may not provide the software to third parties as a hosted or managed service
proprietary         unauthorized    unauthorized copying of this file via any medium is strictly prohibited
proprietary         reproduced      no part of this (?:publication|book|document|work) may be reproduced
us-government-work  government      is a work of the (?:u s|united states) government and is not subject to copyright
ogl-uk              sector          contains public sector information licensed under the open government LICENSE
"""

_VERSION_RULES = """
gpl-1.0             general         (?:gnu )?general public LICENSE (?:gpl )?V1
gpl-2.0             general         (?:gnu )?general public LICENSE (?:gpl )?V2
gpl-3.0             general         (?:gnu )?general public LICENSE (?:gpl )?V3
gpl-2.0             gpl             (?:gnu )?gpl V2
gpl-3.0             gpl             (?:gnu )?gpl V3
gpl-2.0             gplv2           (?:gnu )?gplv2
gpl-3.0             gplv3           (?:gnu )?gplv3
gpl-2.0-or-later    later           (?:gnu )?(?:gplv|gpl V|general public LICENSE V)2(?: 0)? or (?:any )?later
gpl-3.0-or-later    later           (?:gnu )?(?:gplv|gpl V|general public LICENSE V)3(?: 0)? or (?:any )?later
lgpl-2.0            library         (?:gnu )?library general public LICENSE V2
lgpl-2.1            lesser          (?:gnu )?lesser general public LICENSE (?:lgpl )?V2 1
lgpl-3.0            lesser          (?:gnu )?lesser general public LICENSE (?:lgpl )?V3(?: 0)?(?: or later)?
lgpl-2.1            lgpl            (?:gnu )?lgpl V2 1
lgpl-3.0            lgpl            (?:gnu )?lgpl V3
lgpl-2.1            lgplv2          lgplv2 1
lgpl-3.0            lgplv3          lgplv3
agpl-1.0            affero          affero general public LICENSE V1
agpl-3.0            affero          (?:gnu )?affero general public LICENSE (?:agpl )?V3(?: 0)?(?: or later)?
agpl-3.0            agpl            (?:gnu )?agpl V3
agpl-3.0            agplv3          agplv3
gfdl-1.2            documentation   (?:gnu )?free documentation LICENSE V1 2
gfdl-1.3            documentation   (?:gnu )?free documentation LICENSE V1 3
apache-1.0          apache          apache (?:software )?LICENSE V1 0
apache-1.1          apache          apache (?:software )?LICENSE V1 1
apache-2.0          apache          apache (?:software )?LICENSE V2(?: 0)?
apache-2.0          apache          apache V2(?: 0)? licen[sc]ed?
mpl-1.0             mozilla         mozilla public LICENSE V1 0
mpl-1.1             mozilla         mozilla public LICENSE V1 1
mpl-2.0             mozilla         mozilla public LICENSE V2(?: 0)?
mpl-2.0             mpl             mpl V2 0
epl-1.0             eclipse         eclipse public LICENSE V1 0
epl-2.0             eclipse         eclipse public LICENSE V2 0
edl-1.0             eclipse         eclipse distribution LICENSE V1 0
cpl-1.0             common          common public LICENSE V1 0
cddl-1.0            distribution    common development and distribution LICENSE (?:cddl )?V1 0
cddl-1.1            distribution    common development and distribution LICENSE (?:cddl )?V1 1
eupl-1.1            eupl            eupl V1 1
eupl-1.2            eupl            eupl V1 2
eupl-1.2            european        european union public LICENSE V1 2
cecill-2.1          cecill          cecill (?:LICENSE )?V2 1
cecill-b            cecill          cecill b
cecill-c            cecill          cecill c
bsd-2-clause        bsd             (?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: LICENSE)?
bsd-2-clause        freebsd         freebsd LICENSE
bsd-3-clause        bsd             (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: LICENSE)?
bsd-3-clause        bsd             (?:new|modified|revised) bsd LICENSE
bsd-4-clause        bsd             (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd LICENSE)
0bsd                bsd             (?:bsd zero clause|zero clause bsd)(?: LICENSE)?
mit                 mit             (?:licen[sc]ed|released|distributed|available) under (?:the |an )?mit(?: LICENSE)?
mit-0               mit             mit no attribution(?: LICENSE)?
artistic-1.0        artistic        artistic LICENSE V1 0
artistic-2.0        artistic        artistic LICENSE V2 0
afl-2.1             academic        academic free LICENSE V2 1
afl-3.0             academic        academic free LICENSE (?:afl )?V3 0
osl-3.0             software        open software LICENSE (?:osl )?V3 0
ecl-2.0             educational     educational community LICENSE V2 0
bsl-1.0             boost           boost software LICENSE(?: V1 0)?
busl-1.1            business        business source LICENSE V1 1
sspl-1.0            server          server side public LICENSE(?: V1)?
elastic-2.0         elastic         elastic LICENSE V2(?: 0)?
upl-1.0             permissive      universal permissive LICENSE(?: upl)?(?: V1 0)?
blueoak-1.0.0       oak             blue oak model LICENSE(?: V1 0 0)?
mulanpsl-2.0        mulan           mulan (?:psl|permissive software LICENSE) V2
ofl-1.1             font            (?:sil )?open font LICENSE V1 1
lppl-1.3            latex           latex project public LICENSE (?:either )?V1 3[abc]?
php-3.01            php             version 3 01 of the php LICENSE
zpl-2.1             zope            zope public LICENSE (?:zpl )?V2 1
apsl-2.0            apple           apple public source LICENSE V2 0
cc-by-2.0           cc              cc by 2 0
cc-by-2.5           cc              cc by 2 5
cc-by-3.0           cc              cc by 3 0
cc-by-4.0           cc              cc by 4 0
cc-by-sa-2.0        cc              cc by sa 2 0
cc-by-sa-3.0        cc              cc by sa 3 0
cc-by-sa-4.0        cc              cc by sa 4 0
cc-by-nd-3.0        cc              cc by nd 3 0
cc-by-nd-4.0        cc              cc by nd 4 0
cc-by-nc-3.0        cc              cc by nc 3 0
cc-by-nc-4.0        cc              cc by nc 4 0
cc-by-nc-sa-3.0     cc              cc by nc sa 3 0
cc-by-nc-sa-4.0     cc              cc by nc sa 4 0
cc-by-nc-nd-3.0     cc              cc by nc nd 3 0
cc-by-nc-nd-4.0     cc              cc by nc nd 4 0
cc-by-3.0           attribution     creative commons attribution 3 0
cc-by-4.0           attribution     creative commons attribution 4 0
cc-by-sa-3.0        attribution     creative commons attribution share ?alike (?:LICENSE )?3 0
cc-by-sa-4.0        attribution     creative commons attribution share ?alike (?:LICENSE )?4 0
cc-by-nc-4.0        attribution     creative commons attribution non ?commercial 4 0
cc0-1.0             cc0             cc0 1 0(?: universal)?
cc-by               creativecommons creativecommons org licenses by
cc-by-sa            creativecommons creativecommons org licenses by sa
cc-by-nd            creativecommons creativecommons org licenses by nd
cc-by-nc            creativecommons creativecommons org licenses by nc
cc-by-nc-sa         creativecommons creativecommons org licenses by nc sa
cc-by-nc-nd         creativecommons creativecommons org licenses by nc nd
cc0-1.0             creativecommons creativecommons org publicdomain zero 1 0
public-domain       creativecommons creativecommons org publicdomain mark 1 0
mit                 opensource      opensource org licenses? mit
isc                 opensource      opensource org licenses? isc
odbl-1.0            database        open database LICENSE (?:odbl )?V1 0
cdla-permissive-2.0 permissive      (?:cdla|community data LICENSE agreement) permissive V2 0
cdla-sharing-1.0    sharing         (?:cdla|community data LICENSE agreement) sharing V1 0
ogl-uk-3.0          government      open government LICENSE V3 0
etalab-2.0          ouverte         licence ouverte (?:open licence )?V2 0
dl-de-by-2.0        datenlizenz     datenlizenz deutschland namensnennung V2 0
"""

_FAMILY_RULES = """
gpl                 gpl             (?:gnu gpl|gpl licen[sc]ed?|under (?:the )?gpl)
gpl                 gnu             gnu (?:general )?public licence
gpl                 publique        licence publique générale gnu
gpl                 licencia        licencia pública general (?:de )?gnu
lgpl                lesser          (?:gnu )?lesser (?:general )?public LICENSE
lgpl                lgpl            lgpl
agpl                affero          (?:gnu )?affero (?:general public LICENSE|gpl)
agpl                agpl            agpl
gfdl                documentation   gnu free documentation LICENSE
apache              apache          (?:apache (?:software LICENSE|licence|lizenz)|licen(?:ce|cia) apache)
mit                 mit             (?:mit licence|mit licensed|licen(?:se|ce|cia) mit|unter der mit lizenz)
mit                 expat           expat LICENSE
bsd                 bsd             bsd (?:style |like )?licen[sc]ed?
isc                 isc             isc LICENSE
mpl                 mozilla         mozilla public LICENSE
epl                 eclipse         eclipse public LICENSE
cddl                distribution    common development and distribution LICENSE
eupl                european        european union public LICENSE
cecill              cecill          (?:cecill LICENSE|licence cecill)
ms-pl               microsoft       microsoft public LICENSE
ms-rl               microsoft       microsoft reciprocal LICENSE
zlib                zlib            zlib (?:libpng )?LICENSE
ncsa                ncsa            (?:university of illinois )?ncsa open source LICENSE
psf-2.0             python          python software foundation LICENSE
postgresql          postgresql      postgresql LICENSE
unicode             unicode         unicode (?:inc )?LICENSE(?: agreement)?
unlicense           unlicense       (?:the unlicense|unlicense org)
wtfpl               wtfpl           wtfpl
polyform            polyform        polyform (?:noncommercial|shield|strict|small business|free trial) LICENSE
openrail            openrail        (?:creativeml |bigscience )?openrail(?: m)?
odbl                odbl            odbl
odc-by              commons         open data commons attribution LICENSE
pddl                dedication      public domain dedication and LICENSE
cc-by-sa            cc              cc by sa
cc-by-nd            cc              cc by nd
cc-by-nc            cc              cc by nc
cc-by-nc-sa         cc              cc by nc sa
cc-by-nc-nd         cc              cc by nc nd
cc-by               attribution     creative commons attribution
cc-by-sa            attribution     creative commons attribution share ?alike
cc-by-nd            attribution     creative commons attribution no ?deriv(?:s|atives|ative works)
cc-by-nc            attribution     creative commons attribution non ?commercial
cc-by-nc-sa         attribution     creative commons attribution non ?commercial share ?alike
cc-by-nc-nd         attribution     creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by               namensnennung   creative commons namensnennung
cc0-1.0             cc0             cc0
cc0-1.0             commons         creative commons zero
public-domain       domain          (?:in|into|to) the public domain
proprietary         proprietary     (?:proprietary and confidential|confidential and proprietary|proprietary software)
eula                agreement       end user LICENSE agreement
non-commercial      commercial      for (?:personal )?(?:and )?non commercial (?:use|purposes) only
all-rights-reserved reserved        all rights reserved
all-rights-reserved vorbehalten     alle rechte vorbehalten
all-rights-reserved droits          tous droits r(?:é|e)serv(?:é|e)s
all-rights-reserved derechos        todos los derechos reservados
all-rights-reserved diritti         tutti i diritti riservati
all-rights-reserved direitos        todos os direitos reservados
"""

_PATTERN_MACROS = {
    "LICENSE": "licen[sc]e",
    "V": "(?:version |ver |v ?)?",
    "... ": "(?:[^ ]+ ){0,8}?",
}


def _rules(
    table: str, priority: int, confidence: float, base: bool = False
) -> list[Rule]:
    rules = []
    for line in table.strip().splitlines():
        label, keyword, pattern = line.split(maxsplit=2)
        for macro, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        rules.append(
            Rule(
                None if label == "-" else label,
                keyword,
                pattern,
                priority,
                confidence,
                base,
            )
        )
    return rules


RULES = (
    *_rules(_TAG_RULES, priority=6, confidence=0.99),
    *_rules(_FALSE_POSITIVE_RULES, priority=5, confidence=0.0),
    *_rules(_LICENSE_TEXT_RULES, priority=4, confidence=0.95),
    *_rules(_VERSION_RULES, priority=3, confidence=0.85),
    *_rules(_FAMILY_RULES, priority=2, confidence=0.6),
    *_rules(_BASE_RULES, priority=1, confidence=0.5, base=True),
)

"""Signatures of licences, written over lower-case words parted by single spaces.

A signature names a label, how sure it makes of it, and a pattern.  It is tried
only on texts that hold its key word.  Surer signatures come first; a less sure
one counts for nothing inside the words of a surer one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# How sure a kind of signature makes of its label, surest first: a tag made for machines, a sentence
# of the licence or its notice, a name with a version, a name alone, and words that many texts share.
TAG, NOTICE, VERSION, NAME, HINT = 1.0, 0.95, 0.9, 0.7, 0.4

# Optional words of a version number: "version 2", "v2", "2 0" or "2".
_V = r"(?: (?:version|v|ver))? ?v?"


@dataclass(frozen=True)
class Signature:
    label: str
    sureness: float
    key: str
    pattern: re.Pattern[bytes]


# By key word: label, sureness, pattern.
WRITTEN: dict[str, list[tuple[str, float, str]]] = {
    "apache": [
        ("apache-2.0", NOTICE, r"licensed under the apache license version 2 0"),
        ("apache-2.0", NOTICE, r"apache org licenses license 2 0"),
        ("apache-2.0", VERSION, rf"apache(?: software)?(?: public)? licen[cs]e{_V}2(?: 0)?"),
        ("apache-2.0", VERSION, r"apache 2(?: 0)?(?: licen[cs]ed?)?"),
        ("apache-1.1", VERSION, rf"apache(?: software)? licen[cs]e{_V}1 1"),
        ("apache-1.0", VERSION, rf"apache(?: software)? licen[cs]e{_V}1 0"),
        ("apache", NAME, r"apache(?: software)? licen[cs]e"),
    ],
    "mit": [
        ("mit", VERSION, r"(?:released|licensed|distributed|available|published|provided) under (?:the )?(?:terms of the )?mit(?: x11)? licen[cs]e"),
        ("mit", VERSION, r"opensource org licenses mit"),
        ("mit", NAME, r"mit(?: x11)? licen[cs]ed?"),
        ("mit", NAME, r"licen[cs]e mit"),
    ],
    "merchantability": [
        ("mit", NOTICE, r"the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"),
        ("bsd", NOTICE, r"any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed"),
        ("gpl", NOTICE, r"without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general public license"),
        ("lgpl", NOTICE, r"without even the implied warranty of merchantability or fitness for a particular purpose see the gnu (?:lesser|library) general public license"),
        ("agpl", NOTICE, r"without even the implied warranty of merchantability or fitness for a particular purpose see the gnu affero general public license"),
    ],
    "hereby": [
        ("mit", NOTICE, r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
        ("bsl-1.0", NOTICE, r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
        ("ncsa", NOTICE, r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software"),
        ("isc", NOTICE, r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided"),
        ("0bsd", NOTICE, r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software"),
        ("hpnd", NOTICE, r"permission to use copy modify and distribute this software and its documentation for any purpose (?:and )?without fee is hereby granted"),
        ("ofl-1.1", NOTICE, r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
        ("unicode", NOTICE, r"permission is hereby granted free of charge to any person obtaining a copy of the unicode data files"),
    ],
    "redistribution": [
        ("bsd", NOTICE, r"redistribution and use in source and binary forms with or without modification are permitted"),
        ("bsd-3-clause", NOTICE, r"redistribution and use in source and binary forms.{1,1200} neither the name of.{1,160} endorse or promote products"),
        ("bsd-4-clause", NOTICE, r"redistribution and use in source and binary forms.{1,1200} all advertising materials mentioning features"),
    ],
    "bsd": [
        ("bsd-2-clause", VERSION, r"(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd|freebsd licen[cs]e"),
        ("bsd-3-clause", VERSION, r"(?:3|three) clause bsd|bsd (?:3|three) clause|(?:new|modified|revised) bsd"),
        ("bsd-4-clause", VERSION, r"(?:4|four) clause bsd|bsd (?:4|four) clause|original bsd licen[cs]e"),
        ("0bsd", VERSION, r"(?:0|zero) clause bsd|bsd (?:0|zero) clause"),
        ("bsd", NAME, r"bsd(?: style)? licen[cs]ed?"),
    ],
    "gnu": [
        ("agpl-3.0", VERSION, rf"gnu affero general public licen[cs]e(?: as published by the free software foundation(?: either)?)?{_V}3(?: 0)?"),
        ("lgpl-2.0", VERSION, rf"gnu library general public licen[cs]e(?: as published by the free software foundation(?: either)?)?{_V}2(?: 0)?"),
        ("lgpl-2.1", VERSION, rf"gnu lesser general public licen[cs]e(?: as published by the free software foundation(?: either)?)?{_V}2 1"),
        ("lgpl-3.0", VERSION, rf"gnu lesser general public licen[cs]e(?: as published by the free software foundation(?: either)?)?{_V}3(?: 0)?"),
        ("gpl-1.0", VERSION, rf"gnu general public licen[cs]e(?: as published by the free software foundation(?: either)?)?{_V}1(?: 0)?"),
        ("gpl-2.0", VERSION, rf"gnu general public licen[cs]e(?: as published by the free software foundation(?: either)?)?{_V}2(?: 0)?"),
        ("gpl-3.0", VERSION, rf"gnu general public licen[cs]e(?: as published by the free software foundation(?: either)?)?{_V}3(?: 0)?"),
        ("gfdl", VERSION, rf"gnu free documentation licen[cs]e(?:{_V}1 [123])?"),
        ("gpl", NOTICE, r"www gnu org licenses gpl"),
        ("lgpl", NOTICE, r"www gnu org licenses lgpl"),
        ("agpl", NOTICE, r"www gnu org licenses agpl"),
        ("gfdl", NOTICE, r"www gnu org licenses fdl"),
        ("agpl", NAME, r"gnu affero general public licen[cs]e"),
        ("lgpl", NAME, r"gnu (?:lesser|library) general public licen[cs]e"),
        ("gpl", NAME, r"gnu (?:general public licen[cs]e|gpl)"),
    ],
    "affero": [("agpl", NAME, r"affero (?:general public|gpl) ?licen[cs]e")],
    "lesser": [("lgpl", NAME, r"lesser general public licen[cs]e")],
    "public": [
        ("gpl", NAME, r"general public licen[cs]e"),
        ("mpl-2.0", VERSION, rf"mozilla public licen[cs]e{_V}2(?: 0)?"),
        ("mpl-1.1", VERSION, rf"mozilla public licen[cs]e{_V}1 1"),
        ("mpl", NAME, r"mozilla public licen[cs]e"),
        ("epl-2.0", VERSION, rf"eclipse public licen[cs]e{_V}2(?: 0)?"),
        ("epl-1.0", VERSION, rf"eclipse public licen[cs]e{_V}1(?: 0)?"),
        ("epl", NAME, r"eclipse public licen[cs]e"),
        ("eupl-1.2", VERSION, rf"european union public licen[cs]e{_V}1 2"),
        ("eupl", NAME, r"european union public licen[cs]e"),
        ("cpl-1.0", NAME, r"common public licen[cs]e"),
        ("ipl-1.0", NAME, r"ibm public licen[cs]e"),
        ("ms-pl", NAME, r"microsoft public licen[cs]e"),
        ("apsl-2.0", NAME, r"apple public source licen[cs]e"),
        ("sspl-1.0", NAME, r"server side public licen[cs]e"),
        ("npl-1.1", NAME, r"netscape public licen[cs]e"),
        ("qpl-1.0", NAME, r"q public licen[cs]e"),
        ("lppl", NAME, r"latex project public licen[cs]e"),
        ("wtfpl", NAME, r"do what the f\S* you want to public licen[cs]e"),
        ("public-domain", NOTICE, r"(?:released|placed|dedicated|donated) (?:in ?to|to|in) the public domain"),
        ("public-domain", HINT, r"(?:is|are) in the public domain"),
    ],
    "gpl": [
        ("gpl-2.0", VERSION, r"(?:licensed|released|distributed) under (?:the )?gpl v?2(?: 0)?"),
        ("gpl-3.0", VERSION, r"(?:licensed|released|distributed) under (?:the )?gpl v?3(?: 0)?"),
        ("gpl", NAME, r"(?:(?:under|the) gpl|gpl licen[cs]ed?)"),
    ],
    "gplv2": [("gpl-2.0", VERSION, "gplv2")],
    "gplv3": [("gpl-3.0", VERSION, "gplv3")],
    "lgplv2": [("lgpl-2.1", VERSION, "lgplv2(?: 1)?")],
    "lgplv3": [("lgpl-3.0", VERSION, "lgplv3")],
    "agplv3": [("agpl-3.0", VERSION, "agplv3")],
    "lgpl": [("lgpl", NAME, r"(?:(?:under|the) lgpl|lgpl licen[cs]ed?|lgpl v?[23](?: [01])?)")],
    "agpl": [("agpl", NAME, r"(?:(?:under|the) agpl|agpl licen[cs]ed?|agpl v?3(?: 0)?)")],
    "mozilla": [("mpl-2.0", NOTICE, r"this source code form is subject to the terms of the mozilla public license v 2 0"), ("mpl", NOTICE, r"mozilla org mpl")],
    "unencumbered": [("unlicense", NOTICE, r"this is free and unencumbered software released into the public domain")],
    "unlicense": [("unlicense", NAME, r"(?:the|under) unlicense|unlicense org")],
    "zlib": [("zlib", NAME, r"zlib(?: libpng)? licen[cs]e")],
    "misrepresented": [("zlib", NOTICE, r"the origin of this software must not be misrepresented")],
    "isc": [("isc", NAME, r"isc licen[cs]ed?")],
    "boost": [("bsl-1.0", VERSION, rf"boost software licen[cs]e(?:{_V}1(?: 0)?)?"), ("bsl-1.0", NOTICE, r"www boost org license 1 0")],
    "business": [("busl-1.1", VERSION, rf"business source licen[cs]e(?:{_V}1 1)?")],
    "elastic": [("elastic-2.0", VERSION, rf"elastic licen[cs]e(?:{_V}2(?: 0)?)?")],
    "commons": [("commons-clause", NAME, r"commons clause (?:licen[cs]e|condition)"), ("odc-by", NAME, r"open data commons attribution licen[cs]e"), ("odbl", NAME, r"open data commons open database licen[cs]e")],
    "database": [("odbl", NAME, r"open database licen[cs]e")],
    "cddl": [("cddl", NAME, r"cddl(?: 1 [01])?")],
    "distribution": [("cddl", NAME, r"common development and distribution licen[cs]e")],
    "artistic": [("artistic-2.0", VERSION, rf"artistic licen[cs]e{_V}2(?: 0)?"), ("artistic", NAME, r"artistic licen[cs]e")],
    "perl": [("artistic", NOTICE, r"under the same terms as perl itself")],
    "python": [("psf-2.0", NAME, r"python software foundation licen[cs]e|psf licen[cs]e agreement for python")],
    "php": [("php-3.01", VERSION, rf"php licen[cs]e(?:{_V}3 0?1)?")],
    "ruby": [("ruby", NAME, r"ruby(?: s)? licen[cs]e")],
    "openssl": [("openssl", NAME, r"openssl licen[cs]e")],
    "font": [("ofl-1.1", NAME, r"(?:sil )?open font licen[cs]e")],
    "academic": [("afl-3.0", NAME, r"academic free licen[cs]e")],
    "osl": [("osl-3.0", VERSION, r"osl v?3 0")],
    "beerware": [("beerware", NAME, r"beerware licen[cs]e|the beerware")],
    "beer": [("beerware", NOTICE, r"you can buy me a beer in return")],
    "wtfpl": [("wtfpl", NAME, "wtfpl")],
    "government": [("ogl-3.0", VERSION, rf"open government licen[cs]e{_V}3(?: 0)?"), ("ogl", NAME, r"open government licen[cs]e")],
    "cecill": [("cecill", NAME, r"cecill(?: [bc])?(?: licen[cs]e| v?2(?: 1)?)")],
    "mulan": [("mulanpsl-2.0", NAME, r"mulan p(?:ermissive s)?(?:oftware licen[cs]e|sl)")],
    "llama": [("llama", NAME, r"llama (?:[234](?: [0-9])? )?community licen[cs]e")],
    "openrail": [("openrail", NAME, r"(?:creativeml |bigscience )?openrail(?: m)?")],
    "cc0": [("cc0-1.0", VERSION, r"cc0(?: 1 0)?(?: universal)?")],
    "creativecommons": [("cc0-1.0", TAG, r"creativecommons org publicdomain zero 1 0"), ("public-domain", TAG, r"creativecommons org publicdomain mark 1 0")],
    "gemeinfrei": [("public-domain", HINT, r"gemeinfrei")],
    "lizenz": [("copyleft", HINT, r"unter der gleichen lizenz"), ("gpl", NAME, r"gnu gpl lizenz")],
    "licence": [("copyleft", HINT, r"sous la même licence"), ("gpl", NAME, r"licence publique générale gnu")],
    "licencia": [("copyleft", HINT, r"bajo la misma licencia"), ("gpl", NAME, r"licencia pública general de gnu")],
    "reserved": [
        ("reserved", NAME, r"copyright(?: c)?(?: \S+){1,12} all rights reserved"),
        ("reserved", HINT, r"all rights reserved"),
        ("reserved", HINT, r"some rights reserved"),
    ],
    "vorbehalten": [("reserved", HINT, r"alle rechte vorbehalten")],
    "réservés": [("reserved", HINT, r"tous droits réservés")],
    "reservados": [("reserved", HINT, r"todos los derechos reservados|todos os direitos reservados")],
    "riservati": [("reserved", HINT, r"tutti i diritti riservati")],
    "confidential": [("proprietary", NAME, r"(?:proprietary and confidential|confidential and proprietary)(?: information)?")],
    "proprietary": [("proprietary", HINT, r"proprietary (?:licen[cs]e|software)")],
    "prohibited": [("proprietary", NOTICE, r"unauthori[sz]ed (?:copying|use|reproduction|distribution)(?: \S+){0,12} (?:is )?(?:strictly )?prohibited")],
    "reproduced": [("proprietary", NOTICE, r"no part of this (?:publication|book|work|document) may be reproduced")],
}

# Identifiers that a file can be tagged with; each has a signature by the tag's words.
TAGGED = """
0BSD AFL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0 Artistic-2.0 BlueOak-1.0.0
BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSL-1.0 BUSL-1.1 CC-BY-3.0 CC-BY-4.0
CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CECILL-2.1
CPL-1.0 ECL-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 GFDL-1.2-only GFDL-1.3-only GPL-1.0-or-later GPL-2.0 GPL-2.0-only
GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later HPND IPL-1.0 ISC LGPL-2.0-or-later LGPL-2.1 LGPL-2.1-only
LGPL-2.1-or-later LGPL-3.0-only LGPL-3.0-or-later LPPL-1.3c MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA NPL-1.1
ODbL-1.0 ODC-By-1.0 OFL-1.1 OpenSSL OSL-3.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 Ruby SSPL-1.0 Unicode-3.0
Unlicense UPL-1.0 Vim W3C WTFPL X11 Zlib ZPL-2.1
""".split()

# The terms of Creative Commons licences, each by its abbreviation and its written name.
COMMONS_TERMS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nd": "attribution no ?deriv(?:ative)?s?(?: works)?",
    "by nc": "attribution non ?commercial",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
}
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _words(name: str) -> str:
    return " ".join(re.findall("[0-9a-z]+", name.lower()))


def signatures() -> list[Signature]:
    """All signatures, the surest first; equally sure ones in the order written here."""
    rows = [(label, sureness, key, pattern) for key, found in WRITTEN.items() for label, sureness, pattern in found]
    rows += [(name.lower(), TAG, "spdx", f"spdx license identifier {_words(name)}") for name in TAGGED]
    for short, written in COMMONS_TERMS.items():
        label = f"cc-{short.replace(' ', '-')}"
        for version in COMMONS_VERSIONS:
            number = _words(version)
            rows.append((f"{label}-{version}", TAG, "creativecommons", f"creativecommons org licenses {short} {number}"))
            rows.append((f"{label}-{version}", VERSION, "cc", f"cc {short} {number}"))
            rows.append((f"{label}-{version}", VERSION, "creative", f"creative commons {written} {number}(?: international| unported| generic)?"))
        rows.append((label, NAME, "cc", f"cc {short}"))
        rows.append((label, NAME, "creative", f"creative commons {written}"))
    found = [Signature(label, sureness, key, re.compile(f" (?:{pattern})(?= )".encode())) for label, sureness, key, pattern in rows]
    return sorted(found, key=lambda s: -s.sureness)

"""Signature rules for licences, as patterns over lower-case words joined by one space.

Rules come in three priorities: identifiers and passages of a licence's own
text first, then statements that grant a licence, then names alone.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    #: A literal that every match holds; texts without it skip the pattern.
    needle: str
    pattern: str
    priority: int
    #: How surely a match means the licence, 0 to 1.
    score: float


#: Phrases that always count, with their labels.
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Passages of licence texts.
PASSAGES = [
    ("mit", "permission is hereby granted free of charge", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "this permission notice shall be included", r"this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit-0", "permission is hereby granted free of charge", r"permission is hereby granted free of charge .{0,300}to permit persons to whom the software is furnished to do so the software is provided"),
    ("isc", "permission to use copy modify and or distribute", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted(?! provided that the above copyright notice and this permission notice appear in all supporting)"),
    ("0bsd", "permission to use copy modify and or distribute", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("bsd", "and use in source and binary forms with or without modification are permitted", r"redistributions? and use in source and binary forms with or without modification are permitted"),
    ("bsd-2-clause", "must reproduce the above copyright notice", r"redistributions in binary form must reproduce the above copyright notice .{0,160}other materials provided with the distribution (?:2 )?this software is provided"),
    ("bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior written permission", r"neither the names? of .{0,160}may be used to endorse or promote products derived from this software without specific prior written permission"),
    # Up to the clause on endorsement, which the three-clause text shares.
    ("bsd-4-clause", "all advertising materials mentioning features", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ments?(?! this product includes software developed by the openssl project)(?: .{0,400}?neither the names? of .{0,160}may be used to endorse or promote products derived from this software without specific prior written permission)?"),
    ("apache-2.0", "apache license version 2 0", r"licensed under the apache license version 2 0 the license"),
    ("apache-2.0", "software distributed under the license is distributed on an as is basis", r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache-1.1", "developed by the apache software foundation", r"this product includes software developed by the apache software foundation"),
    ("gpl", "gnu general public license as published by the free software foundation", r"redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl-2.0-or-later", "license as published by the free software foundation either version 2", r"gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version"),
    ("gpl-3.0-or-later", "license as published by the free software foundation either version 3", r"gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("lgpl-2.1-or-later", "license as published by the free software foundation either version 2 1", r"gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version"),
    ("lgpl-3.0-or-later", "license as published by the free software foundation either version 3", r"gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("agpl-3.0-or-later", "gnu affero general public license", r"gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("mpl-2.0", "subject to the terms of the mozilla public license", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "mozilla public license", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-2.0", "eclipse public license", r"made available under the terms of the eclipse public license (?:v |version )?2 0"),
    ("epl-1.0", "eclipse public license", r"made available under the terms of the eclipse public license (?:v |version )?1 0"),
    ("zlib", "arising from the use of this software permission is granted to anyone", r"in no event will the authors be held liable for any damages arising from the use of this software permission is granted to anyone"),
    ("unlicense", "this is free and unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", "waived all copyright", r"has waived all copyright and related or neighboring rights"),
    ("wtfpl", "what the fuck you want to public license", r"do what the fuck you want to public license"),
    ("bsl-1.0", "machine executable object code", r"unless such copies or derivative works are solely in the form of machine executable object code"),
    ("ofl-1.1", "font software", r"this font software is licensed under the sil open font license version 1 1"),
    ("postgresql", "permission to use copy modify and distribute this software", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("openssl", "openssl toolkit", r"this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("proprietary", "all rights reserved", r"(?:copyright .{0,120})?all rights reserved (?:no part of|unauthori[sz]ed|confidential|proprietary)"),
    ("proprietary", "strictly prohibited", r"unauthori[sz]ed (?:copying|reproduction|distribution|redistribution) .{0,80}strictly prohibited|copyright .{0,200}strictly prohibited"),
]

#: Identifier and names, in words, of licences that texts refer to.
NAMES = {
    "0bsd": ["zero clause bsd"], "afl-3.0": ["academic free license"], "apache-2.0": ["apache license 2 0", "apache 2 0", "apache license version 2 0"],
    "apache-1.1": ["apache license 1 1", "apache software license"], "apsl-2.0": ["apple public source license"], "artistic-2.0": ["artistic license 2 0", "artistic license"],
    "beerware": ["beerware"], "blueoak-1.0.0": ["blue oak model license"], "bsd-2-clause": ["2 clause bsd", "simplified bsd", "freebsd license"],
    "bsd-3-clause": ["3 clause bsd", "new bsd", "modified bsd", "revised bsd"], "bsd-4-clause": ["4 clause bsd", "original bsd"], "bsl-1.0": ["boost software license"],
    "busl-1.1": ["business source license"], "cddl-1.0": ["common development and distribution license"], "cecill-2.1": ["cecill"], "cpl-1.0": ["common public license"],
    "ecl-2.0": ["educational community license"], "elastic-2.0": ["elastic license"], "epl-1.0": ["eclipse public license 1 0"], "epl-2.0": ["eclipse public license 2 0", "eclipse public license"],
    "eupl-1.2": ["european union public licence", "european union public license"], "hpnd": ["historical permission notice and disclaimer"], "ijg": ["independent jpeg group license"],
    "intel": ["intel open source license"], "ipl-1.0": ["ibm public license"], "isc": ["isc license", "internet systems consortium license"], "json": ["json license"],
    "libpng": ["libpng license"], "lppl-1.3c": ["latex project public license"], "mit": ["mit license", "expat license", "x11 license"], "mit-0": ["mit no attribution"],
    "mpl-1.1": ["mozilla public license 1 1"], "mpl-2.0": ["mozilla public license 2 0", "mozilla public license"], "ms-pl": ["microsoft public license"], "ms-rl": ["microsoft reciprocal license"],
    "mulanpsl-2.0": ["mulan permissive software license"], "ncsa": ["university of illinois ncsa open source license"], "nposl-3.0": ["non profit open software license"],
    "odbl-1.0": ["open database license"], "odc-by-1.0": ["open data commons attribution license"], "ofl-1.1": ["sil open font license", "open font license"], "openssl": ["openssl license"],
    "osl-3.0": ["open software license"], "php-3.01": ["php license"], "postgresql": ["postgresql license"], "psf-2.0": ["python software foundation license", "psf license"],
    "qpl-1.0": ["q public license"], "ruby": ["ruby license"], "sleepycat": ["sleepycat license"], "sspl-1.0": ["server side public license"], "unicode-dfs-2016": ["unicode license agreement"],
    "unlicense": ["unlicense"], "upl-1.0": ["universal permissive license"], "vim": ["vim license"], "w3c": ["w3c software notice and license", "w3c license"],
    "wtfpl": ["wtfpl"], "zlib": ["zlib license"], "zpl-2.1": ["zope public license"],
}

#: Families: full name, short name and versions.
GNU = {"gpl": ("gnu general public license", "gpl", ("1", "2", "3")), "lgpl": ("gnu lesser general public license", "lgpl", ("2", "2.1", "3")),
       "agpl": ("gnu affero general public license", "agpl", ("3",)), "gfdl": ("gnu free documentation license", "gfdl", ("1.1", "1.2", "1.3"))}
COMMONS = {"by": "attribution", "by-sa": "attribution sharealike", "by-nd": "attribution noderivatives", "by-nc": "attribution noncommercial",
           "by-nc-sa": "attribution noncommercial sharealike", "by-nc-nd": "attribution noncommercial noderivatives"}
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _words(text: str) -> str:
    return text.replace(".", " ").replace("-", " ")


def all_rules() -> list[Rule]:
    """Every rule, those of higher priority first."""
    rules = [Rule(label, needle, pattern, 1, 1.0) for label, needle, pattern in PASSAGES]
    granted = r"(?:dual |re)?licensed under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?"
    for label, names in NAMES.items():
        rules.append(Rule(label, "license identifier", f"spdx license identifier {_words(label)}", 1, 1.0))
        for name in names:
            rules.append(Rule(label, name, granted + name, 2, 0.9))
            rules.append(Rule(label, name, name, 3, 0.6))
    for family, (name, short, versions) in GNU.items():
        for v in versions:
            number = _words(v.removesuffix(".0"))
            exact = rf"(?:version |v ?)?{number}(?: 0)?(?! [0-9])"
            label = f"{family}-{v if '.' in v else v + '.0'}"
            rules += [Rule(label, "license identifier", f"spdx license identifier {_words(label)}(?: only)?", 1, 1.0),
                      Rule(f"{label}-or-later", "license identifier", f"spdx license identifier {_words(label)} or later", 1, 1.0),
                      Rule(label, name, f"{name} {exact}", 2, 0.9)]
            rules.append(Rule(label, short, f"(?:gnu )?{short} ?{exact}", 2, 0.8))
        rules += [Rule(family, name, name, 3, 0.7), Rule(family, short, short, 3, 0.6)]
    for code, name in COMMONS.items():
        for v in COMMONS_VERSIONS:
            label, version = f"cc-{code}-{v}", _words(v)
            rules += [Rule(label, "creative commons", f"creative commons {name} {version}", 2, 0.9),
                      Rule(label, "license identifier", f"spdx license identifier {_words(label)}", 1, 1.0),
                      Rule(label, f"licenses {_words(code)}", f"creativecommons org licenses {_words(code)} {version}", 1, 1.0)]
        rules.append(Rule(f"cc-{code}", "creative commons", f"creative commons {name}(?! (?:non|share|no))", 3, 0.7))
    return sorted(rules, key=lambda r: r.priority)


def telling_words(needles: Iterable[str]) -> tuple[str, ...]:
    """A few words of which every needle holds one, so texts without any skip all rules."""
    left, found = set(needles), []
    words = {w for needle in left for w in needle.split(" ")}
    while left:
        # Long words are rare in other texts.
        found.append(max(sorted(words), key=lambda w: sum(w in needle for needle in left) * len(w)))
        left = {needle for needle in left if found[-1] not in needle}
    return tuple(found)


STEMS = telling_words(rule.needle for rule in all_rules())

"""License detection rules, in descending order of priority.

Patterns run on text normalized to lower-case words joined by single spaces ("CC BY-SA 4.0" becomes
"cc by sa 4 0") and match whole words only. A rule is applied only to texts that contain one of its
keywords, so every match of its pattern must include a keyword.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


def _build_rule_tier(
    confidence: float, *rules: tuple[str | None, str, str]
) -> tuple[LicenseRule, ...]:
    return tuple(
        LicenseRule(label, tuple(keywords.split()), pattern, confidence)
        for label, keywords, pattern in rules
    )


# Regex fragments shared across patterns.
_LIC = "licen[cs]e"
_VERSION_PREFIX = "(?:v|v |ver |version )?"
_OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_BY_FSF = "(?:as published by the free software foundation (?:either )?)?"
_OF_THE_LICENSE = f"(?: 0)?(?: of the {_LIC})?"
_GPL = f"(?:gnu )?general public {_LIC} {_BY_FSF}{_VERSION_PREFIX}"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LIC} {_BY_FSF}{_VERSION_PREFIX}"
_AGPL = f"(?:gnu )?affero general public {_LIC} {_BY_FSF}{_VERSION_PREFIX}"
_GFDL = f"gnu free documentation {_LIC} {_VERSION_PREFIX}"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_CC_URL = "creativecommons org licenses"
_CC_V = "(?: [1-4] [05])?"
_YEAR = "(?:19|20)[0-9]{2}"

# Negations and known false positives. They have no label and suppress matches nested in them.
NEGATIONS = _build_rule_tier(
    0.0,
    (
        None,
        "domain",
        "(?:not|never|no longer) (?:yet )?(?:in|part of) the public domain",
    ),
    (None, "domain", "public domain names?"),
    (
        None,
        "under",
        f"not (?:licensed|released|available) under (?:the |an? )?[^ ]+(?: {_LIC})?",
    ),
    (None, "compatible", "[al]?gpl(?: ?v?[23])? compatible"),
    (None, "incompatible", "incompatible with (?:the )?(?:gnu )?[al]?gpl"),
    (None, "apache", "apache 2 0 (?:web |http )?server"),
    (None, "plate plates", f"(?:[^ ]+ )?{_LIC} plates?"),
)

# License URLs.
LINKS = _build_rule_tier(
    0.98,
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by (?:nc nd|nd nc){_CC_V}"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa{_CC_V}"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc{_CC_V}"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd{_CC_V}"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa{_CC_V}"),
    ("cc-by", "creativecommons", f"{_CC_URL} by{_CC_V}"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero(?: 1 0)?"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org publicdomain mark(?: 1 0)?",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
)

# Clauses that identify the text of a specific license.
CLAUSES = _build_rule_tier(
    0.95,
    (
        "bsl-1.0",
        "organization",
        "granted free of charge to any person or organization obtaining",
    ),
    (
        "ofl",
        "font",
        "free of charge to any person obtaining a copy of the font software",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "mit",
        "obtaining",
        "free of charge to any person obtaining a copy of this software",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby",
    ),
    (
        "hpnd",
        "fee",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0",
        "waived",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    ("beerware", "beer", "you can buy (?:me|us) a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "public-domain",
        "disclaims",
        "the author disclaims copyright to this (?:source code|work)",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "fsfap",
        "medium",
        "with or without modification are permitted in any medium without royalty",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    ("perl", "perl", "under the same terms as (?:the )?perl(?: 5)?(?: itself)?"),
    ("ruby", "ruby", "under the same terms as ruby(?: itself)?"),
    ("psf", "python", "under the same terms as python(?: itself)?"),
)

# License names that specify a version or variant.
VERSIONED_NAMES = _build_rule_tier(
    0.9,
    ("agpl-3.0-or-later", "affero", f"{_AGPL}3{_OF_THE_LICENSE} {_OR_LATER}"),
    ("agpl-3.0", "affero", f"{_AGPL}3{_OF_THE_LICENSE}"),
    ("agpl-1.0", "affero", f"{_AGPL}1{_OF_THE_LICENSE}"),
    ("lgpl-3.0-or-later", "lesser library", f"{_LGPL}3{_OF_THE_LICENSE} {_OR_LATER}"),
    ("lgpl-3.0", "lesser library", f"{_LGPL}3{_OF_THE_LICENSE}"),
    ("lgpl-2.1-or-later", "lesser library", f"{_LGPL}2 1{_OF_THE_LICENSE} {_OR_LATER}"),
    ("lgpl-2.1", "lesser library", f"{_LGPL}2 1{_OF_THE_LICENSE}"),
    ("lgpl-2.0-or-later", "lesser library", f"{_LGPL}2{_OF_THE_LICENSE} {_OR_LATER}"),
    ("lgpl-2.0", "lesser library", f"{_LGPL}2{_OF_THE_LICENSE}"),
    ("gpl-3.0-or-later", "license licence", f"{_GPL}3{_OF_THE_LICENSE} {_OR_LATER}"),
    ("gpl-3.0", "license licence", f"{_GPL}3{_OF_THE_LICENSE}"),
    ("gpl-2.0-or-later", "license licence", f"{_GPL}2{_OF_THE_LICENSE} {_OR_LATER}"),
    ("gpl-2.0", "license licence", f"{_GPL}2{_OF_THE_LICENSE}"),
    ("gpl-1.0-or-later", "license licence", f"{_GPL}1{_OF_THE_LICENSE} {_OR_LATER}"),
    ("gpl-1.0", "license licence", f"{_GPL}1{_OF_THE_LICENSE}"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu general public {_LIC}"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu general public {_LIC}"),
    ("agpl-3.0-or-later", "agpl agpl3 agplv3", f"agpl ?v?3(?: 0)? {_OR_LATER}"),
    ("agpl-3.0", "agpl agpl3 agplv3", "agpl ?v?3(?: 0)?(?: only)?"),
    ("lgpl-3.0-or-later", "lgpl lgpl3 lgplv3", f"lgpl ?v?3(?: 0)? {_OR_LATER}"),
    ("lgpl-3.0", "lgpl lgpl3 lgplv3", "lgpl ?v?3(?: 0)?(?: only)?"),
    ("lgpl-2.1-or-later", "lgpl lgpl2 lgplv2", f"lgpl ?v?2 1 {_OR_LATER}"),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", "lgpl ?v?2 1(?: only)?"),
    ("lgpl-2.0", "lgpl lgpl2 lgplv2", "lgpl ?v?2(?: 0)?(?: only)?"),
    ("gpl-3.0-or-later", "gpl gpl3 gplv3", f"(?:gnu )?gpl ?v?3(?: 0)? {_OR_LATER}"),
    ("gpl-3.0", "gpl gpl3 gplv3", "(?:gnu )?gpl ?v?3(?: 0)?(?: only)?"),
    ("gpl-2.0-or-later", "gpl gpl2 gplv2", f"(?:gnu )?gpl ?v?2(?: 0)? {_OR_LATER}"),
    ("gpl-2.0", "gpl gpl2 gplv2", "(?:gnu )?gpl ?v?2(?: 0)?(?: only)?"),
    ("gfdl-1.3", "gnu gfdl", f"(?:{_GFDL}|gfdl {_VERSION_PREFIX})1 3"),
    ("gfdl-1.2", "gnu gfdl", f"(?:{_GFDL}|gfdl {_VERSION_PREFIX})1 2"),
    ("gfdl-1.1", "gnu gfdl", f"(?:{_GFDL}|gfdl {_VERSION_PREFIX})1 1"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}{_CC_V}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}{_CC_V}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}{_CC_V}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}{_CC_V}"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}{_CC_V}"),
    ("cc-by", "commons", f"{_CC}{_CC_V}"),
    ("cc-by-nc-nd", "cc", f"cc by (?:nc nd|nd nc){_CC_V}"),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{_CC_V}"),
    ("cc-by-nc", "cc", f"cc by nc{_CC_V}"),
    ("cc-by-nd", "cc", f"cc by nd{_CC_V}"),
    ("cc-by-sa", "cc", f"cc by sa{_CC_V}"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "cc commons", "(?:cc|creative commons) zero"),
    (
        "cc-by-nc",
        "namensnennung",
        "namensnennung (?:nicht ?kommerziell|keine kommerzielle)",
    ),
    ("cc-by-nd", "namensnennung", "namensnennung keine ?bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by", "namensnennung", f"creative commons (?:lizenz )?namensnennung{_CC_V}"),
    ("cc-by-nc", "commerciale", "attribution pas d[ ’]utilisation commerciale"),
    (
        "cc-by-nd",
        "attribution",
        "(?:creative commons )?attribution pas de modification",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-nd",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) sin ?derivadas",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    ("cc-by", "commons", f"creative commons (?:atribución|reconocimiento){_CC_V}"),
    ("apache-2.0", "apache", f"apache (?:software )?{_LIC} {_VERSION_PREFIX}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0| {_LIC}| 0 {_LIC})"),
    ("apache-1.1", "apache", f"apache (?:(?:software )?{_LIC} )?{_VERSION_PREFIX}1 1"),
    ("apache-1.0", "apache", f"apache (?:software )?{_LIC} {_VERSION_PREFIX}1 0"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LIC})",
    ),
    ("bsd-3-clause-clear", "bsd", f"(?:bsd 3 clause clear|clear bsd {_LIC})"),
    ("bsd-3-clause", "bsd", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LIC}"),
    ("bsd-2-clause-patent", "bsd", "bsd (?:2 clause )?(?:plus )?patent"),
    ("bsd-2-clause", "bsd", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd)"),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LIC}"),
    ("0bsd", "bsd 0bsd", "(?:0bsd|bsd zero clause|zero clause bsd)"),
    ("mit-0", "mit", f"mit (?:no attribution|0 {_LIC})"),
    ("mit", "spdx", f"spdx {_LIC} identifier mit"),
    ("isc", "spdx", f"spdx {_LIC} identifier isc"),
    ("zlib", "spdx", f"spdx {_LIC} identifier zlib"),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LIC}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {_LIC}|mpl) {_VERSION_PREFIX}1 1"),
    ("mpl-1.0", "mozilla mpl", f"(?:mozilla public {_LIC}|mpl) {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse epl", f"(?:eclipse public {_LIC}|epl) {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "eclipse epl", f"(?:eclipse public {_LIC}|epl) {_VERSION_PREFIX}1 0"),
    (
        "eupl-1.2",
        "union eupl",
        f"(?:european union public {_LIC}|eupl) {_VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        "union eupl",
        f"(?:european union public {_LIC}|eupl) {_VERSION_PREFIX}1 1",
    ),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LIC} )?{_VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{_LIC} )?{_VERSION_PREFIX}1 0"),
    ("afl-3.0", "academic afl", f"(?:academic free {_LIC}|afl) {_VERSION_PREFIX}3 0"),
    ("osl-3.0", "software osl", f"(?:open software {_LIC}|osl) {_VERSION_PREFIX}3 0"),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {_LIC}|ecl) {_VERSION_PREFIX}2 0",
    ),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {_LIC}|lppl) {_VERSION_PREFIX}1 3[abc]?",
    ),
    ("ofl-1.1", "font ofl", f"(?:(?:sil )?open font {_LIC}|ofl) {_VERSION_PREFIX}1 1"),
    (
        "php-3.01",
        "php",
        f"(?:php {_LIC} {_VERSION_PREFIX}3 01|version 3 01 of the php {_LIC})",
    ),
    ("zpl-2.1", "zope zpl", f"(?:zope public {_LIC}|zpl) {_VERSION_PREFIX}2 1"),
    (
        "apsl-2.0",
        "apple apsl",
        f"(?:apple public source {_LIC}|apsl) {_VERSION_PREFIX}2 0",
    ),
    (
        "busl-1.1",
        "business busl",
        f"(?:business source {_LIC}|busl) {_VERSION_PREFIX}1 1",
    ),
    ("elastic-2.0", "elastic", f"elastic {_LIC} {_VERSION_PREFIX}2(?: 0)?"),
    ("bsl-1.0", "boost bsl", f"(?:boost software {_LIC}|bsl) {_VERSION_PREFIX}1 0"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cecill-2.1", "cecill", f"cecill {_VERSION_PREFIX}2 1"),
    (
        "cdla-permissive",
        "cdla agreement",
        f"(?:community data {_LIC} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "cdla agreement",
        f"(?:community data {_LIC} agreement|cdla) sharing",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("dl-de-zero", "datenlizenz", "datenlizenz deutschland (?:– )?zero"),
    ("dl-de-by", "datenlizenz", "datenlizenz deutschland (?:– )?namensnennung"),
)

# License names without a version.
NAMES = _build_rule_tier(
    0.8,
    ("agpl", "affero", f"(?:gnu )?affero (?:general public {_LIC}|gpl)"),
    (
        "lgpl",
        "lesser library",
        f"(?:gnu )?(?:lesser|library) (?:general public {_LIC}|gpl)",
    ),
    ("gpl", "gnu", f"gnu (?:(?:general )?public {_LIC}|gpl)"),
    ("gpl", "gnu", "licence publique générale (?:de )?gnu"),
    ("gpl", "gnu", "licencia pública general (?:de )?gnu"),
    ("gfdl", "gnu", f"gnu (?:free documentation {_LIC}|fdl)"),
    ("gfdl", "gnu", "gnu lizenz für freie dokumentation"),
    ("mit", "license licence licensed licenced", f"(?:mit|expat) (?:style )?{_LIC}d?"),
    ("mit", "license licence licencia", f"(?:{_LIC}|licencia) mit"),
    ("mit", "lizenz", "(?:unter )?der mit lizenz"),
    ("apache", "apache", f"apache (?:software )?{_LIC}d?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LIC}d?"),
    ("isc", "isc", f"isc {_LIC}d?"),
    ("x11", "x11", f"x11 {_LIC}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LIC}"),
    ("mpl", "mozilla", f"mozilla public {_LIC}"),
    ("npl", "netscape", f"netscape public {_LIC}"),
    ("epl", "eclipse", f"eclipse public {_LIC}"),
    ("edl", "eclipse", f"eclipse distribution {_LIC}"),
    ("cpl", "license licence", f"common public {_LIC}"),
    ("cpal", "attribution", f"common public attribution {_LIC}"),
    ("ipl", "ibm", f"ibm public {_LIC}"),
    ("cddl", "license licence", f"common development and distribution {_LIC}"),
    ("eupl", "union", f"european union public {_LIC}"),
    (
        "artistic",
        "artistic",
        f"(?:perl artistic|clarified artistic|under the artistic) {_LIC}",
    ),
    ("afl", "academic", f"academic free {_LIC}"),
    ("osl", "license licence", f"open software {_LIC}"),
    ("lppl", "latex", f"latex project public {_LIC}"),
    ("ofl", "font", f"(?:sil )?open font {_LIC}"),
    ("bsl-1.0", "boost", f"boost software {_LIC}"),
    ("psf", "python psf", f"(?:python software foundation|psf) {_LIC}"),
    ("postgresql", "postgresql", f"postgresql {_LIC}"),
    ("openssl", "openssl", f"openssl {_LIC}"),
    ("openldap", "openldap", f"openldap public {_LIC}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LIC}"),
    ("ms-pl", "microsoft ms", f"(?:microsoft public {_LIC}|ms pl)"),
    ("ms-rl", "microsoft ms", f"(?:microsoft reciprocal {_LIC}|ms rl)"),
    ("upl", "permissive", f"universal permissive {_LIC}"),
    ("mulan-psl", "mulan", f"mulan (?:psl|permissive software {_LIC})"),
    ("blueoak", "oak", f"blue oak model {_LIC}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LIC}"),
    ("qpl", "q", f"q public {_LIC}"),
    ("rpl", "reciprocal", f"reciprocal public {_LIC}"),
    ("nasa", "nasa", "nasa open source agreement"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document|software and document) (?:notice and )?{_LIC}",
    ),
    ("vim", "vim", f"vim {_LIC}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LIC})"),
    ("sspl", "server", f"server side public {_LIC}"),
    ("busl", "business", f"business source {_LIC}"),
    ("commons-clause", "commons", "commons clause"),
    ("hippocratic", "hippocratic", f"hippocratic {_LIC}"),
    ("openrail", "openrail rail", "(?:creativeml open ?rail|open ?rail m)"),
    ("odbl", "database", f"open database {_LIC}"),
    ("odc-by", "commons odc", f"(?:open data commons attribution {_LIC}|odc by)"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{_LIC}"),
    ("ogl", "government", f"open government {_LIC}"),
    ("etalab", "ouverte etalab", "(?:licence ouverte|etalab 2 0)"),
    ("free-art", "art", f"(?:free art {_LIC}|licence art libre)"),
    ("opl", "publication", f"open publication {_LIC}"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    (
        "public-domain",
        "domain",
        "(?:released|dedicated|placed) (?:in|into|to) the public domain",
    ),
)

# Terms that restrict use without naming a license.
RESTRICTIONS = _build_rule_tier(
    0.7,
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "réservés", "tous droits réservés"),
    ("reserved", "reservados", "todos (?:los derechos|os direitos) reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "reproduced", "no part of this (?:[^ ]+ ){1,3}may be reproduced"),
    (
        "reserved",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "proprietary",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|use) (?:[^ ]+ ){1,9}prohibited",
    ),
    ("proprietary", "agreement", f"end user {_LIC} agreement"),
    ("non-commercial", "commercial noncommercial", f"{_NC} (?:use|purposes) only"),
    (
        "non-commercial",
        "commercial",
        "not (?:be used )?for commercial (?:use|purposes)",
    ),
    (
        "research-only",
        "research academic",
        "for (?:research|academic) (?:use|purposes) only",
    ),
    (
        "no-training",
        "train training",
        "not be used (?:to train|for training) (?:ai|models)",
    ),
    (
        "no-training",
        "mining",
        "text and data mining (?:[^ ]+ ){0,6}(?:reserved|prohibited)",
    ),
)

# Minimal phrases for three license families. Reports count them even when nested in a longer match.
BASE_PHRASES = _build_rule_tier(
    0.6,
    ("cc-by", "cc", "cc by"),
    ("gpl", "license", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

# Standalone abbreviations and notices, which may only be incidental mentions.
HINTS = _build_rule_tier(
    0.4,
    ("agpl", "agpl", "agpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "gpl", "gpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("sspl", "sspl", "sspl"),
    ("odbl", "odbl", "odbl"),
    ("cecill", "cecill", "cecill"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware", "beerware"),
    ("unlicense", "unlicense", "unlicense"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain", "public domain"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("public-domain", "domaine dominio", "(?:domaine public|dominio público)"),
    ("copyright", "copyright", f"copyright (?:c |© )?{_YEAR}(?: {_YEAR})?"),
    ("copyright", "©", f"© {_YEAR}(?: {_YEAR})?"),
    ("copyright", "urheberrechtlich", "urheberrechtlich geschützt"),
)

RULES = (
    NEGATIONS
    + LINKS
    + CLAUSES
    + VERSIONED_NAMES
    + NAMES
    + RESTRICTIONS
    + BASE_PHRASES
    + HINTS
)

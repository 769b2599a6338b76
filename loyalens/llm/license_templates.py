"""Default templates for license detection: labelled notices and short license texts.

The wording comes from the licenses and the notices recommended by their publishers. Matching ignores case and
punctuation, so the templates are lowercase and unpunctuated.
"""

# Phrases that identify a license regardless of the surrounding text.
BASE_PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _replaceable(name: str, pattern: str) -> str:
    return f'<<var;name="{name}";match="{pattern}">>'


_LICENSE = _replaceable("license", "license|licence")
_BULLET = _replaceable("bullet", ".{0,1}")
_HOLDER = _replaceable("holder", ".{1,12}")
_CREATIVE_COMMONS_BY = _replaceable("family", "cc by|creative commons attribution")


def _gnu_notice(name: str, version: str) -> str:
    publisher = _optional("as published by the free software foundation")
    return (
        f"gnu {name} public {_LICENSE} {publisher} {_optional('either')} "
        + _replaceable("version", f"version {version}|v{version}")
    )


_BSD_CONDITIONS = f"""
    redistribution and use in source and binary forms with or without modification are permitted provided that the
    following conditions are met {_BULLET} redistributions of source code must retain the above copyright notice this
    list of conditions and the following disclaimer {_BULLET} redistributions in binary form must reproduce the above
    copyright notice this list of conditions and the following disclaimer in the documentation and or other materials
    provided with the distribution"""

_BSD_ENDORSEMENT = f"""
    {_BULLET} neither the name of {_HOLDER} nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission"""

_MIT_GRANT = f"""
    permission is hereby granted free of charge to any person obtaining a copy of this software and associated
    documentation files the software to deal in the software without restriction including without limitation the
    rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
    persons to whom the software is furnished to do so subject to the following conditions the above copyright notice
    and this permission notice {_optional("including the next paragraph")} shall be included in all copies or
    substantial portions of the software"""

_ISC_GRANT = f"""
    permission to use copy modify and {_optional("or")} distribute this software for any purpose with or without fee
    is hereby granted provided that the above copyright notice and this permission notice appear in all copies"""

TEMPLATES = (
    *BASE_PHRASES,
    ("mit", _MIT_GRANT),
    ("mit", f"under the terms of the {_replaceable('name', 'mit|expat')} {_LICENSE}"),
    (
        "apache-2",
        f"under the {_optional('terms of the')} apache {_optional('software')} {_LICENSE} 2 0",
    ),
    (
        "bsd-2-clause",
        f"{_BSD_CONDITIONS} this software is provided {_optional(f'by {_HOLDER}')} as is",
    ),
    ("bsd-3-clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    ("isc", _ISC_GRANT),
    ("gpl-2", _gnu_notice("general", "2")),
    ("gpl-3", _gnu_notice("general", "3")),
    ("lgpl-2.1", _gnu_notice("lesser general", "2 1")),
    ("lgpl-3", _gnu_notice("lesser general", "3")),
    ("agpl-3", _gnu_notice("affero general", "3")),
    (
        "mpl-2",
        f"mozilla public {_LICENSE} {_optional(_replaceable('version', 'v|version'))} 2 0",
    ),
    ("cc-by", f"{_CREATIVE_COMMONS_BY} {_replaceable('version', '2 0|2 5|3 0|4 0')}"),
    (
        "cc-by-sa",
        f"{_CREATIVE_COMMONS_BY} {_replaceable('term', 'sa|sharealike|share alike')}",
    ),
    (
        "cc-by-nd",
        f"{_CREATIVE_COMMONS_BY} {_replaceable('term', 'nd|noderivatives|noderivs')}",
    ),
    (
        "cc-by-nc",
        f"creative commons attribution {_replaceable('term', 'noncommercial|non commercial')}",
    ),
    ("cc0", f"cc0 1 0 {_optional('universal')}"),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain",
    ),
    ("all-rights-reserved", "all rights reserved"),
    *(
        (label, f"spdx license identifier {label}")
        for label in (
            *(
                "mit",
                "apache-2",
                "bsd-2-clause",
                "bsd-3-clause",
                "isc",
                "mpl-2",
                "unlicense",
            ),
            *("gpl-2", "gpl-3", "lgpl-2.1", "lgpl-3", "agpl-3"),
        )
    ),
)

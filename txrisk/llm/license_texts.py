"""Standard text of common licenses and license notices, in `txrisk.llm.templates` markup."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A labelled license pattern. `base` templates are short, context-independent phrases, reported separately."""

    label: str
    markup: str
    base: bool = False


_LICENSE = "<<var;match=license|licence>>"
_GRANTED_UNDER = """<<var;match=licensed|licenced|released|distributed|published|available>> under
    <<beginOptional>>the terms of<<endOptional>> <<beginOptional>><<var;match=the|a>><<endOptional>>"""
_COPYRIGHT = "<<beginOptional>>Copyright <<var;max=16>><<endOptional>>"

_MIT = f"""{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
    the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
    conditions: The above copyright notice and this permission notice
    <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial
    portions of the Software."""

_ISC = f"""{_COPYRIGHT} Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this
    software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies."""

_BSD_CONDITIONS = f"""{_COPYRIGHT} Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met:
    <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer.
    <<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_BSD_NO_ENDORSEMENT = """<<beginOptional>>3.<<endOptional>> Neither the name of <<var;max=10>> nor the names of its
    contributors may be used to endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY <<var;max=12>> "AS IS"'


def _gnu_templates(
    label: str, name: str, short_name: str, version: str
) -> list[LicenseTemplate]:
    """Build templates for a GNU license's one-line notice and recommended file header."""
    notice = f"""{_GRANTED_UNDER} <<var;match=GNU {name} License|GNU {short_name}|{short_name}>>
        <<var;match=version {version}|v{version}|{version}>>"""
    header = f"""under the terms of the GNU {name} License as published by the Free Software Foundation,
        <<beginOptional>>either<<endOptional>> version {version} <<beginOptional>>of the License<<endOptional>>
        <<beginOptional>>or (at your option) any later version<<endOptional>>"""
    return [LicenseTemplate(label, notice), LicenseTemplate(label, header)]


def _creative_commons_template(label: str, name: str) -> LicenseTemplate:
    """Build a CC template, requiring a version or "license" suffix to avoid prefix matches on stricter variants."""
    suffix = "<<var;match=1.0|2.0|2.5|3.0|4.0|license|licence>>"
    return LicenseTemplate(
        label,
        f"{_GRANTED_UNDER} <<var;match={label}|Creative Commons {name}>> {suffix}",
    )


TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license", base=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", base=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", base=True),
    LicenseTemplate("mit", f"{_GRANTED_UNDER} MIT {_LICENSE}"),
    LicenseTemplate("mit", _MIT),
    LicenseTemplate("isc", _ISC),
    LicenseTemplate("bsd-2-clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    LicenseTemplate(
        "bsd-3-clause", f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}"
    ),
    LicenseTemplate(
        "apache-2",
        f"""{_GRANTED_UNDER} Apache <<beginOptional>>{_LICENSE}<<endOptional>> <<var;match=Version 2.0|v2.0|2.0>>
        <<beginOptional>>(the "License"); you may not use this file except in compliance with the License.
        <<endOptional>>""",
    ),
    LicenseTemplate(
        "mpl-2",
        "subject to the terms of the Mozilla Public License, <<var;match=v.|version>> 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *_gnu_templates("gpl-2", "General Public", "GPL", "2"),
    *_gnu_templates("gpl-3", "General Public", "GPL", "3"),
    *_gnu_templates("lgpl-2.1", "Lesser General Public", "LGPL", "2.1"),
    *_gnu_templates("lgpl-3", "Lesser General Public", "LGPL", "3"),
    *_gnu_templates("agpl-3", "Affero General Public", "AGPL", "3"),
    _creative_commons_template("cc0", "Zero"),
    _creative_commons_template("cc-by", "Attribution"),
    _creative_commons_template("cc-by-sa", "Attribution-ShareAlike"),
    _creative_commons_template("cc-by-nd", "Attribution-NoDerivatives"),
    _creative_commons_template("cc-by-nc", "Attribution-NonCommercial"),
    _creative_commons_template("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    _creative_commons_template(
        "cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"
    ),
    LicenseTemplate("all-rights-reserved", f"{_COPYRIGHT} All rights reserved."),
)

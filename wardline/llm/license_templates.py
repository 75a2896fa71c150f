"""Text templates for common public licences and notices, by SPDX identifier."""

Template = tuple[str, str]

PROPRIETARY = "LicenseRef-All-Rights-Reserved"

# Names used for each licence in one-line notices.
_LICENSE_ALIASES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPL v3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 license"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["the CC0 1.0 Universal Public Domain Dedication"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPL v3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the LGPL v2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPL v3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "Unlicense": ["the Unlicense"],
}

# The standard headers, and the texts of the short licences up to their disclaimers.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{family} Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
{family} Public License for more details."""
_GNU_TITLE = """GNU {family} PUBLIC LICENSE Version {version}, {date}. Copyright (C) Free Software Foundation, Inc.
Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not
allowed."""
_GNU_LICENSES = {
    "AGPL-3.0": {
        "family": "Affero General",
        "version": "3",
        "date": "19 November 2007",
    },
    "GPL-2.0": {"family": "General", "version": "2", "date": "June 1991"},
    "GPL-3.0": {"family": "General", "version": "3", "date": "29 June 2007"},
    "LGPL-2.1": {"family": "Lesser General", "version": "2.1", "date": "February 1999"},
    "LGPL-3.0": {"family": "Lesser General", "version": "3", "date": "29 June 2007"},
}
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_ISC_TERMS = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_UNLICENSE_TERMS = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

TEMPLATES: tuple[Template, ...] = (
    *(
        (spdx, f"{verb} under {alias}.")
        for spdx, aliases in _LICENSE_ALIASES.items()
        for alias in aliases
        for verb in ("Licensed", "Released")
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_ALIASES),
    *(
        (spdx, text.format(**fields))
        for spdx, fields in _GNU_LICENSES.items()
        for text in (_GNU_HEADER, _GNU_TITLE)
    ),
    ("Apache-2.0", _APACHE_HEADER),
    ("BSD-2-Clause", _BSD_TERMS),
    ("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_THIRD_CLAUSE}"),
    ("ISC", _ISC_TERMS),
    ("MIT", _MIT_TERMS),
    ("MPL-2.0", _MOZILLA_HEADER),
    ("Unlicense", _UNLICENSE_TERMS),
    (PROPRIETARY, "All rights reserved."),
)

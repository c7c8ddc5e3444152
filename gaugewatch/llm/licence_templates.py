"""Templates for licence detection: one-line statements, standard headers and full texts.

The long texts are stored in ``licence_texts``, verbatim as published by their stewards and named by SPDX identifier.
"""

from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    licence: str
    text: str


# An "all rights reserved" notice grants no permissions. It often appears alongside a licence, which takes precedence.
RESERVED = "LicenseRef-All-Rights-Reserved"

# The label for a licence file that matches no template.
UNKNOWN = "unknown"

# Keywords that distinguish related licences. A notice must have the same qualifiers as its template.
QUALIFIERS = (
    "affero",
    "lesser",
    "nc",
    "nd",
    "noderivatives",
    "noncommercial",
    "sa",
    "sharealike",
)

# Maps each SPDX identifier to the names used for it in licence statements.
_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
}

_STATEMENTS = (
    "This work is licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
)

# The operative paragraphs of the licences and their recommended headers, as published.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_APACHE_DISCLAIMER = """Unless required by applicable law or agreed to in writing, software distributed under the
License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
the License for the specific language governing permissions and limitations under the License."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""

TEMPLATES = (
    *(
        Template(licence, statement.format(name))
        for licence, names in _NAMES.items()
        for name in names
        for statement in _STATEMENTS
    ),
    *(Template(licence, f"SPDX-License-Identifier: {licence}") for licence in _NAMES),
    Template("AGPL-3.0", _GNU_HEADER.format("GNU Affero General Public License", 3)),
    Template("Apache-2.0", _APACHE_HEADER),
    Template("Apache-2.0", f"{_APACHE_HEADER} {_APACHE_DISCLAIMER}"),
    Template("Apache-2.0", "Apache License Version 2.0, January 2004"),
    Template("BSD-2-Clause", _BSD_CONDITIONS),
    Template("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    Template("BSD-3-Clause", _BSD_ENDORSEMENT),
    Template("GPL-2.0", _GNU_HEADER.format("GNU General Public License", 2)),
    Template("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    Template("GPL-3.0", _GNU_HEADER.format("GNU General Public License", 3)),
    Template("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    Template("ISC", _ISC_GRANT),
    Template("LGPL-2.0", _GNU_HEADER.format("GNU Library General Public License", 2)),
    Template("LGPL-2.1", _GNU_HEADER.format("GNU Lesser General Public License", 2.1)),
    Template("LGPL-3.0", _GNU_HEADER.format("GNU Lesser General Public License", 3)),
    Template("MIT", _MIT_GRANT),
    Template("MPL-2.0", _MPL_HEADER),
    Template(RESERVED, "All rights reserved."),
)

FULL_TEXTS = (
    *(
        Template(file.name.removesuffix(".txt"), file.read_text("utf-8"))
        for file in sorted(
            (files(__package__) / "licence_texts").iterdir(), key=lambda file: file.name
        )
    ),
    Template("0BSD", f"{_ISC_GRANT.partition(', provided')[0]}.\n\n{_ISC_DISCLAIMER}"),
    Template("BSD-2-Clause", f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}"),
    Template(
        "BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}"
    ),
    Template(
        "BSD-4-Clause",
        f"{_BSD_CONDITIONS} {_BSD_ADVERTISING} {_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    ),
    Template("ISC", f"{_ISC_GRANT}\n\n{_ISC_DISCLAIMER}"),
    Template("MIT", f"{_MIT_GRANT}\n\n{_MIT_TERMS}"),
)

"""Templates for common licenses, keyed by SPDX identifier: the names used in notices and the published license text."""

from __future__ import annotations

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

# GNU licenses differ by only a word or digit, so their templates are kept short enough that every word must match.
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

LICENSE_TEMPLATES = {
    "MIT": ["MIT License", _MIT],
    "ISC": ["ISC License", _ISC],
    "BSD-2-Clause": ["BSD 2-Clause", _BSD],
    "BSD-3-Clause": ["BSD 3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", _APACHE],
    "MPL-2.0": ["Mozilla Public License 2.0", _MOZILLA],
    "Unlicense": [_UNLICENSE],
    **{
        spdx: [
            f"{name}, version {version}",
            f"{name} as published by the Free Software Foundation, version {version}",
        ]
        for spdx, (name, version) in _GNU.items()
    },
    **{
        f"CC-{code}-4.0": [f"CC {code} 4.0", f"Creative Commons {name} 4.0"]
        for code, name in _CREATIVE_COMMONS.items()
    },
    "CC0-1.0": ["CC0 1.0"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
}

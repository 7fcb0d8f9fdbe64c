"""Wording of common licences: the notices that point to them and the texts themselves."""

from __future__ import annotations

# Names that the GNU licences go by in notices, with version and the date in their title.
GNU = [
    ("GPL-2.0", "GNU General Public License", "program", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "program", "3", "29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License", "library", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "library", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "program", "3", "19 November 2007"),
]
GNU_NOTICES = [
    "This work is licensed under the {name}, version {version}.",
    "This {kind} is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
    "by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    "{name} Version {version}, {date} Copyright (C) Free Software Foundation, Inc.",
]

# Creative Commons licences: identifier, short name and full name.
CREATIVE_COMMONS = [
    ("CC-BY-4.0", "BY", "Attribution"),
    ("CC-BY-SA-4.0", "BY-SA", "Attribution-ShareAlike"),
    ("CC-BY-NC-4.0", "BY-NC", "Attribution-NonCommercial"),
    ("CC-BY-ND-4.0", "BY-ND", "Attribution-NoDerivatives"),
    ("CC-BY-NC-SA-4.0", "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("CC-BY-NC-ND-4.0", "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
CREATIVE_COMMONS_NOTICES = [
    "Licensed under CC {short} 4.0.",
    "This work is licensed under a Creative Commons {name} 4.0 International License.",
]

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED.
"""

# SPDX identifier and wording.
TEMPLATES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
"""),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
"""),
    ("Apache-2.0", """
Apache License Version 2.0, January 2004 http://www.apache.org/licenses/
TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
"""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", """
Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that creates,
contributes to the creation of, or owns Covered Software.
"""),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *(
        (licence, notice.format(name=name, kind=kind, version=version, date=date))
        for licence, name, kind, version, date in GNU
        for notice in GNU_NOTICES
    ),
    *(
        (licence, notice.format(short=short, name=name))
        for licence, short, name in CREATIVE_COMMONS
        for notice in CREATIVE_COMMONS_NOTICES
    ),
]

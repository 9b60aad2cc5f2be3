"""Texts that grant or reserve rights, by the licence they name (SPDX identifiers where there is one).

Words between asterisks tell a licence from its relatives, so a text must hold them as they are.
"""

GNU_LICENSES = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
                ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]

GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms
    of the *GNU {kind} Public License* as published by the Free Software Foundation, either *version {version} of* the
    License, or (at your option) *any later version*. This program is distributed in the hope that it will be
    useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
    PARTICULAR PURPOSE. See the GNU {kind} Public License for more details."""

BSD_SOURCE = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer."""
BSD_BINARY = """Redistributions in *binary form* must reproduce the above copyright notice, this list of conditions
    and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_NAMES = """the *names of its contributors* may be used to endorse or promote products derived from this software
    without specific prior written permission."""

SPDX_NAMES = ["MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "CC-BY-4.0", "CC-BY-SA-4.0",
              "CC-BY-NC-4.0", "CC0-1.0", *(name + end for name, _, _ in GNU_LICENSES for end in ("", "-or-later"))]

NOTICES = [
    *((name, f"SPDX-License-Identifier: {name}") for name in SPDX_NAMES),
    ("All rights reserved", "All rights reserved."),
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("Apache-2.0", "Apache License 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    *((name, f"This work is licensed under the *GNU {kind} Public License*, *version {version}*.")
      for name, kind, version in GNU_LICENSES),
    *((f"{name}-or-later", GNU_NOTICE.format(kind=kind, version=version)) for name, kind, version in GNU_LICENSES),
    ("BSD-1-Clause", BSD_SOURCE),
    ("BSD-2-Clause", f"{BSD_SOURCE} {BSD_BINARY}"),
    ("BSD-3-Clause", f"{BSD_SOURCE} {BSD_BINARY} {BSD_NAMES}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
]

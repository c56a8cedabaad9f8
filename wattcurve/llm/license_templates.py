"""Templates for common licence names and standard notices. Braces mark mandatory key phrases."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence label and the text that identifies it, which must have at least two words."""

    label: str
    text: str


BASE_NAMES = (
    LicenseTemplate("gpl", "{GNU General Public License}"),
    LicenseTemplate("apache", "{Apache License}"),
    LicenseTemplate("cc-by", "{CC BY}"),
    LicenseTemplate("mit", "{MIT License}"),
)

FURTHER_NAMES = (
    LicenseTemplate("agpl", "{GNU Affero General Public License}"),
    LicenseTemplate("agpl", "{GNU AGPL}"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
    LicenseTemplate("apache-2.0", "{Apache License, Version 2.0}"),
    LicenseTemplate("apache-2.0", "{Apache 2.0 License}"),
    LicenseTemplate("bsd", "{BSD License}"),
    LicenseTemplate("bsd-2-clause", "{BSD 2-Clause}"),
    LicenseTemplate("bsd-2-clause", "{2-Clause BSD}"),
    LicenseTemplate("bsd-3-clause", "{BSD 3-Clause}"),
    LicenseTemplate("bsd-3-clause", "{3-Clause BSD}"),
    LicenseTemplate("bsl-1.0", "{Boost Software License}"),
    LicenseTemplate("busl", "{Business Source License}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution}"),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("cc-by-nc-nd", "{CC BY-NC-ND}"),
    LicenseTemplate("cc-by-nc-sa", "{CC BY-NC-SA}"),
    LicenseTemplate("cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc0-1.0", "{CC0 1.0}"),
    LicenseTemplate("cddl", "{Common Development and Distribution License}"),
    LicenseTemplate("epl", "{Eclipse Public License}"),
    LicenseTemplate("eupl", "{European Union Public License}"),
    LicenseTemplate("gfdl", "{GNU Free Documentation License}"),
    LicenseTemplate("gpl", "{GNU GPL}"),
    LicenseTemplate("gpl-2.0", "{GNU General Public License, version 2}"),
    LicenseTemplate("gpl-2.0", "{GNU General Public License v2}"),
    LicenseTemplate("gpl-2.0", "{GNU GPLv2}"),
    LicenseTemplate("gpl-3.0", "{GNU General Public License, version 3}"),
    LicenseTemplate("gpl-3.0", "{GNU General Public License v3}"),
    LicenseTemplate("gpl-3.0", "{GNU GPLv3}"),
    LicenseTemplate("isc", "{ISC License}"),
    LicenseTemplate("lgpl", "{GNU LGPL}"),
    LicenseTemplate("lgpl", "{GNU Lesser General Public License}"),
    LicenseTemplate("lgpl", "{GNU Library General Public License}"),
    LicenseTemplate("mpl", "{Mozilla Public License}"),
    LicenseTemplate("odbl", "{Open Database License}"),
    LicenseTemplate("ofl", "{Open Font License}"),
    LicenseTemplate("sspl", "{Server Side Public License}"),
)

BRITISH_NAMES = tuple(
    LicenseTemplate(label, text.replace("License", "Licence"))
    for label, text in BASE_NAMES + FURTHER_NAMES
    if "License" in text
)

_GPL_NOTICE = """
    This program is free software; you can redistribute it and/or modify it under the terms of the
    {GNU General Public License} as published by the Free Software Foundation; either {version %d}
    of the License, or (at your option) any later version."""

NOTICES = (
    LicenseTemplate(
        "bsd",
        """{Redistribution and use in source and binary forms}, with or without modification,
        {are permitted} provided that the following conditions are met: Redistributions of source
        code {must retain} the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    LicenseTemplate(
        "bsd-3-clause",
        """{Neither the name} of the copyright holder nor the names of its contributors may be used
        to {endorse or promote} products derived from this software without specific prior written
        permission.""",
    ),
    LicenseTemplate("gpl-2.0", _GPL_NOTICE % 2),
    LicenseTemplate("gpl-3.0", _GPL_NOTICE % 3),
    LicenseTemplate(
        "isc",
        """{Permission to use, copy, modify}, and/or distribute this software for any purpose {with
        or without fee is hereby granted}, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "mit",
        """{Permission is hereby granted, free of charge}, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        {without restriction}, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    LicenseTemplate(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If
        a copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    LicenseTemplate(
        "unlicense",
        """This is {free and unencumbered} software released into the {public domain}. Anyone is
        free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
    ),
    LicenseTemplate(
        "zlib",
        """{Permission is granted to anyone} to use this software for any purpose, including
        commercial applications, and to alter it and {redistribute it freely}, subject to the
        following restrictions: The origin of this software must not be misrepresented""",
    ),
)

# Identifiers from the SPDX licence list, as used in the SPDX tags of source files.
_SPDX_IDENTIFIERS = """
    AGPL-3.0 Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 EPL-2.0 GPL-2.0 GPL-3.0 ISC LGPL-2.1
    LGPL-3.0 MIT MPL-2.0 Unlicense Zlib""".split()
SPDX_TAGS = tuple(
    LicenseTemplate(name.lower(), f"{{SPDX-License-Identifier: {name}}}")
    for name in _SPDX_IDENTIFIERS
)

TEMPLATES = BASE_NAMES + FURTHER_NAMES + BRITISH_NAMES + NOTICES + SPDX_TAGS

"""Notice and excerpt templates for detecting well-known public licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text for a license, with its SPDX identifier if it has one. `terms` is one of `LICENSE_CATEGORIES`."""

    license: str
    terms: str
    text: str


# Ordered from most to least restrictive. "reserved" is last so that any grant in the same text takes precedence.
LICENSE_CATEGORIES = (
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
    "reserved",
)

# (identifier, category, names used in one-line notices)
_LICENSE_NAMES = (
    ("AGPL-3.0", "copyleft", ("the GNU Affero General Public License",)),
    (
        "Apache-2.0",
        "permissive",
        ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    ),
    ("BSD-2-Clause", "permissive", ("the BSD 2-Clause License",)),
    ("BSD-3-Clause", "permissive", ("the BSD 3-Clause License",)),
    ("CC-BY-4.0", "permissive", ("CC BY 4.0", "a Creative Commons Attribution 4.0")),
    (
        "CC-BY-NC-4.0",
        "non-commercial",
        ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0"),
    ),
    (
        "CC-BY-NC-SA-4.0",
        "non-commercial",
        (
            "CC BY-NC-SA 4.0",
            "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
        ),
    ),
    (
        "CC-BY-ND-4.0",
        "no-derivatives",
        ("CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0"),
    ),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"),
    ),
    ("CC0-1.0", "public-domain", ("CC0 1.0",)),
    ("GPL-2.0", "copyleft", ("the GNU General Public License, version 2",)),
    ("GPL-3.0", "copyleft", ("the GNU General Public License, version 3",)),
    ("ISC", "permissive", ("the ISC License",)),
    ("LGPL", "copyleft", ("the GNU Lesser General Public License",)),
    ("MIT", "permissive", ("the MIT License",)),
    ("MPL-2.0", "copyleft", ("the Mozilla Public License 2.0",)),
    ("Proprietary", "reserved", ()),
    ("Unlicense", "public-domain", ()),
)
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)

_GPL_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation; either version {} of the License, or (at your "
    "option) any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution."
)

# Grant clauses and standard headers quoted from the licenses.
_LICENSE_EXCERPTS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
    "in compliance with the License. You may obtain a copy of the License at",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its contributors may "
    "be used to endorse or promote products derived from this software without specific prior written permission.",
    "GPL-2.0": _GPL_HEADER.format(2),
    "GPL-3.0": _GPL_HEADER.format(3),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including '
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
    "of the Software, and to permit persons to whom the Software is furnished to do so",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
    "MPL was not distributed with this file, You can obtain one at",
    "Proprietary": "All rights reserved.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

_CATEGORY_BY_LICENSE = {
    identifier: category for identifier, category, _ in _LICENSE_NAMES
}

LICENSE_TEMPLATES = (
    *(
        LicenseTemplate(identifier, category, f"{prefix} {name}")
        for identifier, category, names in _LICENSE_NAMES
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        LicenseTemplate(identifier, _CATEGORY_BY_LICENSE[identifier], text)
        for identifier, text in _LICENSE_EXCERPTS.items()
    ),
)

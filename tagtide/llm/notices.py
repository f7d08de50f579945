"""Templates for common license notices, labelled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. Licenses in the same ``family`` have notices that differ by only a few words."""

    license: str
    family: str
    text: str


_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_NOTICE_FORMATS = (
    "licensed under the {name}, version {version}",
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
)

_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_NOTICE_FORMATS = (
    "licensed under CC {code} 4.0",
    "licensed under a Creative Commons {name} 4.0 International License",
)

_OTHER_NOTICES = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "CC0-1.0",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

COMMON_NOTICES = (
    *(LicenseTemplate(spdx_id, spdx_id, text) for spdx_id, text in _OTHER_NOTICES),
    *(
        LicenseTemplate(
            spdx_id, "GNU", notice_format.format(name=name, version=version)
        )
        for spdx_id, (name, version) in _GNU_LICENSES.items()
        for notice_format in _GNU_NOTICE_FORMATS
    ),
    *(
        LicenseTemplate(
            f"CC-{code}-4.0",
            "Creative Commons",
            notice_format.format(code=code, name=name),
        )
        for code, name in _CREATIVE_COMMONS_LICENSES.items()
        for notice_format in _CREATIVE_COMMONS_NOTICE_FORMATS
    ),
)

"""Notice and grant templates for detecting common licenses, labeled with their SPDX identifiers."""

from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class Template(NamedTuple):
    license: str
    text: str


_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
_BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors as is and any express "
    "or implied warranties, including, but not limited to, the implied warranties of "
    "merchantability and fitness for a particular purpose are disclaimed. In no event shall the "
    "copyright holder or contributors be liable for any direct, indirect, incidental, special, "
    "exemplary, or consequential damages (including, but not limited to, procurement of "
    "substitute goods or services; loss of use, data, or profits; or business interruption) "
    "however caused and on any theory of liability, whether in contract, strict liability, or "
    "tort (including negligence or otherwise) arising in any way out of the use of this "
    "software, even if advised of the possibility of such damage."
)


def _gnu_templates(spdx_id: str, title: str, version: str) -> tuple[Template, ...]:
    return (
        Template(
            spdx_id, f"Licensed under the GNU {title} License, version {version}."
        ),
        Template(
            spdx_id,
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the GNU {title} License as published by the Free Software Foundation, "
            f"either version {version} of the License, or (at your option) any later version.",
        ),
    )


def _creative_commons_templates(code: str, title: str) -> tuple[Template, ...]:
    return (
        Template(f"CC-{code}-4.0", f"Licensed under CC {code} 4.0."),
        Template(
            f"CC-{code}-4.0",
            f"This work is licensed under a Creative Commons {title} 4.0 International License.",
        ),
    )


_NOTICES = (
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    Template("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_DISCLAIMER}"),
    Template("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    *_creative_commons_templates("BY", "Attribution"),
    *_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons_templates("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    *_creative_commons_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_gnu_templates("AGPL-3.0", "Affero General Public", "3"),
    *_gnu_templates("GPL-2.0", "General Public", "2"),
    *_gnu_templates("GPL-3.0", "General Public", "3"),
    *_gnu_templates("LGPL-2.1", "Lesser General Public", "2.1"),
    *_gnu_templates("LGPL-3.0", "Lesser General Public", "3"),
    Template("MIT", "Licensed under the MIT License."),
    Template("MIT", "Released under the MIT License."),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template("MPL-2.0", "Mozilla Public License Version 2.0"),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (
    *_NOTICES,
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in dict.fromkeys(notice.license for notice in _NOTICES)
    ),
    Template(ALL_RIGHTS_RESERVED, "All rights reserved."),
)

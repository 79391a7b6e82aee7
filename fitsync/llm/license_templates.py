"""Templates for licence detection: full texts, short notices and standard headers."""

import re
from importlib.resources import files

# Published licence texts, keyed by SPDX identifier.
FULL_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in (files("fitsync.llm") / "license_texts").iterdir()
    if file.name.endswith(".txt")
}

# Only states that no licence is granted, so any grant in the same file takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission. "
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express '
    "or implied warranties, including, but not limited to, the implied warranties of "
    "merchantability and fitness for a particular purpose are disclaimed. In no event shall the "
    "copyright holder or contributors be liable for any direct, indirect, incidental, special, "
    "exemplary, or consequential damages."
)


def _gnu_notices(name: str, short_name: str, version: str) -> tuple[str, ...]:
    return (
        f"Licensed under the GNU {name}, version {version}.",
        f"Licensed under the GNU {short_name} v{version}.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the GNU {name} as published by the Free Software Foundation, either version "
        f"{version} of the License, or (at your option) any later version. This program is "
        "distributed in the hope that it will be useful, but without any warranty; without even "
        "the implied warranty of merchantability or fitness for a particular purpose. See the GNU "
        f"{name} for more details.",
    )


def _creative_commons_notices(code: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    )


def _generic_notices(name: str) -> tuple[str, ...]:
    return (f"Licensed under the {name}.", f"Released under the {name}.")


def _affero_text() -> str:
    """Approximate the AGPL text by renaming the GPL and appending AGPL section 13."""
    return re.sub(r"(?i)GNU\s+(?=General)", "GNU Affero ", FULL_TEXTS["GPL-3.0"]) + (
        "Remote Network Interaction. Notwithstanding any other provision of this License, if you "
        "modify the Program, your modified version must prominently offer all users interacting "
        "with it remotely through a computer network (if your version supports such interaction) "
        "an opportunity to receive the Corresponding Source of your version by providing access "
        "to the Corresponding Source from a network server at no charge, through some standard or "
        "customary means of facilitating copying of software."
    )


def _creative_commons_text(*elements: str) -> str:
    """Approximate a Creative Commons text by adapting BY-SA to the given licence elements."""
    clauses = {
        "NonCommercial": "The licensed rights are for NonCommercial purposes only. NonCommercial "
        "means not primarily intended for or directed towards commercial advantage or monetary "
        "compensation. The exchange of the Licensed Material for other material by digital "
        "file-sharing is NonCommercial provided there is no payment of monetary compensation in "
        "connection with the exchange.",
        "NoDerivatives": "You may produce and reproduce, but not Share, Adapted Material. You do "
        "not have permission under this Public License to Share Adapted Material.",
    }
    name = "-".join(["Attribution", *elements])
    paragraphs = (
        FULL_TEXTS["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", name).split("\n\n")
    )
    if "ShareAlike" not in elements:
        share_alike = re.compile(
            r"ShareAlike|BY-SA|Elements|Adapter's\s+License\s+You\s+apply"
        )
        paragraphs = [
            paragraph for paragraph in paragraphs if not share_alike.search(paragraph)
        ]
    return "\n\n".join([*paragraphs, *filter(None, map(clauses.get, elements))])


# These differ from a related licence in only a few clauses, and need a long text to avoid matching it.
_LONG_TEXTS = {
    "AGPL-3.0": _affero_text(),
    "CC-BY-4.0": _creative_commons_text(),
    "CC-BY-NC-4.0": _creative_commons_text("NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_text("NonCommercial", "NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons_text("NonCommercial", "ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons_text("NoDerivatives"),
    **FULL_TEXTS,
}

_NOTICE_TEXTS = {
    "AGPL-3.0": _gnu_notices("Affero General Public License", "AGPL", "3"),
    "Apache-2.0": (
        *_generic_notices("Apache License, Version 2.0"),
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" basis, '
        "without warranties or conditions of any kind, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License.",
    ),
    "BSD-2-Clause": (
        *_generic_notices("BSD 2-Clause License"),
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
    ),
    "BSD-3-Clause": (
        *_generic_notices("BSD 3-Clause License"),
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    "CC-BY-4.0": _creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": (
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
    ),
    "GPL-2.0": _gnu_notices("General Public License", "GPL", "2"),
    "GPL-3.0": _gnu_notices("General Public License", "GPL", "3"),
    "ISC": (
        *_generic_notices("ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        'permission notice appear in all copies. The software is provided "as is" and the author '
        "disclaims all warranties with regard to this software including all implied warranties of "
        "merchantability and fitness.",
    ),
    "LGPL-2.1": _gnu_notices("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu_notices("Lesser General Public License", "LGPL", "3"),
    "MIT": (
        *_generic_notices("MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. The Software is provided "as is", without warranty '
        "of any kind, express or implied, including but not limited to the warranties of "
        "merchantability, fitness for a particular purpose and noninfringement.",
    ),
    "MPL-2.0": (
        *_generic_notices("Mozilla Public License, Version 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}


def _get_templates(spdx_id: str) -> tuple[str, ...]:
    texts = (
        f"SPDX-License-Identifier: {spdx_id}",
        _LONG_TEXTS.get(spdx_id),
        *_NOTICE_TEXTS.get(spdx_id, ()),
    )
    return tuple(filter(None, texts))


# Templates keyed by SPDX identifier. The SPDX-License-Identifier tag is itself one of the templates.
TEMPLATES = {
    **{
        spdx_id: _get_templates(spdx_id)
        for spdx_id in sorted({*_NOTICE_TEXTS, *_LONG_TEXTS})
    },
    ALL_RIGHTS_RESERVED: (
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ),
}

"""Text templates for detecting common licenses."""

from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    """A notice or passage that identifies a license. The `required` phrase distinguishes it from similar licenses."""

    license: str
    terms: str
    text: str
    required: str = ""


def _build_gnu_templates(
    spdx_id: str, title: str, version: str
) -> list[LicenseTemplate]:
    header = f"under the terms of the {title} as published by the Free Software Foundation, either version {version}"
    return [
        LicenseTemplate(spdx_id, "copyleft", text, text)
        for text in (f"under the {title}, version {version}", header)
    ]


def _build_creative_commons_templates(
    code: str, title: str, category: str
) -> list[LicenseTemplate]:
    notices = (f"under CC {code} 4.0", f"Creative Commons {title} 4.0 International")
    return [LicenseTemplate(f"CC-{code}-4.0", category, text, text) for text in notices]


# Standard license notices and opening passages, labelled with their SPDX identifiers.
LICENSE_TEMPLATES = (
    LicenseTemplate("MIT", "permissive", "under the MIT License"),
    LicenseTemplate(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
    ),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        "under the Apache License, Version 2.0",
        "Apache License, Version 2",
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer.",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public",
    ),
    *_build_gnu_templates("GPL-2.0", "GNU General Public License", "2"),
    *_build_gnu_templates("GPL-3.0", "GNU General Public License", "3"),
    *_build_gnu_templates("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_templates("LGPL-3.0", "GNU Lesser General Public License", "3"),
    *_build_gnu_templates("AGPL-3.0", "GNU Affero General Public License", "3"),
    *_build_creative_commons_templates("BY", "Attribution", "permissive"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial", "non_commercial"
    ),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"
    ),
    LicenseTemplate("CC0-1.0", "public_domain", "CC0 1.0 Universal"),
    LicenseTemplate(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("All-Rights-Reserved", "proprietary", "All rights reserved."),
)

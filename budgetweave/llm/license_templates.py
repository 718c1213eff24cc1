"""Default templates for license notice detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a license notice and the key phrases that must match word for word.

    A template without ``key_phrases`` is *verbatim*: its entire text must match.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Phrases that indicate a document's license regardless of context.
PHRASES = (
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("gpl", "General Public License"),
    LicenseTemplate("reserved", "All rights reserved"),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation"
)
_GNU_LICENSE_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_CREATIVE_COMMONS_TERMS = {
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
    "nc": "NonCommercial",
    "nc-sa": "NonCommercial-ShareAlike",
    "nc-nd": "NonCommercial-NoDerivatives",
}

# Standard notices, opening sentences and short-form declarations of common licenses.
NOTICES = (
    LicenseTemplate("mit", "Released under the MIT License", ("MIT License",)),
    LicenseTemplate("mit", "Licensed under the MIT License", ("MIT License",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2.0", "Apache License, Version 2.0", ("Apache License", "2.0")
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)),
    LicenseTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution",),
    ),
    *(
        LicenseTemplate(label, _GNU_NOTICE.format(name=name), (name,))
        for label, name in _GNU_LICENSE_NAMES.items()
    ),
    *(
        LicenseTemplate(
            f"{label}-{n}", f"the {name}, version {n}", (name, f"version {n}")
        )
        for label, name in _GNU_LICENSE_NAMES.items()
        for n in (2, 3)
    ),
    *(
        LicenseTemplate(
            label, f"SPDX-License-Identifier: {label}", (f"Identifier {label}",)
        )
        for label in (
            "mit",
            "apache-2.0",
            "bsd",
            "isc",
            "mpl-2.0",
            "unlicense",
            "cc0",
            *_GNU_LICENSE_NAMES,
        )
    ),
    *(
        LicenseTemplate(f"cc-by-{code}", f"{name} 4.0", (name,))
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for name in (f"CC BY-{code}", f"Creative Commons Attribution-{terms}")
    ),
)

TEMPLATES = PHRASES + NOTICES

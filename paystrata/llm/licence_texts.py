"""Text templates used to detect licences."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A reference text that identifies a licence.

    A match must contain all ``key_phrases``, which are excerpts of ``text`` at least two words
    long. If none are given, the whole text is the key phrase. A match must not be followed by a
    word in ``unless_next``. Matches of ``base`` templates are counted separately.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    unless_next: tuple[str, ...] = ()
    base: bool = False


def _build_gnu_templates(label: str, name: str, version: str) -> list[Template]:
    notice = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation, either version {version} of the "
        "License, or (at your option) any later version."
    )
    return [
        Template(label, notice, (name, f"version {version}")),
        Template(label, f"{name}, version {version}"),
        Template(label, f"SPDX-License-Identifier: {label}"),
    ]


def _build_creative_commons_templates(*terms: str) -> list[Template]:
    term_names = {"nc": "noncommercial", "nd": "noderivatives", "sa": "sharealike"}
    label = "-".join(["cc-by", *terms])
    full_name = " ".join(["Creative Commons Attribution", *map(term_names.get, terms)])
    return [
        Template(label, full_name, unless_next=tuple(term_names.values())),
        *([Template(label, label, unless_next=tuple(term_names))] if terms else []),
    ]


# The standard notices and short names of widely used public licences.
TEMPLATES = (
    Template("cc-by", "cc by", base=True),
    Template("gpl", "general public license", base=True),
    Template("reserved", "all rights reserved", base=True),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template(
        "apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("apache.org/licenses/LICENSE-2.0",),
    ),
    Template("mit", "MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    *_build_gnu_templates("gpl-2.0", "GNU General Public License", "2"),
    *_build_gnu_templates("gpl-3.0", "GNU General Public License", "3"),
    *_build_gnu_templates("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_templates("lgpl-3.0", "GNU Lesser General Public License", "3"),
    *_build_gnu_templates("agpl-3.0", "GNU Affero General Public License", "3"),
    *_build_creative_commons_templates(),
    *_build_creative_commons_templates("sa"),
    *_build_creative_commons_templates("nd"),
    *_build_creative_commons_templates("nc"),
    *_build_creative_commons_templates("nc", "sa"),
    *_build_creative_commons_templates("nc", "nd"),
    *[
        Template(label, f"SPDX-License-Identifier: {label}")
        for label in ("apache-2.0", "mit", "bsd", "isc", "mpl-2.0", "unlicense")
    ],
)

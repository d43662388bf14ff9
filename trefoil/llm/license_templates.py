"""Text templates for detecting common licences."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A passage that identifies a licence.

    Related licences can differ by only a word or two, so word overlap alone cannot distinguish them. A matching
    block must also contain every word in `needs` and none of the words in `unless`.
    """

    label: str
    text: str
    needs: str = ""
    unless: str = ""


# Short phrases that explicitly name a licence.
PHRASES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Excerpts from the standard notices published by the licence stewards.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    LicenseTemplate(
        "apache-2",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the "
        "License",
        needs="Apache",
    ),
    LicenseTemplate(
        "apache-2", "Licensed under the Apache License, Version 2.0", needs="Apache 2"
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        needs="fee",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        needs="Mozilla",
    ),
    LicenseTemplate(
        "gpl",
        "under the GNU General Public License",
        needs="GNU",
        unless="Lesser Affero",
    ),
    LicenseTemplate(
        "lgpl", "under the GNU Lesser General Public License", needs="Lesser"
    ),
    LicenseTemplate(
        "agpl", "under the GNU Affero General Public License", needs="Affero"
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication", needs="CC0"),
    LicenseTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution License",
        needs="Attribution",
        unless="NonCommercial ShareAlike NoDerivatives NoDerivs",
    ),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike License",
        "ShareAlike",
        unless="NonCommercial",
    ),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial License",
        needs="NonCommercial",
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

"""License notice templates used by the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """The standard text of a notice and the key phrases that a match must contain verbatim."""

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...]

    @classmethod
    def phrase(cls, label: str, text: str) -> "Template":
        """Create a template from a single required phrase, which is also used as its name."""
        return cls(text, label, text, (text,))


# The plain names of the three most common licenses.
LICENSE_NAMES = (
    Template.phrase("mit", "mit license"),
    Template.phrase("apache", "apache license"),
    Template.phrase("gpl", "general public license"),
)

# Short license references and rights-reserved notices, including SPDX tags.
SHORT_NOTICES = (
    Template.phrase("lgpl", "lesser general public license"),
    Template.phrase("agpl", "affero general public license"),
    Template.phrase("mpl", "mozilla public license"),
    Template.phrase("epl", "eclipse public license"),
    Template.phrase("gfdl", "gnu free documentation license"),
    Template.phrase("bsd", "bsd license"),
    Template.phrase("bsd", "bsd 2-clause"),
    Template.phrase("bsd", "bsd 3-clause"),
    Template.phrase("isc", "isc license"),
    Template.phrase("cc0", "cc0 1.0"),
    Template.phrase("cc-by", "cc by 4.0"),
    Template.phrase("cc-by", "creative commons attribution 4.0"),
    Template.phrase("cc-by-sa", "cc by-sa"),
    Template.phrase("cc-by-sa", "creative commons attribution-sharealike"),
    Template.phrase("cc-by-nc", "cc by-nc"),
    Template.phrase("cc-by-nc", "creative commons attribution-noncommercial"),
    Template.phrase("cc-by-nd", "cc by-nd"),
    Template.phrase("mit", "spdx-license-identifier: mit"),
    Template.phrase("apache", "spdx-license-identifier: apache"),
    Template.phrase("gpl", "spdx-license-identifier: gpl"),
    Template.phrase("all-rights-reserved", "all rights reserved"),
)

# The opening sentences of standard license texts and file headers.
STANDARD_TEXTS = (
    Template(
        "mit grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "apache header",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        ("apache", "in compliance with the license"),
    ),
    Template(
        "gpl header",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        ("you can redistribute it", "gnu general public"),
    ),
    Template(
        "bsd grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    Template(
        "isc grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "unlicense dedication",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
)

TEMPLATES = LICENSE_NAMES + SHORT_NOTICES + STANDARD_TEXTS

"""Licence wording to look for, by label: short phrases, statements of a licence, grant or notice paragraphs, and full texts."""

from __future__ import annotations

from importlib.resources import files

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

TEMPLATES = {
    "mit": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
    ],
    "apache": [
        "licensed under the apache license version 2 0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ],
    "gpl": [
        "this work is licensed under the gnu general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    ],
    "bsd": [
        "licensed under the bsd license",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    ],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "mpl": [
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "the contents of this file are subject to the mozilla public license version 1 1",
    ],
    "lgpl": ["this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"],
    "agpl": ["this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"],
    "epl": [
        "made available under the terms of the eclipse public license v1 0",
        "made available under the terms of the eclipse public license v 2 0",
        "licensed under the eclipse public license",
    ],
    "unlicense": ["this is free and unencumbered software released into the public domain", "released under the unlicense"],
    "zlib": [
        "licensed under the zlib license",
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    ],
    "cc0": [
        "licensed under cc0 1 0",
        "cc0 1 0 universal",
        "creativecommons org publicdomain zero 1 0",
        "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
    ],
}

#: The names that Creative Commons licences have had.
CREATIVE_COMMONS = {
    "by": ["attribution"],
    "by sa": ["attribution sharealike", "attribution share alike"],
    "by nc": ["attribution noncommercial", "attribution non commercial"],
    "by nd": ["attribution noderivatives", "attribution noderivs"],
    "by nc sa": ["attribution noncommercial sharealike", "attribution non commercial share alike"],
    "by nc nd": ["attribution noncommercial noderivatives", "attribution noncommercial noderivs"],
}
for _code, _names in CREATIVE_COMMONS.items():
    TEMPLATES["cc-" + _code.replace(" ", "-")] = [
        wording
        for version in ("1 0", "2 0", "2 5", "3 0", "4 0")
        for wording in (f"licensed under cc {_code} {version}", f"creativecommons org licenses {_code} {version}", *(f"creative commons {name} {version}" for name in _names))
    ]

FULL_TEXTS = {"apache": ["Apache-2.0"], "gpl": ["GPL-2", "GPL-3"], "lgpl": ["LGPL-2.1", "LGPL-3"], "mpl": ["MPL-1.1", "MPL-2.0"], "cc0": ["CC0-1.0"]}
for _label, _files in FULL_TEXTS.items():
    TEMPLATES[_label] += [(files("reelhouse.llm") / "full_licenses" / f"{name}.txt").read_text("utf-8") for name in _files]

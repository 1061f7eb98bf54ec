"""Licence notices as they appear in files: label and wording of each template."""

TEMPLATES = (
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    ("gpl-2.0", "This work is licensed under the GNU General Public License, version 2."),
    *(
        (
            f"{label}-{version}",
            "is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{name} Public License as published by the Free Software Foundation, either version {number} of the License",
        )
        for label, name, version, number in (
            ("gpl", "General", "2.0", "2"),
            ("gpl", "General", "3.0", "3"),
            ("lgpl", "Lesser General", "2.1", "2.1"),
            ("lgpl", "Lesser General", "3.0", "3"),
            ("agpl", "Affero General", "3.0", "3"),
        )
    ),
    ("lgpl-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("lgpl-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("agpl-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mpl-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("mpl-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("epl-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("isc", "Released under the ISC License."),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("cc0-1.0", "CC0 1.0 Universal"),
    ("cc0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("cc-by-4.0", "Licensed under CC BY 4.0."),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)

# Words that tell licences of similar wording apart, besides those of a template's own label.
NAMES = "gnu general lesser affero mozilla eclipse"

# Phrases that name a licence by themselves.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

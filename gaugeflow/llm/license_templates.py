"""Default templates for license scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """A labelled license text. A `phrase` must match word for word; others allow fuzzy matches."""

    label: str
    text: str
    phrase: bool = False


# The names of the four most common license families.
LICENSE_NAMES = (
    Template("gpl", "GNU General Public License", phrase=True),
    Template("apache", "Apache License", phrase=True),
    Template("cc-by", "CC BY", phrase=True),
    Template("mit", "MIT License", phrase=True),
)

# Additional license names, and phrases that restrict reuse.
OTHER_PHRASES = (
    Template("agpl", "GNU Affero General Public License", phrase=True),
    Template("all-rights-reserved", "All rights reserved", phrase=True),
    Template("cc-by-nc", "CC BY-NC", phrase=True),
    Template("cc-by-nd", "CC BY-ND", phrase=True),
    Template("cc-by-sa", "CC BY-SA", phrase=True),
    Template("cc0", "CC0 1.0 Universal", phrase=True),
    Template("lgpl", "GNU Lesser General Public License", phrase=True),
    Template("mpl", "Mozilla Public License", phrase=True),
)

# The grant clause from each license or from its standard header notice.
NOTICES = (
    Template(
        "apache-notice",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd-notice",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: Redistributions of source code"
        " must retain the above copyright notice, this list of conditions and the following"
        " disclaimer.",
    ),
    Template(
        "gpl-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc-notice",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    Template(
        "mit-notice",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "unlicense-notice",
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = (*LICENSE_NAMES, *OTHER_PHRASES, *NOTICES)

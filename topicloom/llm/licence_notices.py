"""Templates for common licence notices, labelled by lowercase SPDX identifier.

Each template is a licence's standard notice or its usual short name. Braces mark the key phrases
that must match word for word.
"""

NOTICES = [
    ("mit", "{MIT License}"),
    ("mit", "{SPDX-License-Identifier: MIT}"),
    (
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " {without restriction}, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("apache-2.0", "{Apache License}, Version {2.0}"),
    ("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    ("apache-2.0", "{apache.org/licenses/LICENSE-2.0}"),
    ("gpl-2.0", "{GNU General Public License, version 2}"),
    (
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the Free Software"
        " Foundation; either {version 2} of the License",
    ),
    ("gpl-3.0", "{GNU General Public License, version 3}"),
    (
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the Free Software"
        " Foundation, either {version 3} of the License",
    ),
    ("lgpl", "{GNU Lesser General Public License}"),
    ("agpl", "{GNU Affero General Public License}"),
    ("gfdl", "{GNU Free Documentation License}"),
    ("mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"),
    (
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification,"
        " {are permitted} provided that the following conditions are met",
    ),
    (
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose"
        " {with or without fee} is hereby granted",
    ),
    (
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    ("cc0-1.0", "{CC0 1.0}"),
    ("cc-by-4.0", "{CC BY 4.0}"),
    ("cc-by-4.0", "{Creative Commons Attribution 4.0} International"),
    ("cc-by-sa-4.0", "{CC BY-SA 4.0}"),
    ("cc-by-sa-4.0", "{Creative Commons Attribution-ShareAlike 4.0} International"),
    ("cc-by-nc-4.0", "{CC BY-NC 4.0}"),
    ("cc-by-nc-4.0", "{Creative Commons Attribution-NonCommercial 4.0} International"),
    ("cc-by-nd-4.0", "{CC BY-ND 4.0}"),
    ("cc-by-nd-4.0", "{Creative Commons Attribution-NoDerivatives 4.0} International"),
    ("cc-by-nc-sa-4.0", "{CC BY-NC-SA 4.0}"),
    ("cc-by-nc-nd-4.0", "{CC BY-NC-ND 4.0}"),
]

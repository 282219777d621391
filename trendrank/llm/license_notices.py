"""License names and notice templates used for license detection."""

# (name, label) pairs. Names are matched as exact sequences of consecutive words.
LICENSE_NAMES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

# (template, label) pairs. Templates are excerpts from the standard notices of public licenses.
LICENSE_NOTICES = (
    ("Licensed under the Apache License, Version 2.0", "apache"),
    (
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        "apache",
    ),
    ("SPDX-License-Identifier: Apache-2.0", "apache"),
    ("Released under the MIT License", "mit"),
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        "mit",
    ),
    ("SPDX-License-Identifier: MIT", "mit"),
    (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "bsd",
    ),
    ("SPDX-License-Identifier: BSD", "bsd"),
    (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "isc",
    ),
    ("licensed under the GNU General Public License", "gpl"),
    (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "gpl",
    ),
    ("SPDX-License-Identifier: GPL", "gpl"),
    ("GNU Lesser General Public License", "lgpl"),
    ("GNU Affero General Public License", "agpl"),
    ("GNU Free Documentation License", "gfdl"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "mpl",
    ),
    ("made available under the terms of the Eclipse Public License", "epl"),
    (
        "This is free and unencumbered software released into the public domain",
        "unlicense",
    ),
    ("CC0 1.0 Universal", "cc0"),
    ("licensed under a Creative Commons Attribution", "cc-by"),
    ("CC BY-NC", "cc-by-nc"),
    ("Creative Commons Attribution-NonCommercial", "cc-by-nc"),
    ("CC BY-SA", "cc-by-sa"),
    ("Creative Commons Attribution-ShareAlike", "cc-by-sa"),
    ("All rights reserved", "all-rights-reserved"),
)

"""Default phrases and notice templates for the license scan."""

# License names mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Distinctive sentences from public licenses and their standard notices, mapped to their labels.
TEMPLATES = {
    "under the terms of the GNU Affero General Public License": "agpl",
    "Licensed under the Apache License, Version 2.0": "apache",
    "you may not use this file except in compliance with the License. You may obtain a copy of "
    "the License at http://www.apache.org/licenses/LICENSE-2.0": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "licensed under CC BY": "cc-by",
    "licensed under a Creative Commons Attribution": "cc-by",
    "under CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "under CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "has waived all copyright and related or neighboring rights to this work": "cc0",
    "licensed under the GNU General Public License": "gpl",
    "under the terms of the GNU General Public License": "gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "under the terms of the GNU Lesser General Public License": "lgpl",
    "under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software '
    "without restriction": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl",
    "All rights reserved. No part of this publication may be reproduced": "proprietary",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

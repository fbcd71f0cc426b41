"""Licence statements to look for: label, words that must all occur as they name the licence, and the statement.

Long licences are given by the paragraphs that are copied into works: grants, conditions and notices.
"""

STATEMENTS = (
    ("mit", "mit license", "Released under the MIT License"),
    ("mit", "mit license", "Licensed under the MIT License"),
    ("mit", "", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
        shall be included in all copies or substantial portions of the Software."""),
    ("isc", "", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies."""),
    ("apache", "apache license", "Licensed under the Apache License, Version 2.0"),
    ("apache", "apache license", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable
        law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES
        OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License."""),
    ("gpl", "gnu general public license", "This work is licensed under the GNU General Public License, version"),
    ("gpl", "gnu general public license", """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"""),
    ("lgpl", "gnu lesser general public license", """
        This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"""),
    ("cc-by", "cc by", "Licensed under CC BY 4.0"),
    ("cc-by", "creative commons attribution license", "This work is licensed under a Creative Commons Attribution License"),
    ("bsd", "", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "", """
        Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution."""),
    ("mpl", "mozilla public license", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("unlicense", "", "This is free and unencumbered software released into the public domain"),
)

"""Wording of common software and content licences, as they are quoted in documents."""

#: Label and text; a label may have several texts.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at
     http://www.apache.org/licenses/LICENSE-2.0
     Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
     on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
     the specific language governing permissions and limitations under the License."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
     that the following conditions are met: Redistributions of source code must retain the above copyright notice,
     this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
     copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
     materials provided with the distribution."""),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
     General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
     option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
     WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("mit", "Released under the MIT License"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
     The above copyright notice and this permission notice shall be included in all copies or substantial portions of
     the Software."""),
    ("reserved", "All rights reserved"),
    # Names that other licences share too few words with to be taken for them; the standard notices hold them.
    ("agpl", "GNU Affero General Public License"),
    ("bsd", "the BSD License"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Attribution-ShareAlike 4.0 International"),
    ("cc0", "CC0 1.0 Universal"),
    ("cc0", """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring
     rights to this software to the public domain worldwide."""),
    ("epl", "Eclipse Public License"),
    ("isc", "the ISC License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "the MIT License"),
    ("mpl", "Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)

#: Phrases that give their label wherever their words stand in a row.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

from __future__ import annotations

import random

from fleetlens.llm import licenses


def test_statements_are_found_and_other_text_is_left_alone(documents):
    rng = random.Random(1)
    words = "the house of permission is under a free version that any person may use with software and work".split()
    prose = lambda: " ".join(rng.choices(words, k=rng.choice([4, 30])))
    rows = [(i, "\n".join(prose() for _ in range(4)), None, None) for i in range(300)]
    train = licenses.train_licenses(documents(rows))
    odd = [(1, None, None, None), (2, "", None, None), (3, prose() + "\n\n" + prose(), None, None),
           (4, "intro\r\nReleased under the MIT License.\nmore", None, None),
           (5, "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0", None, None),
           (6, "This work is licensed under the GNU General Public License, version 2 or later.", None, None),
           (7, "word " * 100_000, None, None), (8, "Licensed under CC BY-NC 4.0.", None, None),
           (8, "Licensed under CC BY-NC 4.0.", None, None), (9, "All rights reserved.", None, None)]
    got = sorted(tuple(r)[:3] for r in licenses.find_licenses(documents(odd), train).collect())
    assert got == [(4, 1, "mit"), (5, 0, "apache"), (6, 0, "gpl"), (8, 0, "creative-commons"),
                   (8, 0, "creative-commons"), (9, 0, "proprietary")]
    assert licenses.find_licenses(documents([]), train).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
GPL = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or"""


def test_wrapped_notices_are_found_once(documents):
    prose = "the house of permission is under a free version"
    rows = [(i, f"{prose} number {i}\nthat any person may use with software and work", None, None) for i in range(300)]
    train = licenses.train_licenses(documents(rows))
    odd = [(1, MIT, None, None), (2, f"{prose}\n{BSD}\n{prose}", None, None), (3, f"/*\n{GPL}\n */\n{prose}", None, None),
           (4, f"{MIT}\n\n{BSD}", None, None), (5, BSD.replace("\n", "\n\n"), None, None),
           (6, f"{prose}\nReleased under the MIT License.\n{prose}", None, None)]
    got = sorted(tuple(r)[:3] for r in licenses.find_licenses(documents(odd), train).collect())
    assert got == [(1, 0, "mit"), (2, 1, "bsd"), (3, 1, "gpl"), (4, 0, "mit"), (4, 4, "bsd"), (6, 1, "mit")]


def test_short_and_long_wordings(documents):
    prose = "the house of permission is under a free version"
    rows = [(i, f"{prose} number {i}\nthat any person may use with software and work", None, None) for i in range(300)]
    train = licenses.train_licenses(documents(rows))
    warranty = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO'
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    texts = {"// SPDX-License-Identifier: MIT": "mit", "# SPDX-License-Identifier: Apache-2.0": "apache", "MIT License": "mit",
             f"{warranty} THE WARRANTIES OF MERCHANTABILITY": "mit", isc: "isc", "SPDX-License-Identifier: BSD-3-Clause": "bsd",
             "\n".join(BSD.split()): "bsd", "the license of a driver": None, "a permission for any person": None}
    odd = documents([(i, t, None, None) for i, t in enumerate(texts)])
    got = {r["doc_id"]: r["family"] for r in licenses.find_licenses(odd, train).collect()}
    assert got == {i: family for i, family in enumerate(texts.values()) if family}


def test_training_needs_no_documents(documents):
    model = licenses.train_licenses(documents([]))
    assert model.least_sure == 0.5

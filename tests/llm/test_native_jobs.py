"""Decontamination, licences and chat windows, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import time
from itertools import combinations

from pyspark.sql import functions as F

from tokenizers import Tokenizer

from cohortkit.llm import chat, decontaminate, licenses
from cohortkit.llm.tokens import read_tokenizer

ITEM = "the quick brown fox jumps over the lazy dog while seven wizards quietly brew some strong black tea"


def python_plan(df) -> bool:
    return "Python" in df._jdf.queryExecution().toString() or "Arrow" in df._jdf.queryExecution().toString()


def test_passages_with_replaced_words_are_found(spark):
    words = ITEM.split()
    replaced = " ".join("CHANGED" if i in (4, 10, 16) else w.upper() for i, w in enumerate(words))
    half = "unrelated start " + " ".join(words[:14]) + " unrelated end"
    rows = [
        (1, f"before it, {ITEM}. After."),
        (2, replaced),
        (3, half),
        (4, "the quick brown fox jumps over something that has little to do with the other text at all"),
        (5, None),
        (6, ""),
        (7, "filler " * 30_000 + ITEM),
        (8, " ".join(words[1::2])),
        (None, ITEM),
    ]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string").withColumn("item_id", F.lit(9))
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "too short"), (1, ITEM)], "item_id long, text string")
    found = decontaminate.find_passages(docs, items)
    assert not python_plan(found)
    got = {r.doc_id: (r.item_id, r.start) for r in found.collect()}
    assert got == {1: (1, 2), 2: (1, 0), 3: (1, 2), 7: (1, 30_000), None: (1, 0)}
    kept = decontaminate.without_passages(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 4, 5, 6, 8]
    assert decontaminate.find_passages(docs, items.where("false")).count() == 0
    assert decontaminate.find_passages(docs.where("false"), items).count() == 0


def test_passages_without_an_item_id_are_found(spark):
    docs = spark.createDataFrame([(1, f"before {ITEM}"), (2, "clean")], "doc_id long, text string")
    items = spark.createDataFrame([(None, ITEM)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.start) for r in decontaminate.find_passages(docs, items).collect()] == [(1, None, 1)]
    assert [r.doc_id for r in decontaminate.without_passages(docs, items).collect()] == [2]


def test_short_items_and_all_their_replaced_words(spark):
    names = "alpha bravo charlie delta echo foxtrot golf hotel india juliett kilo lima".split()
    items, docs, expected = [], [], set()
    for n in range(1, 13):
        words = [f"{w}{n}" for w in names[:n]]
        items.append((n, " ".join(words)))
        for replaced in (0, 1, 2, 3):
            for places in combinations(range(n), replaced):
                text = ["changed" if i in places else w for i, w in enumerate(words)]
                docs.append((len(docs), " ".join(["start", *text, "end"])))
                if not replaced or (n >= 6 and 10 * (n - replaced) >= 8 * n):
                    expected.add((len(docs) - 1, n, 1))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.start) for r in found.collect()} == expected


def test_passages_against_a_comparison_at_every_place(spark):
    rng = random.Random(3)
    vocabulary = [f"word{i}" for i in range(40)]
    items = [rng.choices(vocabulary, k=rng.randint(13, 30)) for _ in range(12)]
    docs = []
    for _ in range(150):
        words = list(rng.choice(items))
        for i in rng.sample(range(len(words)), rng.randint(0, 6)):
            words[i] = rng.choice(vocabulary)
        docs.append(rng.choices(vocabulary, k=20) + words + rng.choices(vocabulary, k=20))

    def holds(doc: list[str], item: list[str]) -> bool:
        """Whether 11 of some 13 consecutive words of the item are in their places in the document."""
        for start in range(len(doc) - len(item) + 1):
            equal = [a == b for a, b in zip(doc[start:], item)]
            if any(sum(equal[i : i + 13]) >= 11 for i in range(len(item) - 12)):
                return True
        return False

    found = decontaminate.find_passages(
        spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"),
    )
    expected = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if holds(doc, item)}
    assert 20 < len(expected) < 150
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_licences_are_matched_and_inherited(spark):
    header = '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance\n# with the License.'
    files = [
        ("lib/LICENSE", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        ("lib/a.py", "code"),
        ("lib/deep/er/b.py", None),
        ("lib/deep/c.py", f"{header}\ncode\n" * 2),
        ("lib/deep/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("other/d.py", "a driving licence is not a licence for software of any kind, they say"),
        ("e.py", ""),
        (None, "Released under the MIT License."),
        ("e.py", ""),
    ]
    found = licenses.license_of_files(spark.createDataFrame(files, "path string, text string").withColumn("license", F.lit(0)))
    assert not python_plan(found)
    got = {r.path: (r.license, r.inherited_from) for r in found.collect()}
    assert got == {
        "lib/LICENSE": ("MIT", None),
        "lib/a.py": ("MIT", "lib"),
        "lib/deep/er/b.py": ("GPL-3.0", "lib/deep"),
        "lib/deep/c.py": ("Apache-2.0", None),
        "lib/deep/COPYING": ("GPL-3.0", None),
        "other/d.py": (None, None),
        "e.py": (None, None),
    }
    assert licenses.license_of_files(spark.createDataFrame([], "path string, text string")).count() == 0


def test_licences_next_to_copyright_lines(spark):
    # Made-up holders of copyrights.
    headers = {
        "a.py": ("# SPDX-License-Identifier: MIT\n# Copyright (c) 2024 Acme Inc.", "MIT"),
        "b.py": ("Copyright 2024 Jane Doe\nReleased under the MIT License.", "MIT"),
        "c.py": ("// Copyright (c) 2024 Acme Inc. Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        "d.py": ("Copyright 2020 A. Long-Name\r\nCopyright 2024 Acme Software Inc.\r\nSPDX-License-Identifier: GPL-2.0\r\ncode", "GPL-2.0"),
        "e.py": ("Copyright 2024 Jane Doe\nAll rights reserved; no copy of this software may be sold.", None),
    }
    files = [("LICENSE", "This work is licensed under CC BY 4.0."), *((path, text) for path, (text, _) in headers.items())]
    found = {r.path: (r.license, r.inherited_from) for r in licenses.license_of_files(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found.pop("LICENSE") == ("CC-BY-4.0", None)
    assert found == {path: (name or "CC-BY-4.0", None if name else "") for path, (_, name) in headers.items()}


def test_versions_and_clauses_of_licences_are_told_apart(spark):
    gnu = (
        " * This {kind} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {name} License\n"
        " * as published by the Free Software Foundation; either version {version}\n * of the License, or (at your option) any later version.\n"
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
        "1. Redistributions of source code must retain the above copyright notice.\n2. Redistributions in binary form must reproduce the above copyright notice.\n"
    )
    clause = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products\nderived from this software.\n"
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.\n"
    files = {
        "gpl2": (gnu.format(kind="program", name="General Public", version="2"), "GPL-2.0"),
        "gpl3": (gnu.format(kind="program", name="General Public", version="3"), "GPL-3.0"),
        "lgpl": (gnu.format(kind="library", name="Lesser General Public", version="2.1"), "LGPL-2.1"),
        "bsd2": (bsd, "BSD-2-Clause"),
        "bsd3": (bsd + clause, "BSD-3-Clause"),
        "isc": (isc, "ISC"),
        **{name: (f"// SPDX-License-Identifier: {name}\ncode", name.removesuffix("-only")) for name in ("GPL-2.0-only", "BSD-2-Clause", "ISC", "MIT", "LGPL-2.1-only")},
        "long": ("code line\n" * 50_000 + "Released under the MIT License.", "MIT"),
    }
    rows = [(path, text) for path, (text, _) in files.items()]
    found = {r.path: r.license for r in licenses.license_of_files(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {path: name for path, (_, name) in files.items()}


def test_windows_keep_the_budget_and_give_all_turns_back(spark):
    control = "a &amp; <|end|>\n</s> [INST] &lt;| <|turn|>user\nx"
    talk = [("system", "be brief")] + [("user" if i % 2 else "assistant", f"turn {i} " + "word " * (i * 7 % 40)) for i in range(1, 30)]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(talk)]
    rows += [(2, 0, "user", control), (2, 1, "assistant", control), (3, 0, "assistant", None), (4, None, None, "x"), (4, 1, "a\nb", "")]
    rows += [(5, 0, "user", "long " * 500), (5, 1, "assistant", "long " * 500), (5, 1, "assistant", "long " * 500), (None, 0, "assistant", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit(7))
    windows = chat.format_conversations(turns, budget=120)
    assert not python_plan(windows)
    first = sorted((r for r in windows.collect() if r.conv_id == 1), key=lambda r: r.window)
    assert len(first) > 3 and all(r.formatted.startswith("<|turn|>system\nbe brief<|end|>") for r in first)
    assert all(r.context_turns >= 1 for r in first[1:])
    digests = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2, 3, 4, 5, None):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        got = digests[conv]
        assert (got.n_turns, got.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (got.loss_chars, got.loss_sha256) == (len(learned), sha(learned))
    assert chat.conversation_digests(chat.format_conversations(turns.where("false"))).count() == 0


def test_windows_keep_the_budget_of_real_tokens(spark):
    tokenizer = Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))
    texts = {  # made-up turns
        "en": "The committee didn't reach any agreement about extraordinary circumstances yesterday, at 10:45. ",
        "zh": "今天的天气非常好，我们去公园散步吧。",
        "short": "ok",
        "code": "for (i = 0; i < n; i++) {\n\t\tx[i] += 1;\n}\n\n",
    }
    rows = [(name, i, "assistant" if i % 2 else "user", text * (1 if name == "short" else 1 + i % 7)) for name, text in texts.items() for i in range(400)]
    rows += [("en", -1, "system", "Be brief. " * 20)]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")).collect()
    sizes = {}
    for w in windows:
        sizes.setdefault(w.conv_id, []).append(len(tokenizer.encode(w.formatted, add_special_tokens=False)))
    assert sizes.keys() == texts.keys() and any(w.context_turns == 2 for w in windows)
    assert max(max(own) for own in sizes.values()) <= chat.BUDGET
    assert all(sum(own) / len(own) >= 0.4 * chat.BUDGET for own in sizes.values())


def test_a_conversation_of_many_turns(spark):
    rows = spark.range(10_000).selectExpr("1 AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('word ', id) AS text")
    started = time.monotonic()
    found = chat.conversation_digests(chat.format_conversations(rows)).collect()
    assert [(r.n_turns, r.loss_chars) for r in found] == [(10_000, sum(len(f"word {i}") for i in range(1, 10_000, 2)))]
    assert time.monotonic() - started < 60

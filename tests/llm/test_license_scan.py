from lanewise.llm.license_scan import scan_licenses, template_bigrams
from lanewise.llm.license_texts import FULL_TEXTS
from tests.llm.samples import documents, frame


def test_notices_are_found_by_line(spark):
    # Texts made up around customary notices.
    rows = [
        *documents(8, 30),
        (900, "Some words.\nreleased under the  MIT license!\nMore words.", "", ""),
        (901, "Licensed under the Apache License, Version 2.0.", "", ""),
        (902, "This work is licensed under the GNU General Public License, version 3.\nLicensed under CC BY-NC 4.0.", "", ""),
        (903, "This nice work is licensed under the GNU General Public License, version 3.", "", ""),
        (904, "The license of the bus was released under the bridge.", "", ""),
        (905, "Released under\nthe MIT License.", "", ""),
    ]
    found = sorted((r.doc_id, r.line, r.license_id) for r in scan_licenses(frame(spark, rows)).collect())
    assert found == [(900, 2, "MIT"), (901, 1, "Apache-2.0"), (902, 1, "GPL-3.0-only"), (902, 2, "CC-BY-NC-4.0"), (903, 1, "GPL-3.0-only"), (905, 0, "MIT")]


def test_scores_equal_the_dice_coefficient(spark):
    text = "one two three four five six"
    templates = (("A", "one two three four five six seven"), ("B", "one two three"), ("C", "six five"))
    row = scan_licenses(frame(spark, [(1, text, "", "")]), templates, threshold=0.5).first()
    a, b = set(template_bigrams(text)), set(template_bigrams(templates[0][1]))
    assert row.license_id == "A" and row.dice == 2 * len(a & b) / (len(a) + len(b))


def test_empty_table(spark):
    assert scan_licenses(frame(spark, [])).count() == 0


def test_notices_are_found_within_other_text(spark):
    # Texts made up around customary notices.
    filler = "plain words of no meaning go on " * 20
    rows = [
        (1, "Unless stated otherwise, this text is released under the MIT License.", "", ""),
        (2, f"{filler}\n{filler}Licensed under the Apache License, Version 2.0. {filler}", "", ""),
        (3, f"First line.\n{filler}This work is licensed under the GNU\nGeneral Public License, version 3. {filler}", "", ""),
        (4, f"Released under the MIT License. Released under the MIT License.{filler}", "", ""),
        (5, "under the the mit under the under the " * 50, "", ""),
        (6, "one two three four five released under some the MIT license", "", ""),
    ]
    found = sorted(tuple(r) for r in scan_licenses(frame(spark, rows)).collect())
    assert found == [
        (1, 1, "MIT", 1.0, "released under the MIT License."),
        (2, 2, "Apache-2.0", 1.0, "Licensed under the Apache License, Version 2.0."),
        (3, 0, "GPL-3.0-only", 1.0, "This work is licensed under the GNU\nGeneral Public License, version 3."),
        (4, 1, "MIT", 1.0, "Released under the MIT License."),
        (4, 1, "MIT", 1.0, "Released under the MIT License."),
    ]


def test_standard_texts_and_headers_are_found_within_documents(spark):
    # Documents made up around standard licence texts.
    full = {license_id: " ".join(text.split()) for license_id, text in FULL_TEXTS}
    header = """This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version."""
    shared = "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."
    texts = [*full.values(), full["MIT"].replace("Software", "Program") + " Copyright (c) somebody. " + full["MIT"], header, shared]
    rows = [(i, f"A paragraph before it.\n\n{text}\n\nAnother paragraph after it.", "", "") for i, text in enumerate(texts)]
    found = sorted((r.doc_id, r.license_id) for r in scan_licenses(frame(spark, rows)).collect())
    n = len(full)
    assert found == [*enumerate(full), (n, "MIT"), (n, "MIT"), (n + 1, "GPL-2.0-or-later"), (n + 2, "CC-BY-NC-4.0")]

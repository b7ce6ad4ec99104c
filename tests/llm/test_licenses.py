"""License notices against a plain scan of every block, on small texts."""

import re
import time

from kestrel.llm.licenses import NOTICES, PHRASES, Template, document_licenses, license_notices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_notices(text, templates, contained=90):
    words, step = plain_words(text), max(len(t.words) for t in templates)
    found = []
    for start in range(0, len(words), step):
        block = words[start : start + 2 * step]
        for t in templates:
            own = set(t.words)
            shared = len(own & set(block))
            if t.in_order:
                found += [(t.label, True, start + i, start + i + len(t.words), 1.0)
                          for i in range(step) if block[i : i + len(t.words)] == t.words]
            elif 100 * shared >= contained * len(own):
                found.append((t.label, False, start, start + len(block), shared / len(own)))
    return sorted(found)


def notices(spark, texts, templates=PHRASES + NOTICES, contained=90):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = license_notices(docs, templates, contained).collect()
    return {r.doc_id: (r.n_words, sorted(tuple(n) for n in r.notices)) for r in rows}


def test_every_block_with_enough_of_a_template_is_found(spark):
    mit = next(t.text for t in NOTICES if t.label == "mit" and len(t.words) > 10)
    filler = "the of this work is under license version a public to permission software any free " * 4
    texts = [
        "Licensed under the Apache License, Version 2.0.", "ALL RIGHTS RESERVED. all rights reserved", "cc by cc-by CC BY-NC 4.0",
        mit, mit.replace("copy", "").replace("charge", ""), mit.replace("copy", ""), f"{filler}{mit} {filler}",
        filler * 9 + "General Public\nLicense " * 3 + filler, "", None, " \t", "Łicense général 日本 cc by", "x " * 40 + mit,
        "general public", "license general public license", *(f"{'y ' * i}all rights reserved, cc by" for i in range(15, 27)),
    ]
    found = notices(spark, texts)
    assert found == {i: (len(plain_words(t)), plain_notices(t, PHRASES + NOTICES)) for i, t in enumerate(texts)}
    assert found[5][1] and not found[4][1]


def test_filters_lose_nothing_at_any_threshold(spark):
    templates = [Template("a", "one two three four five six"), Template("b", "two two seven"), Template("c", "six seven", in_order=True)]
    numbers = "one two three four five six seven eight nine ten".split()
    texts = [" ".join(numbers[(i * j * j + i) % 10] for j in range(i % 31)) for i in range(60)]
    for contained in (34, 50, 67, 100):
        assert notices(spark, texts, templates, contained) == {
            i: (len(plain_words(t)), plain_notices(t, templates, contained)) for i, t in enumerate(texts)}


def test_rows_keep_their_columns_and_repeats(spark):
    docs = spark.createDataFrame([(1, "cc by", "x"), (1, "cc by", "x"), (None, "no", None)], "doc_id long, text string, notices string")
    found = license_notices(docs)
    assert found.columns == ["doc_id", "text", "n_words", "notices"] and found.count() == 3
    assert license_notices(docs.limit(0)).count() == 0


def test_a_very_long_text_takes_time_in_proportion(spark):
    text = "plain words of no license at all " * 150_000 + "all rights reserved"
    begun = time.time()
    found = notices(spark, [text])[0]
    assert found[0] == 1_050_003 and found[1] == [("reserved", True, 1_050_000, 1_050_003, 1.0)]
    assert time.time() - begun < 60


def test_counts_and_labels_of_documents(spark, tmp_path):
    docs = spark.createDataFrame([
        (1, "All rights reserved. Licensed under CC BY-NC 4.0. x " + "all rights reserved " * 2), (2, None), (3, "nothing here"),
    ], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in document_licenses(spark, str(tmp_path)).collect()}
    assert found[1] == (17, 4, 0, 14, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0)
    assert found[2] == (0, 0, None, None, "", "", 0.0) and found[3] == (2, 0, None, None, "", "", 0.0)

"""Fill-in-the-middle texts against a plain version with a regular expression."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.llm.fill_middle import WideCharacters, fill_in_middle, restored_text

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

#: Made up for the test: scripts of one to four bytes, odd white space, marks.
TEXTS = [
    None, "", " ", "\n\t ", "one", " one two ", "été à la плавни 漢字 和 😀😀 end", "a b c d\x1ce", "tail \x0b\x0c",
    "holds <P> itself", "<S>", "almost <P or <", "\x00 nul \x00", "word " * 50_000, "😀 " * 20_000, "x" * 300_000,
]


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    tokens = TOKEN.findall(text)
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", text, None, None
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [(i, TEXTS[i % len(TEXTS)], 1) for i in range(12 * len(TEXTS))] + [(None, "no id here", 1), (3, "same id", 1)]


def test_texts_equal_the_plain_version_and_come_back_whole(spark, rows):
    """Extra columns named like results do no harm."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").withColumn("output", F.lit("x"))
    made = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form")))
    found = [tuple(r) for r in made.collect()]
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    order = lambda r: (r[0] is None, r[0], r[1:3])
    assert sorted(found, key=order) == sorted([(i, *expected(i, t), t or "") for i, t, _ in rows], key=order)
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_byte_positions_become_code_points():
    text = "aé漢😀b" * 3 + "plain ascii" + "é"
    wide = WideCharacters(np.frombuffer(text.encode(), np.uint8))
    starts = np.array([len(text[:k].encode()) for k in range(len(text) + 1)])
    assert wide.points(starts).tolist() == list(range(len(text) + 1))

"""Fill-in-the-middle training texts.

A text is cut in two places into prefix, middle and suffix, and written with
the middle last, so that a model learns to fill a gap from both sides.  Cuts
fall between tokens, found as positions in the text's bytes.  An index of the
characters of more than one byte, usually few, turns byte positions into
code-point positions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.tables import read_table, text_udf

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that are rearranged, and of these that start with the suffix.
REARRANGED_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80
SEED = 42

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class WideCharacters:
    """Where a UTF-8 text has characters of more than one byte, and how many
    bytes more than one each takes.  Between them both kinds of position run
    in step."""

    def __init__(self, codes: np.ndarray):
        self.at_byte = np.flatnonzero(codes >= 0xC0)
        lead = codes[self.at_byte]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(excess)])

    def points(self, byte: np.ndarray | int) -> np.ndarray:
        """Code points before the byte positions, which start a character."""
        return byte - self.excess[np.searchsorted(self.at_byte, byte)]


def token_ends(codes: np.ndarray) -> np.ndarray:
    """Byte positions where the tokens of a UTF-8 text end.

    A token is a word (anything but ASCII white space) with the white space
    before it; white space at the end of the text is a token of its own."""
    space = IS_SPACE[codes]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(codes)) if len(codes) else ends


def rearranged(
    text: str, draws: list[int], rearranged_percent: int, suffix_first_percent: int
) -> tuple[int, str, str, int | None, int | None]:
    """Tokens, form, output, and code points of prefix and middle of ``text``,
    for four random numbers."""
    codes = np.frombuffer(text.encode("utf-8"), np.uint8)
    ends = np.concatenate([[0], token_ends(codes)])
    n = len(ends) - 1
    if not text or draws[2] % 100 >= rearranged_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", text, None, None
    first, second = sorted(draw % (n + 1) for draw in draws[:2])
    a, b = (int(x) for x in WideCharacters(codes).points(ends[[first, second]]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first_percent:
        return n, "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", a, b - a
    return n, "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", a, b - a


def fill_in_middle(
    docs: DataFrame,
    rearranged_percent: int = REARRANGED_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Fill-in-the-middle form of every text.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``n`` (tokens
    that the text can be cut between), ``form``, ``output``, and
    ``prefix_chars`` and ``middle_chars`` (code points).  The form is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``,
    the text as it is, without character counts.  All choices follow from
    ``seed`` and ``doc_id``, so reruns agree and rows of equal id are cut by
    the same numbers.

    A null text is an empty one.  An empty text, or one that holds a mark
    itself, stays plain.  A null id counts as an empty one.  Texts of any
    length are cut whole; other columns are ignored; an empty table gives an
    empty one.
    """

    @text_udf("n long, form string, output string, prefix_chars long, middle_chars long")
    def rearrange(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for ids, texts in batches:
            rows = []
            for doc_id, text in zip(ids, texts, strict=True):
                digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
                draws = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
                rows.append(rearranged(text, draws, rearranged_percent, suffix_first_percent))
            found = pd.DataFrame(rows, columns=["n", "form", "output", "prefix_chars", "middle_chars"])
            yield found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    text_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    found = rearrange(text_id, F.coalesce("text", F.lit("")))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made of."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def gapped_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form, sizes and digests of the fill-in-the-middle text of every
    document, and the digest of the text restored from it."""
    made = fill_in_middle(read_table(spark, source_dir, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )

"""Small documents made up for the tests: ordinary, odd, long, repeated and empty ones."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Columns clash on purpose with names that operators use inside.
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, size int, row string, words int"


def texts() -> list[str | None]:
    rng = random.Random(7)
    stock = ["the", "and", "of", "Thing", "über", "naïve", "x1", "words,", "end.", "漢字", "😀", "a" * 30]
    made = [" ".join(rng.choices(stock, k=rng.randint(1, 120))) for _ in range(60)]
    made += [None, "", " ", "\n\t ", "one", "one two", "ONE two", "▁ a▁b", "  two  spaces ", "a b　c", "\0 null",
             "line one\nline one\nline two\n\nline one", "# * $ % & | < >", "</s> <s> <0x0A>", "x" * 3000,
             "same words again and again " * 40, "long " * 30_000, " ".join(rng.choices(stock, k=20_000))]
    return made + made[:5] + [made[0] + " more"]


def documents(spark):
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 5}" if i % 3 else "s0", "en" if i % 2 else None, len(t or ""), 1, "r", 2)
            for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")

"""Small made-up corpora for the tests, with odd rows, and plain ways to read their words."""

from __future__ import annotations

import random
import re

SPACED = r"[^\x20\x09-\x0D]+"
_SYLLABLES = "ba de fi go lu ma ne po ri su ta vo ékä ß".split()


def words(text: str | None) -> list[str]:
    return re.findall(SPACED, text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def odd_texts(seed: int = 7) -> list[str | None]:
    """Texts with copies, edited copies, shared passages, a long one, empty ones and nulls."""
    rng = random.Random(seed)
    base = [prose(rng, n) for n in (3, 20, 60, 60, 200, 4000)]
    shared = prose(rng, 45)
    edited = base[4].split(" ")
    edited[100] = "changed"
    return [*base, base[1], base[2].upper(), " ".join(edited), f"{base[3]}\n{shared}", f"{shared}\t {base[2]}",
            f"{shared} {shared}", None, None, "", " \n\t ", "one", "one", "é ä  x", base[4]]


def documents(spark, texts=None, **extra):
    """A ``documents`` table; ``extra`` adds columns that hold one value."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None) for i, t in enumerate(odd_texts() if texts is None else texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    from pyspark.sql import functions as F
    return df.select("*", *[F.lit(v).alias(k) for k, v in extra.items()])

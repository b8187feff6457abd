"""Small corpora, all made up for the tests, with the odd rows operators must bear."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, part int, start string"


def sentence(rng: random.Random, words: int) -> str:
    parts = ["ba", "co", "di", "fu", "le", "mo", "na", "pi", "ro", "se", "tu", "va"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def texts(seed: int = 1) -> list[str | None]:
    """Nulls, blanks, copies, near copies of every size, shared passages and one very long text."""
    rng = random.Random(seed)
    found: list[str | None] = [None, "", " \n\t", "a", "one two three", "ONE two three", "é ß 日本 😀 x"]
    for words in (4, 9, 12, 15, 17, 40, 200):
        base = sentence(rng, words).split()
        for edits in (0, 0, 1, 2, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = sentence(rng, 1)
            found.append(" ".join(copy))
        found += [" ".join(base[1:]), " ".join([*base, "extra"])]
    passage = sentence(rng, 60)
    found += [f"{sentence(rng, 30)}\n{passage}\n{sentence(rng, 20)}" for _ in range(5)]
    found.append(sentence(rng, 30_000))
    return found


def table(spark, rows: list[str | None]):
    """Documents with further columns whose names clash with the operators' own."""
    data = [(3 * k, t, "xx", "s", len(t or ""), "clash", 1, "clash") for k, t in enumerate(rows)]
    random.Random(2).shuffle(data)
    return spark.createDataFrame(data, SCHEMA)

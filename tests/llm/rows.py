"""Made-up documents for the tests: nulls, empties, repeats, near copies, odd characters."""

import random

SCHEMA = "doc_id long, text string, source string, size string, node string, component string"


def documents() -> list[tuple]:
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=draw.randrange(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    base = prose(120)
    near = base.split()
    near[60] = "changed"
    passage = prose(90)
    texts = [
        None, "", "  \n\t ", "one", "two words", base, base, base.upper(), " ".join(near), passage, f"{prose(70)}\n{passage}\n{prose(70)}",
        f"{passage} {passage}", "spam " * 300, "a" * 1500, "### $$$ %%% " * 40, f"{prose(60)}\n{prose(60)}", prose(5000), "é ñ \U0001f600 　x\x1cy don't <|endoftext|> z",
    ]
    texts += [prose(draw.randrange(20, 90)) for _ in range(20)]
    # Columns named like ones the operators use inside; a source and an id may be null.
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 3}", "big", "n", "c") for i, text in enumerate(texts)]
    return [*rows, rows[5], (None, "an id is missing here", "s1", "", "", "")]

"""Made-up texts for the corpus tests: near copies, odd white space, signs, long and empty texts."""

import random

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, n_words string, spans string"


def made_up_rows() -> list[tuple]:
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mi", "été", "zu") for b in ("ra", "to", "Ne", "ß", "x9", "li")]
    texts = [" ".join(rng.choice(words) for _ in range(n)) for n in (1, 3, 4, 30, 60, 90, 200, 4000)]
    base = texts[5].split(" ")
    for changes in range(1, 6):
        for _ in range(4):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words) + "q"
            texts.append(" ".join(copy))
    texts += [texts[4], texts[4], texts[4].upper(), texts[4].replace(" ", "\n", 9), "", "  ", None, None]
    texts += [" a  b\n\n c \t", "don't I'LL 12ab ３４ é x\x1cy \x85 z", "日本語 テキスト🙂 <|endoftext|>", "\n", "ha " * 70]
    return [(k, t, "clash", None) for k, t in enumerate(texts)] + [(None, "an id is missing here", None, None)]

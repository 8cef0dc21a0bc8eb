"""Small made-up documents for the tests, odd rows among them."""

import random

SCHEMA = "doc_id long, text string, lang string, key string, content int, n_chars int"


def documents():
    """Prose from few syllables with exact copies, near copies, shared passages, repeated
    rows, null ids, null and empty texts, one long text and columns with internal names."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("ba ke li mo nu ra sé ti".split()) for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, texts = prose(70), []
    for i in range(40):
        texts.append(prose(rng.randint(1, 160)))
        if i % 5 == 0:
            texts[-1] += "\n" + shared + " " + prose(9)
        if i % 7 == 0:
            texts.append(texts[-1])
        if i % 6 == 0:
            words = texts[-1].split(" ")
            words[len(words) // 2] = "changed"
            texts.append(" ".join(words))
    texts += [None, "", " \n ", "one", "one", "ña " * 300, prose(6000), "tab\tand  spaces\r\nend "]
    rows = [(i, t, "xx", "k", i, len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[0], None, None, None, None), (None, None, None, None, None, None)]

"""Repeated passages against a brute-force search. All texts are made up for the tests."""

import random

from feedpulse.llm.repeated_passages import MIN_WORDS, repeated_passages


def brute_force(texts):
    """Words of each text that lie in a run of MIN_WORDS found in another text's row as well."""
    split = [(t or "").encode().split() for t in texts]
    seen = {}
    for i, words in enumerate(split):
        for at in range(len(words) - MIN_WORDS + 1):
            seen.setdefault(tuple(words[at : at + MIN_WORDS]), set()).add(i)
    out = []
    for words in split:
        marked = set()
        for at in range(len(words) - MIN_WORDS + 1):
            if len(seen[tuple(words[at : at + MIN_WORDS])]) > 1:
                marked.update(range(at, at + MIN_WORDS))
        out.append(marked)
    return out


def test_shared_passages_match_brute_force(spark):
    rng = random.Random(2)
    draw = lambda n: [rng.choice("abcdefgh") + rng.choice("aeiou") * rng.randint(1, 4) + str(rng.randrange(90)) for _ in range(n)]
    passages = [draw(n) for n in (49, 50, 51, 80, 300)]
    texts = []
    for _ in range(60):
        passage = rng.choice(passages)
        texts.append(" ".join(draw(rng.randint(0, 90)) + passage + draw(rng.randint(0, 90))))
    texts += [" ".join(draw(200)) for _ in range(20)]
    # passages that end in a phrase many other texts hold, and texts that hold a shared passage twice
    phrase = draw(30)
    texts += [" ".join(draw(rng.randint(5, 60)) + phrase + draw(rng.randint(5, 60))) for _ in range(300)]
    for _ in range(12):
        passage = draw(20) + phrase
        texts += [" ".join(draw(30) + passage + draw(30)) for _ in range(2)]
        passage = draw(60)
        texts += [" ".join(passage + draw(40) + passage + draw(9)), " ".join(draw(9) + passage + draw(40))]
    texts += [texts[-1]] * 3 + [None, "", "few words", "few words", " ".join(["again"] * 300), " ".join(draw(60) * 2)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, place int")
    got = {r.doc_id: {w for s in r.spans for w in range(s.start, s.stop)} for r in repeated_passages(docs).collect()}
    expected = {i: m for i, m in enumerate(brute_force(texts)) if m}
    assert got == expected
    assert repeated_passages(docs.limit(0)).count() == 0

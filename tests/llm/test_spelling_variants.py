"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from eventlens.llm.spelling_variants import count_words, group_variants, letter_runs


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    found, forms = {}, {}
    for word, n in counts.items():
        others = [(-counts[o], o) for o in counts if near(word, o)]
        best = min(others, default=None)
        if best and -best[0] >= 10 * n:
            forms[word] = best[1]
        found[word] = len(others)
    rows = []
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.append((word, form, root, n, found[word], counts.get(form)))
    return sorted(rows, key=lambda r: r[0])


@pytest.mark.parametrize("letters,longest", [("ab", 7), ("abé", 4), ("aÿzñ", 5)])
def test_all_near_words_are_found(spark, letters, longest):
    draw = random.Random(len(letters))
    words = {"".join(draw.choice(letters) for _ in range(draw.randrange(1, longest + 1))) for _ in range(160)}
    counts = {w: draw.choice([1, 2, 2, 25, 300, 4000]) for w in sorted(words)}
    rows = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert sorted((tuple(r) for r in rows), key=lambda r: r[0]) == expected(counts)


def test_very_long_words(spark):
    long = "ab" * 40_000
    counts = {long: 2, long[:-1]: 30, "x" + long: 1, long[:500] + "c" + long[501:]: 2}
    rows = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: (r.form, r.n_near) for r in rows} == {
        long: (long[:-1], 3), long[:-1]: (None, 1), "x" + long: (None, 1), long[:500] + "c" + long[501:]: (None, 1),
    }


def test_words_are_letter_runs(spark):
    texts = ["Grösste Grösste2Strasse\nSTRASSE straße-Éternité Éternité étérnité", None, "", "short words only", "Straße naïveté"]
    docs = spark.createDataFrame([(None if i == 4 else i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, run int")
    assert {r.word: r.n for r in count_words(letter_runs(docs)).collect()} == {"grösste": 2, "strasse": 2, "Éternité": 2}
    assert group_variants(count_words(letter_runs(docs.limit(0)))).count() == 0

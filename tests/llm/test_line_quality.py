"""Line-first quality rules against a plain Python version, and on hand-made pages."""

import random
import re

from eventlens.llm.line_quality import clean_by_lines

SENTENCES = "The shop opens at nine in the morning. Bring a warm coat and good shoes!"
SHORT = "Rain is likely by noon."
MENU = "Home | News | Sport | Weather | Login"


def measures(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) the slow way."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)
    )


def test_measures_equal_a_plain_version(spark):
    draw = random.Random(3)
    pieces = ["a", "b", "c", "é#", "\U0001f600*", " ", " ", "  ", "\n", "\n\n", "\t", "\x0b", "\r\n", " ", "$%&|<>"]
    texts = [None, "", " \n ", "a " * 3000, "x" * 50_000, "a b c d e a b c d e", "\n".join(["same line"] * 40)]
    texts += ["".join(draw.choice(pieces) for _ in range(draw.randrange(120))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in clean_by_lines(docs).collect():
        expected = measures(texts[row.doc_id])
        assert tuple(row[c] for c in columns) == expected, repr(texts[row.doc_id])
        n_words, repeated = expected[0], expected[4]
        assert row.base_failed == (n_words < 10 or 100 * repeated > 20 * n_words)
        assert not (row.base_failed and row.kept)


def test_bad_lines_go_and_mostly_bad_pages_are_rejected(spark):
    pages = {
        1: f"{MENU}\n{SENTENCES}\n{SHORT}\nAll rights reserved.",
        2: f"{MENU}\n{MENU}\n{MENU} | Contact\n{SHORT}",
        3: SENTENCES,
        4: "every*** word### here$$$ ends%%% in&&& a*** few### more$$$ marks%%% than&&& needed***.",
    }
    docs = spark.createDataFrame(list(pages.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in clean_by_lines(docs).collect()}
    assert found[1].cleaned == f"{SENTENCES}\n{SHORT}" and found[1].n_removed == 2
    assert {i: r.kept for i, r in found.items()} == {1: True, 2: False, 3: True, 4: False}


def test_odd_tables(spark):
    schema = "doc_id long, text string, words string, lines int, hashes string, id int"
    rows = [(None, SENTENCES, "w", 1, None, 5), (7, None, None, None, None, None), (7, SENTENCES, "w", 1, "h", 5)]
    found = clean_by_lines(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id is None, r.n_words, r.kept, r.cleaned) for r in found) == [
        (False, 0, False, ""), (False, 15, True, SENTENCES), (True, 15, True, SENTENCES),
    ]
    assert clean_by_lines(spark.createDataFrame([], schema)).count() == 0

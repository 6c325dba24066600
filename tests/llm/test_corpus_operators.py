"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests, personal data included.
"""

import collections
import io
import os
import random
import re
import uuid
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mix_to_targets
from eventlens.llm import disclosure, hamming_search, language_id, mixing, ngram_join, piece_sampling
from eventlens.llm.components import connected_components
from eventlens.llm.line_dedup import remove_repeated_lines
from eventlens.llm.paragraph_sketch import changed_paragraphs, fingerprint, likeness, paragraph_digests
from eventlens.llm.sentence_dedup import remove_repeated_sentences, split_sentences
from eventlens.llm.zipped_warc import ZippedArchive, read_archives, write_archives

DOCS = "doc_id long, text string"


def frame(spark, rows, schema=DOCS):
    return spark.createDataFrame(rows, schema)


def words(rng, n):
    return [rng.choice("abcdefghij") + rng.choice("klmnop") + str(rng.randrange(60)) for _ in range(n)]


# ---------------------------------------------------------------- fingerprints

def test_fingerprints_recover_changed_paragraphs(spark):
    old = "\n".join(f"paragraph number {i} of the text" for i in range(40))
    new = old.replace("number 7 ", "number seven ") + "\none more"
    rows = [(old, new), (old, old), ("", None), ("a", "b" * 3000), ("x\n" * 50, "x\n" * 51)]
    got = frame(spark, rows, "a string, b string").select(
        "a", "b", fingerprint("a").alias("fa"), fingerprint("b").alias("fb")
    ).select("a", "b", likeness("fa", "fb").alias("near"), changed_paragraphs("fa", "fb").alias("c")).collect()
    for r in got:
        a, b = set(paragraph_digests(r["a"])), set(paragraph_digests(r["b"]))
        assert r["c"]["removed"] == sorted(f"{d:016x}" for d in a - b)
        assert r["c"]["added"] == sorted(f"{d:016x}" for d in b - a)
        assert r["near"] == (len(a & b) / len(a | b) if a | b else 1.0)


def test_paragraphs_that_look_like_numbered_repeats_stay_apart():
    digests = paragraph_digests("Chapter\nChapter\nChapter 2")
    assert len(set(digests)) == len(digests)


@pytest.mark.parametrize("text", ["one two three four", "one two three four five six seven eight nine ten", "海上的风很大我们明天回家", "海上的风" * 30])
def test_short_texts_share_their_unchanged_half(text):
    half = text[: len(text) // 2]
    old, new, other = (set(paragraph_digests(t)) for t in (text, half + " 另外 something else", "Nothing of this is alike"))
    assert old & new and not old & other


# ---------------------------------------------------------------- repeated passages

def test_repeated_lines_go_from_later_documents(spark):
    shared = "first shared line\nsecond shared line\n\nthird shared line\nfourth shared line"
    rows = [
        (1, f"own 1\n{shared}\nend 1"), (2, f"own 2\n{shared}\nend 2"), (3, "second shared line\nonly this"),
        (4, None), (5, ""), (6, "a\nb\nc\na\nb\nc\na\nb\nc"), (None, shared), (2, f"own 2\n{shared}\nend 2"),
    ]
    got = remove_repeated_lines(frame(spark, rows).withColumn("removed_lines", F.lit("old"))).collect()
    text = {r["doc_id"]: r["text"] for r in got}
    assert len(got) == len(rows) and text[None] == shared
    assert text[1] == rows[0][1] and text[3] == rows[2][1] and text[4] is None and text[5] == ""
    assert text[6] == "a\nb\nc"
    assert not any("shared" in r["text"] for r in got if r["doc_id"] == 2)
    assert remove_repeated_lines(frame(spark, [])).count() == 0


def test_repeated_sentences_go_from_later_documents(spark):
    passage = " ".join(f"word{i}" for i in range(60))  # no sentence ends at all
    rows = [(1, f"An opening. {passage}. An end."), (2, f"Something else! {passage}. Another end."), (3, None), (4, " ")]
    got = {r["doc_id"]: r for r in remove_repeated_sentences(frame(spark, rows)).collect()}
    assert got[1]["text"] == rows[0][1] and got[3]["text"] is None and got[4]["text"] == " "
    assert got[2]["text"] == "Something else! Another end."
    assert remove_repeated_sentences(frame(spark, [])).count() == 0


def test_repeated_menus_of_short_lines_go(spark):
    menu = "Home\nNews\nLogin\nHelp\n"
    rows = [(1, menu + "An own text."), (2, menu + "Another text.")]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_sentences(frame(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "Another text."}


def test_passages_in_mid_sentence_are_found_at_any_offset(spark):
    rng = random.Random(4)
    passage, han = " ".join(words(rng, 60)), "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(120))
    rows = [(i, " ".join([*words(rng, i), passage, *words(rng, 5)])) for i in range(20)]
    rows += [(100 + i, "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(i)) + han) for i in range(20)]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_sentences(frame(spark, rows)).collect()}
    assert got[0] == rows[0][1] and got[100] == rows[20][1]
    for i in range(1, 20):
        assert len(got[i].split()) < i + 5 + 30 and len(got[100 + i]) < i + 60


def test_sentences_give_the_text_again():
    rng = random.Random(6)
    for _ in range(300):
        text = "".join(rng.choice(["a", "Bc", " ", "  ", "\n", "\t", ". ", "!", "海", "\u3000", "x" * 40]) for _ in range(rng.randrange(80)))
        parts = split_sentences(text)
        assert "".join(parts) == (text if text.strip(" \n\t") else "") and all(p.strip(" \n\t") for p in parts)


# ---------------------------------------------------------------- nearest codes

def test_nearest_codes_equal_brute_force(spark):
    rng = random.Random(3)
    codes = {i: "".join(rng.choice("01") for _ in range(20)) for i in range(300)} | {i: "01" * 10 for i in range(300, 330)}
    rows = frame(spark, [*codes.items(), (0, codes[0]), (900, None), (901, ""), (902, "1")], "id long, code string")
    got = collections.defaultdict(list)
    for r in hamming_search.nearest_codes(rows, rows.where("id % 20 = 0"), 5).orderBy("query", "rank").collect():
        got[r["query"]].append((r["distance"], r["neighbor"]))
    for q in range(0, 330, 20):
        far = lambda i: sum(a != b for a, b in zip(codes[q], codes[i]))
        assert got[q] == sorted((far(i), i) for i in codes if i != q)[:5]
    assert 900 not in got


# ---------------------------------------------------------------- archives

def test_archives_round_trip(spark):
    rows = [(1, "u1", "<p>é</p>"), (2, "u2", "<p>é</p>"), (3, None, None), (4, "u\n4", ""), (5, "u5", "x" * 100_000), (5, "u5", "x" * 100_000)]
    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), uuid.uuid4().hex)
    listed = write_archives(frame(spark, rows, "page_id long, url string, html string"), folder)
    got = {r["page_id"]: r for r in read_archives(listed).collect()}
    assert [(i, got[i]["record_type"], got[i]["refers_to"]) for i in sorted(got)] == [
        (1, "response", None), (2, "revisit", 1), (3, "response", None), (4, "revisit", 3), (5, "response", None),
    ]
    assert got[1]["payload"].decode() == "<p>é</p>" and got[5]["payload_bytes"] == 100_000
    name = listed.first()["archive"].removeprefix("file://")
    assert zipfile.ZipFile(name).testzip() is None


def test_zip64_directory_is_read():
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as pack:
        for i in range(66_000):  # more members than the plain end record can count
            pack.writestr(zipfile.ZipInfo(f"m{i}"), b"")
        pack.writestr(zipfile.ZipInfo("last"), b"found")
    archive = ZippedArchive(raw)
    assert len(archive.members) == 66_001 and archive.read(*archive.member("last")) == b"found"


# ---------------------------------------------------------------- personal data

def test_identifiers_match_plain_patterns(spark):
    texts = [
        "a@b.co x@y@z.com .a@b.c.d-e é+1 (234) 567-8901 ip 1.2.3.4 1.2.3.256 01.002.3.4.5.6.7.8", None, "",
        "4111 1111 1111 1111 then 4111-1111-1111-1112 +123 +1234567890123456 a@b", "9" * 5000, "a.b" * 3000 + "@x.y",
        "10.0.0.1, 0.0.0.0 and 192.168.000.00 but 0.0.0.256",
    ]
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {
            "email": True, "ip": kind == "ip" and all(int(x) < 256 for x in value.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15,
        }[kind]

    found = disclosure.personal_data(frame(spark, list(enumerate(texts)))).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["doc_id"]] or ""
        expected = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [tuple(s)[:3] for s in r["identifiers"]] == expected


def test_words_that_give_an_identifier_away(spark):
    rows = [(i, f"Reach Zebedee at zeb@mail.example about order number {i}") for i in range(5)]
    rows += [(100 + i, f"Reach someone about order number {i}") for i in range(400)]
    docs = frame(spark, rows)
    found = disclosure.personal_data(docs).join(docs, "doc_id")
    text = {r[0]: r[1] for r in found.select("doc_id", disclosure.sanitised(F.col("text"), F.col("identifiers"), F.col("words"))).collect()}
    # No other text here has an "at", so it tells as much as the name.
    assert text[3] == "Reach   <email> about order number 3"
    assert text[103] == rows[8][1]


def test_short_names_near_an_identifier_of_one_text(spark):
    # Made-up name and address; the text has 50 copies.
    rows = [(i, "Reach Ann at ann@mail.example about order number 7") for i in range(50)]
    rows += [(100 + i, f"Reach someone at order number {i}, not about it") for i in range(400)]
    docs = frame(spark, rows)
    found = disclosure.personal_data(docs).join(docs, "doc_id")
    text = {r[0]: r[1] for r in found.select("doc_id", disclosure.sanitised(F.col("text"), F.col("identifiers"), F.col("words"))).collect()}
    assert {text[i] for i in range(50)} == {"Reach <general> at <email> about order number 7"}
    assert text[103] == rows[53][1]
    alone = disclosure.personal_data(frame(spark, rows[:1])).first()
    assert len(alone["identifiers"]) == 1 and alone["words"] == []


# ---------------------------------------------------------------- similar documents

def test_ngram_components_equal_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = words(rng, rng.choice([5, 12, 40, 120]))
        for _ in range(15):
            copy = base[:]
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = words(rng, 1)[0]
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one two", "One  two", "a b c d", texts[0]]
    passage = " ".join(words(rng, 60))
    texts += [passage + " " + " ".join(words(rng, 40)) for _ in range(30)]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i in range(len(sets)):
            for j in range(i):
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 85 * len(sets[i] | sets[j]) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.ngram_components(frame(spark, list(enumerate(texts))), 4, 85).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(1, 100)]
    got = dict(connected_components(frame(spark, chain + star + [(5, 5)], "a long, b long")).collect())
    assert got == {i: 0 for i in range(201)} | {1000 + i: 1000 for i in range(100)}


# ---------------------------------------------------------------- mixing

def test_rates_reach_the_targets(spark):
    rng = random.Random(1)
    topics = {"sea": ["wave", "boat", "salt"], "sky": ["cloud", "wing", "wind"]}
    rows = [(i, " ".join(rng.choice(topics["sea" if i % 4 else "sky"]) for _ in range(30))) for i in range(200)]
    rows += [(500, None), (501, "")]
    labels = frame(spark, [(i, "sea" if i % 4 else "sky") for i in range(100)] + [(7, None)], "doc_id long, domain string")
    rated, domains = mixing.mix_domains(frame(spark, rows), labels, {"sea": 1, "sky": 1}, ["doc_id"])
    got = rated.toPandas()
    shares = np.array(got["shares"].tolist())
    totals = (got["rate"] * got["tokens"]).to_numpy() @ shares
    assert domains == ["sea", "sky"] and len(got) == 202 and (got["rate"] >= 0).all()
    assert np.allclose(totals / totals.sum(), 0.5, atol=1e-3)
    named = got[got["tokens"] > 0].sort_values("doc_id")
    assert (np.array(named["shares"].tolist())[:, 1] > 0.5).tolist() == [i % 4 == 0 for i in named["doc_id"]]


@pytest.mark.parametrize("every", [2, 40])  # every so many documents are toxic
def test_clean_documents_stay_in_the_mix(spark, tmp_path, every):
    rng = random.Random(8)
    topics = {0: ["wave", "boat", "salt", "wind"], 1: ["mud", "boat", "slag", "wind"]}
    toxic = lambda i: int(i % every == 0)
    docs = frame(spark, [(i, " ".join(rng.choice(topics[toxic(i)]) for _ in range(30))) for i in range(400)])
    labels = frame(spark, [(i, 1, toxic(i)) for i in range(400)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    taken = collections.Counter(r["doc_id"] for r in mix_to_targets(spark, docs, str(tmp_path)).collect())
    assert all(taken[i] <= 1 if toxic(i) else taken[i] >= 1 for i in range(400))
    assert sum(n for i, n in taken.items() if toxic(i)) < 0.06 * sum(taken.values())


# ---------------------------------------------------------------- language

def test_language_on_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["sch", "ung", "ver", "ein"], "xc": ["é", "eau", "oi", "ç"]}
    make = lambda lang: " ".join("".join(rng.choice(parts[lang]) for _ in range(3)) for _ in range(30))
    rows = [(i, make(lang := list(parts)[i % 3]), lang) for i in range(240)]
    rows += [(900, None, "xa"), (901, "123 !", "xb"), (902, "", None)]
    docs = frame(spark, rows, "doc_id long, text string, lang string").withColumn("score", F.lit("old"))
    got = {r["doc_id"]: r for r in language_id.identify_language(docs, docs.where("doc_id < 120")).collect()}
    assert np.mean([got[i]["lang_pred"] == got[i]["lang"] for i in range(120, 240)]) > 0.97
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (900, 901, 902))


def test_gradients_of_the_network():
    rng = np.random.default_rng(0)
    model = language_id.ByteTagger.fresh(["a", "b"], 3, rng)
    strips, target, weight = rng.integers(97, 100, (6, 4)), np.array([0, 1, 1, 0]), np.ones((6, 4), dtype=np.float32)
    loss = lambda: -np.log(model.label(strips)[:, target, np.arange(4)]).mean()
    for value, slope in zip(model.parameters(), model.gradients(strips, target, weight)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value[at] += 1e-2
        up = loss()
        value[at] -= 2e-2
        assert abs((up - loss()) / 2e-2 - slope[at]) < 2e-3
        value[at] += 1e-2


# ---------------------------------------------------------------- pieces

def test_sampled_pieces_decode_and_differ(spark):
    texts = ["The sea, the  sea!\n", "", None, "▁ a▁b", "漢字 é 😀", "a" * 3000, "x"]
    got = piece_sampling.sample_segmentations(frame(spark, list(enumerate(texts))), k=3).collect()
    by = collections.defaultdict(list)
    for r in sorted(got, key=lambda r: r["sample"]):
        by[r["doc_id"]].append(r)
    model = piece_sampling.PieceModel.load()
    for i, text in enumerate(texts):
        assert len({tuple(r["pieces"]) for r in by[i]}) == len(by[i])
        assert bool(by[i]) == (text is not None)
        assert all(model.decode(r["pieces"]) == text and r["round_trip"] for r in by[i])
        values = [r["perturbed"] for r in by[i]]
        assert values == sorted(values, reverse=True)
    assert len(by[0]) == 3 and len(by[1]) == 1


@pytest.mark.parametrize("seed", [1, 2])
def test_inclusion_follows_the_probabilities(seed):
    import pandas as pd

    model, runs = piece_sampling.PieceModel.load(), 3000
    text = "the sea"
    rows = piece_sampling._encoded([text] * runs, np.arange(runs) * 7919 + seed, pd.Series(range(runs)), 2, model)
    chance = {tuple(p): np.exp(x) for p, x in zip(rows["pieces"], rows["log_probability"])}
    seen = collections.Counter(map(tuple, rows["pieces"]))
    for pieces, p in chance.items():
        expected = p + sum(q * p / (1 - q) for other, q in chance.items() if other != pieces)
        assert abs(seen[pieces] / runs - expected) < 0.04

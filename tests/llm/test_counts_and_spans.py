"""Quality rules and personal data against plain Python."""

import random
import re
import time
from collections import Counter

from tests.llm.helpers import WORD, documents, prose
from wordtide.llm import personal_data, quality_rules

ENGLISH = "The aim of the plan is to give a part of the land and the house in it to the town for that reason. "


def test_quality_counts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "one", "a a a a", "x y z x y z", "a#b $c\n\na#b $c\n a b", *(prose(rng, n, 8) for n in (3, 49, 50, 300))]
    rows = quality_rules.judge(documents(spark, *texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert row["base_failed"] == (len(words) < 50 or len(repeated) * 2 > len(words))


def test_prose_is_kept_and_symbols_are_not(spark):
    rng = random.Random(2)
    clean = " ".join(rng.sample(ENGLISH.split() * 8, 160))
    rows = {r["doc_id"]: r["kept"] for r in quality_rules.judge(documents(spark, clean, " ".join(w + "***$$$" for w in clean.split()))).collect()}
    assert rows == {0: True, 1: False}


def test_long_text_without_common_words_is_not_kept(spark):
    rng = random.Random(6)
    listed = " ".join("".join(rng.choice("aeinorstl") for _ in range(6)) for _ in range(200))
    row = quality_rules.judge(documents(spark, listed)).first()
    assert not row["kept"] and not row["base_failed"] and row["class_distance"] < quality_rules.MOST_CLASS_DISTANCE


def test_references_are_learned_by_language_whatever_one_copied_text_says(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(ENGLISH.split(), k=200)) for _ in range(80)]
    docs = documents(spark, *texts, *["offer | " * 100] * 40, None, "")
    odd = docs.where("doc_id = 1").selectExpr("doc_id", "text", "'xx' as lang", "source", "n_chars")
    learned = quality_rules.learn_references(docs.union(odd))
    assert set(learned) == set(quality_rules.PRINTED) and learned["de"] == quality_rules.PRINTED["de"]
    total = sum(len(x.split()) for x in texts)
    counts = Counter(w for x in texts for w in x.split())
    assert len(learned["en"].words) == 10 and next(iter(learned["en"].words)) == "the" and "offer" not in learned["en"].words
    assert all(abs(share - counts[w] / total) < 0.02 for w, share in learned["en"].words.items())
    assert abs(sum(learned["en"].classes) - 1) < 1e-9 and learned["en"].classes[5] == 0
    assert all(r["kept"] or r["base_failed"] for r in quality_rules.judge(docs.where("doc_id < 80"), references=learned).collect())
    assert quality_rules.learn_references(docs.limit(0)) == quality_rules.PRINTED


def test_empty_table_and_clashing_columns(spark):
    docs = documents(spark, "a").selectExpr("*", "1 as kept", "2 as spans", "3 as n_words")
    assert quality_rules.judge(docs).count() == 1
    assert personal_data.find(docs).count() == 1
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_personal_data_is_found_and_redacted(spark):
    # All of this is made up for the test.
    texts = [
        "é mail a.b@x.org, or c@d.e_f@g.hi now",
        "ip 10.0.0.255 not 10.0.0.256 card 4539 1488 0343 6467 not 4539148803436468",
        "call +1 (212) 555-0100 today",
        'api token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" end',
        "nothing 12 here",
        None,
    ]
    rows = {r["doc_id"]: r for r in personal_data.find(documents(spark, *texts)).collect()}
    found = {i: [(personal_data.KINDS[s["kind"]], s["value"]) for s in r["strict"]] for i, r in rows.items()}
    assert found[0] == [("email", "a.b@x.org"), ("email", "c@d.e"), ("email", "_f@g.hi")]
    assert found[1] == [("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467")]
    assert found[2] == [("phone", "+1 (212) 555-0100")]
    assert found[4] == found[5] == []
    assert all(texts[i][s["start"] : s["end"]] == s["value"] for i, r in rows.items() for s in r["spans"])
    frame = personal_data.find(documents(spark, *texts))
    clean = {r[0]: r[1] for r in frame.select("doc_id", personal_data.redact(frame["text"], frame["spans"])).collect()}
    assert clean[2] == "call [PHONE] today"
    assert "9f8e7d" not in clean[3]
    assert clean[4] == texts[4] and clean[5] is None


def strict_spans(text):
    """Spans of the strict patterns by plain Python."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(int(x) if i % 2 == 0 else sum(divmod(2 * int(x), 10)) for i, x in enumerate(reversed(d))) % 10 == 0
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9](?:[ -]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), kind, m.end(), m[0]) for kind, (pattern, check) in enumerate(rules) for m in re.finditer(pattern, text) if check(m[0]))


def test_strict_spans_equal_plain_python(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "PIECE", personal_data.PIECE.replace("4000", "20"))  # many cuts in short texts
    # Made up for the test.
    rng = random.Random(9)
    parts = ["a", "é", "x1", "me@b.co", "@", ".", "-", " ", " ", " ", "\n", "+1", "212", "555-0100", "(", ")", "10.0.0.1", "4539 1488 0343 6467", "4539148803436467", "0", "7 7", "call"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(1500)]
    rows = personal_data.find(documents(spark, *texts)).select("doc_id", "strict", "spans", "redacted").collect()
    for row in rows:
        text = texts[row["doc_id"]]
        assert [tuple(s) for s in row["strict"]] == strict_spans(text), text
        assert all(text[s["start"] : s["end"]] == s["value"] for s in row["spans"])
        assert (row["redacted"] == text) == (not row["spans"])


def test_time_grows_with_the_length(spark):
    # A contact list made up for the test.
    rng = random.Random(10)
    line = lambda: f"w{rng.randrange(9999)}@example.org call +1 212 555 {rng.randrange(1000, 9999)} or (212) 555-{rng.randrange(1000, 9999)}\n"
    text = "".join(line() for _ in range(60_000))
    started = time.monotonic()
    row = personal_data.find(documents(spark, text)).selectExpr("size(strict) n", "length(redacted) left", "strict[100000].start at").first()
    assert row["n"] == 120_000 and row["left"] < len(text) and text[row["at"] :].startswith(("w", "+1"))
    assert time.monotonic() - started < 60


def redacted(spark, *texts):
    frame = personal_data.find(documents(spark, *texts))
    return [r[0] for r in frame.orderBy("doc_id").select(personal_data.redact(frame["text"], frame["spans"])).collect()]


def test_long_credentials_are_redacted_whole(spark):
    # Made up for the test.
    rng = random.Random(3)
    token = "".join(rng.choice("0123456789abcdefABCDEFxyz") for _ in range(900))
    assert redacted(spark, f'api token = "{token}" end') == ['api [SECRET]" end']


def test_credentials_around_other_personal_data_are_redacted_whole(spark):
    # Made up for the test.
    texts = ["the password=abc!9f8e7d6c5b4a@host.example.com end", "my token=9f8e7dxyz/10.0.0.255/c5b4a39281 end", "card 4539 1488 0343 6467 end"]
    assert redacted(spark, *texts) == ["the [SECRET] end", "my [SECRET] end", "card [CARD] end"]

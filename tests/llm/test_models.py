"""Classifiers and detectors on texts made up by the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from lakeaudit.llm import labelled, personal, quality, secrets, toxicity

WORDS = "river stone market evening winter paper garden letter window morning table road silver".split()
# Mild stand-ins for insults.
INSULTS = ("blockhead", "nitwit", "dunderhead")


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) + rng.choice(["", "s", ",", "."]) for _ in range(n)]


def test_toxicity_on_held_out_texts_and_misspellings(spark):
    rng = random.Random(1)
    texts = []
    for i in range(600):
        words = prose(rng, rng.randint(5, 200))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        texts.append((i, " ".join(words), int(i % 4 == 0)))
    extra = [(900, "you blokhead, the river", None), (901, None, None), (902, "", None), (903, "the river market", None)]
    docs = spark.createDataFrame(texts + extra, "doc_id bigint, text string, score int")
    labels = docs.selectExpr("doc_id", "score AS toxic")
    got = {r.doc_id: r for r in toxicity.score_documents(docs, labels).collect()}
    held = [(got[i].predicted, y) for i, _, y in texts if got[i].held_out]
    assert len(held) > 80 and np.mean([p == y for p, y in held]) > 0.95
    assert got[900].score > 10 * got[903].score and got[901].score == got[902].score < 0.5
    assert toxicity.score_documents(docs, labels.limit(0)).where("score between 0 and 1").count() == 604


def test_grades_are_ordered():
    rng = random.Random(2)
    rows = []
    for i in range(800):
        grade = i % 4
        words = [w if rng.random() < (1 + grade) / 4 else w + "##" for w in prose(rng, 60)]
        rows.append((" ".join(words), grade))
    model = quality.fit(rows[:600])
    assert (np.diff(model.thresholds) > 0).all()
    chances = np.array([model.chances(model.place(t)) for t, _ in rows[600:]])
    grades = np.array([g for _, g in rows[600:]])
    assert (np.diff(chances, axis=1) <= 0).all()
    assert np.abs(chances.sum(1) - grades).mean() < 0.4
    assert model.chances(model.place("")).max() < 1e-9
    assert quality.fit([("a b", 1)]).chances(0.0)[0] == 1.0


def test_quality_of_null_texts_and_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    model = quality.learn(docs, labels)
    assert {r.doc_id: r.accepted for r in quality.grade_documents(docs, model).collect()} == {1: True, 2: False}
    assert [r.doc_id for r in quality.sound_documents(docs, model).collect()] == [1]


def plain_secrets(text: str) -> set:
    names = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c + "?" for c in n) for n in ("password", "passwd", "secret", "token", "api_key"))
    out = {("assign", *m.span()) for m in re.finditer(rf"({names})[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m[2]) > 5}
    out |= {("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20}
    return out | {("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24}


def test_secret_patterns_on_random_text():
    rng = random.Random(3)
    parts = ["token", "API_KEY", "apikey", "Secret", "ſecret", "AKIA", "ABCDEFGH12345678", "=", ": ", '"', "'", " ", "0a1b2c3d", "deadbeef", "xyz-9", "passwd", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        assert set(secrets.pattern_spans(text)) == plain_secrets(text), text


def test_learnt_formats_find_bare_credentials():
    """Credentials made up at random: two letters, a dash, twenty digits and letters."""
    rng = random.Random(4)

    def key() -> str:
        return "zq-" + "".join(rng.choice("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ") for _ in range(20))

    texts = [f"token = {key()} and {' '.join(prose(rng, 20))} order-number-{rng.randint(10**6, 10**7)}" for _ in range(300)]
    judge = secrets.Judge(secrets.learn(texts))
    bare = key()
    base, spans = secrets.find(f"we left {bare} in order-number-1234567 here", judge)
    assert base == [] and spans == [("assign", 8, 8 + len(bare))]
    assert secrets.find("nothing", secrets.Judge(secrets.learn([]))) == ([], [])


def test_short_credentials_and_those_without_digits_are_scored():
    """Made-up passwords of nine mixed-case letters, and keys of letters only, among words."""
    rng = random.Random(14)

    def short() -> str:
        return "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ") + rng.choice("0123456789+/_=") for _ in range(5))

    def letters() -> str:
        return "".join(rng.choice("QWERTYUIOPASDFGHJKLZXCVBNM") for _ in range(14))

    for make in (short, letters):
        texts = [f"password: {make()} and {' '.join(prose(rng, 30))} lot 2019-05-{10 + i % 20}" for i in range(300)]
        judge = secrets.Judge(secrets.learn(texts))
        bare = make()
        assert secrets.find(f"the river {bare}. Then the marketplace, 2019-05-12, 1234567", judge) == ([], [("assign", 10, 10 + len(bare))])


def test_a_frequent_value_leaves_room_for_others(spark):
    """One made-up key stands in 3,000 texts, keys of another format in 60 more."""
    rng = random.Random(15)

    def key() -> str:
        return "zq-" + "".join(rng.choice("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ") for _ in range(20))

    texts = ["token=12345678901234567890"] * 3000 + [f"token = {key()} order-number-{rng.randint(10**6, 10**7)}" for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bare = key()
    assert secrets.find(f"we left {bare} here", secrets.Judge(secrets.learn_from(docs)))[1] == [("assign", 8, 8 + len(bare))]


def test_one_long_text_does_not_decide_what_is_learnt():
    """Made-up keys: 500 of one format in the first text, one of another in each later text."""
    rng = random.Random(9)
    many = " ".join(f"token={rng.randint(10**19, 10**20 - 1)}" for _ in range(500))
    keys = ["zq-" + "".join(rng.choice("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ") for _ in range(20)) for _ in range(61)]
    automata = secrets.learn([many, *[f"token = {k} order-number-{rng.randint(10**6, 10**7)}" for k in keys[1:]]])
    assert secrets.find(keys[0], secrets.Judge(automata))[1] == [("assign", 0, len(keys[0]))]
    assert sum(kind == "assign" for kind, _, _ in secrets.examples(many)) == secrets.PER_TEXT


def test_rare_formats_are_learnt_from_all_texts(spark):
    """Made-up keys and card numbers in 40 of 20,000 texts, behind one text full of other keys."""
    rng = random.Random(8)

    def key() -> str:
        return "zq-" + "".join(rng.choice("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ") for _ in range(20))

    many = " ".join(f"token={rng.randint(10**19, 10**20 - 1)}" for _ in range(500))
    rare = [f"token = {key()} card 4111 1111 1111 1111 order-number-{rng.randint(10**6, 10**7)}" for _ in range(40)]
    texts = [many, *[f"plain text {i}" for i in range(20000)], *rare]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bare = key()
    assert secrets.find(f"we left {bare} here", secrets.Judge(secrets.learn_from(docs)))[1] == [("assign", 8, 8 + len(bare))]
    chosen = labelled.sample_by_kind(docs, lambda t: [s[0] for s in personal.pattern_spans(t)] or [""], 100)
    assert set(rare) <= set(chosen) and len(chosen) <= 200


def plain_personal(text: str) -> list:
    def digits(s):
        return re.sub("[^0-9]", "", s)

    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 12 < len(digits(m[0])) < 20 and personal.passes_luhn(digits(m[0]))]
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 8 < len(digits(m[0])) < 16]


def test_personal_patterns_on_random_text():
    assert personal.passes_luhn("4111111111111111") and not personal.passes_luhn("4111111111111112")
    rng = random.Random(5)
    parts = ["a", ".", "@", "b-c", "com", "12", "255", "4111111111111111", "0", " ", "-", "+1", "(555)", "é", "%", "3.4", "007", "\n"]
    for _ in range(6000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 16)))
        assert personal.pattern_spans(text) == plain_personal(text), text


def test_span_field_learns_and_masks():
    """Made-up contact lines; plain numbers and dates are no personal data."""
    rng = random.Random(6)

    def number() -> str:
        return f"+1 ({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"

    texts = [f"call {number()} or mail user{i}@host{i}.example.org about lot {rng.randint(1, 99999)} of 2019-05-{10 + i % 20}" for i in range(300)]
    field = personal.SpanField()
    field.learn(texts)
    text = f"call {number()} or mail x@y.example.org about lot 812 of 2019-05-11"
    assert personal.mask(text, field) == "call <phone> or mail <email> about lot 812 of 2019-05-11"
    words = personal.runs(text)
    assert [s[0] for before, run in words for s in field.best(text, before, run)] == ["phone", "email"]
    # Data without blanks is split at its signs.
    record = "{" + ",".join(f'"k{i}":"v"' for i in range(30)) + f',"call":"{number().replace(" ", "")}","at":"2019-05-11","id":"x"' + "}"
    assert len(record) > 120 and any(record[a:b].startswith("+1(") for _, run in personal.runs(record) for a, b in run)
    assert personal.mask("9" * 100_000 + " @" * 1000, field).startswith("9")


def test_scans_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "mail a@b.co", "x")], "doc_id bigint, text string, spans string")
    found = {(r.doc_id, r.n_email, r.spans) for r in personal.scan_documents(docs).collect()}
    assert found == {(1, 0, ""), (None, 1, "email:5:11")}
    assert secrets.scan_documents(docs).where("spans = ''").count() == 3
    assert personal.scan_documents(docs.limit(0)).count() == secrets.scan_documents(docs.limit(0)).count() == 0

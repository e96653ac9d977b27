"""Personal data; all addresses, numbers and names are made up for the tests."""

import random
import re

from tests.llm.conftest import ODD_TEXTS, prose, table
from tierline.llm.disclosure import entities, luhn, sanitise, with_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((kind, *m.span()))
    return found


def test_entities_equal_plain_patterns():
    draw = random.Random(3)
    parts = ["a", "b.c", "@", "@@", ".", "x@y.zz", "_d@e.f", "1", "25", "256", "10.0.0.1", "+1 ", "(555) 010-", "-", " ", "é",
             "4111 1111 1111 1111", "4111111111111112", "0001.1.1.1"]
    for _ in range(5000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(12)))
        assert entities(text) == plain(text), text


def test_terms_that_always_stand_near_an_entity(spark):
    texts = [prose(s, 60) for s in range(300)]
    for s in range(6):
        texts[s] += f" {prose(s + 900, 3)} Corvello mentions and this {prose(s + 800, 2)} ann@example.org"
    for s in range(300):
        texts[s] += " and this mentions nothing"
    rows = {r.doc_id: r for r in with_personal_data(table(spark, texts)).collect()}
    for s in range(6):
        kinds = [x.kind for x in rows[s].spans]
        assert kinds[0] == "email" and "removed" in kinds
        assert "Corvello" not in rows[s].sanitised and "[EMAIL]" in rows[s].sanitised
        assert "mentions" in rows[s].sanitised
    assert all(rows[s].sanitised == texts[s] for s in range(6, 300))


def test_one_number_in_two_formats_is_one_entity(spark):
    texts = [prose(s, 60) for s in range(300)]
    for s, number in enumerate(["+1 (555) 010-0199", "+1 555 010 0199"]):
        texts[s] += f" Corvello {prose(s + 800, 2)} {number}"
    texts[2] += " Hapaxo +1 555 010 0142"
    rows = {r.doc_id: r.sanitised for r in with_personal_data(table(spark, texts)).collect()}
    assert "Corvello" not in rows[0] + rows[1]
    assert "Hapaxo [PHONE]" in rows[2]


def test_revealing_terms_go_from_all_texts(spark):
    texts = [prose(s, 60) for s in range(300)]
    for s in range(6):
        texts[s] += f" Bo Corvello {prose(s + 800, 2)} +1 555 010 0199 {prose(s + 900, 20)} é Corvello."
    texts[6] += " 日本 so said Bo Corvello, again"
    rows = {r.doc_id: r for r in with_personal_data(table(spark, texts)).collect()}
    assert not any(name in rows[s].sanitised.split() for s in range(7) for name in ("Bo", "Corvello", "Corvello.", "Corvello,"))
    assert [texts[6][x.start : x.end] for x in rows[6].spans] == ["Bo", "Corvello"]
    assert all(rows[s].sanitised == texts[s] for s in range(7, 300))


def test_one_text_that_repeats_its_number_reveals_nothing(spark):
    texts = [prose(s, 60) for s in range(300)]
    texts[0] += " Chverber +1 555 010 0142 or again +1 555 010 0142 says Chverber"
    for s in range(1, 30):
        texts[s] += " Chverber"
    # Near copies of one text: a word at the end tells them apart.
    texts += [f"{prose(999, 80)} Hapaxo +1 555 010 0177 {prose(998, 80)} copy{s}" for s in range(40)]
    rows = {r.doc_id: r for r in with_personal_data(table(spark, texts)).collect()}
    assert not any(x.kind in ("term", "removed") for r in rows.values() for x in r.spans)


def test_words_met_by_chance_stay_whatever_the_size(spark):
    for size in (200, 2000):
        texts = [prose(s, 40, 5000) for s in range(size)]
        for s in range(2):
            texts[s] += " harbour +1 555 010 0142"
        for s in range(2, 12):
            texts[s] += " harbour"
        rows = with_personal_data(table(spark, texts)).collect()
        assert all("harbour" in r.sanitised for r in rows if r.doc_id < 12)


def test_existing_columns_are_replaced(spark):
    docs = table(spark, ["a@b.cc"]).selectExpr("*", "1 as spans", "2 as sanitised")
    row = with_personal_data(docs).first()
    assert len(row) == 7 and row.sanitised == "[EMAIL]"


def test_odd_rows(spark, no_docs):
    texts = [*ODD_TEXTS, "1" * 60_000, "a@b.cc", "a." * 30_000 + "@", "日本 a@b.cc 日本"]
    rows = {r.doc_id: r for r in with_personal_data(table(spark, texts)).collect()}
    assert len(rows) == len(texts) and rows[0].sanitised is None
    assert rows[len(texts) - 1].sanitised == "日本 [EMAIL] 日本"
    assert with_personal_data(no_docs).count() == 0


def test_overlapping_spans_are_replaced_once():
    assert sanitise("0123456789", [("card", 2, 6), ("phone", 4, 8), ("removed", 9, 10)]) == "01[CARD]8"

"""Pseudonyms: valid, linked, distinct, and nothing else touched.  All personal data here is made up."""

import random
import re
import time
from datetime import date

from chairside.llm.pseudonyms import pseudonymize
from tests.llm.rows import ODD_TEXTS, documents

KEY = "test"


def valid(card):
    digits = [int(c) for c in card if c.isdigit()][::-1]
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0


def test_formats_and_links(spark):
    texts = [
        (1, "card 4111 1111 1111 1111, again 4111111111111111."), (2, "4111-1111-1111-1111"), (3, "4111111111111112 stays"),
        (4, "call +1 (212) 555-0123 or +1 212 555 0123"), (5, "from 192.0.2.7 to 192.0.2.8, not 300.1.1.1 or 1.2.3"),
        (6, "born 2001-02-28, not 2001-02-30"), (7, "Ann.Lee@example.com, ann.lee@example.com!"), (8, "2001-02-28"),
    ]
    got = {r.doc_id: r for r in pseudonymize(documents(spark, texts), KEY).collect()}
    one, two = re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4}), again (\d{16})\.", got[1].text).groups()
    assert one.replace(" ", "") == two == got[2].text.replace("-", "") != "4111111111111111" and valid(two)
    assert got[3].text == texts[2][1] and got[3].kinds == [] and got[1].kinds == ["card", "card"]
    one, two = re.fullmatch(r"call (\+1 \(\d{3}\) \d{3}-\d{4}) or (\+1 \d{3} \d{3} \d{4})", got[4].text).groups()
    assert re.sub(r"\D", "", one) == re.sub(r"\D", "", two) != "12125550123"
    one, two = re.fullmatch(r"from (\S+) to (\S+), not 300\.1\.1\.1 or 1\.2\.3", got[5].text).groups()
    assert one != two and all(0 <= int(x) < 256 for x in (one + "." + two).split("."))
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d, not 2001-02-30", got[6].text) and date.fromisoformat(got[6].text[5:15])
    assert got[6].text[5:15] == got[8].text != "2001-02-28"
    one, two = re.fullmatch(r"(\w+@mail\.invalid), (\w+@mail\.invalid)!", got[7].text).groups()
    assert one == two


def test_cards_beside_other_numbers(spark):
    card = "4111 1111 1111 1111"
    forms = ["{} 12/25", "{} 123", "77 {}", "1234 {}", "{} 1225", "{0} {0}", "{} 2001-02-28"]
    texts = [(i, form.format(card)) for i, form in enumerate([*forms, "{}"])]
    got = {r.doc_id: r for r in pseudonymize(documents(spark, texts), KEY).collect()}
    new = got[len(forms)].text
    assert new != card and valid(new)
    for i, form in enumerate(forms[:-1]):
        assert got[i].text == form.format(new) and set(got[i].kinds) == {"card"}
    assert got[6].text.startswith(new) and got[6].kinds == ["card", "date"] and "2001-02-28" not in got[6].text


def test_permutation_has_no_collisions(spark):
    texts = [(i, f"192.0.{i // 256}.{i % 256}") for i in range(1500)] + [(5000 + i, f"+1 (212) 555-{i:04}") for i in range(1500)]
    assert len({r.text for r in pseudonymize(documents(spark, texts), KEY).collect()}) == len(texts)
    other = {r.text for r in pseudonymize(documents(spark, texts[:9]), "other").collect()}
    assert not other & {r.text for r in pseudonymize(documents(spark, texts[:9]), KEY).collect()}


def test_other_texts_stay(spark):
    texts = [(i, t) for i, t in enumerate([*ODD_TEXTS, "12 apples, version 2.0", "1" * 40, "@", "a@b"])]
    table = documents(spark, texts)
    result = pseudonymize(table, KEY)
    assert sorted((r.doc_id, r.text) for r in result.collect()) == texts
    assert result.columns == [*table.columns, "kinds"]
    assert pseudonymize(documents(spark, []), KEY).count() == 0


def test_usual_telephone_and_date_forms(spark):
    forms = ["(017) 555-7713", "017-555-7713", "(212) 555-0123", "+49 30 1234567", "+44 20 7946 0958", "+33 1 23 45 67 89",
             "+62 812-3456-7890", "0812-3456-7890", "030 12345678"]
    dates = ["12/03/1985", "25/12/1985", "12.03.1985", "1985/03/12", "3/12/1985", "12-03-1985"]
    texts = [(i, f"on {t}, yes") for i, t in enumerate([*forms, *dates])]
    got = {r.doc_id: r for r in pseudonymize(documents(spark, texts), KEY).collect()}
    for i, form in enumerate([*forms, *dates]):
        new = got[i].text[3:-5]
        assert new != form and got[i].text == f"on {new}, yes" and got[i].kinds == ["phone" if i < len(forms) else "date"]
        if i < len(forms):
            assert re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", form)
    assert got[3].text[3:6] == "+49" and got[0].text[4] == "0"


def test_one_telephone_number_in_two_forms(spark):
    texts = [(1, "+1 212 555 0123"), (2, "(212) 555-0123"), (3, "+49 30 12345678"), (4, "030 12345678")]
    got = {r.doc_id: re.sub(r"\D", "", r.text) for r in pseudonymize(documents(spark, texts), KEY).collect()}
    assert got[1][1:] == got[2] and got[3][2:] == got[4][1:]


def test_lists_of_numbers_stay(spark):
    rng = random.Random(1)
    lists = [" ".join(str(rng.randrange(10**n)).zfill(n) for _ in range(100_000)) for n in (1, 2, 3, 4, 5, 7)]
    lists += [sign.join(str(k) for k in range(100_000)) for sign in (" ", "-", ", ", ".")]
    start = time.time()
    assert sorted((r.doc_id, r.text) for r in pseudonymize(documents(spark, list(enumerate(lists))), KEY).collect()) == list(enumerate(lists))
    assert time.time() - start < 60


def test_long_lists_of_cards(spark):
    cards = " ".join(["4111 1111 1111 1111"] * 5000)
    new = pseudonymize(documents(spark, [(1, cards)]), KEY).first()
    assert len(new.kinds) == 5000 and len(set(re.findall("(?:[0-9]{4} ?){4}", new.text + " "))) == 1

"""Surrogates: everything found is replaced, formats and identities hold. All personal data here is invented."""

import re

import pytest

from paysift.llm.surrogates import Surrogates, find_entities, luhn_digit, replace_personal_data

TEXTS = [
    "Write to ann.42@mail3.example.com or ANN.42@mail3.example.com, call +1 (521) 555-2373 or 521-555-2373.",
    "Card 4465758382889437, again 4465-7583-8288-9437; hosts 193.195.198.107 and 10.1.2.3.",
    "Mrs. Jane Smith met Mr SMITH and Dr Jane Smith; SSN 123-45-6789, account GB82 WEST 1234 5698 7654 32.",
    "Госпожа Анна Петрова и bob@example.org",
    "Version 3.0.0, pages 2020-2021, 12.5%, number 1234567890123456, host 999.1.1.1, at home @ noon.",
    "4465758382889437 12 apples, +1 (521) 555-2373 12 pears, 4465758382889437 4465758382889437 +1 (521) 555-2373 4465758382889437",
    "", "plain text", "filler " * 20000 + "x@y.example.com",
]


@pytest.fixture(scope="module")
def replaced(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("'k' AS kind", "text", "doc_id")
    table = replace_personal_data(docs, "secret", spans="entities")
    assert table.columns == [*docs.columns, "entities"]
    return {r.doc_id: r for r in table.collect()}


def originals(doc_id, replaced):
    return [(e.kind, TEXTS[doc_id][e.start:e.end]) for e in replaced[doc_id].entities]


def test_finds_each_kind(replaced):
    assert [k for k, _ in originals(0, replaced)] == ["email", "email", "phone", "phone"]
    assert [k for k, _ in originals(1, replaced)] == ["card", "card", "ip", "ip"]
    assert originals(2, replaced) == [("name", "Jane Smith"), ("name", "SMITH"), ("name", "Jane Smith"),
                                      ("ssn", "123-45-6789"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert [k for k, _ in originals(3, replaced)] == ["name", "email"]


def test_no_original_is_left(replaced):
    for doc_id in range(4):
        for _, value in originals(doc_id, replaced):
            assert value.lower() not in replaced[doc_id].text.lower()


def test_other_text_stays(replaced):
    for doc_id in (4, 6, 7):
        assert replaced[doc_id].text == TEXTS[doc_id] and not replaced[doc_id].entities
    assert replaced[8].text.startswith("filler " * 20000) and "y.example.com" not in replaced[8].text


def test_one_entity_has_one_surrogate_in_every_format(replaced):
    first, second = re.findall(r"\S+@\S+\.example", replaced[0].text)
    assert first.islower() and second == first.upper().replace("@" + first.upper().split("@")[1], "@" + first.split("@")[1])
    digits = [re.sub(r"\D", "", p)[-10:] for p in re.findall(r"\+1 \(\d{3}\) \d{3}-\d{4}|\d{3}-\d{3}-\d{4}(?=\.$)", replaced[0].text)]
    assert len(digits) == 2 and digits[0] == digits[1]
    cards = re.findall(r"\d{16}|\d{4}-\d{4}-\d{4}-\d{4}", replaced[1].text)
    assert cards[0] == cards[1].replace("-", "") and luhn_digit(cards[0][:-1]) == cards[0][-1]
    given, last, shouted = re.match(r"Mrs\. (\w+) (\w+) met Mr (\w+)", replaced[2].text).groups()
    assert given.endswith("a") and shouted == last.upper()
    assert re.match("Госпожа [А-Я][а-я]+а [А-Я][а-я]+ и ", replaced[3].text)


def test_neighbouring_numbers_are_told_apart(replaced):
    assert [k for k, _ in originals(5, replaced)] == ["card", "phone", "card", "card", "phone", "card"]
    assert " 12 apples, +1 (" in replaced[5].text and " 12 pears, " in replaced[5].text


def test_names_without_a_title_follow_the_titled_ones(spark):
    texts = ["Smith wrote. Mrs Jane Smith came; Smith said that Dr Jane Smith's car, Jane's, was the SMITHS' only one. A smith left.",
             "Dr Kim Lee and Mr Kim Park met Ms Lee. Kim Lee and Kim Park left; Lee@x.example.org stayed.",
             "Smith and Jane are not named here, 521-555-2373."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first, second, third = (r.text for r in replace_personal_data(docs, "secret").orderBy("doc_id").collect())
    given, last = re.search(r"Mrs (\w+a) (\w+) came", first).groups()
    assert first == (f"{last} wrote. Mrs {given} {last} came; {last} said that Dr {given} {last}'s car, {given}'s, "
                     f"was the {last.upper()}S' only one. A smith left.")
    her, lee, his, park = re.match(r"Dr (\w+a) (\w+) and Mr (\w+n) (\w+) met", second).groups()
    assert f"met Ms {lee}. {her} {lee} and {his} {park} left; " in second and "Lee" not in second
    assert third.startswith("Smith and Jane are")
    assert [e.text for e in find_entities("Mr Kılıç came. KILIÇ left, and Mr X. X stays.")] == ["Kılıç", "KILIÇ", "X"]


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_numbers_never_meet(length):
    every = [f"{k:0{length}}" for k in range(10 ** length)]
    assert sorted(Surrogates("k").digits(d, "phone") for d in every) == every


def test_words_grow_until_all_differ(spark, monkeypatch):
    monkeypatch.setattr("paysift.llm.surrogates.SYLLABLES", 1)
    monkeypatch.setattr("paysift.llm.surrogates.Surrogates.__init__.__defaults__", (1,))
    rows = [(k, f"user{k}@example.com") for k in range(300)]
    texts = [r.text for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()]
    assert len(set(texts)) == 300


def test_keys_nulls_and_empty_tables(spark):
    nothing = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert replace_personal_data(nothing, "a").first().text is None
    docs = spark.createDataFrame([(1, "a@b.example.com"), (1, "a@b.example.com")], "doc_id long, text string")
    one, two = ([r.text for r in replace_personal_data(docs, key).collect()] for key in ("a", "b"))
    assert one[0] == one[1] != two[0]
    assert replace_personal_data(docs.limit(0), "a").count() == 0
    assert find_entities(None) == []


def test_formats_and_networks_are_kept():
    surrogates = Surrogates("k")

    def replaced(text):
        return [surrogates.replace(e) for e in find_entities(text)]

    for prefix, text in [("10.", "10.0.0.1"), ("192.168.", "192.168.7.9"), ("127.", "127.0.0.1"), ("169.254.", "169.254.1.1"), ("fe80:", "fe80::1ff:fe23:4567:890a"),
                         ("2001:", "2001:db8::8a2e:370:7334"), ("FD12:", "FD12:3456:789A:1::1")]:
        found, = replaced(f"host {text}, up")
        assert found.startswith(prefix) and found != text
    assert 16 <= int(replaced("172.20.1.1")[0].split(".")[1]) < 32
    small, capital, shouted = (replaced(m)[0] for m in ("jane.smith_7@ex.com", "Jane.Smith_7@ex.com", "JANE.SMITH_7@ex.com"))
    assert re.fullmatch(r"[a-z]+\.[a-z]+_\d@[a-z]+\.example", small)
    assert re.fullmatch(r"[A-Z][a-z]+\.[A-Z][a-z]+_\d@[a-z]+\.example", capital) and small == capital.lower() == shouted.lower() != shouted
    assert not find_entities("At 12:30:45 std::string was 1:2:3, and ::1 is here.")


def test_names_with_a_common_given_name_need_no_title():
    found = find_entities("Jane Smith wrote to John Brown; Smith and Brown met Brown's wife in Jane Austen House. Mary had a lamb.")
    assert [e.text for e in found] == ["Jane Smith", "John Brown", "Smith", "Brown", "Brown", "Jane Austen House"]
    assert found[0].parts[0] == ("givenf", "jane") and found[1].parts[0] == ("givenm", "john")

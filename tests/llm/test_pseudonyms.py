"""Surrogates for personal data; every person and number here is made up for the tests."""

import re

from pyspark.sql import functions as F

from tests.llm.rows import documents, prose
from viewscope.llm import pseudonyms

TEXTS = [
    "Write to jane.roe7@mail.example.com or über.34@post.example.org, call +1 (578) 555-6437.",
    "Card 4111111111111111, host 192.0.2.17. Again jane.roe7@mail.example.com!",
    "Mrs Smith met John Smith and Frau Müller; Мария Иванова came too.",
    "4111 1111 1111 1111 | 078-05-1120 | DE44500105175407324931",
    None, "", "Nothing here: 12 of 2024, v1.2.3 and the Marys.", prose(1, 3000),
]


def replaced(spark, texts, **options):
    rows = pseudonyms.replace_personal_data(documents(spark, texts), key="k", report_col="report", **options).collect()
    return {r["doc_id"]: r for r in rows}


def luhn(number):
    digits = [int(c) for c in number][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10


def test_replacements_keep_kind_and_format(spark):
    found = replaced(spark, TEXTS)
    kinds = {i: [x["kind"] for x in r["report"]] for i, r in found.items()}
    assert kinds[0] == ["email", "email", "phone"] and kinds[1] == ["card", "ip", "email"] and kinds[3] == ["card", "ssn", "iban"]
    assert kinds[2] == ["name"] * 4
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}\.$", found[0]["text"])
    card = re.search(r"Card (\d{16}),", found[1]["text"])[1]
    assert luhn(card) == 0 and card != "4111111111111111"
    assert found[0]["report"][0] == found[1]["report"][2]
    wife, man, frau, maria = [x["surrogate"] for x in found[2]["report"]]
    assert wife.startswith("Mrs ") and frau.startswith("Frau ") and re.fullmatch(r"[А-Я][а-я]+на [А-Я][а-я]+ова", maria)
    assert wife.split()[1][:-1] == man.split()[1][:-1]
    for i in (4, 5, 6, 7):
        assert found[i]["text"] == TEXTS[i] and found[i]["report"] == []
    assert found[0]["score"] == -1.0 and found[0]["spans"] == "x"


def test_clashing_surrogates_are_drawn_again(spark):
    # With one digit to draw, ten social security numbers can't all differ at the first attempt.
    draw = pseudonyms.surrogate
    pseudonyms.surrogate = lambda value, key, attempt: F.concat(F.lit("078-05-000"), F.pmod(F.xxhash64(value, attempt), F.lit(10)))
    try:
        values = [f"123-45-678{i}" for i in range(8)]
        found = replaced(spark, [f"{v} and {v}" for v in values])
    finally:
        pseudonyms.surrogate = draw
    drawn = [r["text"].split(" and ") for r in found.values()]
    assert all(a == b for a, b in drawn) and len({a for a, _ in drawn}) == 8


def test_empty_table(spark):
    assert pseudonyms.replace_personal_data(documents(spark, ["a"]).limit(0), key="k").count() == 0


def test_ordinary_forms_are_replaced(spark):
    # Made-up people and numbers.
    values = ["1-202-555-0143", "202 555 0143", "020 7946 0958", "Ahmed Khan", "Dr. Jane Miller"]
    docs = documents(spark, [f"so {v}, yes" for v in values] + ["in 2024 we sold 100 200 3000 and 12 345 678 units, Dr says"])
    texts = [r["text"] for r in pseudonyms.replace_personal_data(docs, key="k").orderBy("doc_id").collect()]
    assert all(v not in t and t.startswith("so ") and t.endswith(", yes") for v, t in zip(values, texts))
    assert texts[4].startswith("so Dr. ") and texts[5].startswith("in 2024 we sold 100 200 3000 and")


def test_ways_of_writing_one_value_get_one_surrogate(spark):
    # Made-up people and numbers.
    pairs = [("Jane.Roe@mail.org", "jane.roe@mail.org"), ("4111 1111 1111 1111", "4111111111111111"), ("+1 202-555-0143", "+12025550143"),
             ("+44 20 7946 0958", "+442079460958"), ("GB29 NWBK 6016 1331 9268 19", "GB29NWBK60161331926819")]
    docs = documents(spark, [f"{a} ; {b}" for a, b in pairs])
    for (a, _), row in zip(pairs, pseudonyms.replace_personal_data(docs, key="k").orderBy("doc_id").collect()):
        first, second = row["text"].split(" ; ")
        assert first != a and "".join(c for c in first if c not in " -").lower() == second.lower(), row["text"]

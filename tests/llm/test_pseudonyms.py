"""Pseudonyms keep the format, are one-to-one, and leave other text alone.

All numbers, addresses and tokens here are made up for the test.
"""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from feedlens.llm import pseudonyms as p


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed([int(c) for c in digits])):
        d = d * 2 if i % 2 else d
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in p.pseudonymise(docs, key).orderBy("doc_id").collect()]


CASES = {
    "pa.68@mail7.example.com": r"[a-z]{2}\.\d\d@mail7\.example\.com",
    "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}",
    "371449635398431": r"\d{15}",
    "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "78.105.12.255": r"(\d{1,3}\.){3}\d{1,3}",
    "cb1a9fee807a05366fcb8b6c95c7c565ede51a72": r"[0-9a-f]{40}",
    "123-45-6789": r"\d{3}-\d\d-\d{4}",
    "1984-02-29": r"19\d\d-\d\d-\d\d",
    "31.12.2024": r"\d\d\.\d\d\.20\d\d",
    "07/04/1876": r"\d\d/\d\d/18\d\d",
}


def test_each_format_is_kept_and_values_stay_linked(spark):
    texts = [f"é {value}, und {value}\n" for value in CASES]
    for (value, form), text in zip(CASES.items(), replaced(spark, texts), strict=True):
        found = re.fullmatch(rf"é ({form}), und ({form})\n", text)
        assert found, (value, text)
        assert value not in text
        new = text[2:2 + len(text[2:].split(", und")[0])]
        assert text == f"é {new}, und {new}\n"


def test_only_valid_card_numbers_are_replaced_and_stay_valid(spark):
    cards = ["4111111111111111", "5500000000000004", "371449635398431", "4111-1111-1111-1111"]
    others = ["4111111111111112", "created 1700000000123 ms", "ISBN 9780306406157"]
    assert not any(luhn(re.sub(r"\D", "", text)) for text in others)
    new = replaced(spark, cards + others)
    assert new[len(cards):] == others
    digits = [re.sub(r"\D", "", text) for text in new[:len(cards)]]
    assert all(luhn(d) and len(d) == len(re.sub(r"\D", "", old)) and d != re.sub(r"\D", "", old) for d, old in zip(digits, cards, strict=False))
    assert digits[0] == digits[3]


def test_one_phone_number_has_one_pseudonym_however_it_is_written(spark):
    forms = ["+4915112345678", "+49 151 12345678", "+49-151-1234-5678", "+49 (151) 1234 5678"]
    new = replaced(spark, forms)
    assert len({re.sub(r"[^\d+]", "", text) for text in new}) == 1
    assert all(text.startswith("+49") and text not in forms for text in new)
    assert [re.sub(r"\d", "0", text) for text in new] == [re.sub(r"\d", "0", text) for text in forms]
    assert replaced(spark, ["+35312345678"])[0].startswith("+353")


def test_dates_are_permuted_one_to_one(spark):
    days = spark.range(36524).select(F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")),
                                                   "yyyy-MM-dd").alias("d"))
    new = [r[0] for r in days.select(p.permuted_date(F.col("d"), "k", "yyyy-MM-dd")).collect()]
    assert len(set(new)) == 36524
    assert min(new) >= "1900-01-01" and max(new) == "1999-12-31"
    assert all(dt.date.fromisoformat(d) for d in new[:100])


def test_other_text_and_nulls_stay(spark):
    texts = [None, "", "version 3.0 of 12 items, 1.2.3", "2023-02-30", "a@b", "300.1.2.3", "x" * 50_000 + " 7"]
    assert replaced(spark, texts) == texts


@pytest.mark.parametrize("key", ["a", "b"])
def test_the_key_decides(spark, key):
    assert replaced(spark, ["5500000000000004"], key) == replaced(spark, ["5500000000000004"], key)
    assert replaced(spark, ["5500000000000004"], key) != replaced(spark, ["5500000000000004"], key + "x")

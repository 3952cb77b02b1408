"""Tests for PII surrogates: removal of originals, format preservation, coreference, uniqueness."""

import hashlib
import ipaddress
import re

import pytest

from ratelab.llm import entities, pii
from tests.llm import corpus

# All names, numbers, addresses and keys in this module are synthetic.
IDENTIFIERS = {
    20: "jo.81@mail7.example.com",
    21: "JO.81@MAIL7.EXAMPLE.COM",
    22: "+1 (017) 555-7713",
    23: "+1-017-555-7713",
    24: "555-7713",
    25: "4111 1111 1111 1111",
    26: "4111111111111111",
    27: "0007687199101951",
    28: "141.73.119.6",
    29: "2001:db8::8a2e:370:7334",
    30: "078-05-1120",
    31: "DE89 3704 0044 0532 0130 00",
    32: "04dbebab91ab85687d33eeaaf9ac699e1188f962",
    33: "иван@пример.рф",
    34: "+1 202 555 0143",
    35: "(202) 555-0143",
    36: "+33 1 23 45 67 89",
    37: "01 23 45 67 89",
    38: "c0ffee" * 900,
    39: "Long.address" * 9_000 + "@example.com",
}
PEOPLE = {
    40: "Mrs. Okafor met Peter Lindqvist. Then Lindqvist paid Okafor, and Peter left.",
    41: "Вчера Ольга Белова позвонила.",
    42: " and ".join(f"Mr Name{letter}" for letter in "abcdefghijklmnopqrstuvwxyz")
    + " and Baker",
}
FULL_NAMES = {
    60: ("Mary Ann Evans", r"\w+ \w+ \w+"),
    61: ("Maria Garcia Lopez", r"\w+ \w+ \w+"),
    62: ("John F. Kowalczyk", r"\w+ [A-Z]\. \w+"),
    63: ("Mr. O'Brien", r"Mr\. \w+"),
    64: (
        "Mr. JOHN SMITH, or Smith",
        r"Mr\. \w+ ([A-Z])([A-Z]+), or \1(?=[a-z])(?i:\2)",
    ),
    65: ("Mr. van der Berg", r"Mr\. van der \w+"),
    66: ("Priya Sharma and Kevin Thompson", r"\w+ \w+ and \w+ \w+"),
    67: ("Prof. Dr. J.R. Okafor", r"Prof\. Dr\. [A-Z]\.[A-Z]\. \w+"),
}
LONG_SECRET_ROW = (54, "token=" + "Zy-x" * 1_250 + "1")
MANY_IPS_ROW = (
    50,
    " ".join(f"1.1.{a}.{b}" for a in range(1, 10) for b in range(1, 10)),
)
PASSWORD_ASSIGNMENT_ROW = (51, 'password = "hunter2hunter2xyz"')
NO_PII_ROW = (
    52,
    "Apache License, Version 2.0, of 2024-01-31 at 12:30:45; pi is 3.141592653589793238."
    " See pages 250-1000 of id 1700000000000000.",
)
LONG_HYPHENATED_ROW = (53, "a-" * 200_000)
ROWS = [
    *corpus.EDGE_CASE_ROWS,
    *((doc_id, f"Ask {value}, please.") for doc_id, value in IDENTIFIERS.items()),
    *PEOPLE.items(),
    *((doc_id, text) for doc_id, (text, _) in FULL_NAMES.items()),
    LONG_SECRET_ROW,
    MANY_IPS_ROW,
    PASSWORD_ASSIGNMENT_ROW,
    NO_PII_ROW,
    LONG_HYPHENATED_ROW,
    (None, IDENTIFIERS[20]),
    (None, IDENTIFIERS[20]),
]


@pytest.fixture(scope="module")
def replaced(spark):
    result_df = pii.replace(corpus.documents(spark, ROWS), "first key")
    assert corpus.has_no_python_udfs(result_df)
    assert set(result_df.columns) == {"doc_id", "text", *corpus.CONFLICTING_COLUMNS}
    return result_df.select("doc_id", "text", "n_entities").collect()


@pytest.fixture(scope="module")
def texts(replaced):
    return {row.doc_id: row.text for row in replaced}


@pytest.fixture(scope="module")
def surrogates(texts):
    return {
        doc_id: re.fullmatch("Ask (.*), please.", texts[doc_id])[1]
        for doc_id in IDENTIFIERS
    }


def shape(text):
    return re.sub(
        r"\d",
        "9",
        "".join("A" if c.isupper() else "a" if c.islower() else c for c in text),
    )


def test_pii_free_and_edge_case_rows_are_unchanged(replaced):
    unchanged = [(row.doc_id, row.text) for row in replaced if not row.n_entities]
    assert len(replaced) == len(ROWS)
    assert corpus.sort_rows(unchanged) == corpus.sort_rows(
        [*corpus.EDGE_CASE_ROWS, NO_PII_ROW, LONG_HYPHENATED_ROW]
    )


def test_replaces_identifiers_and_preserves_format(surrogates, texts):
    for doc_id, original in IDENTIFIERS.items():
        assert surrogates[doc_id] != original and shape(surrogates[doc_id]) == shape(
            original
        )
    assert surrogates[20].endswith(".com") and surrogates[22].startswith("+1 ")
    assert re.fullmatch("[0-9a-f]{40}", surrogates[32]) and re.fullmatch(
        r"[а-я@.]+", surrogates[33]
    )
    assert ipaddress.ip_address(surrogates[28]) and ipaddress.ip_address(surrogates[29])
    assert "hunter" not in texts[51] and shape(texts[51]) == shape(
        PASSWORD_ASSIGNMENT_ROW[1]
    )


def test_card_and_iban_surrogates_have_valid_check_digits(surrogates):
    digits = [int(digit) for digit in reversed(surrogates[26])]
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0
    iban = surrogates[31].replace(" ", "")
    assert (
        iban[:2] == "DE"
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )


def test_variants_of_same_entity_share_a_surrogate(surrogates, replaced):
    assert surrogates[21] == surrogates[20].upper()
    assert re.sub(r"\D", "", surrogates[22]) == re.sub(r"\D", "", surrogates[23])
    assert surrogates[22].endswith(surrogates[24])
    assert re.sub(r"\D", "", surrogates[34]) == re.sub(r"\D", "", f"1{surrogates[35]}")
    assert surrogates[36].replace("+33 ", "0") == surrogates[37]
    assert surrogates[25].replace(" ", "") == surrogates[26]
    duplicate_texts = [
        row.text for row in replaced if row.doc_id is None and row.n_entities
    ]
    assert duplicate_texts == [surrogates[20]] * 2


def test_name_surrogates_preserve_gender_script_and_coreference(texts):
    pattern = r"Mrs\. (\S+) met (\S+) (\S+)\. Then \3 paid \1, and \2 left\."
    family, given, other_family = re.fullmatch(pattern, texts[40]).groups()
    assert family != other_family and {family, other_family} <= set(
        entities.FAMILY_NAMES["Latin"].split()
    )
    assert given != "Peter" and given in entities.GIVEN_NAMES["Latin male"].split()
    _, given, family, _ = texts[41].split()
    assert given != "Ольга" and given in entities.GIVEN_NAMES["Cyrillic female"].split()
    assert family in entities.FAMILY_NAMES["Cyrillic female"].split()


def test_full_names_and_long_secrets_are_completely_replaced(texts):
    for doc_id, (original, pattern) in FULL_NAMES.items():
        before, after = (
            set(re.findall(r"[A-Z]\w*", text)) for text in (original, texts[doc_id])
        )
        assert re.fullmatch(pattern, texts[doc_id]) and before & after <= {
            "Mr",
            "Prof",
            "Dr",
        }
    assert "Zy-xZy" not in texts[54] and shape(texts[54]) == shape(LONG_SECRET_ROW[1])


def test_secret_surrogate_matches_python_reference(surrogates):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    secret, expected = IDENTIFIERS[32], ""
    digest = sha256(f"first key\x1fsecret\x1f{secret}\x1f0")
    for i, char in enumerate(secret):
        hash_value = int(sha256(f"{digest}{len(secret) - i}")[:12], 16)
        expected += (
            "abcdef"[hash_value % 6]
            if char > "9"
            else str((ord(char) + hash_value) % 10)
        )
    assert surrogates[32] == expected


def test_collisions_are_resolved_even_when_name_pool_is_exhausted(texts):
    names = re.findall(r"Mr (\S+)", texts[42])
    assert (
        len(set(names)) == 26
        and "Baker" not in names
        and texts[42].endswith(" and Baker")
    )
    addresses = texts[50].split()
    assert len(set(addresses)) == 81 and not set(addresses) & set(
        MANY_IPS_ROW[1].split()
    )


def test_surrogates_are_deterministic_and_key_dependent(spark, surrogates):
    df = corpus.documents(spark, [(1, IDENTIFIERS[20])])
    assert pii.replace(df, "first key").first().text == surrogates[20]
    assert pii.replace(df, "second key").first().text != surrogates[20]


def test_empty_input_returns_no_rows(no_documents):
    assert pii.replace(no_documents, "key").collect() == []

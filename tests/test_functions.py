"""Tests for column expressions. All malformed numbers, JSON and markup are synthetic."""

import csv
import io
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import create_df
from wastetrail.functions import cas, codes, labels, numbers, payloads, text


@pytest.fixture
def apply(spark):
    """Return a function that evaluates an expression on each value as column ``x``, in order."""

    def evaluate(expression, values, data_type="string"):
        df = create_df(spark, f"n int, x {data_type}", enumerate(values))
        return [value for _, value in sorted(df.select("n", expression).collect())]

    return evaluate


def test_text_cleaning(apply):
    assert apply(text.strip_whitespace("x"), ["\t a b \n", "  ", None]) == [
        "a b",
        "",
        None,
    ]
    assert apply(text.strip_leading_zeros("x"), ["00500", "000", "K01"]) == [
        "500",
        "",
        "K01",
    ]
    assert apply(text.digits_only("x"), ["01-23p", "n/a", "٣ 4"]) == ["0123", "", "4"]
    assert apply(text.capitalise("x"), ["éLEVAGE DE BÉTAIL", ""]) == [
        "Élevage de bétail",
        "",
    ]
    assert apply(text.regexp_extract_or_null("x", "a(b)"), ["ab", "ac", None]) == [
        "b",
        None,
        None,
    ]


def test_parses_only_plain_decimal_numbers(apply):
    valid = {" 45 ": 45.0, "2.5E3": 2500.0, "-.5": -0.5, "+7.": 7.0, "0e0": 0.0}
    invalid = [
        "1,200",
        "<10",
        "NA",
        "NaN",
        "Infinity",
        "",
        ".",
        "1d",
        "0x10",
        "1\n",
        "1e999",
    ]
    assert apply(numbers.parse_number("x"), valid) == list(valid.values())
    assert set(apply(numbers.parse_number("x"), invalid)) == {None}
    assert apply(numbers.parse_number("x", "int"), ["012", "1.5", "9" * 11]) == [
        12,
        None,
        None,
    ]


def test_amounts_convert_to_exact_decimals_across_magnitudes(apply):
    amounts = [
        "0.07",
        "-1234.56",
        "999999999999.99",
        "1000000000000.01",
        "3e20",
        "1e26",
        "9e35",
    ]
    decimals = apply(numbers.to_decimal_kg("x"), [*map(float, amounts), None], "double")
    assert decimals == [*map(Decimal, amounts), None]


def test_ratios_round_half_even_on_exact_value(spark):
    near_tie = Decimal("2.5000000000000001")
    pairs = [
        (Decimal(a), Decimal(b)) for a in range(-9, 10) for b in (-4, -2, 0, 2, 3, 6)
    ]
    pairs += [(near_tie, Decimal(1)), (6 - near_tie, Decimal(1))]
    df = create_df(spark, "a decimal(38,16), b decimal(38,16)", pairs)
    for a, b, ratio in df.select("*", numbers.rounded_ratio("a", "b")).collect():
        assert ratio == (round(Fraction(a) / Fraction(b)) if b else None)


def test_percentages_round_half_even(apply):
    assert apply(numbers.rounded_percent("x", "800"), [1, 3, 800], "bigint") == [
        0.12,
        0.38,
        100.0,
    ]


def test_code_translation(apply):
    assert apply(codes.translate("x", {"a": 1}), ["a", "A", None]) == [1, None, None]
    assert apply(codes.translate("x", {"a": 1}, default=5), ["a", "b", None]) == [
        1,
        5,
        5,
    ]
    with pytest.raises(PySparkException, match="unknown letter: b"):
        apply(codes.map_code_or_fail("x", {"a": 1}, "letter"), ["a", "b"])


def test_returns_max_score_across_codes(apply):
    max_score = codes.max_code_score("x", {"1": 3, "2": 4, "3": 1})
    assert apply(max_score, ["3", "1, 3", "32", "n/a", "", None]) == [1, 3, 4, 0, 0, 0]


def test_cas_repair_matches_reference_implementation(apply):
    def reference_repair(raw_value):
        repaired = ""
        for char in reversed(raw_value.strip().lstrip("0")):
            if char == "-" or len(repaired) not in (1, 4):
                repaired = char + repaired
        return repaired

    rng = random.Random(1)
    raw_values = [
        "".join(rng.choices("0017--x \né", k=rng.randrange(12))) for _ in range(3000)
    ]
    assert apply(cas.repair_cas("x"), raw_values) == list(
        map(reference_repair, raw_values)
    )
    examples = ["0004321-09-7", "4321-09-07", "4321-0x9-7", "4321097"]
    assert apply(cas.repair_cas("x"), examples) == [
        "4321-09-7",
        "4321-09-7",
        "4321-x9-7",
        "7",
    ]


def test_label_formatting(apply):
    percents = apply(labels.percent_label("x"), [7.0, 12.35, 0.1, 100.0, 0.0], "double")
    assert percents == ["7.0%", "12.35%", "0.1%", "100.0%", "0.0%"]
    amounts = map(
        Decimal, ["-0.5", "-2500.9", "999.99", "1000", "999999.99", "1234999999.99"]
    )
    magnitudes = apply(labels.format_magnitude("x"), amounts, "decimal(38,2)")
    assert magnitudes == ["0", "-2500", "999", "1 k", "999 k", "1,234 m"]


def parse_csv_column():
    def parse_record(record):
        return F.transform(payloads.split_csv_fields(record), payloads.csv_value)

    return F.transform(payloads.split_csv_records("x"), parse_record)


def test_csv_parsing_matches_standard_library(apply):
    def reference_parse(document):
        records = csv.reader(io.StringIO(document, newline=""))
        return [[field or None for field in record] for record in records if record]

    rng, documents = random.Random(2), []
    for _ in range(300):
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        for _ in range(4):
            alphabet = ["a", "é", " ", ",", '"', "\n", "\r\n", "\\"]
            fields = [
                "".join(rng.choices(alphabet, k=rng.randrange(4))) for _ in range(3)
            ]
            writer.writerow(fields[: rng.randrange(4)])
        csv_text = buffer.getvalue()
        documents += [csv_text, csv_text[: rng.randrange(len(csv_text))].rstrip("\r")]
    documents.append('5" pipe,b\nc,d')
    assert apply(parse_csv_column(), documents) == list(map(reference_parse, documents))


def test_long_csv_field_is_not_truncated(apply):
    field = 'line "one",\n' * 50_000
    assert apply(parse_csv_column(), ['"' + field.replace('"', '""') + '",b']) == [
        [[field, "b"]]
    ]


def test_malformed_json_parses_to_null(apply):
    malformed = [
        '{"a": [1], "b": ',
        '{"a": [1]} x',
        '{"a": [1]}]',
        '{"a": [1]},{}',
        "{'a': [1]}",
        "",
    ]
    parsed = payloads.parse_strict_json("x", "a array<int>")["a"]
    assert apply(parsed, [' {"a": [1]}\n', *malformed, None]) == [[1]] + [None] * 7


def test_extracts_html_attributes_regardless_of_case_spacing_or_quoting(apply):
    page = """
        <abbr href="no"><A data-href='no' title="a > href='no'"\n HREF = "one">
        <!-- <a href="no"> --><script>document.write('<a href="no">')</script>
        <a class=x href=two><a href='th"ree'/><a>"""
    tags = payloads.extract_html_tags(payloads.strip_html_non_content("x"), "a")
    links = F.transform(tags, lambda tag: payloads.extract_html_attribute(tag, "href"))
    assert apply(links, [page]) == [["one", "two", 'th"ree', None]]

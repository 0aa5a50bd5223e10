import re
from collections import Counter

import pytest

from orgatlas.jobs.quality import address_line_split
from orgatlas.plans.address_lines import parse_address_lines

# Synthetic address line -> (care-of name, street, house number, floor, PO box, remainder).
CASES = {
    "Storgata 12": (None, "Storgata", "12", None, None, None),
    "  Bygdø  allé 2 b ": (None, "Bygdø allé", "2b", None, None, None),
    "7. juni plass 4-6": (None, "7. juni plass", "4-6", None, None, None),
    "Kaia 137\\2": (None, "Kaia", "137\\2", None, None, None),
    "Åsen 166A, 8. etasje": (None, "Åsen", "166A", 8, None, None),
    "ÅSEN 1 2.ETG": (None, "ÅSEN", "1", 2, None, None),
    "Nordre gård": (None, "Nordre gård", None, None, None, None),
    "Postboks 2365 Sentrum": (None, None, None, None, "2365", "Sentrum"),
    "Kaia 1, pb. 07": (None, "Kaia", "1", None, "07", None),
    "c/o Tall & Co AS Storm plass 7": (
        "Tall & Co AS",
        "Storm plass",
        "7",
        None,
        None,
        None,
    ),
    "C/O Test Testesen Kaia 3": ("Test Testesen", "Kaia", "3", None, None, None),
    "c/o Test Testesen, Postboks 9": ("Test Testesen", None, None, None, "9", None),
    "v/ En AS, v/ To AS,Kaia 3": ("En AS, To AS", "Kaia", "3", None, None, None),
    "Sjøhuset\r\nKaia 99": (None, "Kaia", "99", None, None, "Sjøhuset"),
    'Kaia 86; Bygg "D"': (None, "Kaia", "86", None, None, 'Bygg "D"'),
    "Kaia 9 <bakgård>": (None, "Kaia", "9", None, None, "bakgård"),
    " ": (None, None, None, None, None, None),
}


def test_parses_address_lines_into_components(spark):
    lines_df = spark.createDataFrame([(line,) for line in CASES], "adresse string")
    assert {row[0]: row[1:] for row in parse_address_lines(lines_df).collect()} == CASES


@pytest.mark.parametrize("data_set", ["sample", "awkward"])
def test_assigns_each_non_keyword_token_to_exactly_one_component(
    spark, folders, data_set
):
    for row in address_line_split(spark, folders[data_set]).collect():
        without_keywords = re.sub(r"(?i)\b(c/o|v/|postboks|etasje)", "", row.adresse)
        parsed_text = " ".join(
            str(component) for component in row[2:] if component is not None
        )
        assert Counter(re.findall(r"\w+", parsed_text)) == Counter(
            re.findall(r"\w+", without_keywords)
        )

"""Parse free-text address lines into structured components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.functions.text import normalize_whitespace
from orgatlas.schemas import LEGAL_FORMS

_NOTE = r"[<(]([^<>()]*+)[>)]"
_FLOOR = r"(?iU)\b([0-9]{1,3})\.? ?(?:etasje|etg)\b\.?"
# A box number may be followed by the name of its post office.
_POST_BOX = (
    r"(?iU)\b(?:postboks|postbox|p\.? ?o\.? box|boks|p\.?b\.?) ?([0-9]++)([^,]*+)"
)
_HOUSE_NUMBER = r"[0-9]++(?: ?\p{L})?(?:[-/\\][0-9]++\p{L}?)?"
# Suffixes of two-word street names, as in `Storm plass`.
_STREET_WORDS = "allé|alle|gate|gata|gård|plass|terrasse|torg|veg|vei"
_STREET_LOOKAHEAD = (
    rf" \S++(?:(?: (?:{_STREET_WORDS}))? {_HOUSE_NUMBER}| gård) ?(?:,|\z)"
)
# A care-of name ends at its legal form if present, otherwise before a street name or comma.
_CARE_OF = rf"(?iU)\b(?:c/o|v/) ?([^,]*? (?:{'|'.join(LEGAL_FORMS)})\b|[^,]+?(?={_STREET_LOOKAHEAD})|[^,]++)"
_NUMBERED_STREET = rf"\A(.+?) ({_HOUSE_NUMBER})\z"


def _extract_all(text: Column | str, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def _trim_and_drop_empty(parts: Column) -> Column:
    return F.array_remove(F.transform(parts, lambda part: F.trim(part)), "")


def _join_parts(parts: Column) -> Column:
    return F.nullif(F.array_join(_trim_and_drop_empty(parts), ", "), F.lit(""))


def parse_address_lines(addresses: DataFrame) -> DataFrame:
    """Add `care_of`, `street`, `house_number`, `floor` and `post_box` columns, null when absent.

    Components identified by a keyword are extracted first. The street is the last remaining
    segment ending in a house number, falling back to the last segment (e.g. a farm name). Any
    other text, such as a building or post office name, is kept in `remainder`.
    """
    line = F.col("_line")
    segments = F.col("_pieces")
    street_segment = F.col("_place")
    numbered_segments = F.filter(
        segments, lambda segment: segment.rlike(_NUMBERED_STREET)
    )
    steps = [
        {"_line": normalize_whitespace(F.regexp_replace("adresse", r"[\r\n;]+", ","))},
        {
            "_notes": _extract_all(line, _NOTE),
            "_line": F.regexp_replace(line, _NOTE, ","),
        },
        {
            "floor": F.get(_extract_all(line, _FLOOR), 0),
            "_line": F.regexp_replace(line, _FLOOR, ","),
        },
        {
            "post_box": F.get(_extract_all(line, _POST_BOX), 0),
            "_offices": _extract_all(line, _POST_BOX, 2),
            "_line": F.regexp_replace(line, _POST_BOX, ","),
        },
        {
            "care_of": _join_parts(_extract_all(line, _CARE_OF)),
            "_pieces": _trim_and_drop_empty(
                F.split(F.regexp_replace(line, _CARE_OF, ","), ",")
            ),
        },
        {"_place": F.try_element_at(F.concat(segments, numbered_segments), F.lit(-1))},
    ]
    parsed = addresses
    for columns in steps:
        parsed = parsed.withColumns(columns)
    remainder = F.concat(
        F.array_except(segments, F.array(street_segment)), "_offices", "_notes"
    )
    return parsed.select(
        *addresses.columns,
        "care_of",
        F.coalesce(
            F.get(_extract_all(street_segment, _NUMBERED_STREET), 0), street_segment
        ).alias("street"),
        F.replace(
            F.get(_extract_all(street_segment, _NUMBERED_STREET, 2), 0), F.lit(" ")
        ).alias("house_number"),
        F.col("floor").cast("int"),
        "post_box",
        _join_parts(remainder).alias("remainder"),
    )

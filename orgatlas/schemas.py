"""Table schemas and domain constants."""

FLAG = "ehf_creditnote_2_0"
CAPABILITIES = ("ehf_invoice_2_0", FLAG, "ehf_order_1_0")

# Capability flags are Norwegian for yes and no. Only these exact spellings are recognised.
CAPABLE = "Ja"
LACKING = "Nei"

# Values of `sanitized`: whether an address has been stored for the participant.
MARKED = "yes"
UNMARKED = "no"

# Street line, postcode, post town, country code and country.
ADDRESS_FIELDS = ("adresse", "postnummer", "poststed", "landkode", "land")
ADDRESS_COLUMNS = ("identifier", *ADDRESS_FIELDS)
DIRECTORY_COLUMNS = ("identifier", "name", *ADDRESS_FIELDS)

# The country that the official postcode list covers.
HOME_COUNTRY = "NO"

# The register's organisation number column, and the prefix of its business address columns.
UNIT_NUMBER = "organisasjonsnummer"
ADDRESS_PREFIX = "forretningsadresse."

# Legal form abbreviations used as suffixes in organisation names.
LEGAL_FORMS = (
    "a/s",
    "ans",
    "as",
    "asa",
    "ba",
    "brl",
    "da",
    "enk",
    "iks",
    "kf",
    "ks",
    "nuf",
    "sa",
)

_ADDRESS_DDL = (
    "adresse string, postnummer bigint, poststed string, landkode string, land string"
)
_RAW_ADDRESS_DDL = (
    "struct<" + ", ".join(f"{field}: string" for field in ADDRESS_FIELDS) + ">"
)
_SEARCH_ARGUMENTS_DDL = (
    "postnummer string, name string, adresse string, poststed string, land string, "
    "landkode string, identifier string, encoding string"
)

PARTICIPANT_SCHEMA = f"identifier bigint, name string, {FLAG} string, sanitized string"
ADDRESS_SCHEMA = f"identifier bigint, {_ADDRESS_DDL}"
DIRECTORY_SCHEMA = f"identifier bigint, name string, {_ADDRESS_DDL}"

INPUT_SCHEMAS = {
    "participant_feed": (
        "line_no bigint, identifier bigint, name string, provider string, registered_on date, "
        f"ehf_invoice_2_0 string, {FLAG} string, ehf_order_1_0 string"
    ),
    "feed_files": "file_id bigint, landed_at timestamp, content string",
    "participant_changes": (
        "change_id bigint, identifier bigint, changed_at timestamp, landed_at timestamp, "
        f"change_kind string, name string, {FLAG} string"
    ),
    "register_responses": (
        "response_id bigint, identifier bigint, fetched_at timestamp, status int, "
        "elapsed_ms int, body string"
    ),
    "register_units": (
        f"{UNIT_NUMBER} bigint, navn string, organisasjonsform string, naeringskode string, "
        "antall_ansatte int, stiftelsesdato date, mva_registrert boolean, "
        f"overordnet_enhet bigint, forretningsadresse {_RAW_ADDRESS_DDL}, postadresse {_RAW_ADDRESS_DDL}"
    ),
    "stored_participants": PARTICIPANT_SCHEMA,
    "stored_addresses": ADDRESS_SCHEMA,
    "search_requests": (
        f"request_id bigint, caller_id bigint, received_at timestamp, {_SEARCH_ARGUMENTS_DDL}"
    ),
    "saved_searches": f"search_id bigint, {_SEARCH_ARGUMENTS_DDL}",
    "postcodes": "postnummer bigint, poststed string, kommune string, fylke string",
}

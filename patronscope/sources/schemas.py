"""Table schemas for a concert organisation's patron data."""

ACCOUNT_ID = "account_id"
LABEL = "label"
SOURCE_ORDER = "source_order"

# Column names and types of the six CSV feeds, in file order.
FEED_SCHEMAS: dict[str, dict[str, str]] = {
    "train": {"account_id": "string", "label": "int"},
    "accounts": {
        "account_id": "string",
        "shipping_zip_code": "string",
        "billing_zip_code": "string",
        "shipping_city": "string",
        "billing_city": "string",
        "relationship": "string",
        "amount_donated_2013": "double",
        "amount_donated_lifetime": "double",
        "no_donations_lifetime": "bigint",
        "first_donated": "timestamp_ntz",
    },
    "subscriptions": {
        "account_id": "string",
        "season": "string",
        "package": "string",
        "no_seats": "double",
        "location": "string",
        "section": "string",
        "price_level": "string",
        "subscription_tier": "string",
        "multiple_subs": "string",
    },
    "tickets": {
        "account_id": "string",
        "price_level": "string",
        "no_seats": "double",
        "marketing_source": "string",
        "season": "string",
        "location": "string",
        "set_no": "bigint",
        "multiple_tickets": "string",
    },
    "concerts": {
        "season": "string",
        "concert_name": "string",
        "set_no": "bigint",
        "who": "string",
        "what": "string",
        "location": "string",
    },
    "zipcodes": {
        "zipcode": "string",
        "zipcodetype": "string",
        "city": "string",
        "state": "string",
        "locationtype": "string",
        "lat": "double",
        "lon": "double",
        "location": "string",
        "decommisioned": "boolean",
        "taxreturnfiled": "double",
        "estimatedpopulation": "double",
        "totalwages": "double",
    },
}

# Replacement column names for headers that are SQL keywords.
HEADER_RENAMES = {"set": "set_no", "long": "lon"}

DEFAULT_ENCODING = "UTF-8"
ENCODINGS = {"accounts": "ISO-8859-1"}

DELIVERY_TABLES = ("export_files", "lookup_files")
_DELIVERY_SCHEMA = {
    "file_id": "bigint",
    "feed": "string",
    "exported_at": "timestamp_ntz",
    "body": "binary",
}

# Stored tables: the loaded feeds, plus two delivery tables holding one entire CSV file per row.
TABLE_SCHEMAS = FEED_SCHEMAS | {
    "zipcodes": {SOURCE_ORDER: "bigint", **FEED_SCHEMAS["zipcodes"]},
    **dict.fromkeys(DELIVERY_TABLES, _DELIVERY_SCHEMA),
}


def table_schema(name: str) -> str:
    """Return the declared schema of a stored table as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_SCHEMAS[name].items()
    )
